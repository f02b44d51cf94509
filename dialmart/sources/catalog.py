"""Catalog registration. Tables are external, so the catalog does not manage their files."""

import re
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import SparkSession

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)

# Replacing a table takes several statements, so block other threads' catalog access meanwhile.
_CATALOG_LOCK = Lock()


def require_valid_identifier(name: str) -> None:
    """Require the form ``table`` or ``namespace.table``, since names are used in paths and DDL."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")


def require_replaceable(spark: SparkSession, name: str) -> None:
    """Raise if ``name`` is a view or managed table, since dropping it would lose its content."""
    with _CATALOG_LOCK:
        existing_table = (
            spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
        )
    if existing_table and existing_table.tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; drop it or choose another name"
        )


def create_namespace(spark: SparkSession, name: str, path: str) -> None:
    require_valid_identifier(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_sql_literal(path)}")


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    partition_by: str | None,
    partitions: Mapping[str, str],
) -> None:
    """Create or replace an external Parquet table at ``path`` and add its partition locations."""
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    partition_specs = " ".join(
        f"PARTITION ({partition_by} = {_quote_sql_literal(value)}) LOCATION {_quote_sql_literal(location)}"
        for value, location in partitions.items()
    )
    with _CATALOG_LOCK:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {partition_clause} LOCATION {_quote_sql_literal(path)}"
        )
        if partitions:
            spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
