"""Helpers for building small test tables and comparing results. All records are synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dialmart.schema import FEED_SCHEMA, RAW_SCHEMA, RECORD_COLUMNS, STAGED_SCHEMA

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
HISTORY_SCHEMA = (
    "customer_sk bigint, customer_id string, customer_type string, total_calls bigint, "
    "total_revenue decimal(18,2), phone_count bigint, effective_date date, expiry_date date, "
    "is_current boolean, created_date timestamp_ntz"
)
TOWERS_SCHEMA = "tower_sk bigint, tower_id string, tower_status string"
HOLIDAYS_SCHEMA = "holiday_date date, holiday_name string"
TABLE_SCHEMAS = {
    "cdr_lines": LINES_SCHEMA,
    "cdr_raw": RAW_SCHEMA,
    "call_records": STAGED_SCHEMA,
    "call_feed": FEED_SCHEMA,
    "customer_history": HISTORY_SCHEMA,
    "known_towers": TOWERS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
}
CSV_HEADER = ",".join(RECORD_COLUMNS)

# Force large-table execution plans on small inputs: shuffle joins and many partitions.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (10, 12, 18)
    },
}


def make_timestamp(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 09:00 on Monday, 2024-04-01."""
    return datetime(2024, 4, 1, 9) + timedelta(minutes=minutes)


def make_raw_record(**overrides) -> dict:
    """Build a raw record from valid defaults and ``overrides``."""
    raw_fields = {
        "call_timestamp": "2024-04-01 09:00:00",
        "call_success": "yes",
        "roaming": "no",
    }
    return make_staged_record(**raw_fields) | overrides


def make_staged_record(**overrides) -> dict:
    """Build a staged record from valid defaults and ``overrides``."""
    return {
        "call_id": "c1",
        "customer_id": "CU1",
        "phone_number": "05500000001",
        "tower_id": "TW1",
        "call_type": "Voice",
        "call_duration_seconds": 60,
        "data_usage_mb": 0,
        "signal_strength_dbm": -80,
        "call_timestamp": datetime(2024, 4, 1, 9),
        "call_success": True,
        "revenue_naira": 100,
        "network_type": "4G",
        "roaming": False,
    } | overrides


def make_delivery(delivery_id: int, **overrides) -> dict:
    return (
        make_staged_record(delivery_id=delivery_id, received_at=datetime(2025, 1, 1))
        | overrides
    )


def version(customer_sk: int, **overrides) -> dict:
    """Build a current SCD Type 2 customer record and apply ``overrides``."""
    return {
        "customer_sk": customer_sk,
        "customer_id": "CU1",
        "customer_type": "Basic",
        "total_calls": 1,
        "total_revenue": 1,
        "phone_count": 1,
        "effective_date": date(2024, 1, 1),
        "expiry_date": date(9999, 12, 31),
        "is_current": True,
        "created_date": datetime(2024, 1, 1),
    } | overrides


def create_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    rows = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row, strict=True))
        for row in rows
    ]

    def coerce_value(value, data_type: pa.DataType):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row[name], data_type) for row in rows], data_type
            )
            for name, data_type in column_types.items()
        }
    )


def create_df(
    spark: SparkSession, rows: Iterable, schema: str = STAGED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable, schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_column(df: DataFrame, column: str) -> list:
    return [value for value, in collect_rows(df, column)]


def get_unchanged_periods(before_df: DataFrame, after_df: DataFrame) -> set[int]:
    """Return the period partitions in which two versions of a table share data files."""
    shared_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    return {int(file.split("/")[-2].partition("=")[2]) for file in shared_files}


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a single-scan query and return the number of rows scanned."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> list[tuple]:
    """Assert that columns and rows match the SQL result within float tolerance; return the rows."""
    cursor = run_sql(sql, data_dir)
    assert df.columns == [column[0] for column in cursor.description]
    actual = collect_rows(df)
    expected = sorted(cursor.fetchall(), key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"
    return actual


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]
