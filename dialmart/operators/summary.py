"""Helpers for building reports with a fixed set of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def summary_rows(df: DataFrame, rows: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Compute one row per mapping of aggregates in a single pass, even if ``df`` is empty."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding ``createDataFrame``'s Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
