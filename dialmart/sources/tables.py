"""Readers for the named queries' input tables, each a Parquet file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from dialmart.schema import RECORD_COLUMNS, require_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def select_record_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns`` followed by the 13 record columns in schema order."""
    columns = (*leading_columns, *RECORD_COLUMNS)
    return require_columns(df, columns).select(*columns)


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export records that have been parsed but not yet cleaned."""
    return select_record_columns(read_table(spark, data_dir, "cdr_raw"))


def read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed staging records that feed the warehouse."""
    return select_record_columns(read_table(spark, data_dir, "call_records"))


def read_feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new, resent and corrected records that are not yet staged."""
    return select_record_columns(
        read_table(spark, data_dir, "call_feed"), "delivery_id", "received_at"
    )
