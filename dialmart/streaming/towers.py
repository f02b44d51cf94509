"""Hourly metrics per tower for real-time outage detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import truncate_to_hour
from dialmart.functions.outcomes import failed_calls
from dialmart.functions.signals import SIGNAL, is_valid_signal
from dialmart.functions.towers import folded_tower
from dialmart.schema import STAGED_SCHEMA
from dialmart.scratch import new_scratch_dir
from dialmart.sources.tables import table_path
from dialmart.streaming.runner import StreamJob, read_file_stream
from dialmart.streaming.table import StreamTable

HOURLY_SCHEMA = (
    "tower_id string, hour_start timestamp_ntz, calls bigint, failed_calls bigint, "
    "mean_signal double"
)


def tower_hourly(records: DataFrame, path: str) -> StreamJob:
    """Build a job that upserts hourly tower metrics into the table at ``path``.

    The metrics are call count, failure count and mean valid signal. The state holds one small row
    per tower and hour, so it doesn't grow with call volume.
    """
    hourly_df = (
        records.where(F.col("call_timestamp").isNotNull())
        .groupBy(
            folded_tower().alias("tower_id"),
            truncate_to_hour("call_timestamp").alias("hour_start"),
        )
        .agg(
            F.count("*").alias("calls"),
            failed_calls().alias("failed_calls"),
            F.avg(F.when(is_valid_signal(), F.col(SIGNAL))).alias("mean_signal"),
        )
    )
    keys = ["tower_id", "hour_start"]
    return StreamJob(
        hourly_df, StreamTable(records.sparkSession, path, HOURLY_SCHEMA, keys)
    )


def stream_tower_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged records into hourly tower metrics and return the resulting table."""
    records = read_file_stream(
        spark, table_path(data_dir, "call_records"), STAGED_SCHEMA
    )
    return tower_hourly(records, new_scratch_dir(spark, "stream").path).catch_up()
