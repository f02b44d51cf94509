"""Latency and redelivery metrics for the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import seconds_between
from dialmart.operators.merges import DELIVERY_ORDER
from dialmart.operators.ordered import SortedGroups
from dialmart.operators.quantiles import median_from_counts
from dialmart.schema import RECORD_COLUMNS
from dialmart.sources.tables import read_feed_deliveries

# A record delayed longer than this has missed a daily refresh.
LATE_AFTER_SECONDS = 86_400


def daily_lateness(feed_df: DataFrame) -> DataFrame:
    """Compute arrival delays and redelivery counts per received date."""
    feed_df = feed_df.withColumn("received_date", F.to_date("received_at"))
    return (
        _aggregate_delays(feed_df)
        .join(_count_redeliveries(feed_df), "received_date", "left")
        .select(
            "received_date",
            "deliveries",
            F.coalesce("resends", F.lit(0)).alias("resends"),
            F.coalesce("corrections", F.lit(0)).alias("corrections"),
            "late_deliveries",
            "median_delay",
            "max_delay",
        )
    )


def _aggregate_delays(feed_df: DataFrame) -> DataFrame:
    delay = F.col("delay")
    deliveries = F.col("deliveries")
    delay_counts_df = feed_df.groupBy(
        "received_date",
        seconds_between(F.col("call_timestamp"), F.col("received_at")).alias("delay"),
    ).agg(F.count("*").alias("deliveries"), F.count("call_timestamp").alias("dated"))
    cumulative_counts = (
        SortedGroups.of(delay_counts_df, ["received_date"], [delay])
        .with_running_sum("so_far", "dated")
        .with_group_sum("total", "dated")
    )
    median = median_from_counts(delay, F.col("dated"), F.col("so_far"), F.col("total"))
    return cumulative_counts.rows.groupBy("received_date").agg(
        F.sum(deliveries).alias("deliveries"),
        F.sum(F.when(delay > LATE_AFTER_SECONDS, deliveries).otherwise(0)).alias(
            "late_deliveries"
        ),
        median.alias("median_delay"),
        F.max(delay).cast("double").alias("max_delay"),
    )


def _count_redeliveries(feed_df: DataFrame) -> DataFrame:
    """Count daily resends (same as the call's previous delivery) and corrections (changed)."""
    payload_columns = [name for name in RECORD_COLUMNS if name != "call_id"]
    is_resend = F.col("previous") == F.struct(*payload_columns)
    keyed_df = feed_df.where(F.col("call_id").isNotNull())
    return (
        SortedGroups.of(keyed_df, ["call_id"], DELIVERY_ORDER, keys_like=keyed_df)
        .with_previous("previous", payload_columns)
        .rows.groupBy("received_date")
        .agg(
            F.count_if(is_resend).alias("resends"),
            F.count_if(~is_resend).alias("corrections"),
        )
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays, resends and corrections for each day of the feed."""
    return daily_lateness(read_feed_deliveries(spark, data_dir))
