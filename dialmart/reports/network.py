"""Reports for network operations: tower traffic, quality and load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions import clock
from dialmart.functions.money import sum_or_zero
from dialmart.functions.outcomes import failed_calls, failure_rate
from dialmart.functions.phones import is_valid_phone
from dialmart.functions.signals import (
    DEFAULT_BANDS,
    SIGNAL,
    STRICT_BANDS,
    is_poor_signal,
    is_valid_signal,
    signal_band,
)
from dialmart.functions.towers import folded_tower, is_valid_tower, fill_unknown
from dialmart.operators.fact import calendar_calls
from dialmart.operators.graph import page_rank
from dialmart.operators.ordered import SortedGroups
from dialmart.operators.quantiles import median_from_counts
from dialmart.rules import DEFAULT_YEAR, Calendar
from dialmart.schema import RECORD_COLUMNS
from dialmart.sources.tables import read_staged_records

MAX_MOVE_SECONDS = 3600
# Durations are capped at this value. Such a call ends after year 9999, so it is open-ended.
UNBOUNDED_DURATION_SECONDS = 4 * 10**11


def period_traffic(records_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Aggregate traffic and revenue by quarter, weekend, time of day, call type and network type."""
    return (
        calendar_calls(records_df, Calendar.of_year(year))
        .groupBy(
            F.quarter("call_timestamp").alias("quarter_num"),
            clock.is_weekend("call_timestamp").alias("is_weekend"),
            clock.day_period(F.hour("call_timestamp")).alias("time_period"),
            fill_unknown("call_type").alias("call_type"),
            fill_unknown("network_type").alias("network_type"),
        )
        .agg(
            F.count("*").alias("calls"),
            (sum_or_zero("call_duration_seconds") / 60).alias("minutes"),
            sum_or_zero("data_usage_mb").alias("data_mb"),
            sum_or_zero().alias("revenue"),
        )
    )


def band_comparison(records_df: DataFrame) -> DataFrame:
    """Compute call counts and failure rates for each pair of default and strict signal bands."""
    return records_df.groupBy(
        signal_band(DEFAULT_BANDS).alias("default_band"),
        signal_band(STRICT_BANDS).alias("strict_band"),
    ).agg(
        F.count("*").alias("calls"),
        failed_calls().alias("failed_calls"),
        failure_rate().alias("failure_rate"),
    )


def tower_quality(records_df: DataFrame) -> DataFrame:
    """Compute failure rate and signal quality per tower and network type.

    Valid readings span 90 dB at a resolution no finer than 0.1 dB. Grouping by signal value reduces
    even the busiest tower to under 1,000 rows, from which the exact median is computed.
    """
    group_keys = ("tower_id", "network_type")
    signal = F.col(SIGNAL)
    calls = F.col("calls")
    signal_counts_df = records_df.groupBy(
        folded_tower().alias("tower_id"),
        fill_unknown("network_type").alias("network_type"),
        F.when(is_valid_signal(), signal).alias(SIGNAL),
    ).agg(
        F.count("*").alias("calls"),
        failed_calls().alias("failures"),
        F.count("call_success").alias("outcomes"),
        F.count_if(~is_valid_signal()).alias("invalid_signals"),
    )
    valid_readings = F.when(signal.isNotNull(), calls).otherwise(0)
    window = Window.partitionBy(*group_keys)
    poor_readings = F.when(is_poor_signal(), calls).otherwise(0)
    median = median_from_counts(signal, valid_readings, F.col("so_far"), F.col("total"))
    return (
        signal_counts_df.withColumn(
            "so_far", F.sum(valid_readings).over(window.orderBy(signal))
        )
        .withColumn("total", F.sum(valid_readings).over(window))
        .groupBy(*group_keys)
        .agg(
            F.sum(calls).alias("calls"),
            F.try_divide(F.sum("failures"), F.sum("outcomes")).alias("failure_rate"),
            F.sum("invalid_signals").alias("invalid_signals"),
            median.alias("median_signal"),
            F.try_divide(F.sum(poor_readings), F.sum(valid_readings)).alias(
                "poor_signal_share"
            ),
        )
    )


def busy_hours(records_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return each tower's busiest clock hour per month, breaking ties by the earliest hour."""
    hour, calls = F.col("hour"), F.col("calls")
    return (
        records_df.where(Calendar.of_year(year).covers() & is_valid_tower())
        .groupBy("tower_id", clock.truncate_to_hour("call_timestamp").alias("hour"))
        .agg(F.count("*").alias("calls"))
        .groupBy("tower_id", F.month(hour).alias("month_num"))
        .agg(
            F.min_by(hour, F.struct(-calls, hour)).alias("busy_hour"),
            F.max(calls).alias("busy_hour_calls"),
            F.sum(calls).alias("month_calls"),
        )
    )


def filter_timed_calls(records_df: DataFrame) -> DataFrame:
    """Keep records with a non-null timestamp, a positive duration and a valid tower."""
    has_duration = F.col("call_duration_seconds") > 0
    return records_df.where(
        F.col("call_timestamp").isNotNull() & has_duration & is_valid_tower()
    )


def call_intervals(calls_df: DataFrame) -> DataFrame:
    """Deduplicate the output of ``filter_timed_calls`` and return ``[start, end)`` intervals."""
    start = F.col("call_timestamp")
    duration = F.col("call_duration_seconds")
    return (
        calls_df.select(*RECORD_COLUMNS)
        .distinct()
        .select(
            "phone_number",
            "tower_id",
            start.alias("start"),
            clock.add_seconds(
                start, F.least(duration, F.lit(UNBOUNDED_DURATION_SECONDS))
            ).alias("end"),
        )
    )


def peak_concurrency(records_df: DataFrame) -> DataFrame:
    """Return each tower's peak number of concurrent calls and when it was first reached.

    Uses a sweep line: each call emits +1 at its start and -1 at its end, and the running sum gives
    the number of concurrent calls.
    """
    events = F.stack(F.lit(2), "start", F.lit(1), "end", F.lit(-1)).alias(
        "instant", "step"
    )
    calls_df = filter_timed_calls(records_df)
    deltas_df = (
        call_intervals(calls_df)
        .select("tower_id", events)
        .groupBy("tower_id", "instant")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("started")
        )
    )
    timeline = SortedGroups.of(deltas_df, ["tower_id"], ["instant"], keys_like=calls_df)
    concurrency_df = timeline.with_running_sum("load", "step").rows
    return concurrency_df.groupBy("tower_id").agg(
        F.sum("started").alias("calls"),
        F.max("load").alias("peak_calls"),
        F.min_by("instant", F.struct(-F.col("load"), "instant")).alias("peak_at"),
    )


def tower_transitions(records_df: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` moves between a phone's consecutive calls within an hour."""
    call_ts = F.col("call_timestamp")
    event_columns = ["call_timestamp", "tower_id"]
    calls_df = records_df.where(
        is_valid_phone() & call_ts.isNotNull() & is_valid_tower()
    )
    events_df = calls_df.select("phone_number", *event_columns).distinct()
    gap_seconds = clock.seconds_between(F.col("previous.call_timestamp"), call_ts)
    is_transition = (F.col("previous.tower_id") != F.col("tower_id")) & (
        gap_seconds <= MAX_MOVE_SECONDS
    )
    return (
        SortedGroups.of(events_df, ["phone_number"], event_columns, keys_like=calls_df)
        .with_previous("previous", event_columns)
        .rows.where(is_transition)
        .groupBy(
            F.col("previous.tower_id").alias("source"),
            F.col("tower_id").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
    )


def tower_page_rank(records_df: DataFrame) -> DataFrame:
    """Score tower centrality with weighted PageRank on the tower transition graph."""
    return page_rank(tower_transitions(records_df)).toDF(
        "tower_id", "moves_in", "moves_out", "score"
    )


def traffic_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and revenue by the date, time, call type and network dimensions."""
    return period_traffic(read_staged_records(spark, data_dir))


def signal_band_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default and strict signal bands on the staged records."""
    return band_comparison(read_staged_records(spark, data_dir))


def tower_network_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call failures and signal quality for network operations."""
    return tower_quality(read_staged_records(spark, data_dir))


def tower_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly busy hour of each tower, for capacity planning."""
    return busy_hours(read_staged_records(spark, data_dir))


def tower_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent calls per tower."""
    return peak_concurrency(read_staged_records(spark, data_dir))


def tower_movement_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score towers by caller movement to prioritize repairs and capacity upgrades."""
    return tower_page_rank(read_staged_records(spark, data_dir))
