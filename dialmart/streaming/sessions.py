"""Sessionization of calls by phone number, for identifying bursts and redials."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions.clock import (
    add_seconds,
    epoch_day,
    epoch_seconds,
    seconds_between,
)
from dialmart.functions.outcomes import failed_calls
from dialmart.functions.phones import is_valid_phone
from dialmart.schema import FEED_SCHEMA
from dialmart.scratch import Materialize, new_scratch_dir
from dialmart.sources.tables import table_path
from dialmart.streaming.runner import StreamJob, read_file_stream
from dialmart.streaming.table import DELETED_COLUMN, StreamTable, collect_shards

SESSION_GAP_SECONDS = 30 * 60

SESSIONS_SCHEMA = (
    "phone_number string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "deliveries bigint, failed_deliveries bigint"
)

# Sentinel shard for sessions spanning three or more calendar days. It can't match an epoch day.
_LONG_SESSIONS_SHARD = -(2**31)


def phone_sessions(
    feed: DataFrame, path: str, pause: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Build a job that maintains phone sessions at ``path``, split on gaps over ``pause`` seconds.

    Spark's session windows close once the watermark passes, but here a late call may merge two
    old sessions. The stored sessions serve as state: a batch merges its calls with the sessions
    within the gap, and writes only those that change. Sessions are sharded by start day, so a
    batch reads only the days around its calls. The few that span three or more days move to a
    dedicated shard, which every batch reads.
    """
    keys = ["phone_number", "session_start"]
    start_day = epoch_day("session_start")
    end_day = epoch_day("session_end")
    shard = F.when(end_day <= start_day + 1, start_day).otherwise(_LONG_SESSIONS_SHARD)
    sessions = StreamTable(feed.sparkSession, path, SESSIONS_SCHEMA, keys, shard)
    calls = feed.where(is_valid_phone() & F.col("call_timestamp").isNotNull()).select(
        "phone_number", "call_timestamp", "call_success"
    )

    def compute_changes(
        batch_df: DataFrame, batch_id: int, materialize: Materialize
    ) -> DataFrame:
        incoming = materialize(_aggregate_calls_by_slot(batch_df, pause))
        min_day = epoch_day(add_seconds(F.col("session_start"), F.lit(-pause))) - 1
        max_day = epoch_day(add_seconds(F.col("session_end"), F.lit(pause)))
        shards = collect_shards(incoming, F.explode(F.sequence(min_day, max_day))) | {
            _LONG_SESSIONS_SHARD
        }
        existing = sessions.found_by(
            batch_id, shards, lambda df: _filter_mergeable_sessions(df, incoming, pause)
        )
        return _compute_session_changes(incoming, existing, pause)

    return StreamJob(calls, sessions, compute_changes)


def _aggregate_calls_by_slot(calls: DataFrame, pause: int) -> DataFrame:
    """Pre-aggregate calls by phone and ``pause``-second slot. A slot can't span two sessions.

    This limits each phone to one row per slot (48 a day by default), regardless of call volume.
    """
    timestamp = F.col("call_timestamp")
    return (
        calls.groupBy(
            "phone_number", F.floor(epoch_seconds(timestamp) / pause).alias("slot")
        )
        .agg(
            F.min(timestamp).alias("session_start"),
            F.max(timestamp).alias("session_end"),
            F.count("*").alias("deliveries"),
            failed_calls().alias("failed_deliveries"),
        )
        .drop("slot")
    )


def _filter_mergeable_sessions(
    sessions: DataFrame, incoming: DataFrame, pause: int
) -> DataFrame:
    """Keep sessions ending at most ``pause`` seconds before their phone's earliest incoming call."""
    cutoffs = incoming.groupBy(F.col("phone_number").alias("phone")).agg(
        add_seconds(F.min("session_start"), F.lit(-pause)).alias("since")
    )
    join_condition = (F.col("phone_number") == F.col("phone")) & (
        F.col("session_end") >= F.col("since")
    )
    return sessions.join(cutoffs, join_condition, "semi")


def _compute_session_changes(
    incoming: DataFrame, existing: DataFrame, pause: int
) -> DataFrame:
    """Return upserts for new or extended sessions, and tombstones for those merged into them."""
    start = F.col("session_start")
    is_incoming = F.col("is_fresh")
    starts_session = F.col("opens")
    phone_window = Window.partitionBy("phone_number").orderBy(start, is_incoming)
    previous_end = F.max("session_end").over(
        phone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("phone_number", "session")
    sessionized = (
        incoming.withColumn("is_fresh", F.lit(True))
        .unionByName(existing.withColumn("is_fresh", F.lit(False)))
        .withColumn(
            "opens",
            F.coalesce(seconds_between(previous_end, start) > pause, F.lit(True)),
        )
        .withColumn("session", F.count_if(starts_session).over(phone_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "deliveries": F.sum("deliveries").over(session_window),
                "failed_deliveries": F.sum("failed_deliveries").over(session_window),
                "changed": F.bool_or(is_incoming).over(session_window),
                DELETED_COLUMN: ~is_incoming
                & (start > F.min(start).over(session_window)),
            }
        )
    )
    return sessionized.where(
        F.col("changed") & (starts_session | F.col(DELETED_COLUMN))
    )


def stream_phone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into phone sessions, and return the stored table."""
    feed = read_file_stream(spark, table_path(data_dir, "call_feed"), FEED_SCHEMA)
    return phone_sessions(feed, new_scratch_dir(spark, "stream").path).catch_up()
