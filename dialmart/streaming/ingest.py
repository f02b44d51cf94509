"""Append-only streams that ingest deduplicated, cleaned records and fact rows.

The target tables are the only state. Each row is stored with a record digest and sharded by day.
Duplicates share a timestamp, so a batch only checks the shards for the days that it contains.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import epoch_day
from dialmart.functions.towers import fill_unknown
from dialmart.operators import cleaning, validation
from dialmart.operators.fact import calendar_calls, date_time_keys
from dialmart.operators.lookup import lookup
from dialmart.operators.merges import get_current_versions
from dialmart.rules import DEFAULT_CALENDAR, DEFAULT_RULES, Calendar, Rules
from dialmart.schema import FEED_SCHEMA, MEASURES, RAW_SCHEMA, RECORD_COLUMNS
from dialmart.scratch import Materialize, checkpoint, new_scratch_dir
from dialmart.sources import csv_reader
from dialmart.sources.tables import read_table, table_path
from dialmart.streaming.runner import StreamJob, read_file_stream
from dialmart.streaming.table import StreamTable, collect_shards

TEXT_SCHEMA = "value string"
PARSED_SCHEMA = (
    f"file_name string, line_no bigint, line_text string, status string, {RAW_SCHEMA}"
)
FACT_SCHEMA = (
    "call_id string, customer_sk bigint, tower_sk bigint, date_sk int, time_sk int, "
    "call_timestamp timestamp_ntz, revenue_naira double"
)

_DIGEST = "_record_digest"


def clean_ingest(raw: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> StreamJob:
    """Build a job that cleans and validates a raw record stream into the table at ``path``.

    Missing signal values stay null, because a stream has no table-wide median to impute.
    """
    filtered = cleaning.drop_invalid_timestamps(
        cleaning.nan_to_null(raw).where(cleaning.has_keys()), rules
    )
    hashed = _with_digest(cleaning.fill_defaults(filtered, signal_default=None))
    records = validation.validate(cleaning.standardize(hashed, rules))
    table = StreamTable(
        raw.sparkSession,
        path,
        records.schema.toNullable().toDDL(),
        shard=_call_epoch_day(),
    )
    return StreamJob(records, table, partial(_filter_new_rows, table))


def csv_ingest(
    text_stream: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> list[StreamJob]:
    """Build two jobs for ``run_chain`` that apply ``clean_ingest`` to a stream of CSV exports.

    The first parses files with the batch load's rules and writes all lines, including rejects, to
    ``<path>/lines``. The second streams from that table and drops all duplicates.
    """
    parsed_table = StreamTable(text_stream.sparkSession, f"{path}/lines", PARSED_SCHEMA)

    def parse_batch(rows: DataFrame, batch: int, park: Materialize) -> DataFrame:
        return csv_reader.parse_lines(csv_reader.number_lines(rows))

    raw = csv_reader.accepted_records(parsed_table.follow()).select(*RECORD_COLUMNS)
    return [
        StreamJob(
            csv_reader.with_file_metadata(text_stream), parsed_table, parse_batch
        ),
        clean_ingest(raw, path, rules),
    ]


def fact_append(
    feed: DataFrame,
    customers: DataFrame,
    towers: DataFrame,
    path: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamJob:
    """Build a job that appends deliveries to ``path`` as fact rows with dimension surrogate keys.

    Resent records are dropped, and corrections are appended as new rows. A customer or tower
    missing from its dimension gets a null key.
    """
    customer_keys = checkpoint(
        get_current_versions(customers).select("customer_id", "customer_sk")
    )
    tower_keys = towers.select("tower_id", "tower_sk")
    table = StreamTable(
        feed.sparkSession,
        path,
        f"{FACT_SCHEMA}, {_DIGEST} binary",
        shard=_call_epoch_day(),
    )
    calls = _with_digest(calendar_calls(feed, calendar)).select(
        "call_id",
        "customer_id",
        fill_unknown("tower_id").alias("tower_id"),
        "call_timestamp",
        "revenue_naira",
        _DIGEST,
    )

    def build_facts(rows: DataFrame, batch: int, park: Materialize) -> DataFrame:
        rows = park(_filter_new_rows(table, rows, batch, park))
        with_customer_sk = lookup(rows, customer_keys, "customer_id")
        return lookup(
            with_customer_sk, tower_keys, "tower_id", keys_like=rows
        ).withColumns(date_time_keys())

    return StreamJob(calls, table, build_facts)


def _with_digest(records: DataFrame) -> DataFrame:
    """Add a SHA-256 digest of the 13 record columns. Adding 0 normalizes -0.0 to 0.0."""
    columns = [
        F.col(name) + 0 if name in MEASURES else F.col(name) for name in RECORD_COLUMNS
    ]
    serialized = F.to_json(F.array(*(column.cast("string") for column in columns)))
    return records.withColumn(_DIGEST, F.unhex(F.sha2(serialized, 256)))


def _filter_new_rows(
    table: StreamTable, rows: DataFrame, batch: int, park: Materialize
) -> DataFrame:
    """Return a batch's distinct rows not yet in the table. Duplicates are combined map-side."""
    deduplicated = park(rows.distinct())
    existing = table.found_by(batch, collect_shards(deduplicated, _call_epoch_day()))
    return deduplicated.join(existing.select(_DIGEST), _DIGEST, "left_anti")


def _call_epoch_day() -> Column:
    return epoch_day("call_timestamp")


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records through cleaning and validation, and return the stored table."""
    raw = read_file_stream(spark, table_path(data_dir, "cdr_raw"), RAW_SCHEMA)
    return clean_ingest(raw, new_scratch_dir(spark, "stream").path).catch_up()


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into fact rows, and return the stored table."""
    feed = read_file_stream(spark, table_path(data_dir, "call_feed"), FEED_SCHEMA)
    customers = read_table(spark, data_dir, "customer_history")
    towers = read_table(spark, data_dir, "known_towers")
    return fact_append(
        feed, customers, towers, new_scratch_dir(spark, "stream").path
    ).catch_up()
