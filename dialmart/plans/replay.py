"""Reprocess records that were quarantined during cleaning for an unparseable timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import parse_with_format
from dialmart.operators import cleaning
from dialmart.plans.stages import (
    CLEANED_TABLE,
    DROPPED_TABLE,
    INTAKE,
    clean_and_quarantine,
)
from dialmart.rules import DEFAULT_RULES, Rules
from dialmart.schema import RECORD_COLUMNS
from dialmart.sources.store import Store
from dialmart.sources.tables import read_raw_records

RETRIED_TABLE = "reports.retried_records"
FALLBACK_TIMESTAMP_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH")


def replay_timestamps(
    store: Store,
    formats: Sequence[str] = FALLBACK_TIMESTAMP_FORMATS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Move quarantined records whose timestamp matches one of ``formats`` to the cleaned table.

    Returns every retried record, cleaned with the original run's signal median, along with its
    ``raw_timestamp`` and the first matching format, if any. Both tables are updated in one release,
    without rewriting previously cleaned records or those dropped for other reasons.
    """
    with store.release() as release:
        versions = store.versions([CLEANED_TABLE, DROPPED_TABLE])
        dropped_df = store.read(DROPPED_TABLE, versions[DROPPED_TABLE])
        bad_timestamp_df = dropped_df.where(F.col("reason") == cleaning.BAD_TIMESTAMP)

        raw_ts = F.col("call_timestamp")
        ts_by_format = {fmt: parse_with_format(raw_ts, fmt) for fmt in formats}
        parsed_ts = F.coalesce(
            *ts_by_format.values(), F.lit(None).cast("timestamp_ntz")
        )
        format_matches = [
            F.when(ts.isNotNull(), fmt) for fmt, ts in ts_by_format.items()
        ]
        matched_format = F.coalesce(*format_matches, F.lit(None).cast("string"))
        filled_df = cleaning.fill_defaults(
            bad_timestamp_df, versions[DROPPED_TABLE].notes["signal_median"]
        )
        retried_df = cleaning.standardize(
            filled_df.select(*RECORD_COLUMNS), rules
        ).withColumns(
            {
                "call_timestamp": parsed_ts,
                "raw_timestamp": raw_ts,
                "matched_format": matched_format,
            }
        )
        retried_df = release.write(RETRIED_TABLE, retried_df)

        next_intake = 1 + max(map(int, versions[CLEANED_TABLE].partitions), default=0)
        recovered_df = retried_df.dropna(subset="call_timestamp").select(
            *RECORD_COLUMNS
        )
        release.write(
            CLEANED_TABLE, recovered_df.withColumn(INTAKE, F.lit(next_intake)), INTAKE
        )
        release.keep_partitions(CLEANED_TABLE, versions[CLEANED_TABLE], but=[])
        release.write(
            DROPPED_TABLE, bad_timestamp_df.where(parsed_ts.isNull()), "reason"
        )
        release.keep_partitions(
            DROPPED_TABLE, versions[DROPPED_TABLE], but=[cleaning.BAD_TIMESTAMP]
        )
    return retried_df


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records, and retry unparseable timestamps with the two fallback formats."""
    store = Store.fresh(spark)
    clean_and_quarantine(read_raw_records(spark, data_dir), store)
    return replay_timestamps(store)
