"""Physical layout of the staging and fact tables, optimized for data skipping.

Both are partitioned by period, and merges rewrite whole partitions. Staging files are sorted by
customer. Parquet has no indexes, so each fact key uses a suitable skipping strategy:

- date: partition pruning, and files that each cover a time range;
- call type, network type and hour: row-group and page statistics, as files are sorted by them;
- customer, phone and tower: a narrow secondary index table of calls sorted by each key.

None of these layouts requires a shuffle or depends on the table size.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.clock import epoch_day, month_key
from dialmart.functions.money import REVENUE
from dialmart.sources.store import Release

# Partition column, last in both tables: yyyymm or yyyymmdd, or 0 for rows without a date.
PERIOD_KEY = "period_sk"
INDEXED_KEYS = ("customer_sk", "phone_sk", "tower_sk")

_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.row.count.limit": "1000",
}


class PartitionGranularity(StrEnum):
    """Fact partition granularity. Daily partitions make merges cheaper but small tables slower."""

    MONTH = "month"
    DAY = "day"

    def of(self, date_sk: Column) -> Column:
        return (
            date_sk if self == PartitionGranularity.DAY else (date_sk / 100).cast("int")
        )


def with_month_partition(records: DataFrame) -> DataFrame:
    """Add the monthly ``PERIOD_KEY`` partition column used by staging tables."""
    return records.withColumn(PERIOD_KEY, F.zeroifnull(month_key("call_timestamp")))


def write_staging(
    release: Release,
    name: str,
    records: DataFrame,
    notes: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write records partitioned by month, sorted so a customer's calls span few Parquet pages."""
    sorted_df = with_month_partition(records).sortWithinPartitions(
        PERIOD_KEY, "customer_id"
    )
    return release.write(name, sorted_df, PERIOD_KEY, notes=notes)


def prune_staging_partitions(
    records: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Prune staging partitions outside a date range. Unpartitioned input is returned unchanged."""
    if PERIOD_KEY not in records.columns:
        return records
    return records.where(
        F.col(PERIOD_KEY).between(_month_key(start_date), _month_key(end_date))
    ).drop(PERIOD_KEY)


def filter_staged_by_dates(records: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter records to the ``call_date`` values in a small table, using pushdown predicates."""
    timestamp = F.col("call_timestamp")
    call_date = F.col("call_date")
    epoch_days, months = dates.agg(
        F.collect_set(epoch_day(call_date)), F.collect_set(month_key(call_date))
    ).first()
    if not epoch_days:
        return records.limit(0)
    if PERIOD_KEY in records.columns:
        records = records.where(F.col(PERIOD_KEY).isin(months))
    bounds = min(epoch_days), max(epoch_days) + 1
    start, end = (
        F.date_from_unix_date(F.lit(bound)).cast("timestamp_ntz") for bound in bounds
    )
    return records.where(
        (timestamp >= start) & (timestamp < end) & epoch_day(timestamp).isin(epoch_days)
    )


def write_fact(
    release: Release,
    name: str,
    facts: DataFrame,
    notes: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write fact rows, which must have ``call_sk`` assigned and ``PERIOD_KEY`` as the last column."""
    sort_columns = [PERIOD_KEY, "call_type_sk", "network_type_sk", "time_sk", "call_sk"]
    sorted_df = facts.sortWithinPartitions(*sort_columns)
    return release.write(name, sorted_df, PERIOD_KEY, _PARQUET_OPTIONS, notes)


def write_call_list(release: Release, name: str, facts: DataFrame) -> DataFrame:
    """Write an index of the stored facts' ``call_sk`` and revenue by each of ``INDEXED_KEYS``."""
    unpivoted = facts.unpivot(
        ["call_sk", REVENUE, PERIOD_KEY], list(INDEXED_KEYS), "key_name", "key"
    )
    sorted_df = (
        unpivoted.dropna(subset="key")
        .select("key_name", "key", "call_sk", REVENUE, PERIOD_KEY)
        .sortWithinPartitions(PERIOD_KEY, "key_name", "key")
    )
    return release.write(name, sorted_df, PERIOD_KEY, _PARQUET_OPTIONS)


def find_calls_by_key(
    facts: DataFrame, call_index: DataFrame, key: str, values: Sequence[int]
) -> DataFrame:
    """Return ``call_sk`` and revenue where ``key`` is in ``values``, using the index if possible."""
    if key in INDEXED_KEYS:
        calls = call_index.where(
            (F.col("key_name") == key) & F.col("key").isin(*values)
        )
    else:
        calls = facts.where(F.col(key).isin(*values))
    if key == "date_sk":
        periods = [
            granularity.of(F.lit(date_sk))
            for date_sk in values
            for granularity in PartitionGranularity
        ]
        calls = calls.where(F.col(PERIOD_KEY).isin(periods))
    return calls.select("call_sk", REVENUE)


def collect_partition_values(left: DataFrame, right: DataFrame) -> list[int]:
    """Collect the sorted, distinct partition values of both DataFrames (at most one per day)."""
    periods = left.select(PERIOD_KEY).union(right.select(PERIOD_KEY)).distinct()
    return sorted(period for period, in periods.collect())


def _month_key(day: date) -> int:
    return day.year * 100 + day.month
