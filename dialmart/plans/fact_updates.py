"""Incremental warehouse updates that preserve existing surrogate keys.

Both jobs add any missing dimension members, rewrite only the affected fact partitions, verify
all keys and publish in a single release. Both are idempotent.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.towers import folded_tower
from dialmart.operators import dimensions, merges
from dialmart.operators.fact import (
    CALL_INDEX_TABLE,
    FACT_COLUMNS,
    FACT_TABLE,
    RECORD_DIMENSIONS,
    build_call_facts,
    resolve_surrogate_keys,
)
from dialmart.operators.lookup import semi_join, anti_join
from dialmart.operators.ordered import number_rows
from dialmart.plans.maintenance import quarantine_unmatched
from dialmart.plans.warehouse import (
    WAREHOUSE_TABLES,
    get_calendar,
    get_dimension_builders,
    run_build,
    verify_keys,
)
from dialmart.rules import FIXED_RUN_TIME, Calendar
from dialmart.schema import RECORD_COLUMNS
from dialmart.scratch import Materialize, scratch_tables
from dialmart.session import run_concurrently
from dialmart.sources.layout import (
    PERIOD_KEY,
    PartitionGranularity,
    collect_partition_values,
    write_call_list,
    write_fact,
)
from dialmart.sources.store import Release, Store
from dialmart.sources.tables import read_feed_deliveries, read_staged_records

MERGED_FACTS_TABLE = "reports.merged_facts"
EXTENDED_CALENDAR = Calendar(date(2023, 1, 1), date(2025, 12, 31))


def upsert_fact(
    feed: DataFrame, store: Store, run_time: datetime | None = None
) -> DataFrame:
    """Upsert a feed into the fact table, and return the table with each row's ``merge_action``.

    A call's latest delivery deletes all rows with its id. If it is in scope, one row is then
    inserted with the smallest deleted surrogate key, or a new key if there is none. Deliveries
    without an id are quarantined. Totals on existing dimension members are not recomputed.
    """
    with scratch_tables(store.spark) as materialize, store.release() as release:
        update = _WarehouseUpdate(release, materialize, run_time)
        quarantine_unmatched(feed, release)
        latest = materialize(merges.get_latest_deliveries(feed).select(*RECORD_COLUMNS))
        update.add_members(latest)

        existing_ids = update.facts.select("call_id", "call_sk", PERIOD_KEY)
        replaced = semi_join(existing_ids, latest, "call_id")
        min_key = F.min("call_sk").alias("call_sk")
        removed = materialize(replaced.groupBy("call_id", PERIOD_KEY).agg(min_key))
        calls = resolve_surrogate_keys(
            latest, update.members(), update.calendar, **update.keying
        )
        existing_keys = removed.groupBy("call_id").agg(min_key)
        calls = materialize(
            calls.select(*FACT_COLUMNS).join(existing_keys, "call_id", "left")
        )

        is_new = F.col("call_sk").isNull()
        inserted = number_rows(
            calls.where(is_new).drop("call_sk"),
            ["call_timestamp", "call_id"],
            "call_sk",
            start=merges.next_key(update.facts, "call_sk"),
            materialize=materialize,
        )
        update.change_facts(calls.where(~is_new).unionByName(inserted), removed)
        actions = release.write(MERGED_FACTS_TABLE, merges.merge_actions(calls, is_new))
    return merges.with_merge_actions(update.facts.drop(PERIOD_KEY), actions)


def extend_calendar(
    records: DataFrame,
    store: Store,
    calendar: Calendar,
    run_time: datetime | None = None,
) -> DataFrame:
    """Extend the stored calendar to cover ``calendar``, and return the backfilled fact rows.

    Staged ``records`` on the added dates get surrogate keys following the current maximum.
    """
    with scratch_tables(store.spark) as materialize, store.release() as release:
        update = _WarehouseUpdate(release, materialize, run_time)
        current = update.calendar
        first_key = merges.next_key(update.facts, "call_sk")
        extended = Calendar(
            min(current.first_day, calendar.first_day),
            max(current.last_day, calendar.last_day),
        )
        if extended != current:
            backfill = records.where(extended.covers() & ~current.covers())
            update.add_days(extended)
            update.add_members(backfill)
            facts = build_call_facts(
                backfill,
                update.members(),
                extended,
                **update.keying,
                materialize=materialize
            )
            numbered = facts.withColumn("call_sk", F.col("call_sk") + first_key - 1)
            update.change_facts(materialize(numbered), removed=update.facts.limit(0))
    return update.facts.where(F.col("call_sk") >= first_key).drop(PERIOD_KEY)


class _WarehouseUpdate:
    """A snapshot of the warehouse at the start of a release, plus the release's pending changes."""

    def __init__(
        self, release: Release, materialize: Materialize, run_time: datetime | None
    ) -> None:
        self._release = release
        self._park = materialize
        self._run_time = run_time or datetime.now()
        self._found = release.store.versions(WAREHOUSE_TABLES)
        self._tables = {
            name: release.store.read(name, self._found[name]) for name in self._found
        }
        build_options = self._found[FACT_TABLE].notes
        self._period = PartitionGranularity(build_options["period"])
        self.keying = {"fold_invalid_towers": build_options["fold_invalid_towers"]}
        self.calendar = get_calendar(self._tables)

    @property
    def facts(self) -> DataFrame:
        return self._tables[FACT_TABLE]

    def members(self) -> dict[str, DataFrame]:
        """Return the tables for surrogate key lookups, using each customer's current version."""
        current_key = F.max_by(
            "customer_sk", F.struct("is_current", "effective_date", "customer_sk")
        )
        versions = self._tables["dim.customer"].groupBy("customer_id")
        customers = self._park(versions.agg(current_key.alias("customer_sk")))
        return self._tables | {"dim.customer": customers}

    def add_days(self, calendar: Calendar) -> None:
        existing = self._tables["dim.date"]
        dates = dimensions.date_dimension(
            existing.sparkSession, calendar, self._run_time
        )
        self._extend("dim.date", dates.join(existing, "date_sk", "left_anti"))

    def add_members(self, records: DataFrame) -> None:
        """Insert missing dimension members, assigning the next surrogate keys in sorted order."""
        dimensions_by_table = {
            dimension.table: dimension for dimension in RECORD_DIMENSIONS
        }
        normalized = records.withColumn("tower_id", folded_tower())

        def add_missing_members(name: str) -> None:
            existing = self._tables[name]
            dimension = dimensions_by_table[name]
            unmatched = anti_join(normalized, existing, dimension.natural_key)
            members = get_dimension_builders(self._run_time)[name](unmatched)
            if not members.isEmpty():
                key = (
                    F.col(dimension.key) + merges.next_key(existing, dimension.key) - 1
                )
                self._extend(name, members.withColumn(dimension.key, key))

        run_concurrently(records.sparkSession, dimensions_by_table, add_missing_members)

    def change_facts(self, added: DataFrame, removed: DataFrame) -> None:
        """Rewrite the partitions containing ``added`` or ``removed`` calls, and verify all keys."""
        added = added.withColumn(PERIOD_KEY, self._period.of(F.col("date_sk")))
        affected_partitions = collect_partition_values(added, removed)
        is_affected = F.col(PERIOD_KEY).isin(affected_partitions)
        unchanged = anti_join(self.facts.where(is_affected), removed, "call_id")
        # Rebalance the few added rows, or every task would write a small file to every partition.
        rebalanced = added.select(*self.facts.columns).hint("rebalance", PERIOD_KEY)
        rewritten = write_fact(
            self._release, FACT_TABLE, rebalanced.unionByName(unchanged)
        )
        write_call_list(self._release, CALL_INDEX_TABLE, rewritten)
        for name in (FACT_TABLE, CALL_INDEX_TABLE):
            self._tables[name] = self._release.keep_partitions(
                name, self._found[name], affected_partitions
            )
        verify_keys(self._tables)

    def _extend(self, name: str, members: DataFrame) -> None:
        existing = self._tables[name]
        conformed = members.select(
            *(F.col(column).cast(dtype) for column, dtype in existing.dtypes)
        )
        self._tables[name] = self._release.write(name, existing.union(conformed))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with daily partitions, upsert the feed, and return the fact table."""
    store = Store.fresh(spark)
    run_build(
        read_staged_records(spark, data_dir),
        store,
        run_time=FIXED_RUN_TIME,
        period=PartitionGranularity.DAY,
    )
    return upsert_fact(read_feed_deliveries(spark, data_dir), store, FIXED_RUN_TIME)


def calendar_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2024 warehouse, extend it by a year each way, and return the backfilled calls."""
    store = Store.fresh(spark)
    records = read_staged_records(spark, data_dir)
    run_build(records, store, run_time=FIXED_RUN_TIME)
    return extend_calendar(records, store, EXTENDED_CALENDAR, FIXED_RUN_TIME)
