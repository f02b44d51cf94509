"""Incremental updates to stored tables between full loads.

Each job reads a table and publishes its next version as a new release. Jobs are idempotent, and
a failed job leaves the previous version in place.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.operators import constraints, dimensions, enrichment, merges, validation
from dialmart.operators.constraints import KeyConstraint
from dialmart.operators.lookup import semi_join, anti_join
from dialmart.plans.etl import STAGING_TABLE
from dialmart.plans.warehouse import with_usage
from dialmart.rules import (
    DEFAULT_CALENDAR,
    DEFAULT_RULES,
    FIXED_RUN_TIME,
    STRICT_RULES,
    Calendar,
)
from dialmart.schema import RECORD_COLUMNS, with_double_measures
from dialmart.scratch import checkpoint, scratch_tables
from dialmart.sources.layout import (
    PERIOD_KEY,
    collect_partition_values,
    filter_staged_by_dates,
    with_month_partition,
    write_staging,
)
from dialmart.sources.store import MissingTableError, Release, Store, TableVersion
from dialmart.sources.tables import (
    read_feed_deliveries,
    read_table,
    select_record_columns,
    read_staged_records,
)

UNMATCHED_TABLE = "quarantine.deliveries_without_call_id"
MERGED_CALLS_TABLE = "reports.merged_calls"
DAILY_TOTALS_TABLE = "reports.daily_totals"


def stage_records(
    records: DataFrame, store: Store, table: str = STAGING_TABLE
) -> DataFrame:
    """Publish already-clean records as the staging table."""
    with store.release() as release:
        return write_staging(
            release, table, with_double_measures(select_record_columns(records))
        )


def merge_feed(feed: DataFrame, store: Store, table: str = STAGING_TABLE) -> DataFrame:
    """Upsert a feed into the staging table, and return the table with each row's ``merge_action``.

    A call's latest delivery replaces all staged rows with its id, and deliveries without an id
    are quarantined. Affected month partitions are found from ``call_id`` alone, and only those are
    rewritten. Their rows are shuffled only if there are too many updated ids to broadcast.
    """
    with scratch_tables(store.spark) as materialize, store.release() as release:
        base_version = store.version(table)
        staged = store.read(table, base_version)
        quarantine_unmatched(feed, release)
        latest = merges.get_latest_deliveries(feed).select(*RECORD_COLUMNS)
        incoming = materialize(
            _conform_to_staging(latest, staged, base_version).hint(
                "rebalance", PERIOD_KEY
            )
        )
        existing_ids = staged.select("call_id", PERIOD_KEY)
        replaced = materialize(semi_join(existing_ids, incoming, "call_id").distinct())

        affected_partitions = collect_partition_values(incoming, replaced)
        unchanged = anti_join(
            staged.where(F.col(PERIOD_KEY).isin(affected_partitions)),
            replaced,
            "call_id",
        )
        write_staging(release, table, unchanged.union(incoming))
        merged = release.keep_partitions(table, base_version, but=affected_partitions)

        matched_ids = replaced.select("call_id", F.lit(True).alias("known")).distinct()
        actions = merges.merge_actions(
            incoming.join(matched_ids, "call_id", "left"), F.isnull("known")
        )
        actions = release.write(MERGED_CALLS_TABLE, actions)
    return merges.with_merge_actions(merged.drop(PERIOD_KEY), actions)


def quarantine_unmatched(feed: DataFrame, release: Release) -> None:
    """Quarantine deliveries with a null ``call_id``, deduplicating against earlier feeds."""
    unmatched = select_record_columns(feed, "delivery_id", "received_at").where(
        F.isnull("call_id")
    )
    if release.store.holds(UNMATCHED_TABLE):
        unmatched = release.store.load(UNMATCHED_TABLE).union(unmatched).distinct()
    release.write(UNMATCHED_TABLE, unmatched)


def _conform_to_staging(
    records: DataFrame, staged: DataFrame, version: TableVersion
) -> DataFrame:
    """Conform records to the staging table's schema.

    If the load added derived columns, they are computed with the same rules and revenue threshold,
    so the high-value flag stays consistent across all rows until the next load.
    """
    if "revenue_threshold" in version.notes:
        rules = (
            STRICT_RULES
            if STRICT_RULES.high_value_column in staged.columns
            else DEFAULT_RULES
        )
        validated = validation.validate(records)
        records = enrichment.enrich(
            validated, version.notes["revenue_threshold"], rules
        )
    return with_month_partition(records).select(
        *(F.col(name).cast(dtype) for name, dtype in staged.dtypes)
    )


def update_customers(
    history: DataFrame,
    records: DataFrame,
    store: Store,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the customer dimension with new versions of changed customers (SCD Type 2)."""
    merged = merges.merge_customer_history(history, records, run_time or datetime.now())
    return store.save("dim.customer", merged)


def update_towers(
    existing_towers: DataFrame, records: DataFrame, store: Store
) -> DataFrame:
    """Publish the tower dimension with newly seen towers, and return it with ``is_new``."""
    merged = merges.merge_towers(existing_towers, records)
    with store.release() as release:
        towers = release.write("dim.tower", merged.drop("is_new"))
        primary_key = KeyConstraint("tower_sk", towers, ["tower_sk"], primary=True)
        constraints.require_keys(
            [primary_key, KeyConstraint("tower_id", towers, ["tower_id"])]
        )
    return merged


def restate_daily_totals(staged: DataFrame, feed: DataFrame, store: Store) -> DataFrame:
    """Restate the stored totals for days affected by a feed, and return the old and new values.

    Run this before the feed is merged into ``staged``. The first run stores totals for all days.
    Later runs recompute only the affected days, from scratch, so a rerun can't double-count.
    """
    try:
        totals = store.load(DAILY_TOTALS_TABLE)
    except MissingTableError:
        totals = store.save(DAILY_TOTALS_TABLE, merges.daily_totals(staged))
    deltas = checkpoint(merges.compute_daily_deltas(staged, feed))
    previous_totals = merges.daily_totals(filter_staged_by_dates(staged, deltas))
    restated = checkpoint(merges.compute_restated_totals(previous_totals, deltas))
    store.save(DAILY_TOTALS_TABLE, merges.upsert_daily_totals(totals, restated))
    return restated.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("revenue_before", "revenue_after")
        }
    )


def update_holidays(holidays: DataFrame, store: Store) -> DataFrame:
    """Publish the stored date dimension with its holiday flag set from ``holidays``."""
    return store.save(
        "dim.date", merges.mark_holidays(store.load("dim.date"), holidays)
    )


def holiday_traffic(
    dates: DataFrame, records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each holiday's traffic with the non-holiday average for the same weekday."""
    non_holiday_calls = F.when(~F.col("is_holiday"), F.col("calls"))
    return (
        with_usage(dates, records, "date_sk", calendar)
        .withColumn(
            "usual_calls",
            F.avg(non_holiday_calls).over(Window.partitionBy("day_of_week")),
        )
        .where("is_holiday")
        .select("date_sk", "day_name", "calls", "revenue", "usual_calls")
    )


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged records, merge the feed into them, and return the merged table."""
    store = Store.fresh(spark)
    stage_records(read_staged_records(spark, data_dir), store)
    return merge_feed(read_feed_deliveries(spark, data_dir), store)


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged records into the customer history, and return all versions."""
    history = read_table(spark, data_dir, "customer_history")
    records = read_staged_records(spark, data_dir)
    merged = update_customers(history, records, Store.fresh(spark), FIXED_RUN_TIME)
    return merged.withColumn(
        "total_revenue", F.col("total_revenue").cast("double")
    ).drop("created_date")


def tower_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new towers from the feed into the tower dimension."""
    existing_towers = read_table(spark, data_dir, "known_towers")
    return update_towers(
        existing_towers, read_feed_deliveries(spark, data_dir), Store.fresh(spark)
    )


def late_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily totals of the staged records, and restate the days affected by the feed."""
    staged = read_staged_records(spark, data_dir)
    feed = read_feed_deliveries(spark, data_dir)
    return restate_daily_totals(staged, feed, Store.fresh(spark))


def holiday_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the date dimension, flag holidays, and compare their traffic with non-holidays."""
    store = Store.fresh(spark)
    store.save(
        "dim.date", dimensions.date_dimension(spark, DEFAULT_CALENDAR, FIXED_RUN_TIME)
    )
    dates = update_holidays(read_table(spark, data_dir, "holidays"), store)
    return holiday_traffic(dates, read_staged_records(spark, data_dir))
