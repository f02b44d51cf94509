"""Incremental updates to stored tables, without a full rebuild. Every merge is idempotent."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.money import to_decimal, decimal_sum
from dialmart.functions.text import is_true
from dialmart.operators import dimensions
from dialmart.operators.copies import with_file_salt
from dialmart.operators.lookup import lookup, semi_join
from dialmart.operators.ordered import number_rows
from dialmart.scratch import checkpoint

DELIVERY_ORDER = ("received_at", "delivery_id")


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery for each call, breaking ties by highest ``delivery_id``.

    Deliveries with a null ``call_id`` can't be matched to a call and are dropped.
    """
    payload_columns = [
        name for name in feed.columns if name not in ("call_id", *DELIVERY_ORDER)
    ]
    return (
        feed.where(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(F.max(F.struct(*DELIVERY_ORDER, *payload_columns)).alias("latest"))
        .select("call_id", "latest.*")
    )


def merge_actions(calls: DataFrame, is_new: Column) -> DataFrame:
    """Return each merged ``call_id`` with its ``merge_action``."""
    action = F.when(is_new, "inserted").otherwise("updated")
    return calls.select("call_id", action.alias("merge_action"))


def with_merge_actions(merged: DataFrame, actions: DataFrame) -> DataFrame:
    """Add each merged row's ``merge_action``: ``kept``, ``updated`` or ``inserted``."""
    action = F.coalesce("merge_action", F.lit("kept")).alias("merge_action")
    return lookup(with_file_salt(merged), actions, "call_id").select(
        *merged.columns, action
    )


def daily_totals(records: DataFrame) -> DataFrame:
    """Aggregate call count and exact revenue by ``call_date``, excluding null timestamps."""
    revenue = F.coalesce(decimal_sum(), to_decimal(F.lit(0)))
    return (
        records.where(F.col("call_timestamp").isNotNull())
        .groupBy(F.to_date("call_timestamp").alias("call_date"))
        .agg(F.count("*").alias("calls"), revenue.alias("revenue"))
    )


def compute_daily_deltas(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute a feed's net change to ``daily_totals`` for each day that gains or loses a record."""
    required_columns = ("call_id", "call_timestamp", "revenue_naira")
    latest_deliveries = checkpoint(
        get_latest_deliveries(feed.select(*DELIVERY_ORDER, *required_columns)).select(
            *required_columns
        )
    )
    superseded_totals = daily_totals(
        semi_join(staged.select(*required_columns), latest_deliveries, "call_id")
    )
    return (
        daily_totals(latest_deliveries)
        .union(
            superseded_totals.select("call_date", -F.col("calls"), -F.col("revenue"))
        )
        .groupBy("call_date")
        .agg(F.sum("calls").alias("more_calls"), F.sum("revenue").alias("more_revenue"))
    )


def compute_restated_totals(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each affected day's call count and revenue before and after applying ``deltas``."""
    calls = F.zeroifnull("calls")
    revenue = F.zeroifnull("revenue")
    return deltas.join(totals, "call_date", "left").select(
        "call_date",
        calls.alias("calls_before"),
        (calls + F.col("more_calls")).alias("calls_after"),
        revenue.alias("revenue_before"),
        (revenue + F.col("more_revenue")).alias("revenue_after"),
    )


def upsert_daily_totals(totals: DataFrame, restated: DataFrame) -> DataFrame:
    """Upsert the restated days into the stored daily totals, leaving other days unchanged."""
    updates = restated.select(
        "call_date",
        F.col("calls_after").alias("calls"),
        F.col("revenue_after").alias("revenue"),
    )
    return totals.join(updates, "call_date", "left_anti").unionByName(updates)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return each customer's latest current version, breaking ties by highest surrogate key."""
    version = F.struct("effective_date", "customer_sk", "customer_type", "phone_count")
    return (
        history.where("is_current")
        .groupBy("customer_id")
        .agg(F.max(version).alias("live"))
        .select("customer_id", "live.*")
    )


def merge_customer_history(
    history: DataFrame, records: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply an SCD Type 2 merge to the customer dimension.

    A customer who is new, or whose segment or phone count has changed, gets a new version with a
    new surrogate key. The previous version is expired, as are any duplicate current versions.
    """
    current_versions = checkpoint(get_current_versions(history))
    changed_customers = dimensions.aggregate_customer_metrics(records).join(
        current_versions, ["customer_id", "customer_type", "phone_count"], "left_anti"
    )
    new_versions = number_rows(
        changed_customers,
        ["customer_id"],
        "customer_sk",
        start=next_key(history, "customer_sk"),
    ).withColumns(dimensions.scd_validity_columns(run_time))
    unchanged_keys = current_versions.join(
        new_versions, "customer_id", "left_anti"
    ).select("customer_sk", F.lit(True).alias("stays"))
    should_expire = F.col("is_current") & ~is_true("stays")
    updated_history = history.join(unchanged_keys, "customer_sk", "left").withColumns(
        {
            "expiry_date": F.when(should_expire, F.lit(run_time.date())).otherwise(
                F.col("expiry_date")
            ),
            "is_current": is_true("stays"),
        }
    )
    target_columns = [F.col(name).cast(dtype) for name, dtype in history.dtypes]
    return updated_history.select(*target_columns).union(
        new_versions.select(*target_columns)
    )


def merge_towers(existing_towers: DataFrame, records: DataFrame) -> DataFrame:
    """Append new towers to the dimension, flagged ``is_new``. Existing keys are preserved."""
    new_ids = dimensions.get_distinct_tower_ids(records).join(
        existing_towers, "tower_id", "left_anti"
    )
    new_towers = dimensions.build_tower_members(
        new_ids, next_key(existing_towers, "tower_sk")
    )
    return existing_towers.withColumn("is_new", F.lit(False)).unionByName(
        new_towers.withColumn("is_new", F.lit(True))
    )


def mark_holidays(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``is_holiday`` in the date dimension: true for ``holidays``, false for all other days."""
    holiday_flags = holidays.select(
        F.col("holiday_date").alias("full_date"), F.lit(True).alias("listed")
    )
    return (
        dates.join(holiday_flags.distinct(), "full_date", "left")
        .withColumn("is_holiday", is_true("listed"))
        .select(*dates.columns)
    )


def next_key(table: DataFrame, key: str) -> int:
    return (table.agg(F.max(key)).first()[0] or 0) + 1
