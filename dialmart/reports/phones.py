"""Phone number reports: failure streaks, suspected cloning and shared numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.outcomes import failed_calls
from dialmart.functions.phones import is_valid_phone
from dialmart.operators.graph import connected_components
from dialmart.operators.lookup import lookup
from dialmart.operators.ordered import SortedGroups
from dialmart.reports.network import call_intervals, filter_timed_calls
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

MIN_STREAK_LENGTH = 3


def failure_streaks(
    records: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Return each phone's streaks of consecutive failed calls, with their recovery times.

    Streaks are keyed by the number of preceding successes (gaps and islands). On timestamp ties,
    failures count as earlier, so the success that ends a streak has the same key as the streak.
    """
    call_time = F.col("call_timestamp")
    failures = F.col("failures")
    success = F.col("success")
    calls = records.where(
        is_valid_phone() & call_time.isNotNull() & F.col("call_success").isNotNull()
    )
    outcomes_by_time = (
        calls.select("phone_number", call_time, "call_success", "call_id")
        .distinct()
        .groupBy("phone_number", call_time)
        .agg(
            failed_calls().alias("failures"),
            F.max("call_success").cast("int").alias("success"),
        )
    )
    failure_time = F.when(failures > 0, call_time)
    return (
        SortedGroups.of(
            outcomes_by_time, ["phone_number"], [call_time], keys_like=calls
        )
        .with_running_sum("successes", "success")
        .rows.groupBy("phone_number", (F.col("successes") - success).alias("run"))
        .agg(
            F.min(failure_time).alias("first_failure"),
            F.max(failure_time).alias("last_failure"),
            F.sum(failures).alias("failures"),
            F.max(F.when(success == 1, call_time)).alias("recovered_at"),
        )
        .where(failures >= min_length)
        .drop("run")
    )


def phones_with_cross_tower_overlap(records: DataFrame) -> DataFrame:
    """Return phones that start a call at one tower while they have an active call at another.

    To avoid a self-join, each phone's calls are sorted by start time and compared only with the
    preceding call that ends last. If the towers differ, the overlap lasts until either call ends,
    and every call that starts within it counts as overlapping.
    """
    start = F.col("start")
    calls = filter_timed_calls(records.where(is_valid_phone()))
    intervals = (
        call_intervals(calls)
        .groupBy("phone_number", start, "tower_id")
        .agg(F.count("*").alias("calls"), F.max("end").alias("end"))
        .select(
            "phone_number", start, "calls", F.struct("end", "tower_id").alias("call")
        )
    )
    is_different_tower = F.col("longest.tower_id") != F.col("call.tower_id")
    sorted_intervals = (
        SortedGroups.of(intervals, ["phone_number"], [start], keys_like=calls)
        .with_max_before("longest", "call")
        .with_column(
            "both_until", F.when(is_different_tower, F.least("call.end", "longest.end"))
        )
        .with_running_max("split_until", "both_until")
    )
    is_overlapping = start < F.col("split_until")
    return (
        sorted_intervals.rows.groupBy("phone_number")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(F.when(is_overlapping, F.col("calls"))).alias("overlapping_calls"),
            F.min(F.when(is_overlapping, start)).alias("first_overlap"),
        )
        .where(F.col("overlapping_calls") > 0)
    )


def phones_of_several_customers(records: DataFrame) -> DataFrame:
    """Return valid numbers used by more than one customer, with each customer's usage period."""
    usage = checkpoint(
        records.where(F.col("customer_id").isNotNull() & is_valid_phone())
        .groupBy("phone_number", "customer_id")
        .agg(
            F.count("*").alias("calls"),
            F.min("call_timestamp").alias("first_call"),
            F.max("call_timestamp").alias("last_call"),
        )
    )
    is_shared = F.col("customers") > 1
    shared_numbers = (
        usage.groupBy("phone_number")
        .agg(F.count("*").alias("customers"))
        .where(is_shared)
    )
    return (
        lookup(usage, checkpoint(shared_numbers), "phone_number")
        .where(is_shared)
        .select(
            "phone_number",
            "customer_id",
            "customers",
            "calls",
            "first_call",
            "last_call",
        )
    )


def linked_accounts(records: DataFrame) -> DataFrame:
    """Assign each customer to a connected component of accounts linked by shared valid numbers.

    Each user of a number is linked only to the user with the lowest customer ID, so the edge
    count is linear rather than quadratic in the accounts that share the number.
    """
    phone = F.col("phone_number")
    customer = F.col("customer_id")
    customer_phones = checkpoint(
        records.where(customer.isNotNull())
        .select(customer, F.when(is_valid_phone(), phone).alias("phone_number"))
        .distinct()
    )
    valid_pairs = customer_phones.where(phone.isNotNull())
    shared_numbers = (
        valid_pairs.groupBy(phone)
        .agg(F.min(customer).alias("first_user"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = lookup(valid_pairs, checkpoint(shared_numbers), "phone_number").select(
        customer, "first_user"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = (
        customer_phones.select(customer)
        .distinct()
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", customer))
    )
    return lookup(
        customer_groups, checkpoint(group_sizes), "group_id", keys_like=components
    ).select(
        customer, "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def failed_call_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phones with three or more consecutive failed calls, and their recovery times."""
    return failure_streaks(read_staged_records(spark, data_dir))


def overlapping_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phones with concurrent calls at two towers, a sign of cloning or double billing."""
    return phones_with_cross_tower_overlap(read_staged_records(spark, data_dir))


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers used by more than one customer."""
    return phones_of_several_customers(read_staged_records(spark, data_dir))


def customer_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared phone numbers."""
    return linked_accounts(read_staged_records(spark, data_dir))
