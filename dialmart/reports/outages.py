"""Tower outage detection from hourly call aggregates, and the resulting customer impact."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions.clock import (
    add_seconds,
    epoch_seconds,
    truncate_to_hour,
    seconds_between,
)
from dialmart.functions.money import decimal_sum, amount_or_zero
from dialmart.functions.outcomes import failed_calls
from dialmart.functions.text import is_true
from dialmart.functions.towers import is_valid_tower
from dialmart.operators.lookup import broadcast_if_small, semi_join
from dialmart.operators.ordered import SortedGroups
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

_HOUR_SECONDS = 3600
_OUTAGE_KEY = ("tower_id", "outage_start")


class OutageRule(NamedTuple):
    """Thresholds for outage detection.

    Attributes:
        times_usual: An hour with at least one failure is flagged as bad if its failure rate is at
            least this multiple of the tower's baseline, the failure rate on all other days.
        longest_step_hours: Maximum number of hours between the starts of two bad hours in the same
            outage. They are merged only if the tower has no calls between them.
        fewest_failures: Minimum number of failed calls for an outage to be reported.
    """

    times_usual: float = 4
    longest_step_hours: int = 6
    fewest_failures: int = 5


DEFAULT_OUTAGE_RULE = OutageRule()


def outage_hours(
    records: DataFrame, rule: OutageRule = DEFAULT_OUTAGE_RULE
) -> DataFrame:
    """Return each outage's bad hours. Window partitions are bounded by one tower's hourly rows."""
    calls = F.col("calls")
    failed = F.col("failed_calls")
    hour = F.col("hour_start")
    tower_window = Window.partitionBy("tower_id")
    day_window = Window.partitionBy("tower_id", F.to_date(hour))
    ordered_window = tower_window.orderBy(hour)

    def sum_other_days(count: Column) -> Column:
        return (F.sum(count).over(tower_window) - F.sum(count).over(day_window)).cast(
            "decimal(18,0)"
        )

    baseline_calls = F.col("other_calls")
    baseline_failed = F.col("other_failed")
    meets_threshold = (
        failed * baseline_calls
        >= Decimal(str(rule.times_usual)) * baseline_failed * calls
    )
    gap_seconds = seconds_between(
        F.lag(F.when(F.col("is_bad"), hour)).over(ordered_window), hour
    )
    is_outage_start = ~is_true(gap_seconds <= rule.longest_step_hours * _HOUR_SECONDS)
    return (
        records.where(is_valid_tower() & F.col("call_timestamp").isNotNull())
        .groupBy("tower_id", truncate_to_hour("call_timestamp").alias("hour_start"))
        .agg(F.count("*").alias("calls"), failed_calls().alias("failed_calls"))
        .withColumns(
            {
                "other_calls": sum_other_days(calls),
                "other_failed": sum_other_days(failed),
            }
        )
        .withColumn("is_bad", (failed > 0) & (baseline_calls > 0) & meets_threshold)
        .withColumn("opening", F.when(is_outage_start, hour))
        .where("is_bad")
        .withColumn("outage_start", F.max("opening").over(ordered_window))
        .withColumn("failures", F.sum(failed).over(Window.partitionBy(*_OUTAGE_KEY)))
        .where(F.col("failures") >= rule.fewest_failures)
        .withColumn("usual_rate", baseline_failed.cast("double") / baseline_calls)
        .select(*_OUTAGE_KEY, hour, calls, failed, "usual_rate")
    )


def outages(records: DataFrame, rule: OutageRule = DEFAULT_OUTAGE_RULE) -> DataFrame:
    """Return the periods in which a tower's failure rate was far above its rate on other days."""
    calls = F.sum("calls")
    failed = F.sum("failed_calls")
    return (
        outage_hours(records, rule)
        .groupBy(*_OUTAGE_KEY)
        .agg(
            add_seconds(F.max("hour_start"), F.lit(_HOUR_SECONDS)).alias("outage_end"),
            F.count("*").alias("bad_hours"),
            calls.alias("calls"),
            failed.alias("failed_calls"),
            (failed / calls).alias("failure_rate"),
            F.min_by("usual_rate", "hour_start").alias("usual_rate"),
        )
    )


def affected_customers(
    records: DataFrame, rule: OutageRule = DEFAULT_OUTAGE_RULE
) -> DataFrame:
    """Return failed calls, their charges and the next successful call time per outage and customer.

    An outage has no calls outside its bad hours, so an equi-join on tower and hour is sufficient.
    """
    call_time = F.col("call_timestamp")
    bad_hours = checkpoint(
        outage_hours(records, rule).select(*_OUTAGE_KEY, "hour_start")
    )
    failures = records.where(~F.col("call_success") & F.col("customer_id").isNotNull())
    affected = checkpoint(
        failures.groupBy(
            "tower_id", truncate_to_hour(call_time).alias("hour_start"), "customer_id"
        )
        .agg(F.count("*"), F.min(call_time), F.max(call_time), decimal_sum())
        .toDF(
            "tower_id", "hour_start", "customer_id", "calls", "first", "last", "charged"
        )
        .join(broadcast_if_small(bad_hours), ["tower_id", "hour_start"])
        .groupBy(*_OUTAGE_KEY, "customer_id")
        .agg(
            F.sum("calls").alias("failed_calls"),
            F.min("first").alias("first_failure"),
            F.max("last").alias("last_failure"),
            amount_or_zero(F.sum("charged")).alias("charged"),
        )
    )
    return _with_next_success(affected, records)


def _with_next_success(affected: DataFrame, records: DataFrame) -> DataFrame:
    """Add each customer's ``next_success`` time, using a running max in reverse time order."""
    call_time = F.col("call_timestamp")
    successful_calls = records.where(
        F.col("call_success") & call_time.isNotNull()
    ).select("customer_id", call_time)
    success_times = semi_join(successful_calls, affected, "customer_id").distinct()
    combined = affected.unionByName(success_times, allowMissingColumns=True)
    negated_epoch = -epoch_seconds(F.coalesce(call_time, "last_failure"))
    events = checkpoint(
        combined.withColumns(
            {"ago": negated_epoch, "is_success": call_time.isNotNull()}
        )
    )
    sorted_events = (
        SortedGroups.of(
            events, ["customer_id"], ["ago", "is_success"], keys_like=events
        )
        .with_column("success", F.when(F.col("is_success"), F.struct("ago", call_time)))
        .with_running_max("next", "success")
    )
    next_success = F.col("next.call_timestamp").alias("next_success")
    return sorted_events.rows.where(~F.col("is_success")).select(
        *affected.columns, next_success
    )


def tower_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all outages detected in the staged records."""
    return outages(read_staged_records(spark, data_dir))


def outage_customer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a failed call during an outage, for customer service to follow up."""
    return affected_customers(read_staged_records(spark, data_dir))
