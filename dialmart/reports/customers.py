"""Customer reports: call activity, segment migration and cohort retention."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import timestamp_literal, epoch_seconds
from dialmart.functions.money import to_decimal, decimal_sum, revenue_segment
from dialmart.functions.outcomes import failed_calls
from dialmart.functions.signals import is_poor_signal
from dialmart.functions.towers import is_valid_tower
from dialmart.operators.fact import calendar_calls
from dialmart.rules import DEFAULT_CALENDAR, DEFAULT_YEAR, Calendar
from dialmart.schema import with_double_measures
from dialmart.sources.layout import prune_staging_partitions
from dialmart.sources.store import Store
from dialmart.sources.tables import read_staged_records

INACTIVE = "Inactive"


def get_customer_calls(
    records_df: DataFrame, customer_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one customer's records between ``start`` and ``end``, inclusive."""
    in_range = F.col("call_timestamp").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    pruned_df = prune_staging_partitions(records_df, start, end)
    return pruned_df.where((F.col("customer_id") == customer_id) & in_range)


def service_summary(
    records_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize each customer's activity, call quality, latest phone and most used tower.

    Intended for support agents. Ties for the phone and the tower are broken by the smallest value.
    """
    call_ts = F.col("call_timestamp")
    phone = F.col("phone_number")
    phone_by_recency = F.when(
        phone.isNotNull(), F.struct(-epoch_seconds(call_ts), phone)
    )
    tower_by_usage = F.when(is_valid_tower(), F.struct(-F.col("calls"), "tower_id"))
    return (
        calendar_calls(records_df, calendar)
        .groupBy("customer_id", "tower_id")
        .agg(
            F.count("*").alias("calls"),
            failed_calls().alias("failed_calls"),
            F.count_if(is_poor_signal()).alias("poor_signal_calls"),
            F.min(call_ts).alias("first_call"),
            F.max(call_ts).alias("last_call"),
            F.min(phone_by_recency).alias("latest"),
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("calls", "failed_calls", "poor_signal_calls")
            ),
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.min("latest")["phone_number"].alias("latest_phone"),
            F.min(tower_by_usage)["tower_id"].alias("usual_tower"),
        )
    )


def monthly_migration(records_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count customers per segment transition between consecutive months."""
    month = F.col("month_num")

    def get_segment(month: Column) -> Column:
        return F.coalesce(F.try_element_at("segments", month), F.lit(INACTIVE))

    return (
        calendar_calls(records_df, Calendar.of_year(year))
        .groupBy("customer_id", F.month("call_timestamp").alias("month_num"))
        .agg(revenue_segment(decimal_sum(), F.count(to_decimal())).alias("segment"))
        # The collected list is bounded at 12 entries per customer.
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "segment"))).alias(
                "segments"
            )
        )
        .withColumn("month_num", F.explode(F.sequence(F.lit(2), F.lit(12))))
        .withColumns(
            {"from_type": get_segment(month - 1), "to_type": get_segment(month)}
        )
        .groupBy(month, "from_type", "to_type")
        .agg(F.count("*").alias("customers"))
        .where((F.col("from_type") != INACTIVE) | (F.col("to_type") != INACTIVE))
    )


def cohort_retention(records_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first call.

    Each customer's active months are encoded as a bitmask, so the records are shuffled only once.
    """
    return (
        calendar_calls(records_df, Calendar.of_year(year))
        .groupBy("customer_id")
        .agg(
            F.month(F.min("call_timestamp")).alias("cohort_month"),
            F.bit_or(F.expr("1 << month(call_timestamp)")).alias("active_months"),
        )
        .withColumn("month_num", F.explode(F.sequence("cohort_month", F.lit(12))))
        .groupBy("cohort_month", "month_num")
        .agg(
            F.count("*").alias("cohort_size"),
            F.sum(F.getbit("active_months", "month_num")).alias("active_customers"),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def customer_calls_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer CU000544's records from 2024-04-01 00:00 to 2024-04-30 00:00, inclusive."""
    records_df = read_staged_records(spark, data_dir)
    calls_df = get_customer_calls(
        records_df, "CU000544", datetime(2024, 4, 1), datetime(2024, 4, 30)
    )
    return with_double_measures(calls_df)


def customer_service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the service summary as ``reports.customer_service_dashboard``, and return it."""
    summary_df = service_summary(read_staged_records(spark, data_dir))
    return Store.fresh(spark, in_catalog=True).save(
        "reports.customer_service_dashboard", summary_df
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month customer migration between segments."""
    return monthly_migration(read_staged_records(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly customer cohort."""
    return cohort_retention(read_staged_records(spark, data_dir))
