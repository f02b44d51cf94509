"""The seven dimensions of the star schema.

Five are derived from all staged records, with no date filter. Their surrogate keys start at 1
and follow the code-point order of the natural key, so rebuilds are deterministic. The time and
date dimensions are generated.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions import clock
from dialmart.functions.money import to_decimal, decimal_sum, revenue_segment
from dialmart.functions.phones import is_valid_phone
from dialmart.functions.towers import folded_tower, tower_status
from dialmart.operators.ordered import number_rows
from dialmart.rules import Calendar

OPEN_END_DATE = date(9999, 12, 31)


def call_type_dimension(records: DataFrame) -> DataFrame:
    """Build the call type dimension: one row per call type, with its call count."""
    return _build_category_dimension(records, "call_type", "total_calls")


def network_type_dimension(records: DataFrame) -> DataFrame:
    """Build the network type dimension: one row per network type, with its call count."""
    return _build_category_dimension(records, "network_type", "count")


def aggregate_customer_metrics(records: DataFrame) -> DataFrame:
    """Compute each customer's segment, call count, exact revenue and distinct phone count."""
    phone_metrics = (
        records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "phone_number")
        .agg(
            F.count("*").alias("calls"),
            decimal_sum().alias("revenue"),
            F.count(to_decimal()).alias("rated_calls"),
        )
    )
    return phone_metrics.groupBy("customer_id").agg(
        revenue_segment(F.sum("revenue"), F.sum("rated_calls")).alias("customer_type"),
        F.sum("calls").alias("total_calls"),
        F.sum("revenue").alias("total_revenue"),
        F.count("phone_number").alias("phone_count"),
    )


def scd_validity_columns(run_time: datetime) -> dict[str, Column]:
    """Return the SCD Type 2 validity columns for a customer version effective from this run."""
    return {
        "effective_date": F.lit(run_time.date()),
        "expiry_date": F.lit(OPEN_END_DATE),
        "is_current": F.lit(True),
        "created_date": clock.timestamp_literal(run_time),
    }


def customer_dimension(records: DataFrame, run_time: datetime) -> DataFrame:
    """Build the customer dimension: one current version per customer, with segment and totals."""
    return number_rows(
        aggregate_customer_metrics(records), ["customer_id"], "customer_sk"
    ).withColumns(
        {
            "total_revenue": F.col("total_revenue").cast("double"),
            **scd_validity_columns(run_time),
        }
    )


def get_distinct_tower_ids(records: DataFrame) -> DataFrame:
    """Return the distinct tower IDs, mapping missing and invalid IDs to ``UNKNOWN``."""
    return records.select(folded_tower().alias("tower_id")).distinct()


def build_tower_members(tower_ids: DataFrame, first_key: int = 1) -> DataFrame:
    """Build tower dimension rows from distinct tower IDs."""
    towers = number_rows(tower_ids, ["tower_id"], "tower_sk", start=first_key)
    return towers.withColumn("tower_status", tower_status())


def tower_dimension(records: DataFrame) -> DataFrame:
    """Build one row per tower, including ``UNKNOWN`` (needs repair) only if a record maps to it."""
    return build_tower_members(get_distinct_tower_ids(records))


def phone_dimension(records: DataFrame) -> DataFrame:
    """Build the phone dimension: one row per number, valid or not, across all customers."""
    phones = (
        records.where(F.col("phone_number").isNotNull())
        .groupBy("phone_number")
        .agg(
            is_valid_phone().alias("phone_valid"),
            F.count("*").alias("total_calls_from_phone"),
            decimal_sum().cast("double").alias("total_revenue_from_phone"),
        )
    )
    return number_rows(phones, ["phone_number"], "phone_sk")


def time_dimension(spark: SparkSession) -> DataFrame:
    """Generate the time dimension: one row per hour of the day."""
    hour = F.col("id").cast("int")
    return spark.range(24, numPartitions=1).select(
        hour.alias("time_sk"),
        F.format_string("%02d:00:00", hour).alias("time_value"),
        hour.alias("hour_24"),
        ((hour + 11) % 12 + 1).alias("hour_12"),
        F.when(hour < 12, "AM").otherwise("PM").alias("am_pm"),
        clock.day_period(hour).alias("time_period"),
        hour.between(*clock.BUSINESS_HOURS).alias("is_business_hours"),
    )


def date_dimension(
    spark: SparkSession, calendar: Calendar, run_time: datetime
) -> DataFrame:
    """Generate one row per calendar day, with Sunday as day 0, ISO weeks and no holidays set."""
    day = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return spark.range(calendar.day_count, numPartitions=1).select(
        clock.date_key(day).alias("date_sk"),
        day.alias("full_date"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        clock.day_name(day).alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month_num"),
        clock.month_name(day).alias("month_name"),
        F.quarter(day).alias("quarter_num"),
        F.year(day).alias("year_num"),
        clock.is_weekend(day).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.year(day).alias("fiscal_year"),
        F.quarter(day).alias("fiscal_quarter"),
        clock.timestamp_literal(run_time).alias("created_date"),
    )


def _build_category_dimension(
    records: DataFrame, column: str, count_column: str
) -> DataFrame:
    category_counts = (
        records.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_column))
    )
    return number_rows(category_counts, [column], f"{column}_sk")
