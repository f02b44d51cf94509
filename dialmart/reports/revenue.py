"""Revenue reports for finance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions.clock import month_key, month_label, month_name
from dialmart.functions.money import (
    REVENUE,
    to_decimal,
    decimal_sum,
    amount_or_zero,
    revenue_segment,
    sum_or_zero,
)
from dialmart.operators.enrichment import is_high_value, revenue_threshold
from dialmart.operators.fact import calendar_calls
from dialmart.operators.ordered import SortedGroups
from dialmart.operators.quantiles import quantile
from dialmart.rules import (
    DEFAULT_CALENDAR,
    DEFAULT_RULES,
    DEFAULT_YEAR,
    Calendar,
    Rules,
)
from dialmart.scratch import checkpoint
from dialmart.sources.store import Store
from dialmart.sources.tables import read_table, read_staged_records

APRIL = 4
TOP_CUSTOMERS = 10
TREND_DAYS = 7
TOTAL_LABEL = "ALL"


def top_customers_by_revenue(totals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` customers by revenue.

    Nulls sort first because customers with no rated calls need attention ahead of the ranking.
    """
    return (
        totals.orderBy(F.desc_nulls_first("revenue"), "customer_id")
        .limit(top_n)
        .select("customer_id", "month_name", "calls", F.col("revenue").cast("double"))
    )


def top_customers_of_month(
    records: DataFrame,
    year: int = DEFAULT_YEAR,
    month: int = APRIL,
    top_n: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Return the customers with the highest revenue in one month, with their call counts."""
    calendar = Calendar.of_months(year, month)
    totals = (
        calendar_calls(records, calendar)
        .groupBy("customer_id")
        .agg(F.count("*").alias("calls"), decimal_sum().alias("revenue"))
        .withColumn("month_name", month_name(F.lit(calendar.first_day)))
    )
    return top_customers_by_revenue(totals, top_n)


def monthly_top_customers(
    records: DataFrame, year: int = DEFAULT_YEAR, top_n: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each month's highest-revenue customers, with their share of monthly revenue.

    Spark applies the limit on ``place`` in each task before the window shuffle, so the final
    ranking for a month processes only a few candidates rather than all of its customers.
    """
    calls = calendar_calls(records, Calendar.of_year(year))
    month = F.month("call_timestamp").alias("month_num")
    rank_window = Window.partitionBy("month_num").orderBy(
        F.desc("revenue"), "customer_id"
    )
    top_customers = (
        calls.groupBy(month, "customer_id")
        .agg(F.count("*").alias("calls"), decimal_sum().alias("revenue"))
        .where(F.col("revenue").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    monthly_totals = calls.groupBy(month).agg(decimal_sum().alias("month_revenue"))
    return top_customers.join(F.broadcast(monthly_totals), "month_num").select(
        "month_num",
        "place",
        "customer_id",
        "calls",
        F.col("revenue").cast("double"),
        _share("revenue", "month_revenue").alias("revenue_share"),
    )


def top_spenders(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the top customers by total revenue (20% by default), with high-value call counts."""
    high_value = is_high_value(revenue_threshold(records, rules))
    customers = checkpoint(
        records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            decimal_sum().cast("double").alias("total_revenue"),
            F.count("*").alias("total_calls"),
            F.count_if(high_value).alias("high_value_calls"),
        )
    )
    threshold = F.lit(quantile(customers, "total_revenue", rules.high_value_quantile))
    top_customers = customers.where(F.col("total_revenue") > threshold)
    return top_customers.withColumn("customer_threshold", threshold.cast("double"))


def concentration(
    records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank customers by revenue and compute their cumulative share of the total."""
    customers = (
        calendar_calls(records, calendar)
        .where(F.col(REVENUE).isNotNull())
        .groupBy("customer_id")
        .agg(decimal_sum().alias("revenue"), F.lit(1).alias("one"))
    )
    ranked = (
        SortedGroups.of(customers, [], [F.desc("revenue"), "customer_id"])
        .with_running_sum("place", "one")
        .with_running_sum("running_revenue", "revenue")
        .with_group_sum("total", "revenue")
    )
    return ranked.rows.select(
        "customer_id",
        "place",
        F.col("revenue").cast("double"),
        F.col("running_revenue").cast("double"),
        _share("running_revenue", "total").alias("running_share"),
    )


def finance_summary(
    records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate calls, customers and revenue by month and segment, with subtotals labelled ``ALL``.

    A customer's segment depends on all their records, so records outside the calendar are kept
    under a null month until it is computed. This needs one scan and no join or distinct count.
    """
    month = F.col("month")
    customer_window = Window.partitionBy("customer_id")
    customer_type = revenue_segment(
        F.sum("revenue").over(customer_window),
        F.sum("rated_calls").over(customer_window),
    )
    customer_months = (
        records.where(F.col("customer_id").isNotNull())
        .withColumn("month", F.when(calendar.covers(), month_key("call_timestamp")))
        .groupBy("customer_id", month)
        .agg(
            F.count("*").alias("calls"),
            F.count(to_decimal()).alias("rated_calls"),
            decimal_sum().alias("revenue"),
            decimal_sum(F.when(F.col("roaming"), F.col(REVENUE))).alias(
                "roaming_revenue"
            ),
        )
        .withColumns(
            {
                "segment": customer_type,
                "is_first": month == F.min(month).over(customer_window),
            }
        )
        .where(month.isNotNull())
    )
    customer_count = F.when(F.grouping("month") == 1, F.count_if("is_first")).otherwise(
        F.count("*")
    )
    return (
        customer_months.cube("month", "segment")
        .agg(
            F.sum("calls").alias("calls"),
            customer_count.alias("customers"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("roaming_revenue").alias("roaming_revenue"),
        )
        .select(
            F.coalesce(month_label(month), F.lit(TOTAL_LABEL)).alias("year_month"),
            F.coalesce("segment", F.lit(TOTAL_LABEL)).alias("customer_type"),
            "calls",
            "customers",
            "revenue",
            "roaming_revenue",
            _share("revenue", "customers").alias("revenue_per_customer"),
        )
    )


def daily_trend(records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Return daily revenue per network type, with rolling seven-day and month-to-date metrics.

    The seven-day customer count is a running sum of deltas, which is exact without a distinct
    count per window: a customer adds +1 on each active day, and -1 seven days later or on their
    next active day, whichever comes first.
    """
    day, network = F.col("call_date"), "network_type"
    next_active_day = F.lead(day).over(
        Window.partitionBy(network, "customer_id").orderBy(day)
    )
    customer_days = (
        calendar_calls(records, calendar)
        .where(F.col(network).isNotNull())
        .groupBy(network, "customer_id", F.to_date("call_timestamp").alias("call_date"))
        .agg(decimal_sum().alias("revenue"))
        .withColumn("leaves", F.least(next_active_day, F.date_add(day, TREND_DAYS)))
    )
    deltas = F.stack(
        F.lit(2), day, F.lit(1), "revenue", "leaves", F.lit(-1), F.lit(None)
    )
    # Fill in days without calls using one small map per network type, with at most one entry a day.
    metrics_by_day = F.map_from_entries(
        F.collect_list(F.struct(day, F.struct("customers", "revenue")))
    )
    daily_metrics = (
        customer_days.select(network, deltas.alias("call_date", "customers", "revenue"))
        .groupBy(network, day)
        .agg(F.sum("customers").alias("customers"), F.sum("revenue").alias("revenue"))
        .groupBy(network)
        .agg(metrics_by_day.alias("by_day"))
        .withColumn("call_date", F.explode(calendar.days()))
        .select(network, day, F.try_element_at("by_day", day).alias("net"))
    )
    running_window = Window.partitionBy(network).orderBy(day)
    month_window = Window.partitionBy(network, month_key(day)).orderBy(day)
    revenue = F.sum("net.revenue")
    return daily_metrics.select(
        network,
        day,
        amount_or_zero("net.revenue").alias("revenue"),
        amount_or_zero(
            revenue.over(running_window.rowsBetween(1 - TREND_DAYS, 0))
        ).alias("revenue_7d"),
        F.coalesce(F.sum("net.customers").over(running_window), F.lit(0)).alias(
            "customers_7d"
        ),
        amount_or_zero(revenue.over(month_window)).alias("revenue_month_to_date"),
    )


def revenue_by_historical_segment(
    records: DataFrame, history: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return monthly revenue by each customer's segment as of the call date.

    Calls are pre-aggregated by customer and day, so each side of the join has at most 31 rows per
    customer and month, regardless of call volume or overlapping history versions.
    """
    calendar = Calendar.of_year(year)
    daily_totals = (
        calendar_calls(records, calendar)
        .groupBy(
            "customer_id",
            F.month("call_timestamp").alias("month_num"),
            F.dayofmonth("call_timestamp").alias("day"),
        )
        .agg(F.count("*").alias("calls"), decimal_sum().alias("revenue"))
    )
    segment_masks = _effective_day_bitmasks(history, calendar)
    join_conditions = [
        daily_totals.customer_id == segment_masks.customer_id,
        daily_totals.month_num == F.month(segment_masks.month),
        F.getbit(segment_masks.days, daily_totals.day) == 1,
    ]
    return (
        daily_totals.join(segment_masks, join_conditions, "left")
        .groupBy(
            "month_num",
            F.coalesce("customer_type", F.lit("Unknown")).alias("customer_type"),
        )
        .agg(F.sum("calls").alias("calls"), sum_or_zero("revenue").alias("revenue"))
    )


def overstated_revenue(
    records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the monthly revenue overstatement caused by duplicate call IDs in the fact table.

    Only one charge per call can be correct and the data doesn't identify which, so the result is
    a range. Each call is attributed to the month of its earliest record.
    """
    revenue = F.col("revenue")
    min_charge = F.col("lowest")
    max_charge = F.col("highest")
    return (
        calendar_calls(records, calendar)
        .where(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.count("*").alias("rows"),
            month_key(F.min("call_timestamp")).alias("month"),
            decimal_sum().alias("revenue"),
            F.min(to_decimal()).alias("lowest"),
            F.max(to_decimal()).alias("highest"),
        )
        .where(F.col("rows") > 1)
        .groupBy(month_label(F.col("month")).alias("year_month"))
        .agg(
            F.count("*").alias("repeated_calls"),
            F.sum(F.col("rows") - 1).alias("surplus_rows"),
            F.count_if(min_charge != max_charge).alias("disputed_calls"),
            sum_or_zero(revenue - max_charge).alias("overstated_at_least"),
            sum_or_zero(revenue - min_charge).alias("overstated_at_most"),
        )
    )


def _effective_day_bitmasks(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the ``days`` on which each history version is effective, per customer and month.

    ``days`` is a bitmask with one bit per day of the month. Overlapping versions are resolved by
    latest effective date, then highest surrogate key, so no two rows share a day.
    """
    start = F.greatest("effective_date", F.lit(calendar.first_day))
    end = F.least(F.date_sub("expiry_date", 1), F.lit(calendar.last_day))
    months = F.sequence(F.trunc(start, "month"), end, F.expr("INTERVAL 1 MONTH"))
    precedence_window = Window.partitionBy("customer_id", "month").orderBy(
        F.desc("version")
    )
    covered_days = F.bit_or("days").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.where(start <= end)
        .withColumn("month", F.explode(months))
        .withColumn("first", F.dayofmonth(F.greatest(start, "month")))
        .withColumn("last", F.dayofmonth(F.least(end, F.last_day("month"))))
        # A month has at most 496 distinct day ranges, which bounds the window partition size below.
        .groupBy(
            "customer_id", "month", F.expr("(2L << last) - (1L << first)").alias("days")
        )
        .agg(
            F.max(F.struct("effective_date", "customer_sk", "customer_type")).alias(
                "version"
            )
        )
        .withColumn(
            "days",
            F.col("days").bitwiseAND(F.bitwise_not(F.coalesce(covered_days, F.lit(0)))),
        )
        .where(F.col("days") != 0)
        .select("customer_id", "month", "days", "version.customer_type")
    )


def _share(numerator: str, denominator: str) -> Column:
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )


def top_customers_april(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest revenue in April."""
    return top_customers_of_month(read_staged_records(spark, data_dir))


def top_customers_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest revenue in each month."""
    return monthly_top_customers(read_staged_records(spark, data_dir))


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20% of customers by revenue."""
    return top_spenders(read_staged_records(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers ranked by revenue, with their cumulative revenue share."""
    return concentration(read_staged_records(spark, data_dir))


def finance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the finance summary as ``reports.finance_dashboard``, and return it."""
    summary = finance_summary(read_staged_records(spark, data_dir))
    return Store.fresh(spark, in_catalog=True).save(
        "reports.finance_dashboard", summary
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue trend for each network type."""
    return daily_trend(read_staged_records(spark, data_dir))


def revenue_by_segment_at_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by segment, using a point-in-time join to the customer history."""
    history = read_table(spark, data_dir, "customer_history")
    return revenue_by_historical_segment(read_staged_records(spark, data_dir), history)


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that the warehouse counts more than once, by month."""
    return overstated_revenue(read_staged_records(spark, data_dir))
