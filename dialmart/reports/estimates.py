"""Approximate aggregates from bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions.clock import month_key, month_label
from dialmart.functions.towers import folded_tower
from dialmart.operators.fact import calendar_calls
from dialmart.reports.revenue import TOTAL_LABEL
from dialmart.rules import DEFAULT_CALENDAR, DEFAULT_YEAR, Calendar
from dialmart.schema import MEASURES
from dialmart.sources.tables import read_staged_records

# A KLL sketch of this size has a normalized rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2000
QUANTILE_MERGE_BUCKETS = 64

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

HEAVY_HITTER_MIN_SHARE = 0.005
HEAVY_HITTER_COLUMNS = ("customer_id", "phone_number", "tower_id")


def monthly_quantiles(
    records_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the median and 80th percentile of each measure, per month and overall (``ALL``).

    Each value is added to one sketch. Per-partition sketches are first merged in buckets, so no
    single task merges them all. The bucket sketches are then merged into monthly and overall ones.
    """
    sketch_size = QUANTILE_SKETCH_SIZE
    sketch = F.col("sketch")
    value_count = F.kll_sketch_get_n_double(sketch)
    return (
        records_df.where(calendar.covers())
        .select(
            month_key("call_timestamp").alias("month"),
            (F.spark_partition_id() % QUANTILE_MERGE_BUCKETS).alias("lane"),
            *(
                F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
                for name in MEASURES
            ),
        )
        .groupBy("month", "lane")
        .agg(
            *(
                F.kll_sketch_agg_double(name, sketch_size).alias(name)
                for name in MEASURES
            )
        )
        .unpivot("month", list(MEASURES), "measure", "sketch")
        .where(value_count > 0)
        .groupingSets([("measure", "month"), ("measure",)], "measure", "month")
        .agg(F.kll_merge_agg_double(sketch, sketch_size).alias("sketch"))
        .select(
            "measure",
            F.coalesce(month_label(F.col("month")), F.lit(TOTAL_LABEL)).alias(
                "year_month"
            ),
            value_count.alias("value_count"),
            F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)).alias("p50"),
            F.kll_sketch_get_quantile_double(sketch, F.lit(0.8)).alias("p80"),
        )
    )


def active_customers(records_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimate distinct customers and phones per tower and month. Totals have null grouping keys.

    Totals are unions of the finest-grained sketches, so each record is sketched only once.
    """
    columns_by_metric = {"customers": "customer_id", "phones": "phone_number"}
    sketches = [
        _distinct_sketch(column).alias(name)
        for name, column in columns_by_metric.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    return (
        calendar_calls(records_df, Calendar.of_year(year))
        .groupBy(
            folded_tower().alias("tower_id"),
            F.month("call_timestamp").alias("month_num"),
        )
        .agg(F.count("*").alias("calls"), *sketches)
        .cube("tower_id", "month_num")
        .agg(F.sum("calls").alias("calls"), *estimates)
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of hashed values, since it would otherwise skip valid empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)


def heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a string column's non-null rows.

    A frequent-items sketch finds a few hundred candidates per column with no false negatives. A
    second pass counts only those individually, so neither pass shuffles the long tail.
    """
    values_df = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    is_candidate = F.lit(False)
    for name in columns:
        non_null_df = df.where(F.col(name).isNotNull())
        candidates = non_null_df.freqItems([name], min_share / 2).first()[0]
        is_candidate |= (F.col("column_name") == name) & F.col("value").isin(candidates)
    return (
        values_df.groupBy(
            "column_name", F.when(is_candidate, F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .dropna(subset="value")
        .where(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and yearly quantiles of the staged measures."""
    return monthly_quantiles(read_staged_records(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers and phones per tower."""
    return active_customers(read_staged_records(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers, phones and towers with at least 0.5% of their column's non-null rows."""
    return heavy_hitters(read_staged_records(spark, data_dir))
