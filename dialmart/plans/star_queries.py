"""Queries on the stored star schema, and the end-to-end pipeline from raw records."""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.money import decimal_sum
from dialmart.operators.fact import CALL_INDEX_TABLE, DIMENSIONS, FACT_TABLE
from dialmart.plans import etl
from dialmart.plans.warehouse import Warehouse, build_in_fresh_store, run_build
from dialmart.reports.revenue import APRIL, TOP_CUSTOMERS, top_customers_by_revenue
from dialmart.rules import (
    DEFAULT_CALENDAR,
    DEFAULT_RULES,
    FIXED_RUN_TIME,
    Calendar,
    Rules,
)
from dialmart.sources.layout import PERIOD_KEY, PartitionGranularity, find_calls_by_key
from dialmart.sources.store import Store
from dialmart.sources.tables import table_path

EXAMPLE_MEMBERS = {
    "customer": "CU000544",
    "date": date(2024, 4, 30),
    "time": 9,
    "call_type": "Video-Call",
    "network_type": "5G",
    "tower": "TW0001",
    "phone": "05500000103",
}

_DIMENSIONS_BY_NAME = {dimension.name: dimension for dimension in DIMENSIONS}


def top_customers(
    warehouse: Warehouse, month: int = APRIL, limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the customers with the highest revenue in the given calendar month.

    The month's dates (at most 31 per year) are broadcast to prune fact partitions. Calls are
    aggregated before the customer join, so the join has one row per customer and avoids skew.
    """
    partition_values = F.array(
        *(period.of(F.col("date_sk")) for period in PartitionGranularity)
    )
    dates_df = (
        warehouse["dim.date"]
        .where(F.col("month_num") == month)
        .select(F.explode(partition_values).alias(PERIOD_KEY), "date_sk", "month_name")
    )
    totals_df = (
        warehouse[FACT_TABLE]
        .join(F.broadcast(dates_df), [PERIOD_KEY, "date_sk"])
        .groupBy("customer_sk", "month_name")
        .agg(F.count("*").alias("calls"), decimal_sum().alias("revenue"))
    )
    return top_customers_by_revenue(
        totals_df.join(warehouse["dim.customer"], "customer_sk"), limit
    )


def lookup_surrogate_keys(
    warehouse: Warehouse, natural_keys: Mapping[str, object]
) -> dict[str, list[int]]:
    """Resolve one natural key per dimension to surrogate keys: one per version, none if unknown."""

    def select_keys(name: str) -> DataFrame:
        dimension = _DIMENSIONS_BY_NAME[name]
        is_match = F.col(dimension.natural_key) == F.lit(natural_keys[name])
        return (
            warehouse[dimension.table]
            .where(is_match)
            .select(F.lit(name), dimension.key)
        )

    key_rows = reduce(DataFrame.union, map(select_keys, natural_keys)).collect()
    return {
        name: [key for dim_name, key in key_rows if dim_name == name]
        for name in natural_keys
    }


def member_totals(
    warehouse: Warehouse, natural_keys: Mapping[str, object]
) -> DataFrame:
    """Return call count and revenue for each given dimension member, one row per ``lookup``.

    Surrogate keys are collected first because predicate pushdown needs literals to skip row
    groups and pages.
    """
    fact_df = warehouse[FACT_TABLE]
    call_index_df = warehouse[CALL_INDEX_TABLE]
    totals = (
        find_calls_by_key(
            fact_df, call_index_df, _DIMENSIONS_BY_NAME[name].key, keys
        ).agg(
            F.lit(name).alias("lookup"),
            F.count("*").alias("calls"),
            decimal_sum().cast("double").alias("revenue"),
        )
        for name, keys in lookup_surrogate_keys(warehouse, natural_keys).items()
    )
    return reduce(DataFrame.union, totals)


def run_end_to_end(
    store: Store,
    input_path: str,
    input_format: etl.InputFormat = etl.InputFormat.CSV,
    calendar: Calendar = DEFAULT_CALENDAR,
    month: int = APRIL,
    run_time: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the input, build the warehouse from it and return the month's top customers."""
    source_df = etl.open_input(store.spark, input_path, input_format)
    etl_run = etl.load(source_df, None, store=store, rules=rules)
    return top_customers(
        run_build(etl_run.records, store, calendar, run_time).tables, month
    )


def raw_to_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records, build the star schema and return April's top ten customers."""
    return run_end_to_end(
        Store.fresh(spark, in_catalog=True),
        table_path(data_dir, "cdr_raw"),
        etl.InputFormat.RECORDS,
        run_time=FIXED_RUN_TIME,
    )


def fact_selective_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, and query the fact table for one example member of each dimension."""
    return member_totals(build_in_fresh_store(spark, data_dir).tables, EXAMPLE_MEMBERS)
