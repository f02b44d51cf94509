"""Build the star schema from the staged records: seven dimensions and one fact table."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.money import amount_or_zero, sum_or_zero
from dialmart.operators import constraints, dimensions
from dialmart.operators.constraints import (
    KeyConstraint,
    KeyViolationError,
    unpivot_constraint_values,
)
from dialmart.operators.fact import (
    CALL_INDEX_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    calendar_calls,
    build_call_facts,
    date_time_keys,
)
from dialmart.operators.lookup import size_bytes_agg
from dialmart.operators.summary import create_literal_df
from dialmart.rules import DEFAULT_CALENDAR, FIXED_RUN_TIME, Calendar
from dialmart.scratch import scratch_tables
from dialmart.session import run_concurrently
from dialmart.sources.layout import (
    PERIOD_KEY,
    PartitionGranularity,
    write_call_list,
    write_fact,
)
from dialmart.sources.store import Release, Store
from dialmart.sources.tables import read_staged_records

log = logging.getLogger(__name__)

NAMESPACES = ("dim", "fact", "reports")
PRIMARY_KEYS = {
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    FACT_TABLE: "call_sk",
}
WAREHOUSE_TABLES = (*PRIMARY_KEYS, CALL_INDEX_TABLE)
SIZES_SCHEMA = "table_name string, row_count bigint, min_key bigint, max_key bigint"

# The tables of one build, keyed by table name.
Warehouse = Mapping[str, DataFrame]


class BuildResult(NamedTuple):
    """A published warehouse, with the row count and key range of each validated table."""

    tables: Warehouse
    sizes: DataFrame


def run_build(
    records_df: DataFrame,
    store: Store,
    calendar: Calendar = DEFAULT_CALENDAR,
    run_time: datetime | None = None,
    *,
    fold_invalid_towers: bool = False,
    period: PartitionGranularity = PartitionGranularity.MONTH,
) -> BuildResult:
    """Rebuild the warehouse from ``records_df``, which must be a stored table.

    Surrogate keys are reassigned on every build, so tables from different builds cannot be mixed.
    They are published atomically after key validation: a failed or aborted build changes nothing.

    Args:
        period: Partition granularity of the fact table, the smallest unit that a merge rewrites.
    """
    store.create_namespaces(NAMESPACES)
    key_options = {"fold_invalid_towers": fold_invalid_towers}
    settings = {"period": period, **key_options}
    with store.release() as release:
        tables, sizes = write_dimensions(
            records_df, release, calendar, run_time or datetime.now()
        )
        with scratch_tables(store.spark) as materialize:
            fact_df = build_call_facts(
                records_df,
                tables,
                calendar,
                materialize=materialize,
                sizes=sizes,
                **key_options,
            )
            fact_df = fact_df.withColumn(PERIOD_KEY, period.of(F.col("date_sk")))
            tables[FACT_TABLE] = write_fact(release, FACT_TABLE, fact_df, settings)
        steps = {
            "list": partial(
                write_call_list, release, CALL_INDEX_TABLE, tables[FACT_TABLE]
            ),
            "check": partial(verify_keys, tables),
        }
        results = run_concurrently(store.spark, steps, lambda step: steps[step]())
    log.info("published the warehouse of run %s", release.run_id)
    return BuildResult(tables | {CALL_INDEX_TABLE: results["list"]}, results["check"])


def open_warehouse(store: Store) -> Warehouse:
    """Load the current version of each warehouse table."""
    return store.load_all(WAREHOUSE_TABLES)


def get_calendar(warehouse: Warehouse) -> Calendar:
    return Calendar(
        *warehouse["dim.date"].agg(F.min("full_date"), F.max("full_date")).first()
    )


def get_dimension_builders(
    run_time: datetime,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the builders of the five dimensions derived from records, keyed by table name."""
    return {
        "dim.call_type": dimensions.call_type_dimension,
        "dim.network_type": dimensions.network_type_dimension,
        "dim.tower": dimensions.tower_dimension,
        "dim.customer": partial(dimensions.customer_dimension, run_time=run_time),
        "dim.phone": dimensions.phone_dimension,
    }


def write_dimensions(
    records_df: DataFrame, release: Release, calendar: Calendar, run_time: datetime
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write the seven dimensions concurrently, observing the size of their keys in bytes."""
    spark = records_df.sparkSession
    dims_by_table = {dim.table: dim for dim in DIMENSIONS}
    builders = {
        **{
            name: partial(build, records_df)
            for name, build in get_dimension_builders(run_time).items()
        },
        "dim.time": partial(dimensions.time_dimension, spark),
        "dim.date": partial(dimensions.date_dimension, spark, calendar, run_time),
    }
    observations = {name: Observation() for name in builders}

    def write_dimension(name: str) -> DataFrame:
        dimension_df = builders[name]()
        size_bytes = size_bytes_agg(dims_by_table[name].keys_in(dimension_df)).alias(
            "size"
        )
        return release.write(name, dimension_df.observe(observations[name], size_bytes))

    tables = run_concurrently(spark, builders, write_dimension)
    return tables, {
        name: observation.get["size"] for name, observation in observations.items()
    }


def verify_keys(warehouse: Warehouse) -> DataFrame:
    """Validate the eight primary keys, the ``tower_id`` unique key and the seven foreign keys.

    Raises on any violation. Otherwise returns each table's row count and primary key range.
    """
    keys = {name: warehouse[name].select(key) for name, key in PRIMARY_KEYS.items()}
    key_stats = {
        stats.table_name: stats
        for stats in constraints.surrogate_key_stats(keys).collect()
    }
    if invalid_tables := [
        name
        for name, stats in key_stats.items()
        if stats.distinct_keys != stats.row_count
    ]:
        raise KeyViolationError(
            f"null or repeated primary keys in {', '.join(invalid_tables)}"
        )
    constraints.require_keys(
        [KeyConstraint("tower_id", warehouse["dim.tower"], ["tower_id"])]
    )
    if orphan := _find_orphan_keys(warehouse, key_stats).first():
        raise KeyViolationError(
            f"the fact's {orphan[0]} {orphan[1]} is not in its dimension"
        )
    sizes = [
        (name, stats.row_count, stats.min_key, stats.max_key)
        for name, stats in key_stats.items()
    ]
    return create_literal_df(
        warehouse[FACT_TABLE].sparkSession, sorted(sizes), SIZES_SCHEMA
    )


def _find_orphan_keys(warehouse: Warehouse, key_stats: Mapping[str, Row]) -> DataFrame:
    """Return orphaned foreign keys as (column name, value) rows, scanning the fact table once.

    A range check is enough for a dimension with contiguous keys. Only the keys that it cannot
    confirm (in a valid warehouse, just the date keys) are shuffled and looked up.
    """
    unverified_keys, dimension_key_dfs = [], []
    for dimension in DIMENSIONS:
        key = F.col(dimension.key)
        stats = key_stats[dimension.table]
        if stats.row_count and stats.row_count == stats.max_key - stats.min_key + 1:
            key = F.when(~key.between(stats.min_key, stats.max_key), key)
        else:
            dimension_key_dfs.append(
                unpivot_constraint_values(
                    warehouse[dimension.table], {dimension.key: key}
                )
            )
        unverified_keys.append(key.alias(dimension.key))
    fact_keys_df = warehouse[FACT_TABLE].select(*unverified_keys).distinct()
    values_df = unpivot_constraint_values(
        fact_keys_df, {name: F.col(name) for name in fact_keys_df.columns}
    ).dropna()
    return reduce(DataFrame.subtract, dimension_key_dfs, values_df)


def with_usage(
    dimension_df: DataFrame,
    records_df: DataFrame,
    join_key: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Add call count and revenue to the time or date dimension, with zeros for unused members."""
    usage_df = (
        calendar_calls(records_df, calendar)
        .groupBy(date_time_keys()[join_key].alias(join_key))
        .agg(F.count("*").alias("calls"), sum_or_zero().alias("revenue"))
    )
    return dimension_df.join(usage_df, join_key, "left").withColumns(
        {"calls": F.coalesce("calls", F.lit(0)), "revenue": amount_or_zero("revenue")}
    )


def build_in_fresh_store(
    spark: SparkSession, data_dir: str, in_catalog: bool = False
) -> BuildResult:
    store = Store.fresh(spark, in_catalog=in_catalog)
    return run_build(
        read_staged_records(spark, data_dir), store, run_time=FIXED_RUN_TIME
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish the warehouse, and return the size of each stored table."""
    return build_in_fresh_store(spark, data_dir, in_catalog=True).sizes


def fact_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, and return its stored fact table."""
    return build_in_fresh_store(spark, data_dir).tables[FACT_TABLE].drop(PERIOD_KEY)


def dim_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the call type dimension."""
    types_df = dimensions.call_type_dimension(read_staged_records(spark, data_dir))
    return Store.fresh(spark).save("dim.call_type", types_df)


def dim_network_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the network type dimension, and return it sorted by type."""
    types_df = dimensions.network_type_dimension(read_staged_records(spark, data_dir))
    return Store.fresh(spark).save("dim.network_type", types_df).orderBy("network_type")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension."""
    customers_df = dimensions.customer_dimension(
        read_staged_records(spark, data_dir), FIXED_RUN_TIME
    )
    return Store.fresh(spark).save("dim.customer", customers_df)


def dim_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the tower dimension."""
    towers_df = dimensions.tower_dimension(read_staged_records(spark, data_dir))
    return Store.fresh(spark).save("dim.tower", towers_df)


def dim_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the phone dimension."""
    phones_df = dimensions.phone_dimension(read_staged_records(spark, data_dir))
    return Store.fresh(spark).save("dim.phone", phones_df)


def dim_time_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the time dimension, and return it with call count and revenue per hour."""
    hours_df = Store.fresh(spark).save("dim.time", dimensions.time_dimension(spark))
    return with_usage(hours_df, read_staged_records(spark, data_dir), "time_sk")


def dim_date_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the date dimension, and return it with call count and revenue per day."""
    dates_df = dimensions.date_dimension(spark, DEFAULT_CALENDAR, FIXED_RUN_TIME)
    stored_df = Store.fresh(spark).save("dim.date", dates_df)
    return with_usage(
        stored_df.drop("created_date"), read_staged_records(spark, data_dir), "date_sk"
    )
