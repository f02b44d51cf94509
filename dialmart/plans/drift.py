"""Call-level drift detection between the fact and staging tables.

A call that is missing, stale or mapped to the wrong dimension member violates no key constraint.
Detecting it requires resolving surrogate keys to natural keys and comparing against staging.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.money import to_decimal, amount_or_zero
from dialmart.functions.towers import folded_tower, is_invalid_tower, fill_unknown
from dialmart.operators.copies import with_file_salt
from dialmart.operators.fact import FACT_TABLE, RECORD_DIMENSIONS, calendar_calls
from dialmart.operators.lookup import lookup, semi_join
from dialmart.plans.etl import STAGING_TABLE
from dialmart.plans.maintenance import merge_feed, stage_records
from dialmart.plans.warehouse import (
    WAREHOUSE_TABLES,
    Warehouse,
    get_calendar,
    run_build,
)
from dialmart.rules import FIXED_RUN_TIME
from dialmart.schema import RECORD_COLUMNS, with_double_measures
from dialmart.scratch import checkpoint, scratch_tables
from dialmart.sources.store import Store
from dialmart.sources.tables import read_feed_deliveries, read_staged_records


def audit_drift(store: Store, table: str = STAGING_TABLE) -> DataFrame:
    """Return one row per ``call_id`` that differs between the fact and staging tables.

    ``drift`` is ``missing`` (only in staging), ``surplus`` (only in the fact table) or ``changed``.
    ``changed_columns`` lists the differing columns, and ``revenue_gap`` is staging revenue minus
    fact revenue. All rows with a null id count as one call. An up-to-date warehouse yields no rows.
    """
    versions = store.versions([*WAREHOUSE_TABLES, table])
    tables = {name: store.read(name, version) for name, version in versions.items()}
    tower_or_null = F.when(is_invalid_tower(), None).otherwise(fill_unknown("tower_id"))
    tower = (
        folded_tower()
        if versions[FACT_TABLE].notes["fold_invalid_towers"]
        else tower_or_null
    )
    staged = calendar_calls(tables[table], get_calendar(tables)).withColumn(
        "tower_id", tower
    )
    return diff_calls(denormalize_fact(tables), with_double_measures(staged))


def denormalize_fact(warehouse: Warehouse) -> DataFrame:
    """Convert fact rows back to records by resolving each surrogate key to its natural key."""
    records = with_file_salt(facts := warehouse[FACT_TABLE])
    for dimension in RECORD_DIMENSIONS:
        members = warehouse[dimension.table].select(
            dimension.key, dimension.natural_key
        )
        records = lookup(records, members, dimension.key, keys_like=facts)
    return records.select(*RECORD_COLUMNS)


def diff_calls(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Diff fact and staged calls with a union and aggregation, avoiding a many-to-many join."""
    fact_rows = F.col("fact_rows")
    staging_rows = F.col("staging_rows")
    counts = [
        F.sum(fact_rows).alias("fact_rows"),
        F.sum(staging_rows).alias("staging_rows"),
    ]
    one, zero = F.lit(1), F.lit(0)
    combined = facts.select(*RECORD_COLUMNS, one, zero).union(
        staged.select(*RECORD_COLUMNS, zero, one)
    )
    drift = (
        F.when(fact_rows == 0, "missing")
        .when(staging_rows == 0, "surplus")
        .otherwise("changed")
    )
    revenue_gap = amount_or_zero(
        F.sum(to_decimal() * (staging_rows - fact_rows))
    ).alias("revenue_gap")

    with scratch_tables(facts.sparkSession) as materialize:
        grouped = combined.toDF(*RECORD_COLUMNS, "fact_rows", "staging_rows").groupBy(
            *RECORD_COLUMNS
        )
        # Wrap the id in an array to make the join key null-safe.
        row_counts = materialize(grouped.agg(*counts)).withColumn(
            "call", F.array("call_id")
        )
        drifted_calls = materialize(
            row_counts.groupBy("call")
            .agg(
                *counts,
                revenue_gap,
                F.bool_or(fact_rows != staging_rows).alias("differs"),
            )
            .where("differs")
            .withColumn("drift", drift)
        )
        is_changed = F.col("drift") == "changed"
        column_diffs = _changed_columns(
            semi_join(row_counts, drifted_calls.where(is_changed), "call")
        )
        return checkpoint(
            drifted_calls.join(column_diffs, "call", "left").select(
                F.col("call")[0].alias("call_id"),
                "drift",
                fact_rows,
                staging_rows,
                F.when(is_changed, F.concat_ws(",", "columns.name")).alias(
                    "changed_columns"
                ),
                "revenue_gap",
            )
        )


def _changed_columns(row_counts: DataFrame) -> DataFrame:
    """List each call's ``columns`` with a value found on only one side, in schema order."""
    cells = [
        F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
        for name in RECORD_COLUMNS
    ]
    return (
        row_counts.select("*", F.posexplode(F.array(*cells)).alias("place", "cell"))
        .groupBy("call", "place", "cell")
        .agg(F.least(F.sum("fact_rows"), F.sum("staging_rows")).alias("on_both_sides"))
        .where(F.col("on_both_sides") == 0)
        .groupBy("call")
        .agg(
            F.array_sort(F.collect_set(F.struct("place", "cell.name"))).alias("columns")
        )
    )


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, merge the feed into staging only, and list the calls that differ."""
    store = Store.fresh(spark)
    records = read_staged_records(spark, data_dir)
    run_build(records, store, run_time=FIXED_RUN_TIME)
    stage_records(records, store)
    merge_feed(read_feed_deliveries(spark, data_dir), store)
    return audit_drift(store)
