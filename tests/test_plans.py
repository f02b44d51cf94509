"""Check physical plans, since small test tables can't reveal performance problems at scale."""

import re
from datetime import datetime

import pytest

from dialmart.operators import cleaning, dimensions
from dialmart.operators.fact import build_call_facts, resolve_surrogate_keys
from dialmart.operators.lookup import anti_join
from dialmart.plans import audits, maintenance, profiles, warehouse
from dialmart.reports import customers, estimates, network, revenue
from dialmart.sources.tables import (
    read_feed_deliveries,
    read_raw_records,
    read_staged_records,
)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan_text: str, pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {pattern}", plan_text, re.MULTILINE))


def count_columns_per_scan(plan_text: str) -> list[int]:
    return [
        schema.count(":")
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


@pytest.mark.parametrize(
    ("query", "scanned_columns", "shuffles"),
    [
        (profiles.preview_records, [13], 0),
        (profiles.profile_columns, [13], 2),
        (profiles.validation_summary, [2], 1),
        (audits.check_foreign_keys, [6, 5], 2),
        (audits.input_file_audit, [3], 1),
        (revenue.top_customers_april, [3], 1),
        (customers.customer_cohort_retention, [2], 2),
        (network.tower_network_quality, [4], 2),
        (estimates.approx_quantiles, [5], 2),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(
    spark, awkward_dir, plan, query, scanned_columns, shuffles
):
    plan_text = plan(query(spark, awkward_dir))
    assert count_columns_per_scan(plan_text) == scanned_columns
    assert count_operators(plan_text, "Exchange") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_customer_lookup_filters_are_pushed_down(spark, awkward_dir, plan):
    plan_text = plan(customers.customer_calls_in_range(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(customer_id,CU000544\).*call_timestamp", plan_text
    )


def test_monthly_top_customers_are_limited_before_shuffle(spark, awkward_dir, plan):
    plan_text = plan(revenue.top_customers_each_month(spark, awkward_dir))
    assert re.search(r"row_number\(\), 10, Partial", plan_text)


def test_cleaning_preaggregates_duplicates_before_single_shuffle(
    spark, awkward_dir, plan
):
    plan_text = plan(cleaning.clean(read_raw_records(spark, awkward_dir), -80.0))
    assert (
        count_operators(plan_text, "Exchange"),
        count_operators(plan_text, "HashAggregate"),
    ) == (1, 2)


def test_customer_metrics_avoid_distinct_aggregate(spark, awkward_dir, plan):
    plan_text = plan(
        dimensions.aggregate_customer_metrics(read_staged_records(spark, awkward_dir))
    )
    assert count_columns_per_scan(plan_text) == [3]
    assert "distinct" not in plan_text


def test_fact_key_resolution_and_numbering_use_one_shuffle(spark, awkward_dir, plan):
    tables = warehouse.build_in_fresh_store(spark, awkward_dir).tables
    plan_text = plan(build_call_facts(read_staged_records(spark, awkward_dir), tables))
    assert len(re.findall(r"\) Exchange\nInput .*call_id", plan_text)) == 1
    assert "SinglePartition" not in plan_text
    assert "xxhash64" not in plan_text


def test_small_feed_is_merged_without_shuffling_staged_rows(spark, awkward_dir, plan):
    staged_df = read_staged_records(spark, awkward_dir)
    feed_df = read_feed_deliveries(spark, awkward_dir)
    plan_text = plan(anti_join(staged_df, feed_df, "call_id"))
    assert count_operators(plan_text, r"Exchange\nInput .*customer") == 0


@pytest.mark.usefixtures("as_if_large")
def test_large_dimensions_use_shuffled_hash_joins_without_sorting(
    spark, awkward_dir, plan
):
    tables = warehouse.build_in_fresh_store(spark, awkward_dir).tables
    plan_text = plan(
        resolve_surrogate_keys(read_staged_records(spark, awkward_dir), tables)
    )
    assert (
        count_operators(plan_text, "ShuffledHashJoin"),
        count_operators(plan_text, "Sort"),
    ) == (5, 0)
    assert count_operators(plan_text, r"Exchange\nInput .*call_id") == 5


def test_staging_customer_lookup_prunes_month_partitions(
    spark, awkward_dir, store, plan
):
    staged_df = maintenance.stage_records(
        read_staged_records(spark, awkward_dir), store
    )
    calls_df = customers.get_customer_calls(
        staged_df, "CU1", datetime(2024, 4, 1), datetime(2024, 5, 2)
    )
    assert re.search(
        r"PartitionFilters: .*period_sk#\d+ >= 202404.*<= 202405", plan(calls_df)
    )
