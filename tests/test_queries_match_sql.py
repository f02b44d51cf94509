"""Every query that SQL can state is held to that SQL, run by DuckDB over the same tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dialmart.plans import (
    audits,
    drift,
    fact_updates,
    maintenance,
    profiles,
    refresh,
    replay,
    star_queries,
    warehouse,
)
from dialmart.reports import customers, feed, network, outages, phones, revenue
from dialmart.statements import load_statement
from dialmart.streaming import ingest, segments, sessions, towers
from tests.support import LARGE_TABLE_CONF, assert_matches_sql, settings

QUERIES = [
    refresh.daily_refresh,
    profiles.raw_quality_report,
    profiles.profile_columns,
    profiles.duplicate_rows,
    profiles.category_value_counts,
    profiles.phone_length_histogram,
    profiles.negative_durations,
    profiles.phones_by_length,
    profiles.preview_records,
    profiles.validation_summary,
    profiles.exact_quantiles,
    audits.input_file_audit,
    audits.resent_files,
    audits.check_call_id_key,
    audits.check_dimension_keys,
    audits.check_foreign_keys,
    audits.warehouse_reconciliation,
    warehouse.build_warehouse,
    warehouse.fact_call_details,
    warehouse.dim_call_type,
    warehouse.dim_network_type,
    warehouse.dim_customer,
    warehouse.dim_tower,
    warehouse.dim_phone,
    warehouse.dim_time_usage,
    warehouse.dim_date_usage,
    star_queries.raw_to_top_customers,
    star_queries.fact_selective_reads,
    maintenance.staging_upsert,
    maintenance.customer_history_merge,
    maintenance.tower_dimension_merge,
    maintenance.late_day_restatement,
    maintenance.holiday_update,
    fact_updates.fact_upsert,
    fact_updates.calendar_backfill,
    replay.quarantine_replay,
    drift.fact_drift_audit,
    outages.tower_outages,
    outages.outage_customer_impact,
    customers.customer_calls_in_range,
    customers.customer_service_dashboard,
    customers.segment_migration,
    customers.customer_cohort_retention,
    feed.feed_lateness,
    network.traffic_by_period,
    network.signal_band_comparison,
    network.tower_network_quality,
    network.tower_busy_hour,
    network.tower_peak_concurrency,
    network.tower_movement_rank,
    phones.failed_call_runs,
    phones.overlapping_calls,
    phones.shared_phones,
    phones.customer_phone_groups,
    revenue.top_customers_april,
    revenue.top_customers_each_month,
    revenue.high_value_customers,
    revenue.revenue_concentration,
    revenue.finance_dashboard,
    revenue.daily_revenue_trend,
    revenue.revenue_by_segment_at_call_time,
    revenue.repeated_charges,
    ingest.stream_clean_ingest,
    ingest.stream_fact_append,
    segments.stream_customer_segments,
    sessions.stream_phone_sessions,
    towers.stream_tower_hourly,
]

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


def compare_queries_with_sql(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Compare the selected queries with their SQL, several at a time in the one session.

    On small tables a query mostly waits for Spark, so this is much faster than taking turns.
    """

    def compare(query: Callable) -> list[tuple]:
        return assert_matches_sql(
            query(spark, data_dir), load_statement(query.__name__), data_dir
        )

    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in selected}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return compare_queries_with_sql(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with settings(spark, LARGE_TABLE_CONF):
        return compare_queries_with_sql(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return compare_queries_with_sql(request, spark, empty_dir)


@parametrize_queries
def test_on_the_sample_tables(on_sample, query):
    on_sample[query].result()


@parametrize_queries
def test_on_awkward_tables_without_broadcasts(on_awkward, query):
    assert on_awkward[
        query
    ].result(), "these tables should give every query something to find"


@parametrize_queries
def test_on_empty_tables(on_empty, query):
    on_empty[query].result()
