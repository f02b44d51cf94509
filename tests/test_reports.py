"""Test report edge cases on small handcrafted datasets, and estimates against exact results."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmart.reports import estimates, feed, network, outages, phones, revenue
from dialmart.schema import FEED_SCHEMA, MEASURES, with_double_measures
from dialmart.sources.tables import read_staged_records
from dialmart.statements import load_statement
from tests.support import (
    HISTORY_SCHEMA,
    make_timestamp,
    make_staged_record,
    make_delivery,
    create_df,
    collect_rows,
    run_sql,
    version,
)

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def span(start_minute: float, duration_minutes: float, tower_id: str) -> dict:
    return make_staged_record(
        call_timestamp=make_timestamp(start_minute),
        call_duration_seconds=duration_minutes * 60,
        tower_id=tower_id,
    )


def test_call_with_extreme_duration_is_treated_as_open_ended(spark):
    calls_df = create_df(
        spark, [span(0, 0, "A"), span(10**6, 1, "A"), span(10**7, 1, "B")]
    )
    records_df = with_double_measures(calls_df).replace(
        0.0, 1e13, "call_duration_seconds"
    )
    peaks_df = network.peak_concurrency(records_df)
    assert collect_rows(peaks_df, "tower_id", "peak_calls") == [("A", 2), ("B", 1)]
    assert collect_rows(
        phones.phones_with_cross_tower_overlap(records_df), "overlapping_calls"
    ) == [(1,)]


def test_outage_spans_idle_hours_and_ends_at_healthy_hour(spark):
    def make_calls(hour: int, count: int, success: bool, **overrides) -> list[dict]:
        return [
            make_staged_record(
                call_timestamp=make_timestamp(60 * hour),
                call_success=success,
                **overrides,
            )
        ] * count

    baseline_calls = make_calls(-48, 199, True) + make_calls(-48, 1, False)
    outage_calls = make_calls(0, 3, False) + make_calls(6, 2, False, customer_id="CU2")
    later_calls = (
        make_calls(6, 1, True, customer_id="CU2")
        + make_calls(7, 1, True)
        + make_calls(8, 4, False)
    )
    records_df = create_df(spark, baseline_calls + outage_calls + later_calls)
    assert collect_rows(outages.outages(records_df)) == [
        ("TW1", make_timestamp(0), make_timestamp(420), 2, 6, 5, 5 / 6, 1 / 200)
    ]
    affected_rows = collect_rows(
        outages.affected_customers(records_df), "customer_id", "charged", "next_success"
    )
    assert affected_rows == [("CU1", 300, make_timestamp(420)), ("CU2", 200, None)]


def test_back_to_back_calls_are_not_concurrent(spark):
    calls = [
        span(0, 10, "A"),
        span(0, 10, "A"),
        span(10, 10, "A"),
        span(15, 1, "A"),
        span(17, 1, "A"),
    ]
    assert collect_rows(network.peak_concurrency(create_df(spark, calls))) == [
        ("A", 4, 2, make_timestamp(15))
    ]


@pytest.mark.usefixtures("as_if_large")
def test_longer_same_tower_call_does_not_mask_cross_tower_overlap(spark):
    calls = [span(0, 100, "A"), span(10, 20, "B"), span(20, 1, "A"), span(30, 1, "A")]
    calls += [span(100, 1, "B"), span(200, 1, "A"), span(200, 2, "B")]
    overlaps_df = phones.phones_with_cross_tower_overlap(create_df(spark, calls))
    assert collect_rows(overlaps_df, "calls", "overlapping_calls", "first_overlap") == [
        (7, 4, make_timestamp(10))
    ]


def test_failures_sort_before_success_on_timestamp_tie(spark):
    outcomes = [
        (0, False),
        (1, False),
        (2, False),
        (2, True),
        (3, False),
        (4, None),
        (5, False),
        (6, False),
    ]
    calls = [
        make_staged_record(call_timestamp=make_timestamp(minute), call_success=success)
        for minute, success in outcomes
    ]
    streaks_df = phones.failure_streaks(create_df(spark, calls * 2)).drop(
        "phone_number"
    )
    assert collect_rows(streaks_df) == [
        (make_timestamp(0), make_timestamp(2), 3, make_timestamp(2)),
        (make_timestamp(3), make_timestamp(6), 3, None),
    ]


def test_tower_transitions_exclude_gaps_over_one_hour(spark):
    calls = [
        span(0, 1, "A"),
        span(60, 1, "B"),
        span(61, 1, "UNKNOWN"),
        span(62, 1, "A"),
        span(122.01, 1, "C"),
    ]
    assert collect_rows(network.tower_transitions(create_df(spark, calls))) == [
        ("A", "B", 1),
        ("B", "A", 1),
    ]


def test_falls_back_to_older_customer_version_when_newer_expires(spark):
    short_validity = {
        "effective_date": date(2024, 3, 10),
        "expiry_date": date(2024, 3, 31),
    }
    versions = [
        version(9, effective_date=date(2024, 3, 2)),
        version(1, customer_type="Standard", **short_validity),
        version(2, customer_type="Premium", **short_validity),
    ]
    calls = [
        make_staged_record(call_timestamp=datetime(2024, 3, day), revenue_naira=day)
        for day in (1, 9, 10, 30, 31)
    ]
    report_df = revenue.revenue_by_historical_segment(
        create_df(spark, calls), create_df(spark, versions, HISTORY_SCHEMA)
    )
    assert collect_rows(report_df) == [
        (3, "Basic", 2, 40),
        (3, "Premium", 2, 40),
        (3, "Unknown", 1, 1),
    ]


def test_reverting_to_earlier_record_counts_as_correction(spark):
    charges = [None, None, 5, None]
    deliveries = [
        make_delivery(
            n,
            revenue_naira=charge,
            call_timestamp=make_timestamp(0),
            received_at=make_timestamp(n),
        )
        for n, charge in enumerate(charges)
    ]
    lateness_df = feed.daily_lateness(create_df(spark, deliveries, FEED_SCHEMA))
    assert collect_rows(lateness_df) == [
        (make_timestamp(0).date(), 4, 1, 2, 0, 90, 180)
    ]


class TestEstimates:
    @staticmethod
    def assert_quantiles_are_close(records_df):
        calls_pdf = records_df.where("year(call_timestamp) = 2024").toPandas()
        months = calls_pdf.call_timestamp.map(lambda ts: f"{ts:%Y-%m}")
        exact = {
            (measure, month): group[measure].dropna().to_numpy(float)
            for month, group in [("ALL", calls_pdf), *calls_pdf.groupby(months)]
            for measure in MEASURES
        }
        estimated = {
            row[:2]: row[2:]
            for row in collect_rows(estimates.monthly_quantiles(records_df))
        }
        assert estimated.keys() == {key for key, values in exact.items() if len(values)}
        for key, (count, p50, p80) in estimated.items():
            values = exact[key]
            assert count == len(values)
            assert values.min() <= p50 <= p80 <= values.max()
            for quantile, estimate in ((0.5, p50), (0.8, p80)):
                assert np.sum(values < estimate) <= (quantile + 0.005) * count + 1
                assert np.sum(values <= estimate) >= (quantile - 0.005) * count - 1

    @parametrize_datasets
    def test_quantile_rank_error_is_within_half_a_percent(self, spark, request, tables):
        self.assert_quantiles_are_close(
            read_staged_records(spark, request.getfixturevalue(tables))
        )

    def test_quantiles_stay_accurate_beyond_sketch_capacity(self, spark):
        timestamp_col = F.expr(
            "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id * 20)"
        )
        measure_cols = [
            F.exp(F.randn(seed)).alias(name) for seed, name in enumerate(MEASURES)
        ]
        self.assert_quantiles_are_close(
            spark.range(200_000).select(
                timestamp_col.alias("call_timestamp"), *measure_cols
            )
        )

    @parametrize_datasets
    def test_distinct_counts_are_within_three_percent(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        sql = f"""
            SELECT tower, month, count(*), count(DISTINCT customer_id), count(DISTINCT phone_number)
            FROM (
                SELECT *, {load_statement("folded_tower")} AS tower, month(call_timestamp) AS month
                FROM ({load_statement("calendar_calls")})
            )
            GROUP BY CUBE (tower, month) HAVING count(*) > 0
        """
        exact = {row[:3]: row[3:] for row in run_sql(sql, data_dir).fetchall()}
        estimated = collect_rows(estimates.approx_active_customers(spark, data_dir))
        assert len(estimated) == len(exact)
        for row in estimated:
            assert row[3:] == pytest.approx(exact[row[:3]], rel=0.03)

    @parametrize_datasets
    def test_heavy_hitters_match_exact_values_meeting_frequency_threshold(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        sql = """
            SELECT name, value, count(*) AS n, (sum(n) OVER (PARTITION BY name))::BIGINT AS total
            FROM (UNPIVOT call_records ON customer_id, phone_number, tower_id)
            GROUP BY name, value QUALIFY n * 200 >= total
        """
        exact = sorted(run_sql(sql, data_dir).fetchall())
        assert collect_rows(estimates.approx_heavy_hitters(spark, data_dir)) == exact

    def test_detects_heavy_hitter_in_long_tail_with_nulls(self, spark):
        value_expr = (
            "CASE WHEN id % 2000 = 0 THEN 'heavy' WHEN id % 10 = 0 THEN string(id) END"
        )
        df = spark.range(400_000).select(F.expr(value_expr).alias("x"))
        assert collect_rows(estimates.heavy_hitters(df, ["x"])) == [
            ("x", "heavy", 200, 40_000)
        ]
