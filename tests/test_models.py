"""Each model must beat a simple baseline on held-out data, without data leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmart.models import (
    anomalies,
    churn,
    failures,
    forecast,
    tariffs,
    usage_clusters,
)
from dialmart.models.linear import fit_probability
from dialmart.sources.tables import read_staged_records
from tests.support import make_staged_record, collect_column, create_df, collect_rows

CUTOFF = "2024-10-01"
AFTER_CUTOFF_FILTER = f"call_timestamp >= timestamp_ntz'{CUTOFF}'"


@pytest.fixture(scope="module")
def records(spark, sample_dir) -> DataFrame:
    return read_staged_records(spark, sample_dir)


@pytest.fixture(scope="module")
def calls(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/call_records.parquet")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def assert_same_scores(
    actual_df: DataFrame, expected_pdf: pd.DataFrame, column: str
) -> None:
    assert collect_column(actual_df, column) == pytest.approx(
        sorted(expected_pdf[column]), rel=1e-6
    )


def test_failure_risk_beats_base_rate_and_signal_only_baselines(records, calls):
    scored_pdf = failures.failure_risk(records).toPandas()
    assert len(scored_pdf) == (calls.call_timestamp >= CUTOFF).sum()
    labeled_pdf = scored_pdf.dropna(subset="call_success")
    failed = ~labeled_pdf.call_success.astype(bool)
    risk = labeled_pdf.failure_probability
    base_rate = 1 - calls[calls.call_timestamp < CUTOFF].call_success.dropna().mean()
    assert ((risk - failed) ** 2).mean() < ((base_rate - failed) ** 2).mean()
    signal_baseline = -labeled_pdf.signal_strength_dbm.fillna(np.inf)
    assert compute_roc_auc(failed, risk) > compute_roc_auc(failed, signal_baseline)

    relabeled_df = records.withColumn(
        "call_success", F.expr(f"call_success AND NOT {AFTER_CUTOFF_FILTER}")
    )
    assert_same_scores(
        failures.failure_risk(relabeled_df), scored_pdf, "failure_probability"
    )


def test_revenue_estimates_halve_mae_of_median_baseline(records, calls):
    scored_pdf = tariffs.revenue_estimates(records).toPandas()
    train_revenue = (
        calls[calls.call_timestamp < CUTOFF].revenue_naira.dropna().astype(float)
    )
    assert len(scored_pdf) == len(calls) - len(train_revenue)
    actual_revenue = scored_pdf.revenue_naira.astype(float)
    mae = (scored_pdf.estimated_revenue - actual_revenue).abs().mean()
    assert mae < 0.5 * (train_revenue.median() - actual_revenue).abs().mean()

    relabeled_df = records.withColumn(
        "revenue_naira", F.expr(f"if({AFTER_CUTOFF_FILTER}, 9999, revenue_naira)")
    )
    assert_same_scores(
        tariffs.revenue_estimates(relabeled_df), scored_pdf, "estimated_revenue"
    )


def test_churn_risk_beats_recent_call_count_baseline(records, calls):
    scored_pdf = (
        churn.churn_risk(records).toPandas().set_index("customer_id").sort_index()
    )
    quarter = calls.call_timestamp.dt.to_period("Q")
    recent_calls = calls[quarter == "2024Q3"].customer_id.value_counts()
    assert scored_pdf.recent_calls.to_dict() == recent_calls.to_dict()
    assert (
        scored_pdf.churned
        != scored_pdf.index.isin(calls[quarter == "2024Q4"].customer_id)
    ).all()
    baseline_auc = compute_roc_auc(scored_pdf.churned, -scored_pdf.recent_calls)
    assert (
        compute_roc_auc(scored_pdf.churned, scored_pdf.churn_probability) > baseline_auc
    )

    assert_same_scores(
        churn.churn_risk(records.where(f"NOT {AFTER_CUTOFF_FILTER}")),
        scored_pdf,
        "churn_probability",
    )
    with pytest.raises(ValueError, match="first day of a quarter"):
        churn.churn_risk(records, date(2024, 9, 1))


def test_forecast_beats_seasonal_naive_baseline(records, calls):
    scored_pdf = forecast.traffic_forecast(records).toPandas()
    valid_calls_pdf = calls[
        ~calls.tower_id.fillna("UNKNOWN").str.match("UNKNOWN$|INVALID")
    ]
    daily_counts = pd.crosstab(
        valid_calls_pdf.tower_id, valid_calls_pdf.call_timestamp.dt.normalize()
    )
    dates = pd.date_range("2024-01-01", "2024-12-31")
    daily_counts = daily_counts.reindex(columns=dates, fill_value=0).to_numpy()
    history, actual = np.hsplit(daily_counts[daily_counts[:, :-28].any(axis=1)], [-28])

    by_tower_pdf = scored_pdf.pivot(index="tower_id", columns="call_date")
    predicted = by_tower_pdf.forecast_calls.to_numpy()
    assert (by_tower_pdf.actual_calls.to_numpy() == actual).all()
    assert predicted.sum() == pytest.approx(28 * history.sum(axis=0).mean(), rel=0.1)
    seasonal_naive = np.tile(history[:, -7:], 4)
    assert ((predicted - actual) ** 2).mean() < 0.75 * (
        (seasonal_naive - actual) ** 2
    ).mean()

    train_df = records.where("call_timestamp < timestamp_ntz'2024-12-04'")
    assert_same_scores(
        forecast.traffic_forecast(train_df), scored_pdf, "forecast_calls"
    )


def test_usage_clusters_converge_and_beat_largest_share_baseline(records, calls):
    customers_pdf = usage_clusters.usage_clusters(records).toPandas()
    customers_pdf = customers_pdf.set_index("customer_id").sort_index()
    shares_pdf = customers_pdf[list(usage_clusters.SHARES)]
    usage_flags = [
        *(calls.call_type.eq(call_type) for call_type in ("Voice", "Sms", "Data")),
        calls.roaming.eq(True),
    ]
    assert np.allclose(
        shares_pdf, pd.concat(usage_flags, axis=1).groupby(calls.customer_id).mean()
    )

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((shares_pdf - shares_pdf.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids_pdf = shares_pdf.groupby(customers_pdf.cluster_id).mean()
    nearest_cluster = (
        ((shares_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert (nearest_cluster == customers_pdf.cluster_id).mean() >= 0.99
    assert compute_inertia(customers_pdf.cluster_id) < compute_inertia(
        shares_pdf.idxmax(axis=1)
    )

    rerun_df = usage_clusters.usage_clusters(records.repartition(7))
    assert (
        dict(collect_rows(rerun_df, "customer_id", "cluster_id"))
        == customers_pdf.cluster_id.to_dict()
    )


@pytest.mark.parametrize(
    ("messages", "clusters"), [([0, 0, 0], 1), ([0, 0, 3], 2), (range(9), 4)]
)
def test_cluster_count_grows_with_distinct_usage_profiles(spark, messages, clusters):
    rows = [
        make_staged_record(
            customer_id=f"CU{n}", call_type="Sms" if call_index < sms_count else "Voice"
        )
        for n, sms_count in enumerate(messages)
        for call_index in range(20)
    ]
    clustered_df = usage_clusters.usage_clusters(create_df(spark, rows))
    assert set(collect_column(clustered_df, "cluster_id")) == set(range(clusters))


def test_flags_each_anomaly_type_but_not_consistently_heavy_usage(spark):
    rng = Random(6)
    rows = []
    anomaly_date = date(2024, 1, 20)
    anomalous_calls = {
        1: [{}] * 150,
        2: [{"tower_id": f"TW{n}"} for n in range(9)],
        3: [{"roaming": True}] * 7,
        4: [{"revenue_naira": 5000}] * 7,
    }
    for phone in range(30):
        for day in (datetime(2024, 1, 1) + timedelta(n) for n in range(40)):
            normal_calls = [{}] * (
                rng.randint(140, 160) if phone == 0 else rng.randint(5, 9)
            )
            base_record = make_staged_record(
                phone_number=f"055000000{phone:02d}",
                call_timestamp=day,
                revenue_naira=0,
            )
            calls = (
                anomalous_calls.get(phone, normal_calls)
                if day.date() == anomaly_date
                else normal_calls
            )
            rows += [base_record | overrides for overrides in calls]
    scored_df = anomalies.usage_anomalies(create_df(spark, rows))
    assert scored_df.count() == 30 * 40
    assert collect_rows(
        scored_df.where("needs_review"), "phone_number", "call_date", "main_reason"
    ) == [
        ("05500000001", anomaly_date, "calls"),
        ("05500000002", anomaly_date, "towers"),
        ("05500000003", anomaly_date, "roaming_calls"),
        ("05500000004", anomaly_date, "revenue"),
    ]


def test_fits_one_coefficient_per_tower_and_none_for_unseen_towers(spark):
    towers_df = spark.range(6000).selectExpr(
        "concat('TW', id) AS tower", "id % 2 AS label", "id"
    )
    train_df = towers_df.where("id < 3000").withColumn("weight", F.lit(50))
    predict = fit_probability(train_df, [], ["tower"], typical_effect=1)
    scored_df = predict(
        towers_df.withColumn("tower", F.nullif("tower", F.lit("TW5999"))), "risk"
    )
    assert scored_df.where("id < 3000 AND abs(risk - label) > 0.1").isEmpty()
    assert scored_df.where("id >= 3000").select("risk").distinct().count() == 1


SCORING_CASES = [
    (failures.failure_risk, "failure_probability", 1),
    (tariffs.revenue_estimates, "estimated_revenue", 10_000),
    (churn.churn_risk, "churn_probability", 1),
    (forecast.traffic_forecast, "forecast_calls", 1000),
    (usage_clusters.usage_clusters, "cluster_id", 3),
    (anomalies.usage_anomalies, "score", 100),
]


@pytest.mark.parametrize(("model", "column", "greatest"), SCORING_CASES)
def test_scores_stay_in_range_on_edge_case_sparse_and_empty_input(
    spark, awkward_dir, model, column, greatest
):
    null_record = dict.fromkeys(make_staged_record()) | {
        "call_timestamp": datetime(2024, 11, 1)
    }
    sparse_df = create_df(
        spark, [make_staged_record(call_timestamp=datetime(2024, 8, 1)), null_record]
    )
    for records_df in (read_staged_records(spark, awkward_dir), sparse_df):
        scores = collect_column(model(records_df), column)
        assert scores and all(0 <= score <= greatest for score in scores)
    assert model(create_df(spark, [])).isEmpty()
