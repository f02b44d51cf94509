"""Predict call failures from call conditions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import timestamp_literal
from dialmart.functions.outcomes import failed_calls
from dialmart.functions.signals import SIGNAL, is_valid_signal
from dialmart.functions.towers import folded_tower
from dialmart.models.linear import fit_probability
from dialmart.rules import TRAINING_CUTOFF
from dialmart.schema import with_double_measures
from dialmart.sources.tables import read_staged_records

# Knots of the piecewise linear signal strength effect, in dBm.
SIGNAL_KNOTS = (-30, -70, -80, -90, -100, -110)
COEFFICIENT_PRIOR_SCALE = 0.3

_SIGNAL_HINGE_FEATURES = [f"below_{-knot}" for knot in SIGNAL_KNOTS]
_CATEGORICAL_FEATURES = [
    "network_type",
    "call_type",
    "roaming",
    "tower",
    "hour",
    "signal_valid",
]


def failure_risk(records: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict ``failure_probability`` for calls from ``cutoff`` on, training on earlier calls.

    Uses logistic regression on signal, network, call type, tower, roaming and hour of the day.
    """
    is_before_cutoff = F.col("call_timestamp") < timestamp_literal(cutoff)
    calls_df = records.withColumns(_derived_features())
    # Calls with identical features are correlated: they share outages and may be duplicates.
    # Each feature combination is therefore weighted by the square root of its call count.
    label_counts = F.stack(F.lit(2), F.lit(1), "failures", F.lit(0), "successes").alias(
        "label", "n"
    )
    train_df = (
        calls_df.where(is_before_cutoff & F.col("call_success").isNotNull())
        .groupBy(*_SIGNAL_HINGE_FEATURES, *_CATEGORICAL_FEATURES)
        .agg(
            failed_calls().alias("failures"),
            F.count_if("call_success").alias("successes"),
        )
        .select("*", label_counts)
        .where(F.col("n") > 0)
        .withColumn(
            "weight", F.col("n") / F.sqrt(F.col("failures") + F.col("successes"))
        )
    )
    predict = fit_probability(
        train_df, _SIGNAL_HINGE_FEATURES, _CATEGORICAL_FEATURES, COEFFICIENT_PRIOR_SCALE
    )
    return predict(calls_df.where(~is_before_cutoff), "failure_probability").select(
        "call_id", "call_timestamp", SIGNAL, "call_success", "failure_probability"
    )


def _derived_features() -> dict[str, Column]:
    """Build the derived features. Invalid signal readings are uninformative, so treated as null."""
    signal_dbm = F.when(is_valid_signal(), F.round(SIGNAL))
    return {
        **{
            name: F.greatest((knot - signal_dbm) / 10, F.lit(0.0))
            for name, knot in zip(_SIGNAL_HINGE_FEATURES, SIGNAL_KNOTS, strict=True)
        },
        "tower": folded_tower(),
        "hour": F.hour("call_timestamp"),
        "signal_valid": is_valid_signal(),
    }


def call_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the calls from October 2024 on by their risk of failure."""
    return with_double_measures(failure_risk(read_staged_records(spark, data_dir)))
