"""Predict churn for active customers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.models.linear import fit_probability
from dialmart.operators.fact import calendar_calls
from dialmart.rules import TRAINING_CUTOFF, Calendar
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

COEFFICIENT_PRIOR_SCALE = 0.5


def churn_risk(
    records: DataFrame, cutoff: date = TRAINING_CUTOFF, training_quarters: int = 2
) -> DataFrame:
    """Predict next-quarter churn for customers active in the quarter before ``cutoff``.

    A logistic regression is trained on earlier quarters, whose labels are known by ``cutoff``.
    The returned ``churned`` is the actual outcome (no calls) and does not affect the prediction.

    Args:
        training_quarters: Number of most recent labelled quarters to train on. Older quarters
            are excluded because behaviour drifts; every active customer is still scored.
    """
    if cutoff.day != 1 or cutoff.month % 3 != 1:
        raise ValueError(f"{cutoff} is not the first day of a quarter")
    first_month = cutoff.month - 3 * (training_quarters + 1)
    quarters = Calendar.of_months(cutoff.year, first_month, 3 * (training_quarters + 2))
    features = _features()
    activity_df = checkpoint(_quarterly_activity(records, quarters)).withColumns(
        features
    )
    train_df = activity_df.where(F.col("next_quarter") < F.lit(cutoff)).withColumns(
        {"label": F.col("churned").cast("int"), "weight": F.lit(1)}
    )
    predict = fit_probability(train_df, list(features), [], COEFFICIENT_PRIOR_SCALE)
    active_df = activity_df.where(F.col("next_quarter") == F.lit(cutoff))
    return predict(active_df, "churn_probability").select(
        "customer_id",
        F.col("calls").alias("recent_calls"),
        "churned",
        "churn_probability",
    )


def _quarterly_activity(records: DataFrame, quarters: Calendar) -> DataFrame:
    """Aggregate calls per customer and active quarter, keyed by the start of the next quarter."""
    call_date = F.to_date("call_timestamp")
    next_quarter = F.col("next_quarter")
    lead_quarter = F.lead(next_quarter).over(
        Window.partitionBy("customer_id").orderBy(next_quarter)
    )
    return (
        calendar_calls(records, quarters)
        .groupBy(
            "customer_id",
            F.add_months(F.trunc(call_date, "quarter"), 3).alias("next_quarter"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.min(call_date).alias("first_day"),
            F.max(call_date).alias("last_day"),
        )
        .withColumn("churned", ~lead_quarter.eqNullSafe(F.add_months(next_quarter, 3)))
    )


def _features() -> dict[str, Column]:
    """Build features for call frequency, recency and the calls expected while inactive."""
    days_inactive = F.datediff("next_quarter", "last_day")
    daily_calls = F.col("calls") / F.datediff("next_quarter", "first_day")
    return {
        "frequency": F.log("calls"),
        "months_silent": days_inactive / 30,
        "calls_missed": F.log1p(daily_calls * days_inactive),
    }


def customer_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers active in Q3 2024 by their risk of churning in Q4."""
    return churn_risk(read_staged_records(spark, data_dir))
