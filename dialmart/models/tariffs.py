"""Estimate revenue for unrated calls."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.clock import timestamp_literal
from dialmart.functions.money import REVENUE, to_decimal, amount_or_zero
from dialmart.functions.text import is_true
from dialmart.models.linear import fit_mean
from dialmart.operators.lookup import lookup
from dialmart.rules import TRAINING_CUTOFF
from dialmart.schema import with_double_measures
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

# Prior strength: an effect estimated from this many calls is shrunk by half.
TARIFF_PRIOR_CALLS = 3
CUSTOMER_PRIOR_CALLS = 1

_TARIFF_FEATURES = [
    "call_type",
    "network_type",
    "roaming",
    "length_band",
    "volume_band",
]


def revenue_estimates(records: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on rated calls before ``cutoff`` and return ``estimated_revenue`` for all the others.

    The model mirrors billing. Calls are free if their outcome and duration bucket are mostly
    uncharged. Other calls cost a list price (based on type, duration, data volume, network and
    roaming) times a factor for the customer's plan. Both are fitted on the log scale to limit
    the influence of outliers. Because the factors multiply, the estimate is capped at the
    highest charge in the training data.
    """
    is_training_row = is_true(
        (F.col("call_timestamp") < timestamp_literal(cutoff)) & to_decimal().isNotNull()
    )
    is_charged = to_decimal() > 0
    log_revenue = F.log(REVENUE)
    calls_df = records.withColumns(_usage_features())
    charged_df = calls_df.where(is_training_row & is_charged)

    tariffs_df = charged_df.groupBy(*_TARIFF_FEATURES).agg(
        F.avg(log_revenue).alias("label"), F.count("*").alias("weight")
    )
    predict_list_price = fit_mean(tariffs_df, _TARIFF_FEATURES, TARIFF_PRIOR_CALLS)
    residual_sum = F.sum(log_revenue - F.col("log_list_price"))
    plan_factors_df = (
        predict_list_price(charged_df, "log_list_price")
        .groupBy("customer_id")
        .agg(
            (residual_sum / (F.count("*") + CUSTOMER_PRIOR_CALLS)).alias(
                "log_plan_factor"
            )
        )
    )
    is_mostly_free = F.count_if(~is_charged) > F.count_if(is_charged)
    outcomes_df = checkpoint(
        calls_df.where(is_training_row)
        .groupBy("outcome")
        .agg(is_mostly_free.alias("is_free"), F.max(REVENUE).alias("highest"))
    )
    max_charge = outcomes_df.agg(amount_or_zero(F.max("highest"))).first()[0]

    scoring_df = calls_df.where(~is_training_row)
    priced_df = predict_list_price(scoring_df, "log_list_price")
    priced_df = lookup(
        priced_df, outcomes_df.drop("highest"), "outcome", keys_like=scoring_df
    )
    priced_df = lookup(
        priced_df, checkpoint(plan_factors_df), "customer_id", keys_like=scoring_df
    )
    price = F.exp(F.col("log_list_price") + F.coalesce("log_plan_factor", F.lit(0.0)))
    capped_price = F.round(F.least(price, F.lit(max_charge)), 2)
    estimate = F.when(F.col("is_free"), 0.0).otherwise(capped_price)
    return priced_df.select(
        "call_id", "call_timestamp", REVENUE, estimate.alias("estimated_revenue")
    )


def _usage_features() -> dict[str, Column]:
    duration_bucket = _log_bucket("call_duration_seconds")
    volume_bucket = _log_bucket("data_usage_mb")
    return {
        "outcome": F.struct("call_success", duration_bucket.alias("length")),
        "length_band": F.concat_ws("/", "call_type", duration_bucket),
        "volume_band": F.concat_ws("/", "call_type", volume_bucket),
    }


def _log_bucket(col_name: str) -> Column:
    """Bucket a column in log2 steps of 0.5. Negative and missing values both map to null."""
    return F.when(F.col(col_name) >= 0, F.floor(2 * F.log2(F.col(col_name) + 1))).cast(
        "string"
    )


def missing_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for unrated calls and, as a holdout set, all calls from October 2024 on."""
    return with_double_measures(revenue_estimates(read_staged_records(spark, data_dir)))
