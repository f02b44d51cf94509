"""Detect daily phone usage anomalies against each phone's baseline and its peer group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmart.functions.money import decimal_sum, sum_or_zero
from dialmart.functions.phones import is_valid_phone
from dialmart.functions.towers import is_valid_tower
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

BEHAVIOUR_METRICS = ("calls", "towers", "roaming_calls", "revenue")

# Number of other active days at which a phone's own history and the peer prior have equal weight.
PRIOR_DAYS = 5
# Standard deviation floor (log scale), so a single extra call is not flagged as an anomaly.
MIN_STDDEV = 0.25
REVIEW_SCORE_THRESHOLD = 4.0


def usage_anomalies(records: DataFrame) -> DataFrame:
    """Return anomaly scores for each valid phone and day with calls.

    ``own_score`` compares the day with the phone's other days, and ``peer_score`` with phones
    that have a similar number of active days. Each is the Euclidean norm of the z-scores of the
    four log-transformed metrics, clipped at zero because low usage is not suspicious. ``score``
    is their geometric mean, so a consistently busy phone doesn't rank highest every day.
    """
    phone_window = Window.partitionBy("phone_number")
    log_metrics = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in BEHAVIOUR_METRICS
    }
    daily_df = checkpoint(
        _daily_phone_metrics(records).withColumns(
            {
                "peers": F.floor(F.log2(F.count("*").over(phone_window))),
                "other_days": F.count("*").over(phone_window) - 1,
                **{
                    f"{name}_sum": F.sum(x).over(phone_window) - x
                    for name, x in log_metrics.items()
                },
                **{
                    f"{name}_square": F.sum(x * x).over(phone_window) - x * x
                    for name, x in log_metrics.items()
                },
            }
        )
    )
    # Peer groups are log2 buckets of the active day count, so there are at most a few dozen.
    peer_stats_df = daily_df.groupBy("peers").agg(
        *(F.avg(x).alias(f"{name}_mean") for name, x in log_metrics.items()),
        *(F.avg(x * x).alias(f"{name}_mean_square") for name, x in log_metrics.items()),
    )

    def smoothed_mean(own_sum: str, peer_mean: str) -> Column:
        return (F.col(own_sum) + PRIOR_DAYS * F.col(peer_mean)) / (
            F.col("other_days") + PRIOR_DAYS
        )

    own_z_scores, peer_z_scores = [], []
    for name, x in log_metrics.items():
        mean_col = f"{name}_mean"
        mean_square_col = f"{name}_mean_square"
        own_moments = smoothed_mean(f"{name}_sum", mean_col), smoothed_mean(
            f"{name}_square", mean_square_col
        )
        own_z_scores.append(_positive_z_score(x, *own_moments))
        peer_z_scores.append(
            _positive_z_score(x, F.col(mean_col), F.col(mean_square_col))
        )

    top_metric_index = F.array_position("over_own", F.array_max("over_own")).cast("int")
    score = F.sqrt(F.col("own_score") * F.col("peer_score"))
    return (
        daily_df.join(F.broadcast(peer_stats_df), "peers")
        .withColumns(
            {"over_own": F.array(*own_z_scores), "over_peers": F.array(*peer_z_scores)}
        )
        .withColumns(
            {
                "own_score": _euclidean_norm("over_own"),
                "peer_score": _euclidean_norm("over_peers"),
            }
        )
        .select(
            "phone_number",
            "call_date",
            *BEHAVIOUR_METRICS,
            "own_score",
            "peer_score",
            score.alias("score"),
            F.when(
                score > 0,
                F.element_at(F.lit(list(BEHAVIOUR_METRICS)), top_metric_index),
            ).alias("main_reason"),
            (score >= REVIEW_SCORE_THRESHOLD).alias("needs_review"),
        )
    )


def _daily_phone_metrics(records: DataFrame) -> DataFrame:
    """Aggregate usage metrics to one row per phone and day, regardless of call volume."""
    return (
        records.where(is_valid_phone() & F.col("call_timestamp").isNotNull())
        .groupBy(
            "phone_number", F.to_date("call_timestamp").alias("call_date"), "tower_id"
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_if("roaming").alias("roaming_calls"),
            decimal_sum().alias("revenue"),
        )
        .groupBy("phone_number", "call_date")
        .agg(
            F.sum("calls").alias("calls"),
            F.count_if(is_valid_tower()).alias("towers"),
            F.sum("roaming_calls").alias("roaming_calls"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def _positive_z_score(value: Column, mean: Column, mean_square: Column) -> Column:
    """Return the z-score of ``value``, or 0 if it is below the mean."""
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(MIN_STDDEV**2)))
    return F.greatest((value - mean) / stddev, F.lit(0.0))


def _euclidean_norm(array_col: str) -> Column:
    return F.sqrt(
        sum(F.pow(F.col(array_col)[i], 2) for i in range(len(BEHAVIOUR_METRICS)))
    )


def unusual_phone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each phone's daily usage for fraud review."""
    return usage_anomalies(read_staged_records(spark, data_dir))
