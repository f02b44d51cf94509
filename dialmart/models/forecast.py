"""Forecast daily call volume per tower."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.functions.towers import is_valid_tower
from dialmart.rules import Calendar
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_staged_records

DEFAULT_HISTORY = Calendar(date(2024, 1, 1), date(2024, 12, 3))
HORIZON_DAYS = 28

# Half-life of the exponential weights used to estimate a tower's level.
HALF_LIFE_DAYS = 56
# Call count at which a tower's weekly seasonality and the network prior have equal weight.
SEASONALITY_PRIOR_CALLS = 700

_WEEKDAYS = range(7)


def traffic_forecast(
    records: DataFrame,
    history: Calendar = DEFAULT_HISTORY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast and actual daily calls per tower for the days after ``history``.

    The forecast is the tower's level (an exponentially weighted mean of daily calls) times a
    weekday factor. Weekly seasonality for low-traffic towers is shrunk towards the network's.
    All towers are fitted in one aggregation.
    """
    horizon = Calendar(
        history.last_day + timedelta(1), history.last_day + timedelta(horizon_days)
    )
    ages = range(history.day_count)
    total_weight = sum(0.5 ** (age / HALF_LIFE_DAYS) for age in ages)
    weekday_counts = Counter(
        (history.last_day - timedelta(age)).weekday() for age in ages
    )
    if len(weekday_counts) < len(_WEEKDAYS):
        raise ValueError("a forecast needs at least a week of history")

    call_date = F.col("call_date")
    calls = F.col("calls")
    weekday = F.weekday("call_date")
    age = F.datediff(F.lit(history.last_day), call_date)
    past_calls = F.when(age >= 0, calls).otherwise(0)
    calls_by_weekday = [
        F.sum(past_calls * (weekday == n).cast("int")) for n in _WEEKDAYS
    ]
    horizon_entry = F.when(age < 0, F.struct(call_date, calls))
    tower_stats_df = checkpoint(
        records.where(
            is_valid_tower() & Calendar(history.first_day, horizon.last_day).covers()
        )
        .groupBy("tower_id", F.to_date("call_timestamp").alias("call_date"))
        .agg(F.count("*").alias("calls"))
        .groupBy("tower_id")
        .agg(
            F.sum(past_calls).alias("past_calls"),
            (F.sum(past_calls * F.pow(0.5, age / HALF_LIFE_DAYS)) / total_weight).alias(
                "level"
            ),
            F.array(*calls_by_weekday).alias("week"),
            F.map_from_entries(F.collect_list(horizon_entry)).alias("actual"),
        )
        .where(F.col("past_calls") > 0)
    )
    network_shares_df = tower_stats_df.agg(
        *(F.sum(F.col("week")[n]) / F.sum("past_calls") for n in _WEEKDAYS)
    )
    network_share = F.lit([share or 0.0 for share in network_shares_df.first()])[
        weekday
    ]
    call_share = (F.col("week")[weekday] + SEASONALITY_PRIOR_CALLS * network_share) / (
        F.col("past_calls") + SEASONALITY_PRIOR_CALLS
    )
    day_share = F.lit([weekday_counts[n] / history.day_count for n in _WEEKDAYS])[
        weekday
    ]
    return tower_stats_df.withColumn("call_date", F.explode(horizon.days())).select(
        "tower_id",
        call_date,
        F.coalesce(F.try_element_at("actual", call_date), F.lit(0)).alias(
            "actual_calls"
        ),
        (F.col("level") * call_share / day_share).alias("forecast_calls"),
    )


def tower_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tower's last four weeks of 2024 from the rest of the year."""
    return traffic_forecast(read_staged_records(spark, data_dir))
