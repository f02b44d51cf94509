"""Feature engineering: add derived columns to call records for analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.clock import day_name, month_name
from dialmart.functions.money import REVENUE
from dialmart.functions.signals import signal_band
from dialmart.functions.text import is_true
from dialmart.operators.quantiles import quantile
from dialmart.rules import DEFAULT_RULES, Rules


def revenue_threshold(records: DataFrame, rules: Rules = DEFAULT_RULES) -> float | None:
    """Compute the high-value revenue threshold as an exact quantile over all records."""
    return quantile(records, REVENUE, rules.high_value_quantile)


def is_high_value(threshold: float | None) -> Column:
    """Return whether a call's revenue exceeds ``threshold``, or false if the call is unrated."""
    return is_true(F.col(REVENUE).cast("double") > F.lit(threshold))


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded half-even to two decimals in double arithmetic.

    ``round`` and ``bround`` convert via decimal strings and give different results at 7.5 and
    60.9 seconds. Adding zero normalizes the -0.0 from a tiny negative duration to 0.0.
    """
    return F.rint(seconds.cast("double") / 60 * 100) / 100 + 0.0


def enrich(
    records: DataFrame, threshold: float | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the duration in minutes, month, hour, weekday, high-value flag and signal band.

    ``threshold`` is usually ``revenue_threshold(records)``. Despite its column name, the
    high-value flag describes the call and not the customer.
    """
    month_fn = F.month if rules.month_as_number else month_name
    return records.withColumns(
        {
            "call_duration_minutes": duration_minutes(F.col("call_duration_seconds")),
            "call_month": month_fn("call_timestamp"),
            "call_hour": F.hour("call_timestamp"),
            "day_of_week": day_name("call_timestamp"),
            rules.high_value_column: is_high_value(threshold),
            "signal_quality": signal_band(rules.signal_bands),
        }
    )
