"""Exact monetary aggregates and revenue-based customer segments.

Amounts are summed as decimals so that totals do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE = "revenue_naira"
AMOUNT_TYPE = "decimal(38,2)"

# Mean revenue per rated call, in naira, that a customer must exceed to be in a segment.
PREMIUM_THRESHOLD = 800
STANDARD_THRESHOLD = 300


def to_decimal(amount: Column | str = REVENUE) -> Column:
    """Cast an amount to two decimal places with HALF_UP rounding. NaN and infinity become null."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast(AMOUNT_TYPE)


def decimal_sum(amount: Column | str = REVENUE) -> Column:
    """Sum amounts as decimals; null if there are no valid values."""
    return F.sum(to_decimal(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to double for reporting, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast("double")


def sum_or_zero(amount: Column | str = REVENUE) -> Column:
    return amount_or_zero(decimal_sum(amount))


def revenue_segment(revenue: Column, rated_calls: Column) -> Column:
    """Classify as Premium, Standard or Basic by mean revenue, avoiding division."""
    return (
        F.when(revenue > rated_calls * PREMIUM_THRESHOLD, "Premium")
        .when(revenue > rated_calls * STANDARD_THRESHOLD, "Standard")
        .otherwise("Basic")
    )
