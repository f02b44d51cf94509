"""Aggregates over call outcomes. A null outcome counts as neither a failure nor a success."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_calls() -> Column:
    return F.count_if(~F.col("call_success"))


def failure_rate() -> Column:
    """Return the fraction of non-null outcomes that are failures; null if no outcome is known."""
    return F.try_divide(failed_calls(), F.count("call_success"))
