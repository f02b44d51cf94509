"""The validation stage, which flags records without dropping any."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.phones import is_valid_phone
from dialmart.functions.signals import SIGNAL, is_valid_signal
from dialmart.functions.text import is_true
from dialmart.operators.summary import summary_rows

_TESTED_COLUMNS = {"phone_valid": "phone_number", "signal_valid": SIGNAL}


def validate(records: DataFrame) -> DataFrame:
    """Add the ``phone_valid`` and ``signal_valid`` flags; the latter is null without a reading."""
    return records.withColumns(
        {"phone_valid": is_valid_phone(), "signal_valid": is_valid_signal()}
    )


def invalid_counts() -> list[Column]:
    """Return the ``invalid_phones`` and ``invalid_signals`` aggregates for validated records."""
    return [
        F.count_if(~F.col("phone_valid")).alias("invalid_phones"),
        F.count_if(~F.col("signal_valid")).alias("invalid_signals"),
    ]


def summarize_flags(validated: DataFrame) -> DataFrame:
    """Return one row per flag with its valid, invalid and unknown record counts."""
    return summary_rows(
        validated,
        [
            {
                "flag_name": F.lit(flag),
                "total_rows": F.count("*"),
                "present_rows": F.count(source_column),
                "valid_rows": F.count_if(flag),
                "invalid_rows": F.count_if(~F.col(flag)),
                "unknown_rows": F.count_if(F.col(flag).isNull()),
                "not_valid_rows": F.count_if(~is_true(flag)),
            }
            for flag, source_column in _TESTED_COLUMNS.items()
        ],
    )
