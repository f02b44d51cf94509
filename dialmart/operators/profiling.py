"""Data quality profiling for raw exports. Each profile takes one pass for any number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.phones import normalize_phone
from dialmart.functions.signals import SIGNAL
from dialmart.operators.cleaning import DEFAULTS, has_keys, nan_to_null
from dialmart.operators.copies import (
    DUPLICATE_COUNT_COLUMN,
    count_duplicates,
    repeat_rows,
)
from dialmart.operators.summary import summary_rows
from dialmart.rules import DEFAULT_RULES, Rules

CATEGORY_COLUMNS = ("call_success", "roaming", "call_type", "network_type")


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, nulls, duplicate rows and negative durations."""
    occurrences = F.col(DUPLICATE_COUNT_COLUMN)

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    nulls_in_row = sum(F.isnull(name).cast("int") for name in raw_df.columns)
    row_count = sum_or_zero(occurrences)
    null_cells = sum_or_zero(occurrences * nulls_in_row)
    missing_pct = F.try_divide(
        (null_cells * 100).cast("decimal(20,0)"), row_count * len(raw_df.columns)
    )
    return count_duplicates(nan_to_null(raw_df)).agg(
        row_count.alias("row_count"),
        F.lit(len(raw_df.columns)).alias("column_count"),
        null_cells.alias("null_cells"),
        F.bround(missing_pct, 2).cast("double").alias("missing_pct"),
        sum_or_zero(occurrences - 1).alias("surplus_duplicates"),
        sum_or_zero(F.when(occurrences > 1, occurrences)).alias(
            "rows_in_duplicate_sets"
        ),
        sum_or_zero(F.when(_has_negative_duration(), occurrences)).alias(
            "negative_durations"
        ),
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count and null count at three cleaning stages.

    ``raw`` covers all rows, ``keyed`` covers rows with a customer ID and phone number, and
    ``filled`` covers the keyed rows after defaults are applied.
    """
    grouped_counts = (
        nan_to_null(raw_df)
        .groupBy(has_keys().alias("keyed"))
        .agg(
            F.count("*").alias("rows"),
            *(F.count(name).alias(name) for name in raw_df.columns)
        )
    )
    count_columns = ["rows", *raw_df.columns]
    zero = F.lit(0)
    raw_counts = {name: F.coalesce(F.sum(name), zero) for name in count_columns}
    keyed_counts = {
        name: F.coalesce(F.sum(F.when(F.col("keyed"), F.col(name))), zero)
        for name in count_columns
    }
    filled_counts = keyed_counts | dict.fromkeys(DEFAULTS, keyed_counts["rows"])
    # Median imputation fills every row as long as there is at least one non-null reading.
    filled_counts[SIGNAL] = F.when(
        keyed_counts[SIGNAL] > 0, keyed_counts["rows"]
    ).otherwise(zero)
    stage_counts = summary_rows(
        grouped_counts,
        [
            {"stage": F.lit(stage), **counts}
            for stage, counts in {
                "raw": raw_counts,
                "keyed": keyed_counts,
                "filled": filled_counts,
            }.items()
        ],
    )
    dtype_map = F.create_map(*(F.lit(item) for pair in raw_df.dtypes for item in pair))
    return stage_counts.unpivot(
        ["stage", "rows"], raw_df.columns, "column_name", "non_null_count"
    ).select(
        "stage",
        "column_name",
        dtype_map[F.col("column_name")].alias("data_type"),
        "non_null_count",
        (F.col("rows") - F.col("non_null_count")).alias("null_count"),
    )


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return all occurrences of exact duplicate rows, with the occurrence count in ``copies``."""
    occurrences = F.col(DUPLICATE_COUNT_COLUMN)
    return repeat_rows(
        count_duplicates(nan_to_null(raw_df)).where(occurrences > 1), occurrences
    )


def value_counts(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Count each non-null value per column, most frequent first. Missing columns are skipped."""
    existing_columns = [name for name in dict.fromkeys(columns) if name in df.columns]
    name_value_pairs = [
        F.struct(F.lit(name), F.col(name).cast("string").alias("value"))
        for name in existing_columns
    ]
    return (
        df.select(
            F.inline(
                F.array(*name_value_pairs).cast(
                    "array<struct<column_name string, value string>>"
                )
            )
        )
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), "value")
    )


def phone_length_distribution(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distribution of ``raw`` and ``standardized`` phone number lengths."""
    lengths = raw_df.dropna(subset="phone_number").select(
        F.length("phone_number").alias("raw"),
        F.length(normalize_phone("phone_number", rules.country_code)).alias(
            "standardized"
        ),
    )
    return (
        lengths.unpivot([], lengths.columns, "stage", "phone_length")
        .groupBy("stage", "phone_length")
        .agg(F.count("*").alias("row_count"))
    )


def find_phones_by_length(raw_df: DataFrame, length: int) -> DataFrame:
    """Return raw phone numbers of the given length, including duplicates, to inspect formats."""
    return raw_df.where(F.length("phone_number") == length).select("phone_number")


def find_negative_durations(raw_df: DataFrame) -> DataFrame:
    """Return rows with a negative duration for manual review, since cleaning keeps them."""
    return nan_to_null(raw_df.where(_has_negative_duration()))


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first rows by ``order_by``, nulls last, breaking ties on the other columns."""
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return df.orderBy(*map(F.asc_nulls_last, sort_columns)).limit(count)


def _has_negative_duration() -> Column:
    return F.col("call_duration_seconds") < 0
