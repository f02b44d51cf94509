"""The cleaning stage.

Step order is part of the business rules. The signal median is computed after dropping rows with
null keys and before deduplication. Deduplication runs after imputation and before values are
standardized, so ``call_id`` is not unique in the output.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dialmart.functions.clock import parse_timestamp
from dialmart.functions.phones import normalize_phone
from dialmart.functions.signals import SIGNAL
from dialmart.functions.text import parse_flag, title_case
from dialmart.functions.towers import UNKNOWN
from dialmart.operators.copies import (
    DUPLICATE_COUNT_COLUMN,
    count_duplicates,
    repeat_rows,
)
from dialmart.operators.quantiles import quantile
from dialmart.rules import DEFAULT_RULES, Rules
from dialmart.schema import MEASURES

# Defaults for missing values. Signal is imputed with the median; revenue is never imputed.
DEFAULTS = {"call_duration_seconds": 0.0, "data_usage_mb": 0.0, "tower_id": UNKNOWN}
_IMPUTED_COLUMNS = (*DEFAULTS, SIGNAL)

BAD_TIMESTAMP = "bad_timestamp"


def clean(
    raw_df: DataFrame,
    signal_default: float | None,
    rules: Rules = DEFAULT_RULES,
    observation: Observation | None = None,
) -> DataFrame:
    """Drop invalid rows, fill defaults, deduplicate and standardize in one shuffle.

    Args:
        signal_default: Fill value for a missing signal; usually ``signal_median(raw_df)``.
        rules: With strict timestamps, null timestamps are kept and unparseable ones raise an error.
        observation: Collects ``rows_read`` and, for rows with keys, ``distinct_rows`` and
            ``dropped_duplicates`` when the result is written.
    """
    filled_df = fill_defaults(nan_to_null(raw_df), signal_default)
    # Collapse rows with null keys into one all-null row so they can be counted after the shuffle.
    # A count taken before the shuffle would be inflated whenever a lost task is retried.
    df = filled_df.select(
        *(F.when(has_keys(), F.col(name)).alias(name) for name in raw_df.columns)
    )
    if rules.strict_timestamps:
        parse_error = F.raise_error(
            F.concat(F.lit("unreadable call_timestamp: "), "call_timestamp")
        )
        timestamp = F.coalesce(
            parse_call_timestamp(rules),
            F.when(F.isnotnull("call_timestamp"), parse_error),
        )
        df = _deduplicate(df.withColumn("call_timestamp", timestamp), observation)
    else:
        df = drop_invalid_timestamps(_deduplicate(df, observation), rules)
    return standardize(df, rules)


def nan_to_null(raw_df: DataFrame) -> DataFrame:
    """Replace NaN with null in the measure columns, since Spark sorts NaN above all numbers."""
    return raw_df.withColumns({name: F.nanvl(name, F.lit(None)) for name in MEASURES})


def has_keys() -> Column:
    """Check that a row has the customer ID and phone number required for billing."""
    return F.col("customer_id").isNotNull() & F.col("phone_number").isNotNull()


def signal_median(raw_df: DataFrame) -> float | None:
    """Compute the exact median signal over rows with non-null keys, including duplicates."""
    return quantile(raw_df.where(has_keys()), SIGNAL, 0.5)


def fill_defaults(df: DataFrame, signal_default: float | None) -> DataFrame:
    defaults = {**DEFAULTS, SIGNAL: signal_default}
    return df.withColumns(
        {name: F.coalesce(name, F.lit(defaults[name])) for name in _IMPUTED_COLUMNS}
    )


def parse_call_timestamp(rules: Rules = DEFAULT_RULES) -> Column:
    """Parse the raw ``call_timestamp`` as wall-clock time; null if missing or unparseable."""
    return parse_timestamp(F.col("call_timestamp"), rules.extra_timestamp_formats)


def has_unparseable_timestamp(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a raw timestamp is non-null but invalid in every accepted format."""
    return F.col("call_timestamp").isNotNull() & parse_call_timestamp(rules).isNull()


def drop_invalid_timestamps(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``call_timestamp`` and drop rows where it is missing or unparseable."""
    return df.withColumn("call_timestamp", parse_call_timestamp(rules)).dropna(
        subset="call_timestamp"
    )


def standardize(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize flags, categories and phone numbers to their canonical formats."""
    return df.withColumns(
        {
            "call_success": parse_flag("call_success"),
            "roaming": parse_flag("roaming"),
            "call_type": title_case("call_type"),
            "network_type": F.upper("network_type"),
            "phone_number": normalize_phone("phone_number", rules.country_code),
        }
    )


def get_dropped_rows(
    raw_df: DataFrame, signal_default: float | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the original rows that ``clean`` drops, each with the first applicable ``reason``.

    Rows that are identical after imputation differ only in which of the four imputed columns were
    null. Counting the 16 null bitmasks per imputed row is therefore enough to reconstruct them in
    one shuffle. The most complete row in each duplicate group is treated as the one retained.
    """
    null_mask, counts = F.col("gaps"), F.col("counts")
    null_mask_expr = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(_IMPUTED_COLUMNS)
    )
    count_exprs = [
        F.count_if(null_mask == mask) for mask in range(2 ** len(_IMPUTED_COLUMNS))
    ]
    original_values = {
        name: F.when(F.getbit(null_mask, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(_IMPUTED_COLUMNS)
    }
    is_most_complete = (
        F.coalesce(F.array_max(F.slice(counts, 1, null_mask)), F.lit(0)) == 0
    )
    retained_count = (has_keys() & is_most_complete).cast("bigint")
    drop_reason = (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("phone_number").isNull(), "missing_phone")
        .otherwise("duplicate")
    )
    has_bad_timestamp = (
        has_unparseable_timestamp(rules)
        if rules.strict_timestamps
        else parse_call_timestamp(rules).isNull()
    )
    drop_counts = F.array(
        F.struct(
            drop_reason.alias("reason"),
            (F.col(DUPLICATE_COUNT_COLUMN) - retained_count).alias("lost"),
        ),
        F.struct(
            F.lit(BAD_TIMESTAMP).alias("reason"),
            F.when(has_bad_timestamp, retained_count).alias("lost"),
        ),
    )
    counts_df = (
        fill_defaults(
            nan_to_null(raw_df).withColumn("gaps", null_mask_expr), signal_default
        )
        .groupBy(*raw_df.columns)
        .agg(F.array(*count_exprs).alias("counts"))
        .select("*", F.posexplode(counts).alias("gaps", DUPLICATE_COUNT_COLUMN))
        .where(F.col(DUPLICATE_COUNT_COLUMN) > 0)
        .withColumns(original_values)
        .select(*raw_df.columns, F.inline(drop_counts))
    )
    return repeat_rows(counts_df, F.col("lost")).drop("lost")


def _deduplicate(df: DataFrame, observation: Observation | None) -> DataFrame:
    counts_df = count_duplicates(df)
    if observation is not None:
        counts_df = counts_df.observe(
            observation,
            F.coalesce(F.sum(DUPLICATE_COUNT_COLUMN), F.lit(0)).alias("rows_read"),
            F.count_if(has_keys()).alias("distinct_rows"),
            F.sum(F.when(has_keys(), F.col(DUPLICATE_COUNT_COLUMN) - 1)).alias(
                "dropped_duplicates"
            ),
        )
    return counts_df.where(has_keys()).drop(DUPLICATE_COUNT_COLUMN)
