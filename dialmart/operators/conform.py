"""Enforce the declared staging schema on processed records, as a database would on insert."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.money import REVENUE
from dialmart.functions.signals import SIGNAL
from dialmart.operators.lookup import lookup
from dialmart.schema import require_columns
from dialmart.scratch import Materialize, checkpoint

# Staging table schema. ``call_id`` is a UUID and the primary key.
DECLARED_TYPES = {
    "call_id": "string",
    "customer_id": "string",
    "phone_number": "string",
    "tower_id": "string",
    "call_type": "string",
    "call_duration_seconds": "double",
    "data_usage_mb": "double",
    "signal_strength_dbm": "int",
    "call_timestamp": "timestamp_ntz",
    "call_success": "boolean",
    "revenue_naira": "decimal(10,2)",
    "network_type": "string",
    "roaming": "boolean",
    "phone_valid": "boolean",
    "signal_valid": "boolean",
    "call_duration_minutes": "double",
    "call_month": "int",
    "call_hour": "int",
    "day_of_week": "string",
    "high_value_customers": "boolean",
    "signal_quality": "string",
}

# Maximum length, in characters, of each string column sourced from an export.
TEXT_LIMITS = {
    "customer_id": 255,
    "phone_number": 20,
    "tower_id": 255,
    "call_type": 10,
    "network_type": 10,
}

_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


class ConformResult(NamedTuple):
    """Conformed rows (one per call) and rejected input rows with the ``rule`` they violated."""

    accepted: DataFrame
    rejected: DataFrame


def conform(
    processed_df: DataFrame, materialize: Materialize = checkpoint
) -> ConformResult:
    """Enforce the declared types, length limits and primary key on strictly processed records.

    Rows that are identical after casting are deduplicated. If a ``call_id`` still has conflicting
    rows, all of them are rejected because there is no way to tell which is correct.
    """
    processed_df = require_columns(processed_df, DECLARED_TYPES).select(*DECLARED_TYPES)
    typed_cols = _cast_to_declared_types()
    checked_df = processed_df.withColumn("rule", _first_violated_rule(typed_cols))
    row_struct = F.struct(*(value.alias(name) for name, value in typed_cols.items()))
    # A call's rows are identical if min equals max. Both are partially aggregated before the shuffle.
    calls_df = materialize(
        checked_df.where(F.col("rule").isNull())
        .select(typed_cols["call_id"].alias("key"), row_struct.alias("row"))
        .groupBy("key")
        .agg(
            F.min("row").alias("row"),
            (F.min("row") != F.max("row")).alias("conflicting"),
        )
        .select("row.*", "conflicting")
    )
    conflicts_df = calls_df.where("conflicting").select(
        F.col("call_id").alias("key"), "conflicting"
    )
    rejected_df = (
        lookup(checked_df.withColumn("key", typed_cols["call_id"]), conflicts_df, "key")
        .withColumn(
            "rule", F.coalesce("rule", F.when(F.col("conflicting"), "call_id_repeated"))
        )
        .dropna(subset="rule")
        .select(*DECLARED_TYPES, "rule")
    )
    return ConformResult(
        calls_df.where(~F.col("conflicting")).drop("conflicting"), rejected_df
    )


def _cast_to_declared_types() -> dict[str, Column]:
    """Cast each column to its declared type. Out-of-range numbers become null."""
    typed_cols = {
        name: F.col(name).cast(data_type) for name, data_type in DECLARED_TYPES.items()
    }
    typed_cols["call_id"] = F.lower("call_id")
    typed_cols[SIGNAL] = F.round(SIGNAL).try_cast(DECLARED_TYPES[SIGNAL])
    typed_cols[REVENUE] = F.col(REVENUE).try_cast(DECLARED_TYPES[REVENUE])
    return typed_cols


def _first_violated_rule(typed_cols: dict[str, Column]) -> Column:
    call_id = F.col("call_id")
    rule = F.when(call_id.isNull(), "call_id_missing")
    rule = rule.when(~call_id.rlike(_UUID), "call_id_not_uuid")
    for name, max_length in TEXT_LIMITS.items():
        rule = rule.when(F.length(name) > max_length, f"{name}_too_long")
    for name in (SIGNAL, REVENUE):
        rule = rule.when(
            F.col(name).isNotNull() & typed_cols[name].isNull(), f"{name}_out_of_range"
        )
    return rule
