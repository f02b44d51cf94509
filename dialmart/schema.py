"""Raw, staged and feed schemas for call detail records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column name: (raw type, staged type), in table order.
_RECORD_COLUMN_TYPES = {
    "call_id": ("string", "string"),
    "customer_id": ("string", "string"),
    "phone_number": ("string", "string"),
    "tower_id": ("string", "string"),
    "call_type": ("string", "string"),
    "call_duration_seconds": ("double", "decimal(10,2)"),
    "data_usage_mb": ("double", "decimal(12,2)"),
    "signal_strength_dbm": ("double", "int"),
    "call_timestamp": ("string", "timestamp_ntz"),
    "call_success": ("string", "boolean"),
    "revenue_naira": ("double", "decimal(10,2)"),
    "network_type": ("string", "string"),
    "roaming": ("string", "boolean"),
}

RECORD_COLUMNS = tuple(_RECORD_COLUMN_TYPES)
MEASURES = tuple(
    name for name, (raw, _) in _RECORD_COLUMN_TYPES.items() if raw == "double"
)

RAW_SCHEMA = ", ".join(
    f"{name} {raw}" for name, (raw, _) in _RECORD_COLUMN_TYPES.items()
)
STAGED_SCHEMA = ", ".join(
    f"{name} {staged}" for name, (_, staged) in _RECORD_COLUMN_TYPES.items()
)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {STAGED_SCHEMA}"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` if it has all of ``columns``, otherwise raise an error listing those missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"the input lacks the columns {', '.join(missing)}")
    return df


def with_double_measures(records: DataFrame) -> DataFrame:
    """Cast measure columns to double, the type used in all outputs, regardless of staged type."""
    return records.withColumns(
        {
            name: F.col(name).cast("double")
            for name in MEASURES
            if name in records.columns
        }
    )
