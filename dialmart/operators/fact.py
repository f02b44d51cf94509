"""The fact table: one row per in-scope call, with a foreign key to each dimension."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.functions.clock import date_key
from dialmart.functions.towers import folded_tower, fill_unknown
from dialmart.operators.copies import SALT, with_file_salt
from dialmart.operators.lookup import lookup
from dialmart.operators.ordered import number_by_time
from dialmart.rules import DEFAULT_CALENDAR, Calendar
from dialmart.schema import RECORD_COLUMNS, with_double_measures
from dialmart.scratch import Materialize, checkpoint

FACT_TABLE = "fact.call_details"
CALL_INDEX_TABLE = "fact.calls_by_key"

# The columns after ``call_sk``. This is also the tie-break order for calls with equal timestamps.
FACT_COLUMNS = (
    "call_id",
    "customer_sk",
    "tower_sk",
    "network_type_sk",
    "phone_sk",
    "call_type_sk",
    "date_sk",
    "time_sk",
    "call_duration_seconds",
    "revenue_naira",
    "data_usage_mb",
    "signal_strength_dbm",
    "call_timestamp",
    "call_success",
    "roaming",
)


class Dimension(NamedTuple):
    """A star schema dimension, defined by its name and natural key column."""

    name: str
    natural_key: str

    @property
    def table(self) -> str:
        return f"dim.{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_sk"

    def keys_in(self, dim_df: DataFrame) -> DataFrame:
        return dim_df.select(self.natural_key, self.key)


RECORD_DIMENSIONS = (
    Dimension("call_type", "call_type"),
    Dimension("network_type", "network_type"),
    Dimension("tower", "tower_id"),
    Dimension("customer", "customer_id"),
    Dimension("phone", "phone_number"),
)
DIMENSIONS = (
    *RECORD_DIMENSIONS,
    Dimension("time", "hour_24"),
    Dimension("date", "full_date"),
)


def calendar_calls(
    records: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Keep records that have a customer ID and fall within the calendar's date range."""
    return records.where(F.col("customer_id").isNotNull() & calendar.covers())


def date_time_keys() -> dict[str, Column]:
    """Derive the date and time keys directly from the timestamp, avoiding a join."""
    return {"date_sk": date_key("call_timestamp"), "time_sk": F.hour("call_timestamp")}


def resolve_surrogate_keys(
    records: DataFrame,
    dimensions: Mapping[str, DataFrame],
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    fold_invalid_towers: bool = False,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Look up surrogate keys for in-scope calls, returning ``FACT_COLUMNS`` and a salt column.

    A missing tower ID maps to ``UNKNOWN``. An invalid tower ID gets a null tower key to
    distinguish the two cases, unless ``fold_invalid_towers`` maps it to ``UNKNOWN`` too.

    Args:
        dimensions: The stored dimensions by table name.
        sizes: The measured size in bytes of each dimension's two key columns, if known.
    """
    tower_id = folded_tower() if fold_invalid_towers else fill_unknown("tower_id")
    calls = calendar_calls(records.select(*RECORD_COLUMNS), calendar).withColumn(
        "tower_id", tower_id
    )
    # All downstream steps share one salt column. It is pruned if none of them uses it.
    facts = with_file_salt(with_double_measures(calls))
    for dim in RECORD_DIMENSIONS:
        dim_keys = dim.keys_in(dimensions[dim.table])
        size_bytes = (sizes or {}).get(dim.table)
        facts = lookup(
            facts, dim_keys, dim.natural_key, table_bytes=size_bytes, keys_like=calls
        )
    return facts.withColumns(date_time_keys()).select(*FACT_COLUMNS, SALT)


def build_call_facts(
    records: DataFrame,
    dimensions: Mapping[str, DataFrame],
    calendar: Calendar = DEFAULT_CALENDAR,
    *,
    materialize: Materialize = checkpoint,
    **resolve_kwargs,
) -> DataFrame:
    """Apply ``resolve_surrogate_keys`` and assign a gapless ``call_sk`` in timestamp order."""
    return number_by_time(
        resolve_surrogate_keys(records, dimensions, calendar, **resolve_kwargs),
        "call_timestamp",
        [F.asc_nulls_last(name) for name in FACT_COLUMNS],
        "call_sk",
        times_like=calendar_calls(records, calendar),
        materialize=materialize,
    ).drop(SALT)
