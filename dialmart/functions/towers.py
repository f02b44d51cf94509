"""Tower id validation and placeholder handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
INVALID_PREFIX = "INVALID"


def fill_unknown(column: str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def is_invalid_tower(tower_col: str = "tower_id") -> Column:
    """Check whether the network switch marked the id as invalid."""
    return F.col(tower_col).startswith(INVALID_PREFIX)


def is_valid_tower(tower_col: str = "tower_id") -> Column:
    """Check whether the id is non-null and not a placeholder."""
    return (F.col(tower_col) != UNKNOWN) & ~is_invalid_tower(tower_col)


def folded_tower(tower_col: str = "tower_id") -> Column:
    """Replace null and invalid ids with ``UNKNOWN``."""
    return F.when(~is_invalid_tower(tower_col), F.col(tower_col)).otherwise(UNKNOWN)


def tower_status(tower_col: str = "tower_id") -> Column:
    """Return the status for a normalized tower id."""
    return F.when(F.col(tower_col) == UNKNOWN, "needs_repair").otherwise("Active")
