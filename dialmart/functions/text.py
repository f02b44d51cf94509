"""Normalization of boolean flags and categorical values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boolean strings used in the exports, in lowercase.
TRUE_VALUES = ("yes", "true", "1", "y")
FALSE_VALUES = ("no", "false", "0", "n")


def parse_flag(text: Column | str) -> Column:
    """Parse a boolean string case-insensitively; null if unrecognized.

    A cast would also accept ``t`` and whitespace-padded values, which are not valid in an export.
    """
    value = F.lower(text)
    return F.when(value.isin(*TRUE_VALUES), True).when(value.isin(*FALSE_VALUES), False)


def is_true(flag: Column | str) -> Column:
    """Evaluate a nullable boolean, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of letters, so that ``vIDEO-cALL`` becomes ``Video-Call``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
