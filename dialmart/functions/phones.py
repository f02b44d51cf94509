"""Phone number normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmart.functions.text import is_true

PHONE_DIGITS = 11


def normalize_phone(phone: Column | str, country_code: str) -> Column:
    """Convert to national format: keep ASCII digits and replace a leading country code with 0."""
    return F.regexp_replace(
        F.regexp_replace(phone, "[^0-9]+", ""), f"^{country_code}", "0"
    )


def is_valid_phone(phone_col: str = "phone_number") -> Column:
    """Check whether a phone number is exactly eleven ASCII digits. Null is invalid."""
    return is_true(F.col(phone_col).rlike(rf"\A[0-9]{{{PHONE_DIGITS}}}\z"))
