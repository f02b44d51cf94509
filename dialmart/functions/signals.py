"""Validation and banding of signal strength readings, in dBm."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNAL = "signal_strength_dbm"

# Inclusive range of readings that a handset can report.
MIN_SIGNAL_DBM = -120
MAX_SIGNAL_DBM = -30

# (label, minimum dBm) pairs, strongest band first. Anything below the last band is Poor.
Bands = tuple[tuple[str, float], ...]
DEFAULT_BANDS: Bands = (("Excellent", -70), ("Good", -90), ("Fair", -110))
STRICT_BANDS: Bands = (("Excellent", -40), ("Good", -70), ("Fair", -100))


def is_valid_signal(signal: str = SIGNAL) -> Column:
    """Check whether a reading is within the valid range; null if the reading is null."""
    return F.col(signal).between(MIN_SIGNAL_DBM, MAX_SIGNAL_DBM)


def is_poor_signal(signal: str = SIGNAL) -> Column:
    """Check whether a reading is below the lowest threshold in ``DEFAULT_BANDS``."""
    _, min_fair_dbm = DEFAULT_BANDS[-1]
    return F.col(signal) < min_fair_dbm


def signal_band(bands: Bands = DEFAULT_BANDS, signal: str = SIGNAL) -> Column:
    """Return the band for a reading, even if out of range, or ``Unknown`` if it is null."""
    reading = F.col(signal)
    band = F.when(reading.isNull(), "Unknown")
    for label, min_dbm in bands:
        band = band.when(reading >= min_dbm, label)
    return band.otherwise("Poor")
