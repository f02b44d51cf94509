"""Date and timestamp expressions.

Call timestamps are local times without a time zone (``timestamp_ntz``). Several built-ins
(``date_trunc``, ``date_format``, ``timestampdiff``, ``to_timestamp``) convert through the session
time zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

# Inclusive hour range for each period of the day. The remaining hours are Night.
DAY_PERIODS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 21)}
BUSINESS_HOURS = (8, 17)

MINUTES_PER_DAY = 24 * 60

_STANDARD_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SIGNED_YEAR = r"\+\d{5}"
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` or one of ``extra_formats``; null if invalid."""
    standard = F.when(text.rlike(_STANDARD_TIMESTAMP), text.try_cast("timestamp_ntz"))
    return F.coalesce(
        standard, *(parse_with_format(text, pattern) for pattern in extra_formats)
    )


def parse_with_format(text: Column, pattern: str) -> Column:
    """Strictly parse with a Spark datetime pattern; null if invalid or outside years 1 to 9999."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    seconds = F.unix_micros(utc_timestamp).try_cast("decimal(18,0)") / 10**6
    parsed = add_seconds(timestamp_literal(_EPOCH), seconds)
    return F.when(F.year(parsed).between(1, 9999) & ~text.rlike(_SIGNED_YEAR), parsed)


def add_seconds(moment: Column, seconds: Column) -> Column:
    return moment + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(moment: Column) -> Column:
    return seconds_between(timestamp_literal(_EPOCH), moment)


def epoch_day(moment: Column | str) -> Column:
    """Return the number of days since the Unix epoch."""
    return F.unix_date(F.to_date(moment))


def epoch_minute(moment: Column | str) -> Column:
    """Return the number of minutes since the Unix epoch."""
    day = epoch_day(moment).cast("bigint")
    return day * MINUTES_PER_DAY + F.hour(moment) * 60 + F.minute(moment)


def truncate_to_hour(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(moment).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def month_key(moment: Column | str) -> Column:
    """Return the month as a yyyyMM integer key."""
    return F.year(moment) * 100 + F.month(moment)


def date_key(moment: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def month_label(key: Column) -> Column:
    """Format a month key as yyyy-MM."""
    return F.regexp_replace(F.lpad(key.cast("string"), 6, "0"), "(..)$", "-$1")


def month_name(moment: Column | str) -> Column:
    return F.get(F.lit(MONTH_NAMES), F.month(moment) - 1)


def day_name(moment: Column | str) -> Column:
    return F.get(F.lit(DAY_NAMES), F.dayofweek(moment) - 1)


def is_weekend(moment: Column | str) -> Column:
    return F.weekday(moment) >= 5


def day_period(hour: Column) -> Column:
    """Bucket an hour into Morning, Afternoon, Evening or Night."""
    periods = (
        F.when(hour.between(*hours), label) for label, hours in DAY_PERIODS.items()
    )
    return F.coalesce(*periods, F.lit("Night"))
