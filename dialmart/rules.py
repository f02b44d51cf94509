"""Business rules and date ranges that can be configured per run."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialmart.functions.clock import timestamp_literal
from dialmart.functions.signals import DEFAULT_BANDS, STRICT_BANDS, Bands


@dataclass(frozen=True)
class Rules:
    """Configuration for cleaning and enriching raw records.

    Attributes:
        country_code: Dialling code that is replaced with 0 at the start of a phone number.
        extra_timestamp_formats: Spark datetime patterns accepted besides ``yyyy-MM-dd HH:mm:ss``.
        strict_timestamps: Treat an unparseable timestamp as an error and keep rows with no
            timestamp. By default, both kinds of row are dropped.
        month_as_number: Write ``call_month`` as 1 to 12 instead of the month name.
        high_value_quantile: Calls with revenue above this quantile are high-value.
        high_value_column: Name of the high-value flag column.
        signal_bands: Signal strength bands used to derive ``signal_quality``.
    """

    country_code: str = "234"
    extra_timestamp_formats: tuple[str, ...] = ()
    strict_timestamps: bool = False
    month_as_number: bool = False
    high_value_quantile: float = 0.8
    high_value_column: str = "high_value_customer"
    signal_bands: Bands = DEFAULT_BANDS


DEFAULT_RULES = Rules()
STRICT_RULES = Rules(
    strict_timestamps=True,
    month_as_number=True,
    high_value_column="high_value_customers",
    signal_bands=STRICT_BANDS,
)


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"the calendar ends on {self.last_day}, before it starts")

    @classmethod
    def of_months(cls, year: int, month: int, num_months: int = 1) -> "Calendar":
        """Return ``num_months`` whole months starting at ``month``, which may be outside 1-12."""
        start_index = year * 12 + month - 1
        start, end = (
            date(index // 12, index % 12 + 1, 1)
            for index in (start_index, start_index + num_months)
        )
        return cls(start, end - timedelta(days=1))

    @classmethod
    def of_year(cls, year: int) -> "Calendar":
        return cls.of_months(year, 1, 12)

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def days(self) -> Column:
        """Return an array column of every date in the range."""
        return F.sequence(F.lit(self.first_day), F.lit(self.last_day))

    def covers(self, timestamp_col: str = "call_timestamp") -> Column:
        """Check whether a timestamp is in the range, in a form that allows predicate pushdown."""
        timestamp = F.col(timestamp_col)
        end = self.last_day + timedelta(days=1)
        return (timestamp >= timestamp_literal(self.first_day)) & (
            timestamp < timestamp_literal(end)
        )


DEFAULT_YEAR = 2024
DEFAULT_CALENDAR = Calendar.of_year(DEFAULT_YEAR)

# The named queries use this run timestamp in their output so that results are reproducible.
FIXED_RUN_TIME = datetime(2025, 1, 15)

# By default, models are trained on calls before this date and evaluated on the later ones.
TRAINING_CUTOFF = date(2024, 10, 1)
