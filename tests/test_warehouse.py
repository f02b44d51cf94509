"""Test the star schema's contents for the worked example, key validation and storage layout."""

import re
from datetime import date

import pytest

from dialmart.operators import dimensions
from dialmart.reports.customers import get_customer_calls
from dialmart.rules import DEFAULT_CALENDAR, FIXED_RUN_TIME
from dialmart.sources import layout
from dialmart.sources.store import Store
from tests.worked_example import write_export


@pytest.fixture(scope="module")
def example_store(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("example") / "it's a store"))


def test_time_and_date_dimension_boundary_values(spark):
    hours_by_key = {
        hour.time_sk: hour[1:] for hour in dimensions.time_dimension(spark).collect()
    }
    assert hours_by_key[0] == ("00:00:00", 0, 12, "AM", "Night", False)
    assert hours_by_key[12] == ("12:00:00", 12, 12, "PM", "Afternoon", True)
    assert hours_by_key[18] == ("18:00:00", 18, 6, "PM", "Evening", False)
    date_dim_df = dimensions.date_dimension(spark, DEFAULT_CALENDAR, FIXED_RUN_TIME)
    days_by_key = {day.date_sk: day for day in date_dim_df.collect()}
    assert len(days_by_key) == 366
    assert (days_by_key[20240407].day_of_week, days_by_key[20240407].is_weekend) == (
        0,
        True,
    )
    assert (days_by_key[20241230].week_of_year, days_by_key[20241230].year_num) == (
        1,
        2024,
    )
