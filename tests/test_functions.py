"""Test column functions against hand-computed expected values. Phone numbers are fictitious."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dialmart.functions import clock, money, phones, signals, text, towers
from dialmart.operators.enrichment import duration_minutes
from dialmart.rules import Calendar
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type: str, cases: dict) -> None:
        df = create_df(spark, [(value,) for value in cases], f"x {data_type}")
        results = [result for result, in df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_flag_requires_exact_match_ignoring_case(check):
    recognized = {
        "YES": True,
        "True": True,
        "1": True,
        "y": True,
        "N": False,
        "0": False,
        "fALSE": False,
    }
    unrecognized = dict.fromkeys(["t", "f", "1.0", " yes", "", None])
    check(text.parse_flag("x"), "string", recognized | unrecognized)


def test_title_case_capitalizes_after_any_non_letter(check):
    cases = {
        "SMS": "Sms",
        "vIDEO-cALL": "Video-Call",
        "m2m": "M2M",
        "sms_BULK": "Sms_Bulk",
        "  two  WORDS ": "  Two  Words ",
        "ÉTÉ d'été": "Été D'Été",
        "": "",
        None: None,
    }
    check(text.title_case("x"), "string", cases)


def test_normalize_phone_strips_non_digits_and_replaces_country_code_once(check):
    cases = {
        "+2345501234567": "05501234567",
        "0550-123 4567": "05501234567",
        "+234 (0) 550 123 4567": "005501234567",
        "234234": "0234",
        "0234": "0234",
        "none given": "",
        "٠٥": "",
        None: None,
    }
    check(phones.normalize_phone("x", "234"), "string", cases)
    check(
        phones.normalize_phone("x", "44"), "string", {"+44 7700 900000": "07700900000"}
    )


def test_valid_phone_requires_eleven_ascii_digits(check):
    invalid = [
        "1234567890",
        "123456789012",
        "12345678901\n",
        " 2345678901",
        "٠" * 11,
        "",
        None,
    ]
    check(
        phones.is_valid_phone("x"),
        "string",
        {"12345678901": True} | dict.fromkeys(invalid, False),
    )


def test_signal_range_and_band_bounds_are_inclusive(check):
    validity = {-120.5: False, -120: True, -30: True, -29.5: False, None: None}
    default = {
        99: "Excellent",
        -70: "Excellent",
        -70.5: "Good",
        -90: "Good",
        -110: "Fair",
    }
    strict = {-40: "Excellent", -41: "Good", -70: "Good", -100: "Fair", -101: "Poor"}
    check(signals.is_valid_signal("x"), "double", validity)
    check(
        signals.signal_band(signal="x"),
        "double",
        default | {-111: "Poor", None: "Unknown"},
    )
    check(signals.signal_band(signals.STRICT_BANDS, "x"), "double", strict)


def test_only_null_and_uppercase_invalid_tower_ids_map_to_unknown(check):
    cases = {
        None: "UNKNOWN",
        "INVALID_7": "UNKNOWN",
        "invalid": "invalid",
        " TW1": " TW1",
        "": "",
    }
    check(towers.folded_tower("x"), "string", cases)


def test_duration_minutes_rounds_half_to_even_in_floating_point(check):
    cases = {7.5: 0.12, 60.9: 1.01, 61: 1.02, -30: -0.5, None: None}
    check(duration_minutes(F.col("x")), "double", cases)
    check(duration_minutes(F.col("x")).cast("string"), "double", {-0.1: "0.0"})


def test_amounts_round_half_away_from_zero(check):
    cases = {1.005: Decimal("1.01"), -1.005: Decimal("-1.01"), 1e20: Decimal(10**20)}
    check(
        money.to_decimal("x"),
        "double",
        cases | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    )


def test_revenue_segment_thresholds_are_exclusive(check):
    cases = {
        900: "Basic",
        900.01: "Standard",
        2400: "Standard",
        2400.01: "Premium",
        None: "Basic",
    }
    check(money.revenue_segment(money.to_decimal("x"), F.lit(3)), "double", cases)


def test_parse_timestamp_rejects_out_of_range_and_malformed_values(check):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    out_of_range = ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"]
    malformed = [
        "2024",
        "2024-1-1 0:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00 ",
        None,
    ]
    check(
        clock.parse_timestamp(F.col("x")),
        "string",
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_extra_timestamp_formats_preserve_wall_clock_time(check):
    cases = {
        "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-11-03T01:30:00.123456": datetime(2024, 11, 3, 1, 30, 0, 123456),
        "2024-01-01 00:00:00": datetime(2024, 1, 1),
        "30/02/2024 00:00": None,
    }
    formats = ["dd/MM/yyyy HH:mm", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"]
    check(clock.parse_timestamp(F.col("x"), formats), "string", cases)


def test_timestamp_arithmetic_ignores_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 250000)
    since_midnight = clock.seconds_between(
        clock.timestamp_literal(date(2024, 3, 10)), F.col("x")
    )
    check(
        clock.truncate_to_hour("x"),
        "timestamp_ntz",
        {dst_gap_time: datetime(2024, 3, 10, 2)},
    )
    check(
        since_midnight,
        "timestamp_ntz",
        {dst_gap_time: 9000.25, datetime(2024, 3, 11): 86400},
    )
    check(
        clock.epoch_minute("x"),
        "timestamp_ntz",
        {datetime(1969, 12, 31, 23, 59, 30): -1},
    )


def test_date_names_and_keys(check):
    date_attributes = F.array(
        clock.month_name("x"),
        clock.day_name("x"),
        clock.date_key("x").cast("string"),
        clock.month_label(clock.month_key("x")),
    )
    cases = {
        datetime(2024, 4, 7): ["April", "Sunday", "20240407", "2024-04"],
        None: [None] * 4,
    }
    check(date_attributes, "timestamp_ntz", cases)


def test_calendar_includes_entire_last_day(check):
    cases = {
        datetime(2024, 1, 31, 23, 59, 59, 999999): False,
        datetime(2024, 2, 1): True,
        datetime(2024, 2, 29, 23, 59, 59, 999999): True,
        datetime(2024, 3, 1): False,
    }
    check(Calendar.of_months(2024, 2).covers("x"), "timestamp_ntz", cases)
    assert Calendar.of_months(2024, -2, 6) == Calendar(
        date(2023, 10, 1), date(2024, 3, 31)
    )
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(date(2024, 1, 2), date(2024, 1, 1))
