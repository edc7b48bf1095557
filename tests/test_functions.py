"""Tests for column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from oddsmill.functions import dates, numbers, prices, text
from tests.tables import utc_timestamp


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, cases: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        actual = (
            input_df.select(column_fn(input_df.value)).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, actual)) == cases

    return check


def test_nickname(assert_maps):
    names = {"Red Sox": "Sox", " Río\N{NO-BREAK SPACE}Elks\t\n": "Elks", "Owls": "Owls"}
    assert_maps(text.nickname, names | dict.fromkeys(["", " ", None], ""))


def test_contains_pattern_ignores_case_but_not_accents(assert_maps):
    cases = {"Élan": True, "Mélo": True, "Elan": False, None: None}
    assert_maps(lambda name: text.contains_pattern(name, "él"), cases)
    assert_maps(
        lambda name: text.contains_pattern(name, ""), dict.fromkeys(cases, True)
    )


def test_parse_integer(assert_maps):
    invalid_cases = dict.fromkeys(
        ["12.0", "1,024", "1_000", "2147483648", "1d", "", None]
    )
    assert_maps(
        numbers.parse_integer, {"+150": 150, "\t-7 ": -7, "007": 7} | invalid_cases
    )


def test_parse_decimal_and_percentage(assert_maps):
    invalid_cases = dict.fromkeys(["--", "NaN", "Infinity", "1e2", "47½", ".", "1.2.3"])
    assert_maps(
        numbers.parse_decimal,
        {".312": 0.312, "8.": 8.0, "-47.5": -47.5} | invalid_cases,
    )
    assert_maps(numbers.parse_percentage, {"25%": 0.25, "25": 0.25} | invalid_cases)


def test_decimal_text_has_no_exponent(assert_maps):
    cases = {
        47.0: "47.0",
        8.25: "8.25",
        1e7: "10000000.0",
        -1.5e-5: "-0.000015",
        None: None,
    }
    assert_maps(numbers.decimal_text, cases, "double")


def test_parse_game_day(assert_maps):
    valid_cases = {
        "THU SEP 4TH": date(2025, 9, 4),
        "MON SEP 05": date(2025, 9, 5),
        "SUN JAN 4TH": date(2025, 1, 4),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid_cases = dict.fromkeys(
        ["SAT FEB 29TH", "THU SEP TH", "Thu Sep 4th", "TODAY", "2025-09", None]
    )
    assert_maps(
        lambda label: dates.parse_game_day(label, 2025), valid_cases | invalid_cases
    )


@pytest.mark.parametrize(
    ("day", "starts"),
    [
        (
            date(2025, 11, 2),
            {
                "1:30AM": utc_timestamp("2025-11-02 07:30"),
                "6:20 pm": utc_timestamp("2025-11-03 01:20"),
            },
        ),
        (
            date(2025, 3, 9),
            {
                "2:30AM": utc_timestamp("2025-03-09 09:30"),
                "12:00AM": utc_timestamp("2025-03-09 07:00"),
            },
        ),
        (
            None,
            {
                "6:20PM": None,
                "2025-09-05T00:20+02:00": utc_timestamp("2025-09-04 22:20"),
                "TBD": None,
            },
        ),
    ],
)
def test_parse_start_time_handles_dst_transitions(assert_maps, day, starts):
    assert_maps(
        lambda start: dates.parse_start_time(start, lit(day).cast("date")), starts
    )


def test_format_clock_time_applies_dst(assert_maps):
    cases = {
        utc_timestamp("2025-09-05 00:20"): "6:20PM",
        utc_timestamp("2025-12-07 07:05"): "12:05AM",
        None: None,
    }
    assert_maps(
        lambda ts: dates.format_clock_time(ts, dates.FEED_ZONE), cases, "timestamp"
    )


def test_iso_text(assert_maps):
    cases = {
        utc_timestamp(): "2025-10-26T12:00:00+00:00",
        utc_timestamp(seconds=0.25): "2025-10-26T12:00:00.25+00:00",
    }
    assert_maps(dates.iso_text, cases, "timestamp")


def test_price_validation_and_conversion(assert_maps):
    assert_maps(
        prices.is_valid_price,
        {-(2**31): True, 100: True, -99: False, None: None},
        "int",
    )
    assert_maps(prices.cents, {-105: -5, -100: 0, 100: 0, 130: 30}, "int")
    assert_maps(prices.implied_probability, {-150: 0.6, 100: 0.5, 300: 0.25}, "int")
