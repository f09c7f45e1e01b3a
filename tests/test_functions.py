"""Tests for column expressions against known expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from indexwarden.functions import dates, identifiers, logic, text
from tests.builders import day, make_df


@pytest.fixture
def assert_maps(spark):
    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = make_df(spark, [(value,) for value in cases], f"value {input_type}")
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def test_strip_removes_all_leading_and_trailing_whitespace(assert_maps):
    cases = {
        "\ta b\u00a0\n": "a b",
        "\x1cx\u3000": "x",
        "\u200bx": "\u200bx",
        " ": "",
        None: None,
    }
    assert_maps(text.strip, cases)


def test_plain_form_preserves_accents(assert_maps):
    assert_maps(text.plain_form, {" ÉCO  \tMills ": "éco mills"})


def test_to_number_parses_only_decimal_notation(assert_maps):
    valid_cases = {" -0.25 ": -0.25, "2.50e-01": 0.25, "+.5": 0.5, "5.": 5.0}
    invalid_cases = dict.fromkeys(
        ["0,25", "n/a", "NaN", "Infinity", "1d", "0x1p3", "1\n", ".", "", None]
    )
    assert_maps(text.to_number, valid_cases | invalid_cases)


@pytest.mark.parametrize(
    ("comparison", "n_agreeing"),
    [
        ("exact", 1),
        ("ignore_case", 2),
        ("ignore_case_and_padding", 3),
        ("ignore_case_and_spacing", 4),
    ],
)
def test_comparison_modes_are_increasingly_lenient(assert_maps, comparison, n_agreeing):
    variants = ["A b", "a B", "a b  ", " a\tb", "ab", None]
    cases = {
        variant: position < n_agreeing for position, variant in enumerate(variants)
    }
    assert_maps(lambda value: text.texts_match(value, F.lit("A b"), comparison), cases)


def test_contains_any_returns_false_for_null(assert_maps):
    cases = {"demerger": True, "Merger": False, None: False}
    assert_maps(lambda value: text.contains_any(value, ["merger", "takeover"]), cases)


def test_parse_date_accepts_only_valid_dates(assert_maps):
    invalid_cases = dict.fromkeys(
        ["20230229", "2024022", "2024-02-29", " 20240229", "00000101", None]
    )
    assert_maps(
        lambda value: dates.parse_date(value, ""),
        {"20240229": date(2024, 2, 29)} | invalid_cases,
    )


def test_previous_weekday_of_a_weekend_or_monday_is_friday():
    assert {dates.add_weekdays(day(offset), -1) for offset in (3, 4, 5)} == {day(2)}


@pytest.mark.parametrize("count", [-30, -1, 0, 3, 7])
def test_shift_weekdays_matches_add_weekdays(assert_maps, count):
    start_dates = [day(offset) for offset in (*range(7), *range(-30_000, -29_993))]
    cases = {start: dates.add_weekdays(start, count) for start in start_dates}
    assert_maps(lambda value: dates.shift_weekdays(value, count), cases, "date")


def test_durations_ignore_session_timezone_dst(assert_maps):
    start = dates.time_literal(datetime(2026, 3, 8, 1, 30))
    cases = {
        datetime(2026, 3, 8, 2, 30): 3600.0,
        datetime(2026, 3, 8, 3, 30, 0, 1): 7200.000001,
    }
    assert_maps(lambda end: dates.seconds_between(start, end), cases, "timestamp_ntz")


def test_isin_check_digit(assert_maps):
    valid_cases = dict.fromkeys(["US0378331005", "AU0000XVGZA3", "GB0002634946", None])
    invalid_cases = {
        "US0378331006": "check_digit",
        "us0378331005": "format",
        "US0378331005\n": "format",
    }
    assert_maps(identifiers.isin_problem, valid_cases | invalid_cases)


def test_sedol_check_digit(assert_maps):
    cases = {
        "0263494": None,
        "B0YBKJ7": None,
        "B0YBKJ8": "check_digit",
        "BOYBKJ7": "format",
    }
    assert_maps(identifiers.sedol_problem, cases)


def test_maps_status_to_colour(assert_maps):
    cases = {
        "ERROR": "orange",
        "T: x T:CHECK": "red",
        "ERROR: check": "green",
        "clear": "green",
    }
    assert_maps(logic.colour, cases)
