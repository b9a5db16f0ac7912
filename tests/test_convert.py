"""Tests for lenient type conversions. Invalid values in this file are synthetic."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import functions as F

from quayside.functions import convert, padding, text
from quayside.sources.tables import create_small_df
from tests import rules
from tests.support import assert_rows_equal


def assert_converts(spark, convert_fn, expected):
    raw_df = create_small_df(spark, [(value,) for value in expected], "raw string")
    assert_rows_equal(raw_df.select("raw", convert_fn("raw")), expected.items())


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_trim_removes_control_characters_but_not_unicode_spaces(spark):
    unchanged = {value: value for value in ("a b", "\xa0a", "a ", "a\x7f")}
    padded = dict.fromkeys((" a ", "\ta\r\n", "\x01a\x00"), "a")
    assert_converts(
        spark,
        padding.trim_to_null,
        unchanged | padded | dict.fromkeys(("", "  ", "\x1a", None)),
    )


def test_lower_supports_unicode(spark):
    names = ("LINE_Type", "ÉTAT", "İD", "")
    assert_converts(
        spark,
        lambda raw: text.lower(F.col(raw)),
        {name: name.lower() for name in names},
    )


def test_to_long(spark):
    valid = {"0007": 7, "+5": 5, "\x00-5\x1f": -5, "0" * 40 + "1": 1}
    limits = {str(number): number for number in (2**63 - 1, -(2**63))}
    invalid = (
        "1.5",
        "1.0",
        "1e3",
        "1L",
        "1 000",
        "1_000",
        "0x1F",
        "-",
        "5\x7f",
        "٣",
        None,
    )
    overflowing = (str(2**63), str(-(2**63) - 1), "9" * 40)
    assert_converts(
        spark, convert.to_long, valid | limits | dict.fromkeys(invalid + overflowing)
    )


def test_to_double(spark):
    valid = {
        "4,2": 4.2,
        "1,234": 1.234,
        ",5": 0.5,
        "5,": 5.0,
        "1e3": 1000.0,
        "1,5E-2": 0.015,
    }
    special = {
        "NaN": math.nan,
        " -NaN": math.nan,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    java_literals = {"1.5d": 1.5, "2f": 2.0, "0x1p3": 8.0}
    invalid = (
        "1.234,5",
        "1 000",
        "1_000",
        "5-",
        "nan",
        "inf",
        "0x1F",
        "3 €",
        ",",
        "",
        None,
    )
    assert_converts(
        spark,
        convert.to_double,
        valid | special | java_literals | dict.fromkeys(invalid),
    )


def test_to_date(spark):
    valid = {
        "2014-01-01": "2014-01-01",
        "2014-01-01 12:30:00": "2014-01-01",
        "\t2014-01-01xyz": "2014-01-01",
        "2014-1-5": "2014-01-05",
        "2014-02-30": "2014-03-02",
        "2014-13-01": "2015-01-01",
        "2014-00-00": "2013-11-30",
        "0000-13-01": "0001-01-01",
        "9999-12-31": "9999-12-31",
    }
    invalid = (
        "2014",
        "2014-03",
        "20140101",
        "01/02/2014",
        "14-01-01",
        "2014-01-011",
        None,
    )
    out_of_range = ("0000-00-00", "9999-99-99")
    expected_dates = {
        raw: datetime.date.fromisoformat(iso_date) for raw, iso_date in valid.items()
    }
    assert_converts(
        spark, convert.to_date, expected_dates | dict.fromkeys(invalid + out_of_range)
    )


@pytest.mark.parametrize("name", ["to_long", "to_double"])
def test_numeric_conversions_match_reference_on_all_short_strings(spark, name):
    texts = generate_all_strings("07+-,.e\t\x7f", 5)
    assert_converts(
        spark, getattr(convert, name), {raw: getattr(rules, name)(raw) for raw in texts}
    )


def test_to_date_matches_reference_at_month_boundaries(spark):
    date_parts = {
        fmt.format(year, month, day): (year, month, day)
        for fmt in ("{:04}-{:02}-{:02}", " {:04}-{}-{}T")
        for year in (0, 1, 999, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in (*range(14), 99)
        for day in (0, 1, 10, 28, 29, 30, 31, 32, 99)
    }
    expected_dates = {raw: rules.to_date(raw) for raw in date_parts}
    assert_converts(spark, convert.to_date, expected_dates)
    rolled_over = {
        raw: day.timetuple()[:3] != date_parts[raw]
        for raw, day in expected_dates.items()
        if day
    }
    assert_converts(spark, convert.rolls_over, rolled_over)


def test_very_long_values_are_not_truncated(spark):
    assert_converts(
        spark, convert.to_long, {"0" * 200_000 + "7": 7, " " * 200_000 + "x": None}
    )
    assert_converts(
        spark, convert.to_double, {"0," + "0" * 200_000: 0.0, "1" * 200_000 + "x": None}
    )


def test_values_with_plausible_prefix_and_suffix_are_fully_validated(spark):
    numbers = [
        f"{prefix}{middle}1"
        for prefix in "1-+,/"
        for middle in generate_all_strings("0 _dNx/\x7f٣", 2)
    ]
    assert_converts(
        spark, convert.to_long, {raw: rules.to_long(raw) for raw in numbers}
    )
    assert_converts(
        spark, convert.to_double, {raw: rules.to_double(raw) for raw in numbers}
    )
    prefixes = (
        "2024-02-",
        "2024-2--",
        "+024-02-",
        "1 24-02-",
        "2024-+2-",
        "2024-2 -",
        "2024-2T-",
    )
    dates = [
        prefix + suffix
        for prefix in prefixes
        for suffix in generate_all_strings("029T -\x7f", 3)
    ]
    assert_converts(spark, convert.to_date, {raw: rules.to_date(raw) for raw in dates})
