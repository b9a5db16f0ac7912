"""Tests for splitting delimited lines into fields. Malformed lines in this file are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from quayside.functions.delimited import (
    check_delimiter,
    count_fields,
    ends_inside_quotes,
    join_fields,
    split_fields,
)
from quayside.sources.tables import create_small_df
from tests import rules
from tests.support import assert_rows_equal

LINE_COLUMN = "line"


def generate_all_lines(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def make_lines_df(spark, lines):
    return create_small_df(spark, [(line,) for line in lines], f"{LINE_COLUMN} string")


def assert_matches_reference_parser(spark, lines, delimiter=";"):
    parse_fns = (split_fields, ends_inside_quotes, count_fields)
    actual_df = make_lines_df(spark, lines).select(
        LINE_COLUMN, *(f(F.col(LINE_COLUMN), delimiter) for f in parse_fns)
    )
    parsed = ((line, *rules.parse_line(line, delimiter)) for line in lines)
    assert_rows_equal(
        actual_df,
        [(line, fields, in_quotes, len(fields)) for line, fields, in_quotes in parsed],
    )


def test_quoting_rules(spark):
    expected = {
        '1;"semi;colon";"say ""hi"""': ["1", "semi;colon", 'say "hi"'],
        ';"";': ["", "", ""],
        r'#1;back\;17" wide ""x""': ["#1", "back\\", '17" wide ""x""'],
        ' "not;quoted"': [' "not', 'quoted"'],
        'a;"never; closed': ["a", "never; closed"],
        'a;"': ["a", '"'],
    }
    assert_rows_equal(
        make_lines_df(spark, expected).select(
            LINE_COLUMN, split_fields(F.col(LINE_COLUMN))
        ),
        expected.items(),
    )


def test_all_short_lines_match_reference_parser(spark):
    assert_matches_reference_parser(spark, generate_all_lines('a;"', 9))


@pytest.mark.parametrize("delimiter", list("|,\t ^]\\$.-&d1§"))
def test_supports_arbitrary_delimiter_characters(spark, delimiter):
    assert_matches_reference_parser(
        spark, generate_all_lines(f';"{delimiter}', 5), delimiter
    )


def test_very_long_fields_do_not_cause_stack_overflow(spark):
    long_text = 'ab;""' * 200_000
    assert_matches_reference_parser(
        spark, [f'1;"{long_text}";2', f'1;"{long_text}', '"a";' * 100_000]
    )


def test_count_fields_treats_newlines_as_data_in_multiline_records(spark):
    texts = generate_all_lines(';"\n', 7)
    counts_df = make_lines_df(spark, texts).select(
        LINE_COLUMN, count_fields(F.col(LINE_COLUMN))
    )
    assert_rows_equal(
        counts_df, [(text, len(rules.parse_line(text)[0])) for text in texts]
    )


def test_join_fields_round_trips_through_split_fields_and_from_csv(spark):
    rows = [
        (list(fields),)
        for fields in itertools.product(generate_all_lines('a;" ', 2), repeat=2)
    ]
    line = join_fields(F.col("fields"))
    csv_struct = F.from_csv(line, "x string, y string", {"sep": ";", "escape": '"'})
    parsed_df = create_small_df(spark, rows, "fields array<string>").select(
        split_fields(line),
        F.array(*(F.coalesce(csv_struct[name], F.lit("")) for name in "xy")),
    )
    assert_rows_equal(parsed_df, [(fields, fields) for (fields,) in rows])


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n"])
def test_rejects_invalid_delimiters(delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        check_delimiter(delimiter)
