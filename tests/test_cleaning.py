"""Tests for cleaning and casting raw tables. Invalid values in this file are synthetic."""

import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from quayside import Field, Layout
from quayside.operators import cleaning, temporal
from quayside.sources.tables import create_small_df
from tests.support import assert_rows_equal

LAYOUT = Layout.of(
    Field.declare("A", "String"),
    Field.declare("B", "Integer"),
    Field.declare("C", "Long"),
    Field.declare("D", "DATE"),
    Field.declare("E", "Double"),
    Field.declare("I_UNIQ_KPI", "String"),
)


def make_raw_df(spark, columns, *rows):
    return create_small_df(
        spark, rows, ", ".join(f"`{name}` string" for name in columns)
    )


def test_clean_table_trims_nullifies_blanks_casts_and_renames(spark):
    raw_df = make_raw_df(
        spark,
        [field.name for field in LAYOUT],
        ("a  ", "1", "13885308", "2014-01-01", "1.2", "1"),
        ("  a ", "  3", "000014885308", "", "4,2", "2"),
        ("", "", "", "", "", ""),
    )
    clean_df = cleaning.clean_table(raw_df, LAYOUT)
    assert clean_df.schema.simpleString() == (
        "struct<a:string,b:bigint,c:bigint,d:date,e:double,i_uniq_kpi:bigint>"
    )
    assert_rows_equal(
        clean_df,
        [
            ("a", 1, 13885308, datetime.date(2014, 1, 1), 1.2, 1),
            ("a", 3, 14885308, None, 4.2, 2),
            (None,) * 6,
        ],
    )


def test_cast_by_schema_uses_layout_order_and_drops_undeclared_columns(spark):
    raw_df = make_raw_df(
        spark, ["filler", "page.code", "Stay `` s", "kept"], ("x", " p ", "1,5", " k ")
    )
    layout = Layout.of(Field("Stay ` s", "double"), Field("page.code"))
    cast_df = cleaning.cast_by_schema(raw_df, layout, keep=["kept"])
    assert cast_df.columns == ["kept", "Stay ` s", "page.code"]
    assert_rows_equal(cast_df, [(" k ", 1.5, "p")])


def test_variable_substitution_is_not_applied_to_field_names(spark):
    names = ["${env:HOME}", "$_{env:HOME}"]
    raw_df = make_raw_df(spark, names, (" 1", "x "))
    layout = Layout.of(*(Field(name, "long") for name in names))
    assert cleaning.cast_by_schema(raw_df, layout).first().asDict() == dict(
        zip(names, [1, None])
    )
    assert cleaning.trim_columns(raw_df).first().asDict() == dict(zip(names, "1x"))
    assert_rows_equal(
        cleaning.parse_failures(raw_df, layout), [("$_{env:home}", "long", "x")]
    )


def test_trim_and_blank_to_null_are_independent_and_skip_non_string_columns(spark):
    df = create_small_df(
        spark, [(1, " a "), (2, "\t"), (3, None)], "id long, text string"
    )
    assert_rows_equal(cleaning.trim_columns(df), [(1, "a"), (2, ""), (3, None)])
    assert_rows_equal(cleaning.blank_to_null(df), [(1, " a "), (2, None), (3, None)])
    assert_rows_equal(cleaning.trim_columns(df, []), df.collect())


def test_force_key_types_requires_exact_column_name_match(spark):
    raw_df = make_raw_df(
        spark, ["ID_RP_EJ", "id_rp_ga", "ID_RP_DESK"], ("007", "007", "007")
    )
    assert_rows_equal(cleaning.force_key_types(raw_df), [(7, "007", "007")])


def test_unsupported_date_format_returns_null_and_logs_warning(spark, caplog):
    parsed_df = cleaning.parse_date_columns(
        make_raw_df(spark, "d", ("2014-01-01",)), "d", "yyyy-MM-dd"
    )
    assert parsed_df.dtypes == [("d", "date")]
    assert_rows_equal(parsed_df, [(None,)])
    assert "unsupported format 'yyyy-MM-dd'" in caplog.text


@pytest.mark.parametrize(("name", "kept"), [("R3", 1), (None, 5), ("r3", 5)])
def test_record_filter_matches_exactly_and_unknown_filter_keeps_all_rows(
    spark, name, kept
):
    raw_df = make_raw_df(spark, ["LINE_TYPE"], ("X",), (" X",), ("x",), ("Y",), (None,))
    assert cleaning.filter_record_type(raw_df, name).count() == kept


def test_parse_failures_reports_non_blank_values_cast_to_null(spark):
    layout = Layout.of(Field("N", "long"), Field("D", "date", "DD/MM/YYYY"), Field("S"))
    raw_df = make_raw_df(
        spark, ["id", "N", "D", "S"], ("1", " bad ", "bad", "bad"), ("2", " ", "", "")
    )
    assert_rows_equal(
        cleaning.parse_failures(raw_df, layout, keep=["id"]),
        [("1", "n", "long", "bad")],
    )


def test_strict_iso_conversion_fails_on_invalid_text_but_not_on_null(spark):
    valid_df = make_raw_df(spark, "d", ("2014-02-03",), ("2014",), (None,))
    expected = [
        (datetime.datetime(2014, 2, 3),),
        (datetime.datetime(2014, 1, 1),),
        (None,),
    ]
    assert_rows_equal(temporal.iso_to_temporal(valid_df, "d", "timestamp"), expected)
    invalid_df = make_raw_df(spark, "d", ("2014-02-30",))
    assert_rows_equal(
        temporal.iso_to_temporal(invalid_df, "d", strict=False), [(None,)]
    )
    with pytest.raises(SparkRuntimeException, match="not an ISO date: '2014-02-30'"):
        temporal.iso_to_temporal(invalid_df, "d").collect()


def test_parts_to_temporal_accepts_integers_and_does_not_roll_over(spark):
    parts_df = create_small_df(
        spark, [(2024, 2, 29), (2023, 2, 29), (0, 1, 1)], "y int, m int, d int"
    )
    result_df = temporal.parts_to_temporal(
        parts_df, "y", "m", "d", "day", "timestamp"
    ).select("day")
    assert_rows_equal(result_df, [(datetime.datetime(2024, 2, 29),), (None,), (None,)])
