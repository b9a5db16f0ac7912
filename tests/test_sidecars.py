"""Tests for sidecar layout parsing and table discovery. The invalid sidecars are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quayside import (
    Field,
    LandingArchive,
    Layout,
    LayoutError,
    Separators,
    UnknownTableError,
)
from quayside.functions.paths import path_part
from quayside.operators.deliveries import line_loss_breakdown
from quayside.operators.sidecar_checks import (
    discover_tables,
    find_sidecar_conflicts,
    validate_sidecars,
)
from quayside.selection import parse_selection
from quayside.sources import filesystem, sidecars
from quayside.sources.tables import create_small_df
from tests.support import assert_rows_equal, settings, write_archive


def make_sidecars_df(spark, *texts):
    rows = [
        (f"/landing/s{i}/T/t.meta", f"s{i}", "T", text) for i, text in enumerate(texts)
    ]
    schema = "file_path string, source string, table_name string, sidecar_text string"
    return create_small_df(spark, rows, schema)


def parse_layout(spark, text, **options):
    return sidecars.collect_layouts(
        make_sidecars_df(spark, text), "table_name", **options
    )["T"]


def test_types_are_case_insensitive_and_comments_are_skipped(spark):
    text = "#first\nA|String\nB|Integer\nC|Long\n"
    text += "D|DATE|YYYY-MM-DD\nE|Double\nI_UNIQ_KPI|String\n#end"
    assert parse_layout(spark, text) == Layout.of(
        Field("A", "string"),
        Field("B", "long"),
        Field("C", "long"),
        Field("D", "date", "YYYY-MM-DD"),
        Field("E", "double"),
        Field("I_UNIQ_KPI", "long"),
    )


def test_handles_whitespace_unknown_types_and_long_type_overrides(spark):
    text = " QTY | LONG \r\n\r\nPRICE|decimal\nNOTE|string|extra\n"
    text += "ID_RP_GA\nid_rp_ej|string\nD|date|yyyy"
    assert [(field.name, field.conversion) for field in parse_layout(spark, text)] == [
        ("QTY", "long"),
        ("PRICE", "string"),
        ("NOTE", "string"),
        ("ID_RP_GA", "long"),
        ("id_rp_ej", "string"),
        ("D", "unsupported"),
    ]


def test_long_type_overrides_are_configurable(spark):
    layout = parse_layout(spark, "KEY\nI_UNIQ_KPI|string", long_names=["KEY"])
    assert [field.type for field in layout] == ["long", "string"]
    assert (
        parse_layout(spark, "I_UNIQ_KPI|double", long_names=[]).fields[0].type
        == "double"
    )


@pytest.mark.parametrize(
    ("text", "line_no", "problem", "message"),
    [
        ("# nothing\n", 0, "no_fields", "no field"),
        ("A|long\n|string", 2, "missing_name", "line 2 has no name"),
        ("\nNAME", 2, "missing_type", "line 2 gives no type"),
        ("A|long\n  # indented", 2, "missing_type", "line 2 gives no type"),
        ("D|date| ", 1, "missing_date_format", "line 1 gives no date format"),
        ("Id|long\n#\nID|long", 3, "duplicate_name", "line 3 repeats the name id"),
    ],
)
def test_validation_and_loading_report_same_errors(
    spark, text, line_no, problem, message
):
    issues_df = validate_sidecars(make_sidecars_df(spark, text)).drop("file_path")
    assert_rows_equal(issues_df, [(line_no, problem, "error")])
    with pytest.raises(LayoutError, match=f"t.meta is invalid: {message}"):
        parse_layout(spark, text).require_valid()


def test_layouts_match_schema_catalog_for_random_sidecars(spark):
    rng = random.Random(7)
    tokens = [*"\n\n||| \r#AÉ\xa0", "ID_RP_GA", "Date", "INTEGER"]
    sidecars_df = make_sidecars_df(
        spark, *("".join(rng.choices(tokens, k=14)) for _ in range(500))
    )
    layouts = sidecars.collect_layouts(sidecars_df, "source")
    assert_rows_equal(
        sidecars.build_schema_catalog(sidecars_df)
        .drop("file_path", "table_name")
        .fillna(""),
        [
            (
                source,
                ordinal,
                field.name,
                field.column_name,
                field.type,
                field.date_format,
            )
            for source, layout in layouts.items()
            for ordinal, field in enumerate(layout, start=1)
        ],
    )
    invalid_df = (
        validate_sidecars(sidecars_df)
        .filter("severity = 'error'")
        .select("file_path")
        .distinct()
    )
    assert_rows_equal(
        invalid_df, [(layout.origin,) for layout in layouts.values() if layout.problem]
    )


def test_exceeding_max_layout_fields_raises_instead_of_truncating(spark, tmp_path):
    files = {"a/T/t.meta": "A|long\nB|long", "a/U/u.meta": "C|long"}
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    with settings(spark, {"spark.quayside.maxLayoutFields": "2"}):
        assert archive.layout("T").width == 2
        with pytest.raises(LayoutError, match="maxLayoutFields"):
            archive.tables()


def test_sidecars_support_custom_separators(spark):
    text, separators = "#note$$A|1.long$$D.date.YYYY-MM-DD", Separators(
        line="$$", token="."
    )
    layout = parse_layout(spark, text, separators=separators)
    assert layout == Layout.of(Field("A|1", "long"), Field.declare("D", "date"))
    catalog_df = sidecars.build_schema_catalog(
        make_sidecars_df(spark, text), separators=separators
    )
    assert_rows_equal(
        catalog_df.select("field_name", "field_type"), [("A|1", "long"), ("D", "date")]
    )


def test_no_conflicts_reported_when_primary_layout_is_invalid(spark):
    assert find_sidecar_conflicts(
        make_sidecars_df(spark, "A", "A|long", "B|long")
    ).isEmpty()


def test_invalid_primary_layout_excludes_table_from_reports(spark, tmp_path):
    files = {"a/T/t.meta": "A", "b/T/t.meta": "A|long", "b/T/1.csv": ["1"]}
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    assert line_loss_breakdown(archive).isEmpty()
    with pytest.raises(LayoutError):
        archive.rows("T")
    with pytest.raises(UnknownTableError):
        archive.rows("U")


def test_table_name_is_derived_from_sidecar_folder(spark):
    path = "hdfs://cluster//landing/webVisits/file.meta"
    assert filesystem.name_of(path, 2) == "webVisits"
    assert spark.range(1).select(path_part(F.lit(path), 2)).first()[0] == "webVisits"


@pytest.mark.parametrize(
    ("entry", "matched"),
    [
        ("A*", ["A", "A.B", "AB"]),
        ("A?", ["AB"]),
        ("A.B", ["A.B"]),
        ("[^A]B", ["aB"]),
        ("B", []),
        (" A", []),
        ("", []),
    ],
)
def test_selection_patterns_match_full_names_case_sensitively(entry, matched):
    assert parse_selection(entry)[0].pick(["AB", "A", "aB", "A.B"]) == matched


def test_discovery_defaults_to_all_tables_and_raises_on_unmatched_pattern(
    spark, tmp_path
):
    files = {
        "a/T/t.meta": "A|long",
        "a/U/u.meta": "A|long",
        "a/U/1.csv": [],
        "a/V/1.csv": ["1"],
    }
    archive = LandingArchive.open(spark, write_archive(tmp_path, files))
    tables_df = discover_tables(archive.sidecars, archive.data_files)
    assert_rows_equal(
        tables_df.select("table_name", "data_files"), [("T", 0), ("U", 1)]
    )
    with pytest.raises(UnknownTableError, match="'V'"):
        discover_tables(archive.sidecars, archive.data_files, "T,V")
