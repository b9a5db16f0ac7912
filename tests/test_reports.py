"""Tests for report edge cases, checked against hand-computed values.

The malformed lines and control figures in this file are synthetic.
"""

import datetime

import pytest

from quayside.operators.sequences import find_sequence_gaps
from quayside.operators.trends import detect_error_spikes
from quayside.queries import deliveries, holders, profiling
from quayside.sources.tables import create_small_df
from tests.support import (
    DEFAULT_LANDED_AT,
    assert_rows_equal,
    write_archive,
    write_table,
)

AMOUNT_SUM_CASES = [
    (["1", "2e18", "-2e18"], 1.0),
    (["1", "2e18"], 2e18),
    (["0,0000004"] * 1000, 0.0004),
    (["0.1", "0.2", "NaN", "-Infinity", "x"], 0.3),
    (["1e308", "1e308", "-1e308", "4.9e-324"], 1e308),
    (["NaN"], None),
]


@pytest.mark.parametrize("order", [1, -1])
def test_control_totals_sum_finite_amounts_regardless_of_order(spark, tmp_path, order):
    files = {
        f"a/T/{i}.csv": lines[::order] for i, (lines, _) in enumerate(AMOUNT_SUM_CASES)
    }
    data_dir = write_archive(tmp_path, files | {"a/T/t.meta": "A|double"})
    totals = sorted(profiling.control_totals(spark, data_dir).collect())
    assert [row.total for row in totals] == [total for _, total in AMOUNT_SUM_CASES]
    assert totals[3][3:6] == (5, 2, 2)


def test_reconciles_control_figures_against_data_files(spark, tmp_path):
    files = {"a/T/t.meta": "A|double", "a/T/1.csv": ["1,5", "", "2"], "a/T/2.csv": []}
    data_dir = write_archive(tmp_path, files)
    figures = [
        (1, 1, "A", "9"),
        (1, 1, " a", "1,50"),
        (1, 2, "A", "002"),
        (1, 1, "#lines", "4"),
    ]
    figures += [
        (2, 1, "A", "0"),
        (2, 1, "#lines", "?"),
        (2, 1, "B", "1"),
        (3, 1, "A", "1"),
    ]
    write_table(
        tmp_path, "control_figures", [(i, *figure) for i, figure in enumerate(figures)]
    )
    assert_rows_equal(
        profiling.reconcile_control_figures(spark, data_dir),
        [
            (1, "T", "a", 2, 3.5, 3.5, "agrees"),
            (1, "T", "#lines", 1, 4.0, 3.0, "differs"),
            (2, "T", "a", 1, 0.0, 0.0, "agrees"),
            (2, "T", "#lines", 1, None, 0.0, "unreadable"),
            (2, "T", "b", 1, 1.0, None, "no_such_amount"),
            (3, None, "a", 1, 1.0, None, "no_data_file"),
        ],
    )


def test_error_rate_exactly_at_threshold_is_not_a_spike(spark):
    large_count = 999_999_999_999_990
    counts_by_table = {
        "0.4 after 0.3": [(7, 10), (6, 10)],
        "0.3 after 0.2": [(8, 10), (7, 10)],
        "huge, at the margin": [
            (large_count * 7 // 10, large_count),
            (large_count * 6 // 10, large_count),
        ],
        "huge, one line over": [
            (large_count * 7 // 10, large_count),
            (large_count * 6 // 10 - 1, large_count),
        ],
        "huge, far over": [(large_count, 1), (0, large_count)],
    }
    rows = [
        ("a", table_name, datetime.date(2025, 1, day), *counts[day == 6])
        for table_name, counts in counts_by_table.items()
        for day in range(1, 7)
    ]
    schema = "source string, table_name string, report_date date, parquet_rows long, csv_lines long"
    spikes_df = detect_error_spikes(create_small_df(spark, rows, schema)).select(
        "table_name"
    )
    assert_rows_equal(spikes_df, [("huge, one line over",), ("huge, far over",)])


def test_finds_invisible_characters_outside_basic_multilingual_plane(spark, tmp_path):
    files = {"a/T/t.meta": "S|string", "a/T/1.csv": ["a\U000e0041 b\xa0😀"]}
    invisible_chars_df = profiling.invisible_characters(
        spark, write_archive(tmp_path, files)
    )
    assert_rows_equal(invisible_chars_df.select("code_point"), [(0xE0041,), (0xA0,)])


def test_record_type_field_name_is_case_sensitive(spark, tmp_path):
    data_dir = write_archive(
        tmp_path, {"a/T/t.meta": "Line_Type|string", "a/T/1.csv": ["Y"]}
    )
    assert deliveries.record_type_census(spark, data_dir).isEmpty()
    assert deliveries.line_loss_breakdown(spark, data_dir).first().loaded_rows == 1


def test_finds_sequence_gaps_across_blocks_and_at_int64_bounds(spark):
    numbers = [-(2**63), -1, 0, 2, 2**22 - 1, 2**22, 2**44 + 1, 2**63 - 1]
    rows = [
        (number, DEFAULT_LANDED_AT, file_id, 1)
        for file_id, number in enumerate([*numbers, None, 2])
    ]
    df = create_small_df(
        spark, rows, "n long, landed_at timestamp_ntz, file_id long, line_no long"
    )
    assert_rows_equal(
        find_sequence_gaps(df, "n"),
        [
            (1 - 2**63, -2, 0, 1),
            (1, 1, 2, 3),
            (3, 2**22 - 2, 3, 4),
            (2**22 + 1, 2**44, 5, 6),
            (2**44 + 2, 2**63 - 2, 6, 7),
        ],
    )


def test_holder_overview_counts_each_record_once_for_its_latest_holder(spark, tmp_path):
    tables = {
        "ACCOUNTS": (
            "ACCOUNT_ID|long\nBALANCE|double",
            ["X;7;1;10", "X;8;1;20", "Y;7;1;30"],
        ),
        "CARDS": ("CARD_ID|long", ["X;7;1", "X;;1", "X;7;"]),
        "LOANS": ("LOAN_ID|long\nLENT_AMOUNT|double", ["X;8;1;NaN"]),
        "MOVEMENTS": (
            "MOVEMENT_ID|long\nAMOUNT|double\nBOOKED_ON|date|YYYY-MM-DD",
            ["X;9;1;5;2025-01-02", "X;9;2;-3;", "X;9;2;-3;"],
        ),
    }
    files = {}
    for table, (fields, lines) in tables.items():
        files[f"a/{table}/t.meta"] = f"LINE_TYPE|string\nI_UNIQ_KPI\n{fields}"
        files[f"a/{table}/1.csv"] = lines
    assert_rows_equal(
        holders.holder_overview(spark, write_archive(tmp_path, files)),
        [
            (8, 1, 0, 1, 0, 20.0, 0.0, 0.0, 0.0, None),
            (9, 0, 0, 0, 2, 0.0, 0.0, 5.0, -3.0, datetime.date(2025, 1, 2)),
        ],
    )
