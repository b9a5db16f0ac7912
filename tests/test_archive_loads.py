"""Tests for jobs that load a landing archive into tables. Malformed lines are synthetic."""

import datetime

import pytest

from quayside import LandingArchive, LayoutError, SnapshotFolder
from quayside.plans.incremental import IncrementalTable
from quayside.plans.merge import (
    merge_delimiters,
    merge_into_snapshot,
    merge_sources_by_name,
)
from quayside.plans.quarantine import quarantine_malformed_lines
from quayside.queries import repair
from quayside.sources.tables import create_small_df
from tests.support import (
    DEFAULT_LANDED_AT,
    assert_rows_equal,
    get_file_states,
    write_archive,
)

RUN_DATE = datetime.date(2025, 3, 2)
LATER_LANDED_AT = DEFAULT_LANDED_AT + datetime.timedelta(hours=1)


@pytest.fixture
def archive_of(spark, tmp_path):
    return lambda *args: LandingArchive.open(
        spark, write_archive(tmp_path / "in", *args)
    )


@pytest.fixture
def lake(spark, tmp_path):
    return SnapshotFolder(spark, str(tmp_path / "lake"))


def test_quarantine_partitions_by_table_and_separates_well_formed_lines(
    archive_of, tmp_path
):
    files = {"a/007/t.meta": "A|long\nB|long", "a/007/1.csv": ["x;y", " ", "1;2;", "1"]}
    lines = quarantine_malformed_lines(archive_of(files), str(tmp_path / "quarantine"))
    assert_rows_equal(
        lines.malformed, [(1, 3, "007", 2, 3, "1;2;"), (1, 4, "007", 2, 1, "1")]
    )
    assert_rows_equal(lines.well_formed, [(1, 1, "007", "x;y")])
    assert (tmp_path / "quarantine/table_name=007").is_dir()


def test_merges_sources_by_column_name_and_skips_invalid_sources(archive_of, lake):
    files = {
        "a/T/t.meta": "N|long\nS|string",
        "b/T/t.meta": "s|text\nX|double\nn|integer",
    }
    files |= {
        "c/T/t.meta": "N",
        "a/T/1.csv": ["1;a"],
        "b/T/1.csv": ["b;,5;2"],
        "c/T/1.csv": ["3"],
    }
    merge_sources_by_name(archive_of(files), "T", lake, RUN_DATE)
    assert lake.read_latest("T").columns == ["source", "n", "s", "x"]
    assert_rows_equal(lake.read_latest("T"), [("a", 1, "a", None), ("b", 2, "b", 0.5)])


def test_merge_delimiters_loads_every_source_regardless_of_its_sidecar(
    archive_of, lake
):
    files = {
        "a/T/t.meta": "N|long\nS|string",
        "invalid/T/t.meta": "N",
        "narrow/T/t.meta": "N|long",
    }
    files |= {"a/T/1.csv": ["1;a|b"], "bare/T/1.csv": ["2|b;c;d"]}
    files |= {"invalid/T/1.csv": ["3|c"], "narrow/T/1.csv": ["4|d"]}
    merged_df = merge_delimiters(archive_of(files), "T", lake, RUN_DATE)
    expected = [
        ("a", 1, "a|b"),
        ("bare", 2, "b;c;d"),
        ("invalid", 3, "c"),
        ("narrow", 4, "d"),
    ]
    assert_rows_equal(merged_df, expected)


def test_rerun_does_not_overwrite_previous_output(spark, tmp_path):
    data_dir = write_archive(
        tmp_path / "in", {"a/T/t.meta": "N|long", "a/T/1.csv": ["1;2"]}
    )
    for _ in range(2):
        assert (
            repair.quarantine_malformed_lines(
                spark, data_dir, f"{tmp_path}/out"
            ).count()
            == 1
        )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "run-1",
        "run-2",
    ]


def test_merge_rejects_conflicting_column_types(archive_of, lake):
    archive = archive_of({"a/T/t.meta": "N|long", "b/T/t.meta": "n|double"})
    with pytest.raises(LayoutError, match="T.n is long in .* but double in"):
        merge_sources_by_name(archive, "T", lake, RUN_DATE)


def test_rejects_field_name_that_collides_with_metadata_column(archive_of):
    archive = archive_of(
        {"a/T/t.meta": "SOURCE|string\nFIELDS|long", "a/T/1.csv": ["web;1"]}
    )
    assert_rows_equal(archive.rows("T"), [("web", 1)])
    with pytest.raises(LayoutError, match="declares source"):
        archive.rows("T", keep=["source"])


def test_upsert_is_idempotent_and_does_not_modify_base_snapshot(
    spark, archive_of, lake, tmp_path
):
    files = {
        "a/T/t.meta": "K|long\nV|string",
        "a/T/new.csv": ["1;", "3;c"],
        "a/T/old.csv": ["1;x"],
    }
    archive = archive_of(files, {"a/T/new.csv": LATER_LANDED_AT})
    base_rows = [(1, "a"), (1, "b"), (2, "kept"), (2, "kept"), (None, "kept")]
    lake.write(create_small_df(spark, base_rows, "k long, v string"), "T", RUN_DATE)
    states_before = get_file_states(tmp_path / f"lake/T/{RUN_DATE}")

    for days in (1, 2):
        run_date = RUN_DATE + datetime.timedelta(days=days)
        merge_into_snapshot(archive, "T", "k", lake.read_latest("T"), lake, run_date)
        assert_rows_equal(
            lake.read("T", run_date), [(1, None), (3, "c"), *base_rows[2:]]
        )
    assert get_file_states(tmp_path / f"lake/T/{RUN_DATE}") == states_before


def test_new_files_are_loaded_exactly_once_after_interrupted_run(
    spark, archive_of, tmp_path
):
    files = {
        "a/T/t.meta": "N|long",
        "a/T/1.csv": ["1", ""],
        "a/T/2.csv": ["1"],
        "a/T/3.csv": [],
    }
    archive = archive_of(
        files, {"a/T/2.csv": LATER_LANDED_AT, "a/T/3.csv": LATER_LANDED_AT}
    )
    table = IncrementalTable(spark, str(tmp_path / "target"))
    table.load_new_files(archive, "T", 1, cutoff=DEFAULT_LANDED_AT)
    table.load_new_files(archive, "T", 2, cutoff=LATER_LANDED_AT)
    table.load_new_files(archive, "T", 3)

    (tmp_path / "target/ledger/batch-3/_SUCCESS").unlink()
    assert_rows_equal(table.rows(), [(1, 1)])
    for run_no in (3, 3, 4):
        table.load_new_files(archive, "T", run_no)
    assert_rows_equal(table.rows(), [(1, 1), (2, 1)])
    assert_rows_equal(
        table.ledger().drop("file_path"), [(1, 2, 2, 1), (2, 3, 1, 1), (3, 3, 0, 0)]
    )
