"""Tests that streams match batch results regardless of arrival order, batching and restarts.

The malformed lines in this file are synthetic.
"""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside import LandingArchive, LandingFolder, LayoutError
from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.queries.index import JOBS, get_reference_sql
from quayside.streaming import monitors, tables
from quayside.streaming.routing import RoutedTables
from tests.support import (
    DEFAULT_LANDED_AT,
    assert_matches_sql,
    assert_rows_equal,
    rows_read,
    settings,
    write_archive,
    write_folder,
    write_table,
)


def delete_last_commit(target: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = target / "progress/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    data_dir = tmp_path / "data"
    target = tmp_path / "target"
    for table in ("sidecars.parquet", "landing_files.parquet"):
        shutil.copytree(Path(awkward_dir) / table, data_dir / table)
    lines = pq.read_table(Path(awkward_dir) / "landing_lines.parquet").to_pylist()

    for run_index in range(3):
        if run_index == 2:
            delete_last_commit(target)
        write_table(data_dir, "landing_lines", lines[run_index::3])
        result_df = JOBS[name](spark, str(data_dir), str(target))
    assert_matches_sql(result_df, get_reference_sql(name), awkward_dir)


def test_landed_files_are_appended_exactly_once_regardless_of_age(spark, tmp_path):
    root = write_folder(
        tmp_path / "landing", {"a/T/t.meta": "N|long", "a/T/1.csv": ["1", "", "2"]}
    )
    landing = LandingFolder(spark, f"{root}/*")
    target = tmp_path / "target"
    assert_rows_equal(
        tables.append_landed_files(landing, "T", str(target)), [(1,), (2,)]
    )

    write_folder(root, {"b/T/old.csv": ["2", "3;4"], "b/T/new.csv.tmp": ["5"]})
    os.utime(root / "b/T/old.csv", (1, 1))
    delete_last_commit(target)
    assert_rows_equal(
        tables.append_landed_files(landing, "T", str(target)), [(1,), (2,), (2,)]
    )


def test_upsert_rewrites_table_once_for_multiple_batches(spark, tmp_path):
    data_dir = write_archive(
        tmp_path, {"a/T/t.meta": "K|long\nV|long", "a/T/1.csv": ["0;1"]}
    )
    for line_no in (5, 2, 4, 3):
        write_table(
            tmp_path, "landing_lines", [(1, line_no, f"{line_no % 2};{line_no}")]
        )
    archive = LandingArchive.open_stream(spark, data_dir, max_bytes_per_batch=1)
    current_df = tables.upsert_latest_rows(archive, "T", "k", str(tmp_path / "target"))
    assert_rows_equal(current_df.select("k", "v"), [(0, 4), (1, 5)])
    assert len(list((tmp_path / "target/versions").iterdir())) == 2


def test_routed_tables_match_batch_load(spark, awkward_dir, tmp_path):
    routed = RoutedTables(spark, str(tmp_path))
    routed.load(LandingArchive.open_stream(spark, awkward_dir, max_bytes_per_batch=1))
    assert len(list((tmp_path / "audit").iterdir())) == 2
    for table in ("CARDS", "007 a+b%20[1]"):
        batch_df = LandingArchive.open(spark, awkward_dir).rows(table)
        assert routed.rows(table).dtypes == batch_df.dtypes
        assert_rows_equal(routed.rows(table), batch_df.collect())


def test_routing_reads_each_line_once_when_all_files_are_listed(spark, tmp_path):
    files = {
        "a/T/t.meta": "N|long",
        "a/T/1.csv": ["1"] * 1000,
        "a/T/_hidden.csv": ["2"],
    }
    data_dir = write_archive(tmp_path, files)
    routed = RoutedTables(spark, str(tmp_path / "target"))
    for new_line_count in (1001, 0):
        with rows_read(spark) as read_counts:
            audit_df = routed.load(LandingArchive.open_stream(spark, data_dir))
        assert_rows_equal(audit_df, [("T", 1000, 1000, 0, 0.0)])
        assert new_line_count <= sum(read_counts) < new_line_count + 100


@pytest.mark.parametrize("many_files", [False, True])
def test_routing_counts_late_duplicate_and_null_lines_per_file_listing(
    spark, tmp_path, monkeypatch, many_files
):
    files = {"a/T/t.meta": "N|long", "a/T/1.csv": ["1", ""], "a/T/1.tmp": ["-1"]}
    data_dir = write_archive(tmp_path, files)
    routed = RoutedTables(spark, str(tmp_path / "target"))
    write_table(
        tmp_path, "landing_files", [(1, "/landing/a/T/1.csv", DEFAULT_LANDED_AT)]
    )
    write_table(
        tmp_path,
        "landing_lines",
        [(3, 1, "3"), (3, 1, "3"), (1, 3, None), (None, 1, "0")],
    )
    if many_files:
        monkeypatch.setattr("quayside.sources.archive.MAX_FILES_IN_FILTER", 1)

    def run_routing():
        with settings(spark, {BROADCAST_BYTES_SETTING: "-1"} if many_files else {}):
            return routed.load(LandingArchive.open_stream(spark, data_dir)).drop(
                "error_rate"
            )

    assert_rows_equal(run_routing(), [("T", 2, 6, 4)])
    write_table(
        tmp_path, "landing_files", [(3, "/landing/a/T/3.csv", DEFAULT_LANDED_AT)]
    )
    write_table(tmp_path, "landing_lines", [(3, 2, "4")])
    assert_rows_equal(run_routing(), [("T", 5, 9, 4)])
    assert_rows_equal(routed.rows("T"), [(1,), (1,), (3,), (3,), (4,)])


@pytest.mark.parametrize("stopped", [False, True])
def test_routing_loads_lines_that_arrive_before_any_file_is_listed(
    spark, tmp_path, stopped
):
    data_dir = write_archive(tmp_path, {"a/T/t.meta": "N|long"})
    write_table(tmp_path, "landing_lines", [(1, 1, "1")])
    routed = RoutedTables(spark, str(tmp_path / "target"))
    assert routed.load(LandingArchive.open_stream(spark, data_dir)).isEmpty()
    if stopped:
        (tmp_path / "target/late-files/parked/batch-0/_SUCCESS").unlink()
    write_table(
        tmp_path, "landing_files", [(1, "/landing/a/T/1.csv", DEFAULT_LANDED_AT)]
    )
    assert_rows_equal(
        routed.load(LandingArchive.open_stream(spark, data_dir)), [("T", 1, 1, 0, 0.0)]
    )


def test_routing_fails_on_invalid_layout_before_writing(spark, tmp_path):
    files = {"a/T/t.meta": "N|long", "a/T/1.csv": ["1"], "a/U/u.meta": "N"}
    archive = LandingArchive.open_stream(spark, write_archive(tmp_path, files))
    with pytest.raises(LayoutError):
        RoutedTables(spark, str(tmp_path / "target")).load(archive)
    assert not (tmp_path / "target").exists()


@pytest.mark.parametrize("stopped", [False, True])
def test_lines_of_late_listed_file_load_exactly_once(spark, tmp_path, stopped):
    data_dir = write_archive(tmp_path, {"a/T/t.meta": "N|long", "a/T/1.csv": ["1"]})

    def append_and_collect():
        archive = LandingArchive.open_stream(spark, data_dir)
        df = tables.append_rows(archive, "T", str(tmp_path / "target"))
        return sorted(row.n for row in df.collect())

    write_table(tmp_path, "landing_lines", [(2, 1, "2"), (3, 1, "-1")])
    assert append_and_collect() == [1]
    if stopped:
        (tmp_path / "target/late-files/parked/batch-0/_SUCCESS").unlink()
        delete_last_commit(tmp_path / "target")
    write_table(
        tmp_path, "landing_files", [(2, "/landing/a/T/2.csv", DEFAULT_LANDED_AT)]
    )
    write_table(tmp_path, "landing_lines", [(2, 2, "3")])
    assert append_and_collect() == [1, 2, 3]
    write_table(tmp_path, "landing_lines", [(2, 3, "4"), (1, 2, "5")])
    assert append_and_collect() == [1, 2, 3, 4, 5]


def test_monitor_writes_only_changed_totals_and_respects_state_partitions(
    spark, tmp_path
):
    files = {
        "a/T/t.meta": "D|date|YYYY-MM-DD",
        "a/T/1.csv": ["2025-02-01", "2025-03-01"],
    }
    data_dir = write_archive(tmp_path, files)
    target = tmp_path / "target"
    for line_no in (3, 4):
        write_table(tmp_path, "landing_lines", [(1, line_no, "2025-02-01")])
        archive = LandingArchive.open_stream(spark, data_dir)
        totals_df = monitors.monitor_late_rows(
            archive, "T", "d", str(target), state_partitions=3
        )
    assert_rows_equal(totals_df.drop("d"), [("a", 3, 3, 28), ("a", 1, 0, 0)])
    assert spark.read.parquet(str(target / "changes/batch-1")).count() == 1
    assert len(list((target / "progress/state/0").glob("[0-9]"))) == 3


def test_empty_streams_return_empty_tables_without_modifying_session_conf(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", lambda *args: pytest.fail(f"changed {args}"))
    archive = LandingArchive.open_stream(
        spark, write_archive(tmp_path, {"a/T/t.meta": "N|long"})
    )
    conf_before = spark.conf.getAll
    assert tables.append_rows(archive, "T", str(tmp_path / "all")).isEmpty()
    assert tables.append_distinct_rows(
        archive, "T", str(tmp_path / "distinct")
    ).isEmpty()
    assert tables.upsert_latest_rows(
        archive, "T", "n", str(tmp_path / "current")
    ).isEmpty()
    assert monitors.monitor_hourly_quality(archive, str(tmp_path / "hourly")).isEmpty()
    assert RoutedTables(spark, str(tmp_path / "routed")).load(archive).isEmpty()
    assert spark.conf.getAll == conf_before
