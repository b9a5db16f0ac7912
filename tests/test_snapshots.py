"""Tests for writing and discovering dated snapshots."""

import datetime
import itertools
import random

import pytest

from quayside import LandingFolder, NoSnapshotError, SnapshotFolder, reconcile_counts
from quayside.operators import versions
from quayside.queries import snapshots as jobs
from quayside.sources.tables import create_small_df
from tests.support import (
    assert_rows_equal,
    get_file_states,
    settings,
    write_archive,
    write_folder,
    write_table,
)

SNAPSHOT_DATES = [datetime.date(2024, 1, day) for day in (1, 2, 3)]


@pytest.fixture
def lake(spark, tmp_path):
    """Create daily snapshots of table T with 1, 2 and 3 rows; the last has no _SUCCESS marker."""
    snapshots = SnapshotFolder(spark, str(tmp_path / "lake"))
    for snapshot_date in reversed(SNAPSHOT_DATES):
        snapshots.write(spark.range(0, snapshot_date.day, 1, 1), "T", snapshot_date)
    (tmp_path / "lake/T/2024-01-03/_SUCCESS").unlink()
    return snapshots


def test_read_latest_returns_most_recent_completed_snapshot(lake, tmp_path):
    invalid_folder_names = ("tmp", "2024-02-30", "2024-2-1", "20240301")
    write_folder(
        tmp_path / "lake/T", {f"{name}/_SUCCESS": "" for name in invalid_folder_names}
    )
    write_folder(
        tmp_path / "lake",
        {"T/2024-01-03/_SUCCESS.tmp": "", "U/2024-05-01/_SUCCESS": ""},
    )
    latest_df = lake.read_latest("T")
    assert lake.finished_dates("T") == SNAPSHOT_DATES[:2]
    assert latest_df.count() == 2
    assert all("/2024-01-02/" in path for path in latest_df.inputFiles())


def test_reading_missing_or_incomplete_snapshot_raises(lake):
    with pytest.raises(NoSnapshotError):
        lake.read_latest("U")
    with pytest.raises(NoSnapshotError):
        lake.read("T", SNAPSHOT_DATES[2])


def test_write_overwrites_only_target_date(spark, lake, tmp_path):
    other_folders = [
        tmp_path / "lake/T" / str(day) for day in (SNAPSHOT_DATES[0], SNAPSHOT_DATES[2])
    ]
    states_before = [get_file_states(folder) for folder in other_folders]
    lake.write(spark.range(7, 8), "T", SNAPSHOT_DATES[1])
    assert_rows_equal(lake.read("T", SNAPSHOT_DATES[1]), [(7,)])
    assert [get_file_states(folder) for folder in other_folders] == states_before


def test_success_marker_is_written_even_when_disabled_in_session(spark, lake):
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        lake.write(spark.range(1), "T", SNAPSHOT_DATES[2])
    assert lake.finished_dates("T") == SNAPSHOT_DATES


def test_write_is_noop_when_dataframe_is_none(spark, tmp_path):
    SnapshotFolder(spark, str(tmp_path)).write(None, "T", SNAPSHOT_DATES[0])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("table", ["", "..", "a/b"])
def test_write_rejects_path_traversal_in_table_name(spark, tmp_path, table):
    with pytest.raises(ValueError, match="not a folder name"):
        SnapshotFolder(spark, str(tmp_path)).write(
            spark.range(1), table, SNAPSHOT_DATES[0]
        )


def test_reconcile_counts_is_read_only_and_allows_negative_loss(spark, lake, tmp_path):
    landing = LandingFolder(
        spark, str(write_folder(tmp_path / "in", {"T/a.csv": [""]}))
    )
    states_before = get_file_states(tmp_path)
    assert_rows_equal(
        reconcile_counts(landing, lake, ["T"]),
        [("T", SNAPSHOT_DATES[1], 2, 1, -1, -1.0)],
    )
    assert_rows_equal(
        reconcile_counts(landing, lake, ["T"], SNAPSHOT_DATES[0]),
        [("T", SNAPSHOT_DATES[0], 1, 1, 0, 0.0)],
    )
    assert get_file_states(tmp_path) == states_before
    with pytest.raises(NoSnapshotError):
        reconcile_counts(landing, lake, ["T"], SNAPSHOT_DATES[2])


def test_builds_scd2_history_from_snapshot_folders(lake):
    dates = lake.finished_dates("T")
    history_df = versions.build_scd2_history(lake.read_dated("T", dates), dates, ["id"])
    assert_rows_equal(
        history_df, [(0, SNAPSHOT_DATES[0], None), (1, SNAPSHOT_DATES[1], None)]
    )


def test_scd2_history_tracks_validity_intervals_across_many_snapshots(spark):
    rng = random.Random(8)
    dates = [SNAPSHOT_DATES[0] + datetime.timedelta(days=2 * i) for i in range(192)]
    probabilities = {"rare": 0.05, "flickering": 0.5, "steady": 0.97, None: 1}
    presence = {
        version: [rng.random() < p for _ in dates]
        for version, p in probabilities.items()
    }
    rows = [
        (day, version)
        for version in presence
        for day in itertools.compress(dates, presence[version])
    ]
    expected = []
    for version, flags in presence.items():
        for is_present, run in itertools.groupby(range(len(dates)), flags.__getitem__):
            first, *_, last = [*run] * 2
            expected += [(version, dates[first], [*dates, None][last + 1])] * is_present
    snapshots_df = create_small_df(
        spark, rows * 2, "snapshot_date date, version string"
    )
    assert_rows_equal(
        versions.build_scd2_history(snapshots_df, dates, ["version"]), expected
    )


def test_inventory_includes_incomplete_and_non_date_folders(lake, tmp_path):
    write_folder(tmp_path / "lake/T", {"old [1]/_SUCCESS": "", "a file": ""})
    dated_folders = [
        ("2024-01-01", 1, True),
        ("2024-01-02", 2, True),
        ("2024-01-03", 3, False),
    ]
    assert_rows_equal(lake.inventory("T"), [*dated_folders, ("old [1]", 0, True)])
    assert lake.inventory("U").isEmpty()


def test_jobs_handle_table_without_completed_snapshot(spark, tmp_path):
    files = {
        "a/ACCOUNTS/a.meta": "LINE_TYPE|string\nACCOUNT_ID|long\nI_UNIQ_KPI\nPRODUCT|string\n"
        "ACCOUNT_STATUS|string\nOPENED_ON|date|YYYY-MM-DD\nBALANCE|double",
        "a/ACCOUNTS/a.csv": ["X;1;;;;;"],
        "a/MOVEMENTS/m.meta": "MOVEMENT_ID|long\nACCOUNT_ID|long\nBOOKED_ON|date|YYYY-MM-DD",
        "a/MOVEMENTS/m.csv": ["5;1;2024-01-01"],
    }
    data_dir = write_archive(tmp_path, files)
    write_table(
        tmp_path, "snapshot_files", [{"file_path": "/lake/ACCOUNTS/2024-01-01/part-0"}]
    )
    write_table(
        tmp_path, "account_snapshots", [{"folder_name": "2024-01-01", "account_id": 1}]
    )

    assert jobs.snapshot_diff(spark, data_dir).isEmpty()
    assert jobs.snapshot_history(spark, data_dir).isEmpty()
    assert_rows_equal(
        jobs.snapshot_upsert(spark, data_dir), [("X", 1, *[None] * 5, "inserted")]
    )
    assert_rows_equal(
        jobs.snapshot_as_of_join(spark, data_dir),
        [(5, 1, SNAPSHOT_DATES[0], None, False, None)],
    )
    with pytest.raises(NoSnapshotError):
        jobs.reconcile_counts(spark, data_dir)


def test_retention_marks_only_superseded_folders_as_removable(spark):
    folders = [
        ("T", "2024-01-01", True, "expired", True),
        ("T", "2024-01-02", True, "kept", False),
        ("T", "2024-01-03", False, "abandoned", True),
        ("T", "2024-01-04", True, "kept", False),
        ("T", "2024-01-05", False, "pending", False),
        ("T", "2024-02-30", True, "stray", False),
        ("U", "2023-01-01", False, "pending", False),
    ]
    files = [(table, name, False) for table, name, *_ in folders]
    markers = [
        (table, name, True) for table, name, is_complete, *_ in folders if is_complete
    ]
    schema = "table_name string, folder_name string, is_marker boolean"
    listing_df = create_small_df(spark, files + markers, schema)
    expected = [
        (table, name, 1, *retention_status)
        for table, name, _, *retention_status in folders
    ]
    assert_rows_equal(versions.compute_retention_status(listing_df, keep=2), expected)
    with pytest.raises(ValueError):
        versions.compute_retention_status(listing_df, keep=0)
