"""Test the physical plan properties that determine job performance at scale."""

import os
import re

import pytest

from quayside import LandingArchive, LandingFolder, QuaysideError
from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.operators.records import load_rows, load_with_failed_lines
from quayside.queries.index import JOBS
from quayside.sources import archive, scratch
from tests.support import get_physical_plan, settings, write_archive, write_folder


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange ") - plan.count("BroadcastExchange ")


def test_load_runs_in_single_stage_and_splits_each_line_once(spark, tmp_path):
    files = {
        "T/t.meta": "LINE_TYPE|string\nN|long\nD|date|YYYY-MM-DD",
        "T/1.csv": ["X;1;"],
    }
    landing = LandingFolder(spark, str(write_folder(tmp_path, files)))
    plan = get_physical_plan(
        load_rows(landing.lines("T"), landing.layout("T"), record_filter="R3")
    )
    assert count_shuffles(plan) == 0
    assert "Python" not in plan
    assert plan.count("split(line_text") == 1


@pytest.mark.parametrize("width", [10, 50])
def test_load_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys, width
):
    types = ["long", "double", "string", "long", "date|YYYY-MM-DD"] * (width // 5)
    files = {
        "T/t.meta": [f"F{i}|{token}" for i, token in enumerate(types)],
        "T/1.csv": ["1"],
    }
    landing = LandingFolder(spark, str(write_folder(tmp_path, files)))
    load_rows(landing.lines("T"), landing.layout("T")).explain("codegen")
    (method_bytes,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_bytes) <= 8_000


def test_load_with_failed_lines_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    types = ["long", "double", "string", "long", "date|YYYY-MM-DD"] * 2
    files = {
        "T/t.meta": [f"F{i}|{token}" for i, token in enumerate(types)],
        "T/1.csv": ["1"],
    }
    landing = LandingFolder(spark, str(write_folder(tmp_path, files)))
    load_with_failed_lines(
        landing.lines("T", ["file_uri"]), landing.layout("T")
    ).explain("codegen")
    (method_bytes,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(method_bytes) <= 8_000


def test_file_id_filter_is_pushed_down_to_parquet_scan(spark, sample_dir):
    plan = get_physical_plan(LandingArchive.open(spark, sample_dir).rows("CARDS"))
    assert "PushedFilters: [In(file_id" in plan
    assert "ReadSchema: struct<file_id:bigint,line_text:string>" in plan
    assert "Exchange" not in plan


def test_file_id_filter_uses_ranges_above_in_list_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "MAX_FILES_IN_FILTER", 2)
    files = {
        f"{source}/{table}/{n}.csv": ["1"]
        for source in "ab"
        for table in "TU"
        for n in "12"
    }
    data_dir = write_archive(tmp_path, files | {"a/T/t.meta": "N|long"})
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        df = LandingArchive.open(spark, data_dir).rows("T")
        pushed_bounds = re.findall(
            r"ThanOrEqual\(file_id,(\d+)\)", get_physical_plan(df)
        )
    assert pushed_bounds[:4] == ["1", "2", "5", "6"]
    assert df.count() == 4


@pytest.mark.parametrize("name", ["join_on_forced_keys", "snapshot_as_of_join"])
def test_salted_join_does_not_rescan_raw_lines(spark, sample_dir, name):
    with settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        assert "line_text" not in get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    ["parse_failures", "rolled_over_dates", "loaded_header_lines", "clean_table"],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, name):
    assert count_shuffles(get_physical_plan(JOBS[name](spark, sample_dir))) == 0


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "null_rate_drift",
        "duplicate_rows_report",
        "infer_missing_layouts",
    ],
)
def test_multi_table_jobs_scan_raw_lines_once(spark, sample_dir, name):
    assert (
        get_physical_plan(JOBS[name](spark, sample_dir)).count("line_text:string>") == 1
    )


@pytest.mark.parametrize("name", ["count_raw_lines", "unloaded_files"])
def test_line_count_jobs_prune_line_text_column(spark, sample_dir, name):
    assert "line_text" not in get_physical_plan(JOBS[name](spark, sample_dir))


def test_scratch_tables_are_stored_in_session_checkpoint_dir(spark):
    scratch_table = scratch.ScratchTable(spark.range(3), "numbers")
    assert scratch_table.count == scratch_table.rows.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_table.rows.inputFiles()
    )


def test_iterative_job_keeps_only_final_result_until_cleanup(spark, awkward_dir):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    with scratch.cleaned_up():
        JOBS["entity_top_parent"](spark, awkward_dir)
        assert len(set(os.listdir(checkpoint_dir)) - entries_before) == 1
    assert set(os.listdir(checkpoint_dir)) == entries_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    class StubClusterSession:
        """Stub for both a SparkSession and its SparkContext."""

        conf: dict = {}
        master = "yarn"
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(QuaysideError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(StubClusterSession(), "anything")
