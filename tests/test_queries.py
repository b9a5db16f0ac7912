"""Test each built-in job against its reference SQL, on sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.queries.__main__ import main
from quayside.queries.index import JOBS, get_reference_sql
from quayside.sources import archive
from tests.support import assert_matches_sql, settings

WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Compare the selected jobs with their reference SQL on one dataset, returning futures by name.

    Small jobs spend most of their time waiting, so the comparisons run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    job_names = {test.callspec.params["name"] for test in selected_tests}

    def compare_with_sql(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in sorted(job_names)}


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "line_loss_breakdown",
        "join_on_forced_keys",
        "snapshot_as_of_join",
        "snapshot_upsert",
        "stream_late_rows",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(archive, "MAX_FILES_IN_FILTER", 1)
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


@pytest.mark.parametrize("name", ["clean_table", "parts_to_temporal", "column_profile"])
def test_job_matches_reference_sql_with_ansi_mode_disabled(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )


def test_cli_writes_job_result_to_parquet(spark, awkward_dir, tmp_path):
    main(
        ["count_raw_lines", "--data", awkward_dir, "--result", str(tmp_path / "result")]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result_df, get_reference_sql("count_raw_lines"), awkward_dir)


def test_cli_requires_output_option_for_write_job(awkward_dir):
    with pytest.raises(SystemExit):
        main(["stream_ingest_table", "--data", awkward_dir])


def test_cli_rejects_output_option_for_read_only_job(awkward_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["count_raw_lines", "--data", awkward_dir, "--output", str(tmp_path)])
