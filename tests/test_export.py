"""Tests for exporting on-disk folders to a data directory. Malformed lines are synthetic."""

import datetime
import os
from fractions import Fraction

from quayside import IngestConfig, LandingArchive, export, ingest_all, ingest_gated
from quayside.queries import audits, catalog, deliveries, profiling, snapshots
from quayside.sources.tables import read_table
from tests.support import assert_rows_equal, settings, write_folder

RUN_DATE = datetime.date(2025, 3, 10)


def test_preserves_line_numbers_when_file_spans_multiple_partitions(spark, tmp_path):
    files = {
        "a/T/long +%20[1].csv": [f"é{'x' * (i % 7)}" * (i % 3) for i in range(3_000)],
        "a/T/short.csv": ["same", "same", ""],
        "b/T/empty.csv": [],
    }
    landing_dir = write_folder(tmp_path / "landing", files)
    local_noon = datetime.datetime(
        2025, 3, 1, 17, tzinfo=datetime.timezone.utc
    ).timestamp()
    for name in files:
        os.utime(landing_dir / name, (local_noon, local_noon))
    data_dir = str(tmp_path / "data")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        export.export_landing(spark, str(landing_dir), data_dir)

    assert_rows_equal(
        read_table(spark, data_dir, "landing_files"),
        [
            (file_id, f"/landing/{name}", datetime.datetime(2025, 3, 1, 12))
            for file_id, name in enumerate(files, start=1)
        ],
    )
    assert_rows_equal(
        read_table(spark, data_dir, "landing_lines"),
        [
            (file_id, *line)
            for file_id, lines in enumerate(files.values(), start=1)
            for line in enumerate(lines, start=1)
        ],
    )


def test_data_quality_checks_run_on_exported_ingestion_run(spark, tmp_path):
    files = {
        "a/T/t.meta": "N|long",
        "a/T/1.csv": ["1", "", "bad", "4"],
        "a/T/_draft.csv": ["5"],
    }
    landing_dir = write_folder(tmp_path / "landing", files | {"b/U/u.meta": ""})
    lake_dir, log_dir, data_dir = (
        str(tmp_path / name) for name in ("lake", "logs", "data")
    )
    ingest_all(
        spark,
        IngestConfig(str(landing_dir / "a"), lake_dir, log_dir, run_date=RUN_DATE),
    )
    export.main(
        [
            f"--landing={landing_dir}",
            f"--output={lake_dir}",
            f"--log={log_dir}",
            f"--data={data_dir}",
        ]
    )

    assert_rows_equal(
        profiling.parse_failures(spark, data_dir), [(1, 3, "T", "n", "long", "bad")]
    )
    unloaded_df = deliveries.unloaded_files(spark, data_dir).select(
        "reason", "line_count"
    )
    assert_rows_equal(unloaded_df, [("hidden_name", 1)])
    assert_rows_equal(
        catalog.sidecar_validation(spark, data_dir).select("problem"), [("no_fields",)]
    )
    assert_rows_equal(
        snapshots.snapshot_freshness(spark, data_dir), [("T", RUN_DATE, 4, 1, 0, 0)]
    )
    assert_rows_equal(
        audits.audit_history(spark, data_dir),
        [("a", "T", RUN_DATE.replace(day=1), 1, 3, 4, 0.25, RUN_DATE)],
    )


def test_gated_run_appears_in_audit_history_and_export_loads_same_rows(spark, tmp_path):
    # Only the BOM at the start of the file is stripped; any later one is treated as data.
    files = {"a/T/t.meta": "LINE_TYPE|string", "a/T/1.csv": ["\ufeffX", "\ufeffX"]}
    landing_dir = write_folder(
        tmp_path / "landing", files | {"a/U/u.meta": "LINE_TYPE|string"}
    )
    lake_dir, log_dir, data_dir = (
        str(tmp_path / name) for name in ("lake", "logs", "data")
    )
    config = IngestConfig(
        str(landing_dir / "a"), lake_dir, log_dir, record_filter="R3", run_date=RUN_DATE
    )
    ingest_gated(spark, config, Fraction(1, 2))
    export.main([f"--landing={landing_dir}", f"--log={log_dir}", f"--data={data_dir}"])

    history_df = audits.audit_history(spark, data_dir)
    assert_rows_equal(
        history_df.select("table_name", "error_rate"), [("T", 0.5), ("U", None)]
    )
    assert_rows_equal(config.snapshots(spark).read("T", RUN_DATE), [("X",)])
    assert_rows_equal(LandingArchive.open(spark, data_dir).rows("T", "R3"), [("X",)])
