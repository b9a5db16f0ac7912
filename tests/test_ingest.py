"""Test daily ingestion against real directories. Malformed lines in this file are synthetic."""

import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayside import (
    IngestConfig,
    IngestHalted,
    LandingFolder,
    NoSnapshotError,
    SnapshotFolder,
    cli,
    ingest_all,
    ingest_gated,
    ingest_table,
    recount_audits,
    run_standing,
)
from quayside.plans import run
from quayside.sources.reports import read_audit_report
from tests.support import (
    assert_rows_equal,
    get_file_states,
    rows_read,
    settings,
    write_folder,
)

RUN_DATE = datetime.date(2024, 1, 2)
NOTES_SIDECAR = "ID|long\nLINE_TYPE|string\nNOTE|string\n"
NOTE_LINES = [
    "1;X;plain",
    '2;X;"semi;colon"',
    '3;X;"say ""hi"""',
    "4;X",
    "5;X;too;many",
    "",
    "6; X;padded",
    "7;Y;other",
    "8;X;",
    "bad;X;kept",
]


@pytest.fixture
def land(tmp_path):
    return lambda files: write_folder(tmp_path / "landing", files)


@pytest.fixture
def config(tmp_path):
    def make_config(source="north", run_date=RUN_DATE, **options):
        roots = (tmp_path / "landing" / source, tmp_path / "lake", tmp_path / "logs")
        return IngestConfig(*map(str, roots), run_date=run_date, **options)

    return make_config


@pytest.fixture
def lake(spark, tmp_path):
    return SnapshotFolder(spark, str(tmp_path / "lake"))


def report_lines(tmp_path, source="north"):
    (report_path,) = (tmp_path / "logs" / str(RUN_DATE) / source).glob("part-*")
    return report_path.read_text().splitlines()


def test_scan_returns_strings_and_same_rows_under_column_pruning(spark, land):
    root = land({"T/t.meta": NOTES_SIDECAR, "T/a.csv": NOTE_LINES})
    raw_df = LandingFolder(spark, str(root)).scan("T")
    assert (
        raw_df.schema.simpleString() == "struct<ID:string,LINE_TYPE:string,NOTE:string>"
    )
    assert all(field.nullable for field in raw_df.schema)
    assert raw_df.count() == 7
    assert sorted(row.ID for row in raw_df.select("ID").collect()) == [*"123678", "bad"]


@pytest.mark.parametrize("stray", ["b.txt", "day=1/b.csv", "old/day=1/b.csv"])
def test_reads_only_top_level_data_files_in_table_directory(spark, land, stray):
    ignored_files = (stray, "_b.csv", ".b.csv", "_day=1.csv", "_metadata.csv", "b.CSV")
    root = land(
        {"T/a.csv": ["read"]} | {f"T/{name}": ["not read"] for name in ignored_files}
    )
    assert_rows_equal(LandingFolder(spark, str(root)).lines("T"), [("read",)])


def test_ingest_table_filters_records_before_cleaning(spark, land, config, lake):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/a.csv": NOTE_LINES})
    audit_df = ingest_table(spark, "T", config(record_filter="R3"))
    assert_rows_equal(audit_df, [("T", "loaded", 5, 10, 5, 0.5)])
    assert_rows_equal(
        lake.read("T", RUN_DATE).select("id", "note"),
        [(1, "plain"), (2, "semi;colon"), (3, 'say "hi"'), (8, None), (None, "kept")],
    )


def test_ingest_all_loads_and_reports_tables_with_sidecar(
    spark, land, config, lake, tmp_path
):
    ignored_files = (
        "_draft.csv",
        ".hidden.csv",
        "b.CSV",
        "b.csv.tmp",
        "bcsv",
        "old/b.csv",
    )
    land({f"north/T/{name}": ["1;X;no"] for name in ignored_files})
    land(
        {
            "north/T/t.meta": NOTES_SIDECAR,
            "north/T/a +%20.csv": "ID;LINE_TYPE;NOTE\r\n#1;X;a\r\n;;\r\n1",
        }
    )
    land(
        {
            "north/EMPTY/e.meta": NOTES_SIDECAR,
            "north/EMPTY/a.csv": "",
            "north/NO [FILES]/n.meta": NOTES_SIDECAR,
        }
    )
    land({"north/UNDECLARED/a.csv": ["1"]})

    audit_df = ingest_all(spark, config())
    assert report_lines(tmp_path) == [
        "table name;parquet;csv;line in error;error rate",
        "EMPTY;0;0;0;",
        "NO [FILES];0;0;0;",
        "T;3;4;1;0.25",
    ]
    report_df = read_audit_report(spark, str(tmp_path / "logs"), RUN_DATE, "north")
    assert_rows_equal(report_df, audit_df.drop("outcome").collect())
    assert lake.read_latest("NO [FILES]").columns == ["id", "line_type", "note"]
    assert not (tmp_path / "lake/UNDECLARED").exists()


def test_wildcard_root_applies_first_layout_to_all_sources(
    spark, land, config, lake, tmp_path
):
    land(
        {
            "a/T/t.meta": "N|long\nS|string",
            "a/T/1.csv": ["1;x"],
            "a/T/z.meta": "Z|string",
        }
    )
    land(
        {
            "b/T/t.meta": "S|string\nN|long",
            "b/T/1.csv": ["y;2"],
            "c/T/1.csv": ["1;x", "3;z;more"],
        }
    )
    assert_rows_equal(ingest_all(spark, config("*")), [("T", "loaded", 3, 4, 1, 0.25)])
    assert_rows_equal(lake.read("T", RUN_DATE), [(1, "x"), (None, "2"), (1, "x")])
    assert len(report_lines(tmp_path, "all")) == 2


def test_table_selection_loads_each_match_once(spark, land, config, tmp_path):
    land({f"north/{table}/t.meta": NOTES_SIDECAR for table in ("AB", "AC", "B", "aD")})
    audit_df = ingest_all(spark, config(tables="AC,A*"))
    assert [row.table_name for row in audit_df.collect()] == ["AC", "AB"]
    assert sorted(path.name for path in (tmp_path / "lake").iterdir()) == ["AB", "AC"]


def test_rerun_skips_finished_tables_and_overwrites_partial_writes(
    spark, land, config, tmp_path
):
    land({f"north/{table}/t.meta": NOTES_SIDECAR for table in ("DONE", "HALF")})
    land({f"north/{table}/1.csv": ["1;X;early"] for table in ("DONE", "HALF")})
    ingest_all(spark, config())
    (tmp_path / f"lake/HALF/{RUN_DATE}/_SUCCESS").unlink()
    land({f"north/{table}/2.csv": ["2;X;late"] for table in ("DONE", "HALF")})
    land({"north/DONE/t.meta": "no longer valid"})
    states_before = get_file_states(tmp_path / "lake/DONE")

    audit_df = ingest_all(spark, config())
    assert_rows_equal(
        audit_df, [("DONE", "skipped", 1, 2, 1, 0.5), ("HALF", "loaded", 2, 2, 0, 0.0)]
    )
    assert get_file_states(tmp_path / "lake/DONE") == states_before
    assert report_lines(tmp_path)[1:] == ["DONE;1;2;1;0.5", "HALF;2;2;0;0.0"]

    states_before = get_file_states(tmp_path / "lake")
    ingest_all(spark, config())
    assert get_file_states(tmp_path / "lake") == states_before


def test_next_run_date_writes_new_full_snapshot(spark, land, config, lake):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/1.csv": ["1;X;a"]})
    ingest_all(spark, config())
    land({"north/T/2.csv": ["2;X;b"]})
    ingest_all(spark, config(run_date=RUN_DATE + datetime.timedelta(days=1)))
    assert (lake.read("T", RUN_DATE).count(), lake.read_latest("T").count()) == (1, 2)


@pytest.mark.parametrize("log_failures", [False, True])
def test_write_time_row_counts_match_stored_rows(
    spark, land, config, lake, tmp_path, log_failures
):
    land(
        {
            f"north/{table}/t.meta": NOTES_SIDECAR
            for table in ("DONE", "EMPTY", "NONE", "T", "TORN")
        }
    )
    land(
        {
            "north/DONE/1.csv": ["1;X;early"],
            "north/EMPTY/1.csv": "",
            "north/TORN/1.csv": ["1"],
        }
    )
    ingest_table(spark, "DONE", config())
    land({"north/DONE/2.csv": ["2;X;late"], "north/T/1.csv": [*NOTE_LINES, ";X;"] * 2})

    filter_config = config(record_filter="R3", log_failures=log_failures)
    audit_df = ingest_all(spark, filter_config, read_back=False)
    counts = [line.rsplit(";", 2)[0] for line in report_lines(tmp_path)[1:]]
    assert counts == ["DONE;1;2", "EMPTY;0;0", "NONE;0;0", "T;12;22", "TORN;0;1"]
    recounted_df = recount_audits(
        lake, audit_df.withColumn("run_date", F.lit(RUN_DATE))
    )
    assert_rows_equal(recounted_df.drop("run_date"), audit_df.drop("outcome").collect())


@pytest.mark.parametrize(("options", "stored"), [({}, 7), ({"read_back": False}, 0)])
def test_ingest_all_reads_snapshot_back_unless_disabled(
    spark, land, config, options, stored
):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/1.csv": NOTE_LINES})
    with rows_read(spark) as read_counts:
        audit_df = ingest_all(spark, config(), **options)
    assert_rows_equal(audit_df, [("T", "loaded", 7, 10, 3, 0.3)])
    assert sum(read_counts) == 1 + len(NOTE_LINES) + stored


def test_recount_detects_snapshot_modified_after_audit(spark, land, config, lake):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/1.csv": ["1;X;a", "2;X;b"]})
    audit_df = ingest_all(spark, config())
    lake.write(spark.range(1), "T", RUN_DATE)
    recounted_df = recount_audits(
        lake, audit_df.withColumn("run_date", F.lit(RUN_DATE))
    )
    assert_rows_equal(recounted_df, [(RUN_DATE, "T", 1, 2, 1, 0.5)])
    with pytest.raises(NoSnapshotError):
        recount_audits(
            lake, audit_df.withColumn("run_date", F.lit(RUN_DATE.replace(day=9)))
        )


@pytest.mark.parametrize(
    ("sidecar", "reason"),
    [
        ({}, "no sidecar"),
        ({"north/B/t.meta": ""}, "no field is declared"),
        ({"north/B/t.meta": "LINE_TYPE"}, "line 1 gives no type"),
        ({"north/B/t.meta": "ID|long"}, "no LINE_TYPE field"),
    ],
)
def test_ingest_all_halts_at_first_failed_table(
    spark, land, config, lake, tmp_path, sidecar, reason
):
    land(
        {
            "north/C/t.meta": NOTES_SIDECAR,
            "north/C/1.csv": ["1;X;a"],
            "north/A/t.meta": NOTES_SIDECAR,
        }
        | sidecar
    )
    with pytest.raises(IngestHalted, match=f"table B: .*{reason}") as exc_info:
        ingest_all(spark, config(tables="C,B,A", record_filter="R3"))
    assert exc_info.value.outcomes == {
        "C": "finished",
        "B": "failed",
        "A": "not_started",
    }
    assert lake.read("C", RUN_DATE).count() == 1
    expected_statuses = [
        ("C", "finished", 1),
        ("B", "failed", None),
        ("A", "not_started", None),
    ]
    assert_rows_equal(
        run_standing(spark, config(), exc_info.value.outcomes), expected_statuses
    )
    assert [path.name for path in (tmp_path / "lake").iterdir()] == ["C"]
    assert not (tmp_path / "logs").exists()


def test_failure_during_load_leaves_no_success_marker_and_halts_run(
    spark, land, config, lake, tmp_path
):
    land({f"north/{table}/t.meta": NOTES_SIDECAR for table in "ABC"})
    write_folder(tmp_path / "lake", {"B": "a file where the table's folder belongs"})
    with pytest.raises(IngestHalted) as exc_info:
        ingest_all(spark, config())
    assert exc_info.value.outcomes == {
        "A": "finished",
        "B": "failed",
        "C": "not_started",
    }
    assert [lake.is_finished(table, RUN_DATE) for table in "ABC"] == [
        True,
        False,
        False,
    ]


def test_quality_gate_uses_exact_threshold_and_leaves_rejected_table_unchanged(
    spark, land, config, lake, tmp_path
):
    land({f"north/{table}/t.meta": NOTES_SIDECAR for table in ("AT", "EMPTY", "OVER")})
    land(
        {
            "north/AT/1.csv": ["1;X;a"] * 19 + [""],
            "north/OVER/1.csv": ["1;X;a"] * 18 + ["torn"],
        }
    )
    previous_date = RUN_DATE - datetime.timedelta(days=1)
    lake.write(spark.range(3), "OVER", previous_date)
    expected = [("AT", 19, 20, True), ("EMPTY", 0, 0, False), ("OVER", 18, 19, False)]

    for _ in range(2):
        audit_df = ingest_gated(spark, config(), Fraction(1, 20))
        assert_rows_equal(
            audit_df.drop("lines_in_error", "error_rate", "late_lines"), expected
        )
    assert lake.read("AT", RUN_DATE).count() == 19
    assert [path.name for path in (tmp_path / "lake/OVER").iterdir()] == [
        str(previous_date)
    ]
    assert len(report_lines(tmp_path)) == 4


def test_quality_gate_counts_filtered_lines_as_errors(spark, land, config):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/a.csv": NOTE_LINES})
    audit_df = ingest_gated(spark, config(record_filter="R3"), Fraction(2, 5))
    assert_rows_equal(audit_df, [("T", 5, 10, 5, 0.5, False, 0)])
    assert_rows_equal(
        ingest_gated(spark, config(), Fraction(2, 5)), [("T", 7, 10, 3, 0.3, True, 0)]
    )


def test_quality_gate_rerun_reports_late_arriving_lines_separately(
    spark, land, config, tmp_path
):
    land({f"north/{table}/t.meta": NOTES_SIDECAR for table in ("GATED", "UNGATED")})
    land({"north/GATED/1.csv": ["1;X;a"], "north/UNGATED/1.csv": ["1;X;a", "torn"]})
    ingest_all(spark, config(tables="UNGATED"))
    ingest_gated(spark, config(), Fraction(1, 20))
    land({"north/GATED/2.csv": ["2;X;late"]})

    expected = [("GATED", 1, 1, 0, 0.0, True, 1), ("UNGATED", 1, 2, 1, 0.5, False, 0)]
    assert_rows_equal(ingest_gated(spark, config(), Fraction(1, 20)), expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / f"logs/verdicts/{RUN_DATE}/north")), expected
    )
    assert report_lines(tmp_path)[1:] == ["GATED;1;1;0;0.0", "UNGATED;1;2;1;0.5"]


def test_invalid_paths_outside_selected_tables_do_not_fail_run(spark, land, config):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/1.csv": ["1;X;a"]})
    land({"north/OTHER/x_06:00.csv": ["1"], "north/at 06:00/t.meta": NOTES_SIDECAR})
    assert_rows_equal(
        ingest_table(spark, "T", config()), [("T", "loaded", 1, 1, 0, 0.0)]
    )
    assert_rows_equal(
        ingest_all(spark, config("*", tables="T*")), [("T", "skipped", 1, 1, 0, 0.0)]
    )


def test_count_lines_avoids_per_table_scans(spark, land, monkeypatch):
    expected = {f"T+{i} [x]": i % 3 for i in range(300)}
    land(
        {
            f"a/{table}/1.csv": ["line"] * line_count
            for table, line_count in expected.items()
        }
    )
    root = land(
        {"b/T+1 [x]/old/day=1/1.csv": ["nested"], "b/T+1 [x]/_1.csv": ["hidden"]}
    )
    monkeypatch.delattr(LandingFolder, "lines")
    counts = LandingFolder(spark, f"{root}/*").count_lines([*expected, "ABSENT"])
    assert counts == expected | {"ABSENT": 0}


def test_parse_failures_in_loaded_lines_are_logged_once(
    spark, land, config, lake, tmp_path
):
    sidecar = "LINE_TYPE,string~SOURCE,long~DAY,date,YYYY-MM-DD~OLD,date,DD/MM"
    lines = [
        'X;" 1,5 ";2024-02-30;x',
        "X; ;soon;",
        "Y;filtered;;",
        "X;malformed",
        "X; ;soon;",
    ]
    land(
        {
            "north/T/t.meta": sidecar,
            "north/T/1.csv": lines,
            "north/U/u.meta": "LINE_TYPE,text",
        }
    )
    options = [
        *folder_cli_options(tmp_path),
        "--filter=R3",
        f"--run-date={RUN_DATE}",
        "--log-failures",
    ]
    options += ["--sidecar-line-sep=~", "--sidecar-token-sep=,"]
    failures = [
        ("source", "long", "1,5"),
        ("day", "date", "soon"),
        ("day", "date", "soon"),
    ]

    for simulate_partial_write in (False, False, True):
        if simulate_partial_write:
            (tmp_path / f"lake/T/{RUN_DATE}/_SUCCESS").unlink()
        assert cli.main(options) == 0
        failure_log_df = config().failure_log(spark).read()
        assert_rows_equal(
            failure_log_df, [("north", "T", "1.csv", *failure) for failure in failures]
        )
        assert report_lines(tmp_path)[1:] == ["T;3;5;2;0.4", "U;0;0;0;"]


def test_failure_logging_does_not_rescan_input(spark, land, config):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/a.csv": NOTE_LINES * 100})
    ingest_config = config(log_failures=True)
    landing = ingest_config.landing(spark)
    lines_df = run.get_lines_to_load(landing, ingest_config, "T")
    layout = landing.layout("T")
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with rows_read(spark) as read_counts:
        assert run.write_unfinished(lines_df, "T", layout, ingest_config) == 1000
    assert 1000 <= sum(read_counts) < 1100
    assert ingest_config.failure_log(spark).read().count() == 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("task_bytes", ["128m", "40"])
def test_failure_logging_preserves_snapshots_and_counts_on_edge_cases(
    spark, land, config, lake, task_bytes
):
    sidecar = "FIELDS|long\nLINE_TEXT|double\nFILE_URI|string\na.`${b}|date|YYYY-MM-DD"
    lines = [
        "x;y;z;soon",
        "x;y;z;soon",
        ";;;",
        " ;\t; ; ",
        "",
        "x;torn",
        f"1;NaN;{'z' * 100};",
    ]
    land(
        {
            "north/T/t.meta": sidecar,
            "north/T/a +%20.csv": lines,
            "north/T/empty.csv": "",
        }
    )
    land({"north/TEXT/t.meta": "S|string", "north/TEXT/1.csv": ["a", '""']})
    land(
        {
            "north/TORN/t.meta": NOTES_SIDECAR,
            "north/TORN/1.csv": ["x"],
            "north/NONE/t.meta": NOTES_SIDECAR,
        }
    )
    previous_date = RUN_DATE - datetime.timedelta(days=1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        audit_df = ingest_all(spark, config(log_failures=True))
    assert_rows_equal(
        audit_df, ingest_all(spark, config(run_date=previous_date)).collect()
    )
    for table in ("NONE", "T", "TEXT", "TORN"):
        assert (
            lake.read(table, RUN_DATE).schema == lake.read(table, previous_date).schema
        )
        assert_rows_equal(
            lake.read(table, RUN_DATE), lake.read(table, previous_date).collect()
        )
    failures = [
        ("fields", "long", "x"),
        ("line_text", "double", "y"),
        ("a.`${b}", "date", "soon"),
    ]
    expected = [("north", "T", "a +%20.csv", *failure) for failure in failures]
    assert_rows_equal(config().failure_log(spark).read(), expected * 2)


def test_quality_gate_logs_parse_failures_for_passing_table(spark, land, config):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/a.csv": NOTE_LINES})
    audit_df = ingest_gated(spark, config(log_failures=True), Fraction(2, 5))
    assert_rows_equal(audit_df, [("T", 7, 10, 3, 0.3, True, 0)])
    assert_rows_equal(
        config().failure_log(spark).read(),
        [("north", "T", "a.csv", "id", "long", "bad")],
    )


def folder_cli_options(tmp_path):
    folders = {"--input": "landing/north", "--output": "lake", "--log": "logs"}
    return [f"{option}={tmp_path / folder}" for option, folder in folders.items()]


def test_cli_runs_ingestion(spark, land, lake, tmp_path):
    land({"north/T/t.meta": NOTES_SIDECAR, "north/T/1.csv": ["1\tX\ta;b", "2\tY\tc"]})
    land({"north/U/u.meta": "?"})
    options = [
        *folder_cli_options(tmp_path),
        "--colSep",
        r"\t",
        "--filter",
        "R3",
        f"--run-date={RUN_DATE}",
    ]
    assert cli.main([*options, "--tables", "T"]) == 0
    assert_rows_equal(lake.read("T", RUN_DATE), [(1, "X", "a;b")])
    assert cli.main(options) == 1


@pytest.mark.parametrize(
    "extra", [["--unknown", "1"], ["--tab", "T"], ["--colSep", ";;"], ["x"]]
)
def test_cli_rejects_invalid_arguments(tmp_path, extra):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_options([*folder_cli_options(tmp_path), *extra])
    assert exc_info.value.code == 2
