"""Daily load with a data quality gate: tables that drop too many lines are not published."""

from __future__ import annotations

import logging
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.layout import Layout
from quayside.operators.audit import AUDIT_COLUMNS, with_error_metrics
from quayside.operators.records import count_loadable
from quayside.plans.config import IngestConfig
from quayside.plans.run import (
    process_unfinished_tables,
    get_lines_to_load,
    resolve_run_order,
    write_unfinished,
)
from quayside.sources.reports import verdicts_folder, write_audit_report
from quayside.sources.tables import overwrite_folder, create_small_df

log = logging.getLogger(__name__)

# A snapshot that passed the gate has an empty marker file named <prefix><validated line count>.
PASSED_MARKER_PREFIX = "_PASSED-"

_VERDICTS_SCHEMA = """
    table_name string, parquet_rows long, csv_lines long, published boolean, late_lines long"""


class _GateVerdict(NamedTuple):
    rows: int
    lines: int
    passed: bool
    late_lines: int = 0


def ingest_gated(
    spark: SparkSession, config: IngestConfig, max_error_rate: Fraction
) -> DataFrame:
    """Publish the non-empty tables whose error rate is at most ``max_error_rate``.

    Each table is validated by a count-only pass, which converts no values and writes nothing, and
    is then loaded from the same files. A rejected table therefore gets no marker or output folder,
    and consumers keep reading its previous snapshot. A rejection doesn't block the other tables.

    A completed snapshot for the run date is left unchanged. If it passed the gate, it is reported
    with the line count it was validated against, and lines that arrived since are reported as
    ``late_lines``. Otherwise it is validated against the current line count.

    Returns the audit columns, which are also written as the daily report, followed by
    ``published`` and ``late_lines``. The full result is saved to the verdicts folder under the log
    root. For a rejected table, ``parquet_rows`` is the number of rows that would have been written.
    """
    landing = config.landing(spark)
    snapshots = config.snapshots(spark)
    run_date = config.run_date

    def evaluate_gate(
        row_count: int, line_count: int, late_lines: int = 0
    ) -> _GateVerdict:
        passed = (
            line_count > 0 and line_count - row_count <= max_error_rate * line_count
        )
        return _GateVerdict(row_count, line_count, passed, late_lines)

    def validate_and_load(table: str, layout: Layout) -> _GateVerdict:
        lines_df = get_lines_to_load(landing, config, table)
        observation = Observation()
        observed_df = lines_df.select("line_text").observe(
            observation, F.count("*").alias("lines")
        )
        row_count = count_loadable(
            observed_df, layout, config.delimiter, config.record_filter
        )
        verdict = evaluate_gate(row_count, observation.get["lines"])
        if verdict.passed:
            write_unfinished(lines_df, table, layout, config)
        return verdict

    def publish(table: str, verdict: _GateVerdict) -> None:
        if verdict.passed:
            snapshots.mark(table, run_date, f"{PASSED_MARKER_PREFIX}{verdict.lines}")
            snapshots.mark(table, run_date)
        else:
            log.warning(
                "%s is rejected: %d rows of %d lines",
                table,
                verdict.rows,
                verdict.lines,
            )

    tables = resolve_run_order(landing, config.tables)
    verdicts = process_unfinished_tables(
        landing, config, tables, validate_and_load, publish
    )
    landed_counts = landing.count_lines(
        table for table in tables if table not in verdicts
    )
    markers = snapshots.marks(run_date, PASSED_MARKER_PREFIX + "*")
    for (table, _), row_count in snapshots.count_rows(
        (table, run_date) for table in landed_counts
    ).items():
        line_count = (
            int(markers[table].removeprefix(PASSED_MARKER_PREFIX))
            if table in markers
            else landed_counts[table]
        )
        verdicts[table] = evaluate_gate(
            row_count, line_count, landed_counts[table] - line_count
        )

    counts_df = create_small_df(
        spark, [(table, *verdicts[table]) for table in tables], _VERDICTS_SCHEMA
    )
    audit_df = with_error_metrics(counts_df).select(
        *AUDIT_COLUMNS, "published", "late_lines"
    )
    overwrite_folder(
        audit_df.coalesce(1),
        verdicts_folder(config.log_root, run_date, landing.source_label),
    )
    write_audit_report(
        audit_df.select(*AUDIT_COLUMNS), config.log_root, run_date, landing.source_label
    )
    return audit_df
