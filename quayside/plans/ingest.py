"""Daily load: convert landed text files to dated Parquet snapshots and produce an audit.

Each table is loaded in a single Spark stage, from text scan to Parquet write, with no shuffle.
Lines are counted during the scan, so the input is read only once.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from quayside.layout import Layout
from quayside.operators.audit import AUDIT_COLUMNS, with_error_metrics
from quayside.plans.config import IngestConfig
from quayside.plans.run import (
    process_unfinished_tables,
    get_lines_to_load,
    resolve_run_order,
    write_unfinished,
)
from quayside.sources.landing import LandingFolder
from quayside.sources.reports import write_audit_report
from quayside.sources.snapshots import SnapshotFolder
from quayside.sources.tables import create_small_df

log = logging.getLogger(__name__)


def ingest_all(
    spark: SparkSession, config: IngestConfig, read_back: bool = True
) -> DataFrame:
    """Load every selected table, write the daily report and return the audit.

    The audit's ``outcome`` is ``loaded``, or ``skipped`` if an earlier attempt already completed
    the table for the run date. A skipped table's snapshot is left unchanged, so files that landed
    since are counted as lost. A partially written snapshot is overwritten. Reruns are therefore
    always safe.

    If ``read_back`` is false, a loaded table's rows are counted during the write instead of from
    the output files. This saves a scan when :func:`recount_audits` will count those files anyway.

    Raises:
        IngestHalted: On the first table that fails to load. No report is written.
    """
    landing = config.landing(spark)
    audit_df = _load_and_audit(
        landing, config, resolve_run_order(landing, config.tables), read_back
    )
    write_audit_report(
        audit_df.select(*AUDIT_COLUMNS),
        config.log_root,
        config.run_date,
        landing.source_label,
    )
    return audit_df


def ingest_table(spark: SparkSession, table: str, config: IngestConfig) -> DataFrame:
    """Load one table as :func:`ingest_all` does and return its audit row. Writes no report."""
    return ingest_tables(spark, [table], config)


def ingest_tables(
    spark: SparkSession, tables: Sequence[str], config: IngestConfig
) -> DataFrame:
    """Load the given tables by exact name and return their audit. Writes no report."""
    return _load_and_audit(config.landing(spark), config, list(dict.fromkeys(tables)))


def _load_and_audit(
    landing: LandingFolder,
    config: IngestConfig,
    tables: list[str],
    read_back: bool = True,
) -> DataFrame:
    snapshots = config.snapshots(landing.spark)
    observations = {} if read_back else {table: Observation() for table in tables}

    def load(table: str, layout: Layout) -> int:
        log.info("loading %s by %s", table, layout.origin)
        lines_df = get_lines_to_load(landing, config, table)
        return write_unfinished(
            lines_df, table, layout, config, observations.get(table)
        )

    def publish(table: str, line_count: int) -> None:
        snapshots.mark(table, config.run_date)
        log.info("finished %s, which has %d lines", table, line_count)

    loaded = process_unfinished_tables(landing, config, tables, load, publish)
    if skipped := [table for table in tables if table not in loaded]:
        log.info("already finished for %s: %s", config.run_date, ", ".join(skipped))
    line_counts = loaded | landing.count_lines(skipped)
    row_counts = {
        table: observations[table].get["rows"]
        for table in loaded
        if table in observations
    }
    uncounted = [
        (table, config.run_date) for table in tables if table not in row_counts
    ]
    row_counts |= {
        table: count for (table, _), count in snapshots.count_rows(uncounted).items()
    }
    audit_rows = [
        (
            table,
            "loaded" if table in loaded else "skipped",
            row_counts[table],
            line_counts[table],
        )
        for table in tables
    ]
    schema = "table_name string, outcome string, parquet_rows long, csv_lines long"
    return with_error_metrics(create_small_df(landing.spark, audit_rows, schema))


def run_standing(
    spark: SparkSession, config: IngestConfig, outcomes: Mapping[str, str]
) -> DataFrame:
    """Return the status of a halted run: each table's outcome, and its row count if finished."""
    run_date = config.run_date
    finished = [
        (table, run_date)
        for table, outcome in outcomes.items()
        if outcome == "finished"
    ]
    row_counts = config.snapshots(spark).count_rows(finished)
    status_rows = [
        (table, outcome, row_counts.get((table, run_date)))
        for table, outcome in outcomes.items()
    ]
    return create_small_df(
        spark, status_rows, "table_name string, outcome string, parquet_rows long"
    )


def reconcile_counts(
    landing: LandingFolder,
    snapshots: SnapshotFolder,
    tables: Sequence[str],
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Compare each table's landed line count with its latest snapshot's row count, without loading.

    If ``run_date`` is given, that date's snapshots are audited instead.

    Raises:
        NoSnapshotError: If a table has no matching completed snapshot.
    """
    if run_date is None:
        dates = {table: snapshots.latest_date(table) for table in tables}
    else:
        dates = {table: snapshots.require_finished(table, run_date) for table in tables}
    row_counts = snapshots.count_rows(dates.items())
    line_counts = landing.count_lines(dates)
    counts = [
        (table, day, row_counts[table, day], line_counts[table])
        for table, day in dates.items()
    ]
    schema = "table_name string, snapshot_date date, parquet_rows long, csv_lines long"
    return with_error_metrics(create_small_df(landing.spark, counts, schema))


def recount_audits(snapshots: SnapshotFolder, audits_df: DataFrame) -> DataFrame:
    """Recompute past audits, by ``run_date``, using the current row counts of their snapshots.

    Raises:
        NoSnapshotError: If one of the snapshots no longer exists.
    """
    audit_rows = audits_df.select("table_name", "run_date", "csv_lines").collect()
    line_counts = {
        (table, snapshots.require_finished(table, day)): n
        for table, day, n in audit_rows
    }
    row_counts = snapshots.count_rows(line_counts)
    counts = [
        (day, table, row_counts[table, day], line_counts[table, day])
        for table, day in line_counts
    ]
    schema = "run_date date, table_name string, parquet_rows long, csv_lines long"
    return with_error_metrics(create_small_df(snapshots.spark, counts, schema))
