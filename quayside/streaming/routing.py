"""Routing of one stream of landing lines to a typed table per sidecar, with a running audit."""

from __future__ import annotations

import dataclasses
import functools
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.audit import with_error_metrics
from quayside.operators.records import load_rows
from quayside.plans.config import DEFAULT_PARALLEL_TABLES
from quayside.sources import filesystem
from quayside.sources.archive import LandingArchive
from quayside.sources.batches import BatchFolders
from quayside.sources.tables import read_parquet, create_small_df
from quayside.streaming.late_files import with_late_files
from quayside.streaming.sinks import run_available_now

_COUNTS_SCHEMA = "table_name string, parquet_rows long, csv_lines long"

# Sentinel table name for files that are listed but should not be loaded. No folder can have this name.
_NO_TABLE = ""


def _route_lines(archive: LandingArchive, merged_archive: LandingArchive) -> DataFrame:
    """Return the lines to load with their ``table_name``, plus an all-null row per unlisted line."""
    table_files_df = archive.table_files().select("file_id", "table_name")
    listed_df = (
        archive.files.select("file_id")
        .distinct()
        .join(table_files_df, "file_id", "left")
    )
    lines_df = merged_archive.lines_of(
        listed_df.fillna({"table_name": _NO_TABLE}), keep_others=True
    )
    table_name = F.col("table_name")
    line_text = F.when(table_name.isNotNull(), F.col("line_text")).alias("line_text")
    return lines_df.filter(table_name.isNull() | (table_name != _NO_TABLE)).select(
        table_name, line_text
    )


@dataclasses.dataclass(frozen=True)
class RoutedTables:
    """Output tables under ``<target>/tables/<table>``, with per-batch counts under ``<target>/audit``.

    Each micro-batch writes to its own folder in both locations, so writes are idempotent: a replay
    overwrites any partial output from an interrupted attempt.
    """

    spark: SparkSession
    target: str
    parallel_tables: int = DEFAULT_PARALLEL_TABLES

    def _table(self, table: str) -> BatchFolders:
        tables_dir = filesystem.child_path(self.target, "tables")
        return BatchFolders(self.spark, filesystem.child_path(tables_dir, table))

    @property
    def _counts(self) -> BatchFolders:
        return BatchFolders(self.spark, filesystem.child_path(self.target, "audit"))

    def rows(self, table: str) -> DataFrame:
        """Read a table's typed rows. The table must have received at least one line."""
        batch_folders = self._table(table)
        return batch_folders.read(batch_folders.finished())

    def audit(self) -> DataFrame:
        """Return audit metrics over all finished batches. Safe to call while the stream is running."""
        paths = map(self._counts.path, self._counts.finished())
        sum_exprs = (F.sum(name).alias(name) for name in ("parquet_rows", "csv_lines"))
        counts_df = read_parquet(self.spark, _COUNTS_SCHEMA, *paths)
        return with_error_metrics(counts_df.groupBy("table_name").agg(*sum_exprs))

    def load(self, archive: LandingArchive) -> DataFrame:
        """Route newly arrived lines to their tables, and return the audit.

        Raises:
            LayoutError: If the layout selected for a table is invalid. Raised before any write.
        """
        for layout in archive.declared_layouts.values():
            layout.require_valid()
        unlisted_seen = threading.Event()
        load_batch = functools.partial(self._load_batch, archive, unlisted_seen)
        with with_late_files(
            archive, self.target, unlisted_seen.is_set
        ) as merged_archive:
            writer = _route_lines(archive, merged_archive).writeStream
            run_available_now(writer.foreachBatch(load_batch), self.target)
        return self.audit()

    def _load_batch(
        self,
        archive: LandingArchive,
        unlisted_seen: threading.Event,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        # Cache the batch so it is read only once. Cached blocks keep min/max statistics, so sorting
        # by table name lets each table's load prune the blocks of other tables.
        cached_df = batch_df.sortWithinPartitions("table_name").persist()

        def load_table(table: str) -> int:
            lines_df = cached_df.filter(F.col("table_name") == table)
            typed_df = load_rows(lines_df, archive.layouts[table], archive.delimiter)
            observation = Observation()
            self._table(table).write(
                typed_df.observe(observation, F.count("*").alias("rows")), batch_id
            )
            return observation.get["rows"]

        try:
            line_counts = dict(cached_df.groupBy("table_name").count().collect())
            if line_counts.pop(None, 0):
                unlisted_seen.set()
            with ThreadPoolExecutor(self.parallel_tables) as pool:
                futures = {
                    table: pool.submit(
                        inheritable_thread_target(self.spark)(load_table), table
                    )
                    for table in line_counts
                }
        finally:
            cached_df.unpersist()
        counts = [
            (table, future.result(), line_counts[table])
            for table, future in futures.items()
        ]
        self._counts.write(
            create_small_df(self.spark, counts, _COUNTS_SCHEMA).coalesce(1), batch_id
        )
