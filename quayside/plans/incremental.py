"""Incremental loading into an append-only table, with a ledger that tracks the loaded files."""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.operators.records import load_rows
from quayside.sources import filesystem
from quayside.sources.archive import LandingArchive, landed_before
from quayside.sources.batches import BatchFolders
from quayside.sources.tables import read_parquet

_LEDGER_SCHEMA = (
    "file_id long, file_path string, run_no int, raw_lines long, stored_rows long"
)


@dataclasses.dataclass(frozen=True)
class IncrementalTable:
    """An append-only table under ``<root>/rows``, with its file ledger under ``<root>/ledger``.

    A run writes its rows first and its ledger batch last, and is committed only once that batch is
    complete. An interrupted run is invisible to readers and the next run picks up its files, so no
    rows are lost or duplicated. Concurrent runs are not supported.
    """

    spark: SparkSession
    root: str

    def _folders(self, name: str) -> BatchFolders:
        return BatchFolders(self.spark, filesystem.child_path(self.root, name))

    def ledger(self) -> DataFrame:
        """Return one row per loaded file, with its run number, line count and stored row count."""
        batches = self._folders("ledger")
        return read_parquet(
            self.spark, _LEDGER_SCHEMA, *map(batches.path, batches.finished())
        )

    def rows(self) -> DataFrame:
        """Return the typed rows of all committed runs, each with its ``file_id``."""
        committed_runs = self._folders("ledger").finished()
        if not committed_runs:
            raise QuaysideError(f"no run has finished under {self.root}")
        return self._folders("rows").read(committed_runs)

    def load_new_files(
        self,
        archive: LandingArchive,
        table: str,
        run_no: int,
        cutoff: datetime.datetime | None = None,
    ) -> None:
        """Append the rows of the data files whose path is not in the ledger yet.

        Files that landed at or after ``cutoff`` are deferred to a later run. Repeating a committed
        run is a no-op.
        """
        row_batches = self._folders("rows")
        ledger_batches = self._folders("ledger")
        if run_no in ledger_batches.finished():
            return
        files_df = archive.data_files.filter(F.col("table_name") == table)
        if cutoff is not None:
            files_df = files_df.filter(landed_before(cutoff))
        new_files_df = files_df.join(self.ledger(), "file_path", "anti").select(
            "file_id", "file_path"
        )
        lines_df = archive.lines_of(new_files_df.select("file_id"))
        typed_df = load_rows(
            lines_df, archive.layout(table), archive.delimiter, keep=["file_id"]
        )
        row_batches.write(typed_df, run_no)

        stored_df = read_parquet(self.spark, "file_id long", row_batches.path(run_no))
        combined_df = lines_df.select(
            "file_id", F.lit(False).alias("is_stored")
        ).unionByName(stored_df.withColumn("is_stored", F.lit(True)))
        counts_df = combined_df.groupBy("file_id").agg(
            F.count_if(~F.col("is_stored")).alias("raw_lines"),
            F.count_if("is_stored").alias("stored_rows"),
        )
        entries_df = new_files_df.withColumn("run_no", F.lit(run_no)).join(
            counts_df, "file_id", "left"
        )
        ledger_batches.write(entries_df.fillna(0), run_no)
