"""Dated snapshots: a full copy of a table per run date, at ``<root>/<table>/<yyyy-MM-dd>``.

A snapshot is *finished* once its folder contains a ``_SUCCESS`` marker, which Spark writes last.
The *latest* snapshot is the finished one with the most recent date. Modification times are never
used, and folders whose names are not dates are ignored.
"""

from __future__ import annotations

import dataclasses
import datetime
import functools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.errors import NoSnapshotError
from quayside.functions.paths import is_in_area, path_part
from quayside.sources import filesystem
from quayside.sources.filesystem import SUCCESS_MARKER
from quayside.sources.tables import (
    count_rows_by_folder,
    read_table,
    overwrite_folder,
    create_small_df,
)

AREA = "lake"

Snapshot = tuple[str, datetime.date]


def _parse_folder_dates(folder_names: Iterable[str]) -> list[datetime.date]:
    dates = []
    for name in filter(
        re.compile(r"\d{4}-\d\d-\d\d", re.ASCII).fullmatch, folder_names
    ):
        try:
            dates.append(datetime.date.fromisoformat(name))
        except ValueError:
            continue
    return sorted(dates)


def _get_latest_date(
    table: str, finished_dates: Sequence[datetime.date]
) -> datetime.date:
    if not finished_dates:
        raise NoSnapshotError(f"table {table} has no finished snapshot")
    return finished_dates[-1]


@dataclasses.dataclass(frozen=True)
class SnapshotFolder:
    """The snapshot root directory that load jobs write to and consumers read from."""

    spark: SparkSession
    root: str

    def path(self, table: str, date: datetime.date) -> str:
        return filesystem.child_path(
            filesystem.child_path(self.root, table), date.isoformat()
        )

    def is_finished(self, table: str, date: datetime.date) -> bool:
        return filesystem.is_finished(self.spark, self.path(table, date))

    def finished_dates(self, table: str) -> list[datetime.date]:
        table_dir = filesystem.child_path(self.root, table)
        return _parse_folder_dates(
            filesystem.list_finished_folders(self.spark, table_dir)
        )

    def latest_date(self, table: str) -> datetime.date:
        return _get_latest_date(table, self.finished_dates(table))

    def write(self, df: DataFrame | None, table: str, date: datetime.date) -> None:
        """Overwrite the table's snapshot for ``date``. Do nothing if ``df`` is None."""
        if df is not None:
            overwrite_folder(df, self.path(table, date))

    def write_unfinished(self, df: DataFrame, table: str, date: datetime.date) -> None:
        """Like :meth:`write`, but omit ``_SUCCESS``. The snapshot is unfinished until it is marked."""
        overwrite_folder(df, self.path(table, date), marker=False)

    def mark(
        self, table: str, date: datetime.date, marker_name: str = SUCCESS_MARKER
    ) -> None:
        """Create an empty marker file in the snapshot's folder, ``_SUCCESS`` by default."""
        filesystem.create_empty_file(
            self.spark, filesystem.child_path(self.path(table, date), marker_name)
        )

    def marks(
        self, date: datetime.date, pattern: str = SUCCESS_MARKER
    ) -> dict[str, str]:
        """Map each table to the name of a file matching ``pattern`` in its folder for ``date``."""
        glob_pattern = filesystem.join(
            filesystem.literal(self.root), "*", date.isoformat(), pattern
        )
        marker_paths = filesystem.glob_files(self.spark, glob_pattern)
        return {
            filesystem.name_of(path, 3): filesystem.name_of(path)
            for path in marker_paths
        }

    def read(self, table: str, date: datetime.date) -> DataFrame:
        return self.spark.read.parquet(*self._finished_paths(table, [date]))

    def read_latest(self, table: str) -> DataFrame:
        """Read the latest snapshot without opening files from any other date."""
        return self.read(table, self.latest_date(table))

    def read_dated(self, table: str, dates: Sequence[datetime.date]) -> DataFrame:
        """Read snapshots that share a schema into one DataFrame, with ``snapshot_date`` first."""
        snapshot_date = path_part(F.col("_metadata.file_path"), 2).cast("date")
        df = self.spark.read.parquet(*self._finished_paths(table, dates))
        return df.select(snapshot_date.alias("snapshot_date"), "*")

    def count_rows(self, snapshots: Iterable[Snapshot]) -> dict[Snapshot, int]:
        """Return the row count of each ``(table, date)`` snapshot."""
        unique_snapshots = list(dict.fromkeys(snapshots))
        return dict(zip(unique_snapshots, self._count(unique_snapshots)))

    def inventory(self, table: str) -> DataFrame:
        """Return ``row_count`` and ``has_marker`` for each folder of a table, regardless of name."""
        table_dir = filesystem.child_path(self.root, table)
        folder_names = filesystem.list_subfolders(self.spark, table_dir)
        row_counts = dict(
            zip(folder_names, self._count([(table, name) for name in folder_names]))
        )
        finished_folders = set(filesystem.list_finished_folders(self.spark, table_dir))
        rows = [
            (name, row_counts[name], name in finished_folders) for name in folder_names
        ]
        schema = "folder_name string, row_count long, has_marker boolean"
        return create_small_df(self.spark, rows, schema)

    def _count(self, folders: Sequence[tuple[str, object]]) -> list[int]:
        """Count the rows in each ``(table, folder)`` pair, reading only the Parquet footers."""
        root = filesystem.qualify_path(self.spark, self.root)
        reader = self.spark.read.format("parquet").schema(StructType())
        return count_rows_by_folder(
            reader, [filesystem.join(root, *folder) for folder in folders]
        )

    def require_finished(self, table: str, date: datetime.date) -> datetime.date:
        if not self.is_finished(table, date):
            raise NoSnapshotError(f"table {table} has no finished snapshot of {date}")
        return date

    def _finished_paths(self, table: str, dates: Sequence[datetime.date]) -> list[str]:
        validated_dates = (self.require_finished(table, date) for date in dates)
        return [filesystem.literal(self.path(table, date)) for date in validated_dates]


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's file listing from ``snapshot_files``, with each file's table and folder."""
    path = F.col("file_path")
    return (
        read_table(spark, data_dir, "snapshot_files")
        .filter(is_in_area(path, AREA))
        .select(
            path_part(path, 3).alias("table_name"),
            path_part(path, 2).alias("folder_name"),
            (path_part(path, 1) == SUCCESS_MARKER).alias("is_marker"),
        )
    )


@dataclasses.dataclass(frozen=True, eq=False)
class SnapshotArchive:
    """One table's archived snapshots: a file listing, and all rows tagged with ``folder_name``."""

    table: str
    listing: DataFrame
    stored_rows: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, table: str, rows_table: str
    ) -> SnapshotArchive:
        return cls(
            table,
            read_listing(spark, data_dir),
            read_table(spark, data_dir, rows_table),
        )

    @functools.cached_property
    def finished_dates(self) -> list[datetime.date]:
        """Sorted dates of finished snapshots. Safe to collect, as there is at most one per day."""
        markers_df = self.listing.filter(
            (F.col("table_name") == self.table)
            & F.col("is_marker")
            & F.col("folder_name").like("____-__-__")
        )
        return _parse_folder_dates(row.folder_name for row in markers_df.collect())

    @property
    def latest_date(self) -> datetime.date:
        return _get_latest_date(self.table, self.finished_dates)

    def read_dated(self, dates: Sequence[datetime.date]) -> DataFrame:
        """Read zero or more snapshots into one DataFrame, with ``snapshot_date`` first."""
        folder_name = F.col("folder_name")
        df = self.stored_rows.filter(
            folder_name.isin([date.isoformat() for date in dates])
        )
        return df.select(folder_name.try_cast("date").alias("snapshot_date"), "*").drop(
            "folder_name"
        )

    def read_latest(self, back: int = 0) -> DataFrame:
        """Read the latest snapshot, or the one ``back`` snapshots earlier; empty if none exists."""
        return self.read_dated(self.finished_dates[::-1][back : back + 1]).drop(
            "snapshot_date"
        )
