"""Landing folder reader: ``<root>/<table>/*.meta`` sidecars and headerless ``*.csv`` data files."""

from __future__ import annotations

import collections
import dataclasses
import functools
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnknownTableError
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.functions.paths import decode_uri, path_part
from quayside.layout import FORCED_LONG_NAMES, Layout, Separators
from quayside.operators.records import drop_malformed
from quayside.sources import filesystem
from quayside.sources.sidecars import collect_layouts
from quayside.sources.tables import UNLIMITED_FILE_AGE, count_rows_by_folder

SIDECAR_SUFFIX = ".meta"
DATA_SUFFIX = ".csv"
# Exclude hidden files explicitly, since Spark would still read names such as ``_day=1.csv``.
_DATA_FILE_GLOB = f"[!{''.join(filesystem.HIDDEN_PREFIXES)}]*{DATA_SUFFIX}"

# Position of each component in a landing file's path, counted from the end.
PATH_PARTS = {"source": 3, "table_name": 2, "file_name": 1}


@dataclasses.dataclass(frozen=True)
class LandingFolder:
    """The tables that one source delivers under ``root``.

    ``root`` may be a glob. With ``/landing/*``, folders with the same name are unioned across
    sources into one table, matching fields by position. Only the requested tables are listed.
    """

    spark: SparkSession
    root: str
    delimiter: str = DEFAULT_DELIMITER
    long_names: Collection[str] = FORCED_LONG_NAMES
    separators: Separators = Separators()

    @property
    def source_label(self) -> str:
        """The source name used in report paths."""
        name = filesystem.name_of(self.root)
        return "all" if name == "*" else name

    @functools.cached_property
    def _folders(self) -> dict[str, list[str]]:
        folders_by_name = collections.defaultdict(list)
        for folder in filesystem.glob_subfolders(self.spark, self.root):
            folders_by_name[filesystem.name_of(folder)].append(folder)
        return dict(folders_by_name)

    def _folders_of(self, names: Iterable[str]) -> list[str]:
        return [folder for name in names for folder in self._folders.get(name, ())]

    def _sidecar_paths(self, names: Iterable[str]) -> list[str]:
        paths = filesystem.list_files(
            self.spark, self._folders_of(names), "*" + SIDECAR_SUFFIX
        )
        return [path for path in paths if not filesystem.is_hidden(path)]

    def _leading_paths(self, names: Iterable[str]) -> dict[str, str]:
        return {
            filesystem.name_of(path, 2): path
            for path in reversed(self._sidecar_paths(names))
        }

    def folder_names(self) -> list[str]:
        return sorted(self._folders)

    def tables(self, candidates: Iterable[str] | None = None) -> list[str]:
        """List the tables (folders with a sidecar), optionally limited to ``candidates``."""
        return sorted(
            self._leading_paths(self._folders if candidates is None else candidates)
        )

    def sidecars(self) -> DataFrame:
        """Read all non-empty sidecars with the schema that :mod:`.sidecars` expects."""
        return self._read_sidecars(self._sidecar_paths(self._folders))

    def layouts(self, tables: Sequence[str]) -> dict[str, Layout]:
        """Return each table's primary layout, from its first sidecar by path, unvalidated."""
        paths = self._leading_paths(tables)
        if unknown_tables := [table for table in tables if table not in paths]:
            raise UnknownTableError(
                f"no sidecar for {', '.join(unknown_tables)} under {self.root}"
            )
        declared_layouts = collect_layouts(
            self._read_sidecars(paths.values()),
            "table_name",
            self.long_names,
            self.separators,
        )
        return {
            table: declared_layouts.get(table, Layout((), paths[table]))
            for table in tables
        }

    def layout(self, table: str) -> Layout:
        return self.layouts([table])[table].require_valid()

    def _pattern(self, table: str, *parts: str) -> str:
        return filesystem.join(self.root, filesystem.literal(table), *parts)

    def lines(self, table: str, keep: Sequence[str] = ()) -> DataFrame:
        """Read every physical line of a table's data files, including blanks, as ``line_text``.

        ``keep`` lists the columns from :func:`origin_columns` to prepend.
        """
        # Prefer the folder path, which Spark lists once instead of looking up each file. Fall back
        # to a file glob if there are subfolders, which could trigger partition discovery.
        has_subfolders = filesystem.has_match(
            self.spark, self._pattern(table, "*", "*")
        )
        pattern = (
            self._pattern(table, _DATA_FILE_GLOB)
            if has_subfolders
            else self._pattern(table)
        )
        input_paths = [pattern] if filesystem.has_match(self.spark, pattern) else []
        text_df = self.spark.read.text(input_paths, pathGlobFilter=_DATA_FILE_GLOB)
        return _with_origin_columns(text_df, "line_text", keep)

    def stream_lines(self, table: str, max_bytes_per_batch: int) -> DataFrame:
        """Like :meth:`lines`, but stream incoming files. Files must be delivered atomically."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        text_df = reader.option("maxFileAge", UNLIMITED_FILE_AGE).text(
            self._pattern(table, _DATA_FILE_GLOB)
        )
        return _with_origin_columns(text_df, "line_text", ())

    def scan(self, table: str, keep: Sequence[str] = ()) -> DataFrame:
        """Read a table's well-formed lines as raw string columns named by its primary layout."""
        return drop_malformed(
            self.lines(table, keep), self.layout(table), self.delimiter, keep
        )

    def count_lines(self, tables: Iterable[str]) -> dict[str, int]:
        """Count the physical lines in each table's data files in a single scan."""
        counts = dict.fromkeys(tables, 0)
        folders = self._folders_of(counts)
        reader = self.spark.read.format("text").option(
            "pathGlobFilter", _DATA_FILE_GLOB
        )
        for folder, line_count in zip(folders, count_rows_by_folder(reader, folders)):
            counts[filesystem.name_of(folder)] += line_count
        return counts

    def _read_sidecars(self, paths: Collection[str]) -> DataFrame:
        text_df = self.spark.read.text(
            [filesystem.literal(path) for path in paths], wholetext=True
        )
        return _with_origin_columns(
            text_df, "sidecar_text", ["file_path", "source", "table_name"]
        )


def origin_columns(uri: Column, names: Iterable[str]) -> list[Column]:
    """Build the named lineage columns: ``file_uri``, decoded ``file_path`` or ``PATH_PARTS``."""
    path = decode_uri(uri)
    full_paths = {"file_uri": uri, "file_path": path}
    return [
        (
            full_paths[name]
            if name in full_paths
            else path_part(path, PATH_PARTS[name])
        ).alias(name)
        for name in names
    ]


def _with_origin_columns(
    text_df: DataFrame, text_column: str, origin_names: Sequence[str]
) -> DataFrame:
    columns = origin_columns(F.col("_metadata.file_path"), origin_names)
    return text_df.select(*columns, F.col("value").alias(text_column))
