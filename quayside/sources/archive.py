"""Landing archive: a landing area stored as three tables, with a unique key for every line.

``landing_files`` lists the files as ``/landing/<source>/<table>/<name>``, ``landing_lines`` holds
their lines keyed by ``file_id`` and ``line_no``, and ``sidecars`` holds the sidecar contents.

Multi-table jobs scan the lines once, regardless of the number of tables: layouts are joined to the
lines as data, and :meth:`LandingArchive.cells` explodes each record into one row per value.
"""

from __future__ import annotations

import dataclasses
import datetime
import functools
import itertools
import operator
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnknownTableError
from quayside.functions.delimited import DEFAULT_DELIMITER
from quayside.functions.paths import is_in_area, path_part
from quayside.layout import FORCED_LONG_NAMES, Field, Layout
from quayside.operators.joins import (
    fixed_row_bytes,
    isin_integers,
    join_local_rows,
    lookup_join,
)
from quayside.operators.records import drop_malformed, load_rows, with_fields
from quayside.sources.filesystem import HIDDEN_PREFIXES
from quayside.sources.landing import DATA_SUFFIX, PATH_PARTS
from quayside.sources.sidecars import collect_layouts, select_table_sidecars
from quayside.sources.tables import (
    DEFAULT_BYTES_PER_BATCH,
    read_table,
    create_small_df,
    stream_table,
)

AREA = "landing"

# Key columns for a landing folder and for a table column, and the global sort key for lines.
FOLDER = ["source", "table_name"]
COLUMN = ["table_name", "column_name"]
ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")

# Up to this many file IDs are pushed down as a scan filter so Parquet can skip the other files.
# Larger sets use a few range predicates instead, computed over 2 ** _GRID_BITS buckets.
MAX_FILES_IN_FILTER = 10_000
_MAX_RANGES, _GRID_BITS = 32, 12

_COLUMNS_SCHEMA = "column_no int, table_name string, column_name string, field_type string, conversion string"
_LAYOUTS_SCHEMA = """
    table_name string, width int,
    picked array<struct<position: int, column_name: string, conversion: string, column_no: int>>"""

FieldPredicate = Callable[[Field], bool]


def any_field(field: Field) -> bool:
    return True


def is_hidden(file_name: Column) -> Column:
    return F.substring(file_name, 1, 1).isin(*HIDDEN_PREFIXES)


def has_data_suffix(file_name: Column) -> Column:
    return file_name.endswith(DATA_SUFFIX)


def _with_path_parts(df: DataFrame) -> DataFrame:
    path = F.col("file_path")
    return df.filter(is_in_area(path, AREA)).withColumns(
        {name: path_part(path, from_end) for name, from_end in PATH_PARTS.items()}
    )


def _file_id_range_filter(files: DataFrame) -> Column:
    """Build a ``file_id`` range predicate that covers ``files`` and excludes the largest gaps."""
    min_max = F.min("file_id"), F.max("file_id")
    min_id, max_id = files.agg(*min_max).first()
    bucket = F.shiftright(
        "file_id", max((max_id - min_id).bit_length() - _GRID_BITS, 0)
    )
    buckets = sorted(files.groupBy(bucket).agg(*min_max).collect())
    gaps = [
        (end, start)
        for (*_, end), (_, start, _) in zip(buckets, buckets[1:])
        if start > end + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = [min_id, *itertools.chain.from_iterable(sorted(largest_gaps)), max_id]
    return functools.reduce(
        operator.or_, map(F.col("file_id").between, bounds[::2], bounds[1::2])
    )


@dataclasses.dataclass(frozen=True, eq=False)
class LandingArchive:
    """All sources of a landing area, read with one delimiter and each table's primary layout."""

    sidecars: DataFrame
    files: DataFrame
    lines: DataFrame
    delimiter: str = DEFAULT_DELIMITER
    long_names: Collection[str] = FORCED_LONG_NAMES
    data_dir: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        delimiter: str = DEFAULT_DELIMITER,
        long_names: Collection[str] = FORCED_LONG_NAMES,
    ) -> LandingArchive:
        """Open the archive in ``data_dir``, ignoring paths that don't match the landing format."""
        return cls(
            _with_path_parts(read_table(spark, data_dir, "sidecars")),
            _with_path_parts(read_table(spark, data_dir, "landing_files")),
            read_table(spark, data_dir, "landing_lines"),
            delimiter,
            long_names,
            data_dir,
        )

    @classmethod
    def open_stream(
        cls,
        spark: SparkSession,
        data_dir: str,
        delimiter: str = DEFAULT_DELIMITER,
        max_bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
    ) -> LandingArchive:
        """Open the archive with ``lines`` as a streaming DataFrame.

        Files and sidecars are static snapshots taken at open time, so reopen the archive for each
        streaming run.
        """
        lines = stream_table(spark, data_dir, "landing_lines", max_bytes_per_batch)
        return dataclasses.replace(cls.open(spark, data_dir, delimiter), lines=lines)

    def at_rest(self) -> LandingArchive:
        """Return a copy of an opened archive with its current lines as a batch DataFrame."""
        lines = read_table(self.spark, self.data_dir, "landing_lines")
        return dataclasses.replace(self, lines=lines)

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def only(self, *tables: str) -> LandingArchive:
        """Filter the archive to the given tables."""
        is_selected = F.col("table_name").isin(*tables)
        return dataclasses.replace(
            self,
            sidecars=self.sidecars.filter(is_selected),
            files=self.files.filter(is_selected),
        )

    def before(self, cutoff: datetime.datetime) -> LandingArchive:
        """Filter the archive to files that landed before the wall-clock time ``cutoff``."""
        return dataclasses.replace(self, files=self.files.filter(landed_before(cutoff)))

    def since(self, cutoff: datetime.datetime) -> LandingArchive:
        """Filter the archive to files that landed at or after the wall-clock time ``cutoff``."""
        return dataclasses.replace(
            self, files=self.files.filter(~landed_before(cutoff))
        )

    @functools.cached_property
    def data_files(self) -> DataFrame:
        """The files to ingest: non-hidden files with the data suffix."""
        name = F.col("file_name")
        return self.files.filter(has_data_suffix(name) & ~is_hidden(name))

    def lines_of(self, files: DataFrame, keep_others: bool = False) -> DataFrame:
        """Return the lines of the given files, joined with the columns of ``files``.

        With ``keep_others`` this is a left join: unmatched lines get nulls in those columns.
        """
        file_rows = files.take(MAX_FILES_IN_FILTER + 1)
        if keep_others:
            if len(file_rows) > MAX_FILES_IN_FILTER:
                return lookup_join(self.lines, files, ["file_id"], "left")
            return join_local_rows(
                self.lines, file_rows, files.schema, ["file_id"], "left"
            )
        if len(file_rows) > MAX_FILES_IN_FILTER:
            return lookup_join(
                self.lines.filter(_file_id_range_filter(files)),
                files,
                ["file_id"],
                "inner",
            )
        lines = self.lines.filter(
            isin_integers("file_id", [row.file_id for row in file_rows])
        )
        if files.columns == ["file_id"]:
            return lines
        return join_local_rows(lines, file_rows, files.schema, ["file_id"])

    def with_line_count(self, files: DataFrame) -> DataFrame:
        """Add each file's ``line_count`` without scanning ``line_text``."""
        counts = self.lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
        return files.join(counts, "file_id", "left").fillna(0, "line_count")

    @functools.cached_property
    def declared_layouts(self) -> dict[str, Layout]:
        """The primary layout of every table, including invalid layouts."""
        return collect_layouts(
            select_table_sidecars(self.sidecars), "table_name", self.long_names
        )

    @functools.cached_property
    def layouts(self) -> dict[str, Layout]:
        """The valid primary layouts. Tables without one are excluded from reports."""
        return {
            name: layout
            for name, layout in self.declared_layouts.items()
            if not layout.problem
        }

    @functools.cached_property
    def _fetched_layouts(self) -> dict[str, Layout]:
        return {}

    def layout(self, table: str) -> Layout:
        """Return a table's validated primary layout without collecting those of other tables."""
        if table not in self._fetched_layouts:
            self._fetched_layouts.update(self.only(table).declared_layouts)
        if table not in self._fetched_layouts:
            raise UnknownTableError(f"no sidecar for {table}")
        return self._fetched_layouts[table].require_valid()

    def rows(
        self, table: str, record_filter: str | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return a table's typed rows, prepending the line and file columns named in ``keep``."""
        lines = self._lines_of_table(table, keep)
        return load_rows(lines, self.layout(table), self.delimiter, record_filter, keep)

    def raw_rows(self, table: str, keep: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`rows`, but return raw string values under the sidecar's field names."""
        lines = self._lines_of_table(table, keep)
        return drop_malformed(lines, self.layout(table), self.delimiter, keep)

    def _lines_of_table(self, table: str, keep: Sequence[str]) -> DataFrame:
        files = self.data_files.filter(F.col("table_name") == table)
        file_columns = [name for name in keep if name not in self.lines.columns]
        return self.lines_of(files.select("file_id", *file_columns))

    def tables(self) -> DataFrame:
        """Return the ``table_name`` of each table with a valid layout."""
        return create_small_df(
            self.spark, [(table,) for table in self.layouts], "table_name string"
        )

    def _numbered_fields(self) -> Iterator[tuple[int, str, int, Field]]:
        """Yield ``(column_no, table, position, field)`` for every field of every valid layout."""
        counter = itertools.count()
        for table, layout in self.layouts.items():
            for position, field in enumerate(layout):
                yield next(counter), table, position, field

    def _column_rows(self) -> list[tuple[int, str, str, str, str]]:
        return [
            (column_no, table, field.column_name, field.type, field.conversion)
            for column_no, table, _, field in self._numbered_fields()
        ]

    def columns(self) -> DataFrame:
        """Return each ``column_no`` with its table, name, ``field_type`` and ``conversion``."""
        return create_small_df(self.spark, self._column_rows(), _COLUMNS_SCHEMA)

    def name_columns(self, df: DataFrame) -> DataFrame:
        """Join on ``column_no`` to add the table, name, ``field_type`` and ``conversion``."""
        return join_local_rows(df, self._column_rows(), _COLUMNS_SCHEMA, ["column_no"])

    def for_every_column(self, metrics: DataFrame) -> DataFrame:
        """Left join :meth:`columns` to one row of numeric metrics per column, or nulls if absent."""
        estimated_bytes = len(self._column_rows()) * fixed_row_bytes(metrics)
        return lookup_join(
            self.columns(), metrics, ["column_no"], "left", estimated_bytes
        )

    def table_files(self, having: FieldPredicate = any_field) -> DataFrame:
        """Return the data files of tables with a valid layout and a field matching ``having``."""
        tables = [
            table for table, layout in self.layouts.items() if any(map(having, layout))
        ]
        return self.data_files.filter(F.col("table_name").isin(tables)).select(
            "file_id", "source", "table_name", "landed_at"
        )

    def with_layouts(
        self, rows: DataFrame, predicate: FieldPredicate = any_field
    ) -> DataFrame:
        """Inner join ``rows`` to valid layouts on ``table_name``, adding ``width`` and ``picked``.

        ``picked`` is an array of the fields matching ``predicate``, each with a zero-based
        ``position``, ``column_name``, ``conversion`` and ``column_no``. ``column_no`` is unique
        across tables and is the cheapest grouping key.
        """
        selected = {table: [] for table in self.layouts}
        for column_no, table, position, field in self._numbered_fields():
            if predicate(field):
                selected[table].append(
                    (position, field.column_name, field.conversion, column_no)
                )
        layout_rows = [
            (table, layout.width, selected[table])
            for table, layout in self.layouts.items()
        ]
        return join_local_rows(rows, layout_rows, _LAYOUTS_SCHEMA, ["table_name"])

    def table_lines(
        self, predicate: FieldPredicate = any_field, having: FieldPredicate = any_field
    ) -> DataFrame:
        """Return every line of :meth:`table_files`, with the columns from :meth:`with_layouts`."""
        return self.with_layouts(self.lines_of(self.table_files(having)), predicate)

    def records(self, predicate: FieldPredicate = any_field) -> DataFrame:
        """Return the well-formed lines of tables with a matching field, parsed into ``fields``."""
        lines = with_fields(
            self.table_lines(predicate, having=predicate), self.delimiter
        )
        return lines.filter(F.size("fields") == F.col("width"))

    def cells(self, predicate: FieldPredicate = any_field) -> DataFrame:
        """Explode well-formed lines into one row per matching field, untrimmed in ``raw``."""
        return (
            self.records(predicate)
            .select("*", F.inline("picked"))
            .withColumn("raw", F.get("fields", "position"))
            .drop("line_text", "fields", "picked", "width")
        )


def landed_before(cutoff: datetime.datetime) -> Column:
    """Check that ``landed_at`` precedes a wall-clock time, regardless of the session time zone."""
    return F.col("landed_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
