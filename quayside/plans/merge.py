"""Build snapshots by merging multiple inputs."""

from __future__ import annotations

import collections
import datetime
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import LayoutError
from quayside.functions.delimited import split_fields
from quayside.functions.expressions import column
from quayside.functions.padding import is_blank
from quayside.layout import Layout
from quayside.operators.deliveries import DELIMITER_CANDIDATES, select_best_delimiters
from quayside.operators.joins import get_latest_per_key
from quayside.operators.records import load_fields, load_rows, with_column_once
from quayside.operators.versions import upsert
from quayside.sources.archive import ARRIVAL_ORDER, LandingArchive
from quayside.sources.scratch import ScratchTable
from quayside.sources.sidecars import collect_layouts, select_folder_sidecars
from quayside.sources.snapshots import SnapshotFolder


def _require_consistent_column_types(table: str, layouts: list[Layout]) -> None:
    first_seen: dict[str, tuple[str, str]] = {}
    for layout in layouts:
        for field in layout:
            expected_type, origin = first_seen.setdefault(
                field.column_name, (field.type, layout.origin)
            )
            if expected_type != field.type:
                raise LayoutError(
                    f"{table}.{field.column_name} is {expected_type} in {origin}"
                    f" but {field.type} in {layout.origin}"
                )


def merge_sources_by_name(
    archive: LandingArchive,
    table: str,
    snapshots: SnapshotFolder,
    run_date: datetime.date,
) -> DataFrame:
    """Load each source with its own layout, union the results by column name and publish them.

    Columns that a source doesn't declare are null in its rows, and sources without a valid layout
    are skipped. Sources with identical layouts share a scan. Returns the snapshot, with ``source``
    as its first column.

    Raises:
        LayoutError: If no source has a valid layout, or two sources disagree on a column's type.
    """
    archive = archive.only(table)
    sources_by_layout = collections.defaultdict(list)
    source_layouts = collect_layouts(
        select_folder_sidecars(archive.sidecars), "source", archive.long_names
    )
    for source, layout in source_layouts.items():
        if not layout.problem:
            sources_by_layout[layout].append(source)
    if not sources_by_layout:
        raise LayoutError(f"no source has a valid layout for {table}")
    _require_consistent_column_types(table, list(sources_by_layout))

    def load_with_layout(layout: Layout) -> DataFrame:
        files_df = archive.data_files.filter(
            F.col("source").isin(sources_by_layout[layout])
        )
        lines_df = archive.lines_of(files_df.select("file_id", "source"))
        return load_rows(lines_df, layout, archive.delimiter, keep=["source"])

    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    snapshots.write(
        functools.reduce(union_by_name, map(load_with_layout, sources_by_layout)),
        table,
        run_date,
    )
    return snapshots.read(table, run_date)


def merge_delimiters(
    archive: LandingArchive,
    table: str,
    snapshots: SnapshotFolder,
    run_date: datetime.date,
) -> DataFrame:
    """Publish a table from all sources, detecting the delimiter of each file.

    A run with a fixed delimiter drops every line from a source that uses a different one. The
    table's leading layout is used for both delimiter detection and field mapping, regardless of
    whether a source has its own sidecar. Returns the snapshot, with ``source`` as its first column.
    """
    archive = archive.only(table)
    layout = archive.layout(table)
    files_with_width_df = archive.data_files.withColumn("width", F.lit(layout.width))
    delimiters_df = select_best_delimiters(archive, files_with_width_df).select(
        "file_id", "delimiter_name"
    )
    files_df = archive.data_files.select("file_id", "source").join(
        delimiters_df, "file_id", "left"
    )
    line_col = F.col("line_text")
    candidate_splits = (
        F.when(F.col("delimiter_name") == name, split_fields(line_col, delimiter))
        for name, delimiter in DELIMITER_CANDIDATES.items()
        if delimiter != archive.delimiter
    )
    fields_col = F.coalesce(
        *candidate_splits, split_fields(line_col, archive.delimiter)
    )
    lines_df = archive.lines_of(files_df).filter(~is_blank("line_text"))
    typed_df = load_fields(
        with_column_once(lines_df, "fields", fields_col), layout, keep=["source"]
    )
    snapshots.write(typed_df, table, run_date)
    return snapshots.read(table, run_date)


def merge_into_snapshot(
    archive: LandingArchive,
    table: str,
    key: str,
    base_df: DataFrame,
    snapshots: SnapshotFolder,
    run_date: datetime.date,
    record_filter: str | None = None,
) -> DataFrame:
    """Upsert a table's landed rows into ``base_df``, an earlier snapshot, and publish the result.

    For each key, the latest row by arrival order fully replaces all base rows with that key. Landed
    rows with a null key are dropped. Returns the merged rows with a ``merge_action`` column, which
    is not written to the snapshot.
    """
    landed_df = archive.rows(table, record_filter, keep=ARRIVAL_ORDER).filter(
        column(key).isNotNull()
    )
    changes_df = get_latest_per_key(landed_df, [key], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
    staged_changes = ScratchTable(changes_df, "changes")
    merged_df = ScratchTable(upsert(base_df, staged_changes.rows, key), "merged").rows
    staged_changes.drop()
    snapshots.write(merged_df.drop("merge_action"), table, run_date)
    return merged_df
