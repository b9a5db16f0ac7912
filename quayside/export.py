"""Copy a landing area, and optionally its snapshot listing and reports, into a new data folder.

The checks and repairs work on such a folder because there every line has an address, which a scan
of text files doesn't give it.
"""

from __future__ import annotations

import argparse
import contextlib
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.paths import decode_uri, path_part
from quayside.operators.joins import lookup_join
from quayside.sources import archive, filesystem, reports, snapshots
from quayside.sources.landing import SIDECAR_SUFFIX
from quayside.sources.scratch import ScratchTable, new_scratch_path
from quayside.sources.tables import create_small_df, write_table


def _all_files_glob(root: str) -> str:
    return filesystem.join(filesystem.literal(root), "*", "*", "*")


def _to_area_path(path: Column, area: str) -> Column:
    """Convert a path to the data folder's format: ``/<area>/<folder>/<folder>/<file>``."""
    parts = (path_part(path, from_end) for from_end in (3, 2, 1))
    return F.concat_ws("/", F.lit(f"/{area}"), *parts).alias("file_path")


def _collapse_slashes(path: Column) -> Column:
    return F.regexp_replace(path, "/+", "/")


def _build_file_listing(
    spark: SparkSession, mtimes: dict[str, int], area: str, time_column: str
) -> DataFrame:
    """List files with ids assigned in path order and timestamps in the session time zone."""
    rows = (
        (file_id, *entry)
        for file_id, entry in enumerate(sorted(mtimes.items()), start=1)
    )
    return create_small_df(
        spark, rows, "file_id long, path string, millis long"
    ).select(
        "file_id",
        _to_area_path(F.col("path"), area),
        F.timestamp_millis("millis").cast("timestamp_ntz").alias(time_column),
    )


def _read_text_files(
    spark: SparkSession, paths: Sequence[str], whole: bool = False
) -> DataFrame:
    return spark.read.text(
        [filesystem.literal(path) for path in paths], wholetext=whole
    )


@contextlib.contextmanager
def _stage_hidden_files(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[list[str]]:
    """Yield ``paths`` with hidden files, which Spark skips, replaced by temporary copies."""
    staging_dir = filesystem.qualify_path(
        spark, new_scratch_path(spark, "hidden-files")
    )
    readable_paths = list(paths)
    try:
        for index, path in enumerate(paths):
            if filesystem.is_hidden(path):
                readable_paths[index] = filesystem.child_path(
                    staging_dir, f"{index}{filesystem.name_of(path)}"
                )
                filesystem.copy_file(spark, path, readable_paths[index])
        yield readable_paths
    finally:
        fs, staging_path = filesystem.resolve(spark, staging_dir)
        fs.delete(staging_path, True)


def _write_lines(
    files_df: DataFrame, paths: Iterable[str], data_dir: str, table: str
) -> None:
    """Write each file's lines with 1-based line numbers, without shuffling the lines.

    A task reads a file block in order and assigns consecutive ids, so only a cumulative sum of the
    per-block line counts is needed. The ids are materialized first because a second scan could
    split the files differently.
    """
    spark = files_df.sparkSession
    with _stage_hidden_files(spark, sorted(paths)) as readable_paths:
        scan_df = _read_text_files(spark, readable_paths).select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("line_text"),
        )
        staged_lines = ScratchTable(scan_df, "read-lines")
    paths_df = create_small_df(
        spark, enumerate(readable_paths, start=1), "file_id long, path string"
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("uri").orderBy("block"))
    block_offsets_df = (
        staged_lines.rows.groupBy("uri", "block")
        .agg(F.count("*").alias("lines"), F.max("id").alias("last_id"))
        .withColumn("offset", cumulative_lines - F.col("last_id"))
        .join(
            paths_df,
            _collapse_slashes(decode_uri(F.col("uri")))
            == _collapse_slashes(F.col("path")),
        )
        .join(files_df, "file_id")
        .select("uri", "block", "offset", "file_id", "file_path")
    )
    lines_df = lookup_join(
        staged_lines.rows, block_offsets_df, ["uri", "block"], "inner"
    )
    write_table(
        lines_df.withColumn("line_no", F.col("id") + F.col("offset")), data_dir, table
    )
    staged_lines.drop()


def export_landing(spark: SparkSession, landing_root: str, data_dir: str) -> None:
    """Write ``sidecars``, ``landing_files`` and ``landing_lines`` for ``<root>/<source>/<table>``.

    Lines of hidden files are included. A leading byte-order mark is stripped, as in ingestion.
    """
    mtimes = filesystem.get_modification_times(spark, _all_files_glob(landing_root))
    visible_paths = [path for path in mtimes if not filesystem.is_hidden(path)]
    sidecar_mtimes = {
        path: mtimes.pop(path)
        for path in visible_paths
        if path.endswith(SIDECAR_SUFFIX)
    }

    sidecar_texts_df = _read_text_files(spark, list(sidecar_mtimes), whole=True).select(
        _to_area_path(decode_uri(F.col("_metadata.file_path")), archive.AREA),
        F.col("value").alias("sidecar_text"),
    )
    sidecar_files_df = _build_file_listing(
        spark, sidecar_mtimes, archive.AREA, "landed_at"
    )
    write_table(
        sidecar_files_df.join(sidecar_texts_df, "file_path", "left").fillna(""),
        data_dir,
        "sidecars",
    )

    files_df = _build_file_listing(spark, mtimes, archive.AREA, "landed_at")
    write_table(files_df, data_dir, "landing_files")
    _write_lines(files_df, mtimes, data_dir, "landing_lines")


def export_snapshot_listing(
    spark: SparkSession, output_root: str, data_dir: str
) -> None:
    """Write ``snapshot_files``, the file listing of ``<root>/<table>/<date>``."""
    mtimes = filesystem.get_modification_times(spark, _all_files_glob(output_root))
    write_table(
        _build_file_listing(spark, mtimes, snapshots.AREA, "modified_at"),
        data_dir,
        "snapshot_files",
    )


def export_reports(spark: SparkSession, log_root: str, data_dir: str) -> None:
    """Write ``report_lines``, the lines of all reports under ``<root>/<date>/<source>``."""
    all_mtimes = filesystem.get_modification_times(spark, _all_files_glob(log_root))
    mtimes = {
        path: mtime
        for path, mtime in all_mtimes.items()
        if not filesystem.is_hidden(path)
    }
    files_df = _build_file_listing(spark, mtimes, reports.AREA, "modified_at")
    _write_lines(files_df, mtimes, data_dir, "report_lines")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quayside.export", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--landing", required=True, help="the folder that holds all sources"
    )
    parser.add_argument(
        "--output", help="the load's output folder, to list its snapshots"
    )
    parser.add_argument("--log", help="the load's log folder, to copy its reports")
    parser.add_argument("--data", required=True, help="the data folder to make")
    options = parser.parse_args(argv)

    spark = SparkSession.builder.appName("quayside export").getOrCreate()
    export_landing(spark, options.landing, options.data)
    if options.output:
        export_snapshot_listing(spark, options.output, options.data)
    if options.log:
        export_reports(spark, options.log, options.data)


if __name__ == "__main__":
    main()
