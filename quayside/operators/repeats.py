"""Detect duplicate files, lines, rows and keys. The load itself does not deduplicate them.

Duplicates are counted before any shuffle and never compared pairwise, so duplicate groups can be
arbitrarily large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.convert import canonical_text
from quayside.functions.expressions import quoted
from quayside.functions.padding import is_blank
from quayside.operators.ordering import with_line_positions
from quayside.sources.archive import FOLDER, LandingArchive


def _sum_digests(digest_col: str) -> Column:
    """Sum hexadecimal digests as three 60-bit words, using wide decimals to prevent overflow."""
    words = (
        F.conv(F.substring(digest_col, start, 15), 16, 10).cast("long")
        for start in (1, 16, 31)
    )
    return F.array(*(F.sum(word.cast("decimal(28, 0)")) for word in words))


def find_resent_files(archive: LandingArchive) -> DataFrame:
    """Return data files that contain the same lines as an earlier file in their folder.

    Only files with the same line count as another file in the folder are read. Each gets two
    fingerprints: the sum of its lines' SHA-256 digests, which ignores line order but not frequency,
    and a second sum that also includes each line's position. The sums support partial aggregation,
    so no lines are shuffled and no files are compared pairwise.
    """
    size_keys = [*FOLDER, "line_count"]
    candidates = (
        archive.with_line_count(archive.data_files)
        .withColumn("alike", F.count("*").over(Window.partitionBy(*size_keys)))
        .filter((F.col("alike") > 1) & (F.col("line_count") > 0))
    )
    lines = with_line_positions(archive.lines_of(candidates.select("file_id")))
    fingerprints = (
        lines.select(
            "file_id",
            F.sha2("line_text", 256).alias("content"),
            F.sha2(F.concat_ws(":", "position", "line_text"), 256).alias("sequence"),
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            _sum_digests("content").alias("content"),
            _sum_digests("sequence").alias("sequence"),
        )
    )
    duplicate_window = Window.partitionBy(*size_keys, "content").orderBy(
        "landed_at", "file_id"
    )
    return (
        archive.data_files.join(fingerprints, "file_id")
        .select(
            "file_id",
            F.first("file_id").over(duplicate_window).alias("original_file_id"),
            "line_count",
            (F.col("sequence") == F.first("sequence").over(duplicate_window)).alias(
                "same_order"
            ),
        )
        .filter(F.col("file_id") != F.col("original_file_id"))
    )


def find_overlapping_files(archive: LandingArchive) -> DataFrame:
    """Count the lines in each data file that already appeared in an earlier file in its folder.

    This detects partial reloads that :func:`find_resent_files` misses. Each line is attributed to
    the first file that contained it, so frequent lines cause no pairwise explosion. Blank lines are
    ignored. Lines are compared by a 128-bit hash, so no text is shuffled.
    """
    files = archive.data_files.select("file_id", "landed_at", *FOLDER)
    hashes = {
        "high": F.xxhash64(*FOLDER, "line_text"),
        "low": F.xxhash64("line_text", *FOLDER),
    }
    arrival_window = Window.partitionBy(*hashes).orderBy("landed_at", "file_id")
    overlaps = (
        archive.lines_of(files)
        .filter(~is_blank("line_text"))
        .withColumns(hashes)
        .groupBy(*hashes, "landed_at", "file_id")
        .count()
        .withColumn("earlier_file_id", F.first("file_id").over(arrival_window))
        .filter(F.col("file_id") != F.col("earlier_file_id"))
        .groupBy("file_id", "earlier_file_id")
        .agg(F.sum("count").alias("repeated_lines"))
    )
    return files.drop("landed_at").join(overlaps, "file_id")


def duplicate_rows_report(archive: LandingArchive) -> DataFrame:
    """Return duplicate row counts per table, comparing loaded rows after type conversion."""
    canonical_sql = canonical_text.sql("raw", "conversion")
    values = F.expr(
        f"zip_with(fields, picked.conversion, (raw, conversion) -> {canonical_sql})"
    )
    # Values are never empty and never contain a line feed, so the joined text uniquely identifies
    # the row's contents. Only its digest is shuffled.
    row_hash = F.unhex(F.sha2(F.array_join(values, "\n", ""), 256))
    distinct_rows = (
        archive.records()
        .select("table_name", "file_id", row_hash.alias("row"))
        .groupBy("table_name", "row")
        .agg(
            F.count("*").alias("copies"),
            (F.min("file_id") < F.max("file_id")).alias("spread"),
        )
    )
    report = distinct_rows.groupBy("table_name").agg(
        F.sum("copies").alias("loaded_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_rows"),
        F.count_if("spread").alias("cross_file_rows"),
        F.max("copies").alias("max_copies"),
    )
    return archive.tables().join(report, "table_name", "left").fillna(0)


def find_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that appear in multiple rows with different contents.

    ``differing_columns`` is a comma-separated list of the columns that differ between a key's rows;
    null differs from any non-null value. Only each column's min, max and count are aggregated, so a
    key can have any number of rows. Rows with a null key are excluded.
    """

    def name_if_conflicting(name: str) -> Column:
        col = quoted(name)
        is_partly_null = F.count(col).between(1, F.count("*") - 1)
        return F.when((F.min(col) != F.max(col)) | is_partly_null, name)

    differing_cols = F.concat_ws(
        ",", *(name_if_conflicting(name) for name in df.columns if name != key)
    )
    return (
        df.groupBy(quoted(key))
        .agg(
            F.count(quoted(key)).alias("row_count"),
            differing_cols.alias("differing_columns"),
        )
        .filter("row_count > 1 AND differing_columns != ''")
    )
