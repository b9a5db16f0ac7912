"""Data quality checks on landed files and lines: what arrived, and why some of it isn't loaded.

Lines are classified in the scan stage and aggregated before any shuffle, so only a few counts per
file are shuffled, regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.delimited import count_fields
from quayside.functions.padding import is_blank, trim
from quayside.functions.text import lower
from quayside.layout import RECORD_FILTERS, RECORD_TYPE_FIELD, Field
from quayside.operators.records import count_line_fields, with_column_once, with_fields
from quayside.operators.sidecar_checks import summarize_folder_layouts
from quayside.sources.archive import FOLDER, LandingArchive, has_data_suffix, is_hidden

# The delimiters that senders use, in order of preference.
DELIMITER_CANDIDATES = {"semicolon": ";", "pipe": "|", "comma": ",", "tab": "\t"}


def _is_record_type(field: Field) -> bool:
    return field.name == RECORD_TYPE_FIELD


def count_raw_lines(archive: LandingArchive) -> DataFrame:
    """Count data files, empty files and physical lines per folder, without reading line text."""
    return (
        archive.with_line_count(archive.data_files)
        .groupBy(*FOLDER)
        .agg(
            F.count("*").alias("data_files"),
            F.count_if(F.col("line_count") == 0).alias("empty_files"),
            F.sum("line_count").alias("raw_lines"),
        )
    )


def unloaded_files(archive: LandingArchive) -> DataFrame:
    """Return the files skipped when their own source is loaded, with the reason and line count."""
    file_name = F.col("file_name")
    is_valid = F.col("is_valid")
    reason = (
        F.when(is_hidden(file_name), "hidden_name")
        .when(~has_data_suffix(file_name), "other_extension")
        .when(is_valid.isNull(), "no_sidecar")
        .when(~is_valid, "invalid_layout")
    )
    unloaded_df = (
        archive.files.join(
            summarize_folder_layouts(archive.sidecars, archive.long_names),
            FOLDER,
            "left",
        )
        .select("file_id", "file_path", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    return archive.with_line_count(unloaded_df)


def line_loss_breakdown(
    archive: LandingArchive, record_filter: str | None = None
) -> DataFrame:
    """Count the blank, malformed, filtered and loaded lines of each data file.

    The filter only applies to tables that have a record type field.
    """
    lines_df = with_fields(archive.table_lines(_is_record_type), archive.delimiter)
    field_count = F.size("fields")
    width = F.col("width")
    record_type = F.get("fields", F.get("picked", 0).position)
    is_rejected = record_type != F.lit(RECORD_FILTERS.get(record_filter))
    counts_df = lines_df.groupBy("file_id").agg(
        F.count("*").alias("raw_lines"),
        F.count_if(field_count == 0).alias("blank_lines"),
        F.count_if((field_count > 0) & (field_count != width)).alias("malformed_lines"),
        F.count_if((field_count == width) & is_rejected).alias("filtered_lines"),
    )
    lost_count = (
        F.col("blank_lines") + F.col("malformed_lines") + F.col("filtered_lines")
    )
    return (
        archive.table_files()
        .select("file_id", *FOLDER)
        .join(counts_df, "file_id", "left")
        .fillna(0)
        .withColumn("loaded_rows", F.col("raw_lines") - lost_count)
    )


def estimate_error_rate(
    archive: LandingArchive, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate each table's fraction of blank and malformed lines from a sample.

    Lines are sampled by a hash of ``file_id`` and ``line_no``, so the sample is deterministic
    regardless of partitioning or task retries. Only sampled lines are parsed.
    """
    if not 0 < fraction <= 1:
        raise ValueError("the sampled fraction must be above 0 and at most 1")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "file_id", "line_no"), 11)
        / 2.0**53
    )
    is_lost = ~count_line_fields(archive.delimiter).eqNullSafe(F.col("width"))
    return (
        archive.table_lines()
        .select(
            "table_name",
            F.when(uniform_hash < fraction, is_lost.cast("int")).alias("lost"),
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("csv_lines"),
            F.count("lost").alias("sampled_lines"),
            F.avg("lost").alias("estimated_rate"),
        )
    )


def count_record_types(archive: LandingArchive, record_filter: str) -> DataFrame:
    """Count well-formed lines per table and raw record type.

    ``near_miss`` flags types that the filter rejects only because of padding or case.
    """
    expected_type = RECORD_FILTERS[record_filter]
    raw_type = F.col("raw_line_type")
    return (
        archive.cells(_is_record_type)
        .groupBy("table_name", F.col("raw").alias("raw_line_type"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "kept": raw_type == expected_type,
                "near_miss": (raw_type != expected_type)
                & (lower(trim("raw_line_type")) == expected_type.lower()),
            }
        )
    )


def loaded_header_lines(archive: LandingArchive) -> DataFrame:
    """Find header lines that load as data: well-formed lines matching the layout's field names."""
    # Prefilter on the first character so that most lines are never split. Lines that start with a
    # quote or a non-ASCII character fall through to the full comparison.
    first_char = F.ascii(trim("line_text"))
    expected_char = F.ascii(F.get("picked", 0).column_name)
    may_match = (first_char - expected_char).isin(
        0, ord("A") - ord("a")
    ) | ~first_char.between(ord("#"), 127)
    candidates_df = with_column_once(
        archive.table_lines(), "may_match", may_match
    ).filter("may_match")
    normalized_fields = F.transform(
        F.expr(f"transform(fields, field -> {trim.sql('field')})"), lower
    )
    return (
        with_fields(candidates_df, archive.delimiter)
        .filter(normalized_fields == F.col("picked.column_name"))
        .select("file_id", "line_no", *FOLDER)
    )


def detect_delimiter(archive: LandingArchive) -> DataFrame:
    """Detect each data file's delimiter: the one that fits the most lines to its folder's layout."""
    valid_layouts_df = summarize_folder_layouts(
        archive.sidecars, archive.long_names
    ).filter("is_valid")
    return select_best_delimiters(
        archive, archive.data_files.join(valid_layouts_df, FOLDER)
    )


def select_best_delimiters(archive: LandingArchive, files_df: DataFrame) -> DataFrame:
    """For each given file, select the delimiter that splits the most lines into ``width`` fields."""
    line = F.col("line_text")
    match_counts = (
        F.count_if(count_fields(line, delimiter) == F.col("width")).alias(name)
        for name, delimiter in DELIMITER_CANDIDATES.items()
    )
    counts_df = (
        archive.lines_of(files_df.select("file_id", *FOLDER, "width"))
        .filter(~is_blank("line_text"))
        .groupBy("file_id", *FOLDER)
        .agg(F.count("*").alias("nonblank_lines"), *match_counts)
    )
    max_count = F.greatest(*DELIMITER_CANDIDATES)
    best_delimiter = F.coalesce(
        *(F.when(F.col(name) == max_count, name) for name in DELIMITER_CANDIDATES)
    )
    return counts_df.select(
        "file_id",
        *FOLDER,
        F.when(max_count > 0, best_delimiter).alias("delimiter_name"),
        max_count.alias("well_formed_lines"),
        "nonblank_lines",
    )
