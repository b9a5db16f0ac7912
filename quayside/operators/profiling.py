"""Exact value-level data quality checks for data loss that the line audit cannot detect.

Each check scans the lines once, regardless of the number of tables, and aggregates before shuffling.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.convert import (
    CONVERSIONS,
    fails,
    has_wrong_form,
    is_finite,
    loads_as_null,
    rolls_over,
    to_date,
)
from quayside.functions.padding import is_blank, trim
from quayside.operators.records import with_column_once, with_fields
from quayside.sources.archive import COLUMN, FOLDER, LandingArchive

# Control and format characters, non-ASCII spaces, and the Unicode replacement character.
_INVISIBLE_CHAR_PATTERN = r"[[^ -~]&&[\p{Cc}\p{Cf}\p{Z}\x{FFFD}]]"


def parse_failures(archive: LandingArchive) -> DataFrame:
    """Return one row per non-blank value that loads as null."""
    return (
        archive.cells(lambda field: field.can_fail)
        .filter(fails("raw", "conversion"))
        .select(
            "file_id",
            "line_no",
            *COLUMN,
            F.col("conversion").alias("field_type"),
            trim("raw").alias("raw_value"),
        )
    )


def top_failing_values(failures: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent values per column in the output of :func:`parse_failures`."""
    rank_window = Window.partitionBy(*COLUMN).orderBy(
        F.desc("failure_count"), "raw_value"
    )
    return (
        failures.groupBy(*COLUMN, "raw_value")
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
        .withColumn("value_rank", F.row_number().over(rank_window))
        .filter(F.col("value_rank") <= limit)
        .select(*COLUMN, "value_rank", "raw_value", "failure_count", "file_count")
    )


def rolled_over_dates(archive: LandingArchive) -> DataFrame:
    """Return one row per invalid date, such as February 30, that rolls over on load."""
    return (
        archive.cells(lambda field: field.conversion == "date")
        .filter(rolls_over("raw"))
        .select(
            "file_id",
            "line_no",
            *COLUMN,
            trim("raw").alias("raw_value"),
            to_date("raw").alias("loaded_date"),
        )
    )


def with_typed_values(cells: DataFrame) -> DataFrame:
    """Add ``string``, ``long``, ``double`` and ``date``, populating the one for the cell's type."""
    conversion = F.col("conversion")
    types = ("string", "long", "double", "date")
    return cells.withColumns(
        {name: F.when(conversion == name, CONVERSIONS[name]("raw")) for name in types}
    )


def column_profile(archive: LandingArchive) -> DataFrame:
    """Return each column's range and its counts of blank, unsupported, failed and loaded values."""
    finite_double = F.when(is_finite("double"), F.col("double"))
    loaded_count = (
        F.count("string") + F.count("long") + F.count("double") + F.count("date")
    )
    blank_count = F.count_if(is_blank("raw"))
    range_aggs = {
        "min_long": F.min("long"),
        "max_long": F.max("long"),
        "min_double": F.min(finite_double),
        "max_double": F.max(finite_double),
        "min_date": F.min("date"),
        "max_date": F.max("date"),
        "max_length": F.max(F.length("string")),
    }
    profile = (
        with_typed_values(archive.cells())
        .groupBy("column_no")
        .agg(
            blank_count.alias("blank_values"),
            loaded_count.alias("loaded_values"),
            (F.count("*") - blank_count - loaded_count).alias("lost"),
            *(agg.alias(name) for name, agg in range_aggs.items()),
        )
    )
    is_unsupported = F.col("conversion") == "unsupported"
    lost_count = F.col("lost")
    count_cols = [
        "blank_values",
        "unsupported_values",
        "failed_values",
        "loaded_values",
    ]
    return (
        archive.for_every_column(profile)
        .withColumn("unsupported_values", F.when(is_unsupported, lost_count))
        .withColumn("failed_values", F.when(~is_unsupported, lost_count))
        .select(*COLUMN, "field_type", *count_cols, *range_aggs)
        .fillna(0, count_cols)
    )


def null_rate_drift(
    archive: LandingArchive, min_excess: Fraction = Fraction(1, 4), min_rows: int = 20
) -> DataFrame:
    """Return files where a column's null rate is at least ``min_excess`` above the other files'.

    Both sides need at least ``min_rows`` rows. Rates are compared as exact fractions.
    """
    file_counts = (
        archive.cells()
        .groupBy("file_id", "column_no")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(loads_as_null("raw", "conversion")).alias("nulls"),
        )
    )
    column_window = Window.partitionBy("column_no")
    with_baseline = file_counts.withColumns(
        {
            f"other_{name}": F.sum(name).over(column_window) - F.col(name)
            for name in ("rows", "nulls")
        }
    )
    rows, nulls, other_rows, other_nulls = (
        F.col(name).cast("decimal(38, 0)")
        for name in ("rows", "nulls", "other_rows", "other_nulls")
    )
    scaled_excess = (nulls * other_rows - other_nulls * rows) * min_excess.denominator
    drifted = with_baseline.filter(
        (F.least("rows", "other_rows") >= min_rows)
        & (scaled_excess >= rows * other_rows * min_excess.numerator)
    )
    return archive.name_columns(drifted).select(
        "file_id",
        *COLUMN,
        F.col("rows").alias("loaded_rows"),
        F.try_divide("nulls", "rows").alias("file_rate"),
        F.try_divide("other_nulls", "other_rows").alias("other_rate"),
    )


def infer_missing_layouts(
    archive: LandingArchive, min_share: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Infer field types for folders that have data files but no sidecar.

    A folder's width is its most common field count. A field's type is the first of long, double and
    date that at least ``min_share`` of its non-blank values convert to, falling back to string.
    Lines of every width are aggregated in a single scan, and the width is chosen from the result.
    """
    candidate_types = ("long", "double", "date")
    files = archive.data_files.join(archive.sidecars, FOLDER, "anti").select(
        "file_id", *FOLDER
    )

    def try_convert(name: str) -> Column:
        return F.when(~has_wrong_form("raw", f"'{name}'"), CONVERSIONS[name]("raw"))

    field_stats = (
        with_fields(archive.lines_of(files), archive.delimiter)
        .select(
            *FOLDER,
            F.size("fields").alias("width"),
            F.posexplode("fields").alias("at", "raw"),
        )
        .groupBy(*FOLDER, "width", "at")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(~is_blank("raw")).alias("filled_values"),
            *(F.count(try_convert(name)).alias(name) for name in candidate_types),
        )
    )
    filled_count = F.col("filled_values")
    threshold = F.greatest(filled_count * min_share.numerator, F.lit(1))
    type_matches = {
        name: F.col(name) * min_share.denominator >= threshold
        for name in candidate_types
    }
    inferred_type = F.coalesce(
        *(F.when(is_match, name) for name, is_match in type_matches.items()),
        F.lit("string"),
    )
    valid_count = F.coalesce(
        *(F.when(is_match, F.col(name)) for name, is_match in type_matches.items()),
        filled_count,
    )
    width_window = Window.partitionBy(*FOLDER).orderBy(F.desc("lines"), "width")
    return (
        field_stats.withColumn("width_rank", F.rank().over(width_window))
        .filter(F.col("width_rank") == 1)
        .select(
            *FOLDER,
            (F.col("at") + 1).alias("ordinal"),
            inferred_type.alias("proposed_type"),
            filled_count,
            (filled_count - valid_count).alias("failing_values"),
        )
    )


def find_invisible_characters(archive: LandingArchive) -> DataFrame:
    """Count values containing an invisible character after trimming, per column and ``code_point``.

    These values look correct but either fail to convert or load as strings that don't match
    visually identical ones.
    """
    invisible_chars = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_INVISIBLE_CHAR_PATTERN), 0)
    )
    counts = (
        with_column_once(archive.cells(), "text", trim("raw"))
        .select("column_no", "file_id", F.explode(invisible_chars).alias("character"))
        .groupBy("column_no", F.ascii("character").alias("code_point"))
        .agg(
            F.count("*").alias("value_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
    return archive.name_columns(counts).select(
        *COLUMN, "code_point", "value_count", "file_count"
    )
