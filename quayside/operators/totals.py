"""Per-file control totals and their reconciliation against the figures declared by the sender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import is_finite, to_double
from quayside.functions.padding import trim
from quayside.functions.text import lower
from quayside.operators.joins import get_latest_per_key
from quayside.operators.records import with_column_once
from quayside.sources.archive import COLUMN, LandingArchive

# The measure name that senders use to declare a batch's line count.
LINE_COUNT_MEASURE = "#lines"

# A double cast to string never has more decimal places than this.
_DECIMAL_SCALE = 20


def sum_amounts(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the finite ``amount`` values per key into a ``total`` that is independent of row order.

    Casting a double to string gives its shortest round-trip decimal, with an exponent if it is very
    large or small. Mantissas are summed exactly per exponent, and those few subtotals are then
    added in descending exponent order. Also returns the counts ``rows``, ``summed_rows`` and
    ``non_finite_rows`` (NaN or infinite).
    """
    amount_str = F.when(is_finite("amount"), F.col("amount").cast("string"))
    mantissa = F.substring_index("printed", "E", 1).cast(
        f"decimal(38, {_DECIMAL_SCALE})"
    )
    exponent = F.when(
        F.col("printed").contains("E"), F.substring_index("printed", "E", -1)
    )
    subtotals_df = (
        with_column_once(df, "printed", amount_str)
        .groupBy(*keys, F.zeroifnull(exponent.cast("int")).alias("exponent"))
        .agg(
            F.count("*").alias("rows"),
            F.count("printed").alias("summed_rows"),
            (F.count("amount") - F.count("printed")).alias("non_finite_rows"),
            F.sum(mantissa).alias("digits"),
        )
    )
    value = F.expr(
        f"double(format_number(digits, '0.{'0' * _DECIMAL_SCALE}') || 'E' || exponent)"
    )
    subtotal = F.when(
        F.col("summed_rows") > 0, F.struct("exponent", value.alias("value"))
    )
    sorted_subtotals = F.sort_array(F.collect_list(subtotal), asc=False)["value"]
    total = F.aggregate(sorted_subtotals, F.lit(0.0), lambda acc, x: acc + x)
    return subtotals_df.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("rows", "summed_rows", "non_finite_rows")
        ),
        F.when(F.sum("summed_rows") > 0, total).alias("total"),
    )


def compute_control_totals(archive: LandingArchive) -> DataFrame:
    """Sum every double column per data file using :func:`sum_amounts`."""
    cells_df = archive.cells(lambda field: field.conversion == "double")
    totals_df = sum_amounts(
        cells_df.withColumn("amount", to_double("raw")), "file_id", "column_no"
    )
    return archive.name_columns(
        totals_df.withColumnRenamed("rows", "loaded_rows")
    ).select(
        "file_id", *COLUMN, "loaded_rows", "summed_rows", "non_finite_rows", "total"
    )


def _compute_loaded_measures(archive: LandingArchive) -> DataFrame:
    """Compute the ``loaded`` value of every ``measure`` for each data file."""
    line_counts_df = archive.with_line_count(archive.data_files).select(
        "file_id",
        F.lit(LINE_COUNT_MEASURE).alias("measure"),
        F.col("line_count").alias("loaded"),
    )
    files_df = archive.with_layouts(
        archive.table_files(), lambda field: field.conversion == "double"
    )
    columns_df = files_df.select(
        "file_id", F.explode("picked.column_name").alias("column_name")
    )
    totals_df = columns_df.join(
        compute_control_totals(archive), ["file_id", "column_name"], "left"
    )
    return line_counts_df.union(
        totals_df.select("file_id", "column_name", F.zeroifnull("total"))
    )


def reconcile_control_figures(
    archive: LandingArchive, figures: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare each file's ``declared`` figures with the ``loaded`` ones, by lower-case ``measure``.

    The latest figure per batch and measure is kept, then summed across the file's batches. The
    ``verdict`` is the first that applies of ``no_data_file``, ``no_such_amount``, ``unreadable`` (a
    kept figure is not a finite number), ``differs`` (by ``tolerance`` or more) and ``agrees``.
    """
    normalized_df = figures.withColumn("measure", lower(trim("measure")))
    latest_df = get_latest_per_key(
        normalized_df, ["file_id", "batch_no", "measure"], ["figure_id"]
    )
    amounts_df = latest_df.withColumn("amount", to_double("figure_text"))
    declared_df = sum_amounts(amounts_df, "file_id", "measure").select(
        "file_id",
        "measure",
        F.col("rows").alias("batches"),
        F.when(F.col("summed_rows") == F.col("rows"), F.col("total")).alias("declared"),
    )
    verdict = (
        F.when(F.isnull("table_name"), "no_data_file")
        .when(F.isnull("loaded"), "no_such_amount")
        .when(F.isnull("declared"), "unreadable")
        .when(F.abs(F.col("loaded") - F.col("declared")) < tolerance, "agrees")
        .otherwise("differs")
    )
    return (
        declared_df.join(
            _compute_loaded_measures(archive), ["file_id", "measure"], "left"
        )
        .join(archive.data_files.select("file_id", "table_name"), "file_id", "left")
        .select("file_id", "table_name", "measure", "batches", "declared", "loaded")
        .withColumn("verdict", verdict)
    )
