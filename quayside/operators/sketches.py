"""Approximate statistics over the values of all tables.

Each estimate takes one scan into fixed-size, mergeable sketches. Raw values are never shuffled, so
the cost after the scan is independent of row count and data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import is_finite, to_double, unsigned_zero
from quayside.operators.keys import extract_key_values
from quayside.operators.profiling import with_typed_values
from quayside.operators.records import with_column_once
from quayside.sources.archive import COLUMN, LandingArchive
from quayside.sources.tables import create_small_df

# Distinct-count sketches keep 2 ** 14 entries, for a standard error below 1 percent.
SKETCH_BITS = 14


def estimate_column_cardinality(archive: LandingArchive) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    typed_values = [
        F.col("string"),
        F.col("long"),
        unsigned_zero("double"),
        F.col("date"),
    ]
    value_hash = F.coalesce(
        *(F.when(value.isNotNull(), F.xxhash64(value)) for value in typed_values)
    )
    estimates_df = (
        with_typed_values(archive.cells())
        .select("column_no", value_hash.alias("hashed"))
        .groupBy("column_no")
        .agg(
            F.count("hashed").alias("filled_values"),
            F.hll_sketch_estimate(F.hll_sketch_agg("hashed", SKETCH_BITS)).alias(
                "estimate"
            ),
        )
    )
    return (
        archive.for_every_column(estimates_df)
        .select(
            *COLUMN,
            "filled_values",
            F.least("estimate", "filled_values").alias("distinct_estimate"),
        )
        .fillna(0)
    )


def estimate_numeric_quantiles(
    archive: LandingArchive, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of each double column's finite values, per source.

    The relative rank error is at most ``1 / accuracy``.
    """
    cells_df = archive.cells(lambda field: field.conversion == "double")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_column_once(cells_df, "value", to_double("raw"))
        .filter(is_finite("value"))
        .groupBy("source", *COLUMN)
        .agg(
            F.lit(list(percentiles)).alias("percent_point"),
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias(
                "quantile_value"
            ),
        )
        .select(
            "source",
            *COLUMN,
            "value_count",
            F.inline(F.arrays_zip("percent_point", "quantile_value")),
        )
        .select("source", *COLUMN, "percent_point", "value_count", "quantile_value")
    )


def find_hot_keys(archive: LandingArchive, min_share: float) -> DataFrame:
    """Find the key values that account for at least ``min_share`` of their column's values.

    Every such key is reported, and no key with less than half that share is. The frequent-items
    sketch is sized to keep the error in a key's share below a tenth of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    max_keys = int(2 / min_share)
    top_keys = F.call_function(
        "approx_top_k", F.col("key_value"), F.lit(max_keys), F.lit(20 * max_keys)
    )
    return (
        extract_key_values(archive, archive.long_names)
        .groupBy(*COLUMN)
        .agg(F.count("*").alias("key_rows"), top_keys.alias("frequent"))
        .select(
            *COLUMN, "key_rows", F.inline("frequent").alias("key_value", "row_estimate")
        )
        .filter(F.col("row_estimate") >= share_threshold * F.col("key_rows"))
        .select(*COLUMN, "key_value", "key_rows", "row_estimate")
    )


def estimate_key_overlap(archive: LandingArchive) -> DataFrame:
    """Estimate key union and intersection sizes for each pair of tables sharing a key column.

    Pairs are derived from the layouts, and each compares two theta sketches instead of any rows.
    """
    key_columns = [
        (field.column_name, table)
        for table, layout in archive.layouts.items()
        for field in layout
        if field.name in archive.long_names
    ]
    left_df = create_small_df(
        archive.spark, key_columns, "column_name string, left_table string"
    )
    right_df = left_df.toDF("column_name", "right_table")
    pairs_df = left_df.join(right_df, "column_name").filter("left_table < right_table")
    sketches_df = (
        extract_key_values(archive, archive.long_names)
        .groupBy(*COLUMN)
        .agg(F.theta_sketch_agg("key_value", SKETCH_BITS))
    )
    for side in ("left", "right"):
        side_df = sketches_df.toDF(f"{side}_table", "column_name", side)
        pairs_df = pairs_df.join(side_df, ["column_name", f"{side}_table"], "left")
    union_sketch = F.coalesce(
        F.theta_union("left", "right", SKETCH_BITS), "left", "right"
    )
    union_size = F.zeroifnull(F.theta_sketch_estimate(union_sketch))
    intersection_size = F.zeroifnull(
        F.theta_sketch_estimate(F.theta_intersection("left", "right"))
    )
    return pairs_df.select(
        "column_name",
        "left_table",
        "right_table",
        union_size.alias("union_estimate"),
        F.least(intersection_size, union_size).alias("shared_estimate"),
    )
