"""Compute running counts over a file's lines without moving the file into a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def with_running_counts(
    lines: DataFrame, order_col: str, block_bits: int = BLOCK_BITS, **conditions: Column
) -> DataFrame:
    """Add a per-file running count of the matching lines for each named condition.

    ``order_col`` is an integer column that is unique within a ``file_id``. Each file is split into
    blocks of ``2 ** block_bits`` values of that column. Lines are counted within their block, and
    only the block totals are accumulated across the file.
    """
    block_keys = ["file_id", "_block"]
    lines = lines.withColumn("_block", F.shiftright(order_col, block_bits))
    block_totals = lines.groupBy(*block_keys).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    file_window = Window.partitionBy("file_id").orderBy("_block")
    block_offsets = block_totals.select(
        *block_keys,
        *(
            (F.sum(name).over(file_window) - F.col(name)).alias(name)
            for name in conditions
        ),
    )
    block_window = Window.partitionBy(*block_keys).orderBy(order_col)
    running_counts = {
        name: F.col(name) + F.count_if(condition).over(block_window)
        for name, condition in conditions.items()
    }
    return (
        lines.join(block_offsets, block_keys).withColumns(running_counts).drop("_block")
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``position``, the line's 1-based, gapless index within its file.

    This equals ``line_no`` unless lines were removed or renumbered. An aggregation over the line
    numbers alone checks for that, so the lines are shuffled and counted only when necessary.
    """
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    files = lines.groupBy("file_id").agg(is_contiguous.alias("unbroken"))
    if files.filter(~F.col("unbroken")).isEmpty():
        return lines.withColumn("position", F.col("line_no"))
    return with_running_counts(lines, "line_no", position=F.lit(True))
