"""Find gaps in a numeric sequence without sorting it in a single partition."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.expressions import column
from quayside.sources.archive import ARRIVAL_ORDER
from quayside.sources.scratch import ScratchTable

# Gaps are found hierarchically: first within blocks of 2 ** 22 numbers, then between block bounds
# within groups of 2 ** 22 blocks, and so on. This caps each window partition at 2 ** 22 rows.
_BLOCK_BITS = 22


def find_sequence_gaps(df: DataFrame, sequence_col: str) -> DataFrame:
    """Return each maximal range of 64-bit integers missing between values of ``sequence_col``.

    ``df`` must also have the ``ARRIVAL_ORDER`` columns. The result has ``first_missing`` and
    ``last_missing``, plus ``before_file_id`` and ``after_file_id``, the files that first delivered
    the numbers on either side of the gap. Nulls and duplicates are ignored.
    """
    first_arrivals = df.groupBy(column(sequence_col).alias("number")).agg(
        F.min_by("file_id", F.struct(*ARRIVAL_ORDER)).alias("file_id")
    )
    distinct_numbers = ScratchTable(first_arrivals, "numbers").rows.filter(
        F.isnotnull("number")
    )
    spans = distinct_numbers.select(
        F.struct("*").alias("low"), F.struct("*").alias("high")
    )

    adjacent_pairs = []
    for shift in range(_BLOCK_BITS, 64 + _BLOCK_BITS, _BLOCK_BITS):
        blocks = spans.withColumn(
            "block", F.shiftright("low.number", shift) * int(shift < 64)
        )
        next_low = F.lead("low").over(Window.partitionBy("block").orderBy("low.number"))
        adjacent_pairs.append(
            blocks.select(F.col("high").alias("before"), next_low.alias("after"))
        )
        spans = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    first_missing = F.try_add("before.number", F.lit(1))
    return (
        functools.reduce(DataFrame.union, adjacent_pairs)
        .filter(first_missing < F.col("after.number"))
        .select(
            first_missing.alias("first_missing"),
            (F.col("after.number") - 1).alias("last_missing"),
            F.col("before.file_id").alias("before_file_id"),
            F.col("after.file_id").alias("after_file_id"),
        )
    )
