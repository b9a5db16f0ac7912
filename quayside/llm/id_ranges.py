"""Range-partition a table by ``doc_id`` into ranges with roughly equal row counts.

``repartitionByRange`` would read all columns twice and sample different bounds on each run. These
bounds are computed from the ids alone and then fixed, so retried tasks stay consistent with the rest.
"""

from __future__ import annotations

import collections
import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdRanges:
    """The sorted lower bounds of the id ranges, and the number of extra ranges for null ids.

    Every lower bound is an id in the table. A skewed id that spans several ranges appears once
    for each of them.
    """

    starts: list[int]
    null_ranges: int

    @classmethod
    def of(cls, docs: DataFrame, num_ranges: int) -> IdRanges:
        """Compute ``num_ranges`` ranges for the non-null ids, or fewer if there are too few rows."""
        quantiles = F.percentile_approx(
            "doc_id", [i / num_ranges for i in range(num_ranges)], 20 * num_ranges
        )
        starts, non_null_count, row_count = docs.agg(
            quantiles, F.count("doc_id"), F.count("*")
        ).first()
        starts = (
            starts[:: math.ceil(num_ranges / non_null_count)] if non_null_count else []
        )
        return cls(
            starts,
            math.ceil(
                num_ranges * (row_count - non_null_count) / max(row_count, num_ranges)
            ),
        )

    @property
    def count(self) -> int:
        return max(len(self.starts) + self.null_ranges, 1)

    def unsplit(self) -> IdRanges:
        """Return ranges that keep all rows with the same id together."""
        return IdRanges(sorted(set(self.starts)), min(self.null_ranges, 1))

    def index(self, doc_id: Column) -> Column:
        """Find a row's range by binary search, salting skewed ids by input partition."""
        bounds = F.expr(f"array({', '.join(f'{start:d}L' for start in self.starts)})")
        steps = F.array(
            *(F.lit(1 << bit) for bit in range(len(self.starts).bit_length(), -1, -1))
        )

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step) <= doc_id, index + step
            ).otherwise(index)

        skewed_ids = (
            pair for pair in collections.Counter(self.starts).items() if pair[1] > 1
        )
        ranges_per_id = F.create_map(*map(F.lit, itertools.chain(*skewed_ids))).cast(
            "map<long, int>"
        )
        salt = F.spark_partition_id()
        non_null_index = F.aggregate(steps, F.lit(0), advance) - F.zeroifnull(
            salt % ranges_per_id[doc_id]
        )
        null_index = len(self.starts) + salt % max(self.null_ranges, 1)
        return F.when(doc_id.isNull(), null_index).otherwise(non_null_index)
