"""Prune large groups of near-duplicate candidates in linear time, using shingle counts.

Pages generated from one template share LSH buckets, but most have too much unique content to be
near-duplicates. Comparing all pairs would take quadratic time.

A shingle is *common* if it occurs in more than one connected component, and *private* otherwise.
Two nodes in different components can only share common shingles, and their union contains all
shingles of the first plus the private shingles of the second. So the Jaccard similarity between a
node and any node of another component in its group is at most

    its common shingles / (all its shingles + the minimum private shingle count in the group).

A node is *isolated* if this upper bound is below the threshold, and can be pruned without losing
any edge. A page and its near-duplicate become isolated once they are in the same component, and
their rarest common shingle is used to pair them.

Both public functions take ``members``, with one row per ``node`` and its ``component`` in each
candidate group (keyed by ``host``), and ``texts``, with one ``text`` per ``node``.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_texts, lengths_to_offsets
from quayside.llm.minhash import shingle_sets
from quayside.llm.rows import bounded_lookup_join
from quayside.sources.scratch import ScratchTable


def pair_by_rarest_shingle(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> ScratchTable:
    """Pair each ``node`` with a ``pivot`` in another component that shares its rarest common shingle."""
    shingles_df = _explode_shingles(members, texts, shingle_words)
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("component").alias("first"),
        F.max("component").alias("last"),
        F.min_by("node", "component").alias("in_first"),
        F.max_by("node", "component").alias("in_last"),
    )
    common_shingles = ScratchTable(
        shingle_stats_df.filter("first < last").drop("last"), "common"
    )
    other_node = F.when(F.col("component") == F.col("first"), F.col("in_last"))
    pivot = F.min_by(other_node.otherwise(F.col("in_first")), "holders").alias("pivot")
    shared_df = bounded_lookup_join(
        shingles_df, common_shingles.rows, "shingle", common_shingles.count
    )
    pairs = ScratchTable(shared_df.groupBy("node").agg(pivot), "pairs")
    common_shingles.drop()
    return pairs


def find_isolated_nodes(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> ScratchTable:
    """Return the ``host`` and ``node`` of each node whose similarity bound is below ``threshold``."""
    counts = _count_shingles(_explode_shingles(members, texts, shingle_words))
    member_counts_df = members.select("host", "node").join(counts.rows, "node")
    min_private = ScratchTable(
        member_counts_df.groupBy("host").agg(F.min("private").alias("fewest")), "fewest"
    )

    min_union_size = F.col("common") + F.col("private") + F.col("fewest")
    is_isolated = (
        threshold.denominator * F.col("common") < threshold.numerator * min_union_size
    )
    joined_df = bounded_lookup_join(
        member_counts_df, min_private.rows, "host", min_private.count
    )
    isolated_nodes = ScratchTable(
        joined_df.filter(is_isolated).select("host", "node"), "loners"
    )
    counts.drop()
    min_private.drop()
    return isolated_nodes


def _explode_shingles(
    members: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per ``node`` and ``shingle``, deduplicating nodes that are in several groups."""

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, shingle_words)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    nodes_df = members.select("node", "component").distinct().join(texts, "node")
    shingled_df = map_texts(
        nodes_df, "shingles array<long>", lambda: compute_shingles, keep_text=False
    )
    return shingled_df.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )


def _count_shingles(shingles_df: DataFrame) -> ScratchTable:
    """Count the ``common`` and ``private`` shingles of each ``node``."""
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = ScratchTable(
        shingles_df.groupBy("shingle").agg(is_common).filter("is_common"), "common"
    )
    flagged_df = bounded_lookup_join(
        shingles_df, common_shingles.rows, "shingle", common_shingles.count, "left"
    )
    node_counts_df = flagged_df.groupBy("node").agg(
        F.count("is_common").alias("common"),
        F.count_if(F.isnull("is_common")).alias("private"),
    )
    counts = ScratchTable(node_counts_df, "shingle-counts")
    common_shingles.drop()
    return counts
