"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

No step enumerates all pairs in a bucket, because one duplicate group may cover much of the corpus:

1. Documents with identical shingle sets are collapsed into one *node* before banding.
2. Each node that shares a bucket is compared with one *pivot*: the most central node in its
   buckets. This connects most of every group at the cost of one comparison per node.
3. Buckets that still span several components are resolved exactly. A bucket's largest component is
   its *host*, and the remaining nodes (*guests*) are compared with the host's nodes and with each
   other in tiles of bounded size. A tile returns only the merges it found. A host group with many
   guests is pruned first (see ``loners``): each node is compared with the one that shares its
   rarest shingle, and nodes that provably have no further edges are dropped. The group is then
   resolved in random partitions of increasing size, so most remaining guests merge into the host
   after a few tiles.

Any two similar nodes that share a bucket therefore end up in the same component, and every edge is
verified on the full shingle sets. A guest is compared with all of a host's nodes only if it matches
none of them even though other documents collectively contain nearly all of its shingles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import TextFunction, map_batches, map_texts
from quayside.llm.loners import find_isolated_nodes, pair_by_rarest_shingle
from quayside.llm.minhash import (
    CirculantMinHash,
    is_similar,
    shingle_sets,
    find_similar_sets,
)
from quayside.llm.rows import (
    bounded_lookup_join,
    row_key,
    shuffle_partitions,
    replicate_documents,
)
from quayside.operators.graphs import contract_to_stars
from quayside.sources.scratch import ScratchTable

# Minimum size counted for a text when sizing tiles. This bounds the number of texts per tile.
_LEAST_BYTES = 4096
# Maximum guest blocks per partition in the first pass, and the growth factor for each later pass.
_REACH = 4

_EDGES = "high long, low long"


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    Banding misses a pair of similarity ``s`` with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults, that is 3 in a million at 0.8 and 2 in a billion at 0.85. ``tile_bytes`` is
    the approximate amount of text on each side of a tile.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 42
    band_rows: int = 6
    seed: int = 0
    tile_bytes: int = 2 << 20


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is kept. Texts are compared in full, regardless of length. A text that is null or has no
    words matches nothing. Rows with duplicate ids are treated as separate documents, and null ids
    sort last. Empty input produces empty output.
    """
    return _with_group_leaders(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from :func:`near_duplicate_groups`, even with duplicate ids or rows.

    Documents without words belong to no group and are all kept.
    """
    group_members = _with_group_leaders(docs, similarity).filter("in_group")
    copy_counts = group_members.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.max((F.col("key") == F.col("leader")).cast("int")).alias("copies"),
    )
    return replicate_documents(docs, row_key("text"), copy_counts)


def _with_group_leaders(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with its group's minimum key as ``leader``."""
    texts = docs.select(row_key("text").alias("key"), "text")
    sized_texts = texts.withColumn("bytes", F.octet_length("text"))
    signatures = ScratchTable(
        _compute_signatures(sized_texts, similarity), "signatures"
    )
    by_digest = signatures.rows.filter("n_shingles > 0").groupBy("digest")
    nodes = ScratchTable(
        by_digest.agg(
            F.min("key").alias("key"),
            F.count("*").alias("rows"),
            F.max("bytes").alias("bytes"),
            F.first("buckets").alias("buckets"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = _find_components(texts, nodes.rows, similarity)

    labeled_nodes = _with_component(nodes.rows.drop("buckets"), components)
    groups = labeled_nodes.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("rows").alias("n")
    )
    leaders = ScratchTable(groups.filter("n > 1").drop("n"), "leaders")
    with_leaders = bounded_lookup_join(
        labeled_nodes, leaders.rows, "component", leaders.count
    )
    members = ScratchTable(with_leaders.select("digest", "leader"), "members")
    for table in (nodes, components, leaders):
        table.drop()
    return bounded_lookup_join(
        signatures.rows, members.rows, "digest", members.count, "left"
    ).select(
        "key",
        "n_shingles",
        F.coalesce("leader", "key").alias("leader"),
        F.isnotnull("leader").alias("in_group"),
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: Similarity
) -> ScratchTable:
    """Return an edge from each connected node to the smallest node in its component."""
    candidates = _find_candidates(nodes)
    joined = bounded_lookup_join(
        texts, candidates.rows.select("key", "node"), "key", candidates.count
    )
    node_texts = ScratchTable(
        joined.select("node", "text").distinct(), "candidate-texts"
    )
    components = contract_to_stars(
        _verify_pairs(_select_pivots(candidates.rows), node_texts.rows, similarity)
    )
    for max_guest_blocks in (_REACH**pass_number for pass_number in itertools.count(1)):
        unresolved, group_sizes = _find_unresolved_groups(
            candidates.rows, components, similarity
        )
        if group_sizes.measures["most_guests"] > _REACH:
            members = _filter_large_groups(unresolved.rows, group_sizes)
            pairs = pair_by_rarest_shingle(
                members, node_texts.rows, similarity.shingle_words
            )
            components = _update_components(
                components, _verify_pairs(pairs.rows, node_texts.rows, similarity)
            )
            for table in (pairs, unresolved, group_sizes):
                table.drop()
            unresolved, group_sizes = _find_unresolved_groups(
                candidates.rows, components, similarity
            )
        if group_sizes.measures["most_guests"] > _REACH:
            unresolved, group_sizes = _drop_isolated_nodes(
                unresolved, group_sizes, node_texts.rows, similarity
            )
        if group_sizes.count:
            tiles = _assign_tiles(unresolved.rows, group_sizes, max_guest_blocks)
            components = _update_components(
                components, _link_in_tiles(tiles, node_texts.rows, similarity)
            )
        unresolved.drop()
        group_sizes.drop()
        if group_sizes.measures["most_guests"] <= max_guest_blocks:
            break
    candidates.drop()
    node_texts.drop()
    return components


def _update_components(components: ScratchTable, new_edges: DataFrame) -> ScratchTable:
    """Recompute the connected components with ``new_edges`` added, and drop the old table."""
    updated = contract_to_stars(components.rows.drop("moved").union(new_edges))
    components.drop()
    return updated


def _with_component(nodes: DataFrame, components: ScratchTable) -> DataFrame:
    roots = components.rows.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    joined = bounded_lookup_join(nodes, roots, "node", components.count, "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def make_batch_fn() -> TextFunction:
        minhash = CirculantMinHash(
            similarity.bands, similarity.band_rows, similarity.seed
        )

        def hash_batch(batch: pa.Array) -> list:
            sets = shingle_sets(batch, similarity.shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            return [list(map(len, sets)), digests, list(minhash.buckets(sets))]

        return hash_batch

    added_schema = "n_shingles long, digest binary, buckets array<long>"
    return map_texts(texts, added_schema, make_batch_fn, keep_text=False)


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), "node", *columns)


def _find_candidates(nodes: DataFrame) -> ScratchTable:
    """Return nodes that share ``buckets``, with the total size of those as ``centrality``."""
    entries = _explode_buckets(nodes)
    shared_buckets = ScratchTable(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    by_node = bounded_lookup_join(
        entries, shared_buckets.rows, "bucket", shared_buckets.count
    ).groupBy("node")
    node_stats = by_node.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    enriched = node_stats.join(nodes.select("node", "key", "bytes"), "node")
    candidates = ScratchTable(enriched, "candidates")
    shared_buckets.drop()
    return candidates


def _select_pivots(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with its ``pivot``, the most central node it shares a bucket with."""
    entries = _explode_buckets(candidates, "centrality")
    pivots = entries.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("best")
    )
    return (
        _salted_join_by_node(entries.drop("centrality"), pivots, "bucket")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
        .filter("node != pivot")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return an edge for each ``node`` and ``pivot`` pair whose full shingle sets are similar."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (
                shingle_sets(batch[column], similarity.shingle_words)
                for column in ("text", "other")
            )
            similar_mask = [
                is_similar(*pair, similarity.threshold) for pair in zip(*sets)
            ]
            yield batch.select(["high", "low"]).filter(similar_mask)

    text_pairs = _salted_join_by_node(
        pairs, texts.toDF("pivot", "other"), "pivot"
    ).join(texts, "node")
    endpoints = F.greatest("node", "pivot").alias("high"), F.least(
        "node", "pivot"
    ).alias("low")
    return map_batches(
        text_pairs.select(*endpoints, "text", "other"), verify_batches, _EDGES
    )


def _salted_join_by_node(nodes: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` salted by ``node``, replicating each lookup row only to the salts it needs."""
    num_salts = shuffle_partitions(nodes.sparkSession)
    salted = nodes.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(num_salts)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"]).drop("salt")


def _find_unresolved_groups(
    candidates: DataFrame, components: ScratchTable, similarity: Similarity
) -> tuple[ScratchTable, ScratchTable]:
    unresolved = _find_unresolved_nodes(_with_component(candidates, components))
    return unresolved, _compute_group_sizes(unresolved.rows, similarity)


def _find_unresolved_nodes(candidates: DataFrame) -> ScratchTable:
    """Return the nodes in buckets that span several components, one row per node and ``host``."""
    entries = _explode_buckets(candidates, "component", "bytes")
    by_bucket = entries.groupBy("bucket", "component").count().groupBy("bucket")
    largest = F.max_by("component", F.struct("count", "component"))
    mixed_buckets = by_bucket.agg(
        largest.alias("host"), F.count("*").alias("parts")
    ).filter("parts > 1")
    hosts = ScratchTable(mixed_buckets.drop("parts"), "hosts")
    with_hosts = bounded_lookup_join(entries, hosts.rows, "bucket", hosts.count)
    unresolved = ScratchTable(with_hosts.drop("bucket").distinct(), "unsettled")
    hosts.drop()
    return unresolved


def _compute_group_sizes(unresolved: DataFrame, similarity: Similarity) -> ScratchTable:
    """For each host with guests, return the size in blocks of its ``guests`` and ``own`` nodes."""
    is_guest = F.col("component") != F.col("host")
    block_fraction = F.greatest("bytes", F.lit(_LEAST_BYTES)) / similarity.tile_bytes
    weight = F.least(block_fraction, F.lit(1.0))
    group_sizes = unresolved.groupBy("host").agg(
        F.sum(F.when(is_guest, weight)).alias("guests"),
        F.zeroifnull(F.sum(F.when(~is_guest, weight))).alias("own"),
    )
    groups_with_guests = group_sizes.filter(F.isnotnull("guests"))
    return ScratchTable(
        groups_with_guests, "crowds", most_guests=F.zeroifnull(F.max("guests"))
    )


def _filter_large_groups(unresolved: DataFrame, group_sizes: ScratchTable) -> DataFrame:
    """Return the nodes of groups large enough to prune. Smaller ones cost only a few tiles each."""
    large_groups = group_sizes.rows.filter(F.col("guests") > _REACH).select("host")
    return bounded_lookup_join(unresolved, large_groups, "host", group_sizes.count)


def _drop_isolated_nodes(
    unresolved: ScratchTable,
    group_sizes: ScratchTable,
    texts: DataFrame,
    similarity: Similarity,
) -> tuple[ScratchTable, ScratchTable]:
    """Rebuild both tables without the isolated nodes of large groups, and drop the originals."""
    members = _filter_large_groups(unresolved.rows, group_sizes)
    isolated = find_isolated_nodes(
        members, texts, similarity.shingle_words, similarity.threshold
    )
    remaining = ScratchTable(
        unresolved.rows.join(isolated.rows, ["host", "node"], "anti"), "unsettled"
    )
    for table in (unresolved, group_sizes, isolated):
        table.drop()
    return remaining, _compute_group_sizes(remaining.rows, similarity)


def _assign_tiles(
    unresolved: DataFrame, group_sizes: ScratchTable, max_guest_blocks: int
) -> DataFrame:
    """Assign each node a partition (``part``) of its host group and a ``block`` within it.

    ``partners`` is the number of blocks it is compared with. A partition has at most
    ``max_guest_blocks`` guest blocks, which are numbered first. A tile is a pair of its blocks, at
    least one of which holds guests. Most groups fit in one block and form a single tile.
    """
    num_parts = F.ceil(F.col("guests") / max_guest_blocks)
    is_small = F.col("guests") + F.col("own") <= 1
    guest_blocks = F.ceil(F.col("guests") / num_parts)
    host_blocks = F.when(is_small, 0).otherwise(F.ceil(F.col("own") / num_parts))
    is_guest = is_small | (F.col("component") != F.col("host"))
    node_hash = F.xxhash64("node")
    block = F.when(is_guest, F.pmod(node_hash, guest_blocks))
    num_partners = F.when(is_guest, guest_blocks + host_blocks).otherwise(guest_blocks)
    return bounded_lookup_join(
        unresolved, group_sizes.rows, "host", group_sizes.count
    ).select(
        "node",
        "component",
        "host",
        F.pmod(F.xxhash64("node", F.lit(max_guest_blocks)), num_parts).alias("part"),
        block.otherwise(guest_blocks + F.pmod(node_hash, host_blocks)).alias("block"),
        num_partners.alias("partners"),
    )


def _link_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the nodes within each tile and return edges between the components to merge."""
    partner = F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    replicated = tiles.join(texts, "node").withColumn("partner", partner)
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    by_tile = replicated.withColumns(tile_keys).groupBy("host", "part", *tile_keys)
    return by_tile.applyInArrow(
        lambda tile: _merge_tile_components(tile, similarity), _EDGES
    )


def _merge_tile_components(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return an edge from each component to the smallest one it is connected to in the tile."""
    left_mask, right_mask = (
        tile["block"].to_numpy() == tile[side].to_numpy() for side in ("left", "right")
    )
    sets = shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    rows, columns, match_matrix = find_similar_sets(
        sets, left_mask, right_mask, similarity.threshold
    )
    components, component_indexes = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    roots = components.copy()
    for row, matches in zip(rows, match_matrix):
        linked_roots = roots[component_indexes[np.append(columns[matches], row)]]
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    changed = roots != components
    return pa.table({"high": components[changed], "low": roots[changed]})
