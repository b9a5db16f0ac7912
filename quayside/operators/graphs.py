"""Graph algorithms on record identifiers: hierarchy roots and connected components.

Both algorithms run to convergence, in a number of iterations that grows with the logarithm of the
longest path. Each iteration is materialized to shared storage. Large joins are salted, since one
parent or identifier can account for much of a register.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.expressions import column
from quayside.operators.joins import fixed_row_bytes, lookup_join
from quayside.sources.scratch import ScratchTable


def _bounded_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_rows: int,
    how: str = "inner",
) -> DataFrame:
    return lookup_join(
        df, lookup_df, join_keys, how, max_rows * fixed_row_bytes(lookup_df)
    )


def find_top_parents(edges_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node with the root of its hierarchy (``top_parent``) and its ``depth``.

    ``edges_df`` has one row per node, with integer ids. A node is a root if its parent is null,
    itself or not a node. Both results are null for nodes in a cycle or leading into one.

    Uses pointer jumping: each iteration moves every unresolved node to its ancestor's ancestor,
    doubling the distance covered. If an iteration resolves no nodes, the rest never reach a root.
    """
    edges_table = ScratchTable(
        edges_df.select(column(node_col), column(parent_col)).toDF("node", "up"),
        "links",
    )
    nodes_df = edges_table.rows.select(
        F.col("node").alias("up"), F.lit(True).alias("exists")
    )
    has_parent = F.isnotnull("exists") & (F.col("up") != F.col("node"))
    pointers_df = _bounded_lookup_join(
        edges_table.rows, nodes_df, ["up"], edges_table.count, "left"
    ).select(
        "node",
        F.when(has_parent, F.col("up")).otherwise(F.col("node")).alias("up"),
        has_parent.cast("long").alias("depth"),
        (~has_parent).alias("at_top"),
    )

    resolved_df, checkpoints = None, [edges_table]
    while True:
        checkpoint = ScratchTable(
            pointers_df, "ancestors", arrivals=F.count_if("at_top")
        )
        checkpoints.append(checkpoint)
        newly_resolved_df = checkpoint.rows.filter("at_top")
        pending_df = checkpoint.rows.filter("not at_top")
        resolved_df = (
            newly_resolved_df
            if resolved_df is None
            else resolved_df.union(newly_resolved_df)
        )
        if checkpoint.measures["arrivals"] in (0, checkpoint.count):
            break
        ancestors_df = resolved_df.union(pending_df).toDF(
            "up", "further", "further_depth", "ends"
        )
        pointers_df = _bounded_lookup_join(
            pending_df, ancestors_df, ["up"], edges_table.count
        ).select(
            "node",
            F.col("further").alias("up"),
            (F.col("depth") + F.col("further_depth")).alias("depth"),
            F.col("ends").alias("at_top"),
        )

    is_resolved = F.col("at_top")
    roots_df = resolved_df.union(pending_df).select(
        F.col("node").alias(node_col),
        F.when(is_resolved, F.col("up")).alias("top_parent"),
        F.when(is_resolved, F.col("depth").cast("int")).alias("depth"),
    )
    result = ScratchTable(roots_df, "top-parents")
    for checkpoint in checkpoints:
        checkpoint.drop()
    return result.rows


def _shared_identifier_edges(identifiers: ScratchTable) -> DataFrame:
    """Link each record to the smallest record id with the same identifier.

    This builds one star per identifier, which avoids generating all pairs.
    """
    join_keys = ["value", "kind"]
    shared_df = (
        identifiers.rows.groupBy(*join_keys)
        .agg(F.min("high").alias("low"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    edges_df = _bounded_lookup_join(
        identifiers.rows, shared_df.drop("records"), join_keys, identifiers.count // 2
    )
    return (
        edges_df.filter(F.col("high") != F.col("low")).select("high", "low").distinct()
    )


def _large_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Repoint each edge's ``low`` to that node's smallest neighbour, flagging changes as ``moved``."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    return _bounded_lookup_join(
        edges_df, min_neighbours_df, ["low"], max_edges, "left"
    ).select(
        "high",
        F.coalesce("lower", "low").alias("low"),
        F.isnotnull("lower").alias("moved"),
    )


def _small_star(edges_df: DataFrame, max_edges: int) -> DataFrame:
    """Link each node and its other lower neighbours to its smallest neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min_edge = F.col("low") == F.col("lowest")
    return _bounded_lookup_join(
        edges_df, min_neighbours_df, ["high"], max_edges
    ).select(
        F.when(is_min_edge, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | ~is_min_edge).alias("moved"),
    )


def contract_to_stars(edges_df: DataFrame) -> ScratchTable:
    """Rewire ``high``-``low`` edges until each points to the smallest node in its component.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). It never increases the number of edges.
    """
    current = ScratchTable(edges_df, "edges")
    while True:
        large_star_df = _large_star(current.rows.select("high", "low"), current.count)
        small_star_df = _small_star(large_star_df, current.count)
        distinct_df = small_star_df.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        previous = current
        current = ScratchTable(distinct_df, "edges", moves=F.count_if("moved"))
        previous.drop()
        if not current.measures["moves"]:
            return current


def cluster_records(
    df: DataFrame, id_col: str, identifier_cols: Sequence[str]
) -> DataFrame:
    """Cluster records that are linked, directly or transitively, by shared integer identifiers.

    Two records are linked if they have the same non-null value in the same column. Returns each
    record's id, its ``cluster_id`` (the smallest id in its cluster) and ``cluster_records``.
    """
    exploded_values = F.posexplode(F.array(*map(column, identifier_cols))).alias(
        "kind", "value"
    )
    identifiers_table = ScratchTable(
        df.select(column(id_col).alias("high"), exploded_values).filter(
            F.isnotnull("value")
        ),
        "identifiers",
    )
    stars = contract_to_stars(_shared_identifier_edges(identifiers_table))
    identifiers_table.drop()

    members_df = stars.rows.select(F.col("high").alias(id_col), "low")
    ids_df = df.select(column(id_col))
    labelled_df = _bounded_lookup_join(
        ids_df, members_df, [id_col], stars.count, "left"
    )
    clustered_df = labelled_df.withColumn(
        "cluster_id", F.coalesce("low", column(id_col))
    )
    sizes_df = stars.rows.groupBy("low").count().toDF("cluster_id", "others")
    return _bounded_lookup_join(
        clustered_df, sizes_df, ["cluster_id"], stars.count, "left"
    ).select(
        column(id_col),
        "cluster_id",
        (F.zeroifnull("others") + 1).alias("cluster_records"),
    )
