"""Test hierarchy resolution and record clustering against pure-Python reference implementations."""

import collections
import random

import pytest

from quayside.operators.graphs import cluster_records, find_top_parents
from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.sources.tables import create_small_df
from tests.support import assert_rows_equal, settings


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    with settings(
        spark, {BROADCAST_BYTES_SETTING: "-1"} if request.param == "salted" else {}
    ):
        yield


def reference_find_root(parents, start):
    node, depth = start, 0
    while parents[node] in parents and parents[node] != node:
        node, depth = parents[node], depth + 1
        if depth > len(parents):
            return start, None, None
    return start, node, depth


def reference_clusters(records):
    labels = {record[0]: record[0] for record in records}
    groups = collections.defaultdict(list)
    for record_id, *values in records:
        for identifier in enumerate(values):
            if identifier[1] is not None:
                groups[identifier].append(record_id)
    while any(
        len({labels[record_id] for record_id in group}) > 1 for group in groups.values()
    ):
        for group in groups.values():
            labels.update(
                dict.fromkeys(group, min(labels[record_id] for record_id in group))
            )
    sizes = collections.Counter(labels.values())
    return [(record_id, label, sizes[label]) for record_id, label in labels.items()]


def run_top_parents(spark, parents):
    return find_top_parents(
        create_small_df(spark, parents.items(), "id long, parent long"), "id", "parent"
    )


def run_cluster_records(spark, records):
    return cluster_records(
        create_small_df(spark, records, "id long, a long, b long"), "id", ["a", "b"]
    )


def test_top_parents_with_long_chains_high_fanout_and_cycles(spark, either_join):
    chain = {node: node - 1 for node in range(1, 258)}
    fanout = dict.fromkeys(range(1_000, 1_200), 5)
    cycles = {-1: -2, -2: -1, -3: -4, -4: -5, -5: -3, -6: -3, -7: -7, -8: -7, -9: None}
    parents = chain | fanout | cycles
    assert_rows_equal(
        run_top_parents(spark, parents),
        [reference_find_root(parents, node) for node in parents],
    )


@pytest.mark.parametrize("parents", [{}, {1: 2, 2: 1}, {1: None}])
def test_top_parents_with_degenerate_hierarchies(spark, parents):
    assert_rows_equal(
        run_top_parents(spark, parents),
        [reference_find_root(parents, node) for node in parents],
    )


def test_clusters_with_long_chains_and_skewed_identifiers(spark, either_join):
    rng = random.Random(2)
    shuffled_ids = rng.sample(range(1_000, 2_000), 200)
    records = [(i, i // 2, (i + 1) // 2) for i in range(200)]
    records += [
        (record_id, 500 + i // 2, 500 + (i + 1) // 2)
        for i, record_id in enumerate(shuffled_ids)
    ]
    records += [(-i, 9_999, None) for i in range(1, 300)]
    records += [
        (3_000 + i, *(-rng.randrange(1, 150) for _ in "ab")) for i in range(150)
    ]
    records += [(5_000, None, None), (5_001, None, None), (5_002, 7_000, 9_999)]
    assert_rows_equal(run_cluster_records(spark, records), reference_clusters(records))


@pytest.mark.parametrize("records", [[], [(1, 1, 2), (2, 2, 1)]])
def test_clusters_without_shared_identifiers(spark, records):
    assert_rows_equal(run_cluster_records(spark, records), reference_clusters(records))
