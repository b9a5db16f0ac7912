import collections
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm import cube
from quayside.llm.mixing import Mixture, mix_documents, plan_mix
from tests.llm.support import table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(120)
    sizes = np.append(rng.integers(0, 900, 100), [50] * 20)
    trials = np.array(
        [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(1000)]
    )
    assert np.allclose(trials @ sizes, probabilities @ sizes)
    assert np.allclose(trials.sum(axis=1), probabilities.sum())
    assert cube.is_undecided(trials).sum(axis=1).max() <= cube.MAX_LANDING_UNITS
    assert abs(trials.mean(axis=0) - probabilities).max() < 0.06


def test_landing_phase_picks_rounding_closest_to_totals():
    rounded = cube.run_landing_phase(
        np.array([0.5, 0.5, 0.5, 1.0]), np.array([10, 21, 29, 7])
    )
    assert rounded @ [10, 21, 29, 7] in (36, 38)


def test_redistributes_excess_budget_from_capped_sources():
    mixture = Mixture((5, 2, 1), budget=Fraction(3, 2), max_copies=2)
    # With a 1500-word budget, B (weight 5) is capped at 20, then a (2) at 180 and null (5) at 800.
    sizes = {None: 400, "a": 90, "B": 10, "c": 500}
    assert mixture.targets(sizes) == {"B": 20, "a": 180, None: 800, "c": 500}
    assert Mixture({"a": 1}, Fraction(1, 20)).targets(sizes) == {
        "a": 50,
        "B": 0,
        "c": 0,
        None: 0,
    }


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 1500 + ["small"] * 60 + [None] * 300
    rows = [(i, "w " * rng.randint(0, 200), source) for i, source in enumerate(sources)]
    mixture = Mixture({"hot": 5, "small": 3, None: 2}, max_copies=2, block_documents=64)
    plan = plan_mix(table(spark, rows, SCHEMA), mixture).collect()
    assert_rows_equal(
        plan_mix(table(spark, rows[::-1], SCHEMA).repartition(5), mixture), plan
    )

    assert sorted(row.doc_id for row in plan) == list(range(len(rows)))
    for source, expected_copies in (("hot", {0, 1}), ("small", {2}), (None, {1, 2})):
        source_rows = [row for row in plan if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert {row.copies for row in source_rows} == expected_copies
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < 10
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 2
        )


def test_mixes_edge_case_rows_and_preserves_input_columns(spark):
    rows = [(1, "a b", "half")] * 10
    rows += [(None, "w " * 50_000, None), (2, None, None), (3, "", "void")]
    docs_df = table(spark, rows, SCHEMA).withColumns(
        {"copies": F.lit(9), "key": F.lit(9)}
    )
    mixture = Mixture(
        {"half": 1, None: 10**6, "void": 1}, Fraction(100_010, 50_020), max_copies=2
    )
    mixed_df = mix_documents(docs_df, mixture)
    assert mixed_df.columns == docs_df.columns
    counts = collections.Counter((row.doc_id, row.copies) for row in mixed_df.collect())
    assert counts == {(1, 9): 5, (None, 9): 2, (2, 9): 2}


def test_duplicate_rows_spanning_many_blocks_meet_exact_target(spark):
    docs_df = table(spark, [(None, "a b", "s")] * 2000, SCHEMA)
    mixture = Mixture([1], Fraction(5, 4), max_copies=2, block_documents=100)
    assert mix_documents(docs_df, mixture).count() == 2500


def test_empty_table(spark):
    assert plan_mix(table(spark, [], SCHEMA), Mixture([1])).collect() == []


def test_raises_when_max_sources_is_exceeded(spark):
    docs_df = table(spark, [(i, "a", str(i)) for i in range(3)], SCHEMA)
    with pytest.raises(QuaysideError, match="max_sources"):
        plan_mix(docs_df, Mixture([1], max_sources=2))
