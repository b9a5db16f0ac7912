import itertools
import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import near_duplicates
from quayside.llm.loners import find_isolated_nodes
from quayside.llm.minhash import CirculantMinHash, find_similar_sets
from quayside.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_words,
    table,
    split_words,
)
from tests.support import assert_rows_equal


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_clusters(texts, shingle_size):
    sets = [shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if value == high else value for value in component_ids]
    return [
        (i, len(sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(sets))
    ]


def apply_random_edits(rng, words, num_edits, vocabulary_size):
    words = list(words)
    for position in rng.sample(range(0, len(words), 8), num_edits):
        words[position] = f"edit{rng.randrange(vocabulary_size)}"
    return words


def test_matches_brute_force_on_large_buckets_chains_and_borderline_pairs(spark):
    rng = random.Random(1)
    # Variants of a base text not in the corpus: most pairs share an LSH bucket, but few match.
    base_words = random_words(rng, 80)
    texts = [
        apply_random_edits(rng, base_words, rng.randint(3, 8), 8) for _ in range(250)
    ]
    chain = random_words(rng, 400)
    texts += [chain[start : start + 60] for start in range(0, 300, 5)]
    # Sharing 8 of 10 shingles meets the similarity threshold; 79 of 100 does not.
    short_words = random_words(rng, 11)
    long_words = random_words(rng, 101)
    texts += [short_words, short_words[:9], long_words, long_words[:80]]
    huge_doc_words = random_words(rng, 40_000)
    texts = [
        " ".join(words) for words in (*texts, huge_doc_words, huge_doc_words[3000:])
    ]
    texts += [
        "One",
        "oNE",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:5] * 4,
    ]
    rng.shuffle(texts)

    similarity = Similarity(shingle_words=2, tile_bytes=40_000)
    expected = brute_force_clusters(texts, 2)
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, texts), similarity), expected
    )
    assert 30 < sum(is_representative for *_, is_representative in expected) < 250


def test_skips_pairwise_comparison_of_pages_sharing_a_template(spark, monkeypatch):
    rng = random.Random(3)
    template = random_words(rng, 100)
    pages = [template + random_words(rng, 30) for _ in range(400)]
    near_duplicate_pages = [[*page, "more"] for page in pages[:40]]
    texts = [" ".join(words) for words in pages + near_duplicate_pages]

    partner_counts = []
    original_link_in_tiles = near_duplicates._link_in_tiles

    def spy_link_in_tiles(tiles_df, *args):
        partner_counts.append(tiles_df.agg(F.sum("partners")).first()[0])
        return original_link_in_tiles(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_in_tiles", spy_link_in_tiles)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), Similarity(tile_bytes=20_000)
    )
    assert_rows_equal(groups_df, brute_force_clusters(texts, 5))
    assert sum(partner_counts) < len(texts)


def test_node_that_can_exactly_meet_threshold_is_not_isolated(spark):
    # In candidate group 1, nodes 0 and 1 share 8 of 10 words. In group 2, the nodes share 7 of 9.
    # In group 3, nodes 5 and 6 are similar but already belong to the same connected component.
    nodes = [
        (1, 0, "a b c d e f g h x0"),
        (1, 1, "a b c d e f g h x1"),
        (1, 2, "a b c d e f g h x2 y2"),
        (2, 3, "i j k l m n o x3"),
        (2, 4, "i j k l m n o x4"),
        (3, 5, "p q r s t"),
        (3, 5, "p q r s t u"),
        (3, 7, "p q v w"),
    ]
    rows = [(node, *rest) for node, rest in enumerate(nodes)]
    candidates_df = table(
        spark, rows, "node long, host long, component long, text string"
    )
    isolated = find_isolated_nodes(
        candidates_df.drop("text"),
        candidates_df.select("node", "text"),
        1,
        Fraction(4, 5),
    )
    assert_rows_equal(isolated.rows, [(1, 2), (2, 3), (2, 4), (3, 5), (3, 6), (3, 7)])


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (5, "c d"),
        (None, "e f"),
        (9, None),
        (9, None),
    ]
    docs_df = table(spark, rows).withColumns(
        {name: F.lit(1) for name in ("key", "rows", "copies")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, "a b"), (5, "c d"), (None, "e f"), (9, None), (9, None)]
    assert_rows_equal(deduplicated_df, [(*row, 1, 1, 1) for row in expected])


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(bands=42, band_rows=6, seed=0)
    hashes = np.random.default_rng(0).integers(0, 2**64, (50, 1000), np.uint64)
    agreement = [
        minhash.signature(row[:800]) == minhash.signature(row[200:]) for row in hashes
    ]
    assert abs(np.mean(agreement) - 0.6) < 0.02


def test_find_similar_sets_matches_exact_jaccard():
    rng = random.Random(2)
    sets = [rng.sample(range(5000), rng.randint(3500, 4900)) for _ in range(12)] + [
        [-1, 7]
    ]
    left_mask = np.arange(len(sets)) % 2 == 0
    rows, columns, is_similar = find_similar_sets(
        sets, left_mask, ~left_mask, Fraction(4, 5)
    )
    expected = {
        (a, b)
        for a, b in itertools.product(
            np.flatnonzero(left_mask), np.flatnonzero(~left_mask)
        )
        if 5 * len({*sets[a]} & {*sets[b]}) >= 4 * len({*sets[a], *sets[b]})
    }
    assert (
        {(rows[a], columns[b]) for a, b in np.argwhere(is_similar)} == expected != set()
    )
