import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.decontamination import drop_contaminated, find_benchmark_overlap
from quayside.llm.suffix_arrays import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_words,
    table,
)
from tests.support import assert_rows_equal, get_physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text, items, window):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in (
        (item_id, split_normalized_words(item)) for item_id, item in items
    ):
        for start, item_start in (
            (a, b) for a in range(len(words)) for b in range(len(item))
        ):
            word_pairs = zip(words[start : start + len(item)], item[item_start:])
            length = [*(a == b for a, b in word_pairs), False].index(False)
            if length >= min(window, len(item)):
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
                longest_match = max(longest_match, length)
    return (
        len(words),
        len(hit_positions),
        longest_match,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=60))
def test_suffixes_are_sorted(text):
    suffix_array = sort_suffixes(np.array(text, np.int64), depth=len(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_matches_brute_force_with_single_or_multiple_benchmark_blocks(
    spark, block_bytes
):
    rng = random.Random(3)
    items = [(i, " ".join(random_words(rng, rng.randint(3, 25), 3))) for i in range(12)]
    items += [items[0], (0, "la " * 12), (None, "Über-all"), (20, None), (21, "?!")]
    texts = [", ".join(random_words(rng, rng.randint(0, 60), 3)) for _ in range(60)]
    texts += [
        items[5][1].upper(),
        "la " * 2000,
        "Über ALL",
        "über all",
        *EDGE_CASE_TEXTS,
    ]
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, texts),
        table(spark, items, ITEMS_SCHEMA),
        6,
        3000,
        block_bytes,
    )
    assert_rows_equal(
        overlap_df.select(
            "doc_id", "n_words", "n_hit", "longest_match", "item_ids", "contaminated"
        ),
        [
            (i, *brute_force_contamination(text, items, 6))
            for i, text in enumerate(texts)
        ],
    )


def test_finds_maximal_match_spans_without_shuffle(spark):
    docs_df = make_documents_df(spark, ["x c d e f g y a b c", "a b", "c d"])
    overlap_df = find_benchmark_overlap(
        docs_df, table(spark, [(7, "a b c d e f g h")], ITEMS_SCHEMA), window=3
    )
    assert [row.matches for row in overlap_df.collect()] == [
        [(1, 5, "7", 2), (7, 3, "7", 0)],
        [],
        [],
    ]
    assert "Exchange" not in get_physical_plan(overlap_df)


def test_preserves_uncontaminated_rows(spark):
    rows = [(1, "A secret!"), (2, "no secrets"), (2, "no secrets"), (None, None)]
    docs_df = table(spark, rows).withColumns(
        {"contaminated": F.lit(True), "n.hit": F.lit(4)}
    )
    clean_df = drop_contaminated(docs_df, table(spark, [(0, "secret")], ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df, [(*row, True, 4) for row in rows[1:]])


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), table(spark, [(0, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
