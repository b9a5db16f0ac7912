import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    table,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def brute_force_deduplicate(texts, window):
    word_lists = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in word_lists
    ]
    counts = collections.Counter(itertools.chain.from_iterable(ngrams_by_doc))
    for doc_id, (words, ngrams) in enumerate(zip(word_lists, ngrams_by_doc)):
        removed = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


@pytest.mark.parametrize("window", [1, 6, 35])
def test_matches_brute_force_across_many_chunks_and_buckets(spark, window):
    rng = random.Random(window)
    passages = [random_words(rng, length) for length in (5, 17, 18, 34, 35, 36, 90)]
    texts = [
        " ".join(random_words(rng, 9) + rng.choice(passages) + random_words(rng, 3))
        for _ in range(150)
    ]
    texts += [" ".join(random_words(rng, 400, vocabulary=2)) for _ in range(10)]
    texts += [
        " ".join(random_words(rng, 30_000) + passages[-1]),
        "la " * 35,
        "lo\n" * 36,
    ]
    texts += EDGE_CASE_TEXTS
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts),
        window,
        shortest_level=3,
        chunk_bytes=2000,
        bucket_windows=300,
    )
    actual_df = cleaned_df.select("doc_id", "n_words", "n_removed", "kept_text")
    assert_rows_equal(actual_df, brute_force_deduplicate(texts, window))


def test_windows_do_not_cross_document_boundaries(spark):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, ["a b", "c d", "a b c d"]), window=3
    )
    assert_rows_equal(
        cleaned_df.select("kept_text"), [("a b",), ("c d",), ("a b c d",)]
    )


def test_preserves_null_and_duplicate_ids_and_extra_columns(spark):
    rows = [(None, "x a b c y a b c"), (7, "p q r"), (7, "p q r"), (7, "a b z")]
    conflicting_columns = ("chunk", "rows", "n_words", "a.b")
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("mine"))
    )
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    spans = F.col("removed_spans").cast("string")
    assert_rows_equal(
        cleaned_df.select("doc_id", "chunk", "n_words", spans, "kept_text"),
        [
            (None, "mine", 8, "[{1, 3}, {5, 3}]", "x y"),
            (7, "mine", 3, "[{0, 3}]", ""),
            (7, "mine", 3, "[{0, 3}]", ""),
            (7, "mine", 3, "[]", "a b z"),
        ],
    )


def test_reuses_text_shuffle_across_levels(spark):
    cleaned_df = remove_repeated_passages(make_documents_df(spark, ["la " * 40]))
    assert cleaned_df.collect()[0].n_removed == 40
    assert get_physical_plan(cleaned_df).count("ReusedExchange") == 2


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
