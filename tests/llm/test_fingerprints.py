import random
import statistics

import pytest
from pyspark.sql import functions as F

from quayside.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_words, table
from tests.support import get_physical_plan


def compute_similarities(spark, pairs, fingerprinter):
    left, right = (fingerprinter.fingerprint(F.col(name)) for name in "ab")
    pairs_df = table(spark, pairs, "a string, b string")
    return [
        row[0] for row in pairs_df.select(fingerprinter.likeness(left, right)).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("size", [4, 40, 2000])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, size, bits):
    rng = random.Random(size)
    # Each text in a pair has three quarters of the words, giving a Jaccard similarity of 0.5.
    word_lists = [random_words(rng, size) for _ in range(60)]
    pairs = [
        (" ".join(words[size // 4 :]), " ".join(words[: -size // 4]))
        for words in word_lists
    ]
    estimates = compute_similarities(
        spark, pairs, Fingerprinter(shingle_words=1, bits=bits)
    )
    assert statistics.mean(estimates) == pytest.approx(0.5, abs=0.025)
    assert statistics.stdev(estimates) < 0.08


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"a{i}", f"b{i}") for i in range(100)] + [
        ("", "a"),
        ("a b c d e", "e d c b a"),
    ]
    estimates = compute_similarities(spark, pairs, Fingerprinter())
    assert min(estimates) == 0 and max(estimates) < 0.08


def test_weights_start_and_end_of_long_text_equally(spark):
    words = random_words(random.Random(0), 150_000)
    pair = " ".join(words[:100_000]), " ".join(words[:50_000] + words[100_000:])
    assert compute_similarities(spark, [pair], Fingerprinter()) == [
        pytest.approx(1 / 3, abs=0.1)
    ]


def test_handles_edge_case_and_duplicate_texts(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "12\n34 "]]
    docs_df = with_fingerprints(table(spark, rows).withColumn("fingerprint", F.lit(0)))
    assert "Python" not in get_physical_plan(
        docs_df
    ) and "Exchange" not in get_physical_plan(docs_df)
    distinct_rows = {
        tuple(row)
        for row in docs_df.select("text", as_hex(F.col("fingerprint"))).collect()
    }
    by_text = dict(distinct_rows)
    assert len(distinct_rows) == len(by_text) and {
        len(value) for value in by_text.values()
    } == {256}
    assert by_text[None] == by_text[""] == by_text[" \t\r\n"] != by_text["\x00"]
    assert by_text["12 34"] == by_text["12\n34 "]
    assert set(
        compute_similarities(
            spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), Fingerprinter()
        )
    ) == {1.0}


def test_empty_table(spark):
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
