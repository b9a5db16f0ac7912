"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.folding import normalize_words
from quayside.llm.toxicity import Lexicon, LexiconMatcher, train_toxicity_model
from tests.llm.support import EDGE_CASE_TEXTS, random_text, make_documents_df, table
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "dolt", "nitwit"]


def texts(seed, count, insults=INSULTS):
    """Generate random texts, where every fourth text contains one insult per forty words."""
    rng = random.Random(seed)
    for i in range(count):
        parts = (
            random_text(rng, "th er on an in ed ou st", 40)
            for _ in range(rng.randint(3, 9))
        )
        yield " ".join(
            f"{part} {rng.choice(insults) if i % 4 == 0 else ''}" for part in parts
        )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (None, 1),
        (1, None),
        (200, 1),
    ]
    docs_df = make_documents_df(spark, [*texts(0, 200), None])
    return train_toxicity_model(docs_df, table(spark, labels, LABELS_SCHEMA))


@pytest.mark.parametrize(
    "disguised",
    [
        "DOLTS!!",
        "d01t5",
        "dоltѕ",
        "ｄｏｌｔｓ",
        "𝐝𝐨𝐥𝐭𝐬",
        "dö\u200blts",
        "do!7s$$$",
        "(dolts)",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == normalize_words("dolts")


def test_normalization_preserves_numbers():
    assert normalize_words("455 for $5!") == ["455", "for", "5"]


@pytest.mark.parametrize(
    "text, terms, stems",
    [
        ("trash, trash", 2, 0),
        ("trashy ashtrash", 0, 0),
        ("a trash can, you trash", 1, 0),
        ("tr4sh c4n", 0, 0),
        ("trash cannot talk", 1, 0),
        ("shut\nup nitwits", 0.5, 0.25),
    ],
)
def test_densities_exclude_exceptions_and_are_normalized_by_length(text, terms, stems):
    lexicon = Lexicon(
        {"Trash": 1, "shut up": 0.5}, {"nitw": 0.25, "nitwi": 0.125}, ["trash can"]
    )
    weights = LexiconMatcher(lexicon).densities(text) * (len(text.split()) + 50)
    assert weights.tolist() == pytest.approx([terms, stems])


def test_learned_lexicon_detects_obfuscated_insults_without_shuffle(spark, model):
    high_weight_terms = {
        term for term, weight in model.lexicon.terms.items() if weight > 0.9
    }
    assert high_weight_terms == set(normalize_words(" ".join(INSULTS)))
    scored_df = model.score(
        make_documents_df(spark, texts(1, 80, ["bl0ckhe@d", "DОLT", "n1tw1t!"]))
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored_df.collect()
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_long_text_is_scored_without_truncation(spark, model):
    benign_text = "other " * 100_000
    docs_df = make_documents_df(
        spark, ["dolt " + benign_text, benign_text + "dolt " * 3000]
    )
    single_insult_row, many_insults_row = model.score(docs_df).collect()
    assert single_insult_row.score < 0.5 < many_insults_row.score


def test_score_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "score", F.lit("old")
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_training_without_labels_uses_only_known_terms(spark):
    docs_df = make_documents_df(spark, ["you dolt", "hello"])
    model = train_toxicity_model(
        docs_df, table(spark, [], LABELS_SCHEMA), known=Lexicon({"dolt": 1})
    )
    assert [row.score for row in model.score(docs_df).collect()] == [0.5, 0]
