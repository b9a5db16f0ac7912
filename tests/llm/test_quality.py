import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.quality import train_quality_model
from tests.llm.support import EDGE_CASE_TEXTS, random_text, make_documents_df, table
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"
# Both classes are equally compressible, so only the compression dictionaries can separate them.
SYLLABLES = ["zx qv kj wp zq vk jx pw", "th er on an in ed ou st"]


def texts(seed, count):
    rng = random.Random(seed)
    return [
        random_text(rng, SYLLABLES[i % 2], rng.randint(20, 400)) for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, i % 2) for i in range(200)] + [
        (None, 1),
        (3, None),
        (3, 1),
        (200, 0),
        (999, 1),
    ]
    docs_df = make_documents_df(spark, [*texts(0, 200), None])
    return train_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), dictionary_bytes=4096
    )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    scored_df = model.score(make_documents_df(spark, texts(1, 100)))
    assert all(abs(row.score - row.doc_id % 2) < 0.2 for row in scored_df.collect())
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    text = random_text(rng, SYLLABLES[1], 5000) + random_text(
        rng, SYLLABLES[0], 200_000
    )
    assert model.score(make_documents_df(spark, [text])).first().score < 0.2


def test_scores_edge_case_rows(spark, model):
    docs_df = table(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "score", F.lit("old")
    )
    scores = [row.score for row in model.score(docs_df).collect()]
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, ["some text"])
    assert (
        train_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .first()
        .score
        == 0.5
    )
