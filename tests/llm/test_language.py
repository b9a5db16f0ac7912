import random

import pytest
from pyspark.sql import functions as F

from quayside.llm.language import filter_by_language, train_language_model
from tests.llm.support import random_text, make_documents_df, table
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with real language codes. Related languages differ in only a few syllables.
SYLLABLES = {
    "es": "la de co ra men ta ción ñe",
    "pt": "la de co ra men ta ção nhe",
    "it": "la de co ra men ta zio gne",
    "de": "sch en er ung ei ach ver",
    "xx": "ка ми ло ры жу",
}


def make_corpus(seed, docs_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (i, random_text(rng, SYLLABLES[lang], 25), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "es"), (1, "", "de"), (1, "unlabelled", None)]
    return train_language_model(
        table(spark, make_corpus(0, 30) + edge_case_rows, SCHEMA)
    )


def test_classifiers_compare_only_families_and_languages_within_a_family(model):
    assert model.choices[0].options == (("de",), ("es", "it", "pt"), ("xx",))
    assert model.weights.shape[1] == 3 + 3


def test_identifies_unseen_texts_without_shuffle(spark, model):
    predictions_df = model.identify(table(spark, make_corpus(1, 40), SCHEMA))
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(2)
    text = random_text(rng, SYLLABLES["de"], 5000) + random_text(
        rng, SYLLABLES["pt"], 100_000
    )
    assert model.identify(make_documents_df(spark, [text])).first().lang_pred == "pt"


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "12 ?! ² 😀"),
        (3, "SCHUNG VERACH"),
        (3, "SCHUNG VERACH"),
    ]
    docs_df = table(spark, rows).withColumn("score", F.lit("mine"))
    predictions = model.identify(docs_df).collect()
    assert [(row.lang_pred, row.score) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert_rows_equal(
        filter_by_language(docs_df, model), [(*row, "mine") for row in rows[3:]]
    )
    assert filter_by_language(docs_df, model, languages=["es"]).count() == 0


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "a", "en")], ("en", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train_language_model(table(spark, rows, SCHEMA))
    assert model.identify(make_documents_df(spark, ["word"])).first()[2:] == expected
    assert model.identify(make_documents_df(spark, [])).collect() == []
