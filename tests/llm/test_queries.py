"""Check the built-in jobs on the sample corpus against SQL, the tokenizer or held-out labels."""

import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import overlap, scoring, training_set
from tests.llm.support import tokenizer_path, split_words
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def corpus(sample_dir):
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs_pdf.merge(labels_pdf, how="left").sort_values("doc_id")


@pytest.mark.parametrize(
    "job, statement",
    [
        (overlap.substring_dedup, overlap.SUBSTRING_DEDUP_SQL),
        (overlap.near_dedup, overlap.NEAR_DEDUP_SQL),
        (overlap.decontamination, overlap.DECONTAMINATION_SQL),
    ],
    ids=["substring_dedup", "near_dedup", "decontamination"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize(
    "job, predicted, truth, accuracy",
    [
        (scoring.language_id, "lang_pred", "lang", 0.97),
        (scoring.quality_scores, "predicted", "quality", 0.95),
        (scoring.toxicity_scores, "predicted", "toxic", 0.95),
    ],
)
def test_held_out_accuracy(spark, sample_dir, corpus, job, predicted, truth, accuracy):
    result_pdf = job(spark, sample_dir).toPandas()
    assert (
        sorted(result_pdf.doc_id) == corpus.doc_id.tolist()
        and result_pdf.score.between(0, 1).all()
    )
    held_out_pdf = result_pdf[result_pdf.held_out].merge(corpus).dropna(subset=truth)
    assert (held_out_pdf[predicted] == held_out_pdf[truth]).mean() >= accuracy


def test_source_mix_meets_targets_within_tolerance(spark, sample_dir, corpus):
    plan_pdf = (
        training_set.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert plan_pdf["size"].tolist() == [len(split_words(text)) for text in corpus.text]
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    sources_pdf = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
    deviations = abs(sources_pdf.taken - sources_pdf.target)
    assert (deviations <= sources_pdf["size"] / 2).all() and deviations.median() < 5


def test_stored_tokens_match_tokenizer_output(spark, sample_dir, corpus):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    start = 0
    expected = []
    for doc_id, text in zip(corpus.doc_id, corpus.text):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows_equal(training_set.token_blocks(spark, sample_dir), expected)
