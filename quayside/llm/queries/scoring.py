"""Jobs that train a classifier on a subset of the documents and apply it to all of them.

``held_out`` flags the documents excluded from training, which can be used to evaluate accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus, read_texts
from quayside.llm.language import train_language_model
from quayside.llm.quality import train_quality_model
from quayside.llm.toxicity import train_toxicity_model
from quayside.llm.training import is_in_fold


def _build_score_report(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. The 0.3 threshold favors recall."""
    docs = read_texts(spark, data_dir)
    held_out = is_in_fold(5, 0)
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_score_report(model.score(docs), held_out, 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, with a decision threshold of 0.5."""
    docs = read_texts(spark, data_dir)
    held_out = is_in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_score_report(model.score(docs), held_out, 0.5)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language and its probability."""
    held_out = is_in_fold(3, 1)
    model = train_language_model(read_corpus(spark, data_dir).filter(~held_out))
    predictions = model.identify(read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
