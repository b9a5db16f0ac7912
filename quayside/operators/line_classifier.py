"""Predict a line's table from its text alone, to route misfiled or unlabelled lines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.functions.padding import is_blank
from quayside.operators.records import with_column_once
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import ScratchTable

# Each field is reduced to a token that is stable across records: an uppercase code, the prefix and
# length of an identifier, or the shape of a date, an amount or free text. This is written in SQL
# so that it is saved with the model.
_FIELDS_SQL = r"split(replace(replace(line_text, '|', ';'), '\t', ';'), ';')"
_UNPADDED_SQL = "ltrim('0 +\"', field)"
_TOKEN_SQL = """
CASE WHEN text >= 'a' THEN 'text'
    WHEN text >= 'A' THEN if(octet_length(text) > 16, 'text', text)
    WHEN contains(text, ',') OR contains(text, '.') THEN 'amount ' || octet_length(text)
    WHEN octet_length(text) < 7 THEN 'number ' || octet_length(text)
    ELSE left(text, 2) || ' ' || octet_length(text) END"""
_TOKENS_SQL = f"transform(transform({_FIELDS_SQL}, field -> {_UNPADDED_SQL}), text -> {_TOKEN_SQL})"

TOKEN_BUCKETS = 2**14
SMOOTHING = 0.001


def line_tokens() -> Column:
    """Return an array with one token per field of ``line_text``."""
    return F.expr(_TOKENS_SQL)


def get_labelled_lines(archive: LandingArchive) -> DataFrame:
    """Return the non-blank lines of all data files, labelled with their folder's table."""
    lines_df = archive.lines_of(archive.data_files.select("file_id", "table_name"))
    return lines_df.filter(~is_blank("line_text"))


def train_line_classifier(lines_df: DataFrame) -> PipelineModel:
    """Train a naive Bayes model that predicts ``table_name`` from ``line_text``.

    The model only needs token frequencies per table, so it is fitted on counts aggregated in one
    scan. A misfiled file has little effect on it, and its size depends only on the number of
    tables.
    """
    fields_df = lines_df.selectExpr("table_name", f"explode({_FIELDS_SQL}) AS field")
    tokens_df = with_column_once(fields_df, "text", F.expr(_UNPADDED_SQL)).withColumn(
        "token", F.expr(_TOKEN_SQL)
    )
    token_counts = ScratchTable(
        tokens_df.groupBy("table_name", "token").count(), "token-counts"
    )
    if not token_counts.count:
        raise QuaysideError("there are no lines to learn from")

    label_indexer = StringIndexer(inputCol="table_name", outputCol="label").fit(
        token_counts.rows
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=TOKEN_BUCKETS
    )
    training_df = label_indexer.transform(token_counts.rows).withColumn(
        "tokens", F.array("token")
    )
    naive_bayes = NaiveBayes(
        smoothing=SMOOTHING, weightCol="count", rawPredictionCol="", probabilityCol=""
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {_TOKENS_SQL} AS tokens FROM __THIS__"),
        hashing_tf,
        naive_bayes.fit(hashing_tf.transform(training_df)),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_table",
            labels=label_indexer.labels,
        ),
    ]
    token_counts.drop()
    return PipelineModel(stages)


def predict_tables(model: PipelineModel, lines_df: DataFrame) -> DataFrame:
    """Add ``predicted_table`` to any DataFrame with a ``line_text`` column, without a shuffle."""
    return model.transform(lines_df).select(*lines_df.columns, "predicted_table")
