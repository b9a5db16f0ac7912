"""Five-stage pipeline that turns a raw corpus into a tokenized training mix.

Each stage takes the previous stage's documents, plus the corpus directory for reading other tables.
Every stage except the last preserves the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.corpus import read_corpus
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.language import filter_by_language, train_language_model
from quayside.llm.mixing import mix_documents
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.queries.training_set import MIXTURE, store_tokens
from quayside.sources.scratch import ScratchTable, cleaned_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a probability above 0.5 of being in one of the corpus's languages.

    The model is trained on rows labeled with ``lang`` and applied to all rows. Texts that are null
    or contain no letters are dropped. If no row is labeled, the result is empty.
    """
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their 5-word shingles, which includes exact
    duplicates. Texts with no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Rows are checked independently. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so every source, including null, meets its target."""
    return mix_documents(docs, MIXTURE)


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all rows, even duplicate or empty ones, and return their locations."""
    return store_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_blocks", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token store to the new directory ``output``.

    Intermediate results are materialized as Parquet under ``spark.checkpoint.dir`` and deleted once
    the store is complete. An empty input table produces an empty store.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with cleaned_up():
        for name, stage in filter_stages:
            docs = ScratchTable(stage(spark, docs, sf_dir), name).rows
        return final_stage(spark, docs, sf_dir, output)
