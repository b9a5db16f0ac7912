"""Jobs that prepare training data from documents: source mixing and tokenization."""

from __future__ import annotations

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.corpus import read_corpus
from quayside.llm.mixing import Mixture, plan_mix
from quayside.llm.token_store import read_tokens, write_tokens
from quayside.sources.scratch import new_scratch_path

MIXTURE = Mixture(weights=(5, 2, 1), budget=Fraction(3, 2), max_copies=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_corpus(spark, data_dir), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``, and ``tokenizer_dir`` to
    the ``TOKENIZER_DIR`` environment variable.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise QuaysideError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    store_path = output or new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, store_path, Path(tokenizer_dir, TOKENIZER_FILE), END_TOKEN_ID)
    tokens_df = read_tokens(docs.sparkSession, store_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run :func:`store_tokens` on the whole corpus."""
    return store_tokens(read_corpus(spark, data_dir), output)
