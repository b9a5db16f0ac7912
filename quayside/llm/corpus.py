"""Readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet``.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns.
- ``labels``: ``doc_id`` and binary ``quality`` and ``toxic`` labels for a subset of the documents.
- ``benchmark``: ``item_id`` and ``text`` of the items that must be excluded from training.
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import filesystem
from quayside.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(filesystem.literal(table_path(data_dir, name)))


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the ``doc_id`` and ``text`` columns of the documents table."""
    return read_corpus(spark, data_dir).select("doc_id", "text")
