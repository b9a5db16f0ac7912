"""Row keys for documents, and helpers to join, filter and replicate document rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.expressions import column
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import ScratchTable

# Parquet options for already compressed rows of about a megabyte. With the defaults, readers and
# writers would buffer hundreds of such rows at once.
BLOB_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Maximum in-memory size of a lookup table value: a row key, a 128-bit digest or a number.
_VALUE_BYTES = {"struct": 48, "binary": 24}
_NUMBER_BYTES = 8

_COPY_BATCH_SIZE = 1024


class BlobTable(ScratchTable):
    """An intermediate table of large binary values."""

    write_options = BLOB_OPTIONS


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(*content_cols: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, usable even with null or duplicate ids.

    Keys sort by ``doc_id``, nulls last. Rows share a key only if both their id and their hash of
    ``content_cols`` match.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols, *map(F.isnull, content_cols)).alias("content"),
    )


def bounded_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join to a lookup of at most ``max_rows`` fixed-width rows: broadcast if small, else salt."""
    widths = (
        _VALUE_BYTES.get(field.dataType.typeName(), _NUMBER_BYTES)
        for field in lookup_df.schema
    )
    return lookup_join(
        df, lookup_df, [key], how, max_rows * (_NUMBER_BYTES + sum(widths))
    )


def filter_by_computed_columns(
    docs: DataFrame, add_columns: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns that ``add_columns`` derives from ``text``, keeping the input columns."""
    other_cols = [name for name in docs.columns if name != "text"]
    computed_df = add_columns(
        docs.select("text", F.struct(*map(column, other_cols)).alias("others"))
    )
    restored_cols = {name: F.col("others")[name].alias(name) for name in other_cols}
    return computed_df.filter(condition).select(
        *(restored_cols.get(name, name) for name in docs.columns)
    )


def replicate_documents(
    docs: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate or drop documents according to ``copy_counts``, preserving all columns.

    ``copy_counts`` has one row per ``key``: ``rows`` is the number of input rows with that key, and
    ``copies`` the total number of output rows. Documents with no matching key are left unchanged.
    """
    changes = ScratchTable(
        copy_counts.filter("copies != rows").select("key", "rows", "copies"),
        "copies",
        ambiguous=F.count_if(F.expr("rows > 1 AND copies > 0")),
    )
    keyed_df = docs.select(key.alias("key"), F.struct("*").alias("document"))
    joined_df = bounded_lookup_join(
        keyed_df, changes.rows, "key", changes.count, "left"
    )
    source_df = joined_df.filter("rows IS NULL OR rows = 1")
    if changes.measures["ambiguous"]:
        # Deduplicate by key, then generate the copies in bounded batches to avoid skew.
        batch_starts = F.sequence(
            F.lit(0), F.col("copies") - 1, F.lit(_COPY_BATCH_SIZE)
        )
        batches_df = (
            joined_df.filter("rows > 1 AND copies > 0")
            .dropDuplicates(["key"])
            .withColumn("first", F.explode(batch_starts))
            .repartition(shuffle_partitions(docs.sparkSession), "key", "first")
            .withColumn(
                "copies",
                F.least(F.col("copies") - F.col("first"), F.lit(_COPY_BATCH_SIZE)),
            )
        )
        source_df = source_df.unionByName(batches_df.drop("first"))
    num_copies = F.coalesce("copies", F.lit(1)).cast("int")
    return source_df.select(
        "document", F.explode(F.array_repeat(F.lit(0), num_copies))
    ).select("document.*")
