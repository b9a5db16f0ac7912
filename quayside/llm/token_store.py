"""Store a corpus as one stream of token ids in patched frame-of-reference (PFOR) blocks.

Documents are ordered by ascending ``doc_id``, each followed by an end token. The stream is range
partitioned by ``doc_id`` into *shards*, which are split into *segments* of a few megabytes of text::

    <path>/segments/   one row per segment: its blocks (see ``pfor``), the index of block starts,
                       its documents' ids and lengths, and its offset in the shard
    <path>/shards/     one row per shard: its start offset in the stream

The rows are stored as uncompressed Parquet, so Spark's commit protocol handles task failures on any
storage. ``shards`` is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm import pfor
from quayside.llm.batches import (
    BATCH_BYTES,
    binary_array,
    map_batches,
    lengths_to_offsets,
    rebatch,
)
from quayside.llm.id_ranges import IdRanges
from quayside.llm.rows import BLOB_OPTIONS, bounded_lookup_join, shuffle_partitions
from quayside.llm.tokenizing import BatchEncoder, load_tokenizer
from quayside.sources import filesystem
from quayside.sources.tables import read_parquet

_SEGMENTS_SCHEMA = """
    shard int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    block_starts array<int>, blocks binary"""
_SHARDS_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_token_id: int,
    special_as_text: bool = False,
    percentile: float = 90,
    shards: int | None = None,
    segment_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize each ``text`` without truncation and write a new store. Shuffles the texts once.

    ``tokenizer_file`` is only read on the driver. ``percentile`` determines the blocks' bit widths.
    ``shards`` defaults to about the number of shuffle partitions.

    A null or empty text produces only the end token, and a text is never split across segments.
    Rows with duplicate ids are all written, ordered by text within a shard, and null ids come
    last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    # Broadcast so each worker loads the tokenizer only once, since every load leaks memory.
    tokenizer = spark.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENTS_SCHEMA))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode one partition, which holds one shard, into segments."""
        encoder, offset = None, 0
        for batch in rebatch(batches, segment_bytes):
            encoder = encoder or BatchEncoder(*tokenizer.value, special_as_text)
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_token_id)
            blocks, block_starts = pfor.encode(ids, percentile)
            doc_fields = batch["doc_id"].to_pylist(), np.diff(doc_offsets) + 1
            row = (
                batch["shard"][0],
                offset,
                len(ids),
                *doc_fields,
                block_starts.astype(np.int32),
                blocks,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)
            offset += len(ids)

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    id_ranges = IdRanges.of(texts_df, shards or shuffle_partitions(spark))
    sorted_df = (
        texts_df.withColumn("shard", id_ranges.index(F.col("doc_id")))
        .repartitionById(id_ranges.count, "shard")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = map_batches(sorted_df, encode_segments, _SEGMENTS_SCHEMA).write.options(
        **BLOB_OPTIONS
    )
    writer.parquet(filesystem.join(path, "segments"))

    shard_sizes = (
        _read_segments(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        filesystem.join(path, "shards")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the last of which is the end token id.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            ids = pfor.decode(
                segment["blocks"].as_py(), segment["block_starts"].values.to_numpy()
            )
            lengths = segment["doc_tokens"].values
            doc_offsets = lengths_to_offsets(lengths.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + doc_offsets[:-1],
                    "n_tokens": lengths,
                    "ids": binary_array(
                        ids.astype("<u4", copy=False), doc_offsets
                    ).cast(pa.binary()),
                }
            )

    return map_batches(
        _read_segments_with_starts(spark, path), decode_documents, _DOCUMENTS_SCHEMA
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens in ``[start, end)``, as one row of ``start`` and ``ids`` per segment.

    Uses the index of block starts to decode only the blocks that overlap the range.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            segment_start = segment["start"].as_py()
            first = max(start - segment_start, 0)
            last = min(end - segment_start, segment["n_tokens"].as_py()) - 1
            block_slice = slice(
                first // pfor.BLOCK_VALUES, last // pfor.BLOCK_VALUES + 1
            )
            block_starts = segment["block_starts"].values.to_numpy()[block_slice]
            ids = pfor.decode(segment["blocks"].as_py(), block_starts)[
                first % pfor.BLOCK_VALUES :
            ]
            ids_in_range = ids[: last + 1 - first].astype(np.int64)
            yield pa.record_batch(
                {"start": [segment_start + first], "ids": [ids_in_range]}
            )

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    overlapping_df = _read_segments_with_starts(spark, path).where(
        F.greatest("start", F.lit(start)) < overlap_end
    )
    return map_batches(overlapping_df, decode_range, "start long, ids array<long>")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, _SEGMENTS_SCHEMA, filesystem.join(path, "segments"))


def _read_segments_with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add each one's ``start`` offset in the stream."""
    shards_df = read_parquet(spark, _SHARDS_SCHEMA, filesystem.join(path, "shards"))
    joined_df = bounded_lookup_join(
        _read_segments(spark, path), shards_df, "shard", shards_df.count()
    )
    return joined_df.withColumn("start", F.col("shard_start") + F.col("offset"))
