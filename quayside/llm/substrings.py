"""Substring deduplication: remove passages that occur more than once in a corpus.

A window of words can only be repeated if both its halves are. Short windows are therefore counted
first, and only the repeated ones are doubled in length, until the full length is reached or no
candidates remain. For 35 words the levels are 9, 18 and 35.

Documents are serialized into compressed chunks of a few megabytes, which are stored once and
shuffled once. At each level a chunk sends its candidate hashes to buckets, as one packed array per
bucket (a request), and each bucket returns the hashes it saw at least twice (a response). A chunk
sends a hash at most twice and a bucket stores it only once, so even a passage repeated throughout
the corpus causes no skew.

Lower levels use 32-bit hashes, since a collision there only adds a false candidate. At the last
level, windows are considered equal if they share a bucket and an additional 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.batches import (
    append_columns,
    binary_array,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
    rebatch,
    run_start_mask,
    struct_list_array,
)
from quayside.llm.rows import BlobTable
from quayside.llm.words import Words, doubling_lengths, mix64, window_hashes

_ADDED_COLUMNS_SCHEMA = """
    n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>,
    kept_text string"""
_CHUNKS_SCHEMA = "rows binary, words long"
_REQUESTS_SCHEMA = "bucket long, hashes binary, chunk long"
_RESPONSES_SCHEMA = "chunk long, hashes binary"
# Sentinel chunk id for a repeated hash that has been reported to every chunk that sent it so far.
_RESPONSE_MARKER = -1
# Chunks are written to disk twice (stored and shuffled), so favor compression ratio over speed.
_COMPRESSION_LEVEL = 6


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    shortest_level: int = 8,
    chunk_bytes: int = 4 << 20,
    bucket_windows: int = 1 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document, and repeats are detected on the original input.
    Adds ``n_words``, ``n_removed``, ``removed_spans`` (in words, zero-based) and ``kept_text``, the
    remaining words joined by single spaces. The other arguments only affect performance: the
    shortest window length to count, the bytes of text per chunk and the windows per bucket.

    Null and empty texts have no words, and texts shorter than ``window`` lose none. A text longer
    than a chunk is not split. Ids are ignored, so duplicate rows count as repeats of each other.
    Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_df = docs.drop(*added_schema.names)
    serialized_df = map_batches(
        input_df,
        lambda batches: _serialize_chunks(batches, chunk_bytes),
        _CHUNKS_SCHEMA,
    )
    chunk_table = BlobTable(
        serialized_df.withColumn("chunk", F.monotonically_increasing_id()),
        "chunks",
        words=F.sum("words"),
    )
    chunks = chunk_table.rows.select("chunk", "rows")
    num_buckets = (chunk_table.measures["words"] or 0) // bucket_windows + 1
    levels = [
        _WindowLevel(length, num_buckets, is_last=length == window)
        for length in doubling_lengths(window)
        if length >= min(shortest_level, window)
    ]

    repeated_df = _count(
        _build_initial_requests(chunks, levels[0]), levels[0], bucket_windows
    )
    for prev_level, level in zip(levels, levels[1:]):
        repeated_df = _count(
            _build_doubled_requests(chunks, repeated_df, prev_level, level),
            level,
            bucket_windows,
        )

    def deduplicate_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        batch, words = _deserialize_chunk(chunk["rows"][0])
        is_repeat_start = levels[-1].confirmed(words, words.hashes(), responses)
        return pa.Table.from_batches(
            [
                append_columns(
                    batch,
                    added_schema,
                    _remove_repeated_spans(words, is_repeat_start, window),
                )
            ]
        )

    cogrouped = chunks.groupBy("chunk").cogroup(repeated_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        deduplicate_chunk, StructType([*input_df.schema, *added_schema])
    )


@dataclass(frozen=True)
class _WindowLevel:
    """Hashing and bucketing for windows of one length."""

    length: int
    buckets: int
    is_last: bool

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u8" if self.is_last else "<u4")

    def _hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        return window_hashes(word_hashes, self.length).astype(self.dtype)

    def questions(
        self, chunk_id: int, word_hashes: np.ndarray, is_candidate: np.ndarray
    ) -> pa.Table:
        """Build one request row per bucket, with each candidate window hash at most twice."""
        hashes = self._hashes(word_hashes)[is_candidate]
        buckets = (
            window_hashes(mix64(word_hashes), self.length)[is_candidate] % self.buckets
        )
        order = np.argsort(buckets << 32 | hashes.astype(np.uint32))
        hashes, buckets = hashes[order], buckets[order]
        is_first = run_start_mask(hashes) | run_start_mask(buckets)
        should_send = is_first | np.roll(is_first, 1)
        table = _pack_hashes_by_key("bucket", buckets[should_send], hashes[should_send])
        return table.append_column(
            "chunk", pa.array(np.full(table.num_rows, chunk_id, np.int64))
        )

    def confirmed(
        self, words: Words, word_hashes: np.ndarray, responses: pa.Table
    ) -> np.ndarray:
        """Return a mask of the words that start a window reported as repeated in ``responses``."""
        repeated_hashes = flatten_bytes(responses["hashes"].combine_chunks())[0].view(
            self.dtype
        )
        is_repeated = pc.is_in(
            pa.array(self._hashes(word_hashes)), pa.array(repeated_hashes)
        )
        return is_repeated.to_numpy(zero_copy_only=False) & (
            words.remaining() >= self.length
        )


def _serialize_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd", _COMPRESSION_LEVEL)
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    for batch in rebatch(batches, chunk_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        num_words = len(Words.of(batch["text"]).starts)
        yield pa.record_batch(
            {"rows": [sink.getvalue().to_pybytes()], "words": [num_words]}
        )


def _deserialize_chunk(payload: pa.BinaryScalar) -> tuple[pa.RecordBatch, Words]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()
    return batch, Words.of(batch["text"])


def _pack_hashes_by_key(key_col: str, keys: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """Return one row per run of equal keys, with its hashes packed into one binary value."""
    starts = np.flatnonzero(run_start_mask(keys))
    packed = binary_array(hashes, np.append(starts, len(keys))).cast(pa.binary())
    return pa.table({key_col: keys[starts].astype(np.int64), "hashes": packed})


def _build_initial_requests(chunks: DataFrame, level: _WindowLevel) -> DataFrame:
    """Build the requests for the first level, where every window is a candidate."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, payload in zip(batch["chunk"].to_pylist(), batch["rows"]):
                _, words = _deserialize_chunk(payload)
                is_candidate = words.remaining() >= level.length
                yield from level.questions(
                    chunk_id, words.hashes(), is_candidate
                ).to_batches()

    return chunks.mapInArrow(build_requests, _REQUESTS_SCHEMA)


def _build_doubled_requests(
    chunks: DataFrame,
    repeated_df: DataFrame,
    prev_level: _WindowLevel,
    level: _WindowLevel,
) -> DataFrame:
    """Build the requests for windows that start and end with a repeated ``prev_level`` window."""

    def build_requests(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        chunk_id = chunk["chunk"][0].as_py()
        if not responses.num_rows:
            return level.questions(chunk_id, np.empty(0, np.uint64), np.empty(0, bool))
        _, words = _deserialize_chunk(chunk["rows"][0])
        hashes = words.hashes()
        is_repeated_half = prev_level.confirmed(words, hashes, responses)
        is_candidate = is_repeated_half & np.roll(
            is_repeated_half, prev_level.length - level.length
        )
        return level.questions(
            chunk_id, hashes, is_candidate & (words.remaining() >= level.length)
        )

    return (
        chunks.groupBy("chunk")
        .cogroup(repeated_df.groupBy("chunk"))
        .applyInArrow(build_requests, _REQUESTS_SCHEMA)
    )


def _count(
    requests_df: DataFrame, level: _WindowLevel, bucket_windows: int
) -> DataFrame:
    """Return, for each chunk, the hashes it sent that occur at least twice across all requests."""

    def find_repeated_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hashes = np.empty(0, level.dtype)
        chunk_ids = np.empty(0, np.int64)
        for batch in rebatch(batches, 8 * bucket_windows, "hashes"):
            data, offsets = flatten_bytes(batch["hashes"])
            counts = np.diff(offsets) // level.dtype.itemsize
            hashes = np.concatenate([hashes, data.view(level.dtype)])
            chunk_ids = np.concatenate(
                [chunk_ids, np.repeat(batch["chunk"].to_numpy(), counts)]
            )
            order = np.argsort(hashes)
            hashes = hashes[order]
            chunk_ids = chunk_ids[order]
            is_first = run_start_mask(hashes)
            is_repeated = ~(is_first & np.roll(is_first, -1))

            to_report = np.flatnonzero(is_repeated & (chunk_ids != _RESPONSE_MARKER))
            to_report = to_report[np.argsort(chunk_ids[to_report], kind="stable")]
            to_report = to_report[
                run_start_mask(chunk_ids[to_report]) | run_start_mask(hashes[to_report])
            ]
            yield from _pack_hashes_by_key(
                "chunk", chunk_ids[to_report], hashes[to_report]
            ).to_batches()
            hashes = hashes[is_first]
            chunk_ids = np.where(is_repeated, _RESPONSE_MARKER, chunk_ids)[is_first]

    return requests_df.groupBy("bucket").applyInArrow(
        find_repeated_hashes, _RESPONSES_SCHEMA
    )


def _remove_repeated_spans(
    words: Words, is_repeat_start: np.ndarray, window: int
) -> list:
    """Compute the added columns from a mask of the words that start a repeated window."""
    cumulative_starts = np.cumsum(is_repeat_start)
    is_removed = (
        cumulative_starts
        > np.concatenate([np.zeros(window, np.int64), cumulative_starts])[
            : len(cumulative_starts)
        ]
    )
    removed_before = lengths_to_offsets(is_removed)[words.offsets]

    span_continues = is_removed & np.roll(is_removed, -1) & (words.remaining() > 1)
    span_starts = np.flatnonzero(is_removed & ~np.roll(span_continues, 1))
    span_ends = np.flatnonzero(is_removed & ~span_continues)
    span_offsets = np.searchsorted(span_starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    spans = struct_list_array(
        span_offsets,
        start=span_starts - text_starts,
        length=span_ends - span_starts + 1,
    )

    kept_words = pa.LargeListArray.from_arrays(
        words.offsets - removed_before, words.values().filter(~is_removed)
    )
    kept_text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return [
        words.counts(),
        np.diff(removed_before),
        spans,
        kept_text.view(pa.large_string()),
    ]
