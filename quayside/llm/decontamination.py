"""Detect benchmark contamination in training documents using suffix arrays.

The corpus is read in shards of whole documents. Each task builds a suffix array per shard and
binary-searches it for every suffix of every benchmark item, so the corpus is never shuffled and
words are compared exactly rather than by hash. The benchmark is shipped to the tasks in blocks
sized by bytes, and each block requires one pass over the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    BATCH_BYTES,
    map_texts,
    run_start_mask,
    struct_list_array,
)
from quayside.llm.rows import filter_by_computed_columns
from quayside.llm.suffix_arrays import SuffixArray
from quayside.llm.words import ALPHANUMERIC, Words
from quayside.sources.scratch import ScratchTable

_MATCHES_TYPE = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
# Sentinel word ids: end of a document, and end of an item or a word not in the shard's vocabulary.
_DOCUMENT_END, _NO_WORD = 0, -1
_ITEM_BYTES = 32


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BATCH_BYTES,
    benchmark_block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find verbatim passages of the ``benchmark`` (``item_id``, ``text``) in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    match requires ``window`` consecutive words of an item, or the whole of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the word count and the number of words covered by a match;
    - ``matches``: the sorted matches not contained in another match of the same item, each with
      its ``start`` and ``length`` in words, its ``item_id`` as a string and its ``item_start``;
    - ``longest_match`` in words, the sorted distinct ``item_ids``, and ``contaminated``.

    Null and empty texts on either side never match. An item with a null id still flags a document
    as contaminated, but isn't listed in ``item_ids``. Items are deduplicated. Each row is checked
    independently and in full, regardless of its id or length. Either input may be empty.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items_df = items_df.filter(F.isnotnull("text")).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    )
    num_blocks = total_bytes // benchmark_block_bytes + 1

    result_df = docs.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    checkpoint = None
    for block in range(num_blocks):
        if block:
            prev_checkpoint = checkpoint
            checkpoint = ScratchTable(result_df, "searched")
            result_df = checkpoint.rows
            if prev_checkpoint:
                prev_checkpoint.drop()
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        result_df = _append_matches(result_df, block_df.toArrow(), window, shard_bytes)

    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return result_df.withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "longest_match": F.zeroifnull(F.array_max("matches.length")),
            "item_ids": F.sort_array(item_ids),
            "contaminated": F.size("matches") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents flagged by :func:`find_benchmark_overlap`, leaving the rest unchanged."""
    return filter_by_computed_columns(
        docs,
        lambda texts: find_benchmark_overlap(texts, benchmark, window),
        ~F.col("contaminated"),
    )


def _append_matches(
    docs: DataFrame, items: pa.Table, window: int, shard_bytes: int
) -> DataFrame:
    """Append the matches for a block of items to each document's existing ``matches``."""
    # Stage new matches in ``n_hit``, which is overwritten later anyway, so that no other input
    # column is clobbered.
    matched_df = map_texts(
        docs,
        f"n_words long, n_hit {_MATCHES_TYPE}",
        lambda: _ShardSearcher(items, window),
        batch_bytes=shard_bytes,
    )
    return matched_df.withColumn(
        "matches", F.sort_array(F.concat("matches", "n_hit"))
    ).drop("n_hit")


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start."""

    def merge_span(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        new_words = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), merge_span
    )["words"]


def _append_terminators(
    word_ids: np.ndarray, words: Words, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``terminator`` after each text's word ids. Return the ids and the new start offsets."""
    starts = words.offsets + np.arange(len(words.offsets))
    return np.insert(word_ids.astype(np.int64), words.offsets[1:], terminator), starts


class _ShardSearcher:
    """Searches corpus shards, one per call, for a block of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC, lower=True)
        self._vocabulary = self._words.values().dictionary_encode()
        word_counts = self._words.counts()
        self._longest = int(word_counts.max(initial=0))
        self._owners = np.repeat(np.arange(len(word_counts)), word_counts + 1)
        self._least = np.minimum(word_counts, window)[self._owners]

    def __call__(self, texts: pa.Array) -> list:
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        vocabulary = words.values().dictionary_encode()
        shard, doc_starts = _append_terminators(
            vocabulary.indices.to_numpy() + 1, words, _DOCUMENT_END
        )
        id_mapping = pc.add(
            pc.index_in(self._vocabulary.dictionary, vocabulary.dictionary), 1
        )
        item_word_ids = (
            id_mapping.fill_null(_NO_WORD).take(self._vocabulary.indices).to_numpy()
        )
        patterns, item_starts = _append_terminators(
            item_word_ids, self._words, _NO_WORD
        )

        suffix_array = SuffixArray(shard, self._longest)
        start, length, pattern_start = suffix_array.longest_matches(
            patterns, self._owners, self._least
        )
        item_index = self._owners[pattern_start]
        item_order = np.lexsort((start, item_index))
        running_max_end = np.maximum.accumulate(
            (item_index * len(shard) + start + length)[item_order]
        )
        maximal = item_order[run_start_mask(running_max_end)]
        maximal = maximal[np.argsort(start[maximal])]

        offsets = np.searchsorted(start[maximal], doc_starts)
        matches = struct_list_array(
            offsets,
            start=start[maximal] - np.repeat(doc_starts[:-1], np.diff(offsets)),
            length=length[maximal],
            item_id=self._ids.take(item_index[maximal]),
            item_start=(pattern_start - item_starts[item_index])[maximal],
        )
        return [words.counts(), matches]
