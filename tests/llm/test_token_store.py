import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import pfor
from quayside.llm.token_store import read_token_range, read_tokens, write_tokens
from quayside.llm.tokenizing import BatchEncoder, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    make_documents_df,
    table,
    tokenizer_path,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"aZ7é×жω中😀.,!?'-  \n\n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *("'s", "'ll", "the", "<|endoftext|>"),
]


@functools.cache
def library(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(str(tokenizer_path(name)))


@functools.cache
def encoder(name):
    return BatchEncoder(*load_tokenizer(tokenizer_path(name)))


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(1000, 1100), max_size=300),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trip(values, percentile):
    blocks, starts = pfor.encode(np.array(values, np.uint32), percentile)
    assert pfor.decode(blocks, starts)[: len(values)].tolist() == values
    assert (
        pfor.decode(blocks, starts[1:2])[: len(values[128:])].tolist()
        == values[128:256]
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = np.tile([1000, 1001], 64)
    values[5] = 1000 + 2 * 0x0302
    blocks, _ = pfor.encode(values)
    header = bytes([0xE8, 3, 0, 0, 1, 1, 2])
    bit_plane = bytes([0b10001010] + [0b10101010] * 15)
    assert blocks == header + bit_plane + bytes([5, 2, 3])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_batch_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    expected = library(name).encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        enc.ids for enc in expected
    ]


def test_store_contains_all_rows_ordered_by_doc_id(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        random_text(rng, "th er, on. \n ing é", rng.randint(0, 90)) for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "long text " * 30_000]
    rows = [(rng.randint(-(2**63), 2**63 - 1), text) for text in texts]
    rows += [(3, "b"), (3, "a"), (3, "a"), (None, "unnamed")]
    docs_df = table(spark, rows).withColumn("shard", F.lit("mine"))
    write_tokens(
        docs_df, str(tmp_path), tokenizer_path(), 2, shards=5, segment_bytes=4000
    )

    token_stream, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row)):
        ids = [*library().encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert_rows_equal(read_tokens(spark, str(tmp_path)), expected)
    chunks = sorted(read_token_range(spark, str(tmp_path), 777, 9000).collect())
    assert chunks[0].start == 777
    assert [token for chunk in chunks for token in chunk.ids] == token_stream[777:9000]


def test_skewed_doc_id_is_split_across_shards_in_order(spark, tmp_path):
    doc_id = F.when(F.col("id") % 3 == 0, 500).when(F.col("id") % 3 == 1, F.col("id"))
    docs_df = spark.range(0, 1200, 1, 20).select(
        doc_id.alias("doc_id"), F.lit("a").alias("text")
    )
    write_tokens(docs_df, str(tmp_path), tokenizer_path(), 2, shards=12)
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.start for row in stored_rows] == list(range(0, 2400, 2))
    non_null_ids = sorted([500] * 400 + [*range(1, 1200, 3)])
    assert [row.doc_id for row in stored_rows] == non_null_ids + [None] * 400
    assert (
        spark.read.parquet(f"{tmp_path}/segments").agg(F.max("n_tokens")).first()[0]
        < 400
    )


def test_empty_table(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
