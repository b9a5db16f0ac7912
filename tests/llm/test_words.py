import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.batches import rebatch
from quayside.llm.words import Words, window_hashes
from tests.llm.support import split_words

TEXTS_STRATEGY = st.lists(st.none() | st.text() | st.text("ab \n\x00é"), max_size=6)


@given(TEXTS_STRATEGY)
def test_word_splitting_matches_reference_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.values().to_pylist() == [
        word.encode() for text in expected for word in text
    ]


def test_word_hashes_differ_when_any_byte_or_length_differs():
    distinct_words = {
        "a" * pos + char + "a" * n
        for pos in range(90)
        for n in (0, 9)
        for char in "b\0"
    }
    hashes = (
        Words.of(pa.array([" ".join(distinct_words), "\n".join(distinct_words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words)
    assert (hashes[0] == hashes[1]).all()


def test_window_hashes_match_only_for_equal_windows():
    values = random.Random(0).choices([1, 2], k=3000)
    for length in (1, 2, 7, 12):
        hashes = window_hashes(np.array(values, np.uint64), length).tolist()
        windows = [
            tuple(values[i : i + length]) for i in range(len(values) - length + 1)
        ]
        pairs = set(zip(windows, hashes))
        assert (
            len(pairs)
            == len(set(windows))
            == len({hash_value for _, hash_value in pairs})
        )


def test_rebatch_splits_and_merges_to_target_size():
    texts = ["x" * 36] * 25
    batches = [
        pa.record_batch({"text": part}) for part in (texts[:1], texts[1:3], texts[3:])
    ]
    assert [batch.num_rows for batch in rebatch(batches, 1000)] == [10, 10, 5]
