"""Vectorized word tokenization of text batches, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import (
    as_binary,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
)


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Word character classes. All separators are ASCII, so UTF-8 can be split without decoding it.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def doubling_lengths(length: int) -> list[int]:
    """Return lengths from 1 to ``length``, where each is half of the next, rounded up."""
    return [1] if length == 1 else [*doubling_lengths((length + 1) // 2), length]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` words at each position. Windows past the end wrap around."""
    lengths = doubling_lengths(length)
    for prev_length, next_length in zip(lengths, lengths[1:]):
        hashes = combine_hashes(hashes, np.roll(hashes, prev_length - next_length))
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``offsets[t]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize texts into runs of ``alphabet`` bytes.

        ``lower`` lowercases ASCII letters only. Null texts have no words.
        """
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        joined, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(empty, as_binary(texts), space)
        )
        # The padding terminates the last word and allows an 8-byte read at any offset within it.
        padded = joined.tobytes() + b" " * 8
        if lower:
            padded = padded.lower()
        in_word = np.frombuffer(padded.translate(alphabet), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        offsets = np.searchsorted(starts, byte_offsets)
        return cls(np.frombuffer(padded, np.uint8), in_word, starts, ends, offsets)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.starts))

    def values(self) -> pa.LargeBinaryArray:
        return binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(lengths.astype(np.uint64), first_chunk)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[bytes_left > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes
