"""Shingling, circulant MinHash signatures, and exact Jaccard comparison of batches of sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.batches import run_start_mask
from quayside.llm.words import Words, combine_hashes, window_hashes

# Shingle hashes are truncated to this many bits for permutation. Set comparison uses all 64.
_UNIVERSE_BITS = 22
# Number of shingles per vectorized operation when computing signatures and comparing sets.
_SIGNATURE_BATCH_SIZE = 256
_COMPARISON_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct word n-grams, after ASCII lowercasing.

    A non-empty text shorter than ``shingle_words`` yields a single shingle of all its words.
    """
    words = Words.of(texts, lower=True)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            return sorted_shingles[run_start_mask(sorted_shingles)]
        fallback = (
            [xxhash.xxh3_64_intdigest(word_hashes[start:end])] if end > start else []
        )
        return np.array(fallback, np.uint64)

    offsets = words.offsets.tolist()
    return [build_shingle_set(start, end) for start, end in zip(offsets, offsets[1:])]


class CirculantMinHash:
    """Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).

    An initial permutation shuffles the set's elements. Coordinate ``k`` of the signature is the
    minimum under a second permutation, circularly shifted by ``k``. All values for a shingle are
    therefore contiguous in one lookup table, so one memory read replaces a hash per coordinate.
    """

    def __init__(self, bands: int, band_rows: int, seed: int) -> None:
        self._bands, self._band_rows = bands, band_rows
        rng = np.random.default_rng(seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32)
        self._scatter = rng.permutation(universe)
        circulant = rng.permutation(universe)
        length = bands * band_rows
        self._shifts = sliding_window_view(
            np.append(circulant, circulant[: length - 1]), length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self._scatter[shingles >> (64 - _UNIVERSE_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(positions), _SIGNATURE_BATCH_SIZE):
            values = self._shifts[positions[start : start + _SIGNATURE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket hashes, with one row per set and one column per signature band."""
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        bands = signatures.reshape(len(sets), self._bands, self._band_rows)
        buckets = np.arange(self._bands, dtype=np.uint64)
        for row in range(self._band_rows):
            buckets = combine_hashes(buckets, bands[:, :, row])
        return buckets.view(np.int64)


def is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    intersection = len(np.intersect1d(left, right, assume_unique=True))
    return intersection >= threshold * (len(left) + len(right) - intersection)


def find_similar_sets(
    sets: list[np.ndarray],
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the ``left_mask`` sets with the ``right_mask`` sets by exact Jaccard similarity.

    Returns the left candidate indexes, the right candidate indexes, and a boolean matrix marking
    the pairs with a similarity of at least ``threshold``. A set is pruned from the candidates if
    its overlap with the union of the other side is too small for any single set there to match.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_ids, shingle_ids = set_ids[order], np.cumsum(run_start_mask(hashes[order])) - 1

    in_left, in_right = (
        np.bincount(shingle_ids, mask[set_ids]) > 0 for mask in (left_mask, right_mask)
    )
    is_shared = (in_left & in_right & (np.bincount(shingle_ids) > 1))[shingle_ids]
    shared_sizes = np.bincount(set_ids[is_shared], minlength=len(sets))
    is_candidate = threshold.denominator * shared_sizes >= threshold.numerator * sizes
    rows = np.flatnonzero(left_mask & is_candidate)
    columns = np.flatnonzero(right_mask & is_candidate)

    keep_mask = is_shared & is_candidate[set_ids]
    set_ids, shingle_ids = (
        set_ids[keep_mask],
        np.cumsum(run_start_mask(shingle_ids[keep_mask])) - 1,
    )
    intersection = np.zeros((len(rows), len(columns)), np.int64)
    for first_id in range(0, shingle_ids.max(initial=-1) + 1, _COMPARISON_BATCH_SIZE):
        start, end = np.searchsorted(
            shingle_ids, [first_id, first_id + _COMPARISON_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), shingle_ids[end - 1] - first_id + 1), np.float32
        )
        incidence[set_ids[start:end], shingle_ids[start:end] - first_id] = 1
        intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    union = sizes[rows, None] + sizes[columns] - intersection
    return (
        rows,
        columns,
        threshold.denominator * intersection >= threshold.numerator * union,
    )
