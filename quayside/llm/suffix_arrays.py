"""Suffix arrays over sequences of word ids, with vectorized multi-pattern search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quayside.llm.batches import lengths_to_offsets, concat_ranges, run_start_mask


class Matches(NamedTuple):
    """Matches of ``length`` words at ``start`` in the text and ``pattern_start`` in the patterns."""

    start: np.ndarray
    length: np.ndarray
    pattern_start: np.ndarray


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``text``, sorted on at least the first ``depth`` words.

    Uses prefix doubling. A suffix is excluded from later passes once its rank is final.
    """
    size = len(text)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    # The first pass sorts by as many words as fit into one integer.
    bits_per_word = int(text.max(initial=0) + 1).bit_length()
    prefix_length = 63 // bits_per_word
    padded = np.concatenate([text + 1, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << bits_per_word | padded[shift : shift + size]

    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        is_group_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        if prefix_length >= depth:
            break
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


class SuffixArray:
    """A suffix array over non-negative ids, for patterns of at most ``depth`` ids.

    The text must end with a sentinel that occurs in no pattern, and each pattern with a negative id.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text = text
        self._order = sort_suffixes(text, depth)

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: np.ndarray, word: np.ndarray
    ):
        """Binary search each range for the first suffix whose id at ``depth`` is >= ``word``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_less = self._text[self._order[middle] + depth[active]] < word[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
            active = active[low[active] < high[active]]
        return low

    def _narrow(self, patterns: np.ndarray, searches: np.ndarray) -> np.ndarray:
        """Extend each search by one word and drop the searches that no longer match.

        Each column of ``searches`` is one search: its start in ``patterns``, the number of words
        matched, and the bounds of the matching suffix range. Extra rows are passed through.
        """
        start, depth, low, high, *extra_rows = searches
        word = patterns[start + depth]
        low = self._first_from(low, high, depth, word)
        high = self._first_from(low, high, depth, word + 1)
        return np.stack([start, depth + 1, low, high, *extra_rows])[:, low < high]

    def longest_matches(
        self, patterns: np.ndarray, pattern_ids: np.ndarray, min_lengths: np.ndarray
    ):
        """Search for every suffix of every pattern, and return the :class:`Matches`.

        For each position in ``patterns``, ``pattern_ids`` gives the pattern it belongs to and
        ``min_lengths`` the minimum length of a match starting there. A text position is returned
        once per pattern that matches there, with that pattern's longest match.
        """
        starts = np.flatnonzero(patterns >= 0)
        zeros = np.zeros_like(starts)
        searches = np.stack([starts, zeros, zeros, zeros + len(self._text)])
        seed_matches = [searches[:, :0]]
        while searches.size:
            searches = self._narrow(patterns, searches)
            reached_min_length = searches[1] == min_lengths[searches[0]]
            seed_matches.append(searches[:, reached_min_length])
            searches = searches[:, ~reached_min_length]

        # Searches from the same pattern that reach the same suffix range share their result rows.
        start, depth, low, high = np.concatenate(seed_matches, axis=1)
        range_keys = pattern_ids[start] * len(self._text) + low
        _, unique_idx, inverse_idx = np.unique(
            range_keys, return_index=True, return_inverse=True
        )
        range_sizes = (high - low)[unique_idx]
        positions = self._order[concat_ranges(low[unique_idx], range_sizes)]
        matches = Matches(positions, np.zeros_like(positions), np.zeros_like(positions))
        searches = np.stack(
            [
                start,
                depth,
                low,
                high,
                lengths_to_offsets(range_sizes)[inverse_idx] - low,
            ]
        )
        while searches.size:
            _, unique_idx = np.unique(searches[2] + searches[4], return_index=True)
            start, depth, low, high, row_offset = searches[:, unique_idx]
            rows = concat_ranges(low + row_offset, high - low)
            matches.length[rows] = np.repeat(depth, high - low)
            matches.pattern_start[rows] = np.repeat(start, high - low)
            searches = self._narrow(patterns, searches)
        return matches
