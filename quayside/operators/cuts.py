"""Find candidate split points for one column's value in a field with missing delimiters.

A value spans from a *start* (the offset consumed by earlier columns) to a *cut* (the split point).
Long fields have too many (start, cut) pairs for brute force. However, long values of the same shape
have the same cost, so each cut can aggregate a whole range of starts at once without skipping any.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np

from quayside.functions.padding import PADDING
from quayside.operators.shapes import MAX_EXACT_LENGTH, ColumnShapes, last_char_class

# Up to this many (start, cut) pairs, brute force is faster and gives the same result.
_MAX_BRUTE_FORCE_PAIRS = 50_000
# Sentinel (cost, start, odds) for an unreachable cut. The cost is finite so it can be subtracted.
_NO_PATH = (1e300, 0.0, 0.0)


class StartState(Protocol):
    """A start offset and the cost of the best path to it.

    ``odds`` is the total probability of all paths to the offset divided by that of the best path.
    """

    offset: int
    cost: float
    odds: float


class CutRule(NamedTuple):
    """The cost of a cut, the maximum cost of its value, and the exclusive limit on path cost."""

    cost: float
    ceiling: float
    limit: float


def find_cuts(
    field: str, starts: Sequence[StartState], column_model: ColumnShapes, rule: CutRule
) -> Iterator[tuple[StartState, int, float, float]]:
    """Yield (start, cut, cost, odds) for each path extension, in the order of ``starts``.

    ``starts`` must be ascending. Paths to the same cut may be merged into the cheapest one (the
    earliest on ties), with their odds combined.
    """
    openings = {}
    if len(starts) * len(field) > _MAX_BRUTE_FORCE_PAIRS:
        candidates = (column_model.opening(field, start.offset) for start in starts)
        openings = {
            index: opening for index, opening in enumerate(candidates) if opening
        }
    long_cuts = (
        _find_long_value_cuts(field, starts, openings, column_model, rule)
        if openings
        else {}
    )

    for index, start in enumerate(starts):
        max_length = MAX_EXACT_LENGTH if index in openings else len(field)
        max_cost = min(rule.ceiling, rule.limit - start.cost)
        for cut, value_cost in column_model.costs_from(
            field, start.offset, max_length, max_cost
        ):
            if (cost := start.cost + (rule.cost + value_cost)) < rule.limit:
                yield start, cut, cost, start.odds
        for path in long_cuts.get(index, ()):
            yield start, *path


def _find_long_value_cuts(
    field: str,
    starts: Sequence[StartState],
    openings: dict[int, tuple[int, str, bool]],
    column_model: ColumnShapes,
    rule: CutRule,
) -> dict[int, list[tuple[int, float, float]]]:
    """Return (cut, cost, odds) for each cut after a long value, keyed by its best start's index."""
    starts_by_shape = defaultdict(list)
    for index, (begin, first_class, is_misfit) in openings.items():
        starts_by_shape[first_class, is_misfit].append(
            (begin, starts[index].cost, index, starts[index].odds)
        )

    best_paths = np.tile(_NO_PATH, (len(field), 1)).T
    endings = _find_value_endings(field)
    for (first_class, is_misfit), group in starts_by_shape.items():
        begins, costs, indexes, odds = np.array(group).T
        for last_class, (cuts, ends) in endings.items():
            for min_length, max_length, value_cost in column_model.long_costs(
                first_class, last_class, is_misfit
            ):
                total_costs = costs + (rule.cost + value_cost)
                if (
                    value_cost <= rule.ceiling
                    and (within_limit := total_costs < rule.limit).any()
                ):
                    left = np.searchsorted(
                        begins[within_limit], ends - max_length, "left"
                    )
                    right = np.searchsorted(
                        begins[within_limit], ends - min_length, "right"
                    )
                    paths = np.stack([total_costs, indexes, odds])[:, within_limit]
                    _merge_ranges(best_paths, cuts, paths, left, right - left)

    cuts_by_start = defaultdict(list)
    for cut, (cost, index, odds) in enumerate(best_paths.T.tolist()):
        if odds:
            cuts_by_start[int(index)].append((cut, cost, odds))
    return cuts_by_start


def _find_value_endings(field: str) -> dict[str, np.ndarray]:
    """Return the cuts and their unpadded end offsets, grouped by the last character's class."""
    endings, end = defaultdict(list), 0
    for cut, char in enumerate(field[:-1], start=1):
        if end := end if char in PADDING else cut:
            endings[last_char_class(field[end - 1])].append((cut, end))
    return {last_class: np.array(pairs).T for last_class, pairs in endings.items()}


def _merge_ranges(
    best_paths: np.ndarray,
    cuts: np.ndarray,
    paths: np.ndarray,
    left: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Merge each cut's range of ``paths`` into ``best_paths`` in place, in power-of-two blocks."""
    for bit in range(int(counts.max()).bit_length()):
        block_size = 1 << bit
        active = np.flatnonzero(counts & block_size)
        blocks = paths[:, left[active] + counts[active] % block_size]
        best_paths[:, cuts[active]] = _merge_best_paths(
            best_paths[:, cuts[active]], blocks
        )
        paths = _merge_best_paths(paths[:, :-block_size], paths[:, block_size:])


def _merge_best_paths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Select the cheaper path of each pair (the earlier start on ties) and combine their odds.

    The array rows are cost, start and odds.
    """
    prefer_left = (left[0] < right[0]) | ((left[0] == right[0]) & (left[1] < right[1]))
    best = np.where(prefer_left, left, right)
    worse = np.where(prefer_left, right, left)
    best[2] += worse[2] * np.exp(best[0] - worse[0])
    return best
