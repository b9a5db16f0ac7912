"""Per-column models of value shapes, learned from the well-formed lines.

A value's *shape* consists of its length, the classes of its first and last characters, and whether
it matches the column's type. Lengths are exact up to ``MAX_EXACT_LENGTH`` and bucketed by powers of
two above that. This leaves only a few thousand shapes, which bounds the size of a column's model.
"""

from __future__ import annotations

import bisect
import itertools
import math
import re
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import FORMS, fails
from quayside.functions.expressions import SqlExpression
from quayside.functions.padding import PADDING, PADDING_PATTERN, last_byte, trim
from quayside.operators.records import with_column_once
from quayside.sources.archive import LandingArchive

MAX_EXACT_LENGTH = 32
# Leading signs and zeros don't affect a number's magnitude, so they are excluded from its shape.
_NUMBER_PREFIX_CHARS = "+-0"
_NUMERIC_TYPES = ("long", "double")
# If a long string is a prefix of a valid number, appending one of these suffixes completes it.
_NUMBER_SUFFIXES = ("", "0", "p0")
_PADDING_RUN = re.compile(PADDING_PATTERN)

# The cost of a shape never observed in a column, and the extra penalty for a type mismatch.
UNSEEN_COST = -math.log(1e-5)
_TYPE_MISMATCH_COST = -math.log(0.1)
# Upper bound on the cost of an observed shape, however rare it is.
_MAX_SEEN_COST = -math.log(2e-5)
# Penalty for a length outside the range observed for the same shape in the column.
_OTHER_LENGTH_COST = -math.log(0.01)


@SqlExpression
def _value_shape(text: str, is_misfit: str) -> str:
    """Encode a value's shape, keeping a leading digit since IDs tend to have distinct ranges."""
    length = f"length({text})"
    end_byte = last_byte(text)
    bucket = f"if({length} > {MAX_EXACT_LENGTH}, -length(bin({length})), {length})"
    first_class = f"""CASE WHEN {text} >= 'a' THEN 'a' WHEN {text} >= 'A' THEN 'A'
        ELSE left({text}, 1) END"""
    last_class = f"""CASE WHEN {end_byte} < binary('0') THEN '.' WHEN {end_byte} <= binary('9') THEN '9'
        WHEN {end_byte} < binary('a') THEN 'A' ELSE 'a' END"""
    return f"concat({bucket}, if({is_misfit}, '!', ' '), {first_class}, {last_class})"


def _first_char_class(char: str) -> str:
    """Classify a value's first character the same way as :func:`_value_shape`."""
    return "a" if char >= "a" else "A" if char >= "A" else char


def last_char_class(char: str) -> str:
    """Classify a value's last character the same way as :func:`_value_shape`."""
    return "." if char < "0" else "9" if char <= "9" else "A" if char < "a" else "a"


def learn_column_shapes(archive: LandingArchive) -> DataFrame:
    """Return each table's ordered ``columns``, as inputs for :class:`ColumnShapes`."""
    unprefixed = F.nullif(F.ltrim(trim("raw"), F.lit(_NUMBER_PREFIX_CHARS)), F.lit(""))
    number_text = F.coalesce(unprefixed, F.right(trim("raw"), F.lit(1)))
    text = F.when(F.col("conversion").isin(*_NUMERIC_TYPES), number_text).otherwise(
        trim("raw")
    )
    shapes_df = (
        with_column_once(archive.cells(), "text", text)
        .groupBy(
            "column_no",
            _value_shape("text", fails.sql("raw", "conversion")).alias("shape"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min(F.length("text")).alias("shortest"),
            F.max(F.length("text")).alias("longest"),
        )
        .groupBy("column_no")
        .agg(
            F.collect_list(F.struct("shape", "count", "shortest", "longest")).alias(
                "shapes"
            )
        )
    )
    column_model = F.struct(
        "column_no", F.struct("conversion", "shapes").alias("model")
    )
    by_table = (
        archive.columns().join(shapes_df, "column_no", "left").groupBy("table_name")
    )
    return by_table.agg(
        F.sort_array(F.collect_list(column_model))["model"].alias("columns")
    )


def _length_cost_steps(
    shapes: Iterable[Mapping], total_count: int, is_misfit: bool
) -> tuple[list[int], list[float]]:
    """Return the length breakpoints and their costs for shapes that differ only in length."""
    unseen_cost = UNSEEN_COST + is_misfit * _TYPE_MISMATCH_COST
    costs = {0: unseen_cost}
    for stats in sorted(shapes, key=lambda shape: shape["shortest"]):
        min_length = stats["shortest"]
        max_length = stats["longest"]
        cost = math.log(total_count * (max_length - min_length + 1) / stats["count"])
        bucket = _length_bucket(min_length)
        out_of_range_cost = min(cost + _OTHER_LENGTH_COST, _MAX_SEEN_COST)
        costs[bucket.start] = out_of_range_cost
        costs[min_length] = min(cost, _MAX_SEEN_COST)
        costs[max_length + 1] = out_of_range_cost
        costs[bucket.stop] = unseen_cost
    breakpoints = [
        next(group) for _, group in itertools.groupby(sorted(costs), costs.get)
    ]
    return breakpoints, [costs[length] for length in breakpoints]


def _length_bucket(length: int) -> range:
    """Return the range of lengths that :func:`_value_shape` buckets together with ``length``."""
    if length <= MAX_EXACT_LENGTH:
        return range(length, length + 1)
    stop = 1 << length.bit_length()
    return range(max(stop // 2, MAX_EXACT_LENGTH + 1), stop)


class ColumnShapes:
    """Scores how unlikely a value is for a column, as a negative log-likelihood cost.

    A value is considered usual if its cost is at most ``usual_cost``.
    """

    def __init__(self, conversion: str, shapes: Iterable[Mapping] | None) -> None:
        self._prefix = _NUMBER_PREFIX_CHARS if conversion in _NUMERIC_TYPES else ""
        self._form = re.compile(FORMS.get(conversion, ".*"), re.ASCII | re.DOTALL)
        prefix_pattern = f"[{re.escape(self._prefix)}]*" if self._prefix else ""
        self._lead = re.compile(f"{PADDING_PATTERN}({prefix_pattern})")

        shape_groups, total_count = {}, 0
        for stats in shapes or ():
            classes = stats["shape"].lstrip("-0123456789")
            shape_groups.setdefault(
                (classes[1:-1], classes[-1], classes[0] == "!"), []
            ).append(stats)
            total_count += stats["count"]
        self._scales = {
            key: _length_cost_steps(group, total_count, key[-1])
            for key, group in shape_groups.items()
        }
        self._unseen = [
            _length_cost_steps((), total_count, is_misfit)
            for is_misfit in (False, True)
        ]
        self.usual_cost = _MAX_SEEN_COST if shape_groups else UNSEEN_COST
        self._blank_cost = self.cost("")

        # Per first-character class, (max length, cost) of each observed cost step, longest first.
        self._reaches: dict[str, list[tuple[int, float]]] = {}
        for (first_class, _, _), (breakpoints, costs) in self._scales.items():
            seen_steps = (
                (stop - 1, cost)
                for stop, cost in zip(breakpoints[1:], costs)
                if cost < UNSEEN_COST
            )
            self._reaches[first_class] = sorted(
                [*self._reaches.get(first_class, ()), *seen_steps], reverse=True
            )

    def is_usual(self, value: str) -> bool:
        """Return whether the value's shape was observed or, with no observations, its type fits."""
        return self.cost(value) <= self.usual_cost

    def cost(self, value: str) -> float:
        """Return the negative natural log of the probability of the value's shape and length."""
        trimmed = value.strip(PADDING)
        is_misfit = bool(trimmed) and not self._form.fullmatch(trimmed)
        text = trimmed.lstrip(self._prefix) or trimmed[-1:]
        return self._cost(
            _first_char_class(text[:1]),
            last_char_class(text[-1:]),
            is_misfit,
            len(text),
        )

    def _cost(
        self, first_class: str, last_class: str, is_misfit: bool, length: int
    ) -> float:
        breakpoints, costs = (
            self._scales.get((first_class, last_class, is_misfit))
            or self._unseen[is_misfit]
        )
        return costs[bisect.bisect(breakpoints, length) - 1]

    def costs_from(
        self, field: str, offset: int, max_length: int, max_cost: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(split, cost)`` for each ``field[offset:split]`` costing at most ``max_cost``.

        Only split points inside the field are considered, and only values of up to ``max_length``
        characters, excluding padding and any numeric prefix.
        """
        value_start, text_start = self._lead.match(field, offset).span(1)
        first_class = _first_char_class(field[text_start : text_start + 1])
        cost = self._blank_cost
        if max_cost < UNSEEN_COST:
            eligible_lengths = (
                length
                for length, step_cost in self._reaches.get(first_class, ())
                if step_cost <= max_cost
            )
            max_length = min(max_length, next(eligible_lengths, 0))
        last_split = min(
            _PADDING_RUN.match(field, text_start + max_length).end(), len(field) - 1
        )
        for split, char in enumerate(field[offset:last_split], start=offset + 1):
            if value_start < split <= text_start:
                cost = self.cost(field[value_start:split])
            elif char not in PADDING:
                is_misfit = not self._form.fullmatch(field, value_start, split)
                cost = self._cost(
                    first_class, last_char_class(char), is_misfit, split - text_start
                )
            if cost <= max_cost:
                yield split, cost

    def opening(self, field: str, offset: int) -> tuple[int, str, bool] | None:
        """Return the features shared by all values at ``offset`` longer than ``MAX_EXACT_LENGTH``.

        These are the index their length is measured from, the character class at that index, and
        whether they mismatch the column's type. Returns None if a numeric column's value could
        still be a valid number at that length, since the mismatch flag is then undetermined.
        """
        value_start, text_start = self._lead.match(field, offset).span(1)
        head = field[value_start : text_start + MAX_EXACT_LENGTH + 1]
        may_match_type = any(
            self._form.fullmatch(head + suffix) for suffix in _NUMBER_SUFFIXES
        )
        if may_match_type and self._prefix:
            return None
        return (
            text_start,
            _first_char_class(field[text_start : text_start + 1]),
            not may_match_type,
        )

    def long_costs(
        self, first_class: str, last_class: str, is_misfit: bool
    ) -> Iterator[tuple[int, float, float]]:
        """Yield ``(min_length, max_length, cost)`` per length range above ``MAX_EXACT_LENGTH``."""
        breakpoints, costs = (
            self._scales.get((first_class, last_class, is_misfit))
            or self._unseen[is_misfit]
        )
        for min_length, stop, cost in zip(
            breakpoints, [*breakpoints[1:], math.inf], costs
        ):
            if stop > MAX_EXACT_LENGTH + 1:
                yield max(min_length, MAX_EXACT_LENGTH + 1), stop - 1, cost
