"""Repair lines with extra or missing delimiters using the value shapes of their table's columns.

The frequency of each value shape per column is learned from well-formed lines (see :mod:`.shapes`).
A line's fields are then aligned to the columns by dynamic programming. An alignment's cost is the
sum of each value's cost in its assigned column, plus a penalty for each kind of damage it assumes.
Costs are negative natural log probabilities, and the lowest-cost alignment is selected.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.convert import fails
from quayside.functions.delimited import ends_inside_quotes, join_fields, split_fields
from quayside.operators.cuts import CutRule, find_cuts
from quayside.operators.deliveries import DELIMITER_CANDIDATES
from quayside.operators.records import count_line_fields, with_column_once, with_fields
from quayside.operators.shapes import ColumnShapes, learn_column_shapes
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import ScratchTable

# Damage is more common between values than within one, and repairs that keep text are preferred.
DAMAGE_COSTS = {
    "inserted_delimiter": 2.0,
    "removed_empty_fields": 2.0,
    "other_delimiter": 2.0,
    "quoted_delimiter": 3.0,
    "inserted_empty_field": 5.0,
    "dropped_last_fields": 5.0,
    "torn": 5.0,
    "removed_delimiter": 6.0,
}
# A delimiter embedded in text is normally followed by words. This penalty applies when it is not.
_NO_WORDS_COST = -math.log(0.01)
# Pruning margin: an alignment that costs this much more than another is 1,000 times less likely.
_NEGLIGIBLE_COST = -math.log(1e-3)

# Session config key and default for the approximate maximum work per task. A line's work is its
# length multiplied by its table's column count.
TASK_WORK_SETTING = "spark.quayside.realignmentTaskWork"
DEFAULT_TASK_WORK = 10_000_000

_ALIGNED_SCHEMA = """
    file_id long, line_no long, table_name string, line_text string, repaired array<string>,
    repair string, position int, confidence double, reason string"""


class _Step(NamedTuple):
    """A transition that consumes fields up to index ``at`` and emits ``values``.

    ``extra_cost`` is added to the cost of the values and the ``damage``.
    """

    at: int
    values: tuple[str, ...]
    damage: str
    extra_cost: float = 0.0


@dataclasses.dataclass(eq=False)
class _Alignment:
    """The lowest-cost path to an alignment state.

    ``odds`` is the total probability of all paths to the state divided by that of the best path.
    The state is ``offset`` characters into a field. The last step started at ``before``, assumed
    ``damage``, and sliced its values from ``texts`` between the two offsets.
    """

    cost: float
    odds: float = 1.0
    before: _Alignment | None = None
    texts: Sequence[str] = ()
    damage: str | None = None
    offset: int = 0

    def beside(self, other: _Alignment | None) -> _Alignment:
        if other is None:
            return self
        best, worse = (self, other) if self.cost < other.cost else (other, self)
        best.odds += worse.odds * math.exp(best.cost - worse.cost)
        return best

    def retrace(self) -> tuple[list[str], list[tuple[int, str]]]:
        """Backtrack to return the full path's values and its ``(column index, damage)`` pairs."""
        path, values, damages = [self], [], []
        while path[-1].before:
            path.append(path[-1].before)
        for step in reversed(path[:-1]):
            if step.damage:
                damages.append((len(values), step.damage))
            values += (
                text[step.before.offset : step.offset or None] for text in step.texts
            )
        return values, damages


def _narrowing_steps(
    fields: list[str], field_idx: int, num_columns: int, delimiter: str
) -> Iterator[_Step]:
    """Yield steps that merge or drop fields at ``field_idx`` when more than ``num_columns`` remain."""
    for end in range(field_idx + 1, len(fields) - num_columns + 1):
        # All positions in a run of empty fields are equivalent, so only try the first.
        if not any(fields[field_idx:end]) and (field_idx == 0 or fields[field_idx - 1]):
            yield _Step(end, (), "removed_empty_fields")
        if num_columns:
            parts = fields[field_idx : end + 1]
            penalty = 0.0 if any(map(str.isalpha, parts[-1])) else _NO_WORDS_COST
            yield _Step(end + 1, (delimiter.join(parts),), "quoted_delimiter", penalty)
            if parts[0] and parts[-1]:
                yield _Step(end + 1, ("".join(parts),), "removed_delimiter")
    if not num_columns and any(fields[field_idx:]):
        yield _Step(len(fields), (), "dropped_last_fields")


def _candidate_steps(
    fields: list[str], field_idx: int, columns: Sequence[ColumnShapes], delimiter: str
) -> Iterator[tuple[_Step, float]]:
    """Yield ``(step, cost)`` for removing or adding fields to fit the remaining ``columns``."""
    num_missing = len(columns) - (len(fields) - field_idx)
    if num_missing <= 0:
        steps = _narrowing_steps(fields, field_idx, len(columns), delimiter)
    elif field_idx == len(fields) and num_missing > 1:
        steps = [_Step(field_idx, ("",) * num_missing, "torn")]
    else:
        steps = [_Step(field_idx, ("",), "inserted_empty_field")]
    for step in steps:
        value_cost = sum(map(ColumnShapes.cost, columns, step.values))
        damage_cost = DAMAGE_COSTS[step.damage] + step.extra_cost
        if num_missing > 0:
            # Missing fields were either lost with their values or empty. Use the more likely case.
            yield step, min(
                damage_cost, value_cost + DAMAGE_COSTS["inserted_delimiter"]
            )
        else:
            yield step, damage_cost + value_cost


def _align(
    fields: list[str],
    alt_splits: list[list[str]],
    columns: Sequence[ColumnShapes],
    delimiter: str,
) -> _Alignment:
    """Return the lowest-cost alignment of a line's fields to ``columns``.

    ``alt_splits`` holds the line split on each other delimiter that gives the expected field count.
    """
    num_columns, num_fields, start, max_cost = (
        len(columns),
        len(fields),
        _Alignment(0.0),
        math.inf,
    )
    # Best alignment per state, indexed by number of columns filled, field index and offset.
    states: list[dict[int, dict[int, _Alignment]]] = [
        {0: {0: start}},
        *({} for _ in columns),
    ]

    def extend_path(
        path: _Alignment,
        num_filled: int,
        field_idx: int,
        cost: float,
        texts: Sequence[str],
        damage: str | None,
    ) -> None:
        if path.cost + cost < max_cost:
            extended = _Alignment(path.cost + cost, path.odds, path, texts, damage)
            by_offset = states[num_filled + len(texts)].setdefault(field_idx, {})
            by_offset[0] = extended.beside(by_offset.get(0))

    for values in alt_splits:
        cost = sum(
            map(ColumnShapes.cost, columns, values), DAMAGE_COSTS["other_delimiter"]
        )
        extend_path(start, 0, num_fields, cost, values, "other_delimiter")
    if alt_splits:
        max_cost = states[num_columns][num_fields][0].cost + _NEGLIGIBLE_COST

    for num_filled, frontier in enumerate(states):
        while frontier and (num_filled, field_idx := min(frontier)) != (
            num_columns,
            num_fields,
        ):
            paths = [path for _, path in sorted(frontier.pop(field_idx).items())]
            if num_filled < num_columns and field_idx < num_fields:
                column, field, texts = (
                    columns[num_filled],
                    fields[field_idx],
                    fields[field_idx : field_idx + 1],
                )
                for path in paths:
                    extend_path(
                        path,
                        num_filled,
                        field_idx + 1,
                        column.cost(field[path.offset :]),
                        texts,
                        None,
                    )
                if (
                    num_missing := (num_columns - num_filled) - (num_fields - field_idx)
                ) > 0 and len(field) > 1:
                    # Splitting a field repeatedly is plausible only if it produces typical values.
                    max_value_cost = math.inf if num_missing == 1 else column.usual_cost
                    rule = CutRule(
                        DAMAGE_COSTS["inserted_delimiter"], max_value_cost, max_cost
                    )
                    for path, cut, cost, odds in find_cuts(field, paths, column, rule):
                        extended = _Alignment(
                            cost, odds, path, texts, "inserted_delimiter", cut
                        )
                        by_offset = states[num_filled + 1].setdefault(field_idx, {})
                        by_offset[cut] = extended.beside(by_offset.get(cut))
            if not paths[0].offset:
                for step, cost in _candidate_steps(
                    fields, field_idx, columns[num_filled:], delimiter
                ):
                    extend_path(
                        paths[0], num_filled, step.at, cost, step.values, step.damage
                    )
    return states[num_columns][num_fields][0]


def _propose_repair(
    line: dict, columns: Sequence[ColumnShapes], delimiter: str
) -> dict:
    if line["is_open"]:
        return {"reason": "open_quote"}
    best = _align(line["fields"], line["resplit"], columns, delimiter)
    values, indexed_damages = best.retrace()
    positions, damages = zip(*indexed_damages)
    num_outliers = sum(
        not model.is_usual(value) for model, value in zip(columns, values) if value
    )
    if num_outliers > max(1, len(columns) // 4):
        return {"reason": "no_fit"}
    if "torn" in damages or damages.count("inserted_empty_field") > 1:
        return {"reason": "torn"}
    return {
        "repaired": values,
        "repair": ",".join(dict.fromkeys(damages)),
        "position": positions[0],
        "confidence": 1 / best.odds,
    }


def _find_malformed_lines(archive: LandingArchive) -> DataFrame:
    line = F.col("line_text")
    delimiter = archive.delimiter
    width = F.col("width")
    lines = with_column_once(
        archive.table_lines(), "found", count_line_fields(delimiter)
    )
    alt_splits = (
        split_fields(line, sep)
        for sep in DELIMITER_CANDIDATES.values()
        if sep != delimiter
    )
    return with_fields(lines.where(F.col("found") != width), delimiter).select(
        "file_id",
        "line_no",
        "table_name",
        "line_text",
        "width",
        "fields",
        F.filter(
            F.array(*alt_splits), lambda parts: (F.size(parts) == width) & (width > 1)
        ).alias("resplit"),
        ends_inside_quotes(line, delimiter).alias("is_open"),
    )


def realign_malformed_lines(archive: LandingArchive) -> DataFrame:
    """Return one row per malformed line, with a proposed repair or the ``reason`` there is none.

    ``repaired_line`` is well-formed. ``repair`` lists the edits applied, and ``column_name`` is the
    column of the first edit, or null for the end of the line. ``confidence`` is the repair's
    probability normalized over all candidates considered, and ``failed_values`` counts its values
    that still fail type conversion.

    The reason is ``open_quote`` if the line ends inside a quote, which makes it the start of a
    multiline record for :mod:`.recovery`. It is ``no_fit`` if even the best alignment leaves over a
    quarter of the columns, and at least two, with previously unseen shapes, and ``torn`` if the
    line most likely lost several values.
    """
    delimiter = archive.delimiter
    schema = to_arrow_schema(StructType.fromDDL(_ALIGNED_SCHEMA))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[ColumnShapes] = []
        for batch in batches:
            aligned_rows = []
            for row in batch.to_pylist():
                if row["columns"]:
                    columns = [ColumnShapes(**column) for column in row["columns"]]
                else:
                    aligned_rows.append(row | _propose_repair(row, columns, delimiter))
            yield pa.RecordBatch.from_pylist(aligned_rows, schema)

    # Malformed lines cluster by sender and cost far more to process than well-formed ones. To avoid
    # skew, measure the total work and repartition evenly, so more lines mean more tasks rather than
    # longer ones. Within each partition, a table's shapes are sorted directly before its lines.
    total_work = F.sum(F.length("line_text").cast("long") * F.col("width"))
    malformed = ScratchTable(
        _find_malformed_lines(archive), "malformed", work=total_work
    )
    work_per_task = int(
        archive.spark.conf.get(TASK_WORK_SETTING, str(DEFAULT_TASK_WORK))
    )
    parallelism = archive.spark.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        (malformed.measures["work"] or 1) / (parallelism * work_per_task)
    )
    partition_id = F.pmod(F.hash("file_id", "line_no"), F.lit(num_partitions))
    lines = malformed.rows.drop("width").withColumn("task", partition_id)
    shapes = learn_column_shapes(archive).join(
        lines.select("table_name", "task").distinct(), "table_name"
    )
    aligned = (
        lines.unionByName(shapes, True)
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("table_name", F.isnull("columns"))
        .mapInArrow(align_batches, _ALIGNED_SCHEMA)
    )
    failed_values_sql = (
        f"filter(repaired, (raw, i) -> {fails.sql('raw', 'picked[i].conversion')})"
    )
    return archive.with_layouts(aligned).select(
        "file_id",
        "line_no",
        "table_name",
        "line_text",
        join_fields(F.col("repaired"), delimiter).alias("repaired_line"),
        "repair",
        F.get("picked", "position").column_name.alias("column_name"),
        "confidence",
        F.array_size(F.expr(failed_values_sql)).alias("failed_values"),
        "reason",
    )
