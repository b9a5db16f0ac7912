"""Recover multiline records that the load drops because a quoted value contains line breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.delimited import QUOTE, count_fields, ends_inside_quotes
from quayside.functions.text import count_occurrences
from quayside.operators.cleaning import clean_table
from quayside.operators.ordering import with_line_positions, with_running_counts
from quayside.operators.records import count_line_fields
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import ScratchTable

# The range join between lines and their enclosing spans uses buckets of 2 ** 4 positions.
_BUCKET_BITS = 4
# Maximum number of lines to concatenate before they are confirmed to form a single record.
BLOCK_LINES = 4096

_SPAN = (
    "file_id",
    "first_position",
    "last_position",
    "first_line_no",
    "last_line_no",
    "table_name",
    "width",
)


def recover_broken_records(archive: LandingArchive) -> DataFrame:
    """Return one row per record that is well-formed once its lines are rejoined with line feeds.

    A record starts at a malformed line that ends inside an open quote, and ends at the file's next
    line with an odd number of quotes. None of its lines may be well-formed on its own, so rows that
    were already loaded are never duplicated. Each start line is evaluated independently.

    A single scan materializes the dropped lines, and all later steps read only those.
    """
    line = F.col("line_text")
    dropped = ScratchTable(
        with_line_positions(archive.table_lines())
        .filter(~count_line_fields(archive.delimiter).eqNullSafe(F.col("width")))
        .select(
            "file_id",
            "table_name",
            "width",
            "line_no",
            "position",
            "line_text",
            ends_inside_quotes(line, archive.delimiter).alias("is_start"),
            (count_occurrences(line, QUOTE) % 2 == 1).alias("is_odd"),
        ),
        "dropped-lines",
    ).rows

    is_long = F.col("last_position") - F.col("first_position") >= BLOCK_LINES
    span_table = ScratchTable(
        _find_record_spans(dropped), "spans", long_spans=F.count_if(is_long)
    )
    spans = span_table.rows.filter(~is_long)
    if span_table.measures["long_spans"]:
        spans = spans.union(
            _filter_spans_by_field_count(
                span_table.rows.filter(is_long), dropped, archive.delimiter
            )
        )
    return (
        _concat_record_lines(_select_lines_in_spans(spans, dropped), _SPAN)
        .filter(count_fields(F.col("record_text"), archive.delimiter) == F.col("width"))
        .select("file_id", "table_name", "first_line_no", "last_line_no", "record_text")
    )


def load_recovered_records(archive: LandingArchive, table: str) -> DataFrame:
    """Load the recovered records missing from a table's snapshot as typed rows with lineage."""
    layout = archive.layout(table)
    lineage_cols = ["file_id", "first_line_no"]
    csv_schema = ", ".join(f"_{i} string" for i in range(layout.width))
    fields = F.from_csv(
        "record_text", csv_schema, {"sep": archive.delimiter, "escape": QUOTE}
    )
    raw = (
        recover_broken_records(archive.only(table))
        .select(*lineage_cols, F.inline(F.array(fields)))
        .toDF(*lineage_cols, *(field.name for field in layout))
    )
    return clean_table(raw, layout, lineage_cols)


def _find_record_spans(dropped: DataFrame) -> DataFrame:
    """Pair each start line with its end line, and keep the spans that could form one record.

    Running counts do both without reading the lines in between. The end is the next line with an
    odd number of quotes, and a span is contiguous if the dropped-line count rises by one per
    position. Each additional start inside a span adds a field, which bounds how many spans can
    overlap on a line.
    """
    with_counts = with_running_counts(
        dropped.drop("line_text"),
        "position",
        dropped=F.lit(True),
        odd=F.col("is_odd"),
        starts=F.col("is_start"),
    ).withColumn("loaded", F.col("position") - F.col("dropped"))
    starts = with_counts.filter("is_start").select(
        "file_id",
        "loaded",
        (F.col("odd") + 1).alias("odd"),
        "table_name",
        "width",
        F.col("line_no").alias("first_line_no"),
        F.col("position").alias("first_position"),
        (F.col("starts") + F.col("width")).alias("most_starts"),
    )
    ends = with_counts.filter("is_odd").select(
        "file_id",
        "loaded",
        "odd",
        "starts",
        F.col("line_no").alias("last_line_no"),
        F.col("position").alias("last_position"),
    )
    candidate_spans = starts.join(ends, ["file_id", "loaded", "odd"])
    return candidate_spans.filter(F.col("starts") <= F.col("most_starts")).select(
        *_SPAN
    )


def _select_lines_in_spans(spans: DataFrame, dropped: DataFrame) -> DataFrame:
    first, last, position = map(F.col, ("first_position", "last_position", "position"))
    buckets = F.sequence(
        F.shiftright(first, _BUCKET_BITS), F.shiftright(last, _BUCKET_BITS)
    )
    lines = dropped.select(
        "file_id",
        F.shiftright(position, _BUCKET_BITS).alias("bucket"),
        position,
        "line_text",
    )
    # Force a sort-merge join: Spark would broadcast the spans based on their pre-explode size.
    span_buckets = spans.withColumn("bucket", F.explode(buckets)).hint("merge")
    return span_buckets.join(lines, ["bucket", "file_id"]).filter(
        position.between(first, last)
    )


def _concat_record_lines(lines: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line_text")))
    return lines.groupBy(*group_cols).agg(
        F.array_join(sorted_lines.line_text, "\n").alias("record_text")
    )


def _filter_spans_by_field_count(
    spans: DataFrame, dropped: DataFrame, delimiter: str
) -> DataFrame:
    """Keep the spans whose field count matches their layout, without concatenating whole spans.

    A stray quote can open a span that covers most of a file. Each block of lines is therefore parsed
    independently for both starting states (inside and outside quotes), and only the resulting parse
    states are combined.
    """
    block = F.floor((F.col("position") - F.col("first_position")) / BLOCK_LINES)
    blocks = _concat_record_lines(
        _select_lines_in_spans(spans, dropped).withColumn("block", block),
        [*_SPAN, "block"],
    )

    def make_state(delimiter_count: Column, is_open: Column) -> Column:
        return F.struct(
            delimiter_count.cast("long").alias("delimiters"), is_open.alias("is_open")
        )

    def parse_block(prefix: str) -> Column:
        text = F.concat_ws("\n", F.when(F.col("block") > 0, prefix), "record_text")
        return make_state(
            count_fields(text, delimiter) - 1, ends_inside_quotes(text, delimiter)
        )

    def merge_states(acc: Column, next_block: Column) -> Column:
        state = F.when(acc.is_open, next_block.quoted).otherwise(next_block.plain)
        return make_state(acc.delimiters + state.delimiters, state.is_open)

    block_states = F.struct(
        "block", parse_block(QUOTE).alias("quoted"), parse_block("").alias("plain")
    )
    final_state = F.aggregate(
        F.sort_array(F.collect_list(block_states)),
        make_state(F.lit(0), F.lit(False)),
        merge_states,
    )
    field_counts = blocks.groupBy(*_SPAN).agg(
        (final_state.delimiters + 1).alias("fields")
    )
    return field_counts.filter(F.col("fields") == F.col("width")).drop("fields")
