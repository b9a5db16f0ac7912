"""Incremental loads of a single table from landing lines: append, deduplicate and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.expressions import column
from quayside.operators.joins import get_latest_per_key
from quayside.operators.records import load_rows
from quayside.sources.archive import ARRIVAL_ORDER, LandingArchive
from quayside.sources.landing import LandingFolder
from quayside.sources.tables import DEFAULT_BYTES_PER_BATCH
from quayside.streaming.late_files import with_late_files
from quayside.streaming.sinks import append_to_table, run_streaming_merge

# Number of salt buckets used to spread duplicates of a row across tasks.
_NUM_SALT_BUCKETS = 32


def append_landed_files(
    landing: LandingFolder,
    table: str,
    target: str,
    record_filter: str | None = None,
    max_bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Append typed rows from the new files in a landing folder. Does not require an archive."""
    lines_df = landing.stream_lines(table, max_bytes_per_batch)
    typed_df = load_rows(
        lines_df, landing.layout(table), landing.delimiter, record_filter
    )
    return append_to_table(typed_df, target)


def append_rows(
    archive: LandingArchive, table: str, target: str, record_filter: str | None = None
) -> DataFrame:
    """Append the table's typed rows with their ``file_id`` and ``line_no``. The query is stateless."""
    with with_late_files(archive, target) as merged_archive:
        return append_to_table(
            merged_archive.rows(table, record_filter, ["file_id", "line_no"]), target
        )


def append_distinct_rows(
    archive: LandingArchive, table: str, target: str, record_filter: str | None = None
) -> DataFrame:
    """Append deduplicated typed rows, no matter how late a duplicate arrives.

    Every distinct row stays in state, so the state is kept on disk. To avoid skew from heavily
    duplicated rows, deduplication runs in two stages, the first salted by ``file_id`` and ``line_no``.
    """
    with with_late_files(archive, target) as merged_archive:
        line_id_cols = ["file_id", "line_no"]
        df = merged_archive.rows(table, record_filter, line_id_cols)
        # Normalize -0.0 to 0.0, because the state store compares keys byte by byte.
        normalized_cols = (
            (column(name) + 0.0 if data_type == "double" else column(name)).alias(name)
            for name, data_type in df.drop(*line_id_cols).dtypes
        )
        salt = F.pmod(F.hash(*line_id_cols), F.lit(_NUM_SALT_BUCKETS))
        salted_df = df.select(
            F.struct(*normalized_cols).alias("row"), salt.alias("salt")
        )
        deduplicated_df = salted_df.dropDuplicates().drop("salt").dropDuplicates()
        return append_to_table(
            deduplicated_df.select("row.*"), target, large_state=True
        )


def upsert_latest_rows(
    archive: LandingArchive,
    table: str,
    key: str,
    target: str,
    record_filter: str | None = None,
) -> DataFrame:
    """Upsert the most recently landed row for each key, regardless of stream delivery order.

    Rows are stored with their ``ARRIVAL_ORDER`` columns, so an older or replayed row never
    overwrites a newer one. Rows with a null key are dropped.
    """
    with with_late_files(archive, target) as merged_archive:
        keyed_df = merged_archive.rows(table, record_filter, ARRIVAL_ORDER).filter(
            column(key).isNotNull()
        )
        updates_df = keyed_df.select(
            *map(column, [*merged_archive.layout(table).column_names, *ARRIVAL_ORDER])
        )
        return run_streaming_merge(
            updates_df, target, lambda df: get_latest_per_key(df, [key], ARRIVAL_ORDER)
        )
