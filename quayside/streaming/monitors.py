"""Streaming aggregations over landing lines. State is per source and hour or day, not per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import fails
from quayside.functions.expressions import column
from quayside.functions.temporal import calendar_day
from quayside.operators.records import with_fields
from quayside.sources.archive import LandingArchive
from quayside.streaming.late_files import with_late_files
from quayside.streaming.sinks import run_streaming_aggregation


def _with_quality_flags(archive: LandingArchive) -> DataFrame:
    """Return each line's ``source``, ``hour_start`` and data quality flags."""
    conversion_failed_sql = fails.sql("get(fields, field.position)", "field.conversion")
    lines_df = with_fields(
        archive.table_lines(lambda field: field.can_fail), archive.delimiter
    )
    field_count = F.size("fields")
    width = F.col("width")
    return lines_df.select(
        "source",
        F.window("landed_at", "1 hour").start.alias("hour_start"),
        ((field_count > 0) & (field_count != width)).alias("is_malformed"),
        (
            (field_count == width)
            & F.expr(f"exists(picked, field -> {conversion_failed_sql})")
        ).alias("has_failure"),
    )


def monitor_hourly_quality(
    archive: LandingArchive, target: str, state_partitions: int | None = None
) -> DataFrame:
    """Count all lines, malformed lines and lines with conversion failures per source and landing hour."""
    keys = ["source", "hour_start"]
    with with_late_files(archive, target) as merged_archive:
        hourly_groups = _with_quality_flags(merged_archive).groupBy(*keys)
        totals_df = hourly_groups.agg(
            F.count("*").alias("raw_lines"),
            F.count_if("is_malformed").alias("malformed_lines"),
            F.count_if("has_failure").alias("lines_with_failures"),
        )
        return run_streaming_aggregation(totals_df, keys, target, state_partitions)


def monitor_late_rows(
    archive: LandingArchive,
    table: str,
    date_col: str,
    target: str,
    grace_days: int = 1,
    state_partitions: int | None = None,
) -> DataFrame:
    """Compute the row count, late row count and maximum delay per source and ``date_col`` value.

    A row is late if its file landed more than ``grace_days`` after its date. Rows with a null date
    are excluded.
    """
    delay_days = F.datediff(calendar_day(F.col("landed_at")), column(date_col))
    with with_late_files(archive, target) as merged_archive:
        df = merged_archive.rows(table, keep=["source", "landed_at"])
        totals_df = df.groupBy("source", column(date_col)).agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > grace_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
        # Filter on the aggregate, not the date, so Spark doesn't reparse each date in a pushed-down filter.
        filtered_df = totals_df.filter(F.isnotnull("max_delay_days"))
        return run_streaming_aggregation(
            filtered_df, ["source", date_col], target, state_partitions
        )
