"""Streaming jobs. Each resumes from its checkpoint when rerun with the same ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import sql
from quayside.queries.settings import RECORD_FILTER
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import new_scratch_path
from quayside.streaming import monitors, tables
from quayside.streaming.routing import RoutedTables


def stream_ingest_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming movements with line type X to a Parquet table, exactly once."""
    archive = LandingArchive.open_stream(spark, data_dir)
    output_path = output or new_scratch_path(spark, "movements")
    return tables.append_rows(archive, "MOVEMENTS", output_path, RECORD_FILTER)


STREAM_INGEST_TABLE_SQL = f"""
WITH {sql.MOVEMENTS}
SELECT * EXCLUDE (source, landed_at, passes_filter) FROM movements WHERE passes_filter
"""


def stream_ingest_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route all landing lines to one typed table per sidecar and return the cumulative audit."""
    sink = RoutedTables(spark, output or new_scratch_path(spark, "tables"))
    return sink.load(LandingArchive.open_stream(spark, data_dir))


STREAM_INGEST_ALL_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT table_name, count(*) FILTER (is_well_formed) AS parquet_rows, count(*) AS csv_lines,
    {sql.LOSS_COLUMNS}
FROM read_lines GROUP BY table_name
"""


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total lines, malformed lines and lines with cast failures by source and arrival hour."""
    archive = LandingArchive.open_stream(spark, data_dir)
    return monitors.monitor_hourly_quality(
        archive, output or new_scratch_path(spark, "hourly-quality")
    )


STREAM_HOURLY_QUALITY_SQL = f"""
WITH {sql.LANDING_CTES},
failing AS (SELECT DISTINCT file_id, line_no, has_failed FROM cells WHERE has_failed)
SELECT source, date_trunc('hour', landed_at) AS hour_start, count(*) AS raw_lines,
    count(*) FILTER (len(f) > 0 AND NOT is_well_formed) AS malformed_lines,
    count(has_failed) AS lines_with_failures
FROM read_lines LEFT JOIN failing USING (file_id, line_no) GROUP BY ALL
"""


def stream_dedup_movements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append movements, deduplicating across repeated lines and redelivered files."""
    archive = LandingArchive.open_stream(spark, data_dir)
    output_path = output or new_scratch_path(spark, "distinct-movements")
    return tables.append_distinct_rows(archive, "MOVEMENTS", output_path)


STREAM_DEDUP_MOVEMENTS_SQL = f"""
WITH {sql.MOVEMENTS}
SELECT DISTINCT * EXCLUDE (file_id, line_no, source, landed_at, passes_filter) FROM movements
"""


def stream_upsert_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest record for each account, handling out-of-order input."""
    archive = LandingArchive.open_stream(spark, data_dir)
    output_path = output or new_scratch_path(spark, "current-accounts")
    return tables.upsert_latest_rows(
        archive, "ACCOUNTS", "account_id", output_path, RECORD_FILTER
    )


STREAM_UPSERT_ACCOUNTS_SQL = (
    f"WITH {sql.LATEST_ACCOUNT_ROWS_CTES} SELECT * FROM last_account_rows"
)


def stream_late_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count movements that arrive more than one day late, by source and booking date."""
    archive = LandingArchive.open_stream(spark, data_dir)
    output_path = output or new_scratch_path(spark, "late-movements")
    return monitors.monitor_late_rows(archive, "MOVEMENTS", "booked_on", output_path)


STREAM_LATE_ROWS_SQL = f"""
WITH {sql.MOVEMENTS},
delays AS (SELECT *, CAST(landed_at AS DATE) - booked_on AS delay FROM movements)
SELECT source, booked_on, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
    CAST(max(delay) AS INT) AS max_delay_days
FROM delays WHERE booked_on IS NOT NULL GROUP BY ALL
"""
