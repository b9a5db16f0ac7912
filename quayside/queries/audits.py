"""Jobs that analyze the audit reports of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import trends
from quayside.queries import sql
from quayside.sources.reports import parse_report_entries
from quayside.sources.tables import read_table

_ENTRIES = rf"""
tokens AS (
    SELECT *, string_split(line_text, ';') AS t, split_part(file_path, '/', 4) AS source,
        {sql.parse_folder_date("split_part(file_path, '/', 3)")} AS report_date
    FROM report_lines WHERE regexp_full_match(file_path, '/logs/[^/]+/[^/]+/[^/]+')),
entries AS (
    SELECT source, t[1] AS table_name, report_date,
        TRY_CAST(t[2] AS BIGINT) AS parquet_rows, TRY_CAST(t[3] AS BIGINT) AS csv_lines
    FROM tokens
    WHERE report_date IS NOT NULL AND len(t) = 5
        AND regexp_full_match(t[2], '\d{{1,15}}') AND regexp_full_match(t[3], '\d{{1,15}}')
    QUALIFY row_number() OVER (
        PARTITION BY report_date, source, t[1] ORDER BY file_path, line_no) = 1)"""


def _read_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report_entries(read_table(spark, data_dir, "report_lines"))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feed's volume and error rate by month, across all past reports."""
    return trends.compute_monthly_totals(_read_report_entries(spark, data_dir))


AUDIT_HISTORY_SQL = f"""
WITH {_ENTRIES}
SELECT source, table_name, CAST(date_trunc('month', report_date) AS DATE) AS report_month,
    count(*) AS report_days, CAST(sum(e.parquet_rows) AS BIGINT) AS parquet_rows,
    CAST(sum(e.csv_lines) AS BIGINT) AS csv_lines,
    sum(e.csv_lines - e.parquet_rows) / nullif(sum(e.csv_lines), 0) AS error_rate,
    first(report_date ORDER BY e.csv_lines - e.parquet_rows DESC, report_date) AS worst_date
FROM entries e GROUP BY ALL
"""


def audit_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a feed's error rate far exceeds its trailing 14-day median."""
    return trends.detect_error_spikes(_read_report_entries(spark, data_dir))


AUDIT_ERROR_SPIKES_SQL = f"""
WITH {_ENTRIES},
rates AS (
    SELECT source, table_name, report_date, (csv_lines - parquet_rows) / csv_lines AS error_rate
    FROM entries WHERE csv_lines > 0)
SELECT a.*, median(b.error_rate) AS usual_rate
FROM rates a JOIN rates b USING (source, table_name)
WHERE a.report_date - b.report_date BETWEEN 1 AND 14
GROUP BY ALL HAVING count(*) >= 5 AND round(a.error_rate - usual_rate, 12) > 0.1
"""


def forecast_table_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feed's daily line count for the next week from trend and weekly seasonality."""
    return trends.forecast_volume(_read_report_entries(spark, data_dir))


FORECAST_TABLE_VOLUME_SQL = f"""
WITH {_ENTRIES},
history AS (SELECT * FROM entries WHERE csv_lines > 0),
coming AS (
    SELECT (SELECT max(report_date) FROM history) + CAST(ahead AS INT) AS forecast_date
    FROM range(1, 8) days (ahead))
SELECT source, table_name, forecast_date, count(*) AS training_days,
    greatest(regr_intercept(csv_lines, report_date - forecast_date), 0) AS expected_lines
FROM history JOIN coming ON dayofweek(report_date) = dayofweek(forecast_date)
GROUP BY ALL HAVING count(*) >= 2
"""
