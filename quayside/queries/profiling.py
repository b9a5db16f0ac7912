"""Exact and approximate data profiling and data quality jobs across all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import profiling, repeats, sketches, totals
from quayside.queries import sql
from quayside.sources.archive import LandingArchive
from quayside.sources.tables import read_table


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that loads as null because it cannot be parsed as its declared type."""
    return profiling.parse_failures(LandingArchive.open(spark, data_dir))


PARSE_FAILURES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id, line_no, table_name, column_name, field_type, text AS raw_value
FROM cells WHERE has_failed
"""


def top_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's five most frequent unparseable values, so senders can prioritize fixes."""
    return profiling.top_failing_values(parse_failures(spark, data_dir), limit=5)


TOP_FAILING_VALUES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT table_name, column_name,
    CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, text)
        AS INT) AS value_rank,
    text AS raw_value, count(*) AS failure_count, count(DISTINCT file_id) AS file_count
FROM cells WHERE has_failed GROUP BY table_name, column_name, text QUALIFY value_rank <= 5
"""


def rolled_over_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid dates that lenient parsing silently rolls over to a different date."""
    return profiling.rolled_over_dates(LandingArchive.open(spark, data_dir))


ROLLED_OVER_DATES_SQL = rf"""
WITH {sql.LANDING_CTES}
SELECT file_id, line_no, table_name, column_name, text AS raw_value, as_date AS loaded_date
FROM cells
WHERE as_date IS NOT NULL AND [year(as_date), month(as_date), day(as_date)]
    <> TRY_CAST(string_split(regexp_extract(text, '^\d+-\d+-\d+'), '-') AS BIGINT[])
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, distinguishing source nulls from nulls introduced by the load."""
    return profiling.column_profile(LandingArchive.open(spark, data_dir))


COLUMN_PROFILE_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT table_name, column_name, field_type,
    count(line_no) FILTER (text IS NULL) AS blank_values,
    count(text) FILTER (cells.is_unsupported) AS unsupported_values,
    count(*) FILTER (has_failed) AS failed_values,
    count(*) FILTER (NOT is_null) AS loaded_values,
    min(as_long) AS min_long, max(as_long) AS max_long,
    min(as_double) FILTER (isfinite(as_double)) AS min_double,
    max(as_double) FILTER (isfinite(as_double)) AS max_double,
    min(as_date) AS min_date, max(as_date) AS max_date,
    CAST(max(length(as_string)) AS INT) AS max_length
FROM read_fields LEFT JOIN cells USING (table_name, column_name, field_type) GROUP BY ALL
"""


def null_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files in which a column's null rate is much higher than in the table's other files."""
    return profiling.null_rate_drift(LandingArchive.open(spark, data_dir))


NULL_RATE_DRIFT_SQL = f"""
WITH {sql.LANDING_CTES},
per_file AS (
    SELECT file_id, table_name, column_name, count(*) AS n, count(*) FILTER (is_null) AS k
    FROM cells GROUP BY ALL),
compared AS (
    SELECT a.*, sum(b.n) AS other_n, sum(b.k) AS other_k
    FROM per_file a JOIN per_file b USING (table_name, column_name)
    WHERE a.file_id <> b.file_id GROUP BY ALL)
SELECT file_id, table_name, column_name, n AS loaded_rows, k / n AS file_rate,
    other_k / other_n AS other_rate
FROM compared WHERE n >= 20 AND other_n >= 20 AND 4 * (k * other_n - other_k * n) >= n * other_n
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each table, since the load does not deduplicate."""
    return repeats.duplicate_rows_report(LandingArchive.open(spark, data_dir))


DUPLICATE_ROWS_REPORT_SQL = f"""
WITH {sql.LANDING_CTES},
loaded AS (
    SELECT table_name, file_id,
        list(struct_pack(as_string, as_long, as_double, as_date) ORDER BY ordinal) AS content
    FROM cells GROUP BY table_name, file_id, line_no),
different AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT file_id) AS in_files
    FROM loaded GROUP BY table_name, content)
SELECT table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS loaded_rows,
    count(copies) AS distinct_rows, count(*) FILTER (copies > 1) AS repeated_rows,
    count(*) FILTER (in_files > 1) AS cross_file_rows, coalesce(max(copies), 0) AS max_copies
FROM read_tables LEFT JOIN different USING (table_name) GROUP BY ALL
"""


def infer_missing_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types for folders that contain data files but no sidecar."""
    return profiling.infer_missing_layouts(LandingArchive.open(spark, data_dir))


INFER_MISSING_LAYOUTS_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAYOUTS_CTES},
undeclared AS (
    SELECT source, table_name, {sql.split("line_text")} AS f, len(f) AS width
    FROM landing_lines JOIN data_files USING (file_id) ANTI JOIN metas USING (source, table_name)),
widths AS (
    SELECT source, table_name, width FROM undeclared WHERE width > 0
    GROUP BY source, table_name, width
    QUALIFY row_number() OVER (PARTITION BY source, table_name ORDER BY count(*) DESC, width) = 1),
placed AS (
    SELECT source, table_name, CAST(generate_subscripts(f, 1) AS INT) AS ordinal, unnest(f) AS v
    FROM undeclared JOIN widths USING (source, table_name, width)),
tallies AS (
    SELECT source, table_name, ordinal, count({sql.to_string("v")}) AS n,
        count({sql.to_long("v")}) AS longs, count({sql.to_double("v")}) AS doubles,
        count({sql.to_date("v")}) AS dates
    FROM placed GROUP BY ALL)
SELECT source, table_name, ordinal,
    CASE WHEN n = 0 THEN 'string' WHEN 10 * longs >= 9 * n THEN 'long'
        WHEN 10 * doubles >= 9 * n THEN 'double' WHEN 10 * dates >= 9 * n THEN 'date'
        ELSE 'string' END AS proposed_type,
    n AS filled_values,
    n - CASE proposed_type WHEN 'long' THEN longs WHEN 'double' THEN doubles
        WHEN 'date' THEN dates ELSE n END AS failing_values
FROM tallies
"""


def conflicting_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement IDs re-sent with conflicting values, and list the columns that differ."""
    movements = LandingArchive.open(spark, data_dir).rows("MOVEMENTS")
    return repeats.find_conflicting_keys(movements, "movement_id")


_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name, *_ in map(str.split, sql.MOVEMENT_FIELDS.split(", "))
)

CONFLICTING_MOVEMENTS_SQL = f"""
WITH {sql.MOVEMENTS}
SELECT movement_id, count(*) AS row_count, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM movements WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING differing_columns <> ''
"""


def invisible_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with invisible characters, such as no-break spaces or control characters."""
    return profiling.find_invisible_characters(LandingArchive.open(spark, data_dir))


INVISIBLE_CHARACTERS_SQL = rf"""
WITH {sql.LANDING_CTES},
found AS (
    SELECT table_name, column_name, file_id,
        unnest(list_distinct(regexp_extract_all(text, '[\p{{Cc}}\p{{Cf}}\pZ\x{{FFFD}}]'))) AS c
    FROM texts)
SELECT table_name, column_name, unicode(c) AS code_point, count(*) AS value_count,
    count(DISTINCT file_id) AS file_count
FROM found WHERE c <> ' ' GROUP BY ALL
"""


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each amount column per data file, so that senders can verify what was loaded."""
    return totals.compute_control_totals(LandingArchive.open(spark, data_dir))


CONTROL_TOTALS_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id, table_name, column_name, count(*) AS loaded_rows,
    count(*) FILTER (isfinite(as_double)) AS summed_rows,
    count(*) FILTER (NOT isfinite(as_double)) AS non_finite_rows,
    sum(as_double ORDER BY abs(as_double) DESC) FILTER (isfinite(as_double)) AS total
FROM cells WHERE field_type = 'double' GROUP BY ALL
"""


def reconcile_control_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's line count and amount totals with its sender's control figures."""
    control_figures = read_table(spark, data_dir, "control_figures")
    return totals.reconcile_control_figures(
        LandingArchive.open(spark, data_dir), control_figures
    )


RECONCILE_CONTROL_FIGURES_SQL = f"""
WITH {sql.LANDING_CTES},
standing AS (
    SELECT file_id, lower({sql.trim("measure")}) AS name, {sql.to_double("figure_text")} AS figure
    FROM control_figures
    QUALIFY figure_id = max(figure_id) OVER (PARTITION BY file_id, batch_no, name)),
stated AS (
    SELECT file_id, name AS measure, count(*) AS batches,
        if(count(*) FILTER (isfinite(figure)) = batches, sum(figure), NULL) AS declared
    FROM standing GROUP BY file_id, name),
measured (file_id, measure, loaded) AS (
    SELECT file_id, '#lines', count(line_no)
    FROM data_files LEFT JOIN landing_lines USING (file_id) GROUP BY file_id
    UNION ALL
    SELECT file_id, column_name, coalesce(total, 0)
    FROM read_files JOIN read_fields USING (table_name)
        LEFT JOIN ({CONTROL_TOTALS_SQL}) USING (file_id, column_name)
    WHERE field_type = 'double')
SELECT file_id, table_name, measure, batches, declared, loaded,
    CASE WHEN table_name IS NULL THEN 'no_data_file' WHEN loaded IS NULL THEN 'no_such_amount'
        WHEN declared IS NULL THEN 'unreadable' WHEN abs(loaded - declared) < 0.005 THEN 'agrees'
        ELSE 'differs' END AS verdict
FROM stated LEFT JOIN measured USING (file_id, measure) LEFT JOIN data_files USING (file_id)
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, to identify candidate keys and constant columns."""
    return sketches.estimate_column_cardinality(LandingArchive.open(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per source, to reveal mismatched units or decimal separators."""
    return sketches.estimate_numeric_quantiles(
        LandingArchive.open(spark, data_dir), (1, 25, 50, 75, 99)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as clearing holders, that occur in at least 1% of a table's rows."""
    return sketches.find_hot_keys(LandingArchive.open(spark, data_dir), min_share=0.01)


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap between each pair of tables, to show which joins will match."""
    return sketches.estimate_key_overlap(LandingArchive.open(spark, data_dir))
