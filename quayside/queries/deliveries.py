"""Jobs that report on delivered files and on the files and lines that are never loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import deliveries, repeats, sequences
from quayside.queries import sql
from quayside.queries.settings import RECORD_FILTER
from quayside.sources.archive import ARRIVAL_ORDER, LandingArchive


def count_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data files and physical lines that each source delivered for each table."""
    return deliveries.count_raw_lines(LandingArchive.open(spark, data_dir))


COUNT_RAW_LINES_SQL = f"""
WITH {sql.FILES_CTES}
SELECT source, table_name, count(DISTINCT file_id) AS data_files,
    count(*) FILTER (line_no IS NULL) AS empty_files, count(line_no) AS raw_lines
FROM data_files LEFT JOIN landing_lines USING (file_id) GROUP BY ALL
"""


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that their source's load skips, with the reason for each."""
    return deliveries.unloaded_files(LandingArchive.open(spark, data_dir))


UNLOADED_FILES_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAYOUTS_CTES}
SELECT file_id, d.file_path,
    CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden_name'
        WHEN file_name NOT LIKE '%.csv' THEN 'other_extension'
        WHEN is_valid IS NULL THEN 'no_sidecar'
        WHEN NOT is_valid THEN 'invalid_layout' END AS reason,
    (SELECT count(*) FROM landing_lines l WHERE l.file_id = d.file_id) AS line_count
FROM files d LEFT JOIN own_layouts USING (source, table_name) WHERE reason IS NOT NULL
"""


def line_loss_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, filtered and loaded lines in each data file."""
    return deliveries.line_loss_breakdown(
        LandingArchive.open(spark, data_dir), RECORD_FILTER
    )


_TYPED_TABLES = "(SELECT table_name FROM read_fields WHERE field_name = 'LINE_TYPE')"

LINE_LOSS_BREAKDOWN_SQL = f"""
WITH {sql.LANDING_CTES},
judged AS (
    SELECT *, table_name IN {_TYPED_TABLES} AND NOT passes_filter AS is_rejected FROM read_lines)
SELECT file_id, d.source, d.table_name, count(line_no) AS raw_lines,
    count(*) FILTER (len(f) = 0) AS blank_lines,
    count(*) FILTER (len(f) > 0 AND NOT is_well_formed) AS malformed_lines,
    count(*) FILTER (is_well_formed AND is_rejected) AS filtered_lines,
    count(*) FILTER (is_well_formed AND NOT is_rejected) AS loaded_rows
FROM read_files d LEFT JOIN judged USING (file_id) GROUP BY ALL
"""


def sampled_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's dropped-line rate from a 10% sample, before running a full load."""
    return deliveries.estimate_error_rate(
        LandingArchive.open(spark, data_dir), fraction=0.1
    )


def record_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per table and record type, flagging those filtered only for padding or case."""
    return deliveries.count_record_types(
        LandingArchive.open(spark, data_dir), RECORD_FILTER
    )


RECORD_TYPE_CENSUS_SQL = f"""
WITH {sql.LANDING_CTES},
types AS (
    SELECT table_name, f[type_at] AS raw_line_type, count(*) AS row_count
    FROM records WHERE table_name IN {_TYPED_TABLES} GROUP BY ALL)
SELECT *, raw_line_type = 'X' AS kept,
    raw_line_type <> 'X' AND {sql.trim("raw_line_type")} IN ('X', 'x') AS near_miss
FROM types
"""


def loaded_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find header lines that are loaded as data rows because the load assumes headerless files."""
    return deliveries.loaded_header_lines(LandingArchive.open(spark, data_dir))


LOADED_HEADER_LINES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id, line_no, source, table_name FROM texts GROUP BY ALL
HAVING bool_and(coalesce(lower(text) = column_name, false))
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were re-sent under a different name and therefore load duplicate rows."""
    return repeats.find_resent_files(LandingArchive.open(spark, data_dir))


RESENT_FILES_SQL = f"""
WITH {sql.FILES_CTES},
contents AS (
    SELECT file_id, source, table_name, landed_at, count(*) AS line_count,
        list(line_text ORDER BY line_text) AS sorted, list(line_text ORDER BY line_no) AS as_sent
    FROM data_files JOIN landing_lines USING (file_id) GROUP BY ALL)
SELECT file_id, first_value(file_id) OVER copies AS original_file_id, line_count,
    as_sent = first_value(as_sent) OVER copies AS same_order
FROM contents
WINDOW copies AS (PARTITION BY source, table_name, sorted ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
"""


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file that duplicate lines of an earlier file, e.g. after a reload."""
    return repeats.find_overlapping_files(LandingArchive.open(spark, data_dir))


OVERLAPPING_FILES_SQL = f"""
WITH {sql.FILES_CTES},
credited AS (
    SELECT file_id, source, table_name,
        arg_min(file_id, (landed_at, file_id)) OVER (PARTITION BY source, table_name, line_text)
            AS earlier_file_id
    FROM data_files JOIN landing_lines USING (file_id) WHERE {sql.trim("line_text")} <> '')
SELECT *, count(*) AS repeated_lines FROM credited WHERE file_id <> earlier_file_id GROUP BY ALL
"""


def detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the field delimiter of each data file."""
    return deliveries.detect_delimiter(LandingArchive.open(spark, data_dir))


def _count_well_formed_lines_sql(delimiter: str) -> str:
    return (
        f"count(*) FILTER (len({sql.split_raw_fields('line_text', delimiter)}) = width)"
    )


_FITTING_LINES = ", ".join(map(_count_well_formed_lines_sql, ";|,\t"))

DETECT_DELIMITER_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAYOUTS_CTES},
tried AS (
    SELECT file_id, source, table_name, [{_FITTING_LINES}] AS fits, count(*) AS nonblank_lines
    FROM landing_lines JOIN data_files USING (file_id) JOIN own_layouts USING (source, table_name)
    WHERE is_valid AND {sql.trim("line_text")} <> '' GROUP BY ALL)
SELECT file_id, source, table_name,
    CASE WHEN list_max(fits) > 0
        THEN ['semicolon', 'pipe', 'comma', 'tab'][list_position(fits, list_max(fits))]
    END AS delimiter_name,
    list_max(fits) AS well_formed_lines, nonblank_lines
FROM tried
"""


def missing_movement_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the loaded movement ID sequence, so that senders can redeliver them."""
    movements = LandingArchive.open(spark, data_dir).rows(
        "MOVEMENTS", keep=ARRIVAL_ORDER
    )
    return sequences.find_sequence_gaps(movements, "movement_id")


MISSING_MOVEMENT_NUMBERS_SQL = f"""
WITH {sql.MOVEMENTS},
present AS (
    SELECT movement_id AS number, first(file_id ORDER BY landed_at, file_id) AS file_id
    FROM movements WHERE number IS NOT NULL GROUP BY number),
neighbours AS (
    SELECT *, lead(number) OVER rising AS next_number, lead(file_id) OVER rising AS next_file_id
    FROM present WINDOW rising AS (ORDER BY number))
SELECT number + 1 AS first_missing, next_number - 1 AS last_missing,
    file_id AS before_file_id, next_file_id AS after_file_id
FROM neighbours WHERE CAST(next_number AS HUGEINT) - number > 1
"""
