"""Jobs that inspect and validate the sidecar files before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import sidecar_checks
from quayside.queries import sql
from quayside.sources import sidecars
from quayside.sources.archive import LandingArchive


def discover_tables(
    spark: SparkSession,
    data_dir: str,
    selection: str | None = "ACCOUNT*,ACCOUNTS,C*S,LOAN?,webVisits",
) -> DataFrame:
    """List the sidecars that match a table selection, with the data file count of each folder."""
    archive = LandingArchive.open(spark, data_dir)
    return sidecar_checks.discover_tables(
        archive.sidecars, archive.data_files, selection
    )


DISCOVER_TABLES_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAYOUTS_CTES}
SELECT file_path, source, table_name,
    file_path = min(file_path) OVER (PARTITION BY table_name) AS is_leading,
    (SELECT count(*) FROM data_files d
     WHERE d.source = m.source AND d.table_name = m.table_name) AS data_files
FROM metas m
WHERE table_name LIKE 'ACCOUNT%' OR table_name LIKE 'C%S' OR table_name LIKE 'LOAN_'
    OR table_name = 'webVisits'
"""


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field declared in any sidecar, with the type it is loaded as."""
    return sidecars.build_schema_catalog(LandingArchive.open(spark, data_dir).sidecars)


SCHEMA_CATALOG_SQL = f"""
WITH {sql.LAYOUTS_CTES}
SELECT file_path, source, table_name, ordinal, field_name, column_name, field_type, date_format
FROM declared
"""


def sidecar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sidecar lines that would fail a run or silently change a column."""
    return sidecar_checks.validate_sidecars(
        LandingArchive.open(spark, data_dir).sidecars
    )


SIDECAR_VALIDATION_SQL = f"""
WITH {sql.LAYOUTS_CTES},
problems AS (
    SELECT file_path, line_no,
        CASE WHEN field_name IS NULL THEN 'missing_name'
            WHEN field_type IS NULL THEN 'missing_type'
            WHEN field_type = 'date' AND date_format IS NULL THEN 'missing_date_format'
            WHEN line_no > min(line_no) OVER (PARTITION BY file_path, column_name)
                THEN 'duplicate_name'
            WHEN field_name IN {sql.FORCED_LONG_COLUMNS} AND type_token NOT IN ('integer', 'long')
                THEN 'type_overridden'
            WHEN type_token NOT IN ('string', 'integer', 'long', 'double', 'date')
                THEN 'unknown_type'
            WHEN date_format <> 'YYYY-MM-DD' THEN 'unsupported_date_format' END AS problem
    FROM declared
    UNION ALL
    SELECT file_path, 0, 'no_fields' FROM layouts WHERE width = 0)
SELECT *,
    CASE WHEN problem IN ('type_overridden', 'unknown_type', 'unsupported_date_format')
        THEN 'warning' ELSE 'error' END AS severity
FROM problems WHERE problem IS NOT NULL
"""


def sidecar_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema differences between each source's sidecar and its table's leading sidecar."""
    return sidecar_checks.find_sidecar_conflicts(
        LandingArchive.open(spark, data_dir).sidecars
    )


SIDECAR_CONFLICTS_SQL = f"""
WITH {sql.LANDING_CTES},
compared AS (
    SELECT l.file_path, table_name
    FROM layouts l JOIN read_tables USING (table_name) WHERE is_valid),
differences AS (
    SELECT file_path, table_name, column_name,
        CASE WHEN a.ordinal IS NULL THEN 'extra'
            WHEN b.ordinal IS NULL THEN 'missing'
            WHEN a.field_type <> b.field_type OR a.date_format <> b.date_format THEN 'retyped'
            WHEN a.ordinal <> b.ordinal THEN 'moved' END AS difference,
        a.ordinal AS leading_ordinal, b.ordinal AS own_ordinal,
        a.field_type AS leading_type, b.field_type AS own_type
    FROM (SELECT * FROM compared JOIN read_fields USING (table_name)) a
    FULL JOIN (SELECT * FROM compared JOIN declared USING (file_path, table_name)) b
        USING (file_path, table_name, column_name))
SELECT * FROM differences WHERE difference IS NOT NULL
"""
