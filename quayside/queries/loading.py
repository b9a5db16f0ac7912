"""Jobs that load individual tables from the landing archive."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import cleaning
from quayside.plans import merge
from quayside.plans.incremental import IncrementalTable
from quayside.queries import sql
from quayside.queries.settings import RUN_DATE, get_run_start
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import new_scratch_path
from quayside.sources.snapshots import SnapshotFolder

CONTACT_COLUMNS = (
    "contact_id",
    "id_rp_pers",
    "contact_on",
    "medium",
    "note",
    "duration_min",
)


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the account lines into raw fields, dropping lines with the wrong field count."""
    raw_accounts = LandingArchive.open(spark, data_dir).raw_rows(
        "ACCOUNTS", keep=["file_id", "line_no"]
    )
    return cleaning.lowercase_columns(raw_accounts)


_RAW_ACCOUNT_FIELDS = (
    "line_type raw, account_id raw, i_uniq_kpi raw, product raw, account_status raw, opened_on raw,"
    " balance raw"
)

DROP_MALFORMED_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id, line_no, {sql.typed_columns(_RAW_ACCOUNT_FIELDS)}
FROM records WHERE table_name = 'ACCOUNTS'
"""


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the raw web visit column names, which contain capitals, dots and spaces."""
    return cleaning.lowercase_columns(
        LandingArchive.open(spark, data_dir).raw_rows("webVisits")
    )


LOWERCASE_COLUMNS_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT {sql.typed_columns("visitid raw, i_uniq_kpi raw, visitday raw")},
    nullif(f[4], '') AS "page.code", nullif(f[5], '') AS "stay seconds"
FROM records WHERE table_name = 'webVisits'
"""


def cast_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast cards to their sidecar schema, which has unknown types and an unsupported date format."""
    return LandingArchive.open(spark, data_dir).rows("CARDS")


_CARD_FIELDS = (
    "line_type, card_id long, account_id long, i_uniq_kpi long, issued_on date,"
    " expires_on unsupported, spend_cap, is_active, renewals, changed_at"
)

CAST_BY_SCHEMA_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT {sql.typed_columns(_CARD_FIELDS)} FROM records WHERE table_name = 'CARDS'
"""


def force_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holder links, casting shared join keys to long regardless of their declared type."""
    return LandingArchive.open(spark, data_dir).rows("HOLDER_LINKS")


_LINK_FIELDS = (
    "i_uniq_kpi long, i_regrp_kpi long, i_uniq_kpi_jurid_m long, id_rp_ga long, id_rp_pers long,"
    " id_rp_ej long, id_rp_pers_lg long, id_rp_desk"
)

FORCE_KEY_TYPES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT {sql.typed_columns(_LINK_FIELDS)} FROM records WHERE table_name = 'HOLDER_LINKS'
"""


def merge_sources_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one contacts snapshot from sources whose schemas differ in column order and count."""
    snapshots = SnapshotFolder(spark, output or new_scratch_path(spark, "lake"))
    archive = LandingArchive.open(spark, data_dir)
    merged = merge.merge_sources_by_name(archive, "CONTACTS", snapshots, RUN_DATE)
    device = (
        F.col("device") if "device" in merged.columns else F.lit(None).cast("string")
    )
    return merged.select("source", *CONTACT_COLUMNS, device.alias("device"))


def _contact_field_sql(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


MERGE_SOURCES_BY_NAME_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAYOUTS_CTES},
orders AS (
    SELECT l.source, l.table_name, list(column_name ORDER BY ordinal) AS names
    FROM own_layouts l JOIN declared USING (file_path)
    WHERE l.table_name = 'CONTACTS' AND is_valid GROUP BY ALL),
contacts AS (
    SELECT source, names, {sql.split("line_text")} AS f
    FROM landing_lines JOIN data_files USING (file_id) JOIN orders USING (source, table_name))
SELECT source,
    {sql.to_long(_contact_field_sql("contact_id"))} AS contact_id,
    {sql.to_long(_contact_field_sql("id_rp_pers"))} AS id_rp_pers,
    {sql.to_date(_contact_field_sql("contact_on"))} AS contact_on,
    {sql.to_string(_contact_field_sql("medium"))} AS medium,
    {sql.to_string(_contact_field_sql("note"))} AS note,
    {sql.to_long(_contact_field_sql("duration_min"))} AS duration_min,
    {sql.to_string(_contact_field_sql("device"))} AS device
FROM contacts WHERE len(f) = len(names)
"""


def merge_delimiters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one loans snapshot from all sources, detecting the delimiter of each file."""
    snapshots = SnapshotFolder(spark, output or new_scratch_path(spark, "lake"))
    archive = LandingArchive.open(spark, data_dir)
    return merge.merge_delimiters(archive, "LOANS", snapshots, RUN_DATE)


_EVERY_SPLIT = ", ".join(sql.split("line_text", delimiter) for delimiter in ";|,\t")

MERGE_DELIMITERS_SQL = f"""
WITH {sql.LANDING_CTES},
splits AS (
    SELECT file_id, source, width, unnest([{_EVERY_SPLIT}]) AS f, unnest(range(4)) AS preference
    FROM read_files JOIN landing_lines USING (file_id) WHERE table_name = 'LOANS'),
scored AS (
    SELECT *, count(*) FILTER (len(f) = width) OVER (PARTITION BY file_id, preference) AS fitting
    FROM splits),
loans AS (
    FROM scored QUALIFY rank() OVER (PARTITION BY file_id ORDER BY fitting DESC, preference) = 1)
SELECT source, {sql.typed_columns(sql.LOAN_FIELDS)} FROM loans WHERE len(f) = width
"""


def ingest_new_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load movements incrementally in two weekly runs and a catch-up run; return the file ledger."""
    archive = LandingArchive.open(spark, data_dir).only("MOVEMENTS")
    target = IncrementalTable(spark, output or new_scratch_path(spark, "movements"))
    cutoffs = [
        get_run_start(RUN_DATE - datetime.timedelta(weeks=1)),
        get_run_start(RUN_DATE),
        None,
    ]
    for run_no, cutoff in enumerate(cutoffs, start=1):
        target.load_new_files(archive, "MOVEMENTS", run_no, cutoff)
    return target.ledger().drop("file_path")


INGEST_NEW_FILES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id,
    CASE WHEN d.landed_at < TIMESTAMP '2025-03-07 06:00:00' THEN 1
        WHEN d.landed_at < TIMESTAMP '2025-03-14 06:00:00' THEN 2 ELSE 3 END AS run_no,
    count(line_no) AS raw_lines, count(*) FILTER (is_well_formed) AS stored_rows
FROM read_files d LEFT JOIN read_lines USING (file_id)
WHERE d.table_name = 'MOVEMENTS' GROUP BY ALL
"""
