"""Jobs that quarantine or repair the malformed lines dropped by the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import realignment, recovery
from quayside.plans import quarantine
from quayside.queries import sql
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import next_run_folder


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines by table, with their file and line number, for senders to fix."""
    archive = LandingArchive.open(spark, data_dir)
    run_folder = next_run_folder(spark, output, "quarantine")
    return quarantine.quarantine_malformed_lines(archive, run_folder).malformed


QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {sql.LANDING_CTES}
SELECT file_id, line_no, table_name, width AS expected_fields,
    CAST(len(f) AS INT) AS found_fields, line_text
FROM read_lines WHERE len(f) > 0 AND NOT is_well_formed
"""


def recover_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline records split into malformed lines by a newline in a quoted value."""
    return recovery.recover_broken_records(LandingArchive.open(spark, data_dir))


RECOVER_BROKEN_RECORDS_SQL = f"""
WITH {sql.LANDING_CTES},
spans AS (
    SELECT file_id, table_name, width, line_no AS first_line_no,
        (SELECT min(e.line_no) FROM landing_lines e
         WHERE e.file_id = s.file_id AND e.line_no > s.line_no
            AND len(regexp_extract_all(e.line_text, '"')) % 2 = 1) AS last_line_no
    FROM read_lines s
    WHERE NOT is_well_formed
        AND regexp_full_match({sql.split_raw_fields("line_text")}[-1], '"([^"]|"")*')),
joined AS (
    SELECT s.*, string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM spans s JOIN read_lines l
        ON l.file_id = s.file_id AND line_no BETWEEN first_line_no AND last_line_no
    GROUP BY ALL HAVING NOT bool_or(is_well_formed))
SELECT * EXCLUDE (width) FROM joined WHERE len({sql.split_raw_fields("record_text")}) = width
"""


def load_recovered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recovered contact records, which the daily load drops, into typed rows."""
    return recovery.load_recovered_records(
        LandingArchive.open(spark, data_dir), "CONTACTS"
    )


_CONTACT_FIELDS = (
    "contact_id long, id_rp_pers long, contact_on date, medium, note, duration_min long"
)

LOAD_RECOVERED_RECORDS_SQL = f"""
SELECT file_id, first_line_no, {sql.typed_columns(_CONTACT_FIELDS)}
FROM (SELECT *, {sql.split("record_text")} AS f FROM ({RECOVER_BROKEN_RECORDS_SQL}))
WHERE table_name = 'CONTACTS'
"""


def realign_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the most plausible repair for each malformed line, or report why there is none."""
    return realignment.realign_malformed_lines(LandingArchive.open(spark, data_dir))
