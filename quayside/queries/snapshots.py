"""Jobs on the daily snapshots of the accounts and on the output area as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import versions
from quayside.operators.audit import with_error_metrics
from quayside.plans.merge import merge_into_snapshot
from quayside.queries import sql
from quayside.queries.settings import RECORD_FILTER, RUN_DATE, account_snapshots
from quayside.sources.archive import LandingArchive
from quayside.sources.scratch import new_scratch_path, next_run_folder
from quayside.sources.snapshots import SnapshotFolder, read_listing
from quayside.sources.tables import read_parquet

ACCOUNT = "account_id"
TRACKED_COLUMNS = (ACCOUNT, "i_uniq_kpi", "product", "account_status")
KEPT_SNAPSHOTS = 5


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landed account lines with the rows of the latest snapshot, loading nothing.

    Raises:
        NoSnapshotError: If no snapshot of the accounts is finished.
    """
    stored = account_snapshots(spark, data_dir)
    landed = LandingArchive.open(spark, data_dir).only(stored.table)
    lines = landed.lines_of(landed.data_files.select("file_id"))
    rows = stored.read_dated([stored.latest_date])
    counts = rows.agg(F.count("*").alias("parquet_rows")).select(
        F.lit(stored.table).alias("table_name"),
        F.lit(stored.latest_date).alias("snapshot_date"),
        "parquet_rows",
        lines.agg(F.count("*")).scalar().alias("csv_lines"),
    )
    return with_error_metrics(counts)


RECONCILE_COUNTS_SQL = f"""
WITH {sql.FILES_CTES}, {sql.LAKE_CTES},
counts AS (
    SELECT 'ACCOUNTS' AS table_name, snapshot_date,
        (SELECT count(*) FROM stored_accounts WHERE age = 1) AS parquet_rows,
        (SELECT count(*) FROM landing_lines JOIN data_files d USING (file_id)
         WHERE d.table_name = 'ACCOUNTS') AS csv_lines
    FROM finished WHERE age = 1)
SELECT *, {sql.LOSS_COLUMNS} FROM counts
"""


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the landed account lines into the latest snapshot and publish that as today's."""
    base = account_snapshots(spark, data_dir).read_latest()
    snapshots = SnapshotFolder(spark, output or new_scratch_path(spark, "lake"))
    archive = LandingArchive.open(spark, data_dir)
    return merge_into_snapshot(
        archive, "ACCOUNTS", ACCOUNT, base, snapshots, RUN_DATE, RECORD_FILTER
    )


SNAPSHOT_UPSERT_SQL = f"""
WITH {sql.LATEST_ACCOUNT_ROWS_CTES}, {sql.LAKE_CTES},
base AS (SELECT * EXCLUDE (snapshot_date, age) FROM stored_accounts WHERE age = 1)
SELECT * EXCLUDE (landed_at, file_id, line_no),
    CASE WHEN account_id IN (SELECT account_id FROM base) THEN 'updated' ELSE 'inserted'
    END AS merge_action
FROM last_account_rows
UNION ALL
SELECT *, 'kept' FROM base ANTI JOIN last_account_rows USING (account_id)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserted, deleted and changed accounts from the two latest snapshots."""
    stored = account_snapshots(spark, data_dir)
    return versions.diff_snapshots(
        stored.read_latest(back=1), stored.read_latest(), ACCOUNT
    )


SNAPSHOT_DIFF_SQL = f"""
WITH {sql.LAKE_CTES},
newer AS (SELECT * EXCLUDE (snapshot_date, age) FROM stored_accounts WHERE age = 1),
older AS (SELECT * EXCLUDE (snapshot_date, age) FROM stored_accounts WHERE age = 2),
differing AS ((FROM newer EXCEPT FROM older) UNION ALL (FROM older EXCEPT FROM newer)),
counts AS (
    SELECT account_id, count(*) FILTER (age = 2) AS old_rows, count(*) FILTER (age = 1) AS new_rows
    FROM stored_accounts WHERE account_id IN (SELECT account_id FROM differing) GROUP BY ALL)
SELECT account_id,
    CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted' ELSE 'changed'
    END AS change_kind,
    old_rows, new_rows
FROM counts
"""


def snapshot_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one history of each account's holder, product and status, with validity ranges."""
    stored = account_snapshots(spark, data_dir)
    rows = stored.read_dated(stored.finished_dates).filter(F.isnotnull(ACCOUNT))
    history = versions.build_scd2_history(rows, stored.finished_dates, TRACKED_COLUMNS)
    folder = next_run_folder(spark, output, "account-history")
    history.write.parquet(folder)
    return read_parquet(spark, history.schema, folder)


SNAPSHOT_HISTORY_SQL = f"""
WITH {sql.LAKE_CTES},
held AS (
    SELECT DISTINCT account_id, i_uniq_kpi, product, account_status, snapshot_date, age
    FROM stored_accounts WHERE account_id IS NOT NULL),
numbered AS (
    SELECT *, age - row_number() OVER (
        PARTITION BY account_id, i_uniq_kpi, product, account_status ORDER BY age) AS run
    FROM held),
runs AS (
    SELECT account_id, i_uniq_kpi, product, account_status, run,
        min(snapshot_date) AS valid_from, min(age) - 1 AS age
    FROM numbered GROUP BY ALL)
SELECT account_id, i_uniq_kpi, product, account_status, valid_from, snapshot_date AS valid_to
FROM runs LEFT JOIN finished USING (age)
"""


def snapshot_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each movement its account's status in the latest snapshot as of its booking day."""
    stored = account_snapshots(spark, data_dir)
    columns = ("movement_id", ACCOUNT, "booked_on")
    movements = LandingArchive.open(spark, data_dir).rows("MOVEMENTS").select(*columns)
    dates = stored.finished_dates
    accounts = stored.read_dated(dates)
    found = {"account_found": F.lit(True), "account_status": F.min("account_status")}
    return (
        versions.as_of_join(movements, "booked_on", accounts, dates, ACCOUNT, **found)
        .select(*columns, "snapshot_date", *found)
        .fillna(False, "account_found")
    )


SNAPSHOT_AS_OF_JOIN_SQL = f"""
WITH {sql.MOVEMENTS}, {sql.LAKE_CTES},
dated AS (
    SELECT movement_id, account_id, booked_on,
        (SELECT max(f.snapshot_date) FROM finished f WHERE f.snapshot_date <= booked_on)
            AS snapshot_date
    FROM movements),
statuses AS (
    SELECT snapshot_date, account_id, count(*) AS found, min(account_status) AS account_status
    FROM stored_accounts GROUP BY ALL)
SELECT dated.*, found IS NOT NULL AS account_found, account_status
FROM dated LEFT JOIN statuses USING (snapshot_date, account_id)
"""


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how stale each table of the output area is, and how many of its days need a rerun."""
    return versions.compute_snapshot_freshness(read_listing(spark, data_dir), RUN_DATE)


SNAPSHOT_FRESHNESS_SQL = f"""
WITH {sql.LAKE_CTES}
SELECT table_name, max(snapshot_date) FILTER (has_marker) AS latest_date,
    CAST(DATE '2025-03-14' - latest_date AS INT) AS days_behind,
    count(snapshot_date) FILTER (has_marker) AS finished_snapshots,
    count(snapshot_date) FILTER (NOT has_marker) AS unfinished_snapshots,
    coalesce(max(snapshot_date) - min(snapshot_date) + 1 - count(snapshot_date), 0) AS missing_days
FROM folders GROUP BY table_name
"""


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell which folders of the output area can go if each table keeps five snapshots."""
    return versions.compute_retention_status(
        read_listing(spark, data_dir), KEPT_SNAPSHOTS
    )


SNAPSHOT_RETENTION_SQL = f"""
WITH {sql.LAKE_CTES},
counted AS (
    SELECT *,
        (SELECT count(*) FROM snapshot_files
         WHERE regexp_replace(file_path, '/[^/]+$', '')
                = concat_ws('/', '/lake', f.table_name, f.folder_name)
            AND NOT ends_with(file_path, '/_SUCCESS')) AS files,
        (SELECT count(*) FROM folders o
         WHERE o.table_name = f.table_name AND o.has_marker AND o.snapshot_date > f.snapshot_date)
            AS later
    FROM folders f)
SELECT table_name, folder_name, files,
    CASE WHEN snapshot_date IS NULL THEN 'stray'
        WHEN has_marker THEN if(later < {KEPT_SNAPSHOTS}, 'kept', 'expired')
        ELSE if(later > 0, 'abandoned', 'pending') END AS status,
    status IN ('expired', 'abandoned') AS removable
FROM counted
"""
