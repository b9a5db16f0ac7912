"""Operations on daily full snapshots: diffs, upserts, SCD2 history, as-of joins and freshness.

``snapshots_df`` holds the rows of several snapshots with a ``snapshot_date`` column. It is passed
along with the list of finished snapshot dates, because an empty snapshot has no rows but still
counts.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.expressions import column
from quayside.functions.temporal import folder_date
from quayside.operators.joins import (
    fixed_row_bytes,
    join_local_rows,
    lookup_join,
    materialized_lookup_join,
)
from quayside.operators.records import with_column_once
from quayside.sources.tables import create_small_df

_WORD_BITS = 64


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose set of rows differs, as ``inserted``, ``deleted`` or ``changed``.

    Rows with a null key are ignored, as are changes that only affect a row's duplicate count. This
    uses two aggregations and no join, so it is robust to key skew.
    """
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    is_new, old_rows, new_rows = map(F.col, ("_is_new", "old_rows", "new_rows"))
    row_counts_df = (
        combined_df.filter(column(key).isNotNull())
        .groupBy(*map(column, new_df.columns))
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
    )
    key_counts_df = row_counts_df.groupBy(column(key)).agg(
        F.bool_or((old_rows == 0) | (new_rows == 0)).alias("differs"),
        F.sum(old_rows).alias("old_rows"),
        F.sum(new_rows).alias("new_rows"),
    )
    change_kind = (
        F.when(old_rows == 0, "inserted")
        .when(new_rows == 0, "deleted")
        .otherwise("changed")
    )
    return key_counts_df.filter("differs").select(
        column(key), change_kind.alias("change_kind"), old_rows, new_rows
    )


def upsert(base_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Insert new keys, replace all base rows of changed keys, and add a ``merge_action`` column.

    ``changes_df`` must have the same columns as ``base_df``, and unique, non-null keys.
    """
    existing_keys_df = base_df.select(
        column(key), F.lit("updated").alias("merge_action")
    ).distinct()
    upserted_df = changes_df.join(existing_keys_df, key, "left").fillna(
        "inserted", "merge_action"
    )
    unchanged_df = lookup_join(base_df, changes_df.select(column(key)), [key], "anti")
    return upserted_df.unionByName(
        unchanged_df.withColumn("merge_action", F.lit("kept"))
    ).select(*map(column, base_df.columns), "merge_action")


def build_scd2_history(
    snapshots_df: DataFrame, dates: Sequence[datetime.date], columns: Sequence[str]
) -> DataFrame:
    """Return one row per version of ``columns`` and run of consecutive snapshots containing it.

    ``valid_from`` is the run's first date. ``valid_to`` is the date of the snapshot after the run,
    or null if the run includes the latest. Each version is aggregated into a bitmap with one bit
    per snapshot, regardless of duplicates, so this needs one shuffle and no window.
    """
    dates = sorted(dates)
    indexed_df = join_local_rows(
        snapshots_df,
        list(enumerate(dates)),
        "_no int, snapshot_date date",
        ["snapshot_date"],
    )
    bitmap_words = (
        F.expr(
            f"bit_or(if(_no DIV {_WORD_BITS} = {i}, shiftleft(1L, _no % {_WORD_BITS}), 0L))"
        )
        for i in range(len(dates) // _WORD_BITS + 1)
    )

    def decode_snapshot_indices(word: Column, i: Column) -> Column:
        bit_positions = F.sequence(F.lit(0), F.length(F.bin(word)) - 1)
        set_bits = F.filter(bit_positions, lambda bit: F.getbit(word, bit) == 1)
        return F.transform(set_bits, lambda bit: i * _WORD_BITS + bit)

    version_cols = [column(name) for name in columns]
    bitmaps_df = indexed_df.groupBy(*version_cols).agg(
        F.array(*bitmap_words).alias("_words")
    )
    versions_df = with_column_once(
        bitmaps_df, "_held", F.flatten(F.transform("_words", decode_snapshot_indices))
    )

    next_indices = F.transform("_held", lambda index: index + 1)
    intervals = F.arrays_zip(
        F.array_except("_held", next_indices).alias("_first"),
        F.array_except(next_indices, "_held").alias("_after"),
    )
    snapshot_dates = F.lit(dates).cast("array<date>")
    return versions_df.select(*version_cols, F.inline(intervals)).select(
        *version_cols,
        F.get(snapshot_dates, "_first").alias("valid_from"),
        F.get(snapshot_dates, "_after").alias("valid_to"),
    )


def _with_snapshot_date(
    rows: DataFrame, day: Column, dates: Sequence[datetime.date]
) -> DataFrame:
    """Add ``snapshot_date``, the latest of ``dates`` on or before ``day``, via a daily calendar."""
    if not dates:
        return rows.withColumn("snapshot_date", F.lit(None).cast("date"))
    end_dates = [next_date - datetime.timedelta(days=1) for next_date in dates[1:]] + [
        dates[-1]
    ]
    ranges_df = create_small_df(
        rows.sparkSession, zip(dates, end_dates), "snapshot_date date, until date"
    )
    calendar_df = ranges_df.select(
        F.explode(F.sequence("snapshot_date", "until")).alias("_day"), "snapshot_date"
    )
    calendar_bytes = ((dates[-1] - dates[0]).days + 1) * fixed_row_bytes(calendar_df)
    capped_df = rows.withColumn(
        "_day", F.when(day > dates[-1], dates[-1]).otherwise(day)
    )
    return lookup_join(capped_df, calendar_df, ["_day"], "left", calendar_bytes).drop(
        "_day"
    )


def as_of_join(
    rows: DataFrame,
    day: str,
    snapshots_df: DataFrame,
    dates: Sequence[datetime.date],
    key: str,
    **aggregates: Column,
) -> DataFrame:
    """Look up each row's ``key`` in the latest snapshot as of its ``day``.

    The key's rows in that snapshot are reduced to the named ``aggregates``, which are null if there
    is no match; there is no fallback to earlier snapshots. Each row is assigned its
    ``snapshot_date`` first, which makes this an equi-join rather than a range join.
    """
    dated_df = _with_snapshot_date(rows, column(day), sorted(dates))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    lookup_df = snapshots_df.groupBy(column(key), "snapshot_date").agg(*agg_exprs)
    return materialized_lookup_join(
        dated_df, lookup_df, [key, "snapshot_date"], costly_rows=True
    )


def _folders(listing: DataFrame) -> DataFrame:
    """Return each folder's ``finished`` flag, count of non-marker ``files`` and any ``date``."""
    folders_df = listing.groupBy("table_name", "folder_name").agg(
        F.bool_or("is_marker").alias("finished"),
        F.count_if(~F.col("is_marker")).alias("files"),
    )
    return folders_df.withColumn("date", folder_date(F.col("folder_name")))


def compute_snapshot_freshness(listing: DataFrame, today: datetime.date) -> DataFrame:
    """Report the latest snapshot's age and any gaps for each table in an output listing."""
    date = F.col("date")
    is_finished = F.col("finished")
    latest_date = F.max(F.when(is_finished, date))
    days_spanned = F.datediff(F.max(date), F.min(date)) + 1
    return (
        _folders(listing)
        .groupBy("table_name")
        .agg(
            latest_date.alias("latest_date"),
            F.datediff(F.lit(today), latest_date).alias("days_behind"),
            F.count(F.when(is_finished, date)).alias("finished_snapshots"),
            F.count(F.when(~is_finished, date)).alias("unfinished_snapshots"),
            F.zeroifnull(days_spanned - F.count(date)).alias("missing_days"),
        )
    )


def compute_retention_status(listing: DataFrame, keep: int) -> DataFrame:
    """Return each folder's ``status`` when retaining only the ``keep`` latest snapshots per table.

    A finished snapshot is ``kept`` or ``expired``. An unfinished one is ``abandoned`` once a later
    one is finished, and ``pending`` until then. A folder whose name is not a date is ``stray``.
    Only expired and abandoned folders are ``removable``. This function does not delete anything.
    """
    if keep < 1:
        raise ValueError("a table must keep at least its latest snapshot")
    date = F.col("date")
    is_finished = F.col("finished")
    recency_window = Window.partitionBy("table_name").orderBy(date.desc_nulls_last())
    newer_finished_count = F.count_if(is_finished).over(
        recency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        F.when(date.isNull(), "stray")
        .when(
            is_finished,
            F.when(newer_finished_count < keep, "kept").otherwise("expired"),
        )
        .otherwise(F.when(newer_finished_count > 0, "abandoned").otherwise("pending"))
    )
    status_df = _folders(listing).select(
        "table_name", "folder_name", "files", status.alias("status")
    )
    return status_df.withColumn(
        "removable", F.col("status").isin("expired", "abandoned")
    )
