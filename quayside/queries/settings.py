"""Settings and helpers shared by the built-in jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from quayside.sources.snapshots import SnapshotArchive

RUN_DATE = datetime.date(2025, 3, 14)
RECORD_FILTER = "R3"


def get_run_start(run_date: datetime.date) -> datetime.datetime:
    """Return the daily run's start time (06:00), which is also its cutoff for landed files."""
    return datetime.datetime.combine(run_date, datetime.time(6))


def account_snapshots(spark: SparkSession, data_dir: str) -> SnapshotArchive:
    return SnapshotArchive.open(spark, data_dir, "ACCOUNTS", "account_snapshots")
