"""Configuration for a single run of the daily load."""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import SparkSession

from quayside.functions.delimited import DEFAULT_DELIMITER, check_delimiter
from quayside.layout import FORCED_LONG_NAMES, Separators
from quayside.sources.landing import LandingFolder
from quayside.sources.reports import FailureLog
from quayside.sources.snapshots import SnapshotFolder

DEFAULT_PARALLEL_TABLES = 8


@dataclasses.dataclass(frozen=True)
class IngestConfig:
    """Input, output and parsing options for an ingestion run.

    Attributes:
        input_root: Landing folder of a single source, or ``<landing>/*`` for all sources.
        output_root: Snapshots are written to ``<output_root>/<table>/<run_date>``.
        log_root: The audit report is written to ``<log_root>/<run_date>/<source>``.
        delimiter: Single-character field delimiter of the data files.
        record_filter: Name of a record-type filter to apply to every table.
        tables: Comma-separated table names and patterns. Defaults to all tables.
        run_date: Fixed for the whole run, even if it continues past midnight. Defaults to today.
        long_names: Fields parsed as 64-bit integers regardless of the type in their sidecar.
        parallel_tables: Number of tables loaded concurrently, so that small tables don't leave
            the cluster idle.
        separators: Line and token separators of the sidecar files.
        log_failures: Also log every value that is converted to null. Each table's rows are then
            persisted to executor disk until its snapshot and failure log are written.
    """

    input_root: str
    output_root: str
    log_root: str
    delimiter: str = DEFAULT_DELIMITER
    record_filter: str | None = None
    tables: str | None = None
    run_date: datetime.date = dataclasses.field(default_factory=datetime.date.today)
    long_names: tuple[str, ...] = FORCED_LONG_NAMES
    parallel_tables: int = DEFAULT_PARALLEL_TABLES
    separators: Separators = Separators()
    log_failures: bool = False

    def __post_init__(self) -> None:
        check_delimiter(self.delimiter)
        if not (self.input_root and self.output_root and self.log_root):
            raise ValueError("the input, output and log folders must not be empty")
        if self.parallel_tables < 1:
            raise ValueError("at least one table must load at a time")

    def landing(self, spark: SparkSession) -> LandingFolder:
        return LandingFolder(
            spark, self.input_root, self.delimiter, self.long_names, self.separators
        )

    def snapshots(self, spark: SparkSession) -> SnapshotFolder:
        return SnapshotFolder(spark, self.output_root)

    def failure_log(self, spark: SparkSession) -> FailureLog:
        return FailureLog(
            spark, self.log_root, self.run_date, self.landing(spark).source_label
        )
