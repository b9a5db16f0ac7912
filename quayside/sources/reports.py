"""Read and write a run's outputs in the log folder::

<run date>/<source>/                    audit report, one small ``;``-delimited file
verdicts/<run date>/<source>/           quality gate results, as Parquet
failures/<run date>/<source>/<table>/   values nulled by a failed cast, as Parquet
"""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.paths import is_in_area, path_part
from quayside.functions.temporal import folder_date
from quayside.sources import filesystem
from quayside.sources.tables import read_parquet, overwrite_folder

AREA = "logs"

# The report's delimiter and the mapping from audit columns to report headers.
REPORT_DELIMITER = ";"
REPORT_HEADERS = {
    "table_name": "table name",
    "parquet_rows": "parquet",
    "csv_lines": "csv",
    "lines_in_error": "line in error",
    "error_rate": "error rate",
}

_REPORT_SCHEMA = "table_name string, parquet_rows long, csv_lines long, lines_in_error long, error_rate double"
_FAILURES_SCHEMA = """
    source string, table_name string, file_name string, column_name string, field_type string,
    raw_value string"""
_CSV_OPTIONS = {
    "sep": REPORT_DELIMITER,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_folder(log_root: str, run_date: datetime.date, source_label: str) -> str:
    return filesystem.child_path(
        filesystem.child_path(log_root, run_date.isoformat()), source_label
    )


def write_audit_report(
    audit: DataFrame, log_root: str, run_date: datetime.date, source_label: str
) -> None:
    """Write the audit report for a run date, overwriting any existing report.

    An audit has one row per table, so it is safe to coalesce into a single human-readable file.
    """
    folder = report_folder(log_root, run_date, source_label)
    report = (
        audit.coalesce(1)
        .sortWithinPartitions("table_name")
        .withColumnsRenamed(REPORT_HEADERS)
    )
    report.write.mode("overwrite").csv(folder, **_CSV_OPTIONS)


def read_audit_report(
    spark: SparkSession, log_root: str, run_date: datetime.date, source_label: str
) -> DataFrame:
    """Read one run's report using the audit schema."""
    folder = filesystem.literal(report_folder(log_root, run_date, source_label))
    return spark.read.csv(folder, _REPORT_SCHEMA, **_CSV_OPTIONS)


def verdicts_folder(log_root: str, run_date: datetime.date, source_label: str) -> str:
    return report_folder(
        filesystem.child_path(log_root, "verdicts"), run_date, source_label
    )


@dataclasses.dataclass(frozen=True)
class FailureLog:
    """Log of one run's cast failures, with one row per value and its source file."""

    spark: SparkSession
    log_root: str
    run_date: datetime.date
    source_label: str

    @property
    def _folder(self) -> str:
        root = filesystem.child_path(self.log_root, "failures")
        return report_folder(root, self.run_date, self.source_label)

    def write(self, failures: DataFrame, table: str) -> None:
        """Write one table's failures, overwriting any previous attempt."""
        overwrite_folder(failures, filesystem.child_path(self._folder, table))

    def read(self) -> DataFrame:
        tables = filesystem.list_finished_folders(self.spark, self._folder)
        folders = (filesystem.child_path(self._folder, table) for table in tables)
        return read_parquet(self.spark, _FAILURES_SCHEMA, *folders)


def parse_report_entries(report_lines: DataFrame) -> DataFrame:
    """Parse historical reports into counts per ``report_date``, ``source`` and ``table_name``.

    ``report_lines`` has ``file_path``, ``line_no`` and ``line_text``. Headers and malformed lines
    are skipped at any position, and duplicate entries for a table resolve to the first. The
    reported error counts and rates are ignored, since they can be derived from the two counts.
    """
    path = F.col("file_path")
    line = F.col("line_text")
    tokens = F.split(line, REPORT_DELIMITER)
    entries = report_lines.filter(
        is_in_area(path, AREA) & line.rlike(r"^[^;]*;\d{1,15};\d{1,15};[^;]*;[^;]*\z")
    ).select(
        path_part(path, 2).alias("source"),
        F.get(tokens, 0).alias("table_name"),
        folder_date(path_part(path, 3)).alias("report_date"),
        F.struct(
            F.get(tokens, 1).try_cast("long").alias("parquet_rows"),
            F.get(tokens, 2).try_cast("long").alias("csv_lines"),
        ).alias("counts"),
        F.struct("file_path", "line_no").alias("place"),
    )
    return (
        entries.filter(F.col("report_date").isNotNull())
        .groupBy("source", "table_name", "report_date")
        .agg(F.min_by("counts", "place").alias("counts"))
        .select("source", "table_name", "report_date", "counts.*")
    )
