"""Row count reconciliation between landed lines and loaded tables.

Every line that doesn't produce a row counts as lost, including blank and filtered lines. Values
that were converted to null don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = (
    "table_name",
    "parquet_rows",
    "csv_lines",
    "lines_in_error",
    "error_rate",
)


def lost_lines() -> Column:
    """Return lines minus rows, which is negative if landed files were removed after the load."""
    return F.col("csv_lines") - F.col("parquet_rows")


def error_rate() -> Column:
    """Return the fraction of lines that were lost, or null if there are no lines."""
    return F.try_divide(lost_lines(), F.col("csv_lines"))


def with_error_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``lines_in_error`` and ``error_rate``, derived from ``parquet_rows`` and ``csv_lines``."""
    return counts_df.withColumns(
        {"lines_in_error": lost_lines(), "error_rate": error_rate()}
    )
