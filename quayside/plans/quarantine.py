"""Quarantine the malformed lines that the load drops, so that the data provider can fix them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.records import count_line_fields, with_column_once
from quayside.sources.archive import LandingArchive
from quayside.sources.tables import read_parquet


class QuarantineResult(NamedTuple):
    """All non-blank lines of the tables' data files, split into malformed and well-formed."""

    malformed: DataFrame
    well_formed: DataFrame


def quarantine_malformed_lines(
    archive: LandingArchive, folder: str
) -> QuarantineResult:
    """Write all malformed lines to a new folder, partitioned by table.

    Each line is stored with its origin and its expected and actual field counts. Returns the
    malformed lines as written, and the well-formed lines for further processing.
    """
    lines_df = with_column_once(
        archive.table_lines(), "found_fields", count_line_fields(archive.delimiter)
    )
    lines_df = lines_df.select(
        "file_id",
        "line_no",
        "table_name",
        F.col("width").alias("expected_fields"),
        "found_fields",
        "line_text",
    )
    is_well_formed = F.col("found_fields") == F.col("expected_fields")
    # Rebalance to avoid small files: malformed lines are sparse and spread across all tasks.
    malformed_df = lines_df.filter(~is_well_formed).hint("rebalance", "table_name")
    malformed_df.write.partitionBy("table_name").parquet(folder)
    quarantined_df = read_parquet(archive.spark, lines_df.schema, folder).select(
        lines_df.columns
    )
    return QuarantineResult(
        quarantined_df,
        lines_df.filter(is_well_formed).drop("expected_fields", "found_fields"),
    )
