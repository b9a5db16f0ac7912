"""Schemas of the data directory's Parquet tables, and helpers to read, write and create tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.paths import decode_uri
from quayside.sources import filesystem

# Each table is stored at <data_dir>/<name>.parquet, as a single file or a folder of files.
SCHEMAS = {
    "sidecars": "file_path string, sidecar_text string",
    "landing_files": "file_id long, file_path string, landed_at timestamp_ntz",
    "landing_lines": "file_id long, line_no long, line_text string",
    "snapshot_files": "file_path string, modified_at timestamp_ntz",
    "account_snapshots": """
        folder_name string, line_type string, account_id long, i_uniq_kpi long, product string,
        account_status string, opened_on date, balance double""",
    "report_lines": "file_path string, line_no long, line_text string",
    "raw_persons": """
        record_no long, line_type string, i_uniq_kpi string, i_regrp_kpi string, id_rp_pers string,
        id_rp_pers_lg string, full_name string, born_on string, dependents string, income string,
        updated_on string, remark string, filler string""",
    "raw_entities": """
        record_no long, line_type string, i_uniq_kpi string, id_rp_ej string,
        i_uniq_kpi_jurid_m string, id_rp_ga string, legal_name string, registered_on string,
        closing_year string, closing_month string, closing_day string, turnover string""",
    "control_figures": """
        figure_id long, file_id long, batch_no long, measure string, figure_text string""",
    "events": "event_id long, ts timestamp_ntz",
}

DEFAULT_BYTES_PER_BATCH = 64 * 1024**3
# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read zero or more Parquet paths. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(*map(filesystem.literal, paths))


def overwrite_folder(df: DataFrame, folder: str, marker: bool = True) -> None:
    """Overwrite a folder with Parquet files. ``marker`` overrides Spark's ``_SUCCESS`` setting."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", marker)
    writer.mode("overwrite").parquet(folder)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, SCHEMAS[name], table_path(data_dir, name))


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a new table, selecting its schema's columns from ``df``. Fails if it already exists."""
    df.select(*StructType.fromDDL(SCHEMAS[name]).names).write.parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int
) -> DataFrame:
    """Read a table as a stream of the Parquet files that are added to it."""
    # The file source requires a directory or a glob. Using a glob also matches a single-file table.
    glob_pattern = filesystem.join(filesystem.literal(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
        glob_pattern
    )


def count_rows_by_folder(reader: DataFrameReader, folders: Sequence[str]) -> list[int]:
    """Count the rows in each folder, excluding its subfolders, in a single scan.

    The folders must exist and be given as fully qualified paths.
    """
    if not folders:
        return []
    # recursiveFileLookup disables partition discovery on subfolders.
    df = reader.load(
        [filesystem.literal(folder) for folder in folders], recursiveFileLookup=True
    )
    file_counts_df = df.groupBy(F.col("_metadata.file_path").alias("uri")).count()
    parent_folder = F.regexp_replace(decode_uri(F.col("uri")), r"/[^/]*\z|/(?=/)", "")
    folder_counts = dict(file_counts_df.groupBy(parent_folder).sum("count").collect())
    return [folder_counts.get(re.sub("/+", "/", folder), 0) for folder in folders]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
