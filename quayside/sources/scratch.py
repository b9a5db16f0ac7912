"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.sources import filesystem
from quayside.sources.tables import read_parquet

_CREATED_TABLES: contextvars.ContextVar[list[ScratchTable]] = contextvars.ContextVar(
    "scratch tables"
)


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quayside-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.startswith("local"):
        return "file://" + _get_local_root().name
    raise QuaysideError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    A session on a single machine may leave that unset, and then gets a temporary folder that lasts
    as long as the process.
    """
    return filesystem.child_path(
        _get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}"
    )


def next_run_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return the next ``<output_dir>/run-<number>``, or a scratch path if ``output_dir`` is unset.

    Each run gets its own folder, so a rerun never conflicts with or overwrites earlier output.
    """
    if not output_dir:
        return new_scratch_path(spark, prefix)
    suffixes = (
        name.removeprefix("run-")
        for name in filesystem.list_subfolders(spark, output_dir)
    )
    last_run = max(
        (int(suffix) for suffix in suffixes if suffix.isdecimal()), default=0
    )
    return filesystem.child_path(output_dir, f"run-{last_run + 1}")


@contextlib.contextmanager
def cleaned_up() -> Iterator[None]:
    """Drop all scratch tables created inside this context on exit.

    A DataFrame returned by a job may still depend on them, so write or collect it inside the block.
    """
    token = _CREATED_TABLES.set(created_tables := [])
    try:
        yield
    finally:
        _CREATED_TABLES.reset(token)
        for table in created_tables:
            table.drop()


class ScratchTable:
    """A DataFrame materialized to Parquet and read back to truncate its lineage.

    ``rows`` is the materialized DataFrame and ``count`` is its row count. ``measures`` holds the
    values of any aggregates passed as keyword arguments. All metrics are observed during the write,
    so they need no extra scan.
    """

    write_options: Mapping[str, str] = {}

    def __init__(self, df: DataFrame, prefix: str, **measures: Column) -> None:
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, prefix)
        _CREATED_TABLES.get([]).append(self)
        observation = Observation()
        metric_cols = [measure.alias(name) for name, measure in measures.items()]
        observed_df = df.observe(observation, F.count("*").alias("count"), *metric_cols)
        observed_df.write.options(**self.write_options).parquet(self._folder)
        self.measures = observation.get
        self.count: int = self.measures["count"]
        self.rows = read_parquet(self._spark, df.schema, self._folder)

    def drop(self) -> None:
        """Delete this table's scratch folder."""
        fs, path = filesystem.resolve(self._spark, self._folder)
        fs.delete(path, True)
