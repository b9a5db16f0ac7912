"""Idempotent batch output: each batch has its own folder, so it is safe to retry after a failure."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import filesystem
from quayside.sources.tables import UNLIMITED_FILE_AGE, overwrite_folder

_BATCH_FOLDER_PATTERN = re.compile(r"batch-(\d+)", re.ASCII)


@dataclasses.dataclass(frozen=True)
class BatchFolders:
    """Parquet folders ``<root>/batch-<id>``. A batch is committed by its ``_SUCCESS`` marker."""

    spark: SparkSession
    root: str

    def path(self, batch_id: int) -> str:
        if batch_id < 0:
            raise ValueError("batch numbers start at 0")
        return filesystem.child_path(self.root, f"batch-{batch_id:d}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same ID."""
        overwrite_folder(df, self.path(batch_id))

    def append(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch after the last committed one."""
        self.write(df, max(self.finished(), default=-1) + 1)

    def finished(self) -> list[int]:
        names = filesystem.list_finished_folders(self.spark, self.root)
        return sorted(
            int(match[1])
            for match in map(_BATCH_FOLDER_PATTERN.fullmatch, names)
            if match
        )

    def read(
        self, batch_ids: Iterable[int], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given batches. ``batch_ids`` may be empty if ``like`` provides the schema."""
        reader = (
            self.spark.read if like is None else self.spark.read.schema(like.schema)
        )
        return reader.parquet(
            *(filesystem.literal(self.path(batch_id)) for batch_id in batch_ids)
        )

    def stream(self, like: DataFrame) -> DataFrame:
        """Read all batches as a stream. No batch may be partially written while it runs."""
        reader = self.spark.readStream.schema(like.schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(filesystem.join(filesystem.literal(self.root), "batch-*"))
