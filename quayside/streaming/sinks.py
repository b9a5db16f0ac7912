"""Streaming sinks that write to tables with exactly-once semantics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.operators.joins import get_latest_per_key
from quayside.sources import filesystem
from quayside.sources.batches import BatchFolders
from quayside.sources.tables import read_parquet

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _with_session_config(
    stream_df: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session with config overrides. The original is unchanged."""
    spark = stream_df.sparkSession
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    # Use a global temp view to share the logical plan between sessions.
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_available_now(writer: DataStreamWriter, target: str) -> None:
    """Process all available data, resuming from the checkpoint under ``target``."""
    checkpoint_dir = filesystem.child_path(target, "progress")
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(df: DataFrame, target: str, large_state: bool = False) -> DataFrame:
    """Append a stream to ``<target>/rows`` through Spark's transactional file sink.

    If ``large_state`` is set, state is kept off-heap in RocksDB. State store settings already
    configured on the session take precedence.
    """
    spark = df.sparkSession
    output_dir = filesystem.child_path(target, "rows")
    if large_state:
        state_config = {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_CONFIG.items()
        }
        df = _with_session_config(df, state_config)
    run_available_now(
        df.writeStream.format("parquet").option("path", output_dir), target
    )
    return read_parquet(spark, df.schema, output_dir)


def run_streaming_aggregation(
    agg_df: DataFrame,
    keys: Sequence[str],
    target: str,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run a streaming aggregation grouped by ``keys``, and return its current result.

    Each micro-batch writes only the groups it updated, to its own folder under ``<target>/changes``.
    ``state_partitions`` cannot change after the first run. It defaults to one partition per core,
    since every state partition commits files in every batch.
    """
    spark = agg_df.sparkSession
    changes = BatchFolders(spark, filesystem.child_path(target, "changes"))

    def with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("_batch", F.lit(batch_id).cast("long"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes.write(with_batch_id(batch_df, batch_id), batch_id)

    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    stream_df = _with_session_config(
        agg_df, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch), target
    )
    changes_df = changes.read(changes.finished(), like=with_batch_id(agg_df, 0))
    return get_latest_per_key(changes_df, keys, ["_batch"]).drop("_batch")


def run_streaming_merge(
    df: DataFrame, target: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Incrementally merge a stream into a table under ``<target>/versions``, and return the table.

    Applying ``merge_fn`` to partial results must give the same result as applying it to all their
    input rows. Each micro-batch is merged on its own into ``<target>/changes``, and those changes
    are compacted into the table once the stream has caught up, so the table is rewritten once per
    call rather than once per batch. A version's number is the ID of the last batch it includes.
    """
    spark = df.sparkSession
    versions = BatchFolders(spark, filesystem.child_path(target, "versions"))
    changes = BatchFolders(spark, filesystem.child_path(target, "changes"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (versions if batch_id == 0 else changes).write(merge_fn(batch_df), batch_id)

    run_available_now(df.writeStream.foreachBatch(write_batch), target)
    latest_version = versions.finished()[-1:]
    if pending_ids := [
        batch_id for batch_id in changes.finished() if batch_id > latest_version[0]
    ]:
        combined_df = versions.read(latest_version, like=df).unionByName(
            changes.read(pending_ids, like=df)
        )
        versions.write(merge_fn(combined_df), pending_ids[-1])
        latest_version = pending_ids[-1:]
    return versions.read(latest_version, like=df)
