"""Process a run's selected tables in order, stopping at the first failure."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.errors import IngestHalted, QuaysideError, UnknownTableError
from quayside.functions.expressions import quoted
from quayside.layout import Layout
from quayside.operators.records import (
    extract_failed_lines,
    failed_values,
    load_rows,
    load_with_failed_lines,
)
from quayside.plans.config import IngestConfig
from quayside.selection import parse_selection
from quayside.sources.landing import PATH_PARTS, LandingFolder, origin_columns

Result = TypeVar("Result")


def resolve_run_order(landing: LandingFolder, selection: str | None) -> list[str]:
    """Return the selected table names in order, deduplicated.

    An entry that matches no table is kept as is, so that it later fails as an unknown table.
    """
    names = (
        name
        for entry in parse_selection(selection)
        for name in landing.tables(entry.pick(landing.folder_names())) or [entry.text]
    )
    return list(dict.fromkeys(names))


def get_lines_to_load(
    landing: LandingFolder, config: IngestConfig, table: str
) -> DataFrame:
    """Return a table's lines, pinned to the current file listing, with the columns a load needs."""
    return landing.lines(table, keep=["file_uri"] if config.log_failures else [])


def write_unfinished(
    lines_df: DataFrame,
    table: str,
    layout: Layout,
    config: IngestConfig,
    row_observation: Observation | None = None,
) -> int:
    """Write a table's output without its completion marker and return the input line count.

    If given, ``row_observation`` records the snapshot's row count as its ``rows`` metric.
    """
    if config.log_failures:
        return _write_with_failure_log(lines_df, table, layout, config, row_observation)
    line_observation = Observation()
    observed_df = lines_df.select("line_text").observe(
        line_observation, F.count("*").alias("lines")
    )
    typed_df = load_rows(observed_df, layout, config.delimiter, config.record_filter)
    _write_rows(typed_df, table, config, row_observation)
    return line_observation.get["lines"]


def _write_rows(
    df: DataFrame, table: str, config: IngestConfig, row_observation: Observation | None
) -> None:
    if row_observation is not None:
        df = df.observe(row_observation, F.count("*").alias("rows"))
    config.snapshots(df.sparkSession).write_unfinished(df, table, config.run_date)


def _write_with_failure_log(
    lines_df: DataFrame,
    table: str,
    layout: Layout,
    config: IngestConfig,
    row_observation: Observation | None,
) -> int:
    """Write the snapshot and the failure log from a single scan, persisted to executor disk."""
    spark = lines_df.sparkSession
    line_observation = Observation()
    partition_count = F.size(F.collect_set("partition"))
    observed_df = (
        lines_df.withColumn("partition", F.spark_partition_id())
        .observe(
            line_observation,
            F.count("*").alias("lines"),
            partition_count.alias("partitions"),
        )
        .drop("partition")
    )
    loaded_df = load_with_failed_lines(
        observed_df, layout, config.delimiter, config.record_filter
    )
    loaded_df.persist(StorageLevel.DISK_ONLY)
    try:
        _write_rows(
            loaded_df.select(*map(quoted, layout.column_names)),
            table,
            config,
            row_observation,
        )
        metrics = line_observation.get
        origin_cols = origin_columns(F.col("file_uri"), PATH_PARTS)
        failed_lines_df = extract_failed_lines(loaded_df).select(
            *origin_cols, "line_text"
        )
        failures_df = failed_values(
            failed_lines_df, layout, config.delimiter, config.record_filter, PATH_PARTS
        )
        config.failure_log(spark).write(failures_df, table)
    finally:
        loaded_df.unpersist()
    # A retried task may read its partition from the cache and observe no lines. Recount if so.
    all_partitions_observed = metrics["partitions"] == lines_df.rdd.getNumPartitions()
    return metrics["lines"] if all_partitions_observed else lines_df.count()


def process_unfinished_tables(
    landing: LandingFolder,
    config: IngestConfig,
    tables: list[str],
    prepare: Callable[[str, Layout], Result],
    commit: Callable[[str, Result], None],
) -> dict[str, Result]:
    """Prepare and commit each table that has no completed snapshot for the run date.

    Tables are validated in order before any work starts, and only those before the first invalid
    table are prepared. Preparation runs concurrently, but commits run strictly in order, so no
    table after a failed one is committed, even if it was fully prepared.

    Raises:
        IngestHalted: If a table failed. Raised after all in-flight work has ended.
    """
    known_tables = set(landing.tables(tables))
    finished_tables = known_tables.intersection(
        config.snapshots(landing.spark).marks(config.run_date)
    )
    layouts = landing.layouts(sorted(known_tables - finished_tables))

    valid_tables: list[str] = []
    failures: dict[str, BaseException] = {}
    for table in (table for table in tables if table not in finished_tables):
        try:
            if table not in known_tables:
                raise UnknownTableError(f"no sidecar under {landing.root} matches it")
            layouts[table].require_valid().require_filterable(config.record_filter)
        except QuaysideError as error:
            failures[table] = error
            break
        valid_tables.append(table)

    results: dict[str, Result] = {}
    thread_target = inheritable_thread_target(landing.spark)
    pool = ThreadPoolExecutor(config.parallel_tables)
    try:
        futures = {
            name: pool.submit(thread_target(prepare), name, layouts[name])
            for name in valid_tables
        }
        for table, future in futures.items():
            try:
                commit(table, future.result())
            except Exception as error:
                failures[table] = error
                break
            results[table] = future.result()
    finally:
        pool.shutdown(cancel_futures=True)

    if failures:
        outcomes = dict.fromkeys(tables, "not_started")
        outcomes.update(dict.fromkeys([*finished_tables, *results], "finished"))
        first_failed = next(table for table in tables if table in failures)
        outcomes[first_failed] = "failed"
        raise IngestHalted(
            first_failed, str(failures[first_failed]), outcomes
        ) from failures[first_failed]
    return results
