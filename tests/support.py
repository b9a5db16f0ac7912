"""Shared test helpers: Spark session setup, comparison against SQL, and landing area builders."""

from __future__ import annotations

import contextlib
import datetime
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.tables import SCHEMAS

DEFAULT_LANDED_AT = datetime.datetime(2025, 3, 1, 2)

# Use huge pages: on a VM, page faults on a fresh heap can take as long as the tests themselves.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC"
)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST, which must not affect any result."""
    os.environ.setdefault("JAVA_TOOL_OPTIONS", JVM_OPTIONS)
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):]}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as ``query`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES[str(column_type)] for column_type in expected.types]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result_df, expected.fetchall())


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append rows to a table as a new Parquet file. Columns missing from a mapping are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_archive(
    data_dir: Path,
    files: Mapping[str, str | Sequence[str]],
    landed_at: Mapping[str, datetime.datetime] | None = None,
    line_step: int = 1,
) -> str:
    """Write a landing archive from a mapping of ``source/table/name`` to sidecar text or lines.

    File IDs are assigned from 1 in the order given, excluding sidecars.
    """
    sidecars = {name: text for name, text in files.items() if name.endswith(".meta")}
    data_files = list(
        enumerate((name for name in files if name not in sidecars), start=1)
    )
    write_table(
        data_dir, "sidecars", [(f"/landing/{k}", text) for k, text in sidecars.items()]
    )
    write_table(
        data_dir,
        "landing_files",
        [
            (i, f"/landing/{name}", (landed_at or {}).get(name, DEFAULT_LANDED_AT))
            for i, name in data_files
        ],
    )
    write_table(
        data_dir,
        "landing_lines",
        [
            (file_id, line_no * line_step, line)
            for file_id, name in data_files
            for line_no, line in enumerate(files[name], start=1)
        ],
    )
    return str(data_dir)


def write_folder(root: Path, files: Mapping[str, str | Sequence[str]]) -> Path:
    """Write files under ``root`` from a mapping of relative path to full text or lines."""
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        text = (
            content
            if isinstance(content, str)
            else "".join(line + "\n" for line in content)
        )
        path.write_bytes(text.encode())
    return root


def get_file_states(directory: Path) -> dict[Path, tuple[int, bytes]]:
    """Return each file's modification time and content, to verify that nothing changed."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    counts = []
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        counts.append(sc.statusStore().lastStageAttempt(stage_id).inputRecords())
