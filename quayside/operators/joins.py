"""Joins and aggregations that handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from quayside.functions.expressions import column, quoted
from quayside.sources.scratch import ScratchTable
from quayside.sources.tables import create_small_df

# The session config key for the lookup table broadcast threshold, and its default.
BROADCAST_BYTES_SETTING = "spark.quayside.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A key with this fraction of the rows is hot. There can be at most 1 / HOT_KEY_SHARE such keys.
HOT_KEY_SHARE = 0.001
# The fraction of rows sampled to detect hot keys. This only affects which rows are salted.
_SEARCHED_SHARE = 0.01
# The maximum number of salts for a streaming join, which replicates the whole lookup per salt.
_STREAM_SALTS = 32

_WORD_BYTES = 8


def isin_integers(col_name: str, values: Sequence[int]) -> Column:
    """Like ``isin`` for a long list of integers, but without a JVM call per value."""
    if not values:
        return F.lit(False)
    return F.expr(f"{col_name} IN ({', '.join(f'{value:d}L' for value in values)})")


def fixed_row_bytes(df: DataFrame) -> int:
    """Return the in-memory size of one row, excluding variable-length data."""
    return _WORD_BYTES * (len(df.columns) + 1)


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of all rows. Complex types are measured by casting to string."""
    row_bytes = F.lit(fixed_row_bytes(df)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return F.zeroifnull(F.sum(row_bytes))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using an inner, left, semi or anti join.

    The lookup size is estimated first, unless ``lookup_bytes`` gives an upper bound. A small lookup
    is broadcast to avoid shuffling ``df``; otherwise the join is salted. Salting evaluates ``df``
    twice, so set ``costly_rows`` to materialize it first if it is expensive to compute.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup_df.agg(_estimate_total_bytes(lookup_df)).first()[0]
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    if lookup_bytes <= int(threshold):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(
        ScratchTable(df, "rows").rows if costly_rows else df, lookup_df, join_keys, how
    )


def materialized_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    costly_rows: bool = False,
) -> DataFrame:
    """Run a left :func:`lookup_join`, materializing and measuring the lookup in a single pass."""
    lookup_table = ScratchTable(
        lookup_df, "lookup", bytes=_estimate_total_bytes(lookup_df)
    )
    return lookup_join(
        df,
        lookup_table.rows,
        join_keys,
        "left",
        lookup_table.measures["bytes"],
        costly_rows,
    )


def join_local_rows(
    df: DataFrame,
    local_rows: Sequence[Sequence],
    schema: StructType | str,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a :func:`lookup_join` against local Python rows, estimating their size on the driver."""
    lookup_df = create_small_df(df.sparkSession, local_rows, schema)
    lookup_bytes = len(local_rows) * fixed_row_bytes(lookup_df) + len(
        repr(local_rows).encode()
    )
    return lookup_join(df, lookup_df, join_keys, how, lookup_bytes)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df``, including null, across all partitions.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition
    id, which is stable across task retries and also spreads out identical rows. A stream can't be
    sampled for hot keys in advance, so all its keys are treated as hot.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(
        *(column(key).cast(schema[key].dataType) for key in join_keys)
    )
    df, lookup_df = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    if df.isStreaming:
        is_hot = F.lit(True)
        num_salts = min(num_salts, _STREAM_SALTS)
    else:
        sample_df = df.sample(_SEARCHED_SHARE, seed=0)
        is_hot = isin_integers(
            "_key_hash", sample_df.freqItems(["_key_hash"], HOT_KEY_SHARE).first()[0]
        )
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn("_salt", salt).drop("_key_hash")
    replicated_df = lookup_df.withColumn("_salt", exploded_salts).drop("_key_hash")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(
        F.struct(*map(quoted, value_cols)), F.struct(*map(quoted, order_by))
    )
    grouped_df = df.groupBy(*map(quoted, keys)).agg(latest_row.alias("_last"))
    return grouped_df.select(*map(quoted, keys), "_last.*").select(
        *map(quoted, df.columns)
    )
