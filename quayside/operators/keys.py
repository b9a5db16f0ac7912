"""Cross-table key lookups: match loaded rows against the person and entity registers."""

from __future__ import annotations

import functools
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import to_long
from quayside.functions.expressions import column, quoted
from quayside.functions.padding import trim_to_null
from quayside.operators.joins import get_latest_per_key, materialized_lookup_join
from quayside.operators.records import with_column_once
from quayside.sources.archive import ARRIVAL_ORDER, LandingArchive


def _with_key(raw_df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    return with_column_once(raw_df, key_col, to_long(quoted(text_col))).filter(
        column(key_col).isNotNull()
    )


def extract_key_values(
    archive: LandingArchive, field_names: Collection[str]
) -> DataFrame:
    """Return the cells of the named fields (exact match) that parse to a non-null ``key_value``."""
    return _with_key(
        archive.cells(lambda field: field.name in field_names), "raw", "key_value"
    )


def find_orphan_keys(
    archive: LandingArchive, registers: Mapping[str, Sequence[DataFrame]]
) -> DataFrame:
    """Find key values in loaded rows that are missing from all registers, with their row counts.

    ``registers`` maps a field name to the raw tables whose column of that name lists the known
    values. Both sides are deduplicated before the join, so it has no hot keys.
    """
    known_keys_df = functools.reduce(
        DataFrame.union,
        (
            register_df.select(
                F.lit(field_name.lower()).alias("column_name"),
                to_long(quoted(field_name)).alias("key_value"),
            )
            for field_name, register_dfs in registers.items()
            for register_df in register_dfs
        ),
    )
    return (
        extract_key_values(archive, registers)
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .join(known_keys_df.distinct(), ["key_value", "column_name"], "anti")
        .select("table_name", "column_name", "key_value", "row_count")
    )


def get_current_holders(
    key_col: str, registers: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Return one row per key in the raw registers, with ``holder_kind`` and ``holder_name``.

    Each register is a (kind, records, name column) tuple. The holder comes from the first register
    that contains the key, using its record with the highest ``record_no``.
    """
    records_df = functools.reduce(
        DataFrame.union,
        (
            _with_key(register_df, key_col, key_col).select(
                column(key_col),
                F.lit(-rank).alias("preference"),
                "record_no",
                F.lit(kind).alias("holder_kind"),
                trim_to_null(quoted(name_col)).alias("holder_name"),
            )
            for rank, (kind, register_df, name_col) in enumerate(registers)
        ),
    )
    order_by = ["preference", "record_no"]
    return get_latest_per_key(records_df, [key_col], order_by).drop(*order_by)


def attach_holders(
    df: DataFrame, key_col: str, registers: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Left join each row to its holder from :func:`get_current_holders`, preserving row count."""
    return materialized_lookup_join(
        df, get_current_holders(key_col, registers), [key_col], costly_rows=True
    )


def get_latest_rows(
    archive: LandingArchive,
    table_name: str,
    key_col: str,
    columns: Sequence[str],
    record_filter: str | None = None,
) -> DataFrame:
    """Return ``columns`` of the latest row per key, by arrival order. Null keys are ignored."""
    df = archive.rows(table_name, record_filter, ARRIVAL_ORDER).filter(
        column(key_col).isNotNull()
    )
    projected_df = df.select(column(key_col), *map(column, columns), *ARRIVAL_ORDER)
    return get_latest_per_key(projected_df, [key_col], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
