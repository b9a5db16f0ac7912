"""Parsing of sidecars, the ``.meta`` files that declare a table's schema.

A sidecar has one field per line, as ``name|type`` or ``name|date|format``. Blank lines and lines
whose first character is ``#`` are skipped. The functions here take a DataFrame of sidecars with
the columns ``file_path``, ``source``, ``table_name`` and ``sidecar_text``.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import LayoutError
from quayside.functions.padding import is_blank, trim_to_null
from quayside.functions.text import lower
from quayside.layout import FORCED_LONG_NAMES, TYPE_TOKENS, Layout, Separators

# Spark config keys and defaults that cap the number of layouts, and their total field count, that
# a job collects to the driver and ships to executors.
LAYOUT_LIMIT_DEFAULTS = {
    "spark.quayside.maxLayouts": 100_000,
    "spark.quayside.maxLayoutFields": 1_000_000,
}


def _resolve_field_type(
    name: Column, type_token: Column, long_names: Collection[str]
) -> Column:
    type_map = F.create_map(
        *map(F.lit, itertools.chain.from_iterable(TYPE_TOKENS.items()))
    )
    return F.when(name.isin(*long_names), "long").when(
        type_token.isNotNull(), F.coalesce(type_map[type_token], F.lit("string"))
    )


def parse_field_lines(
    sidecars: DataFrame,
    long_names: Collection[str] = FORCED_LONG_NAMES,
    separators: Separators = Separators(),
) -> DataFrame:
    """Parse sidecars into one row per field line, including invalid ones. Missing tokens are null.

    ``line_no`` counts all lines of the sidecar, while ``ordinal`` counts only field lines. A sidecar
    with no field lines yields a single row in which both are null.
    """
    numbered_lines_sql = "transform(lines, (text, i) -> struct(i + 1 AS line_no, text))"
    is_skipped_sql = f"{is_blank.sql('line.text')} OR startswith(line.text, '#')"
    field_lines = F.expr(
        f"filter({numbered_lines_sql}, line -> NOT ({is_skipped_sql}))"
    )
    name, type_token, date_format = (
        trim_to_null(f"get(tokens, {i})") for i in range(3)
    )
    metadata_cols = ["file_path", "source", "table_name"]
    field_type = _resolve_field_type(
        F.col("field_name"), F.col("type_token"), long_names
    )
    return (
        sidecars.withColumn(
            "lines", F.split("sidecar_text", re.escape(separators.line))
        )
        .select(
            *metadata_cols, F.posexplode_outer(field_lines).alias("position", "line")
        )
        .withColumn("tokens", F.split("line.text", re.escape(separators.token)))
        .select(
            *metadata_cols,
            "line.line_no",
            (F.col("position") + 1).alias("ordinal"),
            name.alias("field_name"),
            lower(type_token).alias("type_token"),
            date_format.alias("date_format"),
        )
        .withColumns(
            {
                "column_name": lower(F.col("field_name")),
                "field_type": field_type,
                "date_format": F.when(field_type == "date", F.col("date_format")),
            }
        )
    )


def build_schema_catalog(
    sidecars: DataFrame,
    long_names: Collection[str] = FORCED_LONG_NAMES,
    separators: Separators = Separators(),
) -> DataFrame:
    """Return one row per sidecar field with its resolved type, including invalid layouts."""
    return (
        parse_field_lines(sidecars, long_names, separators)
        .filter(F.col("ordinal").isNotNull())
        .select(
            "file_path",
            "source",
            "table_name",
            "ordinal",
            "field_name",
            "column_name",
            "field_type",
            "date_format",
        )
    )


def _select_first_by_path(sidecars: DataFrame, *group_cols: str) -> DataFrame:
    first_row = F.min_by(F.struct("*"), "file_path").alias("first")
    return sidecars.groupBy(*group_cols).agg(first_row).select("first.*")


def select_table_sidecars(sidecars: DataFrame) -> DataFrame:
    """Select the first sidecar by path for each table. Its layout applies to all sources."""
    return _select_first_by_path(sidecars, "table_name")


def select_folder_sidecars(sidecars: DataFrame) -> DataFrame:
    """Select the first sidecar by path for each source and table, as a single-source run would."""
    return _select_first_by_path(sidecars, "source", "table_name")


def collect_layouts(
    sidecars: DataFrame,
    key: str,
    long_names: Collection[str] = FORCED_LONG_NAMES,
    separators: Separators = Separators(),
) -> dict[str, Layout]:
    """Collect layouts into a dict keyed by the unique column ``key``, in path order.

    A schema must be known before a scan can be defined, so layouts are the only data that jobs
    collect to the driver. They are not validated here; see :attr:`Layout.problem`.
    """
    conf = sidecars.sparkSession.conf
    max_layouts, max_fields = (
        int(conf.get(name, str(n))) for name, n in LAYOUT_LIMIT_DEFAULTS.items()
    )
    rows = sorted(
        sidecars.select("file_path", key, "sidecar_text").take(max_layouts + 1)
    )
    layouts = {
        name: Layout.parse(text, path, long_names, separators)
        for path, name, text in rows
    }
    if (
        len(rows) > max_layouts
        or sum(layout.width for layout in layouts.values()) > max_fields
    ):
        raise LayoutError(
            f"too many tables or fields for one job: see {', '.join(LAYOUT_LIMIT_DEFAULTS)}"
        )
    return layouts
