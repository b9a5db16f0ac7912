"""Clean and cast raw string columns. Every transform here is a projection or a filter."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.convert import CONVERSIONS, fails, to_double, to_long
from quayside.functions.expressions import (
    SqlExpression,
    sql_column_ref,
    quoted,
    select_sql,
)
from quayside.functions.padding import null_if_blank, trim
from quayside.layout import (
    FORCED_LONG_NAMES,
    RECORD_FILTERS,
    RECORD_TYPE_FIELD,
    SUPPORTED_DATE_FORMAT,
    Field,
    Layout,
)

log = logging.getLogger(__name__)

# Spark generates one method per projection, and the JVM won't JIT-compile a method with many more
# conversions than this. Without a workaround, a table of 50 fields loads four times slower.
_NARROW_LAYOUT_MAX_FIELDS = 10

_CELL_TYPE = "struct<column_name: string, field_type: string, raw_value: string>"


def _passthrough_columns(columns: Iterable[str]) -> dict[str, str]:
    return {name: sql_column_ref(name) for name in columns}


def replace_columns(
    table: DataFrame, columns: Iterable[str], expression: SqlExpression
) -> DataFrame:
    """Replace each of the given columns with the result of applying ``expression`` to it."""
    actual_names = {name.lower(): name for name in table.columns}
    replacements = {
        actual_names.get(name.lower(), name): expression.sql(sql_column_ref(name))
        for name in columns
    }
    return select_sql(table, _passthrough_columns(table.columns) | replacements)


def _text_columns(table: DataFrame) -> list[str]:
    return [name for name, data_type in table.dtypes if data_type == "string"]


def trim_columns(table: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim spaces and control characters from both ends. Defaults to all string columns."""
    return replace_columns(
        table, _text_columns(table) if columns is None else columns, trim
    )


def blank_to_null(table: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace blank values with null, leaving others untrimmed. Defaults to all string columns."""
    names = _text_columns(table) if columns is None else columns
    return replace_columns(table, names, null_if_blank)


def parse_long_columns(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings as 64-bit integers. Invalid or overflowing values become null."""
    return replace_columns(table, columns, to_long)


def parse_double_columns(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings with a decimal comma or point as doubles. Invalid values become null."""
    return replace_columns(table, columns, to_double)


def parse_date_columns(
    table: DataFrame, columns: Iterable[str], date_format: str = SUPPORTED_DATE_FORMAT
) -> DataFrame:
    """Leniently parse year-month-day strings as dates. An unsupported format yields all nulls."""
    names = list(columns)
    return replace_columns(
        table, names, _get_conversion(Field(", ".join(names), "date", date_format))
    )


def force_key_types(
    table: DataFrame, long_names: Collection[str] = FORCED_LONG_NAMES
) -> DataFrame:
    """Cast string columns to long if their name exactly matches a shared identifier.

    Layouts apply this rule automatically; use this for raw tables that have no layout.
    """
    return parse_long_columns(
        table, [name for name in _text_columns(table) if name in long_names]
    )


def lowercase_columns(table: DataFrame) -> DataFrame:
    return table.toDF(*(name.lower() for name in table.columns))


def filter_record_type(table: DataFrame, filter_name: str | None = None) -> DataFrame:
    """Apply a named record filter to a raw table. A missing or unknown name keeps every row.

    Apply this before cleaning: the match is exact, so padded record types are filtered out.
    """
    if filter_name in RECORD_FILTERS:
        return table.filter(F.col(RECORD_TYPE_FIELD) == RECORD_FILTERS[filter_name])
    if filter_name is not None:
        log.warning(
            "there is no record filter named %r; every row is kept", filter_name
        )
    return table


def _get_conversion(field: Field) -> SqlExpression:
    if field.conversion == "unsupported":
        log.warning(
            "%s has the unsupported format %r and is null",
            field.name,
            field.date_format,
        )
    return CONVERSIONS[field.conversion]


def _force_subexpression_elimination(value: str) -> str:
    """Repeat an expression so Spark evaluates it once in its own method. The value is unchanged."""
    return f"greatest({value}, {value})"


def cast_by_schema(
    table: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns in layout order, trimming and casting each to its type.

    Blank and unparseable values become null; no rows are dropped. Undeclared columns are dropped,
    except those in ``keep``, which come first and are passed through unchanged.
    """
    exprs = [
        _get_conversion(field).sql(sql_column_ref(field.name))
        for field in layout.require_valid()
    ]
    if layout.width > _NARROW_LAYOUT_MAX_FIELDS:
        exprs = map(_force_subexpression_elimination, exprs)
    exprs_by_name = {field.name: expr for field, expr in zip(layout, exprs)}
    return select_sql(table, _passthrough_columns(keep) | exprs_by_name)


def clean_table(
    table: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Run the full cleaning pass: :func:`cast_by_schema`, then lowercase the column names."""
    return lowercase_columns(cast_by_schema(table, layout, keep))


def parse_failures(
    table: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each non-blank raw value that cleaning would convert to null."""
    cells = (
        F.struct(F.lit(field.column_name), F.lit(field.type), quoted(field.name)).cast(
            _CELL_TYPE
        )
        for field in layout.require_valid()
        if field.can_fail
    )
    cells_df = table.select(
        *map(quoted, keep), F.inline(F.array(*cells).cast(f"array<{_CELL_TYPE}>"))
    )
    return cells_df.filter(fails("raw_value", "field_type")).withColumn(
        "raw_value", trim("raw_value")
    )
