"""Strict conversions between strings, date parts, dates and timezone-naive midnight timestamps."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame

from quayside.functions import temporal
from quayside.functions.convert import to_long
from quayside.functions.expressions import column, quoted

TemporalType = Literal["date", "timestamp"]


def _get_converter(to: TemporalType) -> Callable[[Column], Column]:
    if to not in ("date", "timestamp"):
        raise ValueError(f"the target is 'date' or 'timestamp', not {to!r}")
    return temporal.calendar_day if to == "date" else temporal.midnight


def iso_to_temporal(
    table: DataFrame,
    columns: Iterable[str],
    to: TemporalType = "date",
    strict: bool = True,
) -> DataFrame:
    """Parse ISO date strings in place. Invalid values fail the query, or are null if not strict."""
    parse = temporal.strict_iso_date if strict else temporal.iso_date
    convert = _get_converter(to)
    return table.withColumns({name: convert(parse(column(name))) for name in columns})


def parts_to_temporal(
    table: DataFrame,
    year: str,
    month: str,
    day: str,
    name: str,
    to: TemporalType = "date",
) -> DataFrame:
    """Add column ``name`` from string or integer date parts, with null for invalid dates."""
    parts = (to_long(f"string({quoted(part)})") for part in (year, month, day))
    return table.withColumn(name, _get_converter(to)(temporal.date_from_parts(*parts)))


def convert_date_timestamp(
    table: DataFrame, columns: Iterable[str], to: TemporalType
) -> DataFrame:
    """Truncate timestamps to dates, or convert dates to midnight timestamps, in place."""
    convert = _get_converter(to)
    return table.withColumns({name: convert(column(name)) for name in columns})
