"""Strict date conversions, with no rollover and no time zone handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999."""
    parts = [part.try_cast("int") for part in (year, month, day)]
    zero = F.lit(0)
    timestamp = F.try_make_timestamp_ntz(*parts, zero, zero, zero)
    return F.when(parts[0].between(1, 9999), calendar_day(timestamp))


def iso_date(text: Column) -> Column:
    """Parse ``year``, ``year-month`` or ``year-month-day``. Padded or other text returns null."""
    parts = F.split(F.concat(text, F.lit("-1-1")), "-")
    return F.when(
        text.rlike(r"^\d{4}(?:-\d\d?){0,2}\z"),
        date_from_parts(parts[0], parts[1], parts[2]),
    )


def strict_iso_date(text: Column) -> Column:
    """Like :func:`iso_date`, but an invalid date fails the query. Nulls pass through."""
    error = F.raise_error(F.concat(F.lit("not an ISO date: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(iso_date(text), error))


def folder_date(name: Column) -> Column:
    """Parse a yyyy-MM-dd folder name as a date; return null for any other name."""
    return F.when(F.length(name) == len("yyyy-MM-dd"), iso_date(name))


def calendar_day(moment: Column) -> Column:
    return moment.cast("date")


def midnight(day: Column) -> Column:
    return calendar_day(day).cast("timestamp_ntz")
