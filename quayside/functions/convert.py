"""Lenient type conversions for ingestion: padding is ignored and invalid values become null.

Arguments are column names or SQL expressions. Results don't depend on the session's ANSI mode.

A regex defines what each type accepts, but matching is ten times as expensive as casting, and a
failed cast incurs an exception. Values whose first and last characters look valid therefore take a
fast path straight to the cast, which agrees with the regex for such values. Only the remaining
values are matched against the regex first.
"""

from __future__ import annotations

from collections.abc import Callable

from quayside.functions.expressions import SqlExpression
from quayside.functions.padding import (
    PADDING_PATTERN,
    is_blank,
    last_byte,
    trim_to_null,
)

_DECIMAL = r"(?:\d+(?:[.,]\d*)?|[.,]\d+)(?:[eE][+-]?\d+)?"
_HEXADECIMAL = r"0[xX](?:[\da-fA-F]+(?:[.,][\da-fA-F]*)?|[.,][\da-fA-F]+)[pP][+-]?\d+"
_DAY = r"(\d{4})-(\d\d?)-(\d\d?)(?!\d)"
# Full-match regexes for a trimmed value of each type. They behave the same in Python and Spark.
FORMS = {
    "long": r"[+-]?\d+",
    "double": rf"[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity)",
    "date": rf"{_DAY}.*",
}

_PADDED = rf"^{PADDING_PATTERN}(?:%s){PADDING_PATTERN}\z"
_LONG = _PADDED % FORMS["long"]
_DOUBLE = _PADDED % FORMS["double"]
_DATE = rf"^{PADDING_PATTERN}{_DAY}"
# Matches Spark's string representation of dates in years 1 to 9999.
_DATE_IN_RANGE = r"^(?!0000)\d{4}-.*"


def _looks_numeric(text: str) -> str:
    """Check that the text starts with a digit, sign or decimal separator and ends with a digit."""
    last = last_byte(text)
    return f"{text} >= '+' AND {text} < ':' AND {last} >= binary('0') AND {last} <= binary('9')"


@SqlExpression
def to_long(text: str) -> str:
    """Parse optionally signed ASCII digits as a 64-bit integer, allowing any leading zeros."""
    is_castable = f"{_looks_numeric(text)} OR {text} RLIKE r'{_LONG}'"
    return f"if({is_castable}, try_cast({text} AS BIGINT), NULL)"


@SqlExpression
def to_double(text: str) -> str:
    """Parse a double with a comma or dot as the decimal separator and no thousands separator."""
    is_castable = f"{_looks_numeric(text)} OR {text} RLIKE r'{_DOUBLE}'"
    return f"if({is_castable}, try_cast(replace({text}, ',', '.') AS DOUBLE), NULL)"


def _parse_strict_date(text: str) -> str:
    """Parse a valid, zero-padded date (the common case); return null for anything else."""
    looks_like_date = f"{text} >= '1' AND substring({text}, 5, 1) = '-' AND substring({text}, 8, 1) = '-'"
    return f"if({looks_like_date}, try_to_date({text}), NULL)"


def _parse_lenient_date(text: str) -> str:
    year, month, day = (
        f"int(regexp_extract({text}, r'{_DATE}', {group}))" for group in (1, 2, 3)
    )
    rolled_date = (
        f"date_add(add_months(make_date({year}, 1, 1), {month} - 1), {day} - 1)"
    )
    date_in_range = (
        f"try_to_date(regexp_extract(string({rolled_date}), r'{_DATE_IN_RANGE}', 0))"
    )
    return f"if({text} RLIKE r'{_DATE}', {date_in_range}, NULL)"


@SqlExpression
def to_date(text: str) -> str:
    """Parse a leading year-month-day. Months and days roll over, so February 30 falls in March.

    Trailing text such as a time of day is ignored. Results outside years 1 to 9999 are null.
    """
    return f"coalesce({_parse_strict_date(text)}, {_parse_lenient_date(text)})"


@SqlExpression
def rolls_over(text: str) -> str:
    """Check whether :func:`to_date` rolls an out-of-range month or day over to another date."""
    literal_date = f"try_to_date(regexp_extract({text}, r'{_DATE}', 0))"
    is_valid_date = f"coalesce({_parse_strict_date(text)}, {literal_date}) IS NOT NULL"
    return f"if({is_valid_date}, false, {_parse_lenient_date(text)} IS NOT NULL)"


@SqlExpression
def to_null_date(text: str) -> str:
    """Return a null date for any input. Used for unsupported date formats."""
    return "date(NULL)"


# Maps each ``Field.conversion`` value to its conversion function.
CONVERSIONS = {
    "string": trim_to_null,
    "long": to_long,
    "double": to_double,
    "date": to_date,
    "unsupported": to_null_date,
}


def _dispatch_on_conversion(
    text: str, conversion: str, then: Callable[[str], str], otherwise: str
) -> str:
    return f"""CASE {conversion}
        WHEN 'long' THEN {then(to_long.sql(text))}
        WHEN 'double' THEN {then(unsigned_zero.sql(to_double.sql(text)))}
        WHEN 'date' THEN {then(f'unix_date({to_date.sql(text)})')}
        ELSE {otherwise} END"""


@SqlExpression
def fails(text: str, conversion: str) -> str:
    """Check whether non-blank text fails the conversion named in the ``conversion`` column."""
    is_null = _dispatch_on_conversion(text, conversion, "isnull({})".format, "false")
    return f"({is_null} AND NOT {is_blank.sql(text)})"


@SqlExpression
def has_wrong_form(text: str, conversion: str) -> str:
    """Like :func:`fails`, but checks only the regex, so out-of-range values are not detected.

    This is cheaper when many values are expected to be invalid.
    """
    return f"""(CASE {conversion}
        WHEN 'long' THEN {text} NOT RLIKE r'{_LONG}'
        WHEN 'double' THEN {text} NOT RLIKE r'{_DOUBLE}'
        WHEN 'date' THEN {text} NOT RLIKE r'{_DATE}'
        ELSE false END AND NOT {is_blank.sql(text)})"""


@SqlExpression
def loads_as_null(text: str, conversion: str) -> str:
    """Check whether the conversion in the ``conversion`` column returns null for any reason."""
    otherwise = f"{conversion} != 'string' OR {is_blank.sql(text)}"
    return _dispatch_on_conversion(text, conversion, "isnull({})".format, otherwise)


@SqlExpression
def canonical_text(text: str, conversion: str) -> str:
    """Normalize a column's values to strings that match exactly when the converted values do."""
    otherwise = f"if({conversion} = 'string', {trim_to_null.sql(text)}, NULL)"
    return _dispatch_on_conversion(text, conversion, "string({})".format, otherwise)


@SqlExpression
def unsigned_zero(number: str) -> str:
    """Normalize -0.0 to 0.0, for comparing doubles by their binary or string representation."""
    return f"({number} + 0.0D)"


@SqlExpression
def is_finite(number: str) -> str:
    """Check whether a number is finite. False for NaN, which Spark orders above infinity."""
    return f"(abs({number}) < double('Infinity'))"
