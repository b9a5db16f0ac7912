"""Split, count and join the fields of delimited lines.

A field that starts with ``"`` is quoted: delimiters inside it are literal and ``""`` is an escaped
quote. An unclosed field extends to the end of the line. If text follows the closing quote, the
field extends to the next delimiter. Other quotes, backslashes and ``#`` are literal.

Spark's CSV reader follows the same rules, but needs one schema per scan and, due to column pruning,
validates only the selected columns. These expressions give the actual field count of every line,
for any number of tables in one scan. Lines without quotes bypass regex matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.padding import PADDING
from quayside.functions.text import count_occurrences

DEFAULT_DELIMITER = ";"
QUOTE = '"'

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def check_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"a delimiter is one character other than a quote or a line end, not {delimiter!r}"
        )
    return delimiter


def _escape_delimiter(delimiter: str) -> str:
    return delimiter if check_delimiter(delimiter).isalnum() else "\\" + delimiter


def split_fields(line: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Split a physical line into an array of unquoted fields. Empty fields are empty strings."""
    sep = _escape_delimiter(delimiter)
    prefixed_line = F.concat(F.lit(delimiter), line)
    field_pattern = rf'{sep}(?:"(?!\z)({_QUOTED_TEXT})"?)?([^{sep}]*)'
    # A physical line contains no CR or LF, so both are safe as sentinels. LF separates the fields.
    # When unescaping doubled quotes, CR marks the end of a field's quoted part.
    unquoted = F.substr(
        F.regexp_replace(prefixed_line, field_pattern, "\n$1$2"), F.lit(2)
    )
    with_sentinels = F.regexp_replace(prefixed_line, field_pattern, "$1\r$2\n")
    unescaped = F.regexp_replace(with_sentinels, r'(")"|\r([^\n]*)(?:\n\z)?', "$1$2")
    lf_delimited = F.when(line.contains(QUOTE * 2), unescaped).otherwise(unquoted)
    return F.when(line.contains(QUOTE), F.split(lf_delimited, "\n")).otherwise(
        F.split(line, sep)
    )


def count_fields(text: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Count the fields without splitting the text. Line breaks are ordinary characters."""
    sep = _escape_delimiter(delimiter)
    without_quoted = F.regexp_replace(text, rf'"(?<![^{sep}]"){_QUOTED_TEXT}"?', "")
    return (
        count_occurrences(
            F.when(text.contains(QUOTE), without_quoted).otherwise(text), delimiter
        )
        + 1
    )


def ends_inside_quotes(line: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Check whether the line's last field has an unclosed quote."""
    sep = _escape_delimiter(delimiter)
    complete_field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^{sep}]*+{sep}'
    return line.contains(QUOTE) & line.rlike(
        rf'^(?:{complete_field_pattern})*+"{_QUOTED_TEXT}\z'
    )


def join_fields(fields: Column, delimiter: str = DEFAULT_DELIMITER) -> Column:
    """Join fields into a line with minimal quoting. The inverse of :func:`split_fields`."""

    def quote_if_needed(field: Column) -> Column:
        escaped = F.replace(field, F.lit(QUOTE), F.lit(QUOTE * 2))
        makes_blank_line = (F.size(fields) == 1) & (
            F.btrim(field, F.lit(PADDING)) == ""
        )
        needs_quotes = (
            field.contains(delimiter) | field.startswith(QUOTE) | makes_blank_line
        )
        return F.when(
            needs_quotes, F.concat(F.lit(QUOTE), escaped, F.lit(QUOTE))
        ).otherwise(field)

    return F.array_join(
        F.transform(fields, quote_if_needed), check_delimiter(delimiter)
    )
