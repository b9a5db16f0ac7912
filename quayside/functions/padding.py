"""Trimming and blank checks for raw text. Arguments are column names or SQL expressions.

Trimming a set of characters is slow, so each function first checks the leading or trailing byte.
This fast path handles nearly every value.
"""

from __future__ import annotations

from quayside.functions.expressions import SqlExpression

# ASCII control characters and space (0x00-0x20). No-break and other Unicode spaces aren't padding.
PADDING = "".join(map(chr, range(0x21)))
PADDING_PATTERN = r"[\x00-\x20]*"

_PADDING_SQL = f"string(X'{PADDING.encode().hex()}')"


def last_byte(text: str) -> str:
    return f"substring(binary({text}), -1)"


def _is_unpadded(text: str) -> str:
    return f"{text} >= '!' AND {last_byte(text)} >= binary('!')"


@SqlExpression
def trim(text: str) -> str:
    """Remove padding from both ends. Spark's built-in ``trim`` would leave tabs and line breaks."""
    return f"if({_is_unpadded(text)}, {text}, btrim({text}, {_PADDING_SQL}))"


@SqlExpression
def trim_to_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return (
        f"if({_is_unpadded(text)}, {text}, nullif(btrim({text}, {_PADDING_SQL}), ''))"
    )


@SqlExpression
def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only padding."""
    return f"({text} < '!' AND btrim({text}, {_PADDING_SQL}) = '')"


@SqlExpression
def null_if_blank(text: str) -> str:
    """Replace blank text with null and leave other values unchanged."""
    return f"if({is_blank.sql(text)}, NULL, {text})"
