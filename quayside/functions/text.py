"""Optimized string functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower(text: Column) -> Column:
    """Lowercase the text. ASCII skips the Unicode case tables, which take a JVM seconds to load."""
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), ascii_lower).otherwise(
        F.lower(text)
    )


def count_occurrences(text: Column, character: str) -> Column:
    """Count a character's occurrences by adding a byte after each and comparing byte lengths."""
    expanded = F.replace(text, F.lit(character), F.lit(character + " "))
    return F.octet_length(expanded) - F.octet_length(text)
