"""Column expressions for parsing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_part(path: Column, from_end: int) -> Column:
    """Return a path segment counted from the end: 1 is the file name, 2 its parent, and so on."""
    return F.try_element_at(F.split(path, "/+"), F.lit(-from_end))


def is_in_area(path: Column, area: str) -> Column:
    """Check whether a listed path has the form ``/<area>/<folder>/<folder>/<file>``."""
    return path.rlike(rf"^/{area}(?:/[^/]+){{3}}\z")


def decode_uri(uri: Column) -> Column:
    """Percent-decode ``_metadata.file_path``, treating ``+`` as a literal rather than a space."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
