"""Table selection by comma-separated glob patterns, such as ``ACCOUNT*,CARDS``."""

from __future__ import annotations

import dataclasses
import fnmatch
import re
from collections.abc import Iterable


@dataclasses.dataclass(frozen=True)
class TablePattern:
    """A case-sensitive glob matched against full table names. Supports ``*``, ``?``, ``[...]``."""

    text: str

    @property
    def regex(self) -> str:
        """The pattern as a regular expression that behaves the same in Python and Spark."""
        return "^" + fnmatch.translate(self.text.replace("[^", "[!"))

    def pick(self, names: Iterable[str]) -> list[str]:
        return sorted(filter(re.compile(self.regex).match, names))


def parse_selection(selection: str | None) -> list[TablePattern]:
    """Split a selection on commas without trimming whitespace. ``None`` selects all tables."""
    return [
        TablePattern(entry)
        for entry in ("*" if selection is None else selection).split(",")
    ]
