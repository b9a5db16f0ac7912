"""Exception types that callers can handle individually."""

from __future__ import annotations

from collections.abc import Mapping


class QuaysideError(Exception):
    """Base class for all Quayside exceptions."""


class LayoutError(QuaysideError):
    """Raised when a layout is invalid or does not meet a job's requirements."""


class UnknownTableError(QuaysideError):
    """Raised when a table name or pattern matches no sidecar."""


class NoSnapshotError(QuaysideError):
    """Raised when a table has no completed snapshot to read."""


class IngestHalted(QuaysideError):
    """Raised when an ingestion run stops at ``table``.

    ``outcomes`` maps each table, in run order, to its status: ``finished``, ``failed`` or
    ``not_started``. Finished tables are readable and are skipped on a rerun.
    """

    def __init__(self, table: str, reason: str, outcomes: Mapping[str, str]) -> None:
        super().__init__(f"the run stopped at table {table}: {reason}")
        self.table = table
        self.outcomes = dict(outcomes)
