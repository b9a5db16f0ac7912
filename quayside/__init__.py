"""Quayside turns folders of raw delimited extracts into clean, typed, audited Parquet tables."""

from quayside.errors import (
    IngestHalted,
    LayoutError,
    NoSnapshotError,
    QuaysideError,
    UnknownTableError,
)
from quayside.layout import Field, Layout, Separators
from quayside.plans.config import IngestConfig
from quayside.plans.gate import ingest_gated
from quayside.plans.ingest import (
    ingest_all,
    ingest_table,
    ingest_tables,
    reconcile_counts,
    recount_audits,
    run_standing,
)
from quayside.sources.archive import LandingArchive
from quayside.sources.landing import LandingFolder
from quayside.sources.reports import FailureLog
from quayside.sources.snapshots import SnapshotFolder

__all__ = [
    "FailureLog",
    "Field",
    "IngestConfig",
    "IngestHalted",
    "LandingArchive",
    "LandingFolder",
    "Layout",
    "LayoutError",
    "NoSnapshotError",
    "QuaysideError",
    "Separators",
    "SnapshotFolder",
    "UnknownTableError",
    "ingest_all",
    "ingest_gated",
    "ingest_table",
    "ingest_tables",
    "reconcile_counts",
    "recount_audits",
    "run_standing",
]
