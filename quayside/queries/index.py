"""Registry of the built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quayside.queries import (
    audits,
    catalog,
    conversions,
    deliveries,
    holders,
    learning,
    loading,
    profiling,
    repair,
    snapshots,
    streams,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(
    catalog,
    loading,
    conversions,
    deliveries,
    repair,
    profiling,
    holders,
    snapshots,
    audits,
    learning,
    streams,
)


def get_reference_sql(job_name: str) -> str | None:
    """Return the equivalent DuckDB query for a job, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
