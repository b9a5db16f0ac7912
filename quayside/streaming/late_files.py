"""Handling of lines that arrive before their file is in the file listing.

A stream cannot join such a line to its file, and never rereads it once the checkpoint advances. So
after each run, files that have lines but were not listed are recorded as *parked* (deferred), and
later runs exclude all of their lines from the main stream. Once a parked file is listed, its lines
are *released* for replay: copied exactly once to a folder that is unioned with the archive stream.
All of this state is stored under ``<target>/late-files``.
"""

from __future__ import annotations

import contextlib
import dataclasses
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from quayside.operators.joins import lookup_join
from quayside.sources import filesystem
from quayside.sources.archive import LandingArchive
from quayside.sources.batches import BatchFolders


class _FileLedger:
    """Tracks the file IDs listed at the start of each run and those parked after it."""

    def __init__(self, archive: LandingArchive, target: str) -> None:
        self._archive = archive
        self._ids = archive.files.select("file_id")
        self._listed, self._parked, self.released = (
            BatchFolders(archive.spark, filesystem.join(target, "late-files", name))
            for name in ("listed", "parked", "released")
        )

    def begin_run(self) -> None:
        self._listed.append(self._ids)

    def end_run(self, met_unlisted: bool = True) -> None:
        """Park the unlisted files that the last run skipped, unless they are already recorded."""
        if (last_run := self._listed.finished()[-1:]) != self._parked.finished()[-1:]:
            seen_ids_df = self._archive.at_rest().lines.select("file_id").distinct()
            unlisted_df = seen_ids_df.join(
                self._listed.read(last_run, like=self._ids), "file_id", "anti"
            )
            self._parked.write(
                unlisted_df if met_unlisted else unlisted_df.limit(0), *last_run
            )

    def parked(self) -> DataFrame | None:
        run_ids = self._parked.finished()
        parked_df = self._parked.read(run_ids, like=self._ids)
        return parked_df.distinct() if run_ids and not parked_df.isEmpty() else None

    def release(self, parked_df: DataFrame) -> None:
        ready_df = self._archive.at_rest().lines_of(
            parked_df.join(self._ids, "file_id", "semi")
        )
        released_df = self.released.read(self.released.finished(), like=ready_df)
        self.released.append(ready_df.join(released_df, ["file_id", "line_no"], "anti"))


@contextlib.contextmanager
def with_late_files(
    archive: LandingArchive,
    target: str,
    met_unlisted: Callable[[], bool] = lambda: True,
) -> Iterator[LandingArchive]:
    """Yield an archive that includes the released lines, for one streaming run into ``target``.

    A stream that sees every line can report through ``met_unlisted``, called after the run, whether
    it encountered unlisted files. If it did not, the archive scan for them is skipped. The scan
    always happens after an interrupted run.
    """
    ledger = _FileLedger(archive, target)
    lines_df = archive.lines
    ledger.end_run()
    if (parked_df := ledger.parked()) is not None:
        ledger.release(parked_df)
        lines_df = lookup_join(lines_df, parked_df, ["file_id"], "anti")
    ledger.begin_run()
    yield dataclasses.replace(
        archive, lines=lines_df.union(ledger.released.stream(like=lines_df))
    )
    ledger.end_run(met_unlisted())
