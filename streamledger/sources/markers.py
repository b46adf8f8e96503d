"""Numbered commit markers that list the data directories of each ledger table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

from streamledger.sources.files import HadoopFileSystem, new_staging_path

MARKER_FILE = "parts.json"


@dataclass(frozen=True)
class Part:
    """One data directory of a table, or a metadata-only entry if ``folder`` is None.

    ``low_mark`` and ``high_mark`` bound a column chosen by the writer; None means unbounded.
    ``level`` is the compaction level of appended rows, and is None for a full overwrite.
    """

    commit_no: int
    folder: str | None
    low_mark: int | None = None
    high_mark: int | None = None
    level: int | None = None

    def overlaps(self, low: float, high: float) -> bool:
        return (self.high_mark is None or self.high_mark >= low) and (
            self.low_mark is None or self.low_mark <= high
        )


Tables = Mapping[str, Sequence[Part]]


class CommitLog:
    """Markers at ``PATH/_commits/N/parts.json`` (N from 0) listing each table's parts, newest first."""

    def __init__(self, fs: HadoopFileSystem, path: str) -> None:
        self._files = fs
        self._path = path
        self._known = -1
        self._cached_read = lru_cache(maxsize=64)(self._read)

    def newest(self) -> int:
        """Find the latest commit number by exponential search. Return -1 if there are no commits."""
        latest, step = self._known, 1
        while self._files.exists(self._folder(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._files.exists(self._folder(latest + step)):
                latest += step
        self._known = latest
        return latest

    def tables(self, commit_no: int) -> Tables:
        """Return each table's parts as of the given commit."""
        return self._cached_read(commit_no) if commit_no >= 0 else {}

    def publish(self, commit_no: int, tables: Tables) -> bool:
        """Publish a commit marker. Return False if another writer already used ``commit_no``."""
        staging_path = new_staging_path(self._path)
        self._files.write_text(
            f"{staging_path}/{MARKER_FILE}", json.dumps(tables, default=asdict)
        )
        return self._files.publish(staging_path, self._folder(commit_no))

    def _folder(self, commit_no: int) -> str:
        return f"{self._path}/_commits/{commit_no:010d}"

    def _read(self, commit_no: int) -> Tables:
        tables = json.loads(
            self._files.read_text(f"{self._folder(commit_no)}/{MARKER_FILE}")
        )
        return {
            key: tuple(Part(**fields) for fields in parts)
            for key, parts in tables.items()
        }
