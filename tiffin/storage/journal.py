"""A commit log stored as numbered JSON files. Appending a record atomically makes a change visible."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame

from tiffin.storage.files import Location


class Journal:
    """An append-only log of immutable records with consecutive versions starting at 1."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._last_seen: tuple[int, dict[str, Any]] = (0, {})

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its record, or ``(0, {})`` if the journal is empty."""
        cached_version, record = self._last_seen
        version, step = cached_version, 1
        # Exponential search keeps the number of file system requests low, even for a long history.
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            record = json.loads(self._file(version).read_text())
            self._last_seen = version, record
        return version, record

    def append(self, record: dict[str, Any], after: int) -> None:
        """Commit ``record`` as version ``after + 1``. Fails if another writer has already committed that version."""
        self._file(after + 1).create_text(json.dumps(record, indent=1, default=str))

    def read(self, schema: str) -> DataFrame:
        """Read the fields in ``schema`` from all records. The journal must not be empty."""
        return self.folder.spark.read.json(
            self.folder.path, schema, multiLine=True, pathGlobFilter="*.json"
        )

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
