"""A durable, append-only journal for tracking progress."""

import json
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from priceloom.runtime.files import Location


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has committed an entry since this run read the journal."""


class Journal:
    """A directory of sequentially numbered JSON entries, where the latest entry holds the current state.

    Each entry is written to a temporary file and then renamed, so commits are atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self.length = self._count_entries()
        self.last: dict[str, Any] = self.entry(self.length) if self.length else {}

    def entry(self, entry_no: int) -> dict[str, Any]:
        """Read the entry with the given 1-based sequence number."""
        return json.loads(self._file(entry_no).read_text())

    def record(self, entry: dict[str, Any]) -> None:
        temp_file = Location(self._spark, f"{self.path}/draft-{uuid4().hex}.json")
        temp_file.write_text(json.dumps(entry))
        if not temp_file.rename_if_free(self._file(self.length + 1)):
            raise ConcurrentWriteError(f"{self.path} was changed by another run")
        self.length += 1
        self.last = entry

    def _count_entries(self) -> int:
        """Count entries by exponential search, since directory listing gets slow for long-running streams."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda entry_no: not self._file(entry_no).exists(),
        )

    def _file(self, entry_no: int) -> Location:
        return Location(self._spark, f"{self.path}/entries/{entry_no:010d}.json")
