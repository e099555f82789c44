"""A small, atomically updated JSON state store for tracking job progress."""

import json
import uuid
from bisect import bisect_left
from itertools import count

from pyspark.sql import SparkSession

from tiffinhouse.sources import files


class Journal:
    """A commit log of numbered JSON files in one directory. The highest version holds the current state.

    Each entry is written to a hidden temporary file and then renamed, so readers never see a partial entry. If
    another writer has already committed the next version, ``record`` raises ``FileExistsError`` instead of
    overwriting it.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self._spark = spark
        self._folder = folder
        self.version = self._count_entries() if version is None else version
        self.state: dict = (
            json.loads(files.read_text(spark, self._entry(self.version)))
            if self.version
            else {}
        )

    def record(self, state: dict) -> None:
        """Commit ``state`` as the next version."""
        temp_path = files.join(self._folder, f"_{uuid.uuid4().hex}")
        files.write_text(self._spark, temp_path, json.dumps(state))
        files.move(self._spark, temp_path, self._entry(self.version + 1))
        self.version, self.state = self.version + 1, state

    def _count_entries(self) -> int:
        """Return the entry count. Versions are contiguous, so binary search scales to millions of stream commits."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._entry(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _entry(self, version: int) -> str:
        return files.join(self._folder, f"{version:08d}.json")
