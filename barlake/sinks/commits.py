"""A log of committed states, for tables made of folders that never change once written.

A write puts its files into new folders and then commits a state naming all folders of the table.
Readers follow the newest state, so a write that fails before its commit leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from barlake.sinks.backup import _fs


class CommitConflict(RuntimeError):
    """Another writer committed first; this write must start again from the new state."""


class CommitLog:
    """Numbered JSON states in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self) -> tuple[int, dict]:
        """Number and content of the newest state; (0, {}) before the first commit."""
        fs, folder = _fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_"))
        if not numbers:
            return 0, {}
        stream = fs.open(_fs(self.spark, self._file(numbers[-1]))[1])
        try:
            return numbers[-1], json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, number: int, state: dict) -> None:
        """Make ``state`` the newest one; raises :class:`CommitConflict` if ``number`` is taken."""
        fs, target = _fs(self.spark, self._file(number))
        draft = _fs(self.spark, f"{self.path}/_{uuid.uuid4().hex}")[1]
        stream = fs.create(draft)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise CommitConflict(f"state {number} of {self.path} exists already")

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:010d}.json"
