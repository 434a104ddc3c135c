"""A record of finished work, kept as empty marker files in a shared folder.

A job marks each (slice, target) it has finished; a restart of the same slice skips finished
targets. Markers are written after the data is committed, and slice loads replace their own
partition, so a stop between the two is repaired by the restart rather than duplicated.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _safe(part: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", part)


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _marker(self, scope: str, item: str):
        return self._path(f"{self.root}/{_safe(scope)}/{_safe(item)}.done")

    def is_done(self, scope: str, item: str) -> bool:
        return bool(self._fs.exists(self._marker(scope, item)))

    def mark_done(self, scope: str, item: str, note: str = "") -> None:
        """Record an item, with a short note; the record appears whole or not at all."""
        marker = self._marker(scope, item)
        written = marker.suffix(".part")
        out = self._fs.create(written, True)
        out.write(bytearray(note.encode()))
        out.close()
        self._fs.rename(written, marker)

    def note(self, scope: str, item: str) -> str:
        """The note an item was recorded with."""
        source = self._fs.open(self._marker(scope, item))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()

    def done_items(self, scope: str) -> list[str]:
        d = self._path(f"{self.root}/{_safe(scope)}")
        if not self._fs.exists(d):
            return []
        return sorted(s.getPath().getName()[:-5] for s in self._fs.listStatus(d)
                      if s.getPath().getName().endswith(".done"))
