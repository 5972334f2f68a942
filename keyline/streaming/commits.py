"""Numbered entries written once each and committed by a marker.

Every attempt at entry ``n`` writes into a new folder ``<root>/<n>-<unique>`` and commits it by
creating the marker file ``<root>/_<n>-<unique>.committed`` last. One listing of the root finds
every committed entry. Readers use only committed folders, so a failed or interrupted attempt
is ignored and never has to be deleted or overwritten; a retried entry simply commits a
second folder with the same content, and readers take one of them. Marker names start with
``_`` so Spark's file readers skip them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER_SUFFIX = ".committed"


class CommitLog:
    """Committed numbered folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def attempt(self, number: int) -> str:
        """A new folder for an attempt at entry ``number``."""
        return f"{self.root}/{number:012d}-{uuid.uuid4().hex}"

    def commit(self, folder: str) -> None:
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        self._fs.create(self._path(f"{self.root}/_{name}{MARKER_SUFFIX}"), True).close()

    def committed(self) -> dict[int, str]:
        """Entry number to its committed folder (the last one by name when retried)."""
        root = self._path(self.root)
        if not self._fs.exists(root):
            return {}
        entries: dict[int, str] = {}
        statuses = self._fs.listStatus(root)
        folders = {s.getPath().getName(): s.getPath().toString() for s in statuses if s.isDirectory()}
        markers = sorted(s.getPath().getName() for s in statuses if not s.isDirectory())
        for marker in markers:
            if marker.startswith("_") and marker.endswith(MARKER_SUFFIX):
                name = marker[1:-len(MARKER_SUFFIX)]
                number = name.partition("-")[0]
                if number.isdigit() and name in folders:
                    entries[int(number)] = folders[name]
        return entries

    def latest(self) -> tuple[int, str] | None:
        entries = self.committed()
        if not entries:
            return None
        number = max(entries)
        return number, entries[number]
