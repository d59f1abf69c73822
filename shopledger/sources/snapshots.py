"""Versioned folders: whole-or-nothing table versions on plain files.

Parquet folders cannot be updated in place, so every new version of a table
that one job keeps (a streaming report, a batch's partial results) is written
to a fresh folder ``v=<version>-<attempt>``. Spark writes ``_SUCCESS``
only when the write job commits, so a folder without it is an interrupted
attempt and is ignored. Readers take the complete folder with the greatest
version. Nothing is ever overwritten or deleted, so the version being read is
never touched by a writer, and a replayed version finds its earlier complete
attempt instead of writing a second copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopledger.sources.tables import list_dirs, path_exists


class VersionedFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A complete version stays complete, so its marker is checked once.
        self._known: dict[int, str] = {}
        self._parts: dict[int, list[str]] = {}

    def _complete(self) -> dict[int, str]:
        found: dict[int, str] = dict(self._known)
        for name in list_dirs(self.spark, self.root):
            if not name.startswith("v="):
                continue
            version_text = name[2:].split("-", 1)[0]
            if not version_text.isdigit():
                continue
            path = f"{self.root}/{name}"
            version = int(version_text)
            if version not in found and path_exists(self.spark, f"{path}/_SUCCESS"):
                found[version] = path
        self._known = found
        return dict(found)

    def versions(self) -> list[int]:
        return sorted(self._complete())

    def path_of(self, version: int) -> str | None:
        return self._complete().get(version)

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """Greatest complete version (below ``before`` when given) and its folder."""
        complete = self._complete()
        keys = [v for v in complete if before is None or v < before]
        if not keys:
            return None
        v = max(keys)
        return v, complete[v]

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` unless a complete copy already exists.

        Returns the folder holding the version. A replay of the same version
        (same input) reuses the complete folder, which keeps writes idempotent.
        """
        existing = self.path_of(version)
        if existing is not None:
            return existing
        path = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_upto(self, version: int, after: int = -1, schema: T.StructType | None = None) -> DataFrame | None:
        """All complete versions in (``after``, ``version``] as one table (one attempt per version).

        The version folders are read as partitions of the store (column ``v``),
        so sub-folders inside each version are discovered as partitions too.
        """
        complete = self._complete()
        paths = [complete[v] for v in sorted(complete) if after < v <= version]
        if not paths:
            return None
        # Only the selected version folders are listed and read.
        reader = self.spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("v", T.StringType())]))
        return reader.parquet(*paths).drop("v")

    def newest_parts(self, before: int | None = None) -> dict[str, str]:
        """For a table whose versions rewrite some of its partitions: each partition's name and newest folder."""
        complete = self._complete()
        newest = {}
        for version in sorted(complete):
            if before is None or version < before:
                if version not in self._parts:
                    self._parts[version] = [name for name in list_dirs(self.spark, complete[version]) if "=" in name]
                newest |= {name: f"{complete[version]}/{name}" for name in self._parts[version]}
        return newest

    def read_all(self, schema: T.StructType) -> DataFrame:
        """All complete versions as one table, which is empty if there are none."""
        paths = list(self._complete().values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame | None:
        if version is None:
            found = self.latest()
            path = found[1] if found else None
        else:
            path = self.path_of(version)
        if path is None:
            return None
        return self.spark.read.schema(schema).parquet(path)
