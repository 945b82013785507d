"""Tables kept as numbered, immutable versions in one folder.

Each commit writes a new folder ``v000001``, ``v000002``, ... and never touches an older one, so
a reader of the previous version is never disturbed and a plan that reads the current version
can write the next. A version counts only once Spark's job commit has written its ``_SUCCESS``
marker; a folder left behind by a stopped run is never read and its number is never reused.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from catalink import workspace

_VERSION = re.compile(r"^v(\d{6,})$")
MARKER = "_SUCCESS"


class VersionedTable:
    """A folder of Parquet versions; readers see the newest complete one."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _numbers(self) -> list[tuple[int, str]]:
        out = []
        for name in workspace.list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                out.append((int(m.group(1)), name))
        return sorted(out)

    def complete_versions(self) -> list[str]:
        """Paths of the completely written versions, oldest first."""
        return [
            f"{self.root}/{name}"
            for _, name in self._numbers()
            if workspace.exists(self.spark, f"{self.root}/{name}/{MARKER}")
        ]

    def latest(self) -> str | None:
        versions = self.complete_versions()
        return versions[-1] if versions else None

    def read_version(self, path: str) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def read(self) -> DataFrame | None:
        """The newest complete version, or None when there is none."""
        latest = self.latest()
        return self.read_version(latest) if latest else None

    def next_path(self) -> str:
        numbers = self._numbers()
        nxt = (numbers[-1][0] + 1) if numbers else 1
        return f"{self.root}/v{nxt:06d}"

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version and return its path."""
        path = self.next_path()
        df.write.mode("errorifexists").parquet(path)
        return path
