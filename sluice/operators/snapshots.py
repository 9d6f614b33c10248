"""Versioned snapshots: each run writes a new version; the newest complete one is current.

A version is a folder ``v000001, v000002, ...`` below the store root. Spark's
job commit writes ``_SUCCESS`` into it only when every task finished, so a
failed or half-written run is never read; the version being read is never
overwritten. This assumes one writer per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sinks.avro import write_avro
from sluice.sources.avro import read_avro
from sluice.sources.files import exists, list_dirs

PUBLISHED = "version string, batch_id string"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None, fmt: str = "avro"):
        """``fmt`` is ``avro`` (records under ``schema``) or ``text`` (one JSON record per line)."""
        self.spark, self.root, self.schema, self.fmt = spark, root.rstrip("/"), schema, fmt

    def _all_versions(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root) if d.startswith("v") and d[1:].isdigit()]

    def complete_versions(self) -> list[str]:
        return [v for v in self._all_versions() if exists(self.spark, f"{self.root}/{v}/_SUCCESS")]

    def current_path(self) -> str | None:
        done = self.complete_versions()
        return f"{self.root}/{done[-1]}" if done else None

    def bootstrap(self) -> str:
        """Create an empty snapshot when the store has no complete version; return the current path."""
        current = self.current_path()
        if current is None:
            empty = self.spark.createDataFrame([], self.schema if self.fmt == "avro" else "value string")
            current = self._write(empty)
        return current

    def read(self, back: int = 0) -> DataFrame:
        """The current version, or ``back`` versions before it (1 = the previous one)."""
        done = self.complete_versions()
        if len(done) <= back:
            raise FileNotFoundError(f"no complete snapshot {back} versions back under {self.root}")
        path = f"{self.root}/{done[-1 - back]}"
        if self.fmt == "text":
            return self.spark.read.text(path)
        return read_avro(self.spark, path, self.schema)

    def published_before(self, batch_id: str) -> str | None:
        """Path of the newest version that another batch than ``batch_id`` has published."""
        done = f"{self.root}/published"
        if not exists(self.spark, done):
            return None
        version = (self.spark.read.schema(PUBLISHED).parquet(done).where(F.col("batch_id") != batch_id)
                   .agg(F.max("version")).first()[0])
        return version and f"{self.root}/{version}"

    def mark_published(self, path: str, batch_id: str) -> None:
        """Record that ``batch_id`` has published the version at ``path``."""
        row = [(path.rsplit("/", 1)[1], batch_id)]
        self.spark.createDataFrame(row, PUBLISHED).write.mode("append").parquet(f"{self.root}/published")

    def _write(self, df: DataFrame) -> str:
        versions = self._all_versions()
        nxt = (int(versions[-1][1:]) + 1) if versions else 0
        path = f"{self.root}/v{nxt:06d}"
        if self.fmt == "text":
            df.select(df.columns[0]).write.text(path)
        else:
            write_avro(df.select([f.name for f in self.schema.fields]), path, self.schema)
        return path

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it becomes current once its job commits."""
        return self._write(df)
