"""A ledger of append-only tables written once per micro-batch.

Every table is partitioned by ``batch_id`` and each micro-batch overwrites
only its own partition, so a batch that is replayed after a failure replaces
what its first attempt wrote instead of adding to it. Message ids seen so far
are kept in the ``seen`` table, partitioned by publish day too, so the
redelivery check reads only the days present in the batch. Tables of
mergeable partials can be compacted every few batches (``compact``); readers
take the newest compaction plus the batches after it (``current``). The columns
of a table are kept beside it, so a table of batches without rows reads as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.files import exists


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
        dated = df.withColumn("batch_id", F.lit(int(batch_id)))
        if not exists(self.spark, self.path(f"columns/{name}")):
            self.spark.createDataFrame([], dated.schema).write.mode("overwrite").parquet(self.path(f"columns/{name}"))
        (dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id", *extra_partitions).parquet(self.path(name)))

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        if not exists(self.spark, self.path(f"columns/{name}")):
            return None
        schema = self.spark.read.parquet(self.path(f"columns/{name}")).schema
        if exists(self.spark, self.path(name)):
            df = self.spark.read.schema(schema).parquet(self.path(name))
        else:
            df = self.spark.createDataFrame([], schema)
        return df if before is None else df.where(F.col("batch_id") < before)

    def first_seen(self, df: DataFrame, batch_id: int, key: str = "message_id",
                   time_col: str = "publish_time") -> DataFrame:
        """Rows whose key no earlier batch has seen (one per key, with a ``_day`` column);
        records them as seen. The result is persisted: unpersist it when the batch is done."""
        batch = df.withColumn("_day", F.to_date(time_col)).dropDuplicates([key])
        seen = self.read("seen", before=batch_id)
        fresh = batch
        if seen is not None:
            batch = batch.persist()  # read twice: for its days and for the check
            # Redeliveries repeat the publish time, so only the batch's days can hold them;
            # the day list (a handful of dates) prunes the seen table to those partitions.
            days = [r["_day"] for r in batch.select("_day").distinct().collect()]
            seen = seen.where(F.col("_day").isin(days)) if days else seen.limit(0)
            fresh = batch.join(seen.select("_day", key), ["_day", key], "left_anti")
        fresh = fresh.persist()
        self.write(fresh.select(key, "_day"), "seen", batch_id, extra_partitions=("_day",))
        if fresh is not batch:
            batch.unpersist()
        return fresh

    def current(self, name: str, upto: int | None = None) -> DataFrame | None:
        """Rows of ``name`` as of now (or of batch ``upto``): the newest compaction written
        before that point plus the batches after it, without ``batch_id``.

        A replayed batch therefore never reads the compaction it is about to replace.
        """
        rows = self.read(name)
        if rows is not None and upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        compacted = self.read(f"{name}_compacted")
        if compacted is not None and upto is not None:
            compacted = compacted.where(F.col("batch_id") < upto)
        latest = compacted.agg(F.max("batch_id")).first()[0] if compacted is not None else None
        if latest is None:
            return rows.drop("batch_id") if rows is not None else None
        base = compacted.where(F.col("batch_id") == latest).drop("batch_id")
        if rows is None:
            return base
        return base.unionByName(rows.where(F.col("batch_id") > latest).drop("batch_id"))

    def compact(self, name: str, merge, batch_id: int, every: int) -> None:
        """Every ``every`` batches, merge what ``name`` holds so far (``merge`` must be
        associative: merged rows merge again like the originals) into a compaction."""
        if every and (batch_id + 1) % every == 0:
            self.write(merge(self.current(name, upto=batch_id)), f"{name}_compacted", batch_id)
