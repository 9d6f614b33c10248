"""Message subscriptions as streams of envelope rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.messages import ENVELOPE


def read_messages(spark: SparkSession, topic_path: str, max_files: int | None = None) -> DataFrame:
    """A topic folder (written by ``sinks.messages.publish``) as a stream of envelopes."""
    reader = spark.readStream.schema(ENVELOPE.add("batch", "string"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(topic_path)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as envelopes (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("includeHeaders", "true").load())
    attrs = F.map_from_entries(F.transform(F.coalesce("headers", F.array()),
                                           lambda h: F.struct(h["key"], h["value"].cast("string"))))
    return raw.select(F.col("key").cast("string").alias("message_id"), F.col("value").alias("data"),
                      attrs.alias("attributes"), F.col("timestamp").alias("publish_time"))
