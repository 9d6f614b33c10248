"""Message topics as folders of envelope rows.

An envelope is ``message_id, data binary, attributes map<string,string>,
publish_time timestamp``. Each publish writes one ``batch=<id>`` partition and
replaces it on replay, so a retried micro-batch or job never publishes twice.
Where a broker connector is deployed, ``publish_kafka`` sends the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
])


def envelopes(df: DataFrame, data: Column, attributes: Column | None = None,
              message_id: Column | None = None) -> DataFrame:
    """Build envelope rows; ``data`` may be text (encoded as UTF-8) or bytes."""
    payload = data if isinstance(df.select(data).schema.fields[0].dataType, T.BinaryType) \
        else F.encode(data, "UTF-8")
    attrs = attributes if attributes is not None else F.create_map().cast("map<string,string>")
    mid = message_id if message_id is not None else F.sha2(payload, 256)
    return df.select(mid.cast("string").alias("message_id"), payload.alias("data"),
                     attrs.alias("attributes"), F.current_timestamp().alias("publish_time"))


def publish(envelope_rows: DataFrame, topic_path: str, batch_id: str | int) -> None:
    """Write one batch of envelopes to the topic, replacing an earlier attempt of the same batch."""
    (envelope_rows.withColumn("batch", F.lit(str(batch_id)))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch").parquet(topic_path))


def publish_kafka(envelope_rows: DataFrame, servers: str, topic: str) -> None:
    """Send envelopes to a Kafka topic (needs the Kafka connector on the classpath)."""
    headers = F.transform(F.map_entries("attributes"),
                          lambda e: F.struct(e["key"].alias("key"), F.encode(e["value"], "UTF-8").alias("value")))
    (envelope_rows.select(F.col("message_id").alias("key"), F.col("data").alias("value"),
                          headers.alias("headers"))
        .write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("includeHeaders", "true").save())


def read_topic(spark, topic_path: str) -> DataFrame:
    return spark.read.parquet(topic_path)


def rows_to_messages(df: DataFrame, source_name: str) -> DataFrame:
    """Envelopes for whole rows: payload is the row plus SourceSystemName as UTF-8 JSON (nulls
    written), attributes are the same fields as text."""
    rows = df.withColumn("SourceSystemName", F.lit(source_name))
    payload = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    attrs = F.create_map(*[x for c in rows.columns for x in (F.lit(c), F.col(c).cast("string"))])
    return envelopes(rows, payload, attrs)
