"""Message jobs over broker envelopes (``message_id, topic, publish_time, data, attributes``).

Redelivered messages repeat a message_id with an identical row; every job
counts each message_id once. Payloads are decoded strictly: bytes that are not
UTF-8, and (for JSON topics) text that is not a JSON object, are set aside with
a reason instead of failing the job. The functions here are the batch form of
each job; ``sluice.streaming`` runs the same steps on a stream.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.json import is_json_object, json_type, number_field, parse_object, string_field, utf8_text
from sluice.functions.jsontree import compact, whole_characters
from sluice.functions.text import letter_words
from sluice.operators.audit import error_event_rows
from sluice.operators.relational import computed_once
from sluice.sinks.avro import write_avro
from sluice.sinks.tables import write_table
from sluice.session import ship_library
from sluice.sources.tables import read_table

RUN_ID = "run-0001"
JSON_TOPICS = ["reviews", "readings", "entities"]


def messages(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Messages of one topic (or all), each message_id once."""
    df = read_table(spark, data_dir, "messages")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return unique_messages(df)


def delivered(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Messages of one topic with their redeliveries, for jobs that decode them first and then shuffle
    only the fields they need to drop the copies."""
    return read_table(spark, data_dir, "messages").where(F.col("topic") == topic)


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message_id (redeliveries are identical rows)."""
    return df.dropDuplicates(["message_id"])


def decode(df: DataFrame) -> DataFrame:
    """Adds ``text`` (valid UTF-8 or null) and ``payload`` (VARIANT when a JSON object, else null)."""
    decoded = df.withColumn("text", utf8_text(F.col("data"))).withColumn("payload", parse_object(F.col("text")))
    return computed_once(decoded)


# ------------------------------------------------------------------ reviews

def review_fields(decoded: DataFrame) -> DataFrame:
    """``url, score, publish_time, message_id`` of every payload; ``url`` is null unless it is an object with a string url.

    A review scores 1.0 when its review field is exactly the string positive.
    """
    url = string_field(F.col("payload"), "$.url")
    positive = F.coalesce(string_field(F.col("payload"), "$.review") == "positive", F.lit(False))
    return decoded.select(url.alias("url"), F.when(positive, 1.0).otherwise(0.0).alias("score"), "publish_time", "message_id",
                          F.when(url.isNull(), F.struct("topic", "data")).alias("unread"))


def review_rows(decoded: DataFrame) -> DataFrame:
    """``url, score, publish_time`` of payloads that are objects with a string url."""
    return computed_once(review_fields(decoded).drop("unread")).where(F.col("url").isNotNull())


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL: number of reviews, mean score, first and last publish time."""
    reviews = unique_messages(review_rows(decode(delivered(spark, data_dir, "reviews"))))
    return reviews.groupBy("url").agg(F.count(F.lit(1)).alias("num_reviews"), F.avg("score").alias("score"),
                                      F.min("publish_time").alias("first_date"),
                                      F.max("publish_time").alias("last_date"))


def review_window_partials(reviews: DataFrame, seconds: int = 60) -> DataFrame:
    """Mergeable per-(url, window) partials: count, positive sum, first and last time."""
    return (reviews.groupBy("url", F.window("publish_time", f"{seconds} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("pos"),
                 F.min("publish_time").alias("first_date"), F.max("publish_time").alias("last_date"))
            .select("url", F.col("w.start").alias("window_start"), "n", "pos", "first_date", "last_date"))


def combine_review_partials(partials: DataFrame) -> DataFrame:
    """Partials merged into partials of the same shape (for compacting them)."""
    return (partials.groupBy("url", "window_start")
            .agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def merge_review_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("url", "window_start")
            .agg(F.sum("n").alias("num_reviews"), (F.sum("pos") / F.sum("n")).alias("score"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def review_stats_windowed(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Batch form of the windowed review statistics (every message counts, however late)."""
    reviews = unique_messages(review_rows(decode(delivered(spark, data_dir, "reviews"))))
    return merge_review_partials(review_window_partials(reviews, seconds))


def review_words(decoded: DataFrame) -> DataFrame:
    """``publish_time, word`` for every letter-run word of a review's string text field."""
    return review_texts(decoded).select("publish_time", F.explode(letter_words(F.col("text"))).alias("word"))


def review_texts(decoded: DataFrame) -> DataFrame:
    """``message_id, publish_time, text`` with a review's string text field."""
    return decoded.select("message_id", "publish_time", string_field(F.col("payload"), "$.text").alias("text"))


def word_window_counts(words: DataFrame, minutes: int = 10) -> DataFrame:
    return (words.groupBy(F.window("publish_time", f"{minutes} minutes").alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), "word", "count"))


def windowed_word_count_batch(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Batch form: word counts of review texts per 10-minute publish-time window."""
    return word_window_counts(review_words(decode(messages(spark, data_dir, "reviews"))), minutes)


# ----------------------------------------------------------------- readings

def _reading_columns(stamp_publish_time: bool) -> list[Column]:
    ts = F.col("publish_time") if stamp_publish_time else \
        F.try_to_timestamp(string_field(F.col("payload"), "$.timestamp"))
    return [F.col("message_id"), ts.alias("timestamp"), number_field(F.col("payload"), "$.attr1").alias("attr1"),
            string_field(F.col("payload"), "$.msg").alias("msg")]


def reading_fields(decoded: DataFrame, stamp_publish_time: bool = True) -> DataFrame:
    """The columns of ``reading_rows`` for every payload, and the payload itself as ``unread`` if it isn't an object."""
    reason = F.when(F.col("text").isNull(), "invalid utf-8").otherwise("not a JSON object")
    return decoded.select(
        *_reading_columns(stamp_publish_time), "publish_time",
        F.when(F.col("payload").isNull(), F.struct("topic", "data", reason.alias("reason"))).alias("unread"))


def reading_rows(decoded: DataFrame, stamp_publish_time: bool = True) -> DataFrame:
    """Loaded readings: timestamp is the publish time (or, unstamped, the payload's own ISO
    timestamp); attr1 only when a JSON number, msg only when a JSON string."""
    return decoded.where(F.col("payload").isNotNull()).select(*_reading_columns(stamp_publish_time))


def ingest_json_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the readings ingest."""
    return unique_messages(reading_rows(decode(delivered(spark, data_dir, "readings"))))


def conforming_readings(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings by the record schema (timestamp string required, attr1 double nullable,
    msg string required). Returns (records, bad rows with a reason)."""
    p = F.col("payload")
    attr_type = json_type(p, "$.attr1")
    reason = (F.when(F.col("text").isNull(), F.lit("invalid utf-8"))
               .when(p.isNull(), F.lit("not a JSON object"))
               .when(F.coalesce(json_type(p, "$.timestamp") != "STRING", F.lit(True)), F.lit("timestamp is not a string"))
               .when(F.coalesce(json_type(p, "$.msg") != "STRING", F.lit(True)), F.lit("msg is not a string"))
               .when(attr_type.isNotNull() & (attr_type != "VOID") & ~attr_type.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"),
                     F.lit("attr1 is not a number")))
    checked = decoded.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select(
        "message_id", F.try_variant_get(p, "$.timestamp", "string").alias("timestamp"),
        number_field(p, "$.attr1").alias("attr1"), F.try_variant_get(p, "$.msg", "string").alias("msg"))
    bad = checked.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")
    return good, bad


def json_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that conform to the record schema."""
    return unique_messages(conforming_readings(decode(delivered(spark, data_dir, "readings")))[0])


def run_json_to_records(spark: SparkSession, data_dir: str, avro_path: str, bad_path: str) -> None:
    """Write conforming records as Avro and the rest to a bad-rows output."""
    decoded = decode(messages(spark, data_dir, "readings")).persist()
    try:
        good, bad = conforming_readings(decoded)
        schema = T.StructType([T.StructField("message_id", T.StringType(), False),
                               T.StructField("timestamp", T.StringType(), False),
                               T.StructField("attr1", T.DoubleType(), True),
                               T.StructField("msg", T.StringType(), False)])
        write_avro(good, avro_path, schema, mode="overwrite")
        bad.write.mode("overwrite").parquet(bad_path)
    finally:
        decoded.unpersist()


def relay_rows(decoded: DataFrame) -> DataFrame:
    """Payloads that are valid UTF-8, unchanged, keyed by their source message."""
    return decoded.where(F.col("text").isNotNull()).select(F.col("message_id").alias("source_message_id"),
                                                           F.col("text").alias("data"))


def relay_batch(spark: SparkSession, data_dir: str, topic: str = "readings") -> DataFrame:
    return relay_rows(decode(messages(spark, data_dir, topic)))


# ------------------------------------------------------------------- errors

def decode_errors(decoded: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """One error event per message whose payload cannot be decoded for its topic."""
    bad_utf8 = F.col("text").isNull()
    bad_json = F.col("topic").isin(JSON_TOPICS) & ~is_json_object(F.col("text"))
    etype = F.when(bad_utf8, F.lit("invalid_utf8")).when(bad_json, F.lit("invalid_json"))
    failed = decoded.withColumn("etype", etype).where(F.col("etype").isNotNull())
    description = F.when(F.col("etype") == "invalid_utf8", F.lit("payload is not valid UTF-8")) \
        .otherwise(F.concat(F.lit("payload of topic "), F.col("topic"), F.lit(" is not a JSON object")))
    payload = F.coalesce(F.col("text"), F.hex(F.col("data")))
    return error_event_rows(failed, run_id, F.col("message_id"), F.col("publish_time"), "message_decode",
                            F.col("etype"), description, payload)


def error_events(spark: SparkSession, data_dir: str, run_id: str = RUN_ID) -> DataFrame:
    """Error events for undecodable payloads across all topics."""
    df = read_table(spark, data_dir, "messages").withColumn("text", utf8_text(F.col("data")))
    return decode_errors(df, run_id).dropDuplicates(["Error_ID"])  # of redeliveries, after all good payloads are gone


# ----------------------------------------------------------- entity exports

PRUNED_SCHEMA = T.StructType([T.StructField("message_id", T.StringType()),
                              T.StructField("entity_id", T.StringType()),
                              T.StructField("attribute", T.StringType()),
                              T.StructField("kept", T.StringType())])


def prune_tree(attributes: dict) -> dict:
    """Keep only items flagged ``isOv: true`` under each key, recursively.

    A key whose list is empty (or not a list) on input is removed; a list
    emptied by the filter stays []. When a kept item's value is an object, the
    same rules apply inside it.
    """
    out = {}
    for key, items in attributes.items():
        if not isinstance(items, list) or not items:
            continue
        kept = []
        for item in items:
            if isinstance(item, dict) and item.get("isOv") is True:
                value = item.get("value")
                if isinstance(value, dict):
                    item = {**item, "value": prune_tree(value)}
                kept.append(item)
        out[key] = kept
    return out


def _prune_batches(batches):
    for pdf in batches:
        rows = []
        for mid, text in zip(pdf["message_id"], pdf["text"]):
            try:
                payload = json.loads(text)
            except (TypeError, ValueError):
                continue
            if not isinstance(payload, dict) or not isinstance(payload.get("attributes"), dict):
                continue
            eid = payload.get("Id")
            eid = eid if eid is None else whole_characters(eid) if isinstance(eid, str) else json.dumps(eid)
            for key, kept in prune_tree(payload["attributes"]).items():
                rows.append((mid, eid, whole_characters(key), compact(kept)))
        yield pd.DataFrame(rows, columns=["message_id", "entity_id", "attribute", "kept"])


def prune_entity_payloads(decoded: DataFrame) -> DataFrame:
    """``message_id, entity_id, attribute, kept`` for JSON-object entity payloads.

    The tree walk is a small Python helper run on Arrow batches inside each
    partition (mapInPandas); the messages stay distributed.
    """
    ship_library(decoded.sparkSession)
    objects = decoded.where(is_json_object(F.col("text"))).select("message_id", "text")
    return objects.mapInPandas(_prune_batches, PRUNED_SCHEMA)


def prune_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override-flagged attribute values per entity export and attribute."""
    df = delivered(spark, data_dir, "entities").withColumn("text", utf8_text(F.col("data")))
    return prune_entity_payloads(df).dropDuplicates(["message_id", "attribute"])


# ------------------------------------------------------------------ oracles

_DEDUP = "(SELECT DISTINCT ON (message_id) * FROM messages{where})"
_T = "try(decode(data))"
_OBJ = "coalesce(CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END, false)"

REVIEW_STATS_SQL = f"""
WITH m AS {_DEDUP.format(where=" WHERE topic = 'reviews'")},
d AS (SELECT publish_time, {_T} AS t FROM m),
r AS (SELECT publish_time, t ->> '$.url' AS url,
        CASE WHEN json_type(t, '$.review') = 'VARCHAR' AND t ->> '$.review' = 'positive' THEN 1.0 ELSE 0.0 END AS score
      FROM d WHERE t IS NOT NULL AND {_OBJ} AND json_type(t, '$.url') = 'VARCHAR')
SELECT url, count(*) AS num_reviews, avg(score)::DOUBLE AS score, min(publish_time) AS first_date,
  max(publish_time) AS last_date FROM r GROUP BY url
"""

REVIEW_STATS_STREAM_SQL = REVIEW_STATS_SQL.replace(
    "SELECT url, count(*) AS num_reviews",
    "SELECT url, time_bucket(INTERVAL 60 SECOND, publish_time) AS window_start, count(*) AS num_reviews").replace(
    "GROUP BY url", "GROUP BY url, window_start")

WINDOWED_WORD_COUNT_SQL = f"""
WITH m AS {_DEDUP.format(where=" WHERE topic = 'reviews'")},
d AS (SELECT publish_time, {_T} AS t FROM m),
w AS (SELECT publish_time, unnest(regexp_split_to_array(t ->> '$.text', '[^\\p{{L}}]+')) AS word
      FROM d WHERE t IS NOT NULL AND {_OBJ} AND json_type(t, '$.text') = 'VARCHAR')
SELECT time_bucket(INTERVAL 10 MINUTE, publish_time) AS window_start, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY 1, 2
"""

_NUM = "json_type(t, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER', 'HUGEINT')"

INGEST_JSON_STREAM_SQL = f"""
WITH m AS {_DEDUP.format(where=" WHERE topic = 'readings'")},
d AS (SELECT message_id, publish_time, {_T} AS t FROM m)
SELECT message_id, publish_time AS timestamp,
  CASE WHEN {_NUM.format(f='attr1')} THEN (t -> '$.attr1')::DOUBLE END AS attr1,
  CASE WHEN json_type(t, '$.msg') = 'VARCHAR' THEN t ->> '$.msg' END AS msg
FROM d WHERE t IS NOT NULL AND {_OBJ}
"""

JSON_TO_RECORDS_SQL = f"""
WITH m AS {_DEDUP.format(where=" WHERE topic = 'readings'")},
r AS (SELECT message_id, {_T} AS t FROM m),
d AS (SELECT message_id, CASE WHEN t IS NOT NULL AND {_OBJ} THEN t END AS t FROM r)
SELECT message_id, t ->> '$.timestamp' AS timestamp,
  CASE WHEN {_NUM.format(f='attr1')} THEN (t -> '$.attr1')::DOUBLE END AS attr1, t ->> '$.msg' AS msg
FROM d WHERE t IS NOT NULL
  AND json_type(t, '$.timestamp') = 'VARCHAR' AND json_type(t, '$.msg') = 'VARCHAR'
  AND (json_type(t, '$.attr1') IS NULL OR json_type(t, '$.attr1') = 'NULL' OR {_NUM.format(f='attr1')})
"""

RELAY_PAYLOADS_SQL = f"""
SELECT message_id AS source_message_id, {_T} AS data
FROM {_DEDUP.format(where=" WHERE topic = 'readings'")} WHERE {_T} IS NOT NULL
"""

ERROR_EVENTS_SQL = f"""
WITH m AS {_DEDUP.format(where="")},
d AS (SELECT message_id, topic, publish_time, data, {_T} AS t FROM m),
e AS (SELECT message_id, topic, publish_time, t, data,
  CASE WHEN t IS NULL THEN 'invalid_utf8'
       WHEN topic IN ('reviews', 'readings', 'entities')
            AND NOT {_OBJ} THEN 'invalid_json' END AS et
  FROM d)
SELECT 'run-0001' AS Run_ID, message_id AS Error_ID, publish_time AS Error_Event_Timestamp,
  'message_decode' AS Component, et AS Error_Type,
  CASE WHEN et = 'invalid_utf8' THEN 'payload is not valid UTF-8'
       ELSE 'payload of topic ' || topic || ' is not a JSON object' END AS Error_Description,
  coalesce(t, hex(data)) AS Error_Message
FROM e WHERE et IS NOT NULL
"""


def run_error_events(spark: SparkSession, data_dir: str, table: str, run_id: str) -> None:
    """Append the decode failures to the error events table."""
    write_table(error_events(spark, data_dir, run_id), table, mode="append")


def record_errors(bad_rows: DataFrame, run_id: str = RUN_ID) -> DataFrame:
    """Error events for readings that do not fit the record schema (the bad rows of the decode)."""
    return error_event_rows(bad_rows, run_id, F.col("message_id"), F.col("publish_time"), "json_to_records",
                            F.lit("schema_mismatch"), F.col("reason"),
                            F.coalesce(F.col("data").cast("string"), F.lit("")))
