"""Streaming message jobs: review statistics, windowed word counts, readings ingest and relay.

Each job reads the subscription (the ``messages`` table folder) as a stream
and handles every micro-batch once through a ledger: payloads are decoded where
they are read, redeliveries are dropped against the ids seen before with only the
decoded fields on the way, undecodable payloads go to ``quarantine``, and results
are appended as mergeable rows. Windowed results are per-batch partial
aggregates merged on read, so a message counts however late it arrives and no
state grows in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import letter_words
from sluice.plans import messages as M
from sluice.session import run_folder
from sluice.sinks.messages import envelopes, publish
from sluice.sinks.text import write_windowed_text
from sluice.streaming.ledger import Ledger
from sluice.streaming.runner import run_foreach_batch, table_stream


def _quarantine(rows: DataFrame, reason) -> DataFrame:
    """Messages whose payload (``unread``) couldn't be used."""
    return rows.where(F.col("unread").isNotNull()).select("message_id", "unread.topic", "publish_time", "unread.data", reason.alias("reason"))


def _topic_batches(spark, data_dir, root, topic, fields, handle, max_files):
    """Give ``handle`` the ``fields`` of each batch's decoded messages, every message once."""
    ledger = Ledger(spark, f"{root}/ledger")

    def handler(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.first_seen(fields(M.decode(batch.where(F.col("topic") == topic))), batch_id)
        try:
            handle(ledger, fresh.drop("_day"), batch_id)
        finally:
            fresh.unpersist()

    stream = table_stream(spark, data_dir, "messages", max_files)
    run_foreach_batch(stream, handler, f"{root}/checkpoint")
    return ledger


def run_review_stats_stream(spark: SparkSession, data_dir: str, root: str, seconds: int = 60,
                            max_files: int | None = None, compact_every: int = 50) -> DataFrame:
    """Stream reviews into per-batch window partials; return the merged window statistics.

    Every ``compact_every`` batches the partials so far are combined into one
    compaction, so reads combine one compaction plus the batches after it.
    """
    def handle(ledger, reviews, batch_id):
        ledger.write(_quarantine(reviews, F.lit("not a review")), "quarantine", batch_id)
        ledger.write(M.review_window_partials(reviews.where(F.col("url").isNotNull()), seconds), "review_partials", batch_id)
        ledger.compact("review_partials", M.combine_review_partials, batch_id, compact_every)

    ledger = _topic_batches(spark, data_dir, root, "reviews", M.review_fields, handle, max_files)
    return M.merge_review_partials(ledger.current("review_partials"))


def review_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review statistics per URL per 60-second publish-time window, computed as a stream."""
    return run_review_stats_stream(spark, data_dir, run_folder(spark, "review_stats_stream"))


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "word").agg(F.sum("count").alias("count"))


def run_windowed_word_count(spark: SparkSession, data_dir: str, root: str, minutes: int = 10,
                            max_files: int | None = None, text_path: str | None = None,
                            compact_every: int = 50) -> DataFrame:
    """Stream review texts into per-batch (window, word) counts; return the merged counts.

    With ``text_path`` the merged counts are also written as one file set per
    window. Counts are compacted every ``compact_every`` batches.
    """
    def handle(ledger, texts, batch_id):
        words = texts.select("publish_time", F.explode(letter_words(F.col("text"))).alias("word"))
        ledger.write(M.word_window_counts(words, minutes), "word_counts", batch_id)
        ledger.compact("word_counts", _sum_word_counts, batch_id, compact_every)

    ledger = _topic_batches(spark, data_dir, root, "reviews", M.review_texts, handle, max_files)
    counts = _sum_word_counts(ledger.current("word_counts"))
    if text_path:
        line = F.concat_ws(": ", F.col("word"), F.col("count").cast("string"))
        write_windowed_text(counts, line, F.col("window_start"),
                            F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES"), text_path)
    return counts


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of review texts per 10-minute publish-time window, computed as a stream."""
    return run_windowed_word_count(spark, data_dir, run_folder(spark, "windowed_word_count"))


def run_ingest_json_stream(spark: SparkSession, data_dir: str, root: str,
                           max_files: int | None = None) -> DataFrame:
    """Stream readings into the readings table (each message once); quarantine the rest."""
    def handle(ledger, readings, batch_id):
        ledger.write(readings.where(F.col("unread").isNull()).drop("publish_time", "unread"), "readings", batch_id)
        ledger.write(_quarantine(readings, F.col("unread.reason")), "quarantine", batch_id)

    ledger = _topic_batches(spark, data_dir, root, "readings", M.reading_fields, handle, max_files)
    return ledger.read("readings").drop("batch_id")


def ingest_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings loaded from the stream, stamped with their publish time."""
    return run_ingest_json_stream(spark, data_dir, run_folder(spark, "ingest_json_stream"))


def run_relay_payloads(spark: SparkSession, data_dir: str, root: str, in_topic: str = "readings",
                       out_topic_path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Republish valid UTF-8 payloads of ``in_topic`` as text, without attributes; quarantine the rest."""
    out_topic_path = out_topic_path or f"{root}/topics/{in_topic}-relay"
    if out_topic_path.rstrip("/").endswith(f"/{in_topic}"):
        raise ValueError("the output topic must differ from the input topic")

    def fields(decoded):  # the payload itself is passed on, so here it has to travel
        return decoded.select("message_id", "publish_time", "text", F.when(F.col("text").isNull(), F.struct("topic", "data")).alias("unread"))

    def handle(ledger, payloads, batch_id):
        relayed = M.relay_rows(payloads)
        ledger.write(relayed, "relayed", batch_id)
        publish(envelopes(relayed, F.col("data"), message_id=F.col("source_message_id")),
                out_topic_path, batch_id)
        ledger.write(_quarantine(payloads, F.lit("invalid utf-8")), "quarantine", batch_id)

    ledger = _topic_batches(spark, data_dir, root, in_topic, fields, handle, max_files)
    return ledger.read("relayed").drop("batch_id")


def relay_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings payloads relayed as UTF-8 text to another topic, computed as a stream."""
    return run_relay_payloads(spark, data_dir, run_folder(spark, "relay_payloads"))
