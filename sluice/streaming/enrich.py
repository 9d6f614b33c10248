"""Per-message HTTP enrichment that fans out to a table and a topic.

Each message of the stream gets one HTTP call; the status code becomes its
``id``. The calls run in ``mapInPandas`` with one client per task. The enriched
batch goes to the table, and from there to the topic; both are keyed by
micro-batch id so a replayed batch replaces its output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import string_field
from sluice.operators.audit import error_event_rows
from sluice.plans import messages as M
from sluice.session import run_folder, ship_library
from sluice.sinks.messages import envelopes, publish
from sluice.sources.http import Transport, default_transport_factory
from sluice.streaming.ledger import Ledger
from sluice.streaming.runner import run_foreach_batch, table_stream

ENRICHED = "message_id string, url string, id int, error string"


def enrich(rows: DataFrame, make_transport: Callable[[], Transport], concurrency: int = 16,
           retry_after: float = 0.5, calls_per_task: int = 10_000) -> DataFrame:
    """``message_id, url`` rows -> ``message_id, url, id, error`` with one call per row, and a second one
    after ``retry_after`` seconds for those without an answer.

    Rows are small but calls take long, so tasks are sized by their number of calls, and all cores have some.
    """
    def call(batches):
        from concurrent.futures import ThreadPoolExecutor
        transport = make_transport()
        # Calls wait on the network, so each task keeps several in flight; order is preserved.
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(transport, pdf["url"]))
                failed = [k for k, (status, _) in enumerate(results) if status is None and pdf["url"][k]]
                if failed:
                    time.sleep(retry_after)
                    for k, result in zip(failed, pool.map(transport, pdf["url"][failed])):
                        results[k] = result
                yield pd.DataFrame({"message_id": pdf["message_id"], "url": pdf["url"],
                                    "id": pd.array([r[0] for r in results], dtype="Int32"),
                                    "error": [r[1] for r in results]})
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // calls_per_task + 1)
    return rows.select("message_id", "url").repartition(tasks, "message_id").mapInPandas(call, ENRICHED)


def _waits(attempts: Column, delay_seconds: float, longest_seconds: float) -> Column:
    """Seconds until the next call: doubled after each failure, up to a day by default."""
    return F.least(F.lit(float(longest_seconds)), F.pow(F.lit(2.0), F.least(attempts - 1, F.lit(30))) * float(delay_seconds))


def run_enrich_and_fan_out(spark: SparkSession, data_dir: str, root: str, topic: str = "reviews",
                           url: Column | None = None, make_transport: Callable[[], Transport] | None = None,
                           max_files: int | None = None, delay_seconds: float = 60.0, longest_seconds: float = 86400.0,
                           attempts: int = 10) -> DataFrame:
    """Enrich every message of ``topic`` and write it to the enriched table and topic.

    A message whose call got no answer waits in a queue and is called again in the first batch after its
    delay, which doubles with each failure. It reaches the table and the topic once it has an answer, or
    without an id after ``attempts`` batches. Each batch stores the queue that it leaves behind, so a
    replayed batch starts from the same one. The result has the messages that still wait too, without an id.
    """
    ship_library(spark)
    url = url if url is not None else string_field(F.col("payload"), "$.url")
    make_transport = make_transport or default_transport_factory(timeout=5.0)
    ledger = Ledger(spark, f"{root}/ledger")
    topic_path = f"{root}/topics/{topic}-enriched"
    stored = lambda name, batch_id: ledger.read(name).where(F.col("batch_id") == batch_id).drop("batch_id")

    def handler(batch: DataFrame, batch_id: int) -> None:
        asked = M.decode(batch.where(F.col("topic") == topic)).select("message_id", "publish_time", url.alias("url"))
        fresh = ledger.first_seen(asked, batch_id)
        try:
            calls = fresh.select("message_id", "url", F.lit(0).alias("tried"))
            waiting = stored("queue", batch_id - 1) if batch_id and ledger.read("queue") is not None else None
            if waiting is not None:
                due = F.col("due") <= F.current_timestamp()
                calls = calls.unionByName(waiting.where(due).select("message_id", "url", "tried"))
            ledger.write(enrich(calls, make_transport), "calls", batch_id)
            called = stored("calls", batch_id).join(calls.select("message_id", "tried"), "message_id").withColumn("tried", F.col("tried") + 1)
            failed = F.col("id").isNull() & F.col("url").isNotNull() & (F.col("tried") < attempts)
            queue = called.where(failed).select("message_id", "url", "error", "tried", F.timestamp_seconds(
                F.unix_timestamp() + _waits(F.col("tried"), delay_seconds, longest_seconds)).alias("due"))
            ledger.write(queue if waiting is None else queue.unionByName(waiting.where(~due)), "queue", batch_id)
            ledger.write(called.where(~failed).drop("tried"), "enriched", batch_id)
            enriched = stored("enriched", batch_id)
            payload = F.to_json(F.struct("message_id", "url", "id"), {"ignoreNullFields": "false"})
            publish(envelopes(enriched, payload, message_id=F.col("message_id")), topic_path, batch_id)
            ledger.write(spark.createDataFrame([(batch_id,)], "n int"), "last_batch", batch_id)
            ledger.write(enrichment_errors(called.drop("tried"), f"batch-{batch_id}", F.current_timestamp()), "errors", batch_id)
        finally:
            fresh.unpersist()

    run_foreach_batch(table_stream(spark, data_dir, "messages", max_files), handler, f"{root}/checkpoint")
    queues = ledger.read("queue")
    if queues is None:
        return spark.createDataFrame([], ENRICHED)
    last = ledger.read("last_batch").agg(F.max("n")).first()[0]
    waiting = queues.where(F.col("batch_id") == last).select("message_id", "url", F.lit(None).cast("int").alias("id"), "error")
    return ledger.read("enriched").drop("batch_id").unionByName(waiting)


def enrich_and_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review message checked against its product URL; status code as id."""
    return run_enrich_and_fan_out(spark, data_dir, run_folder(spark, "enrich_and_fan_out"))


def enrichment_errors(enriched: DataFrame, run_id: str, event_time) -> DataFrame:
    """Error events for messages whose HTTP call gave no status code."""
    failed = enriched.where(F.col("id").isNull())
    return error_event_rows(failed, run_id, F.col("message_id"), event_time, "enrich",
                            F.lit("http_call_failed"), F.col("error"), F.col("url"))
