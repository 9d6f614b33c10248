"""Command messages that refresh registered table queries.

A command's payload is ``{"query": name, ...}`` or the bare name. Only names
in the registry run - payload text is never executed as SQL. All commands of
a micro-batch see the same data, so each named query is computed once; its
result is appended to that query's table for every command that asked for it,
under the command's message id, and every command gets a follow-up message. Unknown names and undecodable payloads are quarantined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import string_field
from sluice.plans import messages as M
from sluice.plans.masterdata import credential_routing
from sluice.session import run_folder
from sluice.sinks.messages import envelopes, publish
from sluice.sources.tables import read_table
from sluice.streaming.ledger import Ledger
from sluice.streaming.runner import run_foreach_batch, table_stream

QueryFn = Callable[[SparkSession, str], DataFrame]


def site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per extract and state."""
    return (read_table(spark, data_dir, "site_extracts").groupBy("extract_no", "state_province")
            .agg(F.count(F.lit(1)).alias("sites")))


def provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers per gender code."""
    return (read_table(spark, data_dir, "md_provider").groupBy("GenderID_Code")
            .agg(F.count(F.lit(1)).alias("providers")))


def credential_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed credentials per route."""
    return credential_routing(spark, data_dir).groupBy("route").agg(F.count(F.lit(1)).alias("credentials"))


DEFAULT_REGISTRY: dict[str, QueryFn] = {
    "site_counts": site_counts, "provider_counts": provider_counts, "credential_refresh": credential_refresh,
}


def command_names(decoded: DataFrame) -> DataFrame:
    """``message_id, publish_time, query``: the named query of each command (object or bare text)."""
    name = F.coalesce(string_field(F.col("payload"), "$.query"),
                      F.when(F.col("payload").isNull(), F.trim(F.col("text"))))
    return decoded.select("message_id", "publish_time", name.alias("query"))


def run_refresh_on_message(spark: SparkSession, data_dir: str, root: str,
                           registry: dict[str, QueryFn] | None = None,
                           max_files: int | None = None) -> DataFrame:
    registry = registry or DEFAULT_REGISTRY
    ledger = Ledger(spark, f"{root}/ledger")
    known = spark.createDataFrame([(n,) for n in sorted(registry)], "query string")
    topic_path = f"{root}/topics/command-results"

    def handler(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.first_seen(batch.where(F.col("topic") == "commands"), batch_id)
        try:
            cmds = command_names(M.decode(fresh)).persist()
            ok = cmds.join(known, "query", "left_semi")
            bad = cmds.join(known, "query", "left_anti")
            ledger.write(bad.withColumn("reason", F.lit("unknown or undecodable command")), "quarantine", batch_id)
            # At most one row per registered name reaches the driver.
            names = [r["query"] for r in ok.select("query").distinct().collect()]
            rows = {}
            for name in sorted(names):
                written = Observation(f"{name}_{batch_id}")
                result = registry[name](spark, data_dir).observe(written, F.count(F.lit(1)).alias("rows"))
                asked = ok.where(F.col("query") == name).select(F.collect_list("message_id").alias("ids")).first()["ids"]
                for_each = F.explode(F.lit(asked)).alias("command_message_id")
                ledger.write(result.select(for_each, *result.columns), f"results/{name}", batch_id)
                rows[name] = written.get["rows"]
            counts = spark.createDataFrame([(n, c) for n, c in rows.items()], "query string, result_rows bigint")
            follow = ok.join(counts, "query", "left").select(
                F.col("message_id").alias("command_message_id"), "query", F.lit("refreshed").alias("status"),
                "result_rows")
            ledger.write(follow, "follow_ups", batch_id)
            payload = F.to_json(F.struct("command_message_id", "query", "status", "result_rows"))
            publish(envelopes(follow, payload, message_id=F.concat(F.lit("done-"), F.col("command_message_id"))),
                    topic_path, batch_id)
            cmds.unpersist()
        finally:
            fresh.unpersist()

    run_foreach_batch(table_stream(spark, data_dir, "messages", max_files), handler, f"{root}/checkpoint")
    out = ledger.read("follow_ups")
    if out is None:
        return spark.createDataFrame([], "command_message_id string, query string, status string, result_rows bigint")
    return out.drop("batch_id")


def refresh_on_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up rows of every command message that named a registered query."""
    return run_refresh_on_message(spark, data_dir, run_folder(spark, "refresh_on_message"))
