"""Streaming score jobs: user sessions, a late-tolerant leaderboard and early session results.

The score text files are read as a stream (``score_lines`` table folder). All
three jobs keep their state in Spark's state store behind a checkpoint, so a
restarted job resumes where it stopped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions.timefmt import event_time_from_millis
from sluice.operators.sessions import merge_session_runs, sessionize
from sluice.plans.scores import parse_score_lines
from sluice.session import run_folder, ship_library
from sluice.streaming.ledger import Ledger
from sluice.streaming.runner import run_foreach_batch, table_stream


def score_event_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    parsed = parse_score_lines(table_stream(spark, data_dir, "score_lines", max_files))
    return (parsed.where("valid").select("user", "team", "score", "millis")
            .withColumn("event_time", event_time_from_millis(F.col("millis")))
            .where(F.col("event_time").isNotNull()))


def _as_runs(sessions: DataFrame, gap: int) -> DataFrame:
    return sessions.select("user", F.unix_micros("session_start").alias("first_us"),
                           (F.unix_micros("session_end") - gap).alias("last_us"), F.col("events").alias("n"))


def run_session_windows(spark: SparkSession, data_dir: str, root: str, gap_seconds: int = 10,
                        max_files: int | None = None, compact_every: int = 50) -> DataFrame:
    """Sessions per user as a stream; no line is dropped as late.

    Each micro-batch sessionizes its own events (the skew-proof batch plan)
    and appends those runs to the ledger, keyed by batch id; the sessions are
    the runs merged on read. Every ``compact_every`` batches the runs so far
    are merged once more and written as a compaction, so reads merge one
    compaction plus the runs after it rather than the whole history. Per-trigger
    work is bounded by the batch, nothing is kept in executor state, a late
    line simply joins or bridges runs when merged, and a replayed batch
    replaces its own runs and compaction.
    """
    events = score_event_stream(spark, data_dir, max_files)
    ledger = Ledger(spark, f"{root}/ledger")
    gap = gap_seconds * 1_000_000

    def merge(runs: DataFrame) -> DataFrame:
        return _as_runs(merge_session_runs(runs, "user", gap_seconds), gap)

    def handler(batch: DataFrame, batch_id: int) -> None:
        ledger.write(_as_runs(sessionize(batch, "user", "event_time", gap_seconds), gap), "session_runs", batch_id)
        ledger.compact("session_runs", merge, batch_id, compact_every)

    run_foreach_batch(events, handler, f"{root}/checkpoint")
    runs = ledger.current("session_runs")
    if runs is None:
        return spark.createDataFrame([], "user string, session_start timestamp, session_end timestamp, events bigint")
    return merge_session_runs(runs, "user", gap_seconds)


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per user (10-second gap), computed as a stream."""
    return run_session_windows(spark, data_dir, run_folder(spark, "session_windows"))


def newest_totals(updates: DataFrame) -> DataFrame:
    """The total of each team and window from the latest batch that changed it."""
    return updates.groupBy("team", "window_start").agg(F.max_by("total_score", "updated_in").alias("total_score"),
                                                       F.max("updated_in").alias("updated_in"))


def run_leaderboard(spark: SparkSession, data_dir: str, root: str, minutes: int = 60,
                    lateness_minutes: int = 120, max_files: int | None = None, compact_every: int = 50) -> DataFrame:
    """Running team totals per window, accepting lines up to ``lateness_minutes`` late.

    Updated totals are appended per micro-batch to the ledger; the current
    leaderboard is each (team, window)'s total from its latest batch. Every
    ``compact_every`` batches the newest totals are written together, and reads
    take these and the batches after them.
    """
    events = score_event_stream(spark, data_dir, max_files).withWatermark("event_time", f"{lateness_minutes} minutes")
    totals = (events.groupBy("team", F.window("event_time", f"{minutes} minutes").alias("w"))
              .agg(F.sum(F.col("score").cast("bigint")).alias("total_score")))
    ledger = Ledger(spark, f"{root}/ledger")

    def handler(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch.select("team", F.col("w.start").alias("window_start"), "total_score",
                                  F.lit(batch_id).cast("bigint").alias("updated_in")), "updates", batch_id)
        ledger.compact("updates", newest_totals, batch_id, compact_every)

    run_foreach_batch(totals, handler, f"{root}/checkpoint", output_mode="update")
    updates = ledger.current("updates")
    if updates is None:
        return spark.createDataFrame([], "team string, window_start timestamp, total_score bigint")
    return newest_totals(updates).drop("updated_in")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly team totals from a stream that accepts score lines up to 120 minutes late."""
    return run_leaderboard(spark, data_dir, run_folder(spark, "leaderboard"))


EARLY_SCHEMA = ("user string, session_start timestamp, session_end timestamp, events bigint, final boolean, "
                "withdrawn boolean")
_EARLY_OUT = "user string, start bigint, last bigint, events bigint, final boolean, withdrawn boolean"
_STATE_SCHEMA = "users array<string>, starts array<bigint>, lasts array<bigint>, counts array<bigint>, closed array<boolean>"
KEY_GROUPS = 256  # more for clusters with more cores


def add_event(sessions: list[list], time: int, gap: int) -> tuple[list, list[list]]:
    """Put an event into ``sessions`` (``[start, last, events, closed]`` in order of time).

    Returns the session that now holds it, and those that it took the place of. At most one session
    on either side is less than a gap away, as sessions are that far apart themselves.
    """
    k = bisect_right(sessions, time, key=itemgetter(0))
    first = k - 1 if k and time - sessions[k - 1][1] < gap else k
    after = k + 1 if k < len(sessions) and sessions[k][0] - time < gap else k
    joined = sessions[first:after]
    session = [min([time, *(s[0] for s in joined)]), max([time, *(s[1] for s in joined)]), 1 + sum(s[2] for s in joined), False]
    sessions[first:after] = [session]
    return session, joined


def _early_sessions(gap: int, kept: int):
    """State function for one key group: the sessions of every user hashed to it, in milliseconds."""
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        users: dict[str, list[list]] = defaultdict(list)
        for user, *session in zip(*state.get) if state.exists else ():
            users[user].append(session)
        watermark = state.getCurrentWatermarkMs()
        for events in batches:
            rows = []
            events = events[events["time"].notna()].sort_values("time", kind="stable")
            for user, time in zip(events["user"], events["time"].astype("int64").tolist()):
                session, joined = add_event(users[user], time, gap)
                rows += [(user, *s[:3], True, True) for s in joined if s[3]]
                rows.append((user, *session[:3], False, False))
            if rows:
                yield pd.DataFrame(rows, columns=_EARLY_COLUMNS)
        rows = []
        for user, sessions in users.items():
            for session in sessions:
                if not session[3] and session[1] + gap <= watermark:
                    session[3] = True
                    rows.append((user, *session[:3], True, False))
        if rows:
            yield pd.DataFrame(rows, columns=_EARLY_COLUMNS)
        left = [(user, *s) for user, sessions in users.items() for s in sessions if s[1] + gap + kept > watermark]
        if not left:
            state.remove()
            return
        state.update(tuple(map(list, zip(*left))))
        state.setTimeoutTimestamp(min(last + gap + (kept if closed else 0) for _, _, last, _, closed in left))
    return update


_EARLY_COLUMNS = ["user", "start", "last", "events", "final", "withdrawn"]


def run_session_early_results(spark: SparkSession, data_dir: str, root: str, gap_seconds: int = 10,
                              kept_seconds: int = 7 * 86400, key_groups: int = KEY_GROUPS,
                              max_files: int | None = None) -> DataFrame:
    """A running result after each event, and a final one when its session closes.

    A session closes once the latest event time of earlier batches is a gap past its last event. No event is
    too late: sessions stay known for ``kept_seconds`` after they close, and an event that joins a closed one
    gives that session's final result again as ``withdrawn``, then a new running and final result. The final
    results without those withdrawn are the sessions. An event later than ``kept_seconds`` is a
    session of its own or joins what is still known.

    Users are hashed into ``key_groups`` groups with one state each, so the state function doesn't run once for
    every user. Their number belongs to the checkpoint and is independent of the shuffle partitions.
    """
    ship_library(spark)
    events = score_event_stream(spark, data_dir, max_files)
    # Each event also gives a row that only moves the clock. Rows without a clock are never dropped as late.
    clock = F.array(F.struct(F.lit(None).cast("timestamp").alias("clock"), F.col("millis").alias("time")),
                    F.struct(F.col("event_time").alias("clock"), F.lit(None).cast("bigint").alias("time")))
    events = (events.select(F.pmod(F.xxhash64("user"), F.lit(key_groups)).alias("key_group"), "user", F.explode(clock).alias("x"))
              .select("key_group", "user", "x.time", "x.clock").withWatermark("clock", "0 seconds"))
    results = events.groupBy("key_group").applyInPandasWithState(
        _early_sessions(gap_seconds * 1000, kept_seconds * 1000), _EARLY_OUT, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    results = results.select("user", F.timestamp_millis("start").alias("session_start"),
                             F.timestamp_millis(F.col("last") + gap_seconds * 1000).alias("session_end"), "events", "final", "withdrawn")
    ledger = Ledger(spark, f"{root}/ledger")

    def handler(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch, "results", batch_id)

    run_foreach_batch(results, handler, f"{root}/checkpoint", output_mode="append")
    out = ledger.read("results")
    if out is None:
        return spark.createDataFrame([], EARLY_SCHEMA + ", batch_id int")
    return out


def session_early_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running and final session results per user, computed as a stream."""
    return run_session_early_results(spark, data_dir, run_folder(spark, "session_early_results"))
