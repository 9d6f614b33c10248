"""Activity sessions: maximal runs of a key's events in which each event is less than
``gap`` after the previous one (events exactly ``gap`` apart start a new session).

One exact, skew-proof plan serves both raw events and session runs computed
on separate slices of events (a run is ``first, last, n`` whose events are
less than a gap apart; an event is a run with first = last). Runs merge when
one starts less than a gap after an earlier one ends.

1. Runs are ordered only inside (key, time bucket) partitions. A run is also
   copied, as a look-back row, into every later bucket that starts before the
   run's end plus the gap, so every run sees the reach of all earlier runs
   that can still matter, and whether it opens a session is decided locally.
2. Each bucket's runs collapse into fragments (stretches with no opening
   inside), at most one per session per bucket.
3. A fragment that begins and ends inside its bucket is a finished session.
   Only a bucket's first fragment, if it continues an earlier one, and its
   last, which may go on later, are open; a key's open fragments are ordered
   by time and take the start of the last one that opens a session.

The input is scanned once. A key holding a large share of all events is
spread over as many tasks as it has buckets; at most two rows for each of its
buckets meet in one task, however many sessions it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAST_MICROSECOND = 2**63 - 1  # that a timestamp can hold; sessions that would end later end there


PARTS = 16  # that the rows of one input split are sorted in


def _run_copies(runs: DataFrame, key: str, gap: int, bucket: int) -> DataFrame:
    """Each run in its own bucket, plus look-back copies in the later buckets it can reach."""
    first_b = F.floor(F.col("first_us") / bucket)
    # the last microseconds that a timestamp can hold leave no room for adding the gap first
    last_b = F.floor(F.col("last_us") / bucket) + F.floor((F.pmod("last_us", F.lit(bucket)) + gap - 1) / bucket)
    copies = F.concat(F.array(F.struct(first_b.alias("b"), F.lit(True).alias("real"))),
                      F.transform(F.sequence(first_b + 1, F.greatest(last_b, first_b + 1)),
                                  lambda x: F.struct(x.alias("b"), F.lit(False).alias("real"))))
    return (runs.select(key, "first_us", "last_us", "n", F.explode(copies).alias("c"))
            .select(key, "first_us", "last_us", "n", "c.b", "c.real")
            .where(F.col("real") | (F.col("b") <= last_b)))


def _event_copies(events: DataFrame, key: str, ts: str, gap: int, bucket: int) -> DataFrame:
    """Events are runs of one instant: at most one look-back copy, into the next bucket."""
    t = F.unix_micros(F.col(ts))
    b = F.floor(t / bucket)
    copies = F.array_compact(F.array(
        F.struct(b.alias("b"), F.lit(True).alias("real")),
        F.when(F.pmod(t, F.lit(bucket)) + gap - 1 >= bucket, F.struct((b + 1).alias("b"), F.lit(False).alias("real")))))
    return (events.select(F.col(key), t.alias("t"), F.explode(copies).alias("c"))
            .select(key, F.col("t").alias("first_us"), F.col("t").alias("last_us"),
                    F.lit(1).cast("bigint").alias("n"), "c.b", "c.real"))


def fragments(rows: DataFrame, key: str, gap: int) -> DataFrame:
    """Stretches of runs inside each bucket: ``first_us``, ``last_us``, ``n``, whether it ``opens`` a session,
    and ``finished`` (its start) unless it may belong together with fragments of other buckets."""
    order = Window.partitionBy(key, "b").orderBy("first_us", "last_us", "real")
    reach = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("opens", reach.isNull() | F.coalesce(F.try_subtract("first_us", reach) >= gap, F.lit(True)))
    rows = rows.where("real").withColumn(
        "frag", F.sum(F.col("opens").cast("int")).over(
            Window.partitionBy(key, "b").orderBy("first_us", "last_us")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Fragment 0 holds the runs before the bucket's first opening (a continuation);
    # every later fragment begins with an opening.
    found = rows.groupBy(key, "b", "frag").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                                               F.sum("n").alias("n"))
    inside = (F.col("frag") > 0) & (F.col("frag") < F.max("frag").over(Window.partitionBy(key, "b")))
    return found.withColumn("opens", F.col("frag") > 0).withColumn("finished", F.when(inside, F.col("first_us")))


def _sessions(rows: DataFrame, key: str, gap: int) -> DataFrame:
    # Short rows compress well, so partitions sized by their shuffled bytes would hold millions to sort;
    # a number that grows with the input keeps each one's rows, and so a task's memory, the same.
    parts = PARTS * max(rows.rdd.getNumPartitions(), 1)
    by_time = (Window.partitionBy(key, "finished").orderBy("first_us")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = fragments(rows.repartition(parts, key, "b"), key, gap).repartition(parts, key, "finished").withColumn(
        "s", F.last(F.when(F.col("opens"), F.col("first_us")), ignorenulls=True).over(by_time))
    sessions = placed.groupBy(key, "finished", "s").agg(F.max("last_us").alias("last_us"), F.sum("n").alias("events"))
    return sessions.select(key, F.timestamp_micros("s").alias("session_start"),
                           F.timestamp_micros(F.coalesce(F.try_add("last_us", F.lit(gap)), F.lit(LAST_MICROSECOND))).alias("session_end"),
                           F.col("events").cast("bigint").alias("events"))


def _check(gap_seconds: int, bucket_seconds: int) -> None:
    if bucket_seconds < gap_seconds:
        raise ValueError("the time bucket must be at least as long as the gap")


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 10,
               bucket_seconds: int = 3600) -> DataFrame:
    """``key, session_start, session_end, events`` where session_end is the last event plus the gap."""
    _check(gap_seconds, bucket_seconds)
    gap, bucket = gap_seconds * 1_000_000, bucket_seconds * 1_000_000
    return _sessions(_event_copies(events, key, ts, gap, bucket), key, gap)


def merge_session_runs(runs: DataFrame, key: str, gap_seconds: int = 10,
                       bucket_seconds: int = 3600) -> DataFrame:
    """Merge session runs (``key, first_us, last_us, n``) computed on separate slices of events,
    for example one slice per micro-batch; the result equals sessionizing all events at once."""
    _check(gap_seconds, bucket_seconds)
    gap, bucket = gap_seconds * 1_000_000, bucket_seconds * 1_000_000
    runs = runs.select(key, "first_us", "last_us", F.col("n").cast("bigint").alias("n"))
    return _sessions(_run_copies(runs, key, gap, bucket), key, gap)
