"""Streams: resume from a checkpoint without losing or repeating rows, and replay-safe batches."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sluice.plans import messages, scores
from sluice.streaming import messages as message_streams
from sluice.streaming import scores as score_streams
from sluice.streaming.ledger import Ledger


def _bag(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def split_messages(spark, data_root, tmp_path):
    """A data folder whose messages table is two files: the second arrives after a first run.

    The second file repeats one message of the first (a redelivery)."""
    src = spark.read.parquet(os.path.join(data_root, "odd", "messages.parquet"))
    first = src.where(F.col("publish_time") < "2024-03-15")
    second = src.where(F.col("publish_time") >= "2024-03-15").unionByName(first.limit(1))
    table = tmp_path / "data" / "messages.parquet"
    first.coalesce(1).write.mode("append").parquet(str(table))
    return tmp_path, table, second, src


def test_ingest_resumes_without_loss_or_repeats(spark, split_messages):
    tmp_path, table, second, src = split_messages
    data_dir = str(tmp_path / "data")
    root = str(tmp_path / "run")
    first_rows = message_streams.run_ingest_json_stream(spark, data_dir, root).count()
    second.coalesce(1).write.mode("append").parquet(str(table))
    after = message_streams.run_ingest_json_stream(spark, data_dir, root)
    assert first_rows < after.count()
    full = messages.reading_rows(messages.decode(messages.unique_messages(src.where("topic = 'readings'"))))
    assert _bag(after) == _bag(full)


def test_review_windows_merge_across_batches(spark, split_messages):
    tmp_path, table, second, src = split_messages
    data_dir = str(tmp_path / "data")
    root = str(tmp_path / "run")
    message_streams.run_review_stats_stream(spark, data_dir, root)
    second.coalesce(1).write.mode("append").parquet(str(table))
    got = message_streams.run_review_stats_stream(spark, data_dir, root)
    reviews = messages.review_rows(messages.decode(messages.unique_messages(src.where("topic = 'reviews'"))))
    want = messages.merge_review_partials(messages.review_window_partials(reviews))
    assert _bag(got.select("url", "window_start", "num_reviews", F.round("score", 9), "first_date", "last_date")) == \
        _bag(want.select("url", "window_start", "num_reviews", F.round("score", 9), "first_date", "last_date"))


def test_ledger_replay_replaces_its_batch(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    ledger.write(df, "t", 0)
    ledger.write(df, "t", 1)
    ledger.write(df, "t", 1)  # the replay of batch 1
    assert ledger.read("t").count() == 4
    batch = spark.createDataFrame([("m1", "2024-03-01 00:00:00")], "message_id string, publish_time string") \
        .withColumn("publish_time", F.col("publish_time").cast("timestamp"))
    assert ledger.first_seen(batch, 0).count() == 1
    assert ledger.first_seen(batch, 1).count() == 0  # redelivered later
    assert ledger.first_seen(batch, 0).count() == 1  # batch 0 replayed


def test_relay_needs_another_topic(spark, data_root, tmp_path):
    with pytest.raises(ValueError):
        message_streams.run_relay_payloads(spark, os.path.join(data_root, "odd"), str(tmp_path),
                                           out_topic_path=str(tmp_path / "topics" / "readings"))


def _score_lines(spark, folder, offsets, base=1_700_000_000_000):
    """Adds a file of made-up score lines: (user, milliseconds after the base)."""
    lines = [("f", k + 1, f"{user},T,1,{base + ms}") for k, (user, ms) in enumerate(offsets)]
    (spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1)
     .write.mode("append").parquet(str(folder / "score_lines.parquet")))


def _final_sessions(results):
    """(user, start, end, events) of final results that no later event has withdrawn."""
    count = Counter()
    for r in results.where("final").collect():
        count[r.user, r.session_start, r.session_end, r.events] += -1 if r.withdrawn else 1
    assert min(count.values()) >= 0
    return sorted(count.elements())


def test_each_event_gives_a_running_result(spark, tmp_path):
    # One user with sessions split at exactly 10 s, and a second one in between.
    _score_lines(spark, tmp_path, [("u", 0), ("u", 5000), ("u", 15000), ("u", 40000), ("u", 40000), ("v", 1000)])
    got = score_streams.run_session_early_results(spark, str(tmp_path), str(tmp_path / "run"))
    running = [(r.user, r.session_start.second - 20, r.events) for r in got.where("not final").orderBy("user", "session_start", "events").collect()]
    assert running == [("u", 0, 1), ("u", 0, 2), ("u", 15, 1), ("u", 40 - 60, 1), ("u", 40 - 60, 2), ("v", 1, 1)]


def test_late_events_change_closed_sessions_whatever_the_partitions(spark, tmp_path):
    # The second file joins two closed sessions by an event between them and brings one that is hours late.
    files = [[("u", 0), ("u", 15000), ("v", 100_000_000)], [("u", 8000), ("u", -20_000_000), ("v", 100_000_001)],
             [("w", 200_000_000), ("u", 90_000)], [("w", 300_000_000)], [("w", 300_000_001)]]
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for k, offsets in enumerate(files):
            _score_lines(spark, tmp_path, offsets)
            spark.conf.set("spark.sql.shuffle.partitions", str(2 + k))
            got = score_streams.run_session_early_results(spark, str(tmp_path), str(tmp_path / "run"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert got.where("not final").count() == sum(map(len, files))
    assert got.where("withdrawn").count() == 2
    closed = [tuple(r) for r in scores.session_windows_batch(spark, str(tmp_path)).collect() if r.user != "w" or r.events == 1]
    assert _final_sessions(got) == sorted(closed)


def test_open_fragments_are_at_most_two_for_each_bucket(spark):
    # A user with a session every 20 seconds for five hours, and sessions across the hours.
    from sluice.operators import sessions
    times = sorted({*range(0, 18000, 20), *range(3590, 3620), *range(7190, 7215, 5)})
    events = spark.createDataFrame([("u", t) for t in times], "user string, t long").select("user", F.timestamp_seconds("t").alias("t"))
    second = 1_000_000
    found = sessions.fragments(sessions._event_copies(events, "user", "t", 10 * second, 3600 * second), "user", 10 * second)
    assert found.where("finished is null").groupBy("user", "b").count().agg(F.max("count")).first()[0] <= 2
    assert found.where("finished is not null").count() > 800
    starts = [t for k, t in enumerate(times) if k == 0 or t - times[k - 1] >= 10]
    rows = sessions.sessionize(events, "user", "t").orderBy("session_start").collect()
    assert [int(r.session_start.timestamp()) for r in rows] == starts and sum(r.events for r in rows) == len(times)


def test_topic_round_trip_and_stream_to_table(spark, tmp_path):
    from sluice.sinks.messages import envelopes, publish
    from sluice.sinks.tables import stream_to_table
    from sluice.sources.messages import read_messages
    # Made-up payloads published to a topic folder, then read back as a stream into a table.
    rows = spark.createDataFrame([("m1", '{"a": 1}'), ("m2", "plain text")], "id string, body string")
    topic = str(tmp_path / "topic")
    publish(envelopes(rows, F.col("body"), message_id=F.col("id")), topic, 0)
    stream = read_messages(spark, topic).select("message_id", F.col("data").cast("string").alias("text"))
    stream_to_table(stream, "relayed_stream", str(tmp_path / "ckpt"), available_now=True)
    assert sorted(tuple(r) for r in spark.table("relayed_stream").collect()) == [("m1", '{"a": 1}'), ("m2", "plain text")]
    publish(envelopes(rows.where("id = 'm2'"), F.col("body"), message_id=F.lit("m3")), topic, 1)
    stream_to_table(read_messages(spark, topic).select("message_id", F.col("data").cast("string").alias("text")),
                    "relayed_stream", str(tmp_path / "ckpt"), available_now=True)
    assert spark.table("relayed_stream").count() == 3  # resumed: only the new batch was added


def test_sessions_merge_across_batches(spark, data_root, tmp_path):
    # Score lines split into three files that arrive one after another, the last one late.
    src = spark.read.parquet(os.path.join(data_root, "odd", "score_lines.parquet"))
    table = tmp_path / "data" / "score_lines.parquet"
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = str(tmp_path / "run")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(table))
        got = score_streams.run_session_windows(spark, str(tmp_path / "data"), root)
    want = scores.session_windows_batch(spark, os.path.join(data_root, "odd"))
    assert _bag(got) == _bag(want.select("user", "session_start", "session_end", "events"))


def _messages_table(spark, tmp_path, rows):
    data = tmp_path / "data"
    spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp, data binary, "
                                "attributes array<struct<key:string,value:string>>") \
        .coalesce(1).write.parquet(str(data / "messages.parquet"))
    return str(data)


def test_commands_run_only_registered_queries(spark, tmp_path):
    import datetime as dt
    from sluice.streaming.commands import run_refresh_on_message
    t = dt.datetime(2024, 3, 1)
    # Made-up command messages: an object, a bare name, an unknown name and a repeated delivery.
    rows = [("c1", "commands", t, bytearray(b'{"query": "counts", "requested_by": "test"}'), None),
            ("c2", "commands", t, bytearray(b"counts"), None),
            ("c3", "commands", t, bytearray(b"DROP TABLE x"), None),
            ("c1", "commands", t, bytearray(b'{"query": "counts", "requested_by": "test"}'), None)]
    data_dir = _messages_table(spark, tmp_path, rows)
    out = run_refresh_on_message(spark, data_dir, str(tmp_path / "run"), registry={"counts": lambda session, _: session.range(3)})
    assert sorted((r.command_message_id, r.query, r.result_rows) for r in out.collect()) == \
        [("c1", "counts", 3), ("c2", "counts", 3)]
    stored = spark.read.parquet(str(tmp_path / "run" / "ledger" / "results" / "counts")).collect()
    assert sorted((r.command_message_id, r.id) for r in stored) == [(c, n) for c in ("c1", "c2") for n in range(3)]
    quarantine = spark.read.parquet(str(tmp_path / "run" / "ledger" / "quarantine"))
    assert [r.message_id for r in quarantine.collect()] == ["c3"]


def test_enrichment_with_a_made_up_transport(spark, tmp_path):
    import datetime as dt
    from sluice.streaming.enrich import run_enrich_and_fan_out
    t = dt.datetime(2024, 3, 1)
    # Made-up review messages; the third payload is deliberately not UTF-8.
    rows = [("r1", "reviews", t, bytearray(b'{"url": "https://shop.test/p/1", "review": "positive"}'), None),
            ("r2", "reviews", t, bytearray(b'{"url": "https://shop.test/p/404"}'), None),
            ("r3", "reviews", t, bytearray(b"\xff\xfe"), None)]
    data_dir = _messages_table(spark, tmp_path, rows)

    def make_transport():
        return lambda url: ((404, None) if url and url.endswith("404") else (200, None)) if url else (None, "no url")

    out = run_enrich_and_fan_out(spark, data_dir, str(tmp_path / "run"), make_transport=make_transport)
    assert sorted((r.message_id, r.id) for r in out.collect()) == [("r1", 200), ("r2", 404), ("r3", None)]
    topic = spark.read.parquet(str(tmp_path / "run" / "topics" / "reviews-enriched"))
    assert topic.count() == 3
    errors = spark.read.parquet(str(tmp_path / "run" / "ledger" / "errors"))
    assert [r.Error_ID for r in errors.collect()] == ["r3"]


def test_windowed_word_files_and_quarantine(spark, data_root, tmp_path):
    import glob
    data_dir = os.path.join(data_root, "odd")
    counts = message_streams.run_windowed_word_count(spark, data_dir, str(tmp_path / "words"),
                                                     text_path=str(tmp_path / "words" / "windows"))
    folders = glob.glob(str(tmp_path / "words" / "windows" / "window_start=*" / "window_end=*"))
    assert len(folders) == counts.select("window_start").distinct().count()
    assert all(len(glob.glob(os.path.join(f, "part-*"))) <= 3 for f in folders)
    message_streams.run_review_stats_stream(spark, data_dir, str(tmp_path / "reviews"))
    quarantined = spark.read.parquet(str(tmp_path / "reviews" / "ledger" / "quarantine"))
    reviews = messages.review_rows(messages.decode(messages.messages(spark, data_dir, "reviews"))).count()
    assert quarantined.count() + reviews == messages.messages(spark, data_dir, "reviews").count()


def test_one_file_per_trigger_equals_batch(spark, data_root, tmp_path):
    src = spark.read.parquet(os.path.join(data_root, "odd", "messages.parquet"))
    table = tmp_path / "data" / "messages.parquet"
    for part in src.randomSplit([1.0, 1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(str(table))
    data_dir = str(tmp_path / "data")
    got = message_streams.run_windowed_word_count(spark, data_dir, str(tmp_path / "run"), max_files=1,
                                                  compact_every=2)
    batches = spark.read.parquet(str(tmp_path / "run" / "ledger" / "word_counts")).select("batch_id").distinct()
    assert batches.count() == 3
    compacted = spark.read.parquet(str(tmp_path / "run" / "ledger" / "word_counts_compacted"))
    assert [r.batch_id for r in compacted.select("batch_id").distinct().collect()] == [1]
    want = messages.windowed_word_count_batch(spark, os.path.join(data_root, "odd"))
    assert _bag(got) == _bag(want)


def test_leaderboard_accepts_lines_up_to_the_allowed_lateness(spark, tmp_path):
    # Made-up score lines: a first file at 10:00, then a file with one line an hour late and one
    # three hours late (beyond the 120-minute allowance once the watermark has moved).
    hour = 3_600_000
    base = 1_709_287_200_000  # 2024-03-01 10:00 UTC
    table = tmp_path / "data" / "score_lines.parquet"

    def write(lines):
        spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)],
                              "file_name string, line_no bigint, line string") \
            .coalesce(1).write.mode("append").parquet(str(table))

    root = str(tmp_path / "run")
    write([f"u,red,5,{base}", f"u,red,1,{base + 10 * 60_000}"])
    score_streams.run_leaderboard(spark, str(tmp_path / "data"), root)
    write([f"u,red,7,{base - hour}", f"u,red,100,{base - 3 * hour}"])
    got = {(r.team, r.window_start.hour): r.total_score
           for r in score_streams.run_leaderboard(spark, str(tmp_path / "data"), root).collect()}
    assert got == {("red", 10): 6, ("red", 9): 7}


def test_session_runs_compact_without_changing_sessions(spark, data_root, tmp_path):
    src = spark.read.parquet(os.path.join(data_root, "odd", "score_lines.parquet"))
    table = tmp_path / "data" / "score_lines.parquet"
    for part in src.randomSplit([1.0, 1.0, 1.0, 1.0, 1.0], seed=9):
        part.coalesce(1).write.mode("append").parquet(str(table))
    got = score_streams.run_session_windows(spark, str(tmp_path / "data"), str(tmp_path / "run"),
                                            max_files=1, compact_every=2)
    compactions = spark.read.parquet(str(tmp_path / "run" / "ledger" / "session_runs_compacted"))
    assert sorted(r.batch_id for r in compactions.select("batch_id").distinct().collect()) == [1, 3]
    want = scores.session_windows_batch(spark, os.path.join(data_root, "odd"))
    assert _bag(got) == _bag(want.select("user", "session_start", "session_end", "events"))


def test_ledger_compaction_and_replay(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))

    def total(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    for batch_id in range(5):
        ledger.write(spark.createDataFrame([("a", 1)], "k string, n long"), "counts", batch_id)
        ledger.compact("counts", total, batch_id, every=2)
    assert [tuple(r) for r in total(ledger.current("counts")).collect()] == [("a", 5)]
    # replaying batch 3 (which wrote a compaction) rebuilds that compaction from the runs alone
    ledger.write(spark.createDataFrame([("a", 1)], "k string, n long"), "counts", 3)
    ledger.compact("counts", total, 3, every=2)
    assert [tuple(r) for r in total(ledger.current("counts")).collect()] == [("a", 5)]
    assert [tuple(r) for r in total(ledger.current("counts", upto=2)).collect()] == [("a", 3)]


def test_ledger_table_without_rows_reads_as_empty_and_goes_on(spark, tmp_path):
    from sluice.streaming.ledger import Ledger

    ledger = Ledger(spark, str(tmp_path / "ledger"))
    rows = spark.createDataFrame([("a", 1)], "message_id string, n int")
    assert ledger.read("out") is None
    ledger.write(rows.where("false"), "out", 0)
    assert ledger.read("out").count() == 0 and ledger.current("out").columns == ["message_id", "n"]
    ledger.write(rows, "out", 1)
    assert [r.message_id for r in Ledger(spark, ledger.root).read("out").collect()] == ["a"]


def test_failed_calls_are_tried_again(spark):
    def transport():
        calls = []

        def call(url):
            calls.append(url)
            return (200, None) if url == "up" or calls.count(url) > 1 and url == "once" else (None, "refused")
        return call

    from sluice.streaming.enrich import enrich
    rows = spark.createDataFrame([("1", "up"), ("2", "once"), ("3", "down"), ("4", None)], "message_id string, url string").coalesce(1)
    got = {r.message_id: (r.id, r.error) for r in enrich(rows, transport, retry_after=0).collect()}
    assert got == {"1": (200, None), "2": (200, None), "3": (None, "refused"), "4": (None, "refused")}


def test_leaderboard_reads_the_newest_totals_only(spark, tmp_path):
    for k in range(5):
        _score_lines(spark, tmp_path, [("u", k), ("v", 3_600_000)])
        got = score_streams.run_leaderboard(spark, str(tmp_path), str(tmp_path / "run"), compact_every=2)
    assert sorted(r.total_score for r in got.collect()) == [5, 5]
    kept = Ledger(spark, str(tmp_path / "run" / "ledger"))
    assert kept.read("updates").count() > kept.current("updates").count()


def test_a_service_that_was_down_gets_its_calls_later(spark, tmp_path):
    import datetime as dt
    from sluice.streaming.enrich import run_enrich_and_fan_out
    up = tmp_path / "up"  # the made-up service answers while this file exists

    def make_transport(path=str(up)):
        return lambda url: (200, None) if os.path.exists(path) or url.endswith("always") else (None, "refused")

    def run(number, url, **options):
        rows = [(f"m{number}", "reviews", dt.datetime(2024, 3, 1), bytearray(b'{"url": "https://shop.test/%s"}' % url), None)]
        (spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp, data binary, attributes array<struct<key:string,value:string>>")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "data" / "messages.parquet")))
        out = run_enrich_and_fan_out(spark, str(tmp_path / "data"), str(tmp_path / "run"), make_transport=make_transport, **options)
        topic = spark.read.parquet(str(tmp_path / "run" / "topics" / "reviews-enriched"))
        return {r.message_id: r.id for r in out.collect()}, sorted(r.message_id for r in topic.collect())

    assert run(0, b"always", delay_seconds=0) == ({"m0": 200}, ["m0"])
    assert run(1, b"down", delay_seconds=0) == ({"m0": 200, "m1": None}, ["m0"])
    up.write_text("")
    assert run(2, b"new", delay_seconds=0) == ({"m0": 200, "m1": 200, "m2": 200}, ["m0", "m1", "m2"])
    up.unlink()
    assert run(3, b"down", attempts=1) == ({"m0": 200, "m1": 200, "m2": 200, "m3": None}, ["m0", "m1", "m2", "m3"])
    assert run(4, b"down", delay_seconds=900)[0]["m4"] is None
    up.write_text("")
    assert run(5, b"new")[0]["m4"] is None  # its delay isn't over


def test_calls_are_dealt_to_tasks_by_their_number(spark):
    from sluice.streaming.enrich import enrich
    rows = spark.range(0, 950, 1, 1).selectExpr("string(id) AS message_id", "concat('u', id) AS url")
    called = enrich(rows, lambda: lambda url: (200, None), calls_per_task=10)
    assert called.rdd.getNumPartitions() == 96
    assert called.where("id = 200").count() == 950
