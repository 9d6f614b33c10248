"""Operators on small rows built here, including odd ones (nulls, blanks, repeats, hot keys)."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.text import (comma_fields, is_int32_text, is_int64_text, letter_words, pipe_record,
                                   strip_to_null, trailing_stamp, trim_control)
from sluice.operators.relational import (compare_by_key, except_distinct, keyed_join, least_row_per_key,
                                         unpivot_text, upsert)
from sluice.operators.sessions import sessionize
from sluice.plans.scores import hourly_team_totals, parse_score_lines

KV = "id string, name string, ts string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_text_expressions(spark):
    df = spark.createDataFrame([(" \t42\x01 ",), ("+7",), ("-2147483649",), ("2147483647",), ("4.0",), ("",),
                                (None,), ("99999999999999999999",)], "s string")
    got = df.select(trim_control(F.col("s")).alias("t"), is_int32_text(trim_control(F.col("s"))).alias("i32"),
                    is_int64_text(trim_control(F.col("s"))).alias("i64")).collect()
    assert [(r.t, r.i32, r.i64) for r in got] == [
        ("42", True, True), ("+7", True, True), ("-2147483649", False, True), ("2147483647", True, True),
        ("4.0", False, False), ("", False, False), (None, False, False), ("99999999999999999999", False, False)]


def test_pipe_record_and_fields(spark):
    df = spark.createDataFrame([("a,b,c",), ("",), ("x,,",)], "line string")
    got = [r[0] for r in df.select(pipe_record(F.col("line"))).collect()]
    assert got == ["a|b|c|", "|", "x|||"]
    assert [r[0] for r in df.select(F.size(comma_fields(F.col("line")))).collect()] == [3, 1, 3]


def test_letter_words_split_on_everything_but_letters(spark):
    df = spark.createDataFrame([("It's 2 its",), ("Ölfus—naïve_über",), (None,), ("123",)], "t string")
    got = [r[0] for r in df.select(letter_words(F.col("t"))).collect()]
    assert got == [["It", "s", "its"], ["Ölfus", "naïve", "über"], [], []]


def test_strip_to_null_and_stamp(spark):
    df = spark.createDataFrame([("\t x \n",), ("  ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_to_null(F.col("s"))).collect()] == ["x", None, None]
    st = spark.createDataFrame([("a,2024-03-01 10:20:30",), ("a,n/a",), ("20240101",), ("x,",)], "l string")
    got = [r[0] for r in st.select(trailing_stamp(F.col("l"))).collect()]
    assert [None if g is None else int(g) for g in got] == [20240301102030, None, 20240101, None]


def test_score_parsing_and_hourly_bounds(spark):
    # Made-up score lines: header, short line, decimal score, spaces, a line on the range border.
    lines = spark.createDataFrame([
        ("user,team,score,timestamp",), ("a,T,5",), ("a,T,4.5,1000",), (" a , T ,3 , 3600000 ",),
        ("b,T,2,3599999,2024-01-01 00:00:00.000",), ("b,T,1,0",), ("",)], "line string")
    parsed = parse_score_lines(lines)
    valid = rows(parsed.where("valid").select("user", "team", "score", "millis"))
    assert valid == [("a", "T", 3, 3600000), ("b", "T", 1, 0), ("b", "T", 2, 3599999)]
    totals = hourly_team_totals(parsed.where("valid"))
    got = rows(totals.select("team", F.unix_seconds("window_start"), "total_score"))
    assert got == [("T", 0, 2), ("T", 3600, 3)]  # millis 0 is not strictly after the start


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    stored = spark.createDataFrame([("10", "A", "1111"), ("21", "B", "11"), (None, "N", "1"), ("", "E", "1")], KV)
    incoming = spark.createDataFrame([("10", None, "11"), ("30", "C", "5"), (None, "M", "2")], KV)
    once = upsert(stored, incoming, "id")
    want = [("10", None, "11"), ("30", "C", "5"), (None, "M", "2"), ("21", "B", "11"), ("", "E", "1")]
    assert rows(once) == sorted(want, key=lambda r: tuple((v is not None, v) for v in r))
    assert rows(upsert(once, incoming, "id")) == rows(once)


def test_delta_and_compare_laws(spark):
    prev = spark.createDataFrame([("1", "a", None), ("2", "b", "x"), ("3", "c", "x")], KV)
    cur = spark.createDataFrame([("1", "a", None), ("2", "x", "x"), ("4", "d", "x"), ("4", "d", "x")], KV)
    assert rows(except_distinct(cur, prev)) == [("2", "x", "x"), ("4", "d", "x")]
    assert except_distinct(cur, cur).count() == 0
    status = dict((r[0], r[1]) for r in compare_by_key(prev, cur, "id").collect())
    assert status == {"1": "same", "2": "changed", "3": "left_only", "4": "right_only"}
    # repeats count: a bag with one copy differs from a bag with two
    twice = prev.unionByName(prev.where("id = '1'"))
    assert dict((r[0], r[1]) for r in compare_by_key(prev, twice, "id").collect())["1"] == "changed"


def test_least_row_and_joins(spark):
    df = spark.createDataFrame([("k", "b", None), ("k", "a", "z"), ("k", "a", None), (None, "x", "1"),
                                (None, None, "2")], KV)
    assert rows(least_row_per_key(df, "id").where("id = 'k'")) == [("k", "a", None)]
    assert least_row_per_key(df, "id").where("id is null").collect()[0]["name"] is None
    left = spark.createDataFrame([("1", "l1", "t"), ("1", "l2", "t"), (None, "ln", "t"), ("2", "l3", "t")], KV)
    right = spark.createDataFrame([("1", "r1", "t"), (None, "rn", "t"), ("3", "r3", "t")], KV)
    full = keyed_join(left, right, "id", "full")
    assert full.count() == 2 + 1 + 1 + 1  # m*n for key 1, null=null, one left-only, one right-only
    assert keyed_join(left, right, "id", "inner").count() == 3
    assert keyed_join(left, right, "id", "left").count() == 4


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("1", None, "t")], KV)
    assert rows(unpivot_text(df, ["id"])) == [("1", "name", None), ("1", "ts", "t")]


def _brute_sessions(events, gap_us):
    out = []
    for user in sorted({u for u, _ in events}):
        times = sorted(t for u, t in events if u == user)
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last < gap_us:
                last, n = t, n + 1
            else:
                out.append((user, start, last + gap_us, n))
                start = last = t
                n = 1
        out.append((user, start, last + gap_us, n))
    return sorted(out)


@pytest.mark.parametrize("bucket_seconds", [10, 17, 3600])
def test_sessions_match_brute_force(spark, bucket_seconds):
    rng = random.Random(7)
    # A hot user with many events, exact-gap neighbours and repeated timestamps.
    events = [("hot", rng.randrange(0, 200) * 1_000_000) for _ in range(300)]
    events += [("u", 0), ("u", 5_000_000), ("u", 15_000_000), ("u", 40_000_000), ("u", 40_000_000),
               ("v", 10_000_000), ("v", 19_999_999)]
    df = spark.createDataFrame([(u, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)) for u, t in events],
                               "user string, ts timestamp_ntz").withColumn("ts", F.col("ts").cast("timestamp"))
    got = sessionize(df, "user", "ts", 10, bucket_seconds)
    got = sorted((r[0], r[1], r[2], r[3]) for r in got.select(
        "user", F.unix_micros("session_start"), F.unix_micros("session_end"), "events").collect())
    assert got == _brute_sessions(events, 10_000_000)


def test_cogroup_keeps_both_sides(spark):
    from sluice.operators.relational import cogroup
    left = spark.createDataFrame([("line1", "a"), ("line2", "b"), ("line3", "c"), ("line4", "d")], "k string, value string")
    right = spark.createDataFrame([("line1", "x"), ("site2", "y"), ("site3", "z"), ("line1", "w")], "k string, value string")
    got = {r.k: (r.left, r.right) for r in cogroup(left, right, "k").collect()}
    assert len(got) == 6 and got["line1"] == (["a"], ["w", "x"]) and got["site2"] == ([], ["y"])


def test_cogroup_cuts_hot_keys_into_parts(spark):
    from collections import Counter

    from sluice.operators.relational import cogroup
    # one key holds most rows, a third of them one value; null keys and null values
    left = [("hot", "same" if i % 3 == 0 else f"v{i}") for i in range(3000)] + [("a", "x"), (None, "n"), ("b", None)]
    right = [("hot", f"r{i}") for i in range(500)] + [("a", None), (None, "m")]
    frames = [spark.createDataFrame(rows, "k string, value string") for rows in (left, right)]
    rows = cogroup(*frames, "k", part_rows=200).collect()
    assert len({(r.k, r.part) for r in rows}) == len(rows) and Counter(r.k for r in rows)["hot"] > 10
    assert max(len(r.left) + len(r.right) for r in rows) < 800
    for side, given in (("left", left), ("right", right)):
        assert Counter((r.k, v) for r in rows for v in r[side]) == Counter((k, v) for k, v in given if v is not None)
        assert all(r[side] == sorted(r[side]) for r in rows)
    assert {(r.k, r.part) for r in rows if r.k != "hot"} == {("a", 0), ("b", 0), (None, 0)}
    assert cogroup(frames[0].limit(0), frames[1].limit(0), "k").count() == 0


def test_row_limits_and_queries_given_as_sql(spark, data_root):
    from sluice.operators.relational import take_rows
    from sluice.sources.tables import read_query
    path = os.path.join(data_root, "odd", "md_entity.parquet")
    table = spark.read.parquet(path)
    some = take_rows(table, 7)
    assert some.count() == 7 and some.exceptAll(table).count() == 0 and take_rows(table, 10**6).count() == table.count()
    picked = read_query(spark, f"SELECT {table.columns[0]} FROM parquet.`{path}` WHERE {table.columns[0]} IS NOT NULL")
    assert picked.exceptAll(table.select(table.columns[0]).dropna()).count() == 0 and picked.count() == table.select(table.columns[0]).dropna().count()


def test_parse_timestamps_tries_each_form(spark):
    from sluice.functions.timefmt import parse_timestamps
    df = spark.createDataFrame([("2024-03-01-10-20",), ("2024/03/01 10:20:00",), ("20240301102000",),
                                ("2024-03-01 10:20:00.000 UTC",), ("n/a",)], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_timestamps(F.col("s")), "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2024-03-01 10:20"] * 4 + [None]


def test_rows_to_messages_keep_nulls(spark):
    import json
    from sluice.sinks.messages import rows_to_messages
    df = spark.createDataFrame([("r1", None)], "row string, other string")
    env = rows_to_messages(df, "src").first()
    assert json.loads(bytes(env.data).decode("utf-8")) == {"row": "r1", "other": None, "SourceSystemName": "src"}
    assert env.attributes["SourceSystemName"] == "src" and env.attributes["other"] is None


def test_validation_gate_stops_on_failure(spark):
    from sluice.operators.validation import DeliveryRejected, validation_gate
    ok = spark.createDataFrame([("p", "exists", True)], "path string, check string, passed boolean")
    validation_gate(ok)
    with pytest.raises(DeliveryRejected):
        validation_gate(ok.unionByName(spark.createDataFrame([("q", "header", False)], ok.schema)))


def test_sessions_need_buckets_at_least_one_gap_long(spark):
    df = spark.createDataFrame([("u", 0)], "user string, t long").withColumn("ts", F.timestamp_seconds("t"))
    with pytest.raises(ValueError):
        sessionize(df, "user", "ts", 10, 5)


def test_audit_counts_and_not_applicable(spark):
    from sluice.operators.audit import audit_counts
    df = spark.range(7)
    row = audit_counts(df, "countEntry", "valid_records", "NotApplicable", "r", "2024-04-01 00:00:00",
                       "job", "src").first()
    assert (row.valid_records, row.processed_records, row.target_tablename) == (7, None, None)
    row = audit_counts(df, "PubsubCountEntry", "NOTAPPLICABLE", "tbl", "r", "2024-04-01 00:00:00", "job", "src").first()
    assert (row.valid_records, row.processed_records, row.target_tablename) == (None, None, "tbl")


def test_format_in_zone(spark):
    from sluice.functions.timefmt import format_in_zone, utc_instant
    df = spark.range(1).select(utc_instant("2024-03-10 12:00:00").alias("ts"))
    got = df.select(format_in_zone(spark, F.col("ts"), "uuuu/MM/dd HH:mm:ss"),
                    format_in_zone(spark, F.col("ts"), "yyyy-MM-dd HH:mm", "America/Los_Angeles")).first()
    assert tuple(got) == ("2024/03/10 12:00:00", "2024-03-10 05:00")


def test_load_ndjson_appends_or_replaces(spark, tmp_path):
    from sluice.sources.tables import load_ndjson
    (tmp_path / "a.json").write_text('{"x": 1, "y": "a"}\n{"x": 2}\n')
    target = str(tmp_path / "t")
    load_ndjson(spark, str(tmp_path / "a.json"), target, "append")
    load_ndjson(spark, str(tmp_path / "a.json"), target, "append")
    assert spark.read.parquet(target).count() == 4
    load_ndjson(spark, str(tmp_path / "a.json"), target, "overwrite")
    assert spark.read.parquet(target).count() == 2


def test_merging_runs_that_span_buckets(spark):
    from sluice.operators.sessions import merge_session_runs
    rng = random.Random(11)
    events = []
    for _ in range(40):  # made-up bursts: some long enough to cross several 10-second buckets
        start = rng.randrange(0, 400) * 1_000_000
        for i in range(rng.randrange(1, 8)):
            events.append(("k", start + i * rng.randrange(1, 9) * 1_000_000))
    rng.shuffle(events)
    slices = [events[i::3] for i in range(3)]  # three slices, as if from three micro-batches
    runs = []
    for part in slices:
        for user, s, e, n in _brute_sessions(part, 10_000_000):
            runs.append((user, s, e - 10_000_000, n))
    df = spark.createDataFrame(runs, "k string, first_us long, last_us long, n long")
    got = merge_session_runs(df, "k", 10, bucket_seconds=10)
    got = sorted(tuple(r) for r in got.select("k", F.unix_micros("session_start"), F.unix_micros("session_end"),
                                               "events").collect())
    assert got == _brute_sessions(events, 10_000_000)


def test_project_strings_can_spell_out_nulls(spark):
    from sluice.operators.schema import conform_to_schema, project_strings
    from pyspark.sql import types as T
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert tuple(project_strings(df, ["a", "b"]).first()) == ("1", None)
    assert tuple(project_strings(df, ["a", "b"], null_text="null").first()) == ("1", "null")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])
    with pytest.raises(ValueError):
        conform_to_schema(df, schema)
    assert tuple(conform_to_schema(df.select("a"), schema).first()) == (1, None)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    import os
    from sluice.plans import sites
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        bags = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            bags.append((rows(sites.compare_extracts_by_key(spark, data_dir)),
                         rows(sites.distinct_site_per_key(spark, data_dir))))
        assert bags[0] == bags[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_convert_strings_and_json_columns(spark):
    from sluice.operators.typed import columns_to_json, convert_strings
    df = spark.createDataFrame([("1234.56", "42.00", "TRUE", {"k": "v"}), (None, "7", "yes", None)],
                               "d string, l string, b string, m map<string,string>")
    got = convert_strings(df, {"d": "double", "l": "long", "b": "boolean"}).collect()
    assert (got[0].d, got[0].l, got[0].b) == (1234.56, 42, True)
    assert (got[1].d, got[1].l, got[1].b) == (None, 7, False)
    assert [r.m for r in columns_to_json(df, ["m"]).collect()] == ['{"k":"v"}', None]


def test_readings_keep_or_replace_their_timestamp(spark):
    import datetime as dt
    from sluice.plans import messages
    # A made-up reading whose payload time differs from its publish time.
    df = spark.createDataFrame([("m1", dt.datetime(2024, 3, 1, 1, 0), bytearray(
        b'{"timestamp": "2024-03-01T00:44:29.215Z", "attr1": "12.5", "msg": 3}'))],
        "message_id string, publish_time timestamp, data binary")
    decoded = messages.decode(df)
    stamped = messages.reading_rows(decoded).first()
    own = messages.reading_rows(decoded, stamp_publish_time=False).first()
    assert stamped.timestamp == dt.datetime(2024, 3, 1, 1, 0) and stamped.attr1 is None and stamped.msg is None
    assert own.timestamp == dt.datetime(2024, 3, 1, 0, 44, 29, 215000)


def test_upsert_can_keep_the_latest_incoming_row(spark):
    stored = spark.createDataFrame([("1", "old", "1")], KV)
    incoming = spark.createDataFrame([("1", "a", "5"), ("1", "b", "9"), ("2", "c", "1")], KV)
    assert rows(upsert(stored, incoming, "id", order_by="ts")) == [("1", "b", "9"), ("2", "c", "1")]
    assert len(rows(upsert(stored, incoming, "id"))) == 3


def test_side_row_from_a_one_row_frame(spark):
    from sluice.operators.relational import merge_side_row
    # Made-up main and side rows.
    df = spark.createDataFrame([("1", None, "x")], "id string, a string, b string")
    side = spark.createDataFrame([("s", "side")], "a string, extra string")
    got = df.select(merge_side_row(df, side).alias("m")).first().m
    assert got == {"id": "1", "a": "s", "b": "x", "extra": "side"}
    with pytest.raises(ValueError):
        merge_side_row(df, side.unionByName(side))


def test_shuffle_sizing_follows_input_size(spark, data_root):
    import os
    from sluice.session import size_shuffles
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = size_shuffles(spark, [os.path.join(data_root, "sf0.001", "score_lines.parquet")])
        assert small == spark.sparkContext.defaultParallelism
        big = size_shuffles(spark, [os.path.join(data_root, "sf0.1")], target_bytes=1024 * 1024)
        assert big > small and spark.conf.get("spark.sql.shuffle.partitions") == str(big)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quote_literals_on_a_typed_frame(spark):
    from sluice.functions.json import quote_literals_frame
    # Made-up records: booleans and nulls at the top, inside a record and inside a list.
    df = spark.createDataFrame(
        [(True, None, 1, ("x", False), [True, None]), (None, "null and true", None, None, None)],
        "open boolean, fax string, n long, a struct<s:string,b:boolean>, l array<boolean>")
    got = [r.asDict(recursive=True) for r in quote_literals_frame(df).collect()]
    assert got[0] == {"open": "true", "fax": "null", "n": 1, "a": {"s": "x", "b": "false"}, "l": ["true", "null"]}
    assert got[1] == {"open": "null", "fax": "null and true", "n": None, "a": None, "l": None}


def test_prune_flagged_typed_attributes(spark):
    import json
    from sluice.functions.json import prune_flagged
    # A made-up attribute tree: an empty list, mixed flags, and a nested attribute record.
    item = "struct<value:string,isOv:boolean>"
    nested = f"struct<E:array<{item}>,F:array<{item}>>"
    schema = (f"struct<A:array<{item}>,B:array<{item}>,C:array<{item}>,"
              f"D:array<struct<value:{nested},isOv:boolean>>>")
    text = json.dumps({"A": [], "B": [{"value": "x", "isOv": True}, {"value": "y", "isOv": False}],
                       "C": [{"value": "z", "isOv": False}],
                       "D": [{"value": {"E": [], "F": [{"value": "k", "isOv": True}, {"value": "m"}]}, "isOv": True}]})
    df = spark.createDataFrame([(text,)], "t string").select(F.from_json("t", schema).alias("a"))
    dtype = df.schema["a"].dataType
    out = json.loads(df.select(F.to_json(prune_flagged(F.col("a"), dtype))).first()[0])
    assert out == {"B": [{"value": "x", "isOv": True}], "C": [],
                   "D": [{"value": {"F": [{"value": "k", "isOv": True}]}, "isOv": True}]}


def test_conform_frame_types_names_and_enums(spark):
    from pyspark.sql import types as T
    from sluice.operators.schema import SchemaMismatch, conform_frame
    # Made-up loose rows: upper-case names, text numbers and dates, a list of records, an enum.
    loose = spark.createDataFrame(
        [("1", "2024-03-01", "A", [("2.5", "true")]), ("x", "2024-03-01", "A", None),
         ("3", "2024-02-30", "B", None), ("4", None, "C", [("1", "maybe")])],
        "ID string, WHEN string, Kind string, Parts array<struct<N:string,OK:string>>")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("when", T.DateType()),
                           T.StructField("kind", T.StringType()),
                           T.StructField("parts", T.ArrayType(T.StructType([
                               T.StructField("n", T.DoubleType()), T.StructField("ok", T.BooleanType())])))])
    good, bad = conform_frame(loose, schema, {"kind": ["A", "B"]})
    rows = good.collect()
    assert len(rows) == 1 and rows[0].id == 1 and str(rows[0].when) == "2024-03-01"
    assert rows[0].parts[0].n == 2.5 and rows[0].parts[0].ok is True
    assert sorted(r.ID for r in bad.collect()) == ["3", "4", "x"]
    with pytest.raises(SchemaMismatch):
        conform_frame(loose.withColumn("extra", F.lit(1)), schema)


def test_advance_state_keeps_other_fields_and_sources(spark):
    from sluice.operators.relational import advance_state
    state = spark.createDataFrame([("a", "2024-01-01", "batch"), ("b", "2024-01-02", "stream")],
                                  "source string, last_pull string, mode string")
    updates = spark.createDataFrame([("a", "2024-04-01")], "source string, last_pull string")
    assert rows(advance_state(state, updates, "source")) == [("a", "2024-04-01", "batch"), ("b", "2024-01-02", "stream")]


def test_out_of_range_millis_do_not_fail_time_jobs(spark):
    from sluice.functions.timefmt import event_time_from_millis
    df = spark.createDataFrame([(9223372036854775807,), (1711843199776,)], "m long")
    got = [r[0] for r in df.select(event_time_from_millis(F.col("m"))).collect()]
    assert got[0] is None and got[1] is not None


def test_empty_inputs_give_empty_or_zero_results(spark):
    from sluice.operators.relational import except_distinct, line_stats, compare_by_key
    from sluice.operators.sessions import merge_session_runs
    events = spark.createDataFrame([], "user string, ts timestamp")
    assert sessionize(events, "user", "ts").count() == 0
    assert merge_session_runs(spark.createDataFrame([], "user string, first_us long, last_us long, n long"),
                              "user").count() == 0
    empty = spark.createDataFrame([], KV)
    assert except_distinct(empty, empty).count() == 0 and compare_by_key(empty, empty, "id").count() == 0
    assert rows(upsert(empty, empty, "id")) == []
    stats = line_stats(spark.createDataFrame([], "line string")).first()
    assert (stats.lines, stats.blank_lines, stats.total_length, stats.mean_length) == (0, 0, 0, None)


def test_json_objects_are_told_from_other_text(spark):
    from sluice.functions.json import is_json_object

    texts = {'{"a":1}': True, ' {"a":{}} ': True, "{}": True, '{"a":1} trailing': False, '{"a":1}{"b":2}': False,
             "{'a':1}": False, '{"a":1},{"b":2}': False, "[1]": False, "1": False, "": False, '{"a":': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(F.col("t")).alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_session_at_the_greatest_time(spark):
    from sluice.operators.sessions import sessionize

    last = 9223372036854775000
    events = spark.createDataFrame([("u", last), ("u", last - 5_000_000), ("u", 0)], "u string, t long").select("u", F.timestamp_micros("t").alias("ts"))
    found = sessionize(events, "u", "ts").select(F.unix_micros("session_start").alias("s"), "events").collect()
    assert {(r.s, r.events) for r in found} == {(last - 5_000_000, 2), (0, 1)}


def test_windows_have_all_their_shards(spark, tmp_path):
    from sluice.sinks.text import write_windowed_text
    rows = spark.range(400).selectExpr("cast(id as string) as line", "timestamp_seconds(id % 5 * 3600) as start")
    write_windowed_text(rows, F.col("line"), F.col("start"), F.col("start") + F.expr("interval 1 hour"), str(tmp_path / "w"))
    folders = list((tmp_path / "w").glob("window_start=*/window_end=*"))
    assert [len(list(f.glob("part-*"))) for f in folders] == [3] * 5
    assert spark.read.text(str(tmp_path / "w")).count() == 400


def test_halves_of_characters_stay_escapes():
    from sluice.functions.jsontree import canonical, compact, loads
    value = loads('{"a":"\\ud83d cut","b":"\\ud83d\\ude00"}')
    assert compact(value) == canonical(value) == '{"a":"\\ud83d cut","b":"\U0001f600"}'
