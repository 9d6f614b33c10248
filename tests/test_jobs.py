"""Jobs without a SQL statement of their result: brute-force versions, exact round trips and laws."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.functions.jsontree import canonical, quote_literals
from sluice.plans import documents, locations, masterdata, messages, scores, sites
from sluice.plans.messages import prune_tree


def read_rows(data_root, data_set, table):
    return pq.read_table(os.path.join(data_root, data_set, f"{table}.parquet")).to_pylist()


def reply_items_py(data_root, data_set, fetch_run=None):
    out = []
    for r in read_rows(data_root, data_set, "search_responses"):
        if fetch_run is not None and r["fetch_run"] != fetch_run:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        results = body.get("Results") if isinstance(body, dict) else None
        if isinstance(results, list):
            out.extend((r["response_id"], i, item) for i, item in enumerate(results))
    return out


# ------------------------------------------------------------ attribute trees

def test_prune_tree_example():
    tree = {"A": [], "B": [{"value": "x", "isOv": True}, {"value": "y", "isOv": False}],
            "C": [{"value": "z", "isOv": False}],
            "D": [{"value": {"E": [], "F": [{"value": "k", "isOv": True}, {"value": "m"}]}, "isOv": True}]}
    assert prune_tree(tree) == {"B": [{"value": "x", "isOv": True}], "C": [],
                                "D": [{"value": {"F": [{"value": "k", "isOv": True}]}, "isOv": True}]}
    # not idempotent: a second pass removes the list the first pass emptied
    assert "C" not in prune_tree(prune_tree(tree))


def test_prune_attributes_matches_python(spark, data_root):
    got = sorted(tuple(r) for r in messages.prune_attributes(spark, os.path.join(data_root, "odd")).collect())
    seen, want = set(), []
    for m in read_rows(data_root, "odd", "messages"):
        if m["topic"] != "entities" or m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        try:
            payload = json.loads(m["data"].decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(payload, dict) or not isinstance(payload.get("attributes"), dict):
            continue
        for k, v in prune_tree(payload["attributes"]).items():
            want.append((m["message_id"], payload.get("Id"), k, json.dumps(v, separators=(",", ":"), ensure_ascii=False)))
    assert got == sorted(want)


def test_quote_literals_example():
    assert quote_literals({"open": True, "fax": None, "n": 1, "s": "null and true"}, {"\x1ffax"}) == \
        {"open": "true", "fax": "null", "n": 1, "s": "null and true"}


# --------------------------------------------------------- search responses

@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_extract_results_ndjson_matches_python(spark, data_root, data_set):
    items = reply_items_py(data_root, data_set)
    kinds = {}

    def walk(v, path):
        if isinstance(v, dict):
            for k, x in v.items():
                kinds.setdefault(f"{path}\x1f{k}", set()).add(type(x).__name__)
                walk(x, f"{path}\x1f{k}")
        elif isinstance(v, list):
            for x in v:
                kinds.setdefault(f"{path}\x1f[]", set()).add(type(x).__name__)
                walk(x, f"{path}\x1f[]")
    for _, _, item in items:
        walk(item, "")
    null_paths = {p for p, ks in kinds.items() if ks <= {"str", "bool", "NoneType"}}
    want = sorted((rid, pos, canonical(quote_literals(item, null_paths))) for rid, pos, item in items)
    got = sorted((r.response_id, r.position, canonical(json.loads(r.record)))
                 for r in locations.extract_results_ndjson(spark, os.path.join(data_root, data_set)).collect())
    assert got == want


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_location_extract_delta_matches_python(spark, data_root, data_set):
    cur = {canonical(i): i for _, _, i in reply_items_py(data_root, data_set, 2)}
    prev = {canonical(i) for _, _, i in reply_items_py(data_root, data_set, 1)}
    want = sorted((v.get("LocationId"), v.get("FacilityName")) for c, v in cur.items() if c not in prev)
    got = sorted(tuple(r) for r in locations.location_extract_delta(spark, os.path.join(data_root, data_set)).collect())
    assert got == want


def test_location_delta_against_itself_is_empty(spark, data_root):
    items = locations.items(spark, os.path.join(data_root, "odd"), 2)
    assert locations.record_delta(items, items).count() == 0


def test_rows_to_typed_checks_names_types_and_enums(spark):
    # Made-up location items: case-insensitive names, an unknown nested field, a wrong type, a bad enum.
    items = [
        {"locationid": 1, "FACILITYNAME": "A", "LocationType": "Lab", "address": {"zip": "1", "verified": True},
         "Services": ["x", None], "DistanceMiles": 3},
        {"LocationId": 2, "Address": {"Line1": "x", "Floor": 2}},
        {"LocationId": "3"},
        {"LocationId": 4, "LocationType": "Spa"},
        {"LocationId": 5, "Rating": None, "Hours": None},
    ]
    df = spark.createDataFrame([("r", i, json.dumps(v)) for i, v in enumerate(items)],
                               "response_id string, position bigint, item string")
    good, bad = locations.typed_locations(df)
    got = {r.position: r for r in good.collect()}
    assert sorted(got) == [0, 4]
    assert got[0].FacilityName == "A" and got[0].Address.Zip == "1" and got[0].Address.Verified is True
    assert got[0].DistanceMiles == 3.0 and got[0].Services == ["x", None]
    reasons = {r.position: r.reason for r in bad.collect()}
    assert set(reasons) == {1, 2, 3} and "Floor" in reasons[1]


# ---------------------------------------------------------------- outputs

def test_score_text_outputs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    counts = scores.run_user_score(spark, data_dir, str(tmp_path))
    lines = spark.read.text(str(tmp_path / "user_totals")).collect()
    totals = {r.user: r.total_score for r in scores.user_score(spark, data_dir).collect()}
    assert sorted(r.value for r in lines) == sorted(f"user: {u}, total_score: {t}" for u, t in totals.items())
    assert counts["valid_lines"] + counts["invalid_lines"] == len(read_rows(data_root, "sf0.001", "score_lines"))
    scores.run_hourly_team_score(spark, data_dir, str(tmp_path))
    windows = glob.glob(str(tmp_path / "hourly_windows" / "window_start=*" / "window_end=*"))
    assert windows and all(len(glob.glob(os.path.join(w, "part-*"))) <= 3 for w in windows)
    table = spark.read.parquet(str(tmp_path / "hourly_team_score_table"))
    assert table.count() == scores.hourly_team_score(spark, data_dir).count()


def test_copy_text_skip_header_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    # Made-up text files: a header-less file, a one-line file and an empty file.
    (src / "a.csv").write_text("h1\nx\n\ny\n")
    (src / "b.csv").write_text("only\n")
    (src / "c.csv").write_text("")
    scores.run_copy_text_skip_header(spark, str(src / "*.csv"), str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ["", "x", "y"]


def test_match_files_lists_empty_files(spark, tmp_path):
    from sluice.sources.text import match_files
    (tmp_path / "a.csv").write_text("x\n")
    (tmp_path / "b.csv").write_text("")
    got = {os.path.basename(r.path): r.length for r in match_files(spark, str(tmp_path / "*.csv")).collect()}
    assert got == {"a.csv": 2, "b.csv": 0}


def test_site_snapshot_versions(spark, data_root, tmp_path):
    from sluice.operators.snapshots import SnapshotStore
    data_dir = os.path.join(data_root, "odd")
    store = sites.run_site_snapshot_sync(spark, data_dir, str(tmp_path / "store"), runs=(0, 1))
    current = store.current_path()
    (tmp_path / "store" / "v000099").mkdir()  # a run that died before committing
    assert SnapshotStore(spark, str(tmp_path / "store"), sites.SITE_SCHEMA).current_path() == current
    sites.sync_snapshot(store, sites.extract(spark, data_dir, 2))
    assert store.current_path().endswith("v000100")
    want = sites.site_snapshot_sync(spark, data_dir)
    assert sorted(map(repr, store.read().collect())) == sorted(map(repr, want.collect()))
    with pytest.raises(Exception):
        sites.sync_snapshot(store, sites.extract(spark, data_dir, 2).withColumn("surprise", F.lit(1)))


def test_json_to_records_avro_round_trip(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    messages.run_json_to_records(spark, data_dir, str(tmp_path / "avro"), str(tmp_path / "bad"))
    from sluice.sources.avro import AVRO
    back = spark.read.format(AVRO).load(str(tmp_path / "avro"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, messages.json_to_records(spark, data_dir).collect()))
    readings = messages.messages(spark, data_dir, "readings").count()
    assert back.count() + spark.read.parquet(str(tmp_path / "bad")).count() == readings


def test_dq_split_tables_add_up(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    masterdata.run_dq_split(spark, data_dir, str(tmp_path), masterdata.RUN_ID, masterdata.RUN_TIME)
    valid = spark.read.parquet(str(tmp_path / "valid")).count()
    invalid = spark.read.parquet(str(tmp_path / "invalid")).count()
    assert valid + invalid == len(read_rows(data_root, "odd", "md_provider"))
    assert spark.read.parquet(str(tmp_path / "dq_errors")).count() == invalid


def test_typed_table_spec(spark, data_root, tmp_path):
    from sluice.operators.typed import ColumnSpec, project_by_spec, write_typed_table
    with pytest.raises(ValueError):
        ColumnSpec("x", "X", required=True, strip=True)
    df = spark.createDataFrame([("1", " true ", "42.00"), (None, "TRUE", None)], "a string, b string, c string")
    specs = [ColumnSpec("id", "a", required=True, description="key"), ColumnSpec("flag", "b", kind="boolean"),
             ColumnSpec("n", "c", kind="long")]
    with pytest.raises(Exception):
        project_by_spec(df, specs).collect()
    ok = project_by_spec(df.where("a is not null"), specs).collect()[0]
    assert (ok.id, ok.flag, ok.n) == ("1", False, 42)
    write_typed_table(spark, df.where("a is not null"), specs, "typed_probe")
    columns = {c.name: c for c in spark.catalog.listColumns("typed_probe")}
    assert columns["id"].description == "key"
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES typed_probe").collect()}
    assert props["required_columns"] == "id"
    assert columns["flag"].dataType == "boolean" and columns["n"].dataType == "bigint"
    masterdata.run_write_typed_table(spark, os.path.join(data_root, "odd"), "credentials_typed")
    assert spark.table("credentials_typed").count() == len(read_rows(data_root, "odd", "md_credential"))


def test_word_count_text_and_counters(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    counters = documents.run_word_count(spark, data_dir, str(tmp_path / "words"))
    texts = [r["text"] for r in read_rows(data_root, "sf0.001", "documents") if r["text"] is not None]
    assert counters["lines"] == sum(len(t.split("\n")) for t in texts)
    assert spark.read.text(str(tmp_path / "words")).count() == documents.word_count(spark, data_dir).count()
    df, obs = documents.debugging_word_count_with_counters(spark, data_dir)
    df.collect()
    assert obs.get["matched_words"] == 2


def test_multi_entity_sync(spark, data_root, tmp_path):
    from sluice.plans.registries import EntityConfig, sync_entities
    from sluice.plans.sites import SITE_SCHEMA, extract
    from pyspark.sql import types as T
    data_dir = os.path.join(data_root, "odd")
    users = T.StructType([T.StructField(c, T.StringType()) for c in ["id", "Name", "ts"]])
    incoming = {"sites": extract(spark, data_dir, 1),
                "users": spark.createDataFrame([("10", "A", "11")], users)}
    entities = [EntityConfig("sites", SITE_SCHEMA, "site_id"), EntityConfig("users", users, "id"),
                EntityConfig("empty", users, "id")]
    sync_entities(spark, str(tmp_path / "store"), entities, incoming, str(tmp_path / "tables"))
    assert spark.read.parquet(str(tmp_path / "tables" / "users")).count() == 1
    assert spark.read.parquet(str(tmp_path / "tables" / "empty")).count() == 0
    sync_entities(spark, str(tmp_path / "store"), entities, {"users": spark.createDataFrame([("10", "B", "9")], users)},
                  str(tmp_path / "tables"))
    assert [r.Name for r in spark.read.parquet(str(tmp_path / "tables" / "users")).collect()] == ["B"]


def test_extract_rotation_publishes_the_delta(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    store, table, topic = str(tmp_path / "extracts"), str(tmp_path / "current"), str(tmp_path / "topic")
    first = locations.run_location_extract_delta(spark, locations.items(spark, data_dir, 1), store, table, topic, "1")
    assert first == spark.read.parquet(table).count() or first > 0
    second = locations.run_location_extract_delta(spark, locations.items(spark, data_dir, 2), store, table, topic, "2")
    assert second == locations.location_extract_delta(spark, data_dir).count()


def test_a_pull_stopped_before_publishing_can_be_repeated(spark, data_root, tmp_path, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    places = [str(tmp_path / name) for name in ("extracts", "current", "topic")]
    pull = lambda n: locations.run_location_extract_delta(spark, locations.items(spark, data_dir, n), *places, str(n))

    def stopped(*_):
        raise RuntimeError("stopped")

    pull(1)
    with monkeypatch.context() as patch:
        patch.setattr(locations, "publish", stopped)
        with pytest.raises(RuntimeError):
            pull(2)
    delta = locations.location_extract_delta(spark, data_dir).count()
    assert pull(2) == delta > 0
    assert pull(2) == delta  # also after it was published


def test_http_extract_with_a_made_up_client(spark):
    # A made-up client standing in for the search hosts: one is unreachable, one has two pages.
    class Client:
        def fetch(self, url, body):
            if "down" in url:
                return None, json.dumps({"error": "unreachable"})
            request = json.loads(body)
            assert request["stateCode"] == "IN" and request["pageSize"] == 6000 and url.endswith("/api/locations/search")
            page, total = request["page"], 3 if "long" in url else 2
            results = [{"LocationId": 1}, {"LocationId": 2}] if page == 1 else [{"LocationId": 3}]
            return 200, json.dumps({"Page": page, "TotalCount": total, "Results": results})

    replies = locations.http_extract(spark, "a.test,down.test, long.test,", Client, {"stateCode": "IN"})
    items = locations.reply_items(replies)
    assert sorted(r.host for r in replies.collect()) == ["a.test", "down.test", "long.test", "long.test"]
    assert items.count() == 5 and replies.select("response_id").distinct().count() == 4
    assert replies.rdd.getNumPartitions() == 3  # one pull per task


def test_http_client_calls_a_host_again_after_a_failure(monkeypatch):
    from sluice.sources import http
    calls = []

    class Reply:
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return None

    def urlopen(request, timeout):
        calls.append(request.full_url)
        if len(calls) == 1:
            raise OSError("reset")
        return Reply()

    monkeypatch.setattr(http.urllib.request, "urlopen", urlopen)
    client = http.HttpClient()
    assert client("http://a.test/1") == (None, "OSError: reset")
    assert client("http://a.test/2") == (200, None)


def test_side_outputs_round_trip(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    masterdata.run_credential_routing(spark, data_dir, str(tmp_path / "routes"))
    routes = sorted(os.path.basename(p) for p in glob.glob(str(tmp_path / "routes" / "route=*")))
    assert routes == ["route=CDSCSR", "route=DEA", "route=StateProfLicense"]
    assert spark.read.parquet(str(tmp_path / "routes")).count() == masterdata.credential_routing(spark, data_dir).count()

    locations.run_rows_to_typed(spark, data_dir, str(tmp_path / "typed"), str(tmp_path / "bad"))
    n_items = locations.items(spark, data_dir).count()
    assert spark.read.parquet(str(tmp_path / "typed")).count() + spark.read.parquet(str(tmp_path / "bad")).count() == n_items

    locations.run_extract_results_ndjson(spark, data_dir, str(tmp_path / "ndjson"))
    back = spark.read.json(str(tmp_path / "ndjson"))
    assert back.count() == n_items

    messages.run_error_events(spark, data_dir, str(tmp_path / "errors"), "run-1")
    messages.run_error_events(spark, data_dir, str(tmp_path / "errors"), "run-2")
    assert spark.read.parquet(str(tmp_path / "errors")).count() == 2 * messages.error_events(spark, data_dir).count()

    sites.run_site_extract_delta(spark, data_dir, str(tmp_path / "topic"))
    payloads = [json.loads(bytes(r.data).decode("utf-8")) for r in spark.read.parquet(str(tmp_path / "topic")).collect()]
    assert len(payloads) == sites.site_extract_delta(spark, data_dir).count()
    assert all(len(p) == 26 for p in payloads)  # null fields are written, not dropped


def test_typed_rows_with_dates_enums_and_record_lists(spark):
    # Made-up loose records with nested record lists, ISO dates and an enum.
    shape = {"id": "bigint", "when": "date", "kind": ("A", "B"), "parts": [{"n": "double", "tag": "string"}]}
    ddl = "id bigint, when date, kind string, parts array<struct<n:double,tag:string>>"
    items = [{"ID": 1, "When": "2024-03-01", "kind": "A", "parts": [{"N": 2, "tag": "x"}, None]},
             {"id": 2, "when": "2024-02-30"}, {"id": 3, "kind": "C"}, {"id": 4, "parts": [{"n": 1, "extra": 1}]}]
    df = spark.createDataFrame([("r", i, json.dumps(v)) for i, v in enumerate(items)],
                               "response_id string, position bigint, item string")
    good, bad = locations.typed_rows(df, shape, ddl)
    row = good.collect()
    assert len(row) == 1 and str(row[0].when) == "2024-03-01" and row[0].parts[0].n == 2.0
    assert sorted(r.position for r in bad.collect()) == [1, 2, 3]


def test_typed_rows_of_odd_items(spark):
    # Made-up items that are not records, repeat a name or hold a value at the edge of its type.
    good_items = {'{"Rating": 12345678901234567890}': ("Rating", 12345678901234567890.0), '{"DistanceMiles": 4.35}': ("DistanceMiles", 4.35),
                  '{"LocationId": 1, "locationid": null}': ("LocationId", 1), '{"Services": [null]}': ("Services", [None]),
                  '{"Notes": ""}': ("Notes", ""), "{}": ("Notes", None), '{"Address": {}}': ("Hours", None)}
    bad_items = ["[1]", "null", None, "x", "", '{"LocationId": 1, "LocationId": 2}', '{"LocationId": 1.0}', '{"Nope": null}',
                 '{"LocationId": 12345678901234567890}', '{"Services": [1]}', '{"Services": "a"}', '{"Address": []}', '{"LocationType": "lab"}']
    items = [*good_items, *bad_items]
    df = spark.createDataFrame([("r", i, text) for i, text in enumerate(items)], "response_id string, position bigint, item string")
    good, bad = locations.typed_locations(df)
    assert {items[r.position]: r[name] for r in good.collect() for name, _ in [good_items[items[r.position]]]} == {k: v for k, (_, v) in good_items.items()}
    assert sorted(r.position for r in bad.where("reason is not null").collect()) == list(range(len(good_items), len(items)))
    assert "Python" not in good._jdf.queryExecution().toString() and "InPandas" not in good._jdf.queryExecution().toString()


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from sluice.__main__ import RUNS, STAMPED_RUNS, TABLES, main
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert "hourly_team_score" in listed and set(listed) == set(RUNS) | set(STAMPED_RUNS) | set(TABLES)
    with pytest.raises(SystemExit):  # a job that stamps its rows needs to be told the run
        main(["run", "dq_split", "--data", os.path.join(data_root, "sf0.001"), "--out", str(tmp_path)])
    main(["run", "code_dimension", "--data", os.path.join(data_root, "sf0.001"), "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "code_dimension")).count() == \
        masterdata.code_dimension(spark, os.path.join(data_root, "sf0.001")).count()


def test_error_events_from_pulls_and_records(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    responses = spark.read.parquet(os.path.join(data_dir, "search_responses.parquet"))
    errors = locations.pull_errors(responses, "run-0001")

    def has_items(body):
        try:
            parsed = json.loads(body)
        except ValueError:
            return False
        return isinstance(parsed, dict) and isinstance(parsed.get("Results"), list)

    no_items = [r for r in read_rows(data_root, "odd", "search_responses") if not has_items(r["body"])]
    assert errors.count() == len(no_items)
    assert set(errors.columns) == {"Run_ID", "Error_ID", "Error_Event_Timestamp", "Component", "Error_Type",
                                   "Error_Description", "Error_Message"}
    good, bad = messages.conforming_readings(messages.decode(messages.messages(spark, data_dir, "readings")))
    assert messages.record_errors(bad).count() == bad.count()


def test_only_json_bodies_give_items(spark):
    # Made-up replies: one is whole, the others have text behind the object, single quotes or no object.
    bodies = ['{"Results": [{"LocationId": 1}]}', '{"Results": [{"LocationId": 2}]} junk', "{'Results': [{'LocationId': 3}]}", "[1]", "", None]
    replies = spark.createDataFrame([(str(k), 1, b) for k, b in enumerate(bodies)], "response_id string, fetch_run long, body string")
    assert [(r.response_id, r.item) for r in locations.reply_items(replies).collect()] == [("0", '{"LocationId":1}')]


def test_page_size_does_not_change_the_hits(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    hits = [sorted(map(repr, locations.filtered_location_search(spark, data_dir, page_size=n).collect())) for n in (7, 6000)]
    assert hits[0] == hits[1] and hits[0]
    everywhere = locations.filtered_location_search(spark, data_dir, state="", location_type="").count()
    assert everywhere == locations.items(spark, data_dir, 2).count()
