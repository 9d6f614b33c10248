"""Typed entity exports against a plain Python reading of the same payloads, and made-up odd ones."""

import datetime as dt
import json
import os

import pytest

from sluice.plans.entity_tables import entity_exports_typed, run_entity_exports_typed, typed_entities
from sluice.plans.messages import decode


def expected(payload):
    listed = lambda items, make: None if items is None else [make(x) for x in items]
    name = lambda x: (x.get("value") or "").strip() or None
    attributes = payload.get("attributes") or {}
    return (payload["Id"], payload.get("tags"),
            listed(payload.get("crosswalks"), lambda x: (x.get("type"), int(float(x["value"])) if x.get("value") else None)),
            listed(attributes.get("FirstName"), lambda x: (name(x), x.get("isOv"))),
            listed(attributes.get("Address"), lambda x: (
                x.get("isOv"), listed((x.get("value") or {}).get("City"), lambda c: (name(c),)))))


def plain(row):
    pairs = lambda items: None if items is None else [x and tuple(x) for x in items]
    addresses = None if row.addresses is None else [(a.is_override, pairs(a.cities)) for a in row.addresses]
    return (row.entity_id, row.tags, pairs(row.sources), pairs(row.first_names), addresses)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_matches_python(spark, data_root, data_set):
    data_dir = os.path.join(data_root, data_set)
    want = {}
    for row in spark.read.parquet(f"{data_dir}/messages.parquet").where("topic = 'entities'").collect():
        try:
            payload = json.loads(bytes(row.data).decode("utf-8"))
        except ValueError:
            continue
        if isinstance(payload, dict) and isinstance(payload.get("Id"), str):
            want[row.message_id] = expected(payload)
    got = entity_exports_typed(spark, data_dir).collect()
    assert len(got) == len(want) > 0
    assert {r.message_id: plain(r) for r in got} == want


def test_odd_payloads(spark):
    # Payloads made up for this test.
    texts = {
        "full": '{"Id":"a","tags":["x",null],"crosswalks":[{"type":"t","value":"42.99"},null],"more":1,'
                '"attributes":{"FirstName":[{"value":" Ann ","isOv":true},{"value":" "}],"Address":[{"value":{"City":[]}}]}}',
        "bare": '{"Id":"b","tags":[],"attributes":null}',
        "large number": '{"Id":"c","crosswalks":[{"value":"9007199254740993"}]}',
        "no id": '{"tags":[]}',
        "null id": '{"Id":null}',
        "number as id": '{"Id":5}',
        "tags not a list": '{"Id":"d","tags":"x"}',
        "tag not text": '{"Id":"d","tags":[1]}',
        "no number": '{"Id":"d","crosswalks":[{"value":"4x"}]}',
        "too large": '{"Id":"d","crosswalks":[{"value":"99999999999999999999"}]}',
        "flag as text": '{"Id":"d","attributes":{"FirstName":[{"isOv":"true"}]}}',
        "address as text": '{"Id":"d","attributes":{"Address":[{"value":"Main St"}]}}',
        "not an object": '[1]',
    }
    rows = [(k, "entities", dt.datetime(2024, 1, 1), bytearray(v.encode())) for k, v in texts.items()]
    rows.append(("not utf-8", "entities", dt.datetime(2024, 1, 1), bytearray(b"\xff")))
    good, bad = typed_entities(decode(spark.createDataFrame(rows, "message_id string, topic string, publish_time timestamp, data binary")))
    assert {r.message_id: plain(r) for r in good.collect()} == {
        "full": ("a", ["x", None], [("t", 42), None], [("Ann", True), (None, None)], [(None, [])]),
        "bare": ("b", [], None, None, None),
        "large number": ("c", None, [(None, 9007199254740993)], None, None),
    }
    reasons = {r.message_id: r.reason for r in bad.collect()}
    assert set(reasons) == {r[0] for r in rows} - {"full", "bare", "large number"}
    assert reasons["tag not text"] == "missing or of another type: tags"


def test_table_has_declared_types(spark, data_root, tmp_path):
    table, rejected = str(tmp_path / "entities"), str(tmp_path / "rejected")
    run_entity_exports_typed(spark, os.path.join(data_root, "odd"), table, rejected)
    stored = spark.read.parquet(table)
    assert stored.schema["sources"].dataType.simpleString() == "array<struct<source:string,source_key:bigint>>"
    assert [f.name for f in stored.schema if f.metadata["required"]] == ["message_id", "entity_id"]
    total = spark.read.parquet(os.path.join(data_root, "odd", "messages.parquet")).where("topic = 'entities'").select("message_id").distinct()
    assert stored.count() + spark.read.parquet(rejected).count() == total.count()
