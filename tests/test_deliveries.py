"""Delivery checks on made-up files, and the load/publish runs with their side outputs."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.audit import audit_rows
from sluice.operators.validation import check_files, passing_paths, state_stamps, verdict_rows
from sluice.plans import deliveries

HEADER = "h1,h2,Date"
RUN = (deliveries.RUN_ID, deliveries.RUN_TIME)


def test_checks_follow_the_delivery_rules(spark):
    # Made-up deliveries, with the source's state at 2024-01-02 00:00:00.
    files = {
        "in/a/new.csv": [HEADER, "1,x,2024-01-03 00:00:00"],
        "in/b/same.csv": [HEADER, "1,x,2024-01-02 00:00:00"],
        "in/c/badhead.csv": ["﻿" + HEADER, "1,x,2024-01-03 00:00:00"],
        "in/d/onlyhead.csv": [HEADER],
        "in/e/empty.csv": [],
        "in/f/one.csv": [HEADER, "1,x,2024/01/05 00:00:00"],
        "in/f/two.csv": [HEADER, "1,x,20240105000000"],
    }
    listing = spark.createDataFrame([(p,) for p in files], "path string")
    lines = spark.createDataFrame([(p, i + 1, l) for p, ls in files.items() for i, l in enumerate(ls)],
                                  "path string, line_no bigint, line string")
    expected = listing.unionByName(spark.createDataFrame([("in/g/missing.csv",)], "path string"))
    state = state_stamps(spark.createDataFrame(
        [(1, "source,last_pull_timestamp"), (2, "src,2024-01-01 00:00:00"), (3, "src,2024-01-02 00:00:00"),
         (4, "src_archive,2099-01-01 00:00:00")], "line_no bigint, line string")).where("source = 'src'")
    checked = check_files(expected, listing, lines, HEADER, "src", state)
    got = {(r.path.split("/")[-1], r.check): r.passed for r in verdict_rows(checked).collect()}
    table = {name: [got[(name, c)] for c in ["exists", "header", "min_records", "fresh", "file_count"]]
             for name in {k[0] for k in got}}
    assert table["new.csv"] == [True, True, True, True, True]
    assert table["same.csv"] == [True, True, True, False, True]
    assert table["badhead.csv"] == [True, False, True, True, True]
    assert table["onlyhead.csv"] == [True, True, False, False, True]
    assert table["empty.csv"] == [True, False, False, False, True]
    assert table["one.csv"] == [True, True, True, True, False]
    assert table["missing.csv"] == [False] * 5
    assert sorted(r.path for r in passing_paths(checked).collect()) == ["in/a/new.csv"]
    no_state = check_files(expected, listing, lines, HEADER, "src", None)
    assert {r.path for r in no_state.where("fresh").collect()} >= {"in/b/same.csv"}


def test_audit_stages(spark):
    counts = spark.createDataFrame([(10, 7)], "processed_records bigint, valid_records bigint")
    rows = audit_rows(counts, ["BatchJobStart", "countEntry", "PubsubCountEntry", "Finished"], "r", "2024-04-01 00:00:00",
                      "job", "src", "tgt").collect()
    assert [r.job_status for r in rows] == ["Started", "Running", "Running", "Finished"]
    assert rows[1].invalid_records == 3 and rows[0].processed_records is None and rows[0].job_type == "Batch"
    with pytest.raises(KeyError):
        audit_rows(counts, ["Nope"], "r", "2024-04-01 00:00:00", "job", "src", "tgt")


def test_load_run_writes_every_output(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    deliveries.run_load_property_deliveries(spark, data_dir, str(tmp_path), *RUN)
    loaded = spark.read.parquet(str(tmp_path / "property"))
    assert loaded.count() == deliveries.load_property_deliveries(spark, data_dir).count()
    verdicts = spark.read.parquet(str(tmp_path / "verdicts"))
    failing = verdicts.where("not passed").select("path").distinct().count()
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == failing
    state = spark.read.parquet(str(tmp_path / "state" / "pull_state_csv"))
    last = state.orderBy(F.col("line_no").desc()).first()
    assert last.line == "property_master,2024-04-01 00:00:00"
    audit = spark.read.parquet(str(tmp_path / "audit")).where("job_status = 'Running'").first()
    assert audit.valid_records == loaded.count()
    deliveries.run_load_property_deliveries(spark, data_dir, str(tmp_path), *RUN)  # the same run again replaces its rows
    assert spark.read.parquet(str(tmp_path / "property")).count() == audit.valid_records


def test_publish_then_advance_state(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    n = deliveries.run_publish_property_rows(spark, data_dir, str(tmp_path / "topic"), str(tmp_path / "state"), *RUN)
    topic = spark.read.parquet(str(tmp_path / "topic"))
    assert n == topic.count() == deliveries.publish_property_rows(spark, data_dir).count()
    state = spark.read.text(str(tmp_path / "state")).collect()
    assert len(state) == 1 and "2024/04/01 00:00:00" in state[0].value
    # publishing the same run again replaces its batch instead of adding to it
    deliveries.run_publish_property_rows(spark, data_dir, str(tmp_path / "topic"), str(tmp_path / "state"), *RUN)
    assert spark.read.parquet(str(tmp_path / "topic")).count() == n


def test_names_table_is_replaced(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    target = str(tmp_path / "names")
    deliveries.run_names_ingestion(spark, data_dir, target)
    deliveries.run_names_ingestion(spark, data_dir, target)
    assert spark.read.parquet(target).count() == deliveries.names_ingestion(spark, data_dir).count()
    deliveries.run_attendance_by_employee(spark, data_dir, str(tmp_path / "attendance"))
    assert spark.read.text(str(tmp_path / "attendance")).first().value.startswith("('")


def test_checks_on_a_landing_folder(spark, tmp_path):
    from sluice.operators.validation import check_folder
    # Made-up delivery files in their own folders, plus two unrelated files sharing a folder.
    files = {"a/new.csv": f"{HEADER}\n1,x,2024-01-03 00:00:00\n", "b/badhead.csv": f" {HEADER}\n1,x,2024-01-03\n",
             "c/onlyhead.csv": f"{HEADER}\n", "d/empty.csv": "", "e/one.csv": f"{HEADER}\n1,x,20240105000000\n",
             "e/two.csv": f"{HEADER}\n1,x,20240105000000\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    state = spark.createDataFrame([("src", 20240102000000)], "source string, state_stamp long") \
        .selectExpr("source", "cast(state_stamp as decimal(38,0)) as state_stamp")
    missing = "file:" + str(tmp_path / "f" / "missing.csv")
    checked = check_folder(spark, str(tmp_path / "*" / "*.csv"), HEADER, "src", state, (missing,))
    got = {r.path.split("/")[-1]: [r.exists, r.header, r.min_records, r.fresh, r.file_count]
           for r in checked.collect()}
    assert got["new.csv"] == [True] * 5
    assert got["badhead.csv"] == [True, False, True, False, True]  # its stamp has too few digits to be newer
    assert got["onlyhead.csv"] == [True, True, False, False, True]
    assert got["empty.csv"] == [True, False, False, False, True]
    assert got["one.csv"] == got["two.csv"] == [True, True, True, True, False]
    assert got["missing.csv"] == [False] * 5


def test_load_delimited_files(spark, tmp_path):
    # Made-up baby-name files: CRLF endings, a quoted name holding a comma, a short line.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(b'state,gender,year,name,number,created_date\r\n'
                                            b'FL,F,1990,"Last, First",12,2024-03-01\r\nTX,M\r\n')
    (tmp_path / "in" / "b.csv").write_bytes(b"state,gender,year,name,number,created_date\n")
    target = str(tmp_path / "names")
    deliveries.run_load_delimited_files(spark, str(tmp_path / "in" / "*.csv"), deliveries.NAME_COLUMNS, target)
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [("FL", "F", "1990", "Last", " First", "12"), ("TX", "M", None, None, None, None)]
