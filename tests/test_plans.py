"""Plan shapes that matter at scale: pruned scans, pushed filters, partial aggregation, one scan."""

import os

from sluice.plans import scores, sites
from sluice.plans import messages


def test_scores_read_one_column_and_aggregate_before_the_shuffle(spark, data_root):
    df = scores.user_score(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<line:string>" in physical  # only the line column is read
    assert physical.count("HashAggregate") >= 2  # partial and final


def test_extract_filters_reach_the_scan(spark, data_root):
    df = sites.cdc_upsert(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(extract_no), EqualTo(extract_no,0)]" in physical
    assert "PushedFilters: [IsNotNull(extract_no), EqualTo(extract_no,1)]" in physical


def test_sessions_scan_their_input_once(spark, data_root):
    df = scores.session_windows_batch(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("FileScan parquet") == 1


def test_parsing_is_not_repeated_inside_filters(spark, data_root):
    df = scores.hourly_team_score(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("split(line") == 1
    decoded = messages.review_stats(spark, os.path.join(data_root, "sf0.001"))
    assert decoded._jdf.queryExecution().sparkPlan().toString().count("try_parse_json") <= 1


def test_no_keyless_joins_or_row_python_udfs(spark, data_root):
    from sluice.__main__ import TABLES
    data_dir = os.path.join(data_root, "sf0.001")
    for name, job in TABLES.items():
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
            assert operator not in plan, (name, operator)


def test_lines_are_aggregated_by_file_before_any_join(spark, data_root):
    from sluice.plans import deliveries
    plan = deliveries.validate_deliveries(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString().split("\n")
    scan = next(k for k, row in enumerate(plan) if "Relation" in row and "line_no" in row)
    depth = lambda row: len(row) - len(row.lstrip(" :+-"))
    above, level = [], depth(plan[scan])
    for row in reversed(plan[:scan]):
        if depth(row) < level:
            above.append(row.strip(" :+-").split(" ")[0])
            level = depth(row)
    assert "Aggregate" in above and above.index("Aggregate") < above.index("Join")


def test_streams_carry_payloads_only_where_they_could_not_be_read(spark, data_root):
    rows = messages.decode(messages.delivered(spark, os.path.join(data_root, "odd"), "reviews"))
    fields = messages.review_fields(rows)
    assert "data" not in fields.columns and "payload" not in fields.columns
    assert fields.where("url is not null and unread is not null").count() == 0 < fields.where("unread is not null").count()
