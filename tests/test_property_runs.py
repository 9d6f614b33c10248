"""Daily property loads: separate runs do what the query says, also when one is repeated."""

import datetime as dt

import pytest

from sluice.plans.deliveries import PROPERTY_HEADER
from sluice.plans.property_runs import daily_property_loads, run_daily_property_load


@pytest.fixture
def landing(spark, tmp_path):
    """Made-up deliveries: (path, time of landing, stamp of the data line)."""
    files = [("a/1.csv", "2024-03-01 10:00:00", "20240301000000"),
             ("b/1.csv", "2024-03-02 00:00:00", "20240301120000"),  # older than the state of the first run
             ("c/1.csv", "2024-03-03 09:00:00", "20240303090000"),
             ("d/1.csv", "2024-03-03 09:00:00", "20240309000000"),  # a stamp ahead of its time loads again
             ("d/2.csv", "2024-03-05 09:00:00", "20240305090000")]  # from now on two files in the folder
    prefix = "landing/property_master/"
    listing = [(prefix + p, 1, dt.datetime.fromisoformat(t + "+00:00")) for p, t, _ in files]
    lines = [(prefix + p, n, line) for p, _, stamp in files for n, line in [(1, PROPERTY_HEADER), (2, f"7,x,{stamp}")]]
    lines.append(("state/pull_state.csv", 1, "property_master,2024-02-01 00:00:00"))
    spark.createDataFrame(listing, "path string, length long, modification_time timestamp").write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame(lines, "path string, line_no long, line string").write.parquet(f"{tmp_path}/landing_lines.parquet")
    return str(tmp_path)


def test_each_run_reads_the_state_of_earlier_ones(spark, landing):
    rows = daily_property_loads(spark, landing).selectExpr("date_format(run_time, 'MM-dd')", "substr(path, 25)", "state", "loaded_rows")
    assert sorted(map(tuple, rows.collect())) == [
        ("03-02", "a/1.csv", "20240201000000", 1),
        ("03-04", "c/1.csv", "20240302000000", 1),
        ("03-04", "d/1.csv", "20240302000000", 1)]


def test_repeated_runs_load_nothing_twice(spark, landing):
    out, days = f"{landing}/out", [dt.datetime(2024, 3, d) for d in (2, 3, 4, 6)]
    assert [run_daily_property_load(spark, landing, out, day) for day in days] == [1, 0, 2, 0]
    assert run_daily_property_load(spark, landing, out, days[2]) == 2
    loaded = spark.read.parquet(f"{out}/property")
    assert sorted(r.path[24:] for r in loaded.collect()) == ["a/1.csv", "c/1.csv", "d/1.csv"]
