"""Error tables, pull states and search loads over several runs."""

import os

from pyspark.sql import functions as F

from sluice.plans import locations, upkeep


def bag(rows):
    return sorted(map(repr, rows.collect()))


def test_stored_errors_are_updated_by_later_runs(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    stored = upkeep.read_table(spark, data_dir, "md_provider")
    current = upkeep.after_feed(stored, upkeep.read_table(spark, data_dir, "md_provider_update"), "ProviderID")
    root = str(tmp_path / "errors")
    for (run_id, run_time), providers in zip(upkeep.RUNS, (stored, current)):
        found = upkeep.run_dq_errors(spark, providers, root, run_id, run_time)
    assert bag(found) == bag(upkeep.dq_error_status(spark, data_dir))
    assert bag(upkeep.run_dq_errors(spark, current, root, *upkeep.RUNS[1])) == bag(upkeep.dq_error_status(spark, data_dir))
    again = upkeep.run_dq_errors(spark, current, root, "run-0003", "2024-04-03 00:00:00")
    assert bag(again) == bag(upkeep.dq_error_status(spark, data_dir))


def test_changed_practitioners_are_published_once(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "odd"), str(tmp_path)
    upkeep.run_changed_practitioners(spark, data_dir, out, "one", "2024-03-31 12:00:00")
    sent = spark.read.parquet(f"{out}/topics/practitioners")
    assert sent.count() == upkeep.changed_practitioners(spark, data_dir).count() > 0
    upkeep.run_changed_practitioners(spark, data_dir, out, "two", "2024-04-01 12:00:00")
    later = spark.read.parquet(f"{out}/topics/practitioners").where("batch = 'two'").select(F.get_json_object(F.col("data").cast("string"), "$.ProviderID").alias("id"))
    want = upkeep.changed_practitioners(spark, data_dir, "2024-03-31 12:00:00")
    assert sorted(r.id for r in later.collect()) == sorted(r.ProviderID for r in want.collect())


def test_search_hits_are_loaded_into_a_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    locations.run_filtered_location_search(spark, data_dir, str(tmp_path / "hits"), state="IN", location_type="Lab")
    loaded = spark.read.parquet(str(tmp_path / "hits")).select("StateCode", "LocationType").distinct().collect()
    assert all(tuple(r) == ("IN", "Lab") for r in loaded)
