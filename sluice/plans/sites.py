"""Site registry jobs: upserts, versioned snapshots, diffs, joins and reshaping of extracts.

``site_extracts`` holds full extracts of the registry, numbered in time order
(0 is the stored snapshot). Keys match by exact text and null-safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.relational import (compare_sides, except_distinct_sides, keyed_join,
                                         least_row_per_key, unpivot_text, upsert)
from sluice.operators.schema import conform_to_schema
from sluice.operators.snapshots import SnapshotStore
from sluice.session import run_folder
from sluice.sinks.messages import envelopes, publish
from sluice.sinks.tables import write_table
from sluice.sources.tables import read_table

# The site record: 26 nullable text fields, in record order.
SITE_COLUMNS = [
    "site_id", "entity_id", "site_type_code", "site_type_description", "name", "tax_id_number", "npi",
    "medicaid_number", "medicare_number", "address1", "address2", "city", "state_province",
    "postal_code", "county_id_code", "county_id_description", "pcmh_id_code", "pcmh_id_description",
    "start_date", "end_date", "in_use", "last_updated", "meta_api_object_id", "meta_api_base_url",
    "meta_src_system_name", "bq_load_timestamp",
]
SITE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SITE_COLUMNS])
KEY = "site_id"


def extract(spark: SparkSession, data_dir: str, number: int) -> DataFrame:
    """One extract's rows without ``extract_no`` (the filter is pushed into the scan)."""
    return (read_table(spark, data_dir, "site_extracts")
            .where(F.col("extract_no") == number).select(SITE_COLUMNS))


def cdc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert extract 1 into the stored snapshot (extract 0) by site_id."""
    return upsert(extract(spark, data_dir, 0), extract(spark, data_dir, 1), KEY)


def sync_snapshot(store: SnapshotStore, incoming: DataFrame, key: str = KEY) -> str:
    """One sync run: conform the incoming rows, upsert them into the current version, commit."""
    store.bootstrap()
    conformed = conform_to_schema(incoming, store.schema)
    return store.commit(upsert(store.read(), conformed, key))


def refresh_table(store: SnapshotStore, target: str) -> None:
    """Replace the table's contents with the newest complete snapshot version."""
    write_table(store.read(), target, mode="overwrite")


def run_site_snapshot_sync(spark: SparkSession, data_dir: str, store_root: str,
                           table: str | None = None, runs: tuple[int, ...] = (0, 1, 2)) -> SnapshotStore:
    """Apply the extracts in order to a versioned Avro store, then refresh the site table."""
    store = SnapshotStore(spark, store_root, SITE_SCHEMA)
    for number in runs:
        sync_snapshot(store, extract(spark, data_dir, number))
    if table:
        refresh_table(store, table)
    return store


def site_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site snapshot after seeding it with extract 0 and syncing extracts 1 and 2."""
    root = run_folder(spark, "site_snapshot")
    store = run_site_snapshot_sync(spark, data_dir, f"{root}/store", table=f"{root}/site_table")
    return store.read()


def extracts(spark: SparkSession, data_dir: str, numbers: list[int]) -> DataFrame:
    """Rows of several extracts in one scan, with ``extract_no`` kept to tell them apart."""
    return (read_table(spark, data_dir, "site_extracts")
            .where(F.col("extract_no").isin(numbers)).select("extract_no", *SITE_COLUMNS))


def compare_extracts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """same / changed / left_only / right_only per site_id between extracts 1 and 2 (one scan)."""
    return compare_sides(extracts(spark, data_dir, [1, 2]), F.col("extract_no") == 1, KEY, SITE_COLUMNS)


def unpivot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """(site_id, column name, text value) for the 25 fields after site_id of each stored row."""
    return unpivot_text(extract(spark, data_dir, 0), [KEY])


def _side_join(spark, data_dir, how):
    cols = [KEY, "name", "last_updated"]
    joined = keyed_join(extract(spark, data_dir, 1).select(cols),
                        extract(spark, data_dir, 2).select(cols), KEY, how)
    site = F.coalesce(F.col("l_site_id"), F.col("r_site_id")) if how == "full" else F.col("l_site_id")
    return joined.select(site.alias("site_id"), F.col("l_name").alias("left_name"),
                         F.col("l_last_updated").alias("left_last_updated"),
                         F.col("r_name").alias("right_name"),
                         F.col("r_last_updated").alias("right_last_updated"))


def sites_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of extracts 1 and 2 on site_id with name and last update of each side."""
    return _side_join(spark, data_dir, "full")


def sites_left_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows (extract 1) with their incoming match (extract 2), or nulls."""
    return _side_join(spark, data_dir, "left")


def sites_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose site_id is in both extracts 1 and 2."""
    return _side_join(spark, data_dir, "inner")


def distinct_site_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least stored row (column by column, nulls lowest) per site_id."""
    return least_row_per_key(extract(spark, data_dir, 0), KEY)


def site_extract_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of extract 2 equal to no row of extract 1: inserts and updates, never deletes
    (one scan of both extracts)."""
    return except_distinct_sides(extracts(spark, data_dir, [1, 2]), F.col("extract_no") == 2, SITE_COLUMNS)


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every site, with the extract it came with and the one that ended it.

    A version is a longest run of successive extracts with the same row for the
    site (the least one where an extract repeats the key). ``valid_to`` is null
    while the newest extract still holds the version. Extracts are reduced to a
    row per site before the window, so its groups hold a row per extract at most.
    """
    rows = read_table(spark, data_dir, "site_extracts")
    per_site = rows.groupBy(KEY, "extract_no").agg(F.min(F.struct(*SITE_COLUMNS)).alias("row"))
    numbers = rows.select("extract_no").distinct()  # a row per extract
    following = numbers.select("extract_no", F.lead("extract_no").over(Window.orderBy("extract_no")).alias("next_no"))
    by_time = Window.partitionBy(KEY).orderBy("extract_no")
    continues = ((F.lag("next_no").over(by_time) == F.col("extract_no"))
                 & F.lag("row").over(by_time).eqNullSafe(F.col("row")))
    versions = (per_site.join(following, "extract_no")
                .withColumn("starts", F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1))
                .withColumn("version", F.sum("starts").over(by_time))
                .groupBy(KEY, "version").agg(F.first("row").alias("row"), F.min("extract_no").alias("valid_from"),
                                             F.max_by("next_no", "extract_no").alias("valid_to")))
    return versions.select("row.*", "valid_from", "valid_to")


def delta_messages(delta: DataFrame) -> DataFrame:
    """Each delta row as a UTF-8 JSON message, null fields kept."""
    payload = F.to_json(F.struct(*delta.columns), {"ignoreNullFields": "false"})
    return envelopes(delta, payload)


def run_site_extract_delta(spark: SparkSession, data_dir: str, topic_path: str,
                           batch_id: str = "extract-2") -> None:
    """Publish each delta row as a JSON message."""
    publish(delta_messages(site_extract_delta(spark, data_dir)), topic_path, batch_id)


# Oracle SQL (DuckDB).
_COLS = ", ".join(SITE_COLUMNS)

CDC_UPSERT_SQL = f"""
SELECT {_COLS} FROM site_extracts WHERE extract_no = 1
UNION ALL
SELECT {_COLS} FROM site_extracts s WHERE extract_no = 0 AND NOT EXISTS (
  SELECT 1 FROM site_extracts i WHERE i.extract_no = 1 AND i.site_id IS NOT DISTINCT FROM s.site_id)
"""

SITE_SNAPSHOT_SYNC_SQL = f"""
SELECT {_COLS} FROM site_extracts WHERE extract_no = 2
UNION ALL
SELECT {_COLS} FROM site_extracts s WHERE extract_no = 1 AND NOT EXISTS (
  SELECT 1 FROM site_extracts i WHERE i.extract_no = 2 AND i.site_id IS NOT DISTINCT FROM s.site_id)
UNION ALL
SELECT {_COLS} FROM site_extracts s WHERE extract_no = 0 AND NOT EXISTS (
  SELECT 1 FROM site_extracts i WHERE i.extract_no IN (1, 2) AND i.site_id IS NOT DISTINCT FROM s.site_id)
"""

COMPARE_EXTRACTS_BY_KEY_SQL = f"""
WITH l AS (SELECT {_COLS}, count(*) AS n FROM site_extracts WHERE extract_no = 1 GROUP BY ALL),
r AS (SELECT {_COLS}, count(*) AS n FROM site_extracts WHERE extract_no = 2 GROUP BY ALL),
lk AS (SELECT DISTINCT site_id FROM l), rk AS (SELECT DISTINCT site_id FROM r),
keys AS (SELECT site_id FROM lk UNION SELECT site_id FROM rk),
diff AS (
  SELECT DISTINCT coalesce(l.site_id, r.site_id) AS site_id FROM l FULL OUTER JOIN r ON
  {" AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in SITE_COLUMNS)} AND l.n = r.n
  WHERE l.n IS NULL OR r.n IS NULL)
SELECT k.site_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM rk WHERE rk.site_id IS NOT DISTINCT FROM k.site_id) THEN 'left_only'
       WHEN NOT EXISTS (SELECT 1 FROM lk WHERE lk.site_id IS NOT DISTINCT FROM k.site_id) THEN 'right_only'
       WHEN EXISTS (SELECT 1 FROM diff WHERE diff.site_id IS NOT DISTINCT FROM k.site_id) THEN 'changed'
       ELSE 'same' END AS status
FROM keys k
"""

UNPIVOT_SITES_SQL = " UNION ALL ".join(
    f"SELECT site_id, '{c}' AS column_name, {c} AS value FROM site_extracts WHERE extract_no = 0"
    for c in SITE_COLUMNS[1:])

_JOIN_SELECT = ("l.name AS left_name, l.last_updated AS left_last_updated, "
                "r.name AS right_name, r.last_updated AS right_last_updated")
_L = "(SELECT * FROM site_extracts WHERE extract_no = 1)"
_R = "(SELECT * FROM site_extracts WHERE extract_no = 2)"

SITES_FULL_OUTER_JOIN_SQL = f"""
SELECT coalesce(l.site_id, r.site_id) AS site_id, {_JOIN_SELECT}
FROM {_L} l FULL OUTER JOIN {_R} r ON l.site_id IS NOT DISTINCT FROM r.site_id
"""

SITES_LEFT_OUTER_JOIN_SQL = f"""
SELECT l.site_id, {_JOIN_SELECT}
FROM {_L} l LEFT JOIN {_R} r ON l.site_id IS NOT DISTINCT FROM r.site_id
"""

SITES_INNER_JOIN_SQL = f"""
SELECT l.site_id, {_JOIN_SELECT}
FROM {_L} l JOIN {_R} r ON l.site_id IS NOT DISTINCT FROM r.site_id
"""

DISTINCT_SITE_PER_KEY_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY
    {", ".join(f"{c} COLLATE C ASC NULLS FIRST" for c in SITE_COLUMNS)}) AS rn
  FROM site_extracts WHERE extract_no = 0) WHERE rn = 1
"""

SITE_EXTRACT_DELTA_SQL = f"""
SELECT {_COLS} FROM site_extracts WHERE extract_no = 2
EXCEPT
SELECT {_COLS} FROM site_extracts WHERE extract_no = 1
"""

SITE_HISTORY_SQL = f"""
WITH picked AS (
  SELECT * FROM site_extracts QUALIFY row_number() OVER (PARTITION BY site_id, extract_no ORDER BY
    {", ".join(f"{c} COLLATE C ASC NULLS FIRST" for c in SITE_COLUMNS)}) = 1),
numbers AS (SELECT extract_no, row_number() OVER (ORDER BY extract_no) AS place FROM (SELECT DISTINCT extract_no FROM site_extracts)),
runs AS (
  SELECT p.*, n.place, n.place - row_number() OVER (PARTITION BY {_COLS} ORDER BY n.place) AS run
  FROM picked p JOIN numbers n USING (extract_no)),
versions AS (SELECT {_COLS}, run, min(extract_no) AS valid_from, max(place) AS last_place FROM runs GROUP BY {_COLS}, run)
SELECT {", ".join(f"v.{c}" for c in SITE_COLUMNS)}, v.valid_from, n.extract_no AS valid_to
FROM versions v LEFT JOIN numbers n ON n.place = v.last_place + 1
"""
