"""Daily load runs of property deliveries, each judging freshness by the state that earlier runs left.

A run sees the files that landed before it. It loads a file if the file is the only one in its
folder, has the header and a data line, and carries a stamp later than the state. A run that
loads something then sets the state to its own time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.validation import folder_of, line_stats_per_file, state_stamps
from sluice.plans.deliveries import PROPERTY_HEADER, PROPERTY_PREFIX, PROPERTY_SOURCE, STATE_CSV, parse_property_lines
from sluice.sinks.tables import write_table
from sluice.sources.tables import read_table

STAMP_FORMAT = "%Y%m%d%H%M%S"
STATE_SCHEMA = "run_stamp string, loaded_files long"


def _property_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines").where(F.col("path").startswith(PROPERTY_PREFIX))


def _first_state(spark: SparkSession, data_dir: str) -> int | None:
    """The delivered pull state of the property source, which holds until a run has loaded something."""
    states = state_stamps(read_table(spark, data_dir, "landing_lines").where(F.col("path") == STATE_CSV))
    row = states.where(F.col("source") == PROPERTY_SOURCE).first()
    return None if row is None or row.state_stamp is None else int(row.state_stamp)


def loadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that pass every check but freshness for some time: ``path``, ``stamp``, ``loaded_rows``, and
    ``landed`` and ``joined``, between which the file is alone in its folder (``joined`` null: still alone)."""
    files = (read_table(spark, data_dir, "landing_files").where(F.col("path").startswith(PROPERTY_PREFIX))
             .select(folder_of(F.col("path")).alias("folder"), "path", F.col("modification_time").alias("landed")))
    first = files.groupBy("folder").agg(F.min(F.struct("landed", "path")).alias("first")).select("folder", "first.*")
    second = (files.join(first.select("folder", F.col("path").alias("first_path")), "folder")
              .where("path <> first_path").groupBy("folder").agg(F.min("landed").alias("joined")))
    stats = line_stats_per_file(_property_lines(spark, data_dir)).where(
        (F.col("first_line") == PROPERTY_HEADER) & (F.col("n_lines") >= 2) & F.col("max_stamp").isNotNull())
    return (first.join(second, "folder", "left").join(stats, "path")
            .select("path", "landed", "joined", F.col("max_stamp").alias("stamp"), F.col("data_lines").alias("loaded_rows")))


def daily_property_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_time``, ``path``, ``state`` and ``loaded_rows`` of every file that each daily run loads.

    There is a run at the midnight that ends each day on which a property file landed. Only the
    greatest stamp of each run's files comes to the driver, one value a day, to carry the state on.
    """
    next_midnight = F.date_trunc("day", "modification_time") + F.expr("interval 1 day")
    runs = (read_table(spark, data_dir, "landing_files").where(F.col("path").startswith(PROPERTY_PREFIX))
            .select(F.date_format(next_midnight, "yyyyMMddHHmmss").alias("run_stamp")).distinct().orderBy("run_stamp").collect())
    days = F.array(*[F.to_timestamp(F.lit(r.run_stamp), "yyyyMMddHHmmss") for r in runs]).cast("array<timestamp>")
    seen = (loadable_files(spark, data_dir).withColumn("run_time", F.explode(F.filter(
        days, lambda day: (day > F.col("landed")) & (F.col("joined").isNull() | (day <= F.col("joined"))))))
            .withColumn("run_stamp", F.date_format("run_time", "yyyyMMddHHmmss")))
    newest = seen.groupBy("run_stamp").agg(F.max("stamp").alias("stamp")).orderBy("run_stamp").collect()
    state, states = _first_state(spark, data_dir), []
    for run in newest:
        if state is None or run.stamp > state:
            states.append((run.run_stamp, None if state is None else str(state)))
            state = int(run.run_stamp)
    loading = F.broadcast(spark.createDataFrame(states, "run_stamp string, state string"))
    return (seen.join(loading, "run_stamp").where(F.col("state").isNull() | (F.col("stamp") > F.col("state").cast("decimal(38,0)")))
            .select("run_time", "path", "state", F.col("loaded_rows").cast("bigint").alias("loaded_rows")))


def run_daily_property_load(spark: SparkSession, data_dir: str, out_dir: str, run_time: dt.datetime) -> int:
    """Load what the run at ``run_time`` (UTC) has to load, then store its state; returns the number of files.

    Rows go to the run's own part of ``out_dir``/property, and the state that counts is that of
    the last earlier run that loaded something. So a run that was stopped can be repeated: it
    reads the same state and replaces what it had written.
    """
    stamp = run_time.strftime(STAMP_FORMAT)
    states = f"{out_dir}/state"
    write_table(spark.createDataFrame([], STATE_SCHEMA), states, mode="append")  # the first run finds a table too
    earlier = (spark.read.schema(STATE_SCHEMA).option("recursiveFileLookup", "true").parquet(states)
               .where((F.col("run_stamp") < stamp) & (F.col("loaded_files") > 0)).agg(F.max("run_stamp")).first()[0])
    state = int(earlier) if earlier else _first_state(spark, data_dir)
    now = F.to_timestamp(F.lit(stamp), "yyyyMMddHHmmss")
    files = loadable_files(spark, data_dir).where((F.col("landed") < now) & (F.col("joined").isNull() | (F.col("joined") >= now)))
    if state is not None:
        files = files.where(F.col("stamp") > F.lit(str(state)).cast("decimal(38,0)"))
    rows = _property_lines(spark, data_dir).where("line_no <> 1").join(files.select("path"), "path", "left_semi")
    write_table(parse_property_lines(rows), f"{out_dir}/property/run={stamp}", mode="overwrite")
    loaded = files.count()
    write_table(spark.createDataFrame([(stamp, loaded)], STATE_SCHEMA), f"{states}/run={stamp}", mode="overwrite")
    return loaded


DAILY_PROPERTY_LOADS_SQL = f"""
WITH RECURSIVE files AS (
  SELECT path, modification_time AT TIME ZONE 'UTC' AS landed, regexp_replace(path, '/[^/]*$', '') AS folder
  FROM landing_files WHERE starts_with(path, '{PROPERTY_PREFIX}')),
runs AS (SELECT run_time, row_number() OVER (ORDER BY run_time) AS n
         FROM (SELECT DISTINCT date_trunc('day', landed) + INTERVAL 1 DAY AS run_time FROM files)),
stats AS (
  SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE line_no <> 1) AS loaded_rows, arg_min(line, line_no) AS first_line,
    max(try_cast(nullif(regexp_replace(string_split(line, ',')[-1], '[^0-9]', '', 'g'), '') AS DECIMAL(38,0))) AS stamp
  FROM landing_lines GROUP BY path),
seen AS (
  SELECT n, run_time, path, stamp, loaded_rows FROM runs JOIN files f ON f.landed < run_time JOIN stats USING (path)
  WHERE first_line = '{PROPERTY_HEADER}' AND n_lines >= 2 AND stamp IS NOT NULL
    AND (SELECT count(*) FROM files o WHERE o.folder = f.folder AND o.landed < run_time) = 1),
newest AS (SELECT r.n, r.run_time, max(stamp) AS stamp FROM runs r LEFT JOIN seen USING (n) GROUP BY ALL),
states AS (
  SELECT 1::BIGINT AS n, (
    SELECT arg_max(nullif(regexp_replace(string_split(line, ',')[-1], '[^0-9]', '', 'g'), ''), line_no)
    FROM landing_lines WHERE path = '{STATE_CSV}' AND string_split(line, ',')[1] = '{PROPERTY_SOURCE}') AS state
  UNION ALL
  SELECT s.n + 1, CASE WHEN w.stamp > s.state::DECIMAL(38,0) OR (s.state IS NULL AND w.stamp IS NOT NULL)
                       THEN strftime(w.run_time, '%Y%m%d%H%M%S') ELSE s.state END
  FROM states s JOIN newest w ON w.n = s.n)
SELECT run_time, path, state, loaded_rows FROM seen JOIN states USING (n)
WHERE state IS NULL OR stamp > state::DECIMAL(38,0)
"""
