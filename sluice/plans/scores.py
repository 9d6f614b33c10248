"""Game score jobs over raw score text lines.

A score line is ``user,team,score,epoch_millis[,...]``. It is valid when it has
at least four comma fields, the trimmed third field is a 32-bit integer and the
trimmed fourth a 64-bit integer (epoch milliseconds, UTC). Trimming removes
spaces and control characters at both ends. Invalid lines are counted and sent
to the reject table; they never reach a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import (comma_fields, field, is_int32_text, is_int64_text,
                                   pipe_record, trim_control)
from sluice.functions.timefmt import event_time_from_millis, format_utc, utc_epoch_micros, utc_instant
from sluice.operators.relational import computed_once, line_stats as line_counters
from sluice.operators.sessions import sessionize
from sluice.sinks.tables import write_computed_table, write_table
from sluice.sinks.text import labeled_line, write_labeled_text, write_text, write_windowed_text
from sluice.sources.tables import read_table
from sluice.sources.text import read_text

RANGE_FORMAT = "%Y-%m-%d-%H-%M"  # start/stop bounds, yyyy-MM-dd-HH-mm in UTC
DEFAULT_START = "1970-01-01-00-00"
DEFAULT_STOP = "2100-01-01-00-00"


def parse_score_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Add ``valid, user, team, score, millis, n_fields`` to a frame of raw lines.

    The split and the trimmed number fields are computed once as columns and
    then referenced, so each line is split and trimmed a single time. The
    parsed row is emitted through a one-row ``inline``: filters on parsed
    fields cannot be pushed below a generator, so they test the parsed values
    instead of repeating the parsing inside the filter.
    """
    arr = lines.withColumn("_f", comma_fields(F.col(col)))
    arr = (arr.withColumn("n_fields", F.size("_f"))
           .withColumn("_s", trim_control(field(F.col("_f"), 2)))
           .withColumn("_m", trim_control(field(F.col("_f"), 3))))
    valid = (F.col("n_fields") >= 4) & is_int32_text(F.col("_s")) & is_int64_text(F.col("_m"))
    arr = arr.withColumn("valid", valid)
    parsed = (arr
              .withColumn("user", F.when(F.col("valid"), trim_control(field(F.col("_f"), 0))))
              .withColumn("team", F.when(F.col("valid"), trim_control(field(F.col("_f"), 1))))
              .withColumn("score", F.when(F.col("valid"), F.col("_s").cast("int")))
              .withColumn("millis", F.when(F.col("valid"), F.col("_m").cast("bigint")))
              .drop("_f", "_s", "_m"))
    return computed_once(parsed)


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line texts (only the ``line`` column is read)."""
    return read_table(spark, data_dir, "score_lines").select("line")


def valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid score events: ``user, team, score, millis`` (repeated rows kept)."""
    parsed = parse_score_lines(score_lines(spark, data_dir))
    return parsed.where("valid").select("user", "team", "score", "millis")


def sum_by_key(events: DataFrame, key: str) -> DataFrame:
    """64-bit score total per key; partial sums are combined before the shuffle."""
    return events.groupBy(key).agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))


def user_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per user over all valid lines (case and Unicode kept as is)."""
    return sum_by_key(valid_scores(spark, data_dir), "user")


def team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team over all valid lines."""
    return sum_by_key(valid_scores(spark, data_dir), "team")


def _run_total(spark, data_dir, key, out_dir):
    obs = Observation(f"{key}_score_lines")
    parsed = parse_score_lines(score_lines(spark, data_dir))
    parsed = parsed.observe(obs, F.count_if(F.col("valid")).alias("valid_lines"),
                            F.count_if(~F.col("valid")).alias("invalid_lines"))
    totals = sum_by_key(parsed.where("valid"), key)
    write_labeled_text(totals, {key: F.col(key), "total_score": F.col("total_score")},
                       f"{out_dir}/{key}_totals")
    return obs.get


def run_user_score(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write 'user: U, total_score: N' lines; return the valid and invalid line counts."""
    return _run_total(spark, data_dir, "user", out_dir)


def run_team_score(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write 'team: T, total_score: N' lines; return the valid and invalid line counts."""
    return _run_total(spark, data_dir, "team", out_dir)


def hourly_team_totals(events: DataFrame, start: str = DEFAULT_START, stop: str = DEFAULT_STOP,
                       minutes: int = 60) -> DataFrame:
    """Sum per team per epoch-aligned tumbling window for events strictly inside (start, stop)."""
    lo = utc_epoch_micros(start, RANGE_FORMAT) // 1000
    hi = utc_epoch_micros(stop, RANGE_FORMAT) // 1000
    counted = events.where((F.col("millis") > lo) & (F.col("millis") < hi))
    counted = counted.withColumn("event_time", event_time_from_millis(F.col("millis")))
    return (counted.groupBy("team", F.window("event_time", f"{minutes} minutes").alias("w"))
            .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"))
            .select("team", F.col("w.start").alias("window_start"), "total_score"))


def hourly_team_score(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                      stop: str = DEFAULT_STOP) -> DataFrame:
    """Score total per team per hour of event time, for valid lines with start < time < stop."""
    return hourly_team_totals(valid_scores(spark, data_dir), start, stop)


def run_hourly_team_score(spark: SparkSession, data_dir: str, out_dir: str,
                          start: str = DEFAULT_START, stop: str = DEFAULT_STOP) -> dict:
    """Write labeled lines, one 3-shard file set per window and a computed-column table.

    The totals are computed once and cached for the three writes; the invalid
    line count is observed during the first write.
    """
    obs = Observation("hourly_score_lines")
    parsed = parse_score_lines(score_lines(spark, data_dir))
    parsed = parsed.observe(obs, F.count_if(~F.col("valid")).alias("invalid_lines"))
    totals = hourly_team_totals(parsed.where("valid"), start, stop).persist()
    try:
        stamp = format_utc(spark, F.col("window_start"), "yyyy-MM-dd HH:mm:ss.SSS")
        labels = {"team": F.col("team"), "total_score": F.col("total_score"), "window_start": stamp}
        write_labeled_text(totals, labels, f"{out_dir}/hourly_lines")
        write_windowed_text(totals, labeled_line(labels), F.col("window_start"),
                            F.col("window_start") + F.expr("INTERVAL 60 MINUTES"),
                            f"{out_dir}/hourly_windows", shards=3)
        write_computed_table(totals, {
            "team": ("string", F.col("team")),
            "total_score": ("bigint", F.col("total_score")),
            "window_start": ("string", stamp),
        }, f"{out_dir}/hourly_team_score_table")
        return obs.get
    finally:
        totals.unpersist()


def reject_score_lines(spark: SparkSession, data_dir: str, run_id: str = "run-0001",
                       source: str = "score_lines",
                       run_time: str = "2024-04-01 00:00:00") -> DataFrame:
    """One reject row per invalid score line (repeats included), with run id, source and reason."""
    parsed = parse_score_lines(score_lines(spark, data_dir))
    return parsed.where(~F.col("valid")).select(
        pipe_record(F.col("line")).alias("reject_record"),
        F.lit(run_id).alias("run_id"),
        F.lit(source).alias("src_name"),
        F.when(F.col("n_fields") < 4, F.lit("missing fields"))
         .otherwise(F.lit("invalid number")).alias("reject_reason"),
        utc_instant(run_time).alias("rejected_record_timestamp"),
    )


def run_reject_score_lines(spark: SparkSession, data_dir: str, reject_table: str, **params) -> None:
    """Append the rejected lines to the reject table (created on first use)."""
    write_table(reject_score_lines(spark, data_dir, **params), reject_table, mode="append")


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, blank lines and the distribution of line length (code points) in one pass."""
    return line_counters(read_table(spark, data_dir, "score_lines").select("line"), "line")


def copy_text_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score line except the first line of each file (and all copies of it)."""
    return read_table(spark, data_dir, "score_lines").where(F.col("line_no") != 1).select("line")


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of distinct line texts, compared exactly."""
    return read_table(spark, data_dir, "score_lines").select("line").distinct()


# Oracle SQL (DuckDB) over the raw table, stating the same results independently.
_VALID_SQL = r"""
WITH f AS (
  SELECT line, string_split(line, ',') AS a FROM score_lines
), t AS (
  SELECT line, a, len(a) AS n,
    regexp_replace(a[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
    regexp_replace(a[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tm,
    regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
    regexp_replace(a[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m
  FROM f
), v AS (
  SELECT *, coalesce(n >= 4
    AND regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS INTEGER) IS NOT NULL
    AND regexp_full_match(m, '[+-]?[0-9]+') AND try_cast(m AS BIGINT) IS NOT NULL, false) AS ok
  FROM t
)
"""

USER_SCORE_SQL = _VALID_SQL + """
SELECT u AS "user", CAST(sum(CAST(s AS BIGINT)) AS BIGINT) AS total_score FROM v WHERE ok GROUP BY u
"""

TEAM_SCORE_SQL = _VALID_SQL + """
SELECT tm AS team, CAST(sum(CAST(s AS BIGINT)) AS BIGINT) AS total_score FROM v WHERE ok GROUP BY tm
"""

HOURLY_TEAM_SCORE_SQL = _VALID_SQL + """
SELECT tm AS team,
  make_timestamp(CAST(floor(CAST(m AS BIGINT) / 3600000) AS BIGINT) * 3600000000) AT TIME ZONE 'UTC' AS window_start,
  CAST(sum(CAST(s AS BIGINT)) AS BIGINT) AS total_score
FROM v WHERE ok AND CAST(m AS BIGINT) > 0 AND CAST(m AS BIGINT) < 4102444800000
GROUP BY 1, 2
"""

REJECT_SCORE_LINES_SQL = _VALID_SQL + """
SELECT array_to_string(a, '|') || '|' AS reject_record, 'run-0001' AS run_id,
  'score_lines' AS src_name,
  CASE WHEN n < 4 THEN 'missing fields' ELSE 'invalid number' END AS reject_reason,
  TIMESTAMPTZ '2024-04-01 00:00:00+00' AS rejected_record_timestamp
FROM v WHERE NOT ok
"""

LINE_STATS_SQL = r"""
SELECT count(*) AS lines,
  count(*) FILTER (WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS blank_lines,
  CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_length,
  CAST(min(length(line)) AS BIGINT) AS min_length,
  CAST(max(length(line)) AS BIGINT) AS max_length,
  sum(length(line)) / count(*) AS mean_length
FROM score_lines
"""

COPY_TEXT_SKIP_HEADER_SQL = "SELECT line FROM score_lines WHERE line_no <> 1"

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM score_lines"


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid score events with ``event_time`` from their epoch milliseconds. A 64-bit value
    beyond the timestamp range has no event time, so it is left out of time-based jobs
    instead of failing them."""
    events = valid_scores(spark, data_dir).withColumn("event_time", event_time_from_millis(F.col("millis")))
    return events.where(F.col("event_time").isNotNull())


def session_windows_batch(spark: SparkSession, data_dir: str, gap_seconds: int = 10) -> DataFrame:
    """Activity sessions per user over all valid score lines (batch form)."""
    return sessionize(score_events(spark, data_dir), "user", "event_time", gap_seconds)


SESSION_WINDOWS_SQL = _VALID_SQL + """
, e AS (SELECT u, CAST(m AS BIGINT) * 1000 AS t FROM v WHERE ok),
l AS (SELECT u, t, lag(t) OVER (PARTITION BY u ORDER BY t) AS p FROM e),
s AS (SELECT u, t, sum(CASE WHEN p IS NULL OR t - p >= 10000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY u ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT u AS "user", make_timestamp(min(t)) AT TIME ZONE 'UTC' AS session_start,
  make_timestamp(max(t) + 10000000) AT TIME ZONE 'UTC' AS session_end,
  count(*) AS events
FROM s GROUP BY u, sid
"""


def run_copy_text_skip_header(spark: SparkSession, input_glob: str, out_dir: str) -> None:
    """Copy text files to ``out_dir`` as text, dropping the first line of each file."""
    write_text(read_text(spark, input_glob, skip_header=True), out_dir)


def score_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per score file: lines, valid lines, and invalid lines by reason (blank, missing fields,
    invalid number) - the parse-error counters broken down by file, in one partial aggregation."""
    parsed = parse_score_lines(read_table(spark, data_dir, "score_lines").select("file_name", "line"))
    blank = trim_control(F.col("line")) == ""
    invalid = ~F.col("valid")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid_lines"),
        F.count_if(invalid & blank).alias("blank_lines"),
        F.count_if(invalid & ~blank & (F.col("n_fields") < 4)).alias("missing_fields"),
        F.count_if(invalid & ~blank & (F.col("n_fields") >= 4)).alias("invalid_number"))


SCORE_FILE_QUALITY_SQL = r"""
WITH f AS (SELECT file_name, line, string_split(line, ',') AS a FROM score_lines),
t AS (SELECT file_name, line, len(a) AS n,
    regexp_replace(a[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s,
    regexp_replace(a[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m FROM f),
v AS (SELECT *, coalesce(n >= 4
    AND regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS INTEGER) IS NOT NULL
    AND regexp_full_match(m, '[+-]?[0-9]+') AND try_cast(m AS BIGINT) IS NOT NULL, false) AS ok,
  regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' AS blank FROM t)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS valid_lines,
  count(*) FILTER (WHERE NOT ok AND blank) AS blank_lines,
  count(*) FILTER (WHERE NOT ok AND NOT blank AND n < 4) AS missing_fields,
  count(*) FILTER (WHERE NOT ok AND NOT blank AND n >= 4) AS invalid_number
FROM v GROUP BY file_name
"""
