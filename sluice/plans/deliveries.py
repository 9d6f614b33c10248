"""Landing-bucket jobs: validate property deliveries, load them, audit the run, keep pull state;
load baby-name files; count attendance.

Inputs are the bucket listing (``landing_files``) and the text of the listed
files (``landing_lines``: path, 1-based line_no, line). Delimited lines are
parsed quote-blind: every double quote, CR and LF is deleted before splitting on
commas, so quoted commas shift later fields (the delivered format's rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import INTEGER_TEXT, comma_fields, field, named_fields, quoted_fields, trailing_stamp
from sluice.operators.audit import audit_rows, reject_rows
from sluice.operators.validation import (CHECKS, all_passed, check_files, failing_checks, passing_paths,
                                         state_stamps, verdict_rows)
from sluice.sinks.messages import envelopes, publish
from sluice.sinks.tables import write_run, write_table
from sluice.sinks.text import write_text
from sluice.sources.tables import read_table
from sluice.sources.text import read_text

# Header of a property_master delivery file, exactly as delivered.
PROPERTY_HEADER = ("id_property,Ministry,Health_System,Property_Name,Street_Address,Address_2,City,"
                   "State,Zip_Code,Owned_Leased,SquareFootage_External,SquareFootage_Internal,"
                   "SquareFootage_Rentable,SquareFootage_Usable,isDeleted,Date")
PROPERTY_COLUMNS = PROPERTY_HEADER.split(",")
PROPERTY_PREFIX = "landing/property_master/"
PROPERTY_SOURCE = "property_master"
# A delivery the schedule expects but that never landed; it must fail every check.
MISSING_PROPERTY_FILE = "landing/property_master/2024/03/31/property_master_missing.csv"
STATE_CSV = "state/pull_state.csv"
STATE_JSON = "state/pull_state.json"
NAME_COLUMNS = ["state", "gender", "year", "name", "number", "created_date"]
RUN_ID = "run-0001"
RUN_TIME = "2024-04-01 00:00:00"
STATE_TIME_FORMAT = "%Y/%m/%d %H:%M:%S"  # how the JSON state writes its timestamps
STATE_ITEM = T.ArrayType(T.StructType([
    T.StructField("col1", T.StringType()), T.StructField("last_pull_timestamp", T.StringType()),
    T.StructField("col2", T.StringType())]))


def _lines_under(spark, data_dir, prefix):
    return read_table(spark, data_dir, "landing_lines").where(F.col("path").startswith(prefix))


def property_checks(spark: SparkSession, data_dir: str,
                    also_expected: tuple[str, ...] = (MISSING_PROPERTY_FILE,)) -> DataFrame:
    """Per expected property file, the five check results."""
    files = read_table(spark, data_dir, "landing_files").select("path")
    listing = files.where(F.col("path").startswith(PROPERTY_PREFIX))
    extra = spark.createDataFrame([(p,) for p in also_expected], "path string")
    expected = listing.unionByName(extra)
    state = state_stamps(read_table(spark, data_dir, "landing_lines").where(F.col("path") == STATE_CSV))
    lines = _lines_under(spark, data_dir, PROPERTY_PREFIX)
    return check_files(expected, files, lines, PROPERTY_HEADER, PROPERTY_SOURCE, state)


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, check, passed`` for every expected property delivery file and check."""
    return verdict_rows(property_checks(spark, data_dir))


def parse_property_lines(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", *named_fields(F.col("line"), PROPERTY_COLUMNS))


def load_property_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines (all but line 1) of every property file that passes all five checks, parsed."""
    passing = passing_paths(property_checks(spark, data_dir))
    lines = _lines_under(spark, data_dir, PROPERTY_PREFIX).where(F.col("line_no") != 1)
    return parse_property_lines(lines.join(passing, "path", "left_semi"))


def current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded row per property, unless that row says the property is deleted.

    Latest is the greatest stamp at the line's end, then the greatest path and line
    number. The choice is a partial aggregate, so a property with very many rows is
    reduced on each executor first.
    """
    lines = _lines_under(spark, data_dir, PROPERTY_PREFIX).where(F.col("line_no") != 1)
    loaded = lines.join(passing_paths(property_checks(spark, data_dir)), "path", "left_semi")
    rows = loaded.select(trailing_stamp(F.col("line")).alias("stamp"), "path", "line_no",
                         *quoted_fields(F.col("line"), PROPERTY_COLUMNS)).where(F.col("id_property") != "")
    latest = rows.groupBy("id_property").agg(F.max(F.struct("stamp", "path", "line_no", *PROPERTY_COLUMNS[1:])).alias("row"))
    return (latest.where(~F.col("row.isDeleted").eqNullSafe("true"))
            .select("id_property", *[f"row.{c}" for c in (*PROPERTY_COLUMNS[1:], "path", "line_no")]))


def _audit_counts(checks: DataFrame) -> DataFrame:
    """One row: lines after line 1 in all listed property files, and how many of them load.

    Both come from the per-file line counts the checks already computed.
    """
    listed = checks.where("exists")
    return listed.agg(F.coalesce(F.sum("data_lines"), F.lit(0)).cast("bigint").alias("processed_records"),
                      F.coalesce(F.sum(F.when(all_passed(), F.col("data_lines"))), F.lit(0)).cast("bigint")
                      .alias("valid_records"))


def delivery_audit_log(spark: SparkSession, data_dir: str, run_id: str = RUN_ID,
                       run_time: str = RUN_TIME) -> DataFrame:
    """Started, Running (record counts) and Finished audit rows of one property load run."""
    counts = _audit_counts(property_checks(spark, data_dir))
    return audit_rows(counts, ["BatchJobStart", "countEntry", "Finished"], run_id, run_time,
                      "load_property_deliveries", PROPERTY_SOURCE, PROPERTY_SOURCE)


def advanced_state_csv(state_lines: DataFrame, source: str, run_time: str) -> DataFrame:
    """The CSV pull state with one more line naming ``source`` at ``run_time`` (the last line wins)."""
    last = state_lines.agg(F.max("line_no").alias("n"))
    new_line = last.select((F.coalesce(F.col("n"), F.lit(0)) + 1).alias("line_no"),
                           F.lit(f"{source},{run_time}").alias("line"))
    return state_lines.select("line_no", "line").unionByName(new_line)


def run_load_property_deliveries(spark: SparkSession, data_dir: str, out_dir: str,
                                 run_id: str, run_time: str) -> dict:
    """Validate, then load passing files, record rejects, advance state and write audit rows.

    Outputs below ``out_dir``: ``verdicts``, ``state/pull_state_csv`` (only after the load
    committed), and ``property``, ``rejects`` and ``audit``, where each run has its own part: a
    run that is repeated under its ``run_id`` replaces its rows.
    """
    checks = property_checks(spark, data_dir).persist()
    try:
        write_table(verdict_rows(checks), f"{out_dir}/verdicts", mode="overwrite")
        passing = passing_paths(checks)
        lines = _lines_under(spark, data_dir, PROPERTY_PREFIX).where(F.col("line_no") != 1)
        loaded = parse_property_lines(lines.join(passing, "path", "left_semi"))
        obs = Observation("property_load")
        write_run(loaded.observe(obs, F.count(F.lit(1)).alias("loaded_rows")), f"{out_dir}/property", run_id)
        failed = failing_checks(checks)
        write_run(reject_rows(failed, F.col("path"), F.concat(F.lit("failed checks: "), F.col("failed")),
                              run_id, PROPERTY_SOURCE, run_time), f"{out_dir}/rejects", run_id)
        state = read_table(spark, data_dir, "landing_lines").where(F.col("path") == STATE_CSV)
        write_table(advanced_state_csv(state, PROPERTY_SOURCE, run_time),
                    f"{out_dir}/state/pull_state_csv", mode="overwrite")
        audit = audit_rows(_audit_counts(checks), ["BatchJobStart", "countEntry", "Finished"],
                           run_id, run_time, "load_property_deliveries", PROPERTY_SOURCE, PROPERTY_SOURCE)
        write_run(audit, f"{out_dir}/audit", run_id)
        return obs.get
    finally:
        checks.unpersist()


def names_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baby-name file lines (line 1 of each file skipped) as six untrimmed text columns."""
    lines = _lines_under(spark, data_dir, "landing/baby_names/").where(F.col("line_no") != 1)
    return lines.select(*named_fields(F.col("line"), NAME_COLUMNS))


def run_names_ingestion(spark: SparkSession, data_dir: str, table: str) -> None:
    """Replace the names table's contents (creating it when missing)."""
    write_table(names_ingestion(spark, data_dir), table, mode="overwrite")


def count_names_by_gender(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """One row: the number of loaded name rows whose gender equals ``gender`` exactly."""
    names = names_ingestion(spark, data_dir)
    return names.agg(F.count_if(F.col("gender") == F.lit(gender)).alias("count"))


def attendance_by_employee(spark: SparkSession, data_dir: str, department: str = "Accounts") -> DataFrame:
    """Attendance lines per employee (2nd field) whose 4th field is exactly ``department``."""
    arr = comma_fields(F.col("line"))
    lines = _lines_under(spark, data_dir, "landing/attendance/")
    counted = lines.where(F.coalesce(field(arr, 3) == F.lit(department), F.lit(False)))
    return counted.groupBy(field(arr, 1).alias("employee")).agg(F.count(F.lit(1)).alias("count"))


def run_attendance_by_employee(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write one text line per employee, e.g. ('Blair Yardley', 3)."""
    counts = attendance_by_employee(spark, data_dir)
    write_text(counts.select(F.format_string("('%s', %d)", "employee", "count")), path)


def advance_pull_state(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """Every item of the JSON pull state with last_pull_timestamp set to the run time."""
    stamp = _state_stamp_text(run_time)
    state = read_table(spark, data_dir, "landing_lines").where(F.col("path") == STATE_JSON)
    items = state.select(F.posexplode(F.from_json("line", STATE_ITEM)).alias("pos", "item"))
    return items.select(F.col("item.col1").alias("col1"), F.lit(stamp).alias("last_pull_timestamp"),
                        F.col("item.col2").alias("col2"))


def _state_stamp_text(run_time: str) -> str:
    import datetime as dt
    return dt.datetime.strptime(run_time, "%Y-%m-%d %H:%M:%S").strftime(STATE_TIME_FORMAT)


def write_json_state(items: DataFrame, path: str) -> None:
    """Write the state back as one line holding a JSON array (the state has one item per source)."""
    line = items.agg(F.to_json(F.collect_list(F.struct("col1", "last_pull_timestamp", "col2")))
                     .alias("value"))
    write_text(line, path, shards=1)


def publish_property_rows(spark: SparkSession, data_dir: str,
                          source_system: str = PROPERTY_SOURCE) -> DataFrame:
    """Messages for loaded property rows whose id_property is an integer above 2250.

    ``data`` is the JSON object of five fields (nulls written as JSON null);
    ``attributes`` holds the same fields as text, nulls left out.
    """
    rows = load_property_deliveries(spark, data_dir)
    pid = F.col("id_property")
    selected = rows.where(pid.rlike(INTEGER_TEXT) & (pid.try_cast("decimal(38,0)") > 2250))
    selected = selected.withColumn("SourceSystemName", F.lit(source_system))
    names = ["Property_Name", "Street_Address", "Zip_Code", "City", "SourceSystemName"]
    data = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    attrs = F.map_filter(F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))]),
                         lambda k, v: v.isNotNull())
    return selected.select("path", "line_no", data.alias("data"), attrs.alias("attributes"))


def run_publish_property_rows(spark: SparkSession, data_dir: str, topic_path: str, state_path: str,
                              run_id: str, run_time: str) -> int:
    """Publish the messages, count them, then (only after publishing) write the advanced JSON state."""
    obs = Observation("published")
    messages = publish_property_rows(spark, data_dir)
    env = envelopes(messages, F.col("data"), F.col("attributes"),
                    F.concat_ws(":", F.col("path"), F.col("line_no").cast("string")))
    publish(env.observe(obs, F.count(F.lit(1)).alias("published")), topic_path, run_id)
    published = obs.get["published"]
    write_json_state(advance_pull_state(spark, data_dir, run_time), state_path)
    return published


# Oracle SQL (DuckDB).
_STAMP = "try_cast(nullif(regexp_replace(string_split(line, ',')[-1], '[^0-9]', '', 'g'), '') AS DECIMAL(38,0))"

VALIDATE_DELIVERIES_SQL = f"""
WITH listed AS (SELECT path FROM landing_files),
expected AS (SELECT path FROM landing_files WHERE starts_with(path, '{PROPERTY_PREFIX}')
             UNION SELECT '{MISSING_PROPERTY_FILE}'),
stats AS (SELECT path, count(*) AS n, arg_min(line, line_no) AS first_line, max({_STAMP}) AS mx
          FROM landing_lines GROUP BY path),
st AS (SELECT arg_max({_STAMP}, line_no) AS s FROM landing_lines
       WHERE path = '{STATE_CSV}' AND string_split(line, ',')[1] = '{PROPERTY_SOURCE}'),
folders AS (SELECT regexp_replace(path, '/[^/]*$', '') AS folder, count(*) AS k FROM listed GROUP BY 1),
j AS (
  SELECT e.path, l.path IS NOT NULL AS ex, s.n, s.first_line, s.mx, f.k,
    (SELECT count(*) FROM st) AS has_state, (SELECT max(s) FROM st) AS state_stamp
  FROM expected e LEFT JOIN listed l ON l.path = e.path LEFT JOIN stats s ON s.path = e.path
  LEFT JOIN folders f ON f.folder = regexp_replace(e.path, '/[^/]*$', ''))
SELECT path, 'exists' AS "check", ex AS passed FROM j
UNION ALL SELECT path, 'header', ex AND coalesce(first_line = '{PROPERTY_HEADER}', false) FROM j
UNION ALL SELECT path, 'min_records', ex AND coalesce(n, 0) >= 2 FROM j
UNION ALL SELECT path, 'fresh', ex AND mx IS NOT NULL AND (state_stamp IS NULL OR mx > state_stamp) FROM j
UNION ALL SELECT path, 'file_count', ex AND coalesce(k, 0) = 1 FROM j
"""

_PASSING = f"""passing AS (
  SELECT path FROM ({VALIDATE_DELIVERIES_SQL}) GROUP BY path HAVING bool_and(passed))"""

_PROPERTY_FIELDS = ", ".join(
    f"string_split(regexp_replace(line, '[\"\\r\\n]', '', 'g'), ',')[{i + 1}] AS {c}"
    for i, c in enumerate(PROPERTY_COLUMNS))

LOAD_PROPERTY_DELIVERIES_SQL = f"""
WITH {_PASSING}
SELECT path, line_no, {_PROPERTY_FIELDS}
FROM landing_lines WHERE line_no <> 1 AND path IN (SELECT path FROM passing)
"""

DELIVERY_AUDIT_LOG_SQL = f"""
WITH {_PASSING},
c AS (SELECT count(*) AS processed,
        count(*) FILTER (WHERE path IN (SELECT path FROM passing)) AS valid
      FROM landing_lines WHERE line_no <> 1 AND starts_with(path, '{PROPERTY_PREFIX}')
        AND path IN (SELECT path FROM landing_files))
SELECT '{RUN_ID}' AS run_id, TIMESTAMP '{RUN_TIME}' AS job_start_time, 'Batch' AS job_type,
  'load_property_deliveries' AS job_name, NULL AS resource_type, 'Started' AS job_status,
  NULL AS job_fileName, 'property_master' AS target_tablename, 'property_master' AS src_system_name,
  NULL::BIGINT AS processed_records, NULL::BIGINT AS valid_records, NULL::BIGINT AS invalid_records,
  'Job started' AS description
UNION ALL
SELECT '{RUN_ID}', NULL, NULL, 'load_property_deliveries', NULL, 'Running', NULL, 'property_master',
  'property_master', processed, valid, processed - valid, 'Number of records processed' FROM c
UNION ALL
SELECT '{RUN_ID}', NULL, NULL, 'load_property_deliveries', NULL, 'Finished', NULL, 'property_master',
  'property_master', NULL, NULL, NULL, 'Job Execution completed'
"""

_NAME_FIELDS = ", ".join(
    f"string_split(regexp_replace(line, '[\"\\r\\n]', '', 'g'), ',')[{i + 1}] AS {c}"
    for i, c in enumerate(NAME_COLUMNS))

NAMES_INGESTION_SQL = f"""
SELECT {_NAME_FIELDS} FROM landing_lines
WHERE starts_with(path, 'landing/baby_names/') AND line_no <> 1
"""

COUNT_NAMES_BY_GENDER_SQL = f"SELECT count(*) FILTER (WHERE gender = 'F') AS count FROM ({NAMES_INGESTION_SQL})"

ATTENDANCE_BY_EMPLOYEE_SQL = """
SELECT string_split(line, ',')[2] AS employee, count(*) AS count FROM landing_lines
WHERE starts_with(path, 'landing/attendance/') AND string_split(line, ',')[4] = 'Accounts'
GROUP BY 1
"""

ADVANCE_PULL_STATE_SQL = f"""
SELECT i.col1, '2024/04/01 00:00:00' AS last_pull_timestamp, i.col2 FROM (
  SELECT unnest(from_json(line, '[{{"col1":"VARCHAR","last_pull_timestamp":"VARCHAR","col2":"VARCHAR"}}]')) AS i
  FROM landing_lines WHERE path = '{STATE_JSON}')
"""

PUBLISH_PROPERTY_ROWS_SQL = f"""
WITH {_PASSING}, r AS (
  SELECT path, line_no, {_PROPERTY_FIELDS}
  FROM landing_lines WHERE line_no <> 1 AND path IN (SELECT path FROM passing))
SELECT path, line_no,
  json_object('Property_Name', Property_Name, 'Street_Address', Street_Address, 'Zip_Code', Zip_Code,
              'City', City, 'SourceSystemName', 'property_master')::VARCHAR AS data,
  map_from_entries(list_filter([
    {{'k': 'Property_Name', 'v': Property_Name}}, {{'k': 'Street_Address', 'v': Street_Address}},
    {{'k': 'Zip_Code', 'v': Zip_Code}}, {{'k': 'City', 'v': City}},
    {{'k': 'SourceSystemName', 'v': 'property_master'}}], lambda x: x.v IS NOT NULL)) AS attributes
FROM r WHERE regexp_full_match(id_property, '[+-]?[0-9]+') AND try_cast(id_property AS DECIMAL(38,0)) > 2250
"""


def read_delimited_files(spark: SparkSession, glob: str, names: list[str], skip_header: bool = True) -> DataFrame:
    """Delimited text files read directly: optionally without each file's first line, then parsed
    quote-blind into ``names`` (untrimmed text, extra fields dropped, missing ones null)."""
    return read_text(spark, glob, skip_header).select(*named_fields(F.col("line"), names))


def run_load_delimited_files(spark: SparkSession, glob: str, names: list[str], table: str,
                             mode: str = "overwrite") -> None:
    """Load delivered files into a text table, replacing it (or appending) and creating it if missing."""
    write_table(read_delimited_files(spark, glob, names), table, mode=mode)


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per expected property delivery file: whether it loads, which checks it failed, and how many
    data lines it holds - one row per file for monitoring, from the same single pass as the checks."""
    checks = property_checks(spark, data_dir)
    names = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in CHECKS]))
    return checks.select("path", all_passed().alias("loaded"), F.array_join(names, ",").alias("failed_checks"),
                         F.col("data_lines").cast("bigint").alias("data_lines"))


DELIVERY_FILE_SUMMARY_SQL = f"""
WITH v AS ({VALIDATE_DELIVERIES_SQL}),
d AS (SELECT path, count(*) FILTER (WHERE line_no <> 1) AS data_lines FROM landing_lines
      WHERE path IN (SELECT path FROM landing_files) GROUP BY path)
SELECT v.path, bool_and(passed) AS loaded,
  coalesce(string_agg(CASE WHEN NOT passed THEN "check" END, ',' ORDER BY
    CASE "check" WHEN 'exists' THEN 1 WHEN 'header' THEN 2 WHEN 'min_records' THEN 3 WHEN 'fresh' THEN 4 ELSE 5 END), '')
    AS failed_checks,
  coalesce(max(d.data_lines), 0)::BIGINT AS data_lines
FROM v LEFT JOIN d ON d.path = v.path GROUP BY v.path
"""

_OUTSIDE_QUOTES = """string_split(list_aggregate(list_transform(string_split(line, '"'),
  lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ',', chr(10)) ELSE s END), 'string_agg', ''), chr(10))"""

CURRENT_PROPERTIES_SQL = f"""
WITH {_PASSING},
fields AS (SELECT path, line_no, {_STAMP} AS stamp, {_OUTSIDE_QUOTES} AS f
           FROM landing_lines JOIN passing USING (path) WHERE line_no <> 1),
latest AS (SELECT * FROM fields WHERE f[1] <> '' QUALIFY row_number() OVER (
  PARTITION BY f[1] ORDER BY stamp DESC NULLS LAST, path DESC, line_no DESC) = 1)
SELECT {", ".join(f"f[{i}] AS {c}" for i, c in enumerate(PROPERTY_COLUMNS, start=1))}, path, line_no
FROM latest WHERE f[15] IS DISTINCT FROM 'true'
"""
