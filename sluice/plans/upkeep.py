"""Keeping master data in order over time: references that lead nowhere, errors that get corrected, and
practitioners to publish again because something about them has changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timefmt import utc_instant
from sluice.plans.masterdata import DQ_RULES, dq_failures
from sluice.sinks.messages import envelopes, publish
from sluice.sinks.tables import write_table
from sluice.sources.files import exists
from sluice.sources.tables import read_table

# -------------------------------------------------------------------- orphans

# (table, its own key, the column that names a record elsewhere), by the table and key that it names
REFERENCES = {
    ("md_provider", "ProviderID"): [
        ("md_credential", "CredentialID", "ProviderID"), ("md_address", "AddressID", "ProviderID"),
        ("md_board", "BoardCertificationID", "ProviderID"), ("md_reference", "ReferenceID", "ProviderID"),
        ("md_alias", "AliasID", "ProviderID")],
    ("md_reference_source", "ReferenceSourceID"): [("md_reference", "ReferenceID", "ReferenceSourceID")],
    ("md_entity", "EntityID"): [("md_entity", "EntityID", "ParentEntityID"), ("site_extracts", "site_id", "entity_id")],
}
NEWEST_EXTRACT = 2


def _registry(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    rows = read_table(spark, data_dir, table)
    return rows.where(F.col("extract_no") == NEWEST_EXTRACT) if table == "site_extracts" else rows


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that name a provider, school or organization which doesn't exist: one row for each record and column.

    All tables that refer to one registry are checked against its keys in a single anti join. Keys are
    compared as exact text, and a null refers to nothing.
    """
    found = []
    for (registry, key), references in REFERENCES.items():
        named = [_registry(spark, data_dir, table).where(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(own).alias("record_key"), F.lit(column).alias("column_name"),
            F.col(column).alias("missing_key")) for table, own, column in references]
        known = read_table(spark, data_dir, registry).select(F.col(key).alias("missing_key"))
        found.append(reduce(DataFrame.union, named).join(known, "missing_key", "left_anti"))
    return reduce(DataFrame.unionByName, found).select("table_name", "record_key", "column_name", "missing_key").distinct()


ORPHAN_RECORDS_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, {own} AS record_key, '{column}' AS column_name, {column} AS missing_key FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {registry} WHERE {key} IS NOT NULL)"
    + (f" AND extract_no = {NEWEST_EXTRACT}" if table == "site_extracts" else "")
    for (registry, key), references in REFERENCES.items() for table, own, column in references)


# ---------------------------------------------------------- changed practitioners

LAST_PULL = "2024-03-30 00:00:00"
_PRACTITIONER_TABLES = ("md_provider", "md_credential", "md_board", "md_reference")


def _changed_at(last_pull: str) -> Column:
    """``LastUpdated`` if it is a valid time after ``last_pull``, else null."""
    text = F.regexp_replace("LastUpdated", r"^\p{javaWhitespace}+|\p{javaWhitespace}+$", "")
    time = F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))
    return F.when(time > F.lit(last_pull).cast("timestamp_ntz"), time)


def changed_practitioners(spark: SparkSession, data_dir: str, last_pull: str = LAST_PULL) -> DataFrame:
    """Providers with a record that changed after ``last_pull``: in which tables, how many, and the last change.

    A changed school counts as a record of every provider whose references name it, once for each.
    Only the changed rows are joined; a provider's counts are partial sums.
    """
    changed = lambda table: read_table(spark, data_dir, table).withColumn("changed", _changed_at(last_pull)).where(F.col("changed").isNotNull())
    records = [changed(table).select("ProviderID", F.lit(table).alias("table_name"), "changed") for table in _PRACTITIONER_TABLES]
    named = read_table(spark, data_dir, "md_reference").select("ProviderID", "ReferenceSourceID").distinct()
    records.append(changed("md_reference_source").join(named, "ReferenceSourceID")
                   .select("ProviderID", F.lit("md_reference_source").alias("table_name"), "changed"))
    providers = read_table(spark, data_dir, "md_provider").select("ProviderID")
    return (reduce(DataFrame.union, records).groupBy("ProviderID")
            .agg(F.array_sort(F.collect_set("table_name")).alias("changed_tables"), F.count(F.lit(1)).alias("changed_records"),
                 F.max("changed").alias("last_change"))
            .join(providers, "ProviderID", "left_semi"))


def run_changed_practitioners(spark: SparkSession, data_dir: str, out_dir: str, run_id: str, run_time: str) -> None:
    """Publish a message for each changed practitioner; the pull state moves on to ``run_time`` only after that.

    A run that was stopped before then finds the same practitioners again under the same state, and
    under its ``run_id`` replaces the messages that it had written.
    """
    state = f"{out_dir}/pull_state"
    last_pull = spark.read.parquet(state).agg(F.max("last_pull")).first()[0] if exists(spark, state) else LAST_PULL
    changed = changed_practitioners(spark, data_dir, last_pull)
    payload = F.to_json(F.struct("ProviderID", "changed_tables", "changed_records", "last_change"))
    publish(envelopes(changed, payload, message_id=F.concat_ws("/", F.lit(run_id), "ProviderID")), f"{out_dir}/topics/practitioners", run_id)
    write_table(spark.createDataFrame([(run_id, run_time)], "run_id string, last_pull string"), state, mode="append")


_CHANGED = f"TRY_STRPTIME(regexp_replace(LastUpdated, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') > TIMESTAMP '{LAST_PULL}'"
_TIME = "TRY_STRPTIME(regexp_replace(LastUpdated, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') AS changed"
CHANGED_PRACTITIONERS_SQL = f"""
SELECT ProviderID, list_sort(list(DISTINCT t)) AS changed_tables, count(*) AS changed_records, max(changed) AS last_change
FROM ({' UNION ALL '.join(f"SELECT ProviderID, '{t}' AS t, {_TIME} FROM {t} WHERE {_CHANGED}" for t in _PRACTITIONER_TABLES)}
  UNION ALL SELECT n.ProviderID, 'md_reference_source', {_TIME}
  FROM md_reference_source JOIN (SELECT DISTINCT ProviderID, ReferenceSourceID FROM md_reference) n USING (ReferenceSourceID) WHERE {_CHANGED})
WHERE ProviderID IN (SELECT ProviderID FROM md_provider) GROUP BY ProviderID
"""


# ------------------------------------------------------------- errors over time

RUNS = (("run-0001", "2024-04-01 00:00:00"), ("run-0002", "2024-04-02 00:00:00"))
ERROR_SCHEMA = ("Run_ID string, Error_Event_ID string, Invalid_Attribute_CNT bigint, Error_Description string, Status string, "
                "Created_Timestamp timestamp, Updated_Timestamp timestamp")


def after_feed(stored: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """``stored`` rows, but for keys that the feed has, all of the feed's rows instead."""
    return stored.join(feed.select(key), key, "left_anti").unionByName(feed)


def failed_attributes(providers: DataFrame) -> DataFrame:
    """``Error_Event_ID`` and ``failed`` (in rule order) of providers of which any row fails a rule."""
    failed = [F.max(F.array_contains("failed", rule)).alias(rule) for rule in DQ_RULES]
    names = F.array_compact(F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in DQ_RULES)))
    rows = dq_failures(providers).select("ProviderID", "failed").groupBy("ProviderID").agg(*failed)
    return rows.select(F.col("ProviderID").alias("Error_Event_ID"), names.alias("failed")).where(F.size("failed") > 0)


def updated_errors(errors: DataFrame, failures: DataFrame, run_id: str, run_time: str) -> DataFrame:
    """The error table after a run: new failures open a row, those that are gone close theirs.

    Rows keep the run that opened them, and their ``Updated_Timestamp`` unless status or description
    change, so a run that is repeated changes nothing. One grouping over both sides decides it.
    """
    old, now = F.col("old"), utc_instant(run_time)
    both = errors.select("Error_Event_ID", F.struct(*errors.columns).alias("old")).unionByName(failures, allowMissingColumns=True)
    rows = both.groupBy("Error_Event_ID").agg(F.first("old", ignorenulls=True).alias("old"), F.first("failed", ignorenulls=True).alias("failed"))
    status = F.when(F.col("failed").isNull(), "Closed").otherwise("Open")
    text = F.coalesce(F.array_join("failed", "||"), old["Error_Description"])
    same = F.coalesce((old["Status"] == status) & (old["Error_Description"] == text), F.lit(False))
    return rows.select(F.coalesce(old["Run_ID"], F.lit(run_id)).alias("Run_ID"), "Error_Event_ID",
                       F.coalesce(F.size("failed").cast("bigint"), old["Invalid_Attribute_CNT"]).alias("Invalid_Attribute_CNT"),
                       text.alias("Error_Description"), status.alias("Status"),
                       F.coalesce(old["Created_Timestamp"], now).alias("Created_Timestamp"),
                       F.when(same, old["Updated_Timestamp"]).otherwise(now).alias("Updated_Timestamp"))


def dq_error_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality errors of providers after two runs, the second with a later feed's corrections."""
    stored = read_table(spark, data_dir, "md_provider")
    current = after_feed(stored, read_table(spark, data_dir, "md_provider_update"), "ProviderID")
    errors = spark.createDataFrame([], ERROR_SCHEMA)
    for (run_id, run_time), providers in zip(RUNS, (stored, current)):
        errors = updated_errors(errors, failed_attributes(providers), run_id, run_time)
    return errors


def run_dq_errors(spark: SparkSession, providers: DataFrame, root: str, run_id: str, run_time: str) -> DataFrame:
    """Check ``providers`` and bring the stored error table up to date; each run writes its version below ``root``.

    A repeated run starts from the version before its own, so it stores the same rows again.
    """
    versions = spark.read.schema(f"{ERROR_SCHEMA}, version string").parquet(root) if exists(spark, root) else None
    before = versions.where(F.col("version") < run_id).agg(F.max("version")).first()[0] if versions is not None else None
    errors = versions.where(F.col("version") == before).drop("version") if before else spark.createDataFrame([], ERROR_SCHEMA)
    updated_errors(errors, failed_attributes(providers), run_id, run_time).write.mode("overwrite").parquet(f"{root}/version={run_id}")
    return spark.read.parquet(f"{root}/version={run_id}")


def _failed_sql(rows: str) -> str:
    trimmed = lambda c: f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    checks = {"NPI": f"regexp_full_match({trimmed('NPI')}, '[0-9]{{10}}')", "LastName": f"{trimmed('LastName')} <> ''",
              "BirthDate": f"regexp_full_match({trimmed('BirthDate')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({trimmed('BirthDate')} AS DATE) IS NOT NULL"}
    names = ", ".join(f"CASE WHEN bool_or(NOT coalesce({check}, false)) THEN '{name}' END" for name, check in checks.items())
    return f"(SELECT ProviderID, list_filter([{names}], lambda x: x IS NOT NULL) AS failed FROM ({rows}) GROUP BY ProviderID HAVING len(failed) > 0)"


_AFTER = """SELECT ProviderID, NPI, LastName, BirthDate FROM md_provider WHERE ProviderID NOT IN (SELECT ProviderID FROM md_provider_update WHERE ProviderID IS NOT NULL)
  UNION ALL SELECT ProviderID, NPI, LastName, BirthDate FROM md_provider_update"""
DQ_ERROR_STATUS_SQL = f"""
SELECT CASE WHEN a.failed IS NOT NULL THEN 'run-0001' ELSE 'run-0002' END AS Run_ID, ProviderID AS Error_Event_ID,
  len(coalesce(b.failed, a.failed)) AS Invalid_Attribute_CNT, array_to_string(coalesce(b.failed, a.failed), '||') AS Error_Description,
  CASE WHEN b.failed IS NULL THEN 'Closed' ELSE 'Open' END AS Status,
  CASE WHEN a.failed IS NOT NULL THEN TIMESTAMP '2024-04-01' ELSE TIMESTAMP '2024-04-02' END AS Created_Timestamp,
  CASE WHEN a.failed = b.failed THEN TIMESTAMP '2024-04-01' ELSE TIMESTAMP '2024-04-02' END AS Updated_Timestamp
FROM {_failed_sql('SELECT * FROM md_provider')} a FULL JOIN {_failed_sql(_AFTER)} b USING (ProviderID)
"""
