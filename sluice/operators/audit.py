"""Audit, reject and error records kept beside every load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timefmt import utc_instant, utc_wall_time

# Audit stages: stage name -> (job_status, job_type, description).
AUDIT_STAGES = {
    "BatchJobStart": ("Started", "Batch", "Job started"),
    "DeliveryLayerJobStart": ("Started", "Streaming", "Delivery Layer Job started"),
    "countEntry": ("Running", None, "Number of records processed"),
    "PubsubCountEntry": ("Running", None, "Number of records processed to pubsub"),
    "Finished": ("Finished", None, "Job Execution completed"),
}

AUDIT_COLUMNS = [
    ("run_id", "string"), ("job_start_time", "timestamp_ntz"), ("job_type", "string"),
    ("job_name", "string"), ("resource_type", "string"), ("job_status", "string"),
    ("job_fileName", "string"), ("target_tablename", "string"), ("src_system_name", "string"),
    ("processed_records", "bigint"), ("valid_records", "bigint"), ("invalid_records", "bigint"),
    ("description", "string"),
]


def _typed(value, dtype: str) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast(dtype)


def audit_rows(counts: DataFrame, stages: list[str], run_id: str, run_time: str, job_name: str,
               src_system_name: str, target_tablename: str) -> DataFrame:
    """Audit rows for the given stages from a one-row frame of ``processed_records, valid_records``.

    Counts appear only on ``Running`` stages and the start time only on
    ``Started`` stages. An unknown stage is an error.
    """
    structs = []
    for stage in stages:
        if stage not in AUDIT_STAGES:
            raise KeyError(f"unknown audit stage {stage!r}")
        status, job_type, description = AUDIT_STAGES[stage]
        running = status == "Running"
        values = {
            "run_id": run_id,
            "job_start_time": utc_wall_time(run_time) if status == "Started" else None,
            "job_type": job_type, "job_name": job_name, "resource_type": None,
            "job_status": status, "job_fileName": None, "target_tablename": target_tablename,
            "src_system_name": src_system_name,
            "processed_records": F.col("processed_records") if running else None,
            "valid_records": F.col("valid_records") if running else None,
            "invalid_records": (F.col("processed_records") - F.col("valid_records")) if running else None,
            "description": description,
        }
        structs.append(F.struct(*[_typed(values[n], t).alias(n) for n, t in AUDIT_COLUMNS]))
    return counts.select(F.inline(F.array(*structs)))


def reject_rows(df: DataFrame, record: Column, reason: Column, run_id: str, source: str,
                run_time: str) -> DataFrame:
    """Rows of the reject table: ``reject_record, run_id, src_name, reject_reason, rejected_record_timestamp``."""
    return df.select(record.cast("string").alias("reject_record"), F.lit(run_id).alias("run_id"),
                     F.lit(source).alias("src_name"), reason.cast("string").alias("reject_reason"),
                     utc_instant(run_time).alias("rejected_record_timestamp"))


def error_event_rows(df: DataFrame, run_id: str, error_id: Column, event_time: Column,
                     component: str, error_type: Column, description: Column,
                     message: Column) -> DataFrame:
    """Rows of the error events table, one per processing failure."""
    return df.select(F.lit(run_id).alias("Run_ID"), error_id.cast("string").alias("Error_ID"),
                     event_time.cast("timestamp").alias("Error_Event_Timestamp"),
                     F.lit(component).alias("Component"), error_type.alias("Error_Type"),
                     description.alias("Error_Description"), message.alias("Error_Message"))


NOT_APPLICABLE = "notapplicable"


def audit_counts(df: DataFrame, stage: str, count_column: str, target: str, run_id: str, run_time: str,
                 job_name: str, src_system_name: str) -> DataFrame:
    """One audit row for ``stage`` carrying the row count of ``df`` in ``count_column``.

    ``count_column`` is processed_records or valid_records; NotApplicable (any
    case) for the column leaves the count out, and for the target leaves the
    target table name empty. The count is one aggregate over ``df``.
    """
    counts = df.agg(F.count(F.lit(1)).alias("n"))
    keep = count_column.lower() != NOT_APPLICABLE
    counts = counts.select(
        (F.col("n") if keep and count_column == "processed_records" else F.lit(None)).cast("bigint")
        .alias("processed_records"),
        (F.col("n") if keep and count_column == "valid_records" else F.lit(None)).cast("bigint")
        .alias("valid_records"))
    rows = audit_rows(counts, [stage], run_id, run_time, job_name, src_system_name,
                      None if target.lower() == NOT_APPLICABLE else target)
    if AUDIT_STAGES[stage][0] == "Running":
        rows = rows.withColumn("invalid_records", F.lit(None).cast("bigint"))
    return rows
