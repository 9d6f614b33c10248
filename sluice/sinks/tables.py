"""Table outputs.

A target containing a '/' or a scheme is a Parquet folder; anything else is a
catalog table name. ``append`` creates the table when it is missing and
``overwrite`` replaces its contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def _is_path(target: str) -> bool:
    return "/" in target or "://" in target


def write_table(df: DataFrame, target: str, mode: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Append to or replace a table; the table is created on first write."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.parquet(target)
    else:
        writer.saveAsTable(target)


def write_run(df: DataFrame, folder: str, run_id: str) -> None:
    """Write the rows of one run to its own part of a table folder, in place of an earlier try of the same run."""
    write_table(df, f"{folder}/run={run_id}", mode="overwrite")


def computed_columns(df: DataFrame, columns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Project ``{name: (type, expression)}`` in declared order, casting each expression."""
    return df.select([expr.cast(dtype).alias(name) for name, (dtype, expr) in columns.items()])


def write_computed_table(df: DataFrame, columns: dict[str, tuple[str, Column]], target: str,
                         mode: str = "append") -> None:
    write_table(computed_columns(df, columns), target, mode)


def stream_to_table(stream: DataFrame, table: str, checkpoint: str, available_now: bool = False):
    """Continuously append a stream to a catalog table, resuming from the checkpoint."""
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.toTable(table)
    if available_now:
        query.awaitTermination()
    return query
