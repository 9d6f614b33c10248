"""Text outputs: plain lines, labeled lines and one file set per time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, shards: int | None = None, mode: str = "overwrite") -> None:
    """Write a one-string-column frame as text files, in parallel or as a fixed number of shards."""
    if len(df.columns) != 1:
        raise ValueError("write_text expects exactly one string column")
    out = df.select(F.col(df.columns[0]).cast("string").alias("value"))
    if shards:
        out = out.repartition(shards)
    out.write.mode(mode).text(path)


def labeled_line(labels: dict[str, Column]) -> Column:
    """One line 'label: value' per label in declared order, joined by ', ' (null prints as null)."""
    parts = []
    for label, expr in labels.items():
        parts.append(F.concat(F.lit(f"{label}: "), F.coalesce(expr.cast("string"), F.lit("null"))))
    return F.concat_ws(", ", *parts)


def write_labeled_text(df: DataFrame, labels: dict[str, Column], path: str,
                       shards: int | None = None, mode: str = "overwrite") -> None:
    write_text(df.select(labeled_line(labels).alias("value")), path, shards, mode)


def write_windowed_text(df: DataFrame, line: Column, window_start: Column, window_end: Column,
                        path: str, shards: int = 3, mode: str = "overwrite") -> None:
    """One folder of ``shards`` files per window, named by the window's start and end.

    Rows are hashed on their text into shards. Each (window, shard) pair is written by one task,
    and the shards of a window by different tasks, so only a shard without rows has no file.
    """
    out = df.select(
        line.alias("value"),
        F.date_format(window_start, "yyyy-MM-dd'T'HH-mm-ss").alias("window_start"),
        F.date_format(window_end, "yyyy-MM-dd'T'HH-mm-ss").alias("window_end"),
    )
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("window_start", "window_end"), F.lit(groups))
    (out.repartitionById(groups * shards, (group * shards + F.pmod(F.xxhash64("value"), F.lit(shards))).cast("int"))
        .write.mode(mode).option("partitionOverwriteMode", "static")
        .partitionBy("window_start", "window_end").text(path))
