"""Text files and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _norm_path(c):
    # Listings may spell local paths file:///x while scans give file:/x.
    return F.regexp_replace(c, "^file:/+", "file:/")


def read_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """``path, position, line`` for every line of the matched files.

    ``position`` orders lines within a file: the file split's start offset,
    then the row's place in the scan. It is stable across task retries because
    the split-to-partition assignment and the row order within a split are.
    """
    df = spark.read.text(glob)
    return df.select(_norm_path(F.col("_metadata.file_path")).alias("path"),
                     F.struct(F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("row")).alias("position"),
                     F.col("value").alias("line"))


def read_text(spark: SparkSession, glob: str, skip_header: bool = False) -> DataFrame:
    """One row (``line``) per line of the matched files; optionally without each file's first line.

    The first line of every file is found with one small aggregate (one row
    per file) and removed with an anti join, so no file is read by one task
    as a whole.
    """
    lines = read_text_lines(spark, glob)
    if skip_header:
        firsts = lines.groupBy("path").agg(F.min("position").alias("position"))
        lines = lines.join(firsts, ["path", "position"], "left_anti")
    return lines.select("line")


def match_files(spark: SparkSession, glob: str) -> DataFrame:
    """``path, length, modification_time`` of every file matching ``glob``, empty files included.

    File contents are not read: the binary-file source only lists them. Scans
    skip zero-byte files, so those are added from the listing of input files.
    """
    listing = spark.read.format("binaryFile").load(glob)
    found = listing.select(_norm_path(F.col("path")).alias("path"), F.col("length"),
                           F.col("modificationTime").alias("modification_time"))
    listed = [p for p in listing.inputFiles()]
    every = spark.createDataFrame([(p,) for p in listed], "path string").select(_norm_path(F.col("path")).alias("path"))
    missing = every.join(found.select("path"), "path", "left_anti").select(
        "path", F.lit(0).cast("bigint").alias("length"), F.lit(None).cast("timestamp").alias("modification_time"))
    return found.unionByName(missing)
