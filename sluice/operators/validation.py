"""Delivery validation: every check for every expected file in one pass over the lines.

Checks, per expected path:

* ``exists``      - the path is in the listing
* ``header``      - line 1 equals the expected header exactly
* ``min_records`` - at least ``min_lines`` lines, header and blank lines included
* ``fresh``       - the file's greatest line stamp is strictly greater than the
                    source's state stamp (no state passes; no stamp fails)
* ``file_count``  - the path's folder holds exactly ``files_per_folder`` listed files

Line statistics are one partial aggregation per file, so a very large file is
reduced before the shuffle; the per-file tables that are joined afterwards have
one row per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import comma_fields, field, trailing_stamp
from sluice.sources.text import match_files, read_text_lines

CHECKS = ["exists", "header", "min_records", "fresh", "file_count"]


def folder_of(path: Column) -> Column:
    return F.regexp_replace(path, "/[^/]*$", "")


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """``path, n_lines, data_lines, first_line, max_stamp`` from ``path, line_no, line`` rows."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line_no") != 1).alias("data_lines"),
        F.min_by("line", "line_no").alias("first_line"),
        F.max(trailing_stamp(F.col("line"))).alias("max_stamp"),
    )


def state_stamps(state_lines: DataFrame) -> DataFrame:
    """``source, state_stamp``: the stamp of the last state line naming each source."""
    src = field(comma_fields(F.col("line")), 0)
    return (state_lines.select(src.alias("source"), "line_no", trailing_stamp(F.col("line")).alias("st"))
            .groupBy("source").agg(F.max_by("st", "line_no").alias("state_stamp")))


def positioned_line_stats(lines: DataFrame) -> DataFrame:
    """The same per-file statistics for lines read from files (``path, position, line``)."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.greatest(F.count(F.lit(1)) - 1, F.lit(0)).alias("data_lines"),
        F.min_by("line", "position").alias("first_line"),
        F.max(trailing_stamp(F.col("line"))).alias("max_stamp"),
    )


def check_files(expected: DataFrame, listing: DataFrame, lines: DataFrame | None, header: str,
                source: str | Column, state: DataFrame | None = None, min_lines: int = 2,
                files_per_folder: int = 1, stats: DataFrame | None = None) -> DataFrame:
    """One row per expected path with a boolean column per check, plus ``data_lines`` (lines
    after line 1) so load counts need no second pass over the lines.

    ``source`` names the deliveries' source; for one source its state stamp is
    a single value read once (the state has one row per source). A column
    (for example derived from the path) checks files of many sources at once
    through an equi-join with the per-source state.
    """
    listed = listing.select("path", F.lit(True).alias("listed"))
    per_folder = listing.groupBy(folder_of(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("files_in_folder"))
    if stats is None:
        stats = line_stats_per_file(lines)  # one row per file before anything is joined
    files = (expected.select("path").distinct()
             .join(listed, "path", "left")
             .join(stats, "path", "left")
             .withColumn("folder", folder_of(F.col("path")))
             .join(per_folder, "folder", "left"))
    if isinstance(source, str) or state is None:
        stamp = None
        if state is not None:
            row = state.where(F.col("source") == source).select("state_stamp").first()
            stamp = row[0] if row else None
        files = files.withColumn("state_stamp", F.lit(stamp).cast("decimal(38,0)"))
    else:
        files = files.withColumn("source", source).join(state.select("source", "state_stamp"), "source", "left")
    exists = F.coalesce(F.col("listed"), F.lit(False))
    fresh = F.col("max_stamp").isNotNull() & (
        F.col("state_stamp").isNull() | (F.col("max_stamp") > F.col("state_stamp")))
    return files.select(
        "path",
        exists.alias("exists"),
        (exists & F.coalesce(F.col("first_line") == F.lit(header), F.lit(False))).alias("header"),
        (exists & (F.coalesce(F.col("n_lines"), F.lit(0)) >= min_lines)).alias("min_records"),
        (exists & F.coalesce(fresh, F.lit(False))).alias("fresh"),
        (exists & (F.coalesce(F.col("files_in_folder"), F.lit(0)) == files_per_folder)).alias("file_count"),
        F.coalesce(F.when(exists, F.col("data_lines")), F.lit(0)).alias("data_lines"),
    )


def verdict_rows(checked: DataFrame) -> DataFrame:
    """``path, check, passed``: one row per path and check."""
    return checked.unpivot(["path"], CHECKS, "check", "passed")


def all_passed() -> Column:
    ok = F.lit(True)
    for c in CHECKS:
        ok = ok & F.col(c)
    return ok


def passing_paths(checked: DataFrame) -> DataFrame:
    """Paths that pass every check (the gate: nothing else is loaded)."""
    return checked.where(all_passed()).select("path")


def failing_checks(checked: DataFrame) -> DataFrame:
    """``path, failed``: the failed check names joined by ', ', for files that fail any."""
    names = F.array_compact(F.array(*[F.when(~F.col(c), F.lit(c)) for c in CHECKS]))
    return checked.select("path", F.array_join(names, ", ").alias("failed")).where(F.col("failed") != "")


class DeliveryRejected(RuntimeError):
    pass


def validation_gate(verdicts: DataFrame) -> None:
    """Stop before any write when any check of any file failed (all-or-nothing deliveries).

    Only the failure count and a handful of examples reach the driver.
    """
    failed = verdicts.where(~F.col("passed"))
    examples = [f"{r.path}: {r.check}" for r in failed.limit(5).collect()]
    if examples:
        raise DeliveryRejected(f"{failed.count()} failed checks, e.g. {examples}")


def check_folder(spark, glob: str, header: str, source: str | Column, state: DataFrame | None = None,
                 also_expected: tuple[str, ...] = (), min_lines: int = 2, files_per_folder: int = 1) -> DataFrame:
    """The checks for the files of a landing folder, read directly: the listing comes from the
    file system (empty files included) and every file is read once as text."""
    listing = match_files(spark, glob).select("path")
    extra = spark.createDataFrame([(p,) for p in also_expected], "path string")
    stats = positioned_line_stats(read_text_lines(spark, glob))
    return check_files(listing.unionByName(extra), listing, None, header, source, state, min_lines,
                       files_per_folder, stats=stats)
