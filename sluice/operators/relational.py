"""Keyed joins, set operations and per-key choices.

Keys compare null-safely (a null key matches only a null key) and as exact
text. Every operator here is written so that a hot key - one key holding a
large share of the rows - is either pre-aggregated before the shuffle or split
by adaptive execution's skew handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def keyed_join(left: DataFrame, right: DataFrame, key: str, how: str,
               left_prefix: str = "l_", right_prefix: str = "r_") -> DataFrame:
    """Join on one key with null-safe equality; every column comes out prefixed by its side.

    ``full`` is planned as a left outer join plus the unmatched right rows (a
    left anti join the other way). Both pieces are joins that adaptive
    execution can split when one key is hot, which a single full outer join
    cannot; the right side's shuffle is reused between them.
    """
    lk, rk = f"{left_prefix}{key}", f"{right_prefix}{key}"
    lp, rp = _prefixed(left, left_prefix), _prefixed(right, right_prefix)
    cond = lp[lk].eqNullSafe(rp[rk])
    if how in ("inner", "left"):
        return lp.join(rp, cond, how)
    if how == "full":
        matched = lp.join(rp, cond, "left")
        unmatched = rp.join(lp.select(lk), rp[rk].eqNullSafe(lp[lk]), "left_anti")
        return matched.unionByName(unmatched, allowMissingColumns=True)
    raise ValueError(f"unsupported join {how!r}")


def latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` (a partial aggregate, so a hot key
    is reduced on each executor before the shuffle)."""
    cols = df.columns
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_by)).alias("_row")).select("_row.*")


def upsert(stored: DataFrame, incoming: DataFrame, key: str, order_by: str | None = None) -> DataFrame:
    """Every incoming row once, plus every stored row whose key no incoming row has.

    The incoming row replaces the whole stored row; there are no deletes and no
    timestamp comparison. Re-applying the same incoming rows changes nothing.
    With ``order_by``, incoming rows are first reduced to the latest per key.
    """
    incoming = incoming.select(stored.columns)
    if order_by is not None:
        incoming = latest_per_key(incoming, key, order_by)
    kept = stored.join(incoming.select(F.col(key).alias("_k")),
                       stored[key].eqNullSafe(F.col("_k")), "left_anti")
    return kept.unionByName(incoming)


def except_distinct(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Distinct rows of ``current`` equal (null-safe, by name) to no row of ``previous``."""
    cols = current.columns
    tagged = union_all(current.select(*cols, F.lit(True).alias("_cur")),
                       previous.select(*cols, F.lit(False).alias("_cur")))
    return except_distinct_sides(tagged, F.col("_cur"), cols)


def except_distinct_sides(rows: DataFrame, is_current: Column, cols: list[str]) -> DataFrame:
    """The same set difference for one frame holding both sides (``is_current`` tells them apart).

    One aggregation keyed by a SHA-256 digest of the row's JSON text (which
    tells null from '' and from the text 'null'): a single shuffle, with
    repeated rows combined before it, and previous rows cross the network as
    digests only. Both sides usually come from one scan of one table.
    """
    tagged = rows.select(F.sha2(F.to_json(F.struct(*cols)), 256).alias("_digest"),
                         is_current.alias("_is_cur"), F.struct(*cols).alias("_row"))
    flags = tagged.groupBy("_digest").agg(
        F.bool_or("_is_cur").alias("_in_cur"), F.bool_or(~F.col("_is_cur")).alias("_in_prev"),
        F.first(F.when(F.col("_is_cur"), F.col("_row")), ignorenulls=True).alias("_row"))
    return flags.where(F.col("_in_cur") & ~F.col("_in_prev")).select("_row.*")


def compare_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Per distinct key: ``same``, ``changed``, ``left_only`` or ``right_only``."""
    cols = left.columns
    signed = union_all(left.select(*cols, F.lit(True).alias("_left")),
                       right.select(*cols, F.lit(False).alias("_left")))
    return compare_sides(signed, F.col("_left"), key, cols)


def compare_sides(rows: DataFrame, is_left: Column, key: str, cols: list[str]) -> DataFrame:
    """Per distinct key of a frame holding both sides: ``same`` when both sides hold the same
    bag of rows, ``changed`` when the bags differ, else ``left_only`` / ``right_only``.

    Rows are counted per (key, row digest) with +1 for the left and -1 for the
    right, then rolled up per key; both steps aggregate before shuffling, so a
    hot key costs no more than its distinct rows. Only the key and a SHA-256
    digest of the row (its JSON text, which tells null from '' and the text
    'null') cross the network, not the whole row.
    """
    digest = F.sha2(F.to_json(F.struct(*cols)), 256)
    per_row = rows.select(key, digest.alias("_row"), is_left.alias("_is_left")).groupBy(key, "_row").agg(
        F.sum(F.when(F.col("_is_left"), F.lit(1)).otherwise(F.lit(-1))).alias("_diff"),
        F.bool_or("_is_left").alias("_l"),
        F.bool_or(~F.col("_is_left")).alias("_r"))
    per_key = per_row.groupBy(key).agg(
        F.bool_or(F.col("_diff") != 0).alias("_differs"),
        F.bool_or("_l").alias("_l"), F.bool_or("_r").alias("_r"))
    status = (F.when(~F.col("_r"), "left_only")
               .when(~F.col("_l"), "right_only")
               .when(F.col("_differs"), "changed")
               .otherwise("same"))
    return per_key.select(key, status.alias("status"))


def least_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One repeatable row per key: the least row comparing columns in order, nulls lowest.

    ``min`` over a struct compares field by field (text by code point, null
    first) and is a partial aggregate, so a hot key is reduced before the shuffle.
    """
    cols = df.columns
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_row")).select("_row.*")


def unpivot_text(df: DataFrame, ids: list[str], name_col: str = "column_name",
                 value_col: str = "value") -> DataFrame:
    """One (id..., column name, value as text) row per non-id column, in record order."""
    values = [c for c in df.columns if c not in ids]
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in values])
    return cast.unpivot(ids, values, name_col, value_col)


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (an unordered LIMIT), as an input cap for trial runs."""
    return df.limit(n)


def cogroup(left: DataFrame, right: DataFrame, key: str, value: str = "value", part_rows: int = 100_000) -> DataFrame:
    """Per key, the sorted list of left values and the sorted list of right values (either may be empty).

    A key with more than ``part_rows`` values is cut into numbered parts of about that size, each a row
    with lists of its own, so that no row and no task holds a hot key whole; every value stands in one part.
    Other keys have the one ``part`` 0. Null values are left out, but their key has a row.
    Equal values are counted before they are shuffled.
    """
    tagged = union_all(left.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_left")),
                       right.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(False).alias("_left")))
    counted = tagged.groupBy("_k", "_v", "_left").agg(F.count(F.lit(1)).alias("_n"))
    hot = counted.groupBy("_k").agg(F.sum("_n").alias("_total")).where(F.col("_total") > part_rows).withColumnRenamed("_k", "_hot")
    sized = counted.join(hot, F.col("_k").eqNullSafe(F.col("_hot")), "left")
    chunks = sized.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / part_rows))))
    parts = F.coalesce(F.ceil(F.col("_total") / part_rows), F.lit(1))
    copies = F.least(F.lit(part_rows), F.col("_n") - F.col("_chunk") * part_rows).cast("int")
    repeated = F.when(F.col("_v").isNotNull(), F.array_repeat("_v", copies))
    listed = lambda side: F.sort_array(F.flatten(F.collect_list(F.when(side, repeated))))
    return chunks.groupBy(F.col("_k").alias(key), F.pmod(F.xxhash64("_v", "_left", "_chunk"), parts).cast("int").alias("part")).agg(
        listed(F.col("_left")).alias("left"), listed(~F.col("_left")).alias("right"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case-sensitive; null never matches)."""
    return df.where(F.col(column) == F.lit(value))


def stamp_run_id(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumn("run_id", F.lit(run_id))


def row_to_map(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row (or the listed columns) as a text-to-text map; null values stay null."""
    columns = columns or df.columns
    return F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator so later filters test the computed columns.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on a parsed field would parse the row again.
    Filters are not pushed below a generator; one row in gives one row out.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def line_stats(df: DataFrame, col: str = "line") -> DataFrame:
    """One row: lines, blank lines (empty after trimming spaces and control characters) and the
    count, sum, least, greatest and mean of line length in code points; one pass, partial."""
    length = F.length(col).cast("bigint")
    blank = F.regexp_replace(F.col(col), r"^[\x00-\x20]+|[\x00-\x20]+$", "") == ""
    return df.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        (F.sum(length) / F.count(F.lit(1))).cast("double").alias("mean_length"),
    )


def merge_side_row(df: DataFrame, side, columns: list[str] | None = None) -> Column:
    """The row (or ``columns``) as a text map merged with one side row: a key only in the side
    row gets the side value; a shared key keeps the row's value unless it is null.

    ``side`` is a dict or a one-row DataFrame (a singleton side input); the one
    row is read once and becomes literals, so no join is planned.
    """
    if isinstance(side, DataFrame):
        rows = side.limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"a side input must have exactly one row, got {len(rows)}")
        side = {k: (None if v is None else str(v)) for k, v in rows[0].asDict().items()}
    extra = F.create_map(*[x for k, v in side.items() for x in (F.lit(k), F.lit(v).cast("string"))])
    return F.map_zip_with(row_to_map(df, columns), extra, lambda k, v1, v2: F.coalesce(v1, v2))


def route_by_value(df: DataFrame, column: str, routes: list[str], columns: list[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``routes`` exactly, tagged with that route; others dropped.

    Writing the result with ``partitionBy("route")`` puts every route in its own
    table folder in one pass over the input.
    """
    return df.where(F.col(column).isin(routes)).select(F.col(column).alias("route"), *columns)


def advance_state(state: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The state table with the columns in ``updates`` replaced for the keys it names; other
    columns and other keys are kept. ``updates`` holds one row per key (a few sources), so the
    left join is a small one."""
    changed = [c for c in updates.columns if c != key]
    u = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in changed])
    joined = state.join(u, key, "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in changed else F.col(c)
                           for c in state.columns])
