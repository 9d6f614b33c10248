"""Operators stay exact when one key holds a third of the rows (checked against plain Python)."""

import random
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import sessions
from sluice.operators.relational import compare_by_key, except_distinct, keyed_join, upsert

SCHEMA = "k string, v string"


def _data(seed, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(200)}"
        rows.append((key, f"v{rng.randrange(40)}"))
    return rows


def test_hot_key_upsert_diff_and_compare(spark):
    left_rows, right_rows = _data(1), _data(2, 900)
    left = spark.createDataFrame(left_rows, SCHEMA)
    right = spark.createDataFrame(right_rows, SCHEMA)

    got = Counter(tuple(r) for r in upsert(left, right, "k").collect())
    right_keys = {k for k, _ in right_rows}
    assert got == Counter(right_rows) + Counter(r for r in left_rows if r[0] not in right_keys)

    got = {tuple(r) for r in except_distinct(right, left).collect()}
    assert got == set(right_rows) - set(left_rows)

    status = {r.k: r.status for r in compare_by_key(left, right, "k").collect()}
    lc, rc = Counter(left_rows), Counter(right_rows)
    for key in {k for k, _ in left_rows} | right_keys:
        lb = Counter({r: c for r, c in lc.items() if r[0] == key})
        rb = Counter({r: c for r, c in rc.items() if r[0] == key})
        want = "left_only" if not rb else "right_only" if not lb else "same" if lb == rb else "changed"
        assert status[key] == want


def test_hot_key_full_join_counts(spark):
    left_rows, right_rows = _data(3, 600), _data(4, 300)
    left = spark.createDataFrame(left_rows, SCHEMA)
    right = spark.createDataFrame(right_rows, SCHEMA)
    lk, rk = Counter(k for k, _ in left_rows), Counter(k for k, _ in right_rows)
    want = sum(lk[k] * rk[k] for k in lk if k in rk) + sum(c for k, c in lk.items() if k not in rk) \
        + sum(c for k, c in rk.items() if k not in lk)
    assert keyed_join(left, right, "k", "full").count() == want
    assert keyed_join(left, right, "k", "full").where(F.col("l_k").isNull()).count() == \
        sum(c for k, c in rk.items() if k not in lk)


def test_session_tasks_grow_in_number_with_the_input(spark):
    events = lambda splits: spark.range(0, 4000, 1, splits).select(
        F.concat(F.lit("u"), F.col("id") % 50).alias("user"), F.timestamp_seconds(F.col("id") * 7).alias("at"))
    few, many = (sessions.sessionize(events(n), "user", "at") for n in (1, 4))
    assert many.rdd.getNumPartitions() == 4 * few.rdd.getNumPartitions() == 4 * sessions.PARTS
    assert sorted(many.collect()) == sorted(few.collect())
