"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as unordered bags."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import types as T


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _norm(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        if isinstance(value, dict):
            items = [value.get(f.name) for f in dtype.fields]
        else:
            items = list(value)
        return tuple(_norm(v, f.dataType) for v, f in zip(items, dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.MapType):
        pairs = value.items() if isinstance(value, dict) else value
        return tuple(sorted(((_norm(k, dtype.keyType), _norm(v, dtype.valueType)) for k, v in pairs),
                            key=repr))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, dt.datetime):
            if value.tzinfo is not None:
                value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return value.isoformat(sep=" ")
        return str(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, T.BinaryType):
        return bytes(value)
    return value


def spark_bag(df) -> Counter:
    fields = df.schema.fields
    return Counter(tuple(_norm(r[i], f.dataType) for i, f in enumerate(fields)) for r in df.collect())


def duck_bag(con, sql: str, schema: T.StructType) -> Counter:
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v, f.dataType) for v, f in zip(r, schema.fields)) for r in rows)


def assert_same_bag(df, con, sql: str, show: int = 5) -> int:
    got = spark_bag(df)
    want = duck_bag(con, sql, df.schema)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(f"spark has {sum(got.values())} rows, oracle {sum(want.values())};\n"
                             f"only in spark: {extra}\nonly in oracle: {missing}")
    return sum(got.values())
