"""Typed projection from a column spec: declared fields only, renamed, cleaned and converted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import strip_to_null

_TYPES = {"string": T.StringType(), "boolean": T.BooleanType(), "double": T.DoubleType(),
          "long": T.LongType(), "date": T.DateType(), "json": T.StringType()}


@dataclass(frozen=True)
class ColumnSpec:
    """One declared output column.

    ``kind`` is string, boolean, double, long, date or json. Booleans are true
    only for the text ``true`` in any case; longs go through double and
    truncate ("42.00" is 42); json renders maps, lists and records as text.
    """
    name: str
    source: str
    kind: str = "string"
    required: bool = False
    strip: bool = False
    description: str = ""

    def __post_init__(self):
        if self.kind not in _TYPES:
            raise ValueError(f"unknown kind {self.kind!r}")
        if self.required and self.strip:
            raise ValueError(f"{self.name}: a required column cannot be stripped to null")


def _convert(c: Column, spec: ColumnSpec) -> Column:
    if spec.strip:
        c = strip_to_null(c.cast("string"))
    if spec.kind == "boolean":
        return F.when(c.isNotNull(), F.lower(c.cast("string")) == "true")
    if spec.kind == "double":
        return c.cast("double")
    if spec.kind == "long":
        return c.cast("double").cast("long")
    if spec.kind == "date":
        return F.to_date(c)
    if spec.kind == "json":
        return F.to_json(c)
    return c.cast("string")


def project_by_spec(df: DataFrame, specs: list[ColumnSpec]) -> DataFrame:
    """One select: declared fields only, renamed and converted; a null required value is an error."""
    cols = []
    for s in specs:
        c = _convert(F.col(s.source), s)
        if s.required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required column {s.name} is null"))).otherwise(c)
        meta = {"comment": s.description} if s.description else {}
        cols.append(c.cast(_TYPES[s.kind]).alias(s.name, metadata=meta))
    return df.select(cols)


def typed_schema(specs: list[ColumnSpec]) -> T.StructType:
    """Names, types, required flags and descriptions of the target table."""
    return T.StructType([T.StructField(s.name, _TYPES[s.kind], not s.required,
                                       {"comment": s.description} if s.description else {})
                         for s in specs])


def create_typed_table(spark: SparkSession, table: str, specs: list[ColumnSpec]) -> None:
    """Create a catalog table whose columns carry the spec's types and comments, with the
    required columns listed in its properties."""
    if not specs:
        raise ValueError("a record with no columns cannot be written")
    cols = []
    for s in specs:
        ddl = f"`{s.name}` {_TYPES[s.kind].simpleString()}"
        if s.description:
            ddl += " COMMENT '" + s.description.replace("'", "\\'") + "'"
        cols.append(ddl)
    # File-source tables do not keep NOT NULL, so required columns are recorded as a table
    # property and enforced on every write by project_by_spec.
    required = ",".join(s.name for s in specs if s.required)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet "
              f"TBLPROPERTIES ('required_columns' = '{required}')")


def write_typed_table(spark: SparkSession, df: DataFrame, specs: list[ColumnSpec], target: str,
                      mode: str = "overwrite") -> None:
    """Convert rows by the spec and replace (or append to) the target's contents.

    A catalog target is created with typed, commented columns first; a folder
    target stores the same descriptions as column metadata in its files.
    """
    if not specs:
        raise ValueError("a record with no columns cannot be written")
    rows = project_by_spec(df, specs)
    if "/" in target or "://" in target:
        rows.write.mode(mode).parquet(target)
    else:
        create_typed_table(spark, target, specs)
        rows.write.insertInto(target, overwrite=(mode == "overwrite"))


def convert_strings(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns in place: ``double``; ``long`` through double (``"42.00"`` is 42);
    ``boolean`` true only for ``true`` in any case. Null stays null."""
    out = df
    for name, kind in types.items():
        out = out.withColumn(name, _convert(F.col(name), ColumnSpec(name, name, kind=kind)).cast(_TYPES[kind]))
    return out


def columns_to_json(df: DataFrame, cols: list[str]) -> DataFrame:
    """Render map, list and record columns as JSON text; null stays null."""
    out = df
    for name in cols:
        out = out.withColumn(name, F.when(F.col(name).isNotNull(), F.to_json(F.col(name))))
    return out
