"""Spec-driven mapping of flat source rows to nested entity records.

A spec says, for each target field, where its value comes from: a source
column copied as text (``Col``), a constant (``Const``; ``BLANK`` is ''), a
record of such fields (``Record``) or a list of records (``Items``). Specs are
plain Python data turned into one ``select`` on the driver, so mapping runs as
a projection inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str


@dataclass(frozen=True)
class Const:
    value: str | None


BLANK = Const("")


@dataclass(frozen=True)
class Record:
    fields: tuple


@dataclass(frozen=True)
class Items:
    items: tuple


def record(**fields) -> Record:
    return Record(tuple(fields.items()))


def to_column(spec) -> Column:
    if isinstance(spec, Col):
        return F.col(spec.name).cast("string")
    if isinstance(spec, Const):
        return F.lit(spec.value).cast("string")
    if isinstance(spec, Record):
        return F.struct(*[to_column(s).alias(n) for n, s in spec.fields])
    if isinstance(spec, Items):
        return F.array(*[to_column(s) for s in spec.items])
    raise TypeError(f"not a field spec: {spec!r}")


def map_fields(df: DataFrame, spec: dict) -> DataFrame:
    """Project ``df`` to the target shape: one output column per spec entry, in order."""
    return df.select([to_column(s).alias(name) for name, s in spec.items()])


def system_identifiers(*columns: str) -> Items:
    """(column label, value) items; an item stays when its value is null."""
    return Items(tuple(record(SystemIdentifierType=Const(c), SystemIdentifierValue=Col(c)) for c in columns))


def crosswalk(source_label: str, key: str) -> Record:
    """The record tying an entity back to its source system and key."""
    return record(type=Const(f"configuration/sources/{source_label}"), value=Col(key))


def ranked_list(columns: list[str], code_field: str, rank_field: str) -> Column:
    """Numbered code columns as (code, rank) items in rank order; rank is the column's number
    as text (gaps stay visible) and null codes are skipped."""
    items = F.array(*[F.struct(F.col(c).cast("string").alias(code_field), F.lit(str(i)).alias(rank_field))
                      for i, c in enumerate(columns, start=1)])
    return F.filter(items, lambda x: x[code_field].isNotNull())


def code_dimension(df: DataFrame, dimensions: dict[str, list[str]], source_label: str) -> DataFrame:
    """``dimension, code, crosswalks``: distinct non-null codes per dimension across its columns.

    One explode of (dimension, code) pairs feeds one distinct, which combines
    repeats on each executor before the shuffle. Codes compare as exact text.
    """
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(c).cast("string").alias("code"))
                      for dim, cols in dimensions.items() for c in cols])
    codes = df.select(F.inline(pairs)).where(F.col("code").isNotNull()).distinct()
    return codes.select("dimension", "code", F.struct(F.lit(f"configuration/sources/{source_label}").alias("type"),
                                                      F.col("code").alias("value")).alias("crosswalks"))
