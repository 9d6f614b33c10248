"""Typed columns from JSON records by a nested spec: records and lists of records, renamed and converted inside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import strip_to_null

_JSON_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "long": "STRING"}
_TYPES = {"string": T.StringType(), "boolean": T.BooleanType(), "long": T.LongType()}


@dataclass(frozen=True)
class FieldSpec:
    """One declared field: its ``name``, and the dotted path ``source`` of the JSON value it comes from.

    ``kind`` is string, boolean, long (a whole number given as text, decimals cut off) or record,
    which has ``fields`` of its own. ``repeated`` fields are lists.
    """
    name: str
    source: str
    kind: str = "string"
    repeated: bool = False
    required: bool = False
    strip: bool = False
    fields: tuple[FieldSpec, ...] = ()

    @property
    def data_type(self) -> T.DataType:
        one = record_type(self.fields) if self.kind == "record" else _TYPES[self.kind]
        return T.ArrayType(one) if self.repeated else one


def record_type(specs: tuple[FieldSpec, ...]) -> T.StructType:
    """Names, types and required flags that ``specs`` declare."""
    return T.StructType([T.StructField(s.name, s.data_type, not s.required) for s in specs])


def _missing(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _whole_number(text: Column) -> Column:
    """Text as a whole number without its decimals, or null; plain digits keep all places."""
    digits = F.regexp_extract(text, r"^\s*([+-]?\d+)(\.\d*)?\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint")).otherwise(text.try_cast("double").try_cast("bigint"))


def _one(v: Column, spec: FieldSpec) -> tuple[Column, Column]:
    """Value of a single (not repeated) field and whether it fits."""
    if spec.kind == "record":
        values, fits = record_values(v, spec.fields)
        is_record = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
        return F.when(~_missing(v), F.struct(*values)), _missing(v) | (is_record & fits)
    text = F.try_variant_get(v, "$", "boolean" if spec.kind == "boolean" else "string")
    value = _whole_number(text) if spec.kind == "long" else strip_to_null(text) if spec.strip else text
    fits = F.schema_of_variant(v) == _JSON_TYPES[spec.kind]
    return value, _missing(v) | (fits & value.isNotNull() if spec.kind == "long" else fits)


def field_value(record: Column, spec: FieldSpec) -> tuple[Column, Column]:
    """Value of ``spec`` in a VARIANT ``record``, and whether the JSON there has the declared type."""
    v = F.try_variant_get(record, f"$.{spec.source}", "variant")
    if spec.repeated:
        items = F.try_variant_get(v, "$", "array<variant>")
        value = F.transform(items, lambda item: _one(item, spec)[0])
        fits = _missing(v) | (items.isNotNull() & F.forall(items, lambda item: _one(item, spec)[1]))
    else:
        value, fits = _one(v, spec)
    steps = spec.source.split(".")
    for k in range(1, len(steps)):
        outer = F.try_variant_get(record, "$." + ".".join(steps[:k]), "variant")
        fits = fits & (_missing(outer) | F.startswith(F.schema_of_variant(outer), F.lit("OBJECT")))
    return value, F.coalesce(fits & ~_missing(v) if spec.required else fits, F.lit(False))


def record_values(record: Column, specs: tuple[FieldSpec, ...]) -> tuple[list[Column], Column]:
    """The declared fields of a VARIANT ``record`` as named columns, and whether all of them fit."""
    values, fits = [], F.lit(True)
    for spec in specs:
        value, fit = field_value(record, spec)
        values.append(value.cast(spec.data_type).alias(spec.name))
        fits = fits & fit
    return values, fits


def misfits(record: Column, specs: tuple[FieldSpec, ...]) -> Column:
    """Names of the top fields that don't fit their declaration, comma-joined; empty if all do."""
    return F.concat_ws(",", *[F.when(~field_value(record, s)[1], F.lit(s.name)) for s in specs])
