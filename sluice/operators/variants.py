"""Loose JSON records checked against a declared shape and typed, as Spark expressions.

A shape is a dict of field name to kind: ``"string"``, ``"boolean"``, ``"bigint"``, ``"double"``,
``"date"`` (``yyyy-mm-dd`` text), ``"strings"`` (a list), a tuple of allowed strings, a dict (a nested
record) or ``[dict]`` (a list of records). Names are matched whatever their case. Records are held
as variants, which keep the JSON type of every value, so nothing has to be known about them before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL.*|DOUBLE",
    "date": "STRING",
    "strings": "ARRAY<(STRING|VOID)>",
}


def _fields(record: Column) -> Column:
    """``key``, ``name`` (the key in lower case) and ``value`` of a variant that is an object, else null."""
    return F.transform(F.map_entries(F.try_variant_get(record, "$", "map<string,variant>")),
                       lambda field: F.struct(field["key"].alias("key"), F.lower(field["key"]).alias("name"), field["value"].alias("value")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _first(texts: Column) -> Column:
    return F.get(F.filter(texts, lambda text: text.isNotNull()), F.lit(0))


def _value_problem(value: Column, kind, where: str) -> Column:
    bad = F.lit(f"bad value for {where}")
    if isinstance(kind, dict):
        return first_problem(value, kind, f"{where}.")
    if isinstance(kind, list):
        records = F.try_variant_get(value, "$", "array<variant>")
        problems = F.transform(records, lambda one: F.when(~_is_null(one), first_problem(one, kind[0], f"{where}[].")))
        return F.when(records.isNull(), bad).otherwise(_first(problems))
    if isinstance(kind, tuple):
        fits = F.schema_of_variant(value).eqNullSafe("STRING") & F.try_variant_get(value, "$", "string").isin(*kind)
    else:
        fits = F.schema_of_variant(value).rlike(f"^({JSON_TYPES[kind]})$")
    if kind == "date":
        text = F.try_variant_get(value, "$", "string")
        fits = fits & text.rlike(r"^\d{4}-\d{2}-\d{2}$") & text.try_cast("date").isNotNull()
    return F.when(~fits, bad)


def _is_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def first_problem(record: Column, shape: dict, where: str = "") -> Column:
    """Why a variant doesn't fit ``shape``: an unknown field or a value of the wrong type, at any depth; else null.

    Absent and null fields fit. Of several problems the first by field name is given.
    """
    def problem(field: Column) -> Column:
        name = field["name"]
        found = F.when(_is_null(field["value"]) & name.isin(*[n.lower() for n in shape]), F.lit(None).cast("string"))
        for declared, kind in shape.items():
            found = found.when(name == declared.lower(), _value_problem(field["value"], kind, f"{where}{declared}"))
        return found.otherwise(F.concat(F.lit(f"unknown field {where}"), field["key"]))

    return _once(_fields(record), lambda fields: F.when(fields.isNull(), F.lit(f"{where or 'item '}is not an object"))
                 .otherwise(_first(F.transform(fields, problem))))


def typed_value(value: Column, data_type: T.DataType) -> Column:
    """A variant that fits its shape as a value of ``data_type``.

    If two names of a record differ in case alone, the last that isn't null counts, in order of their names.
    """
    if isinstance(data_type, T.StructType):
        def record(fields: Column) -> Column:
            held = lambda name: F.try_element_at(F.filter(fields, lambda field: field["name"] == name.lower()), F.lit(-1))["value"]
            return F.when(fields.isNotNull(), F.struct(*[typed_value(held(f.name), f.dataType).alias(f.name) for f in data_type]))

        return _once(F.filter(_fields(value), lambda field: ~_is_null(field["value"])), record)
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StructType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda one: typed_value(one, data_type.elementType))
    return F.try_variant_get(value, "$", data_type.simpleString())
