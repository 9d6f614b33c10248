"""Bringing loose rows to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    pass


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows to records by name: absent fields are null, an unknown field is an error."""
    known = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise SchemaMismatch(f"fields not in the record schema: {unknown}")
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ])


def project_strings(df: DataFrame, keys: list[str], null_text: str | None = None) -> DataFrame:
    """The listed fields as text; ``null_text`` optionally spells out nulls."""
    cols = [F.col(k).cast("string") for k in keys]
    if null_text is not None:
        cols = [F.coalesce(c, F.lit(null_text)) for c in cols]
    return df.select([c.alias(k) for c, k in zip(cols, keys)])


def _convert(c: Column, src: T.DataType, dst: T.DataType, path: str, enums: dict) -> tuple[Column, Column]:
    """(converted value, is-bad flag) for one field, recursing into records and lists."""
    if isinstance(dst, T.StructType):
        if not isinstance(src, T.StructType):
            raise SchemaMismatch(f"{path} is not a record")
        by_name = {f.name.lower(): f for f in src.fields}
        wanted = {f.name.lower() for f in dst.fields}
        unknown = [f.name for f in src.fields if f.name.lower() not in wanted]
        if unknown:
            raise SchemaMismatch(f"unknown fields under {path or 'the row'}: {unknown}")
        values, bads = [], []
        for f in dst.fields:
            s = by_name.get(f.name.lower())
            if s is None:
                values.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            v, b = _convert(c[s.name], s.dataType, f.dataType, f"{path}{f.name}.", enums)
            values.append(v.alias(f.name))
            bads.append(b)
        bad = F.lit(False)
        for b in bads:
            bad = bad | b
        return F.when(c.isNotNull(), F.struct(*values)), F.coalesce(c.isNotNull() & bad, F.lit(False))
    if isinstance(dst, T.ArrayType):
        if not isinstance(src, T.ArrayType):
            raise SchemaMismatch(f"{path} is not a list")
        element = (lambda x: _convert(x, src.elementType, dst.elementType, f"{path}[].", enums)[0])
        bad_element = (lambda x: _convert(x, src.elementType, dst.elementType, f"{path}[].", enums)[1])
        return F.transform(c, element), F.coalesce(F.exists(c, bad_element), F.lit(False))
    if isinstance(dst, T.DateType) and isinstance(src, T.StringType):
        v = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    elif isinstance(dst, T.BooleanType) and isinstance(src, T.StringType):
        v = F.when(F.lower(c) == "true", F.lit(True)).when(F.lower(c) == "false", F.lit(False))
    else:
        v = c.try_cast(dst)
    allowed = enums.get(path.rstrip("."))
    bad = c.isNotNull() & v.isNull()
    if allowed is not None:
        bad = bad | (v.isNotNull() & ~v.isin(list(allowed)))
    return v, F.coalesce(bad, F.lit(False))


def conform_frame(df: DataFrame, schema: T.StructType, enums: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed rows from loosely typed ones: names matched case-insensitively, values converted to
    the declared types (ISO dates, booleans from true/false text), enums checked, recursing into
    records and lists. Returns (rows that fit, rows with a bad value). An unknown field is a
    schema error, raised before any row is read. ``enums`` maps a dotted field path to its values.
    """
    value, bad = _convert(F.struct(*[F.col(c) for c in df.columns]), df.schema, schema, "", enums or {})
    checked = df.select(value.alias("_row"), bad.alias("_bad"))
    return checked.where(~F.col("_bad")).select("_row.*"), df.where(bad)
