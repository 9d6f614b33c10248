"""Message payload decoding: strict UTF-8, JSON objects and JSON value types.

Payloads are parsed once into a ``VARIANT`` (binary JSON) and fields are read
from it with their JSON type, so a number and a string holding digits are told
apart without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def utf8_text(data: Column) -> Column:
    """The payload as text when its bytes are valid UTF-8, else null."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else (null text gives false).

    The parsers behind these functions stop after the first value, so the text is also
    parsed inside a list and as a field, where anything that follows it is an error.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & inside, F.lit(False))


def parse_object(text: Column) -> Column:
    """A VARIANT of the payload when it is a JSON object, else null."""
    return F.when(is_json_object(text), F.try_parse_json(text))


def json_type(v: Column, path: str) -> Column:
    """JSON type of the value at ``path``: STRING, BIGINT, DOUBLE, BOOLEAN, VOID (JSON null),
    OBJECT<...>, ARRAY<...>; null when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_field(v: Column, path: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: Column, path: str) -> Column:
    """The field as double when it is a JSON number, else null."""
    return F.when(json_type(v, path).rlike(NUMBER_TYPES), F.try_variant_get(v, path, "double"))


def quote_literals_column(c: Column, dtype) -> Column:
    """Booleans become 'true'/'false' and nulls in string or boolean fields become 'null', at any
    depth of a typed column (the schema is walked on the driver; rows stay in Spark)."""
    from pyspark.sql import types as T
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(F.when(c, F.lit("true")).when(~c, F.lit("false")), F.lit("null"))
    if isinstance(dtype, (T.StringType, T.NullType)):
        return F.coalesce(c.cast("string"), F.lit("null"))
    if isinstance(dtype, T.StructType):
        fields = [quote_literals_column(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: quote_literals_column(x, dtype.elementType))
    return c


def quote_literals_frame(df):
    """Every column of a typed frame with boolean and null literals quoted as text (see above)."""
    return df.select([quote_literals_column(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def prune_flagged(c: Column, dtype, flag: str = "isOv") -> Column:
    """Typed form of attribute pruning: in a record of attribute lists, keep only items whose
    ``flag`` is true, recursing into items whose ``value`` is itself a record of attribute lists.

    A list that is empty on input becomes null (so ``to_json`` leaves the key out); a list
    emptied by the filter stays []. The schema is walked on the driver; rows stay in Spark.
    """
    from pyspark.sql import types as T
    fields = []
    for f in dtype.fields:
        ftype = f.dataType
        if not (isinstance(ftype, T.ArrayType) and isinstance(ftype.elementType, T.StructType)):
            fields.append(F.lit(None).cast(ftype).alias(f.name))
            continue
        items = c[f.name]
        element = ftype.elementType
        kept = F.filter(items, _flag_is_true(flag))
        if "value" in element.names and isinstance(element["value"].dataType, T.StructType):
            kept = F.transform(kept, _prune_value(element["value"].dataType, flag))
        fields.append(F.when(F.size(items) > 0, kept).alias(f.name))
    return F.when(c.isNotNull(), F.struct(*fields))


def _flag_is_true(flag: str):
    # One-argument functions: Spark passes an element index to two-argument ones.
    def keep(x):
        return F.coalesce(x[flag], F.lit(False))
    return keep


def _prune_value(inner, flag: str):
    def prune(x):
        return x.withField("value", prune_flagged(x["value"], inner, flag))
    return prune
