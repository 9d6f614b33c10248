"""Avro container files under a declared record schema."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The built-in Avro data source, addressed by class so no short-name registration is needed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {
    T.StringType: "string", T.LongType: "long", T.IntegerType: "int", T.DoubleType: "double",
    T.FloatType: "float", T.BooleanType: "boolean", T.BinaryType: "bytes",
}


def avro_schema_json(schema: T.StructType, name: str = "record", namespace: str = "sluice") -> str:
    """Avro record schema for a flat StructType; nullable fields become ``["null", type]``."""
    fields = []
    for f in schema.fields:
        base = _AVRO_TYPES.get(type(f.dataType))
        if base is None:
            raise TypeError(f"no Avro mapping for {f.name}: {f.dataType.simpleString()}")
        fields.append({"name": f.name, "type": ["null", base] if f.nullable else base,
                       **({"default": None} if f.nullable else {})})
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


def read_avro(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Avro files with the given reader schema."""
    return (spark.read.format(AVRO).option("avroSchema", avro_schema_json(schema))
            .load(path))
