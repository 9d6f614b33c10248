"""Avro container output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sluice.sources.avro import AVRO, avro_schema_json


def write_avro(df: DataFrame, path: str, schema: T.StructType | None = None,
               mode: str = "errorifexists") -> None:
    writer = df.write.format(AVRO).mode(mode)
    if schema is not None:
        writer = writer.option("avroSchema", avro_schema_json(schema))
    writer.save(path)
