"""Entity exports as rows of a typed table, by a nested column spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.nested import FieldSpec, misfits, record_type, record_values
from sluice.plans.messages import decode, delivered, unique_messages
from sluice.sinks.tables import write_table

_NAME = FieldSpec("name", "value", strip=True)
_IS_OVERRIDE = FieldSpec("is_override", "isOv", "boolean")

ENTITY_FIELDS = (
    FieldSpec("entity_id", "Id", required=True),
    FieldSpec("tags", "tags", repeated=True),
    FieldSpec("sources", "crosswalks", "record", repeated=True,
              fields=(FieldSpec("source", "type"), FieldSpec("source_key", "value", "long"))),
    FieldSpec("first_names", "attributes.FirstName", "record", repeated=True, fields=(_NAME, _IS_OVERRIDE)),
    FieldSpec("addresses", "attributes.Address", "record", repeated=True,
              fields=(_IS_OVERRIDE, FieldSpec("cities", "value.City", "record", repeated=True, fields=(_NAME,)))),
)


def typed_entities(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entity messages as typed rows, and the rejected ones with a ``reason``."""
    wrong = (F.when(F.col("text").isNull(), "payload is not valid UTF-8")
             .when(F.col("payload").isNull(), "payload is not a JSON object")
             .otherwise(F.concat(F.lit("missing or of another type: "), F.nullif(misfits(F.col("payload"), ENTITY_FIELDS), F.lit("")))))
    values, fits = record_values(F.col("payload"), ENTITY_FIELDS)
    good = decoded.where(F.col("payload").isNotNull() & fits).select("message_id", *values)
    bad = decoded.withColumn("reason", wrong).where("reason is not null").select("message_id", "publish_time", "data", "reason")
    return good, bad


def entity_exports_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row for each entity export that fits the declared fields."""
    return unique_messages(typed_entities(decode(delivered(spark, data_dir, "entities")))[0])


def run_entity_exports_typed(spark: SparkSession, data_dir: str, table: str, rejected: str) -> None:
    """Replace the typed table and the table of rejected messages.

    Parquet does not keep NOT NULL, so the columns' metadata say which ones are required.
    """
    good, bad = map(unique_messages, typed_entities(decode(delivered(spark, data_dir, "entities"))))
    schema = record_type((FieldSpec("message_id", "message_id", required=True), *ENTITY_FIELDS))
    write_table(good.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata={"required": not f.nullable}) for f in schema]),
                table, mode="overwrite")
    write_table(bad, rejected, mode="overwrite")
