"""Named input tables stored as Parquet below a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.tables import write_table


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``); column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_query(spark: SparkSession, sql: str) -> DataFrame:
    """A warehouse scan given as SQL (``SELECT *``, a column list or a filter); Catalyst prunes and pushes down."""
    return spark.sql(sql)


def load_ndjson(spark: SparkSession, path: str, target: str, mode: str = "append") -> DataFrame:
    """Load newline-delimited JSON with an inferred schema into a table (append or replace)."""
    df = spark.read.json(path)
    write_table(df, target, mode)
    return df
