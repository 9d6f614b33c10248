"""Several registries kept current in one run, each with its own versioned snapshot and table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.snapshots import SnapshotStore
from sluice.plans.sites import SITE_SCHEMA, extract, sync_snapshot
from sluice.session import run_folder
from sluice.sinks.tables import write_table
from sluice.sources.tables import read_table


@dataclass(frozen=True)
class EntityConfig:
    """One synced entity: its record schema, primary key, and the further columns of its table
    (None: all columns)."""

    name: str
    schema: T.StructType
    key: str
    output: tuple[str, ...] | None = None

    def table_rows(self, snapshot: DataFrame) -> DataFrame:
        return snapshot if self.output is None else snapshot.select(self.key, *self.output)


def sync_entities(spark: SparkSession, store_root: str, entities: list[EntityConfig],
                  incoming: dict[str, DataFrame], table_root: str | None = None) -> dict[str, SnapshotStore]:
    """Per entity: create an empty snapshot where there is none, upsert its incoming rows, commit
    the result as a new version and refresh its table. Returns the stores by entity name."""
    stores = {}
    for entity in entities:
        store = stores[entity.name] = SnapshotStore(spark, f"{store_root}/{entity.name}", entity.schema)
        if entity.name in incoming:
            sync_snapshot(store, incoming[entity.name], entity.key)
        else:
            store.bootstrap()
        if table_root:
            write_table(entity.table_rows(store.read()), f"{table_root}/{entity.name}", mode="overwrite")
    return stores


def run_cdc_sync(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[list[EntityConfig], dict[str, SnapshotStore]]:
    """Sync providers, sites and facilities below ``out_dir`` (``store/`` and ``tables/``).

    Stores without a version start from the stored tables; facilities have none yet.
    """
    stored = {"provider": read_table(spark, data_dir, "md_provider"), "site": extract(spark, data_dir, 0)}
    incoming = {"provider": read_table(spark, data_dir, "md_provider_update"), "site": extract(spark, data_dir, 1),
                "facility": read_table(spark, data_dir, "md_facility")}
    entities = [
        EntityConfig("provider", stored["provider"].schema, "ProviderID", ("FirstName", "LastName", "NPI", "LastUpdated")),
        EntityConfig("site", SITE_SCHEMA, "site_id", ("entity_id", "name", "in_use", "last_updated")),
        EntityConfig("facility", incoming["facility"].schema, "FacilityID", ("Code", "Archived", "LastUpdated")),
    ]
    for entity in entities:
        store = SnapshotStore(spark, f"{out_dir}/store/{entity.name}", entity.schema)
        if entity.name in stored and store.current_path() is None:
            store.commit(stored[entity.name])
    return entities, sync_entities(spark, f"{out_dir}/store", entities, incoming, f"{out_dir}/tables")


def cdc_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row of each new snapshot: entity, key, and the table's columns as a text map."""
    entities, stores = run_cdc_sync(spark, data_dir, run_folder(spark, "cdc_sync"))

    def rows(entity: EntityConfig) -> DataFrame:
        fields = [x for c in (entity.key, *entity.output) for x in (F.lit(c), F.col(c))]
        return stores[entity.name].read().select(F.lit(entity.name).alias("entity"),
                                                 F.col(entity.key).alias("primary_key"), F.create_map(*fields).alias("record"))

    return reduce(DataFrame.unionByName, map(rows, entities))


# What the job returns, as a DuckDB statement.

def _synced_sql(entity: str, stored: str | None, incoming: str, key: str, columns: tuple[str, ...]) -> str:
    record = ", ".join(f"'{c}': {c}" for c in (key, *columns))
    shape = f"SELECT '{entity}' AS entity, {key} AS primary_key, MAP {{{record}}} AS record FROM"
    new = f"{shape} ({incoming})"
    return new if stored is None else (
        f"{new} UNION ALL {shape} ({stored}) s WHERE NOT EXISTS "
        f"(SELECT 1 FROM ({incoming}) i WHERE i.{key} IS NOT DISTINCT FROM s.{key})")


CDC_SYNC_SQL = " UNION ALL ".join([
    _synced_sql("provider", "FROM md_provider", "FROM md_provider_update", "ProviderID",
                ("FirstName", "LastName", "NPI", "LastUpdated")),
    _synced_sql("site", "FROM site_extracts WHERE extract_no = 0", "FROM site_extracts WHERE extract_no = 1", "site_id",
                ("entity_id", "name", "in_use", "last_updated")),
    _synced_sql("facility", None, "FROM md_facility", "FacilityID", ("Code", "Archived", "LastUpdated")),
])
