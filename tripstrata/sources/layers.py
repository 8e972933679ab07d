"""The bronze, silver, gold and checkpoints tables used by the load pipeline."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripstrata import schemas
from tripstrata.sources.database import Database, DatabaseTable
from tripstrata.sources.tables import (
    DatePartitionedTable,
    ParquetTable,
    RawTable,
    Table,
)


class _LayerSpec(NamedTuple):
    table: str
    schema: StructType
    key: str
    in_folder: type[ParquetTable]


LAYERS = {
    "bronze": _LayerSpec("bronze_trips", schemas.BRONZE, "id", RawTable),
    "silver": _LayerSpec("silver_trips", schemas.SILVER, "id", DatePartitionedTable),
    "gold": _LayerSpec("gold_days", schemas.GOLD, "trip_date", ParquetTable),
    "checkpoints": _LayerSpec(
        "load_checkpoints", schemas.CHECKPOINTS, "commit_id", ParquetTable
    ),
}


def get_table_path(root: str, table: str) -> str:
    """Return a table's path under a deployment's root folder."""
    return f"{str(root).rstrip('/')}/{table}.parquet"


def open_parquet_layer(
    spark: SparkSession, layer: str, path: str, base: str | None = None
) -> ParquetTable:
    """Open the bronze, silver, gold or checkpoints table in a folder."""
    spec = LAYERS[layer]
    return spec.in_folder(spark, path, spec.schema, [spec.key], base)


def open_database_layer(database: Database, layer: str, name: str) -> DatabaseTable:
    """Open the bronze, silver, gold or checkpoints table in a database."""
    return database.table(name, LAYERS[layer].schema, [LAYERS[layer].key])


@dataclass(frozen=True)
class Layers:
    """The pipeline's tables: raw records, typed trips, daily aggregates and checkpoint history."""

    bronze: Table
    silver: Table
    gold: Table
    checkpoints: Table

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "Layers":
        """Open each layer in a subfolder, named so that `root` can be read as a snapshot."""
        paths = {
            layer: get_table_path(root, spec.table) for layer, spec in LAYERS.items()
        }
        return cls(
            **{
                layer: open_parquet_layer(spark, layer, path)
                for layer, path in paths.items()
            }
        )

    @classmethod
    def in_database(cls, database: Database, prefix: str = "") -> "Layers":
        """Open one database table per layer."""
        names = {layer: prefix + spec.table for layer, spec in LAYERS.items()}
        return cls(
            **{
                layer: open_database_layer(database, layer, names[layer])
                for layer in LAYERS
            }
        )
