"""Access to a snapshot: a folder that stores each table of a deployment as `<table>.parquet`.

The folder can be an export or the live output of the load jobs. Reports read it directly. Jobs
that write run against scratch copies, so the snapshot is never modified.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstrata import schemas
from tripstrata.plans.checkpoints import JobPositions
from tripstrata.scratch import create_scratch_folder
from tripstrata.sources.folders import Folder
from tripstrata.sources.layers import LAYERS, Layers, open_parquet_layer, get_table_path
from tripstrata.sources.log import ParquetLog
from tripstrata.sources.tables import ParquetTable

TABLES = {
    "trip_files": schemas.TRIP_FILE,
    "trip_log": schemas.LOG,
    "recreated_log": schemas.LOG,
    "bronze_trips": schemas.BRONZE,
    "silver_trips": schemas.SILVER,
    "gold_days": schemas.GOLD,
    "load_checkpoints": schemas.CHECKPOINTS,
    "lake_bronze": schemas.LAKE_BRONZE,
    "lake_silver": schemas.LAKE_SILVER,
}


class Snapshot:
    """Read-only access to the tables in a snapshot folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the table's path, which can be a single Parquet file or a folder."""
        return get_table_path(self.folder, table)

    def read(self, table: str) -> DataFrame:
        """Read a table's current rows with its declared schema; silver also has `trip_date`."""
        path = self.path(table)
        if not Folder(self.spark, path).exists():
            raise FileNotFoundError(f"The snapshot has no table at {path}.")
        table_classes = {spec.table: spec.in_folder for spec in LAYERS.values()}
        return table_classes.get(table, ParquetTable)(
            self.spark, path, TABLES[table]
        ).read()

    def positions(self) -> JobPositions:
        """Return the jobs' checkpointed positions."""
        return JobPositions(self.read("load_checkpoints"))

    def log(self, table: str = "trip_log") -> ParquetLog:
        """Open an exported message log."""
        return ParquetLog(self.spark, self.path(table))

    def copy(self, layer: str) -> ParquetTable:
        """Create a writable scratch copy of the bronze, silver, gold or checkpoints table."""
        base_path = self.path(LAYERS[layer].table)
        return open_parquet_layer(
            self.spark, layer, f"{create_scratch_folder(self.spark)}/{layer}", base_path
        )

    def copy_layers(self) -> Layers:
        """Create writable scratch copies of all four layers."""
        return Layers(**{layer: self.copy(layer) for layer in LAYERS})
