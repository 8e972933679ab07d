"""Resolve a command's arguments into a SparkSession, tables and logs."""

from argparse import Namespace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripstrata.session import SETTINGS_PREFIX, build_session, get_settings
from tripstrata.sources.database import Database
from tripstrata.sources.kafka import KafkaLog
from tripstrata.sources.layers import (
    LAYERS,
    Layers,
    open_database_layer,
    open_parquet_layer,
    get_table_path,
)
from tripstrata.sources.log import Log, ParquetLog
from tripstrata.sources.tables import Table

_DATABASE_PREFIX = "db:"
_KAFKA_PREFIX = "kafka://"


class CommandContext:
    """Parsed arguments and resources for a command. The SparkSession is created lazily."""

    def __init__(self, args: Namespace, spark: SparkSession | None = None):
        self.args = args
        self._spark = spark

    @cached_property
    def spark(self) -> SparkSession:
        """The provided SparkSession, or a new one built from the arguments."""
        app_name = f"tripstrata {self.args.command}"
        return self._spark or build_session(
            app_name, self.args.master, dict(self.args.conf)
        )

    @cached_property
    def database(self) -> Database:
        """The database configured by the session's JDBC settings."""
        database = Database.configured(self.spark)
        if database is None:
            raise SystemExit(f"Set {SETTINGS_PREFIX}.jdbc.url to use a database.")
        return database

    def table(self, layer: str) -> Table:
        """Open a layer's table at its explicit location, or under the root by default."""
        location = getattr(self.args, layer) or self._under_root(layer)
        if location.startswith(_DATABASE_PREFIX):
            return open_database_layer(
                self.database, layer, location.removeprefix(_DATABASE_PREFIX)
            )
        return open_parquet_layer(self.spark, layer, location)

    def tables(self, *layers: str) -> list[Table]:
        """Open the tables for the given layers."""
        return [self.table(layer) for layer in layers]

    def layers(self) -> Layers:
        """Open the tables for all four layers."""
        return Layers(**{layer: self.table(layer) for layer in LAYERS})

    def log(self, batch_limit: int | None = None) -> Log:
        """Open the log. `batch_limit` caps the Kafka records or Parquet files per micro-batch."""
        if self.args.log.startswith(_KAFKA_PREFIX):
            broker_config = {
                "bootstrap.servers": self.args.log.removeprefix(_KAFKA_PREFIX)
            }
            limit_options = (
                {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
            )
            return KafkaLog(
                self.spark,
                get_settings(self.spark, "kafka") | broker_config,
                **limit_options,
            )
        return ParquetLog(
            self.spark, self.args.log, **build_file_limit_options(batch_limit)
        )

    def deliver(self, result_df: DataFrame) -> None:
        """Write the result as Parquet if `--output` is set, otherwise print its first rows."""
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(self.args.show, truncate=False)

    def _under_root(self, layer: str) -> str:
        root = self.args.root
        table_name = LAYERS[layer].table
        if root is None:
            raise SystemExit(f"Say where the table lies, with --root or --{layer}.")
        return (
            root + table_name
            if root.startswith(_DATABASE_PREFIX)
            else get_table_path(root, table_name)
        )


def build_file_limit_options(batch_limit: int | None) -> dict[str, str]:
    """Return file source options that cap each micro-batch at `batch_limit` files."""
    return {"maxFilesPerTrigger": str(batch_limit)} if batch_limit else {}
