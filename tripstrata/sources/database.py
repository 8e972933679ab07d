"""Tables in a relational database, read and written in parallel over JDBC."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripstrata.functions.numbers import nullify_non_finite
from tripstrata.schemas import DATE, DOUBLE, INT, LONG, STRING, TIME
from tripstrata.scratch import create_scratch_folder
from tripstrata.session import SETTINGS_PREFIX, is_local_mode, get_settings
from tripstrata.sources.tables import Wanted, conform_to_schema

_COLUMN_TYPES = {
    INT: "INTEGER",
    LONG: "BIGINT",
    DOUBLE: "DOUBLE PRECISION",
    STRING: "TEXT",
    DATE: "DATE",
    TIME: "TIMESTAMP",
}
_DERBY_COLUMN_TYPES = {**_COLUMN_TYPES, STRING: "CLOB"}
_JDBC_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "5000",
    "preferTimestampNTZ": "true",
}

# SQLSTATE codes that databases return for duplicate key violations.
_KEY_CONFLICT_SQL_STATES = ("23000", "23505")


class Database:
    """A JDBC database with a concurrent connection limit and options such as user and password."""

    def __init__(
        self, spark: SparkSession, url: str, connections: int | str = 8, **options: str
    ):
        self.spark = spark
        self.url = url
        self.connections = int(connections)
        self._options = options

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by `spark.tripstrata.jdbc.*`, or None if no URL is set."""
        options = get_settings(spark, "jdbc")
        return cls(spark, **options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database that only the driver JVM can access."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}.jdbc.url."
            )
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # A long insert may lock the whole table, so let other tasks wait without a timeout.
        system.setProperty("derby.locks.waitTimeout", "-1")
        scheme, _, path = create_scratch_folder(spark).partition(":")
        location = (
            f"{path}/database" if scheme == "file" else f"memory:{uuid.uuid4().hex}"
        )
        return cls(spark, f"jdbc:derby:{location};create=true")

    def read_table(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a whole table, optionally partitioned by the integer column `split_by`."""
        reader = self.spark.read.format("jdbc").options(**self._spark_options(name))
        if split_by:
            low, high = self._bounds(name, split_by)
            reader = reader.options(
                partitionColumn=split_by, lowerBound=low, upperBound=high
            )
        return _lowercase_columns(reader.load())

    def read_around(self, name: str, split_by: str, condition: str) -> DataFrame:
        """Read a whole table, distributing rows that match a SQL condition across all partitions.

        Each partition reads one `split_by` range of matching rows and one of non-matching rows.
        The `split_by` column must not contain nulls.
        """
        range_predicates = (
            self._slices(name, split_by, clause)
            for clause in (condition, f"NOT ({condition})")
        )
        predicates = [" OR ".join(pair) for pair in zip(*range_predicates)]
        options = {**_JDBC_OPTIONS, **self._options}
        return _lowercase_columns(
            self.spark.read.jdbc(
                self.url, name, predicates=predicates, properties=options
            )
        )

    def read_query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Push a SQL query down to the database and fetch only its result rows."""
        return self.read_table(f"({sql.strip().rstrip(';')}\n) answer", split_by)

    def write_table(self, rows: DataFrame, name: str, mode: str = "append") -> None:
        """Write rows with a Spark save mode. Each task commits its own transaction.

        NaN and infinities are written as null, since not every database supports them.
        """
        writer = nullify_non_finite(rows).write.format("jdbc").mode(mode)
        writer.options(**self._spark_options(name)).save()

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def table(
        self, name: str, schema: StructType, key: Sequence[str]
    ) -> "DatabaseTable":
        """Open a table, creating it with `key` as its primary key if it does not exist."""
        if not self.has_table(name):
            types = (
                _DERBY_COLUMN_TYPES
                if self.url.startswith("jdbc:derby:")
                else _COLUMN_TYPES
            )
            columns = ", ".join(
                f"{field.name} {types[field.dataType]}" for field in schema
            )
            self.execute(
                f"CREATE TABLE {name} ({columns}, PRIMARY KEY ({', '.join(key)}))"
            )
        return DatabaseTable(self, name, schema, key)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists. The name is unquoted and may be schema-qualified."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            schema, _, table = stored_name.rpartition(".")
            result_set = metadata.getTables(
                None, schema or connection.getSchema(), table, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table:
                    return True
            return False

    def _bounds(self, source: str, column: str) -> tuple[int, int]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {source}"
            )
            result_set.next()
            return result_set.getLong(1), result_set.getLong(2)

    def _slices(self, name: str, column: str, condition: str) -> list[str]:
        low, high = self._bounds(f"{name} WHERE {condition}", column)
        bounds = [
            low + (high - low + 1) * n // self.connections
            for n in range(1, self.connections)
        ]
        lower_clauses = ["", *(f" AND {column} >= {bound}" for bound in bounds)]
        upper_clauses = [*(f" AND {column} < {bound}" for bound in bounds), ""]
        return [
            f"(({condition}){lower}{upper})"
            for lower, upper in zip(lower_clauses, upper_clauses)
        ]

    def _connect(self) -> closing[Any]:
        if "driver" in self._options:
            # DriverManager cannot find drivers in jars submitted with the job on its own.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self._options["driver"])
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _spark_options(self, source: str) -> dict[str, str]:
        source_options = {
            "url": self.url,
            "dbtable": source,
            "numPartitions": str(self.connections),
        }
        return {**_JDBC_OPTIONS, **self._options, **source_options}


class DatabaseTable:
    """A `Table` implementation backed by a database table with a primary key."""

    def __init__(
        self, database: Database, name: str, schema: StructType, key: Sequence[str]
    ):
        self.database = database
        self.name = name
        self.schema = schema
        self.key = list(key)

    def read(self, read_filter: Wanted | None = None) -> DataFrame:
        """Read all rows, in parallel if the primary key includes a BIGINT column.

        The ID range in `read_filter`, usually the latest IDs, is distributed across all partitions.
        """
        id_column = next(
            (name for name in self.key if self.schema[name].dataType == LONG), None
        )
        if read_filter is None or id_column is None:
            return conform_to_schema(
                self.database.read_table(self.name, id_column), self.schema
            )
        condition = f"{id_column} > {read_filter.after_id}"
        if read_filter.last_id is not None:
            condition += f" AND {id_column} <= {read_filter.last_id}"
        return conform_to_schema(
            self.database.read_around(self.name, id_column, condition), self.schema
        )

    def append(self, rows: DataFrame) -> None:
        """Insert rows in parallel.

        If an executor is lost just after committing, the retried task violates the primary key.
        The input is then compared with the existing rows in its key range, and only the missing
        rows are inserted. A genuine key conflict also fails this second attempt.
        """
        rows = conform_to_schema(rows, self.schema)
        try:
            self.database.write_table(rows, self.name)
        except Py4JJavaError as error:
            if not _is_key_conflict(error):
                raise
            self.database.write_table(
                nullify_non_finite(rows).exceptAll(self._beside(rows)), self.name
            )

    def upsert(self, rows: DataFrame) -> None:
        """Stage rows in parallel, then upsert them atomically with a single MERGE."""
        columns = self.schema.names
        join_condition = " AND ".join(f"t.{name} = s.{name}" for name in self.key)
        updates = ", ".join(
            f"{name} = s.{name}" for name in columns if name not in self.key
        )
        values = ", ".join(f"s.{name}" for name in columns)
        with self._staged(rows, self.schema.names) as staging:
            self.database.execute(
                f"MERGE INTO {self.name} t USING {staging} s ON {join_condition} "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
            )

    def replace(self, rows: DataFrame) -> None:
        """Stage rows in parallel, then overwrite the table in one transaction."""
        columns = ", ".join(self.schema.names)
        with self._staged(rows, self.schema.names) as staging:
            self.database.execute(
                f"DELETE FROM {self.name}",
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            )

    def delete(self, rows: DataFrame) -> None:
        """Stage the keys in parallel, then delete the matching rows with one statement."""
        with self._removal(rows.select(*self.key)) as delete_sql:
            self.database.execute(delete_sql)

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Stage the deletes and inserts in parallel, then apply both in one transaction."""
        columns = ", ".join(self.schema.names)
        with self._removal(old_df) as delete_sql, self._staged(
            new_df, self.schema.names
        ) as staging:
            self.database.execute(
                delete_sql,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging}",
            )

    def _beside(self, rows: DataFrame) -> DataFrame:
        """Read existing rows whose first key column is within its min/max range in `rows`."""
        min_key, max_key = rows.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        read_filter = Wanted(min_key - 1, max_key) if isinstance(min_key, int) else None
        return self.read(read_filter).filter(col(self.key[0]).between(min_key, max_key))

    @contextmanager
    def _removal(self, old_df: DataFrame) -> Iterator[str]:
        """Yield a DELETE statement for the rows that match `old_df` on all of its columns."""
        if old_df.columns != self.key:
            old_df = (
                self.read().join(old_df, old_df.columns, "left_semi").select(*self.key)
            )
        join_condition = " AND ".join(f"t.{name} = s.{name}" for name in self.key)
        with self._staged(old_df.distinct(), self.key) as staging:
            is_staged = f"EXISTS (SELECT 1 FROM {staging} s WHERE {join_condition})"
            yield f"DELETE FROM {self.name} t WHERE {is_staged}"

    @contextmanager
    def _staged(self, rows: DataFrame, columns: Sequence[str]) -> Iterator[str]:
        schema = StructType([self.schema[name] for name in columns])
        staging = self.database.table(f"staging_{uuid.uuid4().hex}", schema, self.key)
        try:
            staging.append(rows)
            yield staging.name
        finally:
            self.database.execute(f"DROP TABLE {staging.name}")


def _lowercase_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(column.lower() for column in rows.columns))


def _is_key_conflict(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _KEY_CONFLICT_SQL_STATES
        ):
            return True
        cause = cause.getCause()
    return False
