"""Register tables, partitions, views and statistics in the session catalog so the data is queryable with SQL."""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tarnflow.operators.columns import quoted, sql_text
from tarnflow.storage.files import generate_unique_name

# Held while updating a catalog entry, so that a slow thread cannot overwrite it with stale state.
LOCK = threading.RLock()

_HOME = "tarnflow.home"
_BEHIND = "tarnflow.behind"

PartitionValues = Mapping[str, str | int]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(quote_identifier(name))


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of the table with the given qualified name."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect())


def list_public_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables and views in a database, excluding the internal backing tables of its views."""
    names = [
        table.name
        for table in spark.catalog.listTables(quoted(database))
        if not table.isTemporary
    ]
    return [
        name
        for name in names
        if _BEHIND not in get_table_properties(spark, f"{database}.{name}")
    ]


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run the SQL query."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def save_bucketed(
    spark: SparkSession, writer: DataFrameWriter, output_folder: str
) -> DataFrame:
    """Write bucketed data to a new folder and read it back.

    Spark only supports bucketing for tables, so a staging table is created and then dropped.
    """
    staging_table = generate_unique_name("tarnflow_buckets_")
    writer.format("parquet").option("path", output_folder).saveAsTable(staging_table)
    try:
        return spark.table(staging_table)
    finally:
        spark.sql(f"DROP TABLE {staging_table}")


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


@dataclass(frozen=True)
class CatalogEntry:
    """A table or view named `database.name` for data stored under `home`. The database is created on demand.

    `home` is saved as a table property, so a name that belongs to a different table raises an error
    instead of being overwritten. All tables are external, so dropping one does not delete its files.
    """

    spark: SparkSession
    name: str
    home: str
    behind: str | None = None

    def storage(self, suffix: str) -> CatalogEntry:
        """Return the entry for a backing table of this view."""
        return CatalogEntry(
            self.spark, f"{self.name}__{suffix}", self.home, behind=self.name
        )

    def show_folder(
        self, folder: str, schema: StructType, properties: Mapping[str, str]
    ) -> None:
        """Atomically point the table at a folder of Parquet files, creating the table if needed."""
        if self._ensure_table(folder, schema, properties):
            self._sql("ALTER TABLE", f"SET LOCATION {sql_text(folder)}")
        self._sql("ANALYZE TABLE", "COMPUTE STATISTICS NOSCAN")

    def show_query(self, query: str, properties: Mapping[str, str]) -> None:
        """Atomically create or update the view with the given query."""
        if self._exists():
            self._sql("ALTER VIEW", f"AS {query}")
        else:
            self._create("VIEW", f"{self._properties(properties)} AS {query}")

    def ensure_partitioned(
        self,
        folder: str,
        schema: StructType,
        partition_schema: StructType,
        bucket_keys: Sequence[str] = (),
        num_buckets: int = 0,
    ) -> bool:
        """Ensure a partitioned table exists, bucketed and sorted by any `bucket_keys`. Return True if it already existed."""
        layout_sql = f"PARTITIONED BY ({partition_schema.toDDL()})"
        if keys_sql := ", ".join(map(quoted, bucket_keys)):
            layout_sql += f" CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS"
        return self._ensure_table(folder, schema, {}, layout_sql)

    def add_partitions(self, partitions: Iterable[PartitionValues]) -> None:
        if partitions_sql := " ".join(map(_partition_clause, partitions)):
            self._sql("ALTER TABLE", f"ADD IF NOT EXISTS {partitions_sql}")

    def recover_partitions(self) -> None:
        """Register all partitions found on storage."""
        self._sql("ALTER TABLE", "RECOVER PARTITIONS")

    def forget_partitions(self, partitions: Iterable[PartitionValues]) -> None:
        if partitions_sql := ", ".join(map(_partition_clause, partitions)):
            self._sql("ALTER TABLE", f"DROP IF EXISTS {partitions_sql}")

    def measure_partitions(self, partition_spec: PartitionValues) -> None:
        """Compute size statistics for the partitions matching `partition_spec`, without scanning any rows."""
        self._sql(
            "ANALYZE TABLE",
            f"{_partition_clause(partition_spec)} COMPUTE STATISTICS NOSCAN",
        )

    def analyze(self, schema: StructType) -> None:
        """Compute the row count, plus min/max, null and distinct counts for non-nested columns."""
        nested_types = (ArrayType, MapType, StructType, VariantType)
        columns_sql = ", ".join(
            quoted(field.name)
            for field in schema
            if not isinstance(field.dataType, nested_types)
        )
        self._sql(
            "ANALYZE TABLE",
            "COMPUTE STATISTICS" + (columns_sql and f" FOR COLUMNS {columns_sql}"),
        )

    def _ensure_table(
        self,
        folder: str,
        schema: StructType,
        properties: Mapping[str, str],
        layout_sql: str = "",
    ) -> bool:
        """Create the table or add any missing columns. Return True if it already existed."""
        if not self._exists():
            table_clauses = f"{layout_sql} LOCATION {sql_text(folder)} {self._properties(properties)}"
            self._create("TABLE", f"({schema.toDDL()}) USING parquet {table_clauses}")
            return False
        existing_columns = {
            row.col_name for row in self._sql("SHOW COLUMNS IN").collect()
        }
        if missing_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            self._sql(
                "ALTER TABLE", f"ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )
        return True

    def _exists(self) -> bool:
        if not self.spark.catalog.tableExists(quote_identifier(self.name)):
            return False
        if get_table_properties(self.spark, self.name).get(_HOME) != self.home:
            raise ValueError(
                f"the name {self.name} is taken by a table that is not stored at {self.home}"
            )
        return True

    def _create(self, object_type: str, definition: str) -> None:
        if database := self.name.rpartition(".")[0]:
            database_location = sql_text(
                f"{posixpath.dirname(self.home)}/{database}.db"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {database_location}"
            )
        self._sql(f"CREATE {object_type} IF NOT EXISTS", definition)

    def _properties(self, properties: Mapping[str, str]) -> str:
        all_properties = {**properties, _HOME: self.home} | (
            {_BEHIND: self.behind} if self.behind else {}
        )
        return f"TBLPROPERTIES ({', '.join(f'{sql_text(key)} = {sql_text(value)}' for key, value in all_properties.items())})"

    def _sql(self, command: str, clauses: str = "") -> DataFrame:
        return self.spark.sql(f"{command} {quote_identifier(self.name)} {clauses}")


def _partition_clause(values: PartitionValues) -> str:
    return f"PARTITION ({', '.join(f'{quoted(name)} = {sql_text(str(value))}' for name, value in values.items())})"
