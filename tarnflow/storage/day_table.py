"""Parquet tables updated by appends or daily partition overwrites, never by a full rewrite."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnflow.operators.columns import (
    align_to_target,
    repartition_by_folder,
    empty_dataframe,
    in_list_sql,
    quoted,
)
from tarnflow.storage.files import FileStore
from tarnflow.storage.loads import LOAD_COLUMN, LoadCommitLog, LoadResult


class DayPartitionedTable:
    """A table stored under `location/data`, partitioned by load and then by the date column `day`, if given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        day: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self._files = FileStore(spark, location)
        self.location = self._files.qualified(location)
        self._data = f"{self.location}/data"
        self._loads = LoadCommitLog(
            spark,
            f"{self.location}/loads",
            lambda load_name: self._files.discard(self._folder(load_name)),
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows atomically. Calls with the same `load_id` are idempotent."""
        self._loads.append_once(load_id or uuid4().hex, partial(self._write, df))

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days` with `df`, even if it is empty. Other days are unchanged."""
        days = list(days)
        published = self._loads.published()
        paths = self._files.glob(
            f"{self._folder('*')}/{self.day}={{{','.join(map(str, days))}}}"
        )
        partition_values = [
            [segment.partition("=")[2] for segment in path.split("/")[-2:]]
            for path in paths
        ]
        old_partitions = [
            (load_name, day)
            for load_name, day in partition_values
            if load_name in published.names
        ]
        write_load = partial(self._write, df.where(F.col(self.day).isin(days)))
        self._loads.replace(
            [f"{load_name}/{day}" for load_name, day in old_partitions],
            write_load,
            published.replacements,
        )
        for load_name, day in old_partitions:
            self._files.discard(self._folder(load_name), f"{self.day}={day}")

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the day column enables partition pruning."""
        published = self._loads.published()
        if not published.names:
            return empty_dataframe(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField(LOAD_COLUMN, StringType())])
        df = (
            self.spark.read.schema(read_schema)
            .parquet(self._data)
            .where(in_list_sql(LOAD_COLUMN, published.names))
        )
        if published.replaced:
            partition_key_sql = (
                f"concat_ws('/', {LOAD_COLUMN}, string({quoted(self.day)}))"
            )
            df = df.where(f"NOT {in_list_sql(partition_key_sql, published.replaced)}")
        return df.select(*map(quoted, self.schema.names))

    def _write(self, df: DataFrame, load_name: str) -> LoadResult:
        df = align_to_target(df, self.schema)
        writer = (
            repartition_by_folder(df, self.day, F.struct("*")).write.partitionBy(
                self.day
            )
            if self.day
            else df.write
        )
        writer.parquet(self._folder(load_name))
        return LoadResult([f"{LOAD_COLUMN}={load_name}"], {})

    def _folder(self, load_name: str) -> str:
        return f"{self._data}/{LOAD_COLUMN}={load_name}"
