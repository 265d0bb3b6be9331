"""An append-only table that supports schema and partition evolution without rewriting data files.

Each change starts a new generation: a regular partitioned Spark table, `<name>__v<number>`, with the
schema and partition scheme in effect at that time. The view `<name>` unions all generations under the
latest schema. Old generations can optionally be compacted into the latest one at any time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tarnflow.datasets import build_schema
from tarnflow.operators.columns import align_to_target, in_list_sql
from tarnflow.operators.evolution import (
    SCHEMA_VERSION,
    SchemaChange,
    find_field_by_id,
    assign_field_ids,
    build_projection,
)
from tarnflow.sources.layouts import (
    PARTITION_COLUMN,
    Filter,
    Layout,
    Scheme,
    filters_to_sql,
)
from tarnflow.storage import catalog
from tarnflow.storage.files import FileStore
from tarnflow.storage.loads import LOAD_COLUMN, LoadCommitLog, LoadResult
from tarnflow.storage.table import WriteConflictError

_PARTITION_SCHEMA = build_schema(
    **dict.fromkeys([LOAD_COLUMN, PARTITION_COLUMN], StringType())
)


class Generation(NamedTuple):
    number: int
    change_id: str
    schema: StructType
    scheme: Scheme


class EvolvingTable:
    """A table stored at `location` and registered as `database.name`. Reads include each row's `schema_version`."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        self.spark = spark
        self.name = name
        self._files = FileStore(spark, location)
        self.location = self._files.qualified(location)
        self._view = catalog.CatalogEntry(spark, name, self.location)
        self._loads = LoadCommitLog(spark, f"{self.location}/loads", self._discard)
        self._catalogued: set[str] = set()

    def generations(self) -> list[Generation]:
        """Read the table's schema and partition scheme history from storage, oldest first."""
        if not (paths := self._files.glob(f"{self.location}/generations/[0-9]*")):
            raise FileNotFoundError(f"there is no table at {self.location}")
        return [
            Generation(
                number,
                record["id"],
                StructType.fromJson(record["schema"]),
                Scheme.from_record(record["scheme"]),
            )
            for number, record in enumerate(map(self._files.read_json, paths), 1)
        ]

    def ensure(self, schema: StructType, scheme: Scheme) -> Self:
        """Create an empty table if it does not exist."""
        self._declare(Generation(1, "", assign_field_ids(schema), scheme))
        return self.register()

    def evolve(
        self,
        changes: Sequence[SchemaChange],
        scheme: Scheme | None = None,
        change_id: str | None = None,
    ) -> Self:
        """Apply schema changes in order as one atomic update. No data files are read or written.

        Args:
            scheme: Partition scheme for future loads. Defaults to the current one, tracking any column rename.
            change_id: Idempotency key. A change with this ID is applied only once.

        Raises:
            ValueError: If a change is incompatible with the schema or drops the partition column.
            WriteConflictError: If another job changed the table concurrently.
        """
        *_, latest = generations = self.generations()
        if change_id not in [generation.change_id for generation in generations]:
            schema = reduce(
                lambda acc, change: change.apply(acc), changes, latest.schema
            )
            if scheme is None:
                if (
                    partition_field := find_field_by_id(
                        latest.schema[latest.scheme.column], schema
                    )
                ) is None:
                    raise ValueError(
                        f"{latest.scheme.column} partitions the table, so dropping it needs a new scheme"
                    )
                scheme = replace(latest.scheme, column=partition_field.name)
            if not self._declare(
                Generation(latest.number + 1, change_id or uuid4().hex, schema, scheme)
            ):
                raise WriteConflictError(
                    f"another job changed the shape of {self.location} meanwhile"
                )
        return self.register()

    def append(self, df: DataFrame, load_id: str | None = None) -> Self:
        """Atomically append rows with the current schema. Calls with the same `load_id` are idempotent."""
        current = self.generations()[-1]
        self._loads.append_once(
            load_id or uuid4().hex, partial(self._write, df, current)
        )
        return self.register()

    def read(self, *filters: Filter) -> DataFrame:
        """Read the rows that match all filters. Filters refer to columns by their current names.

        Partitions are pruned in each generation. SQL queries on the view get partition pruning for
        equality predicates, and for any predicate on a column that is partitioned by value.
        """
        return self.spark.sql(self._select(self._registered(), filters))

    def consolidate(self, up_to: int | None = None) -> Self:
        """Compact the loads of generations through `up_to` into one load with the current schema and partition scheme.

        Compacted rows are pruned like current ones, no longer store dropped columns, and no longer add a union
        branch to each read. Readers see either the old loads or the new one, which differ only in `schema_version`.

        Args:
            up_to: Defaults to the previous generation. Including the current one also compacts its small loads.

        Raises:
            ReplacementConflictError: If another job compacted the table concurrently.
        """
        published = self._loads.published()
        max_generation = len(self.generations()) - 1 if up_to is None else up_to
        generation_by_load = self._stored(published.names - published.replaced)
        if old_loads := {
            load_name: number
            for load_name, number in generation_by_load.items()
            if number <= max_generation
        }:
            sources = self._registered(old_loads)
            df = self.spark.sql(self._select(sources, ()))
            current = list(sources.values())[-1]
            self._loads.replace(
                sorted(old_loads),
                partial(self._write, df, current),
                published.replacements,
            )
        return self.register()

    def discard_replaced(self) -> list[str]:
        """Delete the replaced loads written by this process. Queries started before compaction must have finished.

        Returns:
            The folders of replaced loads written by other processes, which their owner can delete.
        """
        replaced = self._loads.published().replaced
        self.register()
        for load_name in self._stored(replaced):
            self._discard(load_name)
        return [
            f"{self._folder(number)}/{LOAD_COLUMN}={load_name}"
            for load_name, number in self._stored(replaced).items()
        ]

    def register(self) -> Self:
        """Create or refresh the catalog view."""
        with catalog.LOCK:
            self._view.show_query(self._select(self._registered(), ()), {})
        return self

    def _registered(
        self, generation_by_load: Mapping[str, int] | None = None
    ) -> dict[str, Generation]:
        """Register the backing tables for the given loads, which default to all active loads.

        Returns a mapping from each table's `<table> WHERE <load filter>` SQL fragment to its generation.
        The current generation is always included and comes last.
        """
        if generation_by_load is None:
            published = self._loads.published()
            generation_by_load = self._stored(published.names - published.replaced)
        generations, sources = self.generations(), {}
        for generation in generations:
            load_names = {
                load_name
                for load_name, number in generation_by_load.items()
                if number == generation.number
            }
            if load_names or generation is generations[-1]:
                table = self._view.storage(f"v{generation.number}")
                folder = self._folder(generation.number)
                table_existed = table.ensure_partitioned(
                    folder, generation.schema, _PARTITION_SCHEMA
                )
                if load_names and not (
                    table_existed and load_names <= self._catalogued
                ):
                    table.recover_partitions()
                    self._catalogued |= load_names
                sources[
                    f"{catalog.quote_identifier(table.name)} WHERE {in_list_sql(LOAD_COLUMN, load_names)}"
                ] = generation
        return sources

    def _stored(self, load_names: Collection[str]) -> dict[str, int]:
        """Map each given load that exists on storage to its generation number."""
        folders = self._files.glob(f"{self._folder('*')}/{LOAD_COLUMN}=*")
        generation_load_pairs = [
            folder.removeprefix(self._folder("")).split(f"/{LOAD_COLUMN}=")
            for folder in folders
        ]
        return {
            load_name: int(number)
            for number, load_name in generation_load_pairs
            if load_name in load_names
        }

    def _select(self, sources: dict[str, Generation], filters: Sequence[Filter]) -> str:
        current_schema = list(sources.values())[-1].schema

        def build_branch_queries(source: str, generation: Generation) -> Iterator[str]:
            filter_fields = [
                (
                    predicate,
                    find_field_by_id(
                        current_schema[predicate.column], generation.schema
                    ),
                )
                for predicate in filters
            ]
            pushdown_filters = [
                predicate._replace(column=field.name)
                for predicate, field in filter_fields
                if field
            ]
            columns_sql = ", ".join(
                [
                    *build_projection(generation.schema, current_schema),
                    f"{generation.number} AS {SCHEMA_VERSION}",
                ]
            )
            for branch in generation.scheme.branches(
                generation.schema, pushdown_filters
            ):
                yield f"SELECT {columns_sql} FROM (SELECT {', '.join(branch.columns)} FROM {source} AND {branch.where})"

        union_sql = " UNION ALL ".join(
            query
            for source in sources.items()
            for query in build_branch_queries(*source)
        )
        return f"SELECT * FROM ({union_sql}) WHERE {filters_to_sql(filters, current_schema)}"

    def _declare(self, generation: Generation) -> bool:
        schema = generation.schema
        scheme = generation.scheme
        if scheme.column not in schema.names:
            raise ValueError(f"there is no column {scheme.column} to partition by")
        record = {
            "id": generation.change_id,
            "schema": schema.jsonValue(),
            "scheme": scheme.to_record(),
        }
        return self._files.create_once(
            f"{self.location}/generations/{generation.number:06d}.json", record
        )

    def _write(
        self, df: DataFrame, generation: Generation, load_name: str
    ) -> LoadResult:
        folder = f"{self._folder(generation.number)}/{LOAD_COLUMN}={load_name}"
        Layout(folder, generation.scheme).append(align_to_target(df, generation.schema))
        return LoadResult([folder.removeprefix(f"{self.location}/")], {})

    def _discard(self, load_name: str) -> None:
        for folder in self._files.glob(
            f"{self._folder('*')}/{LOAD_COLUMN}={load_name}"
        ):
            self._files.discard(folder)

    def _folder(self, generation: int | str) -> str:
        return f"{self.location}/v{generation}"
