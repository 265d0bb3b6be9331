"""A versioned Parquet table with atomic overwrites.

Spark cannot overwrite a directory it is reading, and a failed overwrite destroys the old data.
Each write therefore goes to a new directory and is published by creating the commit marker for the
next version. This also provides optimistic concurrency control: if two writers start from the same
state, only one can create the marker. No data is moved, so this also works on object stores.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any, Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.columns import align_to_target, empty_dataframe
from tarnflow.storage import catalog
from tarnflow.storage.files import FileStore, generate_unique_name

Bookmark = Mapping[str, Any]

# Columns with this prefix are internal to the job that maintains the table and are hidden from readers.
HIDDEN_PREFIX = "__"

# Each write goes to the directory `write_id=<version>-<unique attempt suffix>`.
WRITE_ID_COLUMN = "write_id"


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. Nothing was changed, and the job can safely be retried."""


@dataclass(frozen=True)
class TableState:
    """The contents of a commit marker, pointing to the published `write` or to any `adopted` Parquet data.

    `bookmarks` track job progress. They are committed atomically with the data, so the two stay consistent.
    """

    version: int
    schema: StructType
    properties: Mapping[str, str]
    bookmarks: Bookmark = field(default_factory=dict)
    write: str | None = None
    adopted: str | None = None

    @property
    def visible(self) -> StructType:
        return StructType(
            [
                column
                for column in self.schema
                if not column.name.startswith(HIDDEN_PREFIX)
            ]
        )

    def holds(self, bookmark: Bookmark) -> bool:
        return all(self.bookmarks.get(key) == value for key, value in bookmark.items())

    def next(
        self, bookmark: Bookmark | None = None, new_columns: StructType | None = None
    ) -> TableState:
        existing_names = {name.lower() for name in self.schema.names}
        version = self.version + 1
        schema = StructType(
            [
                *self.schema,
                *(
                    column
                    for column in new_columns or []
                    if column.name.lower() not in existing_names
                ),
            ]
        )
        bookmarks = {**self.bookmarks, **(bookmark or {})}
        return TableState(
            version,
            schema.toNullable(),
            self.properties,
            bookmarks,
            generate_unique_name(f"{version:010d}-"),
        )


def parse_write_version(write_id: str) -> int:
    return int(write_id.partition("-")[0])


def written_by() -> Column:
    """Return the version that wrote each row's file, or null for adopted data. Apply directly to `Table.read` output."""
    return F.regexp_extract(
        F.input_file_name(), f"(?s).*/{WRITE_ID_COLUMN}=([0-9]+)-", 1
    ).try_cast("int")


class Table:
    """A table stored at `location`, also registered in the session catalog if given a `database.name`.

    `properties` apply only when the table is created and are ignored for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.files = FileStore(spark, location)
        self.location = self.files.qualified(location)
        self._properties = dict(properties or {})
        self._entry = catalog.CatalogEntry(spark, name, self.location) if name else None
        self._known: TableState | None = None
        self._shown: TableState | None = None

    def exists(self) -> bool:
        return self.files.exists(self._marker(0))

    def state(self) -> TableState:
        """Return the state recorded in the latest commit marker."""
        state = self._known
        if state is None or self.files.exists(self._marker(state.version + 1)):
            if not (
                marker_paths := self.files.glob(f"{self.location}/_published/[0-9]*")
            ):
                raise FileNotFoundError(f"there is no table at {self.location}")
            metadata = self.files.read_json(marker_paths[-1])
            self._known = state = TableState(
                **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
            )
        return state

    def read(
        self,
        state: TableState | None = None,
        written_after: int = -1,
        hidden: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the current state, or of one just returned by `state()`. Later writes do not affect it.

        Args:
            written_after: Read only the directories written after this version.
            hidden: Include columns that start with `HIDDEN_PREFIX`.
        """
        state = state or self.state()
        paths = [
            path
            for path, version in self._folders(state).items()
            if version > written_after
        ]
        return self._rows(paths, state.schema if hidden else state.visible)

    def read_by_name(self) -> DataFrame:
        """Read the current rows, through the catalog if the table has a name."""
        if self._entry is None:
            return self.read()
        with catalog.LOCK:
            return catalog.read_table(self.spark, self.register().name)

    def ensure(self, schema: StructType) -> Self:
        """Create an empty table if it does not exist. Existing data is never modified."""
        if not self.exists():
            self._create_marker(TableState(0, schema.toNullable(), self._properties))
        return self.register()

    def adopt(self, parquet_path: str, schema: StructType) -> Self:
        """Create the table from existing Parquet data, which is never copied or modified."""
        qualified_path = FileStore(self.spark, parquet_path).qualified(parquet_path)
        if self.exists() or not self._create_marker(
            TableState(0, schema.toNullable(), self._properties, adopted=qualified_path)
        ):
            raise FileExistsError(f"{self.location} is already a table")
        return self.register()

    def create_from(self, df: DataFrame) -> Self:
        """Create the table from `df`. Raise `WriteConflictError` if it already exists at commit time."""
        empty_state = TableState(-1, df.schema, self._properties)
        self._publish(
            empty_state.next(), lambda path: self._write(df, path, empty_state)
        )
        return self

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the table with `df`, creating the table if needed."""
        if not self.exists():
            return self.create_from(df)
        self.rewrite(lambda _: df)
        return self

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        bookmark: Bookmark | None = None,
        *,
        run_id: str | None = None,
        new_columns: StructType | None = None,
        base: TableState | None = None,
    ) -> DataFrame | None:
        """Replace the table's rows with the result of applying `transform` to them.

        Args:
            bookmark: Committed with the data. If it is already present, the write is skipped as a replay.
            run_id: Idempotency key. If a write with this ID was ever published, this one is skipped as a replay.
            new_columns: Columns to add in the same commit. `transform` sees them as nulls.
            base: The state to start from, if the job has already read it. Defaults to the current state.

        Returns:
            The output of `transform`, including any columns the table does not store, or None for a replay.

        Raises:
            WriteConflictError: If another write has been committed since `base`.
        """
        base = base or self.state()
        if self._is_replay(base, bookmark, run_id):
            return None
        state = base.next(bookmark, new_columns)
        result_df = transform(self._rows(self._folders(base), state.schema))
        self._publish(
            state,
            lambda path: self._write(
                align_to_target(result_df, state.schema), path, base
            ),
            run_id,
        )
        return result_df

    def register(self) -> Self:
        """Point the catalog entry at the current state, creating the database and entry if needed."""
        if self._entry is not None:
            with catalog.LOCK:
                # Another process may commit concurrently, so repeat until the entry is up to date.
                while self._shown != (state := self.state()):
                    self._show(state)
                    self._shown = state
        return self

    def analyze(self) -> Self:
        """Update the row count and column statistics in the catalog. Size statistics are recorded on every write."""
        if self._entry is not None:
            self.register()._entry.analyze(self.state().visible)
        return self

    def discard_replaced(self, state: TableState | None = None) -> list[str]:
        """Delete data written by this process that is superseded as of `state` (default: the current state).

        This is the only operation that deletes published directories. Readers of an earlier state lose their files.

        Returns:
            Unreferenced directories written by other processes, which their owner may delete.
        """
        state = state or self.state()
        active_write_ids = {self._write_of(path) for path in self._folders(state)}
        stale_paths = [
            self._folder(write_id)
            for write_id in self._writes(state)
            if write_id not in active_write_ids
        ]
        for path in stale_paths:
            self.files.discard(path)
        return list(filter(self.files.exists, stale_paths))

    def _folders(self, state: TableState) -> dict[str, int]:
        """Map each of a state's data directories to the version that wrote it."""
        path = self._folder(state.write) if state.write else state.adopted
        return {path: state.version} if path else {}

    def _write(self, df: DataFrame, path: str, base: TableState) -> None:
        df.write.parquet(path)

    def _show(self, state: TableState) -> None:
        self._entry.show_folder(
            self._only_folder(state), state.visible, state.properties
        )

    def _publish(
        self,
        state: TableState,
        write_fn: Callable[[str], None],
        run_id: str | None = None,
    ) -> None:
        path = self._folder(state.write)
        if run_id is not None:
            self.files.make_folder(f"{self._attempts(run_id)}/{state.write}")
        try:
            write_fn(path)
        except Exception:
            self.files.discard(path)
            raise
        if not self._create_marker(state):
            self.files.discard(path)
            raise WriteConflictError(
                f"another writer changed {self.location} meanwhile"
            )
        self._known = state
        self.register()

    def _create_marker(self, state: TableState) -> bool:
        return self.files.create_once(
            self._marker(state.version),
            {**vars(state), "schema": state.schema.jsonValue()},
        )

    def _is_published(self, write_id: str) -> bool:
        marker_path = self._marker(parse_write_version(write_id))
        return (
            self.files.exists(marker_path)
            and self.files.read_json(marker_path)["write"] == write_id
        )

    def _is_replay(
        self, base: TableState, bookmark: Bookmark | None, run_id: str | None
    ) -> bool:
        attempts = (
            []
            if run_id is None
            else map(posixpath.basename, self.files.glob(f"{self._attempts(run_id)}/*"))
        )
        return (
            bool(bookmark)
            and base.holds(bookmark)
            or any(map(self._is_published, attempts))
        )

    def _writes(self, state: TableState) -> list[str]:
        """List the write IDs up to a state's version that still have a directory, published or not, oldest first."""
        write_ids = map(self._write_of, self.files.glob(self._folder("*")))
        return [
            write_id
            for write_id in write_ids
            if parse_write_version(write_id) <= state.version
        ]

    def _rows(self, paths: Collection[str], schema: StructType) -> DataFrame:
        # A provably empty DataFrame lets the optimizer eliminate the joins in the first merge.
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _only_folder(self, state: TableState) -> str:
        if paths := self._folders(state):
            return next(iter(paths))
        self.files.make_folder(empty_dir := f"{self.location}/empty")
        return empty_dir

    def _folder(self, write_id: str) -> str:
        return f"{self.location}/{WRITE_ID_COLUMN}={write_id}"

    def _write_of(self, path: str) -> str:
        return path.removeprefix(self._folder("")).partition("/")[0]

    def _marker(self, version: int) -> str:
        return f"{self.location}/_published/{version:010d}"

    def _attempts(self, run_id: str) -> str:
        return f"{self.location}/_runs/run-{quote(run_id, safe='')}"
