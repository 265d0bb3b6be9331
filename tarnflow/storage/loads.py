"""Exactly-once appends to a partitioned directory.

Spark writes each load directly to its final `load=<name>` partitions, using a unique name per
attempt. A single commit marker then publishes the load, and readers skip any load without a
marker. Nothing is staged or moved, so an interrupted load needs no recovery.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tarnflow.storage.files import FileStore, generate_unique_name

# The partition column that identifies a load, and the variant used alongside a feed's own columns.
LOAD, LOAD_COLUMN = "load", "_load"

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MARKER_SCHEMA = "name string, folders array<string>, replaces array<string>"

LoadReport = dict[str, Any]


class ReplacementConflictError(RuntimeError):
    """Two jobs tried to replace files concurrently. The failed job can safely be retried."""


class LoadResult(NamedTuple):
    """A load's `folders`, relative to the data root, and a small `report` that is also returned on retries."""

    folders: Sequence[str]
    report: LoadReport


class PublishedLoads(NamedTuple):
    """The `names` of committed loads, the paths they have `replaced`, and the number of `replacements`."""

    names: frozenset[str]
    replaced: frozenset[str]
    replacements: int


class LoadCommitLog:
    """The commit markers for one data directory, stored in `markers_dir`.

    Args:
        cleanup_fn: Deletes the data written under a given load name when the attempt fails or loses the commit race.
    """

    def __init__(
        self, spark: SparkSession, markers_dir: str, cleanup_fn: Callable[[str], None]
    ):
        self._spark = spark
        self._files = FileStore(spark, markers_dir)
        self._markers = markers_dir
        self._discard = cleanup_fn

    def append_once(
        self, load_id: str, write_fn: Callable[[str], LoadResult]
    ) -> LoadReport:
        """Append a load unless it is already committed, and return its report.

        Args:
            load_id: Idempotency key used to detect retries.
            write_fn: Writes the load under the given name. Not called if the load is already committed.
        """
        marker_path = f"{self._markers}/load-{quote(load_id, safe='')}.json"
        if not self._files.exists(marker_path):
            self._add(marker_path, write_fn, None)
        return self._files.read_json(marker_path)["report"]

    def replace(
        self, old: Sequence[str], write_fn: Callable[[str], LoadResult], after: int
    ) -> None:
        """Commit a load that atomically replaces the `old` paths, so readers see either the old data or the new.

        Args:
            after: The number of committed `replacements` at the time the old paths were listed.

        Raises:
            ReplacementConflictError: If another replacement, which may contain the same rows, was committed since.
        """
        if not self._add(
            f"{self._markers}/replacement-{after}.json", write_fn, list(old)
        ):
            raise ReplacementConflictError(
                f"another job replaced files of {self._markers} meanwhile"
            )

    def published(self) -> PublishedLoads:
        """Read the commit markers. Call this before listing data files, so each committed load is listed in full."""
        dir_exists = self._files.exists(self._markers)
        markers = (
            self._spark.read.schema(_MARKER_SCHEMA)
            .json(self._markers)
            .drop("folders")
            .collect()
            if dir_exists
            else []
        )
        replacements = [
            marker.replaces for marker in markers if marker.replaces is not None
        ]
        return PublishedLoads(
            frozenset(marker.name for marker in markers),
            frozenset().union(*replacements),
            len(replacements),
        )

    def stream(self, max_files_per_trigger: int) -> DataFrame:
        """Stream one row per marker, with the load's `name`, `folders` and `replaces` (null for an append)."""
        self._files.make_folder(self._markers)
        # By default, the file source skips files more than a week older than the latest one it has seen.
        reader = self._spark.readStream.schema(_MARKER_SCHEMA).options(
            maxFileAge="36500d", maxFilesPerTrigger=max_files_per_trigger
        )
        return reader.json(self._markers)

    def _add(
        self,
        marker_path: str,
        write_fn: Callable[[str], LoadResult],
        replaced_paths: list[str] | None,
    ) -> bool:
        load_name = generate_unique_name()
        try:
            result = write_fn(load_name)
        except Exception:
            self._discard(load_name)
            raise
        if not (
            committed := self._files.create_once(
                marker_path,
                {"name": load_name, "replaces": replaced_paths, **result._asdict()},
            )
        ):
            self._discard(load_name)
        return committed
