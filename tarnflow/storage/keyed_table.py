"""A table partitioned by key range and bucketed by key, so merge cost scales with the ranges a batch affects.

The data lives in a regular Spark table, `<name>__ranges`, partitioned by write ID and key range. A merge
adds partitions for the ranges that contain its keys, and the latest published partition of each range is
the active one. The view `<name>` selects the active partitions, so replacing the view exposes a merge to
SQL readers atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from hashlib import sha256
from itertools import chain, islice
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tarnflow.datasets import BUCKETS, RANGE_KEYS, build_schema
from tarnflow.operators.columns import align_to_target, in_list_sql, quoted
from tarnflow.operators.key_ranges import (
    KEY_FROM,
    KEY_TO,
    INITIAL_RANGES,
    KeyRange,
    in_ranges,
    key_position_sql,
    coalesce_ranges,
    split_affected_ranges,
    with_key_range,
)
from tarnflow.operators.merge import UpdateRules, effective, upsert
from tarnflow.settings import BUCKET_TASK_BYTES, CO_LOCATED_RUNS
from tarnflow.storage import catalog
from tarnflow.storage.scratch import cached
from tarnflow.storage.table import (
    WRITE_ID_COLUMN,
    Bookmark,
    TableState,
    Table,
    parse_write_version,
)

_KEYS = "tarnflow.keys"
_BUCKETS = "tarnflow.buckets"
_PARTITION_SCHEMA = build_schema(
    **{WRITE_ID_COLUMN: StringType(), KEY_FROM: LongType(), KEY_TO: LongType()}
)

# Takes the target rows and source rows for a set of key ranges and returns the merged rows.
MergeStep = Callable[[DataFrame, DataFrame], DataFrame]


class Partition(NamedTuple):
    keys: KeyRange
    write: str

    @property
    def subfolder(self) -> str:
        return f"{KEY_FROM}={self.keys.key_from}/{KEY_TO}={self.keys.key_to}"

    @property
    def values(self) -> catalog.PartitionValues:
        return {WRITE_ID_COLUMN: self.write, **self.keys._asdict()}


class RewrittenRows(NamedTuple):
    """The rows of the same key ranges `before` and `after` one or more merges."""

    before: DataFrame
    after: DataFrame


class KeyedTable(Table):
    """A `Table` partitioned and bucketed by `keys`, which need not be unique and may be null.

    Args:
        buckets: Number of files per range, which is also the task count of a co-located merge.
            Ignored for an existing table.
        range_keys: Average number of keys per range; see `operators.key_ranges`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        name: str | None = None,
        properties: Mapping[str, str] | None = None,
        buckets: int = BUCKETS,
        range_keys: int = RANGE_KEYS,
    ):
        super().__init__(
            spark,
            location,
            name,
            {**(properties or {}), _KEYS: ",".join(keys), _BUCKETS: str(buckets)},
        )
        self.keys = tuple(keys)
        self.range_keys = range_keys
        self._ranges = self._entry and self._entry.storage("ranges")
        self._listed: dict[str, list[Partition]] = {}

    def upsert(
        self,
        source: DataFrame,
        update: Sequence[str] | UpdateRules,
        bookmark: Bookmark | None = None,
        run_id: str | None = None,
        base: TableState | None = None,
    ) -> bool:
        """Upsert a source with one row per key using `operators.merge.upsert`. Return False for a replay.

        New source columns are added to the table, and columns missing from the source are null in its
        rows. Affected ranges are coalesced into groups of bounded size, and one task joins and writes each
        bucket of each group, so parallelism scales with the merge and target rows are not shuffled. A range
        is shuffled only if it is too large for its bucket tasks or falls beyond the `CO_LOCATED_RUNS` limit.
        """

        def upsert_rows(
            target_df: DataFrame, source_df: DataFrame, co_located: bool = False
        ) -> DataFrame:
            source_df = source_df.to(target_df.schema)
            return upsert(
                target_df,
                source_df,
                self.keys,
                update,
                unique_source=True,
                co_located=co_located,
            )

        return self.merge(
            source,
            upsert_rows,
            bookmark,
            run_id,
            source.schema,
            partial(upsert_rows, co_located=True),
            base,
        )

    def upsert_changes(
        self,
        source: DataFrame,
        update: Sequence[str] | UpdateRules,
        run_id: str | None = None,
    ) -> bool:
        """Equivalent to `upsert`, but optimized for a source whose rows are mostly unchanged.

        The source is first compared with the target, bucket by bucket, on the columns named in the
        update rules. Only ranges with an inserted or updated row are then read in full and rewritten.
        """
        base = self.state()
        if self._is_replay(base, None, run_id) or not self.partitions(base):
            return self.upsert(source, update, run_id=run_id, base=base)

        def find_changes(
            target_df: DataFrame, source_df: DataFrame, co_located: bool = False
        ) -> DataFrame:
            return effective(
                target_df, source_df.to(target_df.schema), self.keys, update, co_located
            )

        evolved_state = base.next(new_columns=source.schema)
        with cached(source) as source_df:
            shuffled_df, co_located_dfs, _ = self._applied(
                source_df,
                base,
                evolved_state,
                find_changes,
                partial(find_changes, co_located=True),
            )
            change_dfs = (
                co_located_dfs
                if shuffled_df is None
                else [*co_located_dfs, shuffled_df]
            )
            return self.upsert(
                reduce(DataFrame.union, change_dfs), update, run_id=run_id, base=base
            )

    def insert_missing(self, source: DataFrame) -> None:
        """Insert the source rows whose keys are not in the table. The source must have one row per key.

        If a range already contains all of its source keys, only its key columns are read and it is not rewritten.
        """
        self.upsert_changes(source, [])

    def merge(
        self,
        source: DataFrame,
        merge_fn: MergeStep,
        bookmark: Bookmark | None = None,
        run_id: str | None = None,
        new_columns: StructType | None = None,
        co_located_merge_fn: MergeStep | None = None,
        base: TableState | None = None,
    ) -> bool:
        """Like `rewrite`, for a `merge_fn(target, source)` that affects only the source's keys.

        Only the ranges containing those keys are read and written. Returns False for a replay.

        Args:
            co_located_merge_fn: An equivalent of `merge_fn` that does not shuffle the bucketed target rows.
        """
        base = base or self.state()
        if self._is_replay(base, bookmark, run_id):
            return False
        state = base.next(bookmark, new_columns)
        with cached(source) as source_df:
            merge_result = self._applied(
                source_df, base, state, merge_fn, co_located_merge_fn
            )
            self._publish(
                state, partial(self._write_ranges, *merge_result, base), run_id
            )
        return True

    def rewrite_around(
        self,
        find_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        base: TableState | None = None,
    ) -> DataFrame:
        """Like `rewrite`, for a repair or deletion that affects only the keys returned by `find_affected(df)`.

        Finding the keys scans only the columns `find_affected` needs. Only their ranges are read in full and rewritten.
        """
        base = base or self.state()
        if not self.partitions(base):
            return self.rewrite(transform, base=base)
        target_df = self.read(base, hidden=True)
        self.merge(
            self._keys_of(find_affected(target_df), base),
            lambda df, _: transform(df),
            base=base,
        )
        return transform(target_df)

    def read_around(self, keys: DataFrame, hidden: bool = False) -> DataFrame:
        """Like `read`, but pruned to the ranges containing `keys`, which is all that a join on those keys needs."""
        state = self.state()
        if not (active_partitions := self.partitions(state)):
            return self.read(state, hidden=hidden)
        affected_ranges = self._split(self._keys_of(keys, state), active_partitions)
        paths = self._paths(
            [
                partition
                for partition in active_partitions
                if partition.keys in affected_ranges
            ]
        )
        return self._rows(paths, state.schema if hidden else state.visible)

    def mark(self, state: TableState) -> str:
        """Return a short token that identifies a state, for a later call to `rewritten_since`."""
        return f"{state.version}-{sha256(repr(self.partitions(state)).encode()).hexdigest()}"

    def rewritten_since(self, token: str, state: TableState) -> RewrittenRows | None:
        """Return the rows of the ranges rewritten since a `mark` token, or None if its partitions are not all available."""
        previous_state = replace(state, version=parse_write_version(token))
        before = set(self.partitions(previous_state))
        after = set(self.partitions(state))
        replaced_paths = self._paths(sorted(before - after))
        added_paths = self._paths(sorted(after - before))
        if (
            not before
            or self.mark(previous_state) != token
            or not all(map(self.files.exists, replaced_paths))
        ):
            return None
        return RewrittenRows(
            self._rows(replaced_paths, state.visible),
            self._rows(added_paths, state.visible),
        )

    def partitions(self, state: TableState | None = None) -> list[Partition]:
        """Return the latest partition of each range, in key order. Empty until the table's first write."""
        state = state or self.state()
        if state.properties.get(_KEYS) != self._properties[_KEYS]:
            raise ValueError(
                f"{self.location} is not stored by the keys {list(self.keys)}"
            )
        # Ranges are only ever split, so the first subrange shares its parent's lower bound and supersedes it.
        return sorted(
            {
                partition.keys.key_from: partition
                for partition in self._published(state)
            }.values()
        )

    def analyze(self) -> Self:
        """Update statistics and drop superseded partitions from the catalog. Later queries must resolve the name again."""
        if self._entry is not None:
            state = self.register()._shown
            if state.write:
                self._ranges.forget_partitions(
                    partition.values for partition in self._replaced(state)
                )
            (self._ranges if state.write else self._entry.storage("whole")).analyze(
                state.visible
            )
        return self

    def discard_replaced(self, state: TableState | None = None) -> list[str]:
        state = state or self.state()
        stale_partitions = self._replaced(state)
        if self._entry is not None:
            self.register()._ranges.forget_partitions(
                partition.values for partition in stale_partitions
            )
        stale_write_dirs = super().discard_replaced(state)
        stale_partitions = [
            partition
            for partition in stale_partitions
            if self._folder(partition.write) not in stale_write_dirs
        ]
        for partition in stale_partitions:
            self.files.discard(
                self._folder(partition.write), partition.subfolder.partition("/")[0]
            )
        return stale_write_dirs + list(
            filter(self.files.exists, self._paths(stale_partitions))
        )

    def _folders(self, state: TableState) -> dict[str, int]:
        active_partitions = self.partitions(state)
        versions = [
            parse_write_version(partition.write) for partition in active_partitions
        ]
        return (
            dict(zip(self._paths(active_partitions), versions))
            if state.write
            else super()._folders(state)
        )

    def _write(self, df: DataFrame, path: str, base: TableState) -> None:
        active_partitions = self.partitions(base)
        unsplit_ranges = {
            partition.keys: [partition.keys] for partition in active_partitions
        }
        self._write_ranges(
            df,
            [],
            unsplit_ranges | self._split(self._keys_of(df, base), active_partitions),
            base,
            path,
        )

    def _show(self, state: TableState) -> None:
        columns = ", ".join(map(quoted, state.visible.names))
        if not state.write:
            unpartitioned_table = self._entry.storage("whole")
            unpartitioned_table.show_folder(self._only_folder(state), state.schema, {})
            self._entry.show_query(
                f"SELECT {columns} FROM {catalog.quote_identifier(unpartitioned_table.name)}",
                state.properties,
            )
            return
        active_partitions = self.partitions(state)
        num_buckets = int(state.properties[_BUCKETS])
        table_existed = self._ranges.ensure_partitioned(
            self.location, state.schema, _PARTITION_SCHEMA, self.keys, num_buckets
        )
        registered_version = (
            self._shown.version if table_existed and self._shown else -1
        )
        new_partitions = [
            partition
            for partition in active_partitions
            if parse_write_version(partition.write) > registered_version
        ]
        self._ranges.add_partitions(partition.values for partition in new_partitions)
        if any(partition.write == state.write for partition in new_partitions):
            self._ranges.measure_partitions({WRITE_ID_COLUMN: state.write})
        # This predicate holds for every row. Including it lets the optimizer prune partitions for a key lookup.
        range_predicate = "{0} >= {1} AND {0} <= {2}".format(
            key_position_sql(self.keys, state.schema), KEY_FROM, KEY_TO
        )
        source_sql = f"{catalog.quote_identifier(self._ranges.name)} WHERE {_among(active_partitions)} AND {range_predicate}"
        self._entry.show_query(f"SELECT {columns} FROM {source_sql}", state.properties)

    def _applied(
        self,
        source_df: DataFrame,
        base: TableState,
        state: TableState,
        merge_fn: MergeStep,
        co_located_merge_fn: MergeStep | None,
    ) -> tuple[DataFrame | None, list[DataFrame], dict[KeyRange, list[KeyRange]]]:
        """Apply a merge step to the affected ranges. Return the rows and range splits as `_write_ranges` expects them."""
        keys_df = self._keys_of(source_df, state)
        active_partitions = self.partitions(base)
        if active_partitions:
            range_splits = self._split(keys_df, active_partitions)
            affected_partitions = [
                partition
                for partition in active_partitions
                if partition.keys in range_splits
            ]
            range_groups = (
                self._runs(affected_partitions, base) if co_located_merge_fn else {}
            )
            shuffle_paths = self._paths(
                sorted(set(affected_partitions).difference(*range_groups.values()))
            )
        else:
            range_groups, shuffle_paths = {}, list(self._folders(base))
            range_splits = self._split(
                keys_df.union(
                    self._keys_of(self._rows(shuffle_paths, state.schema), state)
                ),
                active_partitions,
            )
        source_df = source_df.withColumns(
            {
                key.name: F.col(quoted(key.name)).cast(key.dataType)
                for key in keys_df.schema
            }
        )
        range_filter = partial(in_ranges, self.keys, state.schema)
        shuffled_df = None
        co_located_dfs = [
            align_to_target(
                co_located_merge_fn(
                    target_df.to(state.schema), source_df.where(range_filter([group]))
                ),
                state.schema,
            )
            for group, target_df in self._in_buckets(range_groups).items()
        ]
        if shuffle_paths or not range_groups:
            shuffled_df = align_to_target(
                merge_fn(
                    self._rows(shuffle_paths, state.schema),
                    source_df.where(~range_filter(range_groups)),
                ),
                state.schema,
            )
        return shuffled_df, co_located_dfs, range_splits

    def _split(
        self, keys: DataFrame, active_partitions: Sequence[Partition]
    ) -> dict[KeyRange, list[KeyRange]]:
        if active_partitions:
            return split_affected_ranges(
                keys,
                [partition.keys for partition in active_partitions],
                self.range_keys,
            )
        return {
            key_range: [key_range] for key_range in INITIAL_RANGES
        } | split_affected_ranges(keys, INITIAL_RANGES, self.range_keys, close=True)

    def _write_ranges(
        self,
        spread: DataFrame | None,
        co_located_dfs: Sequence[DataFrame],
        range_splits: Mapping[KeyRange, list[KeyRange]],
        base: TableState,
        path: str,
    ) -> None:
        """Write all rows in one job. Only `spread`, the rows that are not already co-located by bucket, is shuffled."""
        ranges = sorted(chain(*range_splits.values()))
        num_buckets = int(base.properties[_BUCKETS])
        if not ranges:
            return
        output_dfs = (
            [with_key_range(reduce(DataFrame.union, co_located_dfs), self.keys, ranges)]
            if co_located_dfs
            else []
        )
        if spread is not None:
            bucket_id = F.pmod(F.hash(*map(quoted, self.keys)), F.lit(num_buckets))
            bucketed_df = with_key_range(spread, self.keys, ranges).withColumn(
                "_bucket", bucket_id
            )
            output_dfs.append(
                bucketed_df.hint("rebalance", KEY_FROM, "_bucket").drop("_bucket")
            )
        output_df = reduce(DataFrame.union, output_dfs)
        writer = (
            output_df.write.partitionBy(KEY_FROM, KEY_TO)
            .bucketBy(num_buckets, *self.keys)
            .sortBy(*self.keys)
        )
        catalog.save_bucketed(self.spark, writer, path)
        # A range that is now empty still needs a directory to supersede its old partition.
        for key_range in ranges:
            self.files.make_folder(f"{path}/{Partition(key_range, '').subfolder}")

    def _runs(
        self, affected_partitions: Sequence[Partition], state: TableState
    ) -> dict[KeyRange, list[Partition]]:
        """Group the affected partitions for co-located merges.

        This requires a catalog entry, which is Spark's only source of bucketing metadata. Group size is
        capped because a scan reads each bucket with a single task.
        """
        if self._entry is None:
            return {}
        max_group_bytes = int(state.properties[_BUCKETS]) * BUCKET_TASK_BYTES.of(
            self.spark
        )
        range_sizes = zip(
            (partition.keys for partition in affected_partitions),
            map(self.files.size, self._paths(affected_partitions)),
        )
        range_groups = islice(
            coalesce_ranges(range_sizes, max_group_bytes),
            CO_LOCATED_RUNS.of(self.spark),
        )
        return {
            group: [
                partition
                for partition in affected_partitions
                if group.overlaps(partition.keys)
            ]
            for group in range_groups
        }

    def _in_buckets(
        self, range_groups: Mapping[KeyRange, list[Partition]]
    ) -> dict[KeyRange, DataFrame]:
        if not range_groups:
            return {}
        # Re-register the partitions: one dropped from the catalog would read as empty, and the merge would lose its rows.
        self.register()._ranges.add_partitions(
            partition.values for partition in chain(*range_groups.values())
        )
        target_df = catalog.read_table(self.spark, self._ranges.name)
        return {
            group: target_df.where(_among(partitions))
            for group, partitions in range_groups.items()
        }

    def _published(self, state: TableState) -> list[Partition]:
        """List the stored partitions of published writes up to `state`, oldest first. Listings are cached per write."""
        partitions_by_write = {
            write_id: self._listed.get(write_id) or self._partitions_of(write_id)
            for write_id in self._writes(state)
        }
        self._listed = partitions_by_write
        return list(chain(*partitions_by_write.values()))

    def _partitions_of(self, write_id: str) -> list[Partition]:
        paths = (
            self.files.glob(f"{self._folder(write_id)}/{KEY_FROM}=*/{KEY_TO}=*")
            if self._is_published(write_id)
            else []
        )
        bounds = [
            [int(segment.partition("=")[2]) for segment in path.split("/")[-2:]]
            for path in paths
        ]
        return [Partition(KeyRange(*pair), write_id) for pair in bounds]

    def _replaced(self, state: TableState) -> list[Partition]:
        return sorted(set(self._published(state)) - set(self.partitions(state)))

    def _paths(self, partitions: Collection[Partition]) -> list[str]:
        return [
            f"{self._folder(partition.write)}/{partition.subfolder}"
            for partition in partitions
        ]

    def _keys_of(self, df: DataFrame, state: TableState) -> DataFrame:
        return align_to_target(df, StructType([state.schema[key] for key in self.keys]))


def _among(partitions: Collection[Partition]) -> str:
    return in_list_sql(
        f"concat({WRITE_ID_COLUMN}, '/', {KEY_FROM})",
        [f"{partition.write}/{partition.keys.key_from}" for partition in partitions],
    )
