"""Change data feed that emits an event whenever a record inserts a key or changes its content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from tarnflow.datasets import INGESTION_TIME, Dataset, build_schema
from tarnflow.operators.columns import (
    all_not_null,
    fields_differ,
    extract_struct_fields,
)
from tarnflow.operators.history import change_type
from tarnflow.operators.timeline import Timeline, max_before, running_sum
from tarnflow.sources.captures import LANDED_AT
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.scratch import materialize
from tarnflow.streaming.batches import MicroBatch, start_batches


class ChangeFeed:
    """Stores change events in `location/events` and the latest record per key in `location/state`."""

    def __init__(self, spark: SparkSession, location: str, dataset: Dataset):
        self.dataset = dataset
        key_fields = self._columns(*dataset.keys)
        record_type = StructType(self._columns(*dataset.ranking))
        event_fields = build_schema(
            version=IntegerType(), landed_at=TimestampType(), change_type=StringType()
        )
        event_schema = StructType(
            [
                *key_fields,
                *event_fields,
                *self._columns(*dataset.content, INGESTION_TIME),
            ]
        )
        state_schema = StructType(
            [*key_fields, *build_schema(record=record_type, version=LongType())]
        )
        self.events = DayPartitionedTable(spark, f"{location}/events", event_schema)
        layout = {"buckets": dataset.buckets, "range_keys": dataset.range_keys}
        self._state = KeyedTable(
            spark, f"{location}/state", dataset.keys, **layout
        ).ensure(state_schema)

    def start(
        self, records: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over records that arrive in `landed_at` order.

        Records with the same `landed_at` must arrive together. A record older than its key's state
        emits no event. The output does not depend on micro-batch boundaries.
        """
        return start_batches(records, checkpoint, self._advance, every, [self._state])

    def _advance(self, batch: MicroBatch) -> None:
        # Events are appended idempotently before the state is updated, so a replay still sees the old state.
        if self._state.state().holds(batch.bookmark):
            return
        keys = self.dataset.keys
        transitions_df = materialize(self._steps(batch.rows), "change-steps")
        events_df = transitions_df.select(
            "*",
            *extract_struct_fields("record", [*self.dataset.content, INGESTION_TIME]),
        ).where(F.col("changed"))
        self.events.append(events_df, batch.load_id)
        new_state_df = transitions_df.groupBy(*keys).agg(
            F.max("record").alias("record"), F.max("version").alias("version")
        )
        self._state.upsert(new_state_df, ["record", "version"], batch.bookmark)

    def _steps(self, records: DataFrame) -> DataFrame:
        """Return the records that supersede their key's state, with a `changed` flag and a version."""
        keys = list(self.dataset.keys)
        valid_df = records.where(all_not_null([*keys, LANDED_AT]))
        incoming_df = valid_df.select(
            *keys, LANDED_AT, F.struct(*self.dataset.ranking).alias("record")
        )
        # Stored state has a null landing time, so it sorts before all incoming records for its key.
        state_df = self._state.read_around(incoming_df).join(
            incoming_df.select(*keys).distinct(), keys, "left_semi"
        )
        timeline = Timeline.of(
            incoming_df.unionByName(
                materialize(state_df, "change-states"), allowMissingColumns=True
            ),
            keys,
            order=[LANDED_AT],
            merge_ties=[
                F.max("record").alias("record"),
                F.max("version").alias("stored_version"),
            ],
        )
        record = F.col("record")
        previous = F.col("before")
        is_incoming = F.col(LANDED_AT).isNotNull()
        content_changed = fields_differ("record", "before", self.dataset.content)
        transitions = (
            timeline.scan(before=max_before(record))
            .where(previous.isNull() | (record > previous))
            .with_columns(
                changed=is_incoming & (previous.isNull() | content_changed),
                change_type=change_type(previous),
            )
            .drop("before")
            .scan(
                version=running_sum(
                    F.coalesce("stored_version", F.col("changed").cast("bigint"))
                )
            )
        )
        return transitions.rows.where(is_incoming).drop("stored_version")

    def _columns(self, *names: str) -> list[StructField]:
        return [self.dataset.record_schema[name] for name in names]
