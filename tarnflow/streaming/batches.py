"""Helpers for `foreachBatch` processing, with batch identifiers for detecting replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnflow.storage.files import FileStore
from tarnflow.storage.scratch import scratch_scope
from tarnflow.storage.table import Table


class MicroBatch(NamedTuple):
    """A micro-batch. After a restart, Spark replays the unfinished batch with the same batch ID (`number`)."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def load_id(self) -> str:
        """Idempotency key for appends."""
        return f"{self.stream_id}-{self.number}"

    @property
    def bookmark(self) -> dict[str, int]:
        """Bookmark that makes a table write idempotent."""
        return {f"stream-{self.stream_id}": self.number}


def start_batches(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[MicroBatch], None],
    every: str | None = None,
    tables: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `handler` and then checkpoints its progress.

    Args:
        tables: The tables the batches write to. After each batch, data the stream superseded in earlier
            batches is deleted, which bounds storage and gives readers one batch's duration to finish.
    """
    files = FileStore(stream_df.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The ID is tied to the checkpoint, so a stream with a new checkpoint is not mistaken for a replay.
        stream_id = files.read_json(f"{checkpoint}/metadata")["id"]
        previous_states = {table: table.state() for table in tables}
        with scratch_scope(stream_df.sparkSession):
            handler(MicroBatch(batch_df, stream_id, batch_id))
        for table, state in previous_states.items():
            table.discard_replaced(state)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
