"""Restore captured rows to disk as a raw log, or split them into batches for stream replay.

A capture is a table with one row per landed line or record. Its `object_key` column is the path
of the row's source file, relative to the bronze location.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tarnflow.datasets import Dataset
from tarnflow.functions.clock import to_timestamp_column
from tarnflow.functions.json_text import to_json_line
from tarnflow.settings import shuffle_partitions
from tarnflow.sources.raw_log import FOLDER, LINE, RawLog, parent_folder

OBJECT_KEY = "object_key"
LANDED_AT = "landed_at"

# Captured files with more lines than this are split into parts so they can be restored in parallel.
_LINES_PER_PART = 1_000_000


def record_line(dataset: Dataset, *extra_columns: str) -> Column:
    """Serialize a record as a JSON line in the source feed's format, appending `extra_columns`."""
    fields = [
        F.col(dataset.renames.get(name, name)).alias(name)
        for name in dataset.bronze_schema.names
    ]
    return to_json_line(*fields, *extra_columns)


def restore_folders(
    log: RawLog, capture_df: DataFrame, line: Column, load_id: str | None = None
) -> None:
    """Write captured lines to their original date partitions, compacted into a few large files."""
    log.land(
        capture_df.select(parent_folder(OBJECT_KEY).alias(FOLDER), line.alias(LINE)),
        load_id,
    )


def restore_files(
    log: RawLog, capture_df: DataFrame, line: Column, line_number_column: str
) -> None:
    """Write each captured file to a `file=<name>` subdirectory of its original partition, preserving line order."""
    partition_columns = [
        parent_folder(OBJECT_KEY).alias(FOLDER),
        F.substring_index(OBJECT_KEY, "/", -1).alias("file"),
    ]
    lines_df = capture_df.select(
        *partition_columns, line_number_column, line.alias(LINE)
    )
    part_index = F.floor(F.col(line_number_column) / _LINES_PER_PART)
    repartitioned_df = lines_df.repartition(
        shuffle_partitions(log.spark), FOLDER, "file", part_index
    )
    log.land(
        repartitioned_df.sortWithinPartitions(FOLDER, "file", line_number_column).drop(
            line_number_column
        ),
        arranged=True,
    )


def split_by_time(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split the rows into consecutive batches at the given cutoffs. Null timestamps go in the last batch."""
    already_emitted = F.lit(False)
    for cutoff in cutoffs:
        before_cutoff = F.col(time_column).isNotNull() & (
            F.col(time_column) < _cutoff_column(df, time_column, cutoff)
        )
        yield df.where(before_cutoff & ~already_emitted)
        already_emitted = before_cutoff
    yield df.where(~already_emitted)


def _cutoff_column(df: DataFrame, time_column: str, cutoff: datetime) -> Column:
    if isinstance(df.schema[time_column].dataType, TimestampNTZType):
        return F.lit(cutoff.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    return to_timestamp_column(cutoff)
