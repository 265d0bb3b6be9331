"""Helpers for applying Python functions to Arrow batches of text with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Intermediate arrays use tens of bytes per byte of text, so each batch is processed in slices of this size.
SLICE_BYTES = 2_000_000


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    cum_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_sizes, cum_sizes[start] - sizes[start] + limit, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls.

    The offsets hold the start of each string, followed by the end of the last one.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of `to_utf8_buffers`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def concat_by_ids(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    """Look up each list of IDs in `vocab` and concatenate the matching tokens into one value per list.

    `id_lists` must be unsliced and must not contain nulls.
    """
    tokens = vocab.take(id_lists.values)
    offsets = np.frombuffer(tokens.buffers()[1], np.int32)[id_lists.offsets.to_numpy()]
    data = tokens.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(
        vocab.type, len(id_lists), [None, pa.py_buffer(offsets), data]
    )


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args: object
) -> Callable[[], Tool]:
    """Return a getter that lazily calls `factory(*args)` once per worker and caches the result across tasks.

    The arguments are broadcast, so they must be bounded in size (for example, a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(*broadcast.value["arguments"])
        return broadcast.value["tool"]

    return get_or_create


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to size-bounded slices of each Arrow batch, without splitting individual rows.

    `func` must return one sequence of values for each output column in `schema_ddl`.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def estimate_sizes(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return 4 * column.value_lengths().fill_null(0).to_numpy()
        return (
            np.full(len(column), 8)
            if pa.types.is_primitive(column.type)
            else byte_lengths(column)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                sum(map(estimate_sizes, batch.columns)), slice_bytes
            ):
                columns = func(batch.take(np.arange(row_slice.start, row_slice.stop)))
                yield pa.record_batch(
                    [
                        pa.array(values, field.type)
                        for values, field in zip(columns, schema)
                    ],
                    schema,
                )

    return df.mapInArrow(process_batches, schema_ddl)


def apply_text_udf(
    func: Callable[[pa.Array], Sequence], return_type: DataType, text_col: Column
) -> Column:
    """Apply `func` as an Arrow UDF to size-bounded slices of `text_col`, without splitting individual strings.

    `func` must return one value per input string. Nulls are treated as empty strings.
    """
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[span]), arrow_type)
            for span in slice_by_size(byte_lengths(texts), SLICE_BYTES)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *chunks])

    return F.arrow_udf(process_batch, return_type)(F.coalesce(text_col, F.lit("")))
