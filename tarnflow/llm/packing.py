"""Pack training examples into sequences subject to multiple limits.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector
Bin Packing", 2011). Examples are hash-partitioned into pools of a few megabytes, which mixes the
sources and bounds task memory. Each pool is encoded and packed independently, at the cost of
about one partially filled sequence per thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import byte_lengths
from tarnflow.llm.encoding import Encoder, shared_encoder
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

POOL_BYTES = 4_000_000

# Fixed cost added to each row's text size, so the number of rows per pool is also bounded.
_ROW_OVERHEAD_BYTES = 1_000
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Piece(NamedTuple):
    example: int
    start: int
    length: int
    loss_tokens: int


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    end_id: int = 0,
    shortest_cut: int | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack examples into sequences, returning one row per piece of an example with its position in a sequence.

    An example's token ids are its prompt (excluded from the loss), then `text`, then `end_id`.
    Each token belongs to exactly one piece. A null text or prompt is treated as empty, so the
    example still gets its `end_id`. Duplicate rows and rows with a null id are packed like any
    other. Ties go to the smaller id, and the result does not depend on input partitioning.

    Args:
        shortest_cut: If set, a gap of at least this many tokens that no piece fits is filled with a
            prefix of another example. Otherwise, only examples that exceed a limit are split.

    Returns:
        `doc_id`; the piece's `start` within the example's `doc_tokens` tokens; its `length`, of which the
        last `loss_tokens` count towards the loss; its `offset` in sequence `sequence_id`; and its `ids` as
        little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be positive")
    prompt = F.col(prompt_column) if prompt_column else F.lit("")
    df = examples.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(prompt, F.lit("")).alias("prompt"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    total_bytes = (
        df.agg(
            F.sum(
                F.octet_length("prompt") + F.octet_length("text") + _ROW_OVERHEAD_BYTES
            )
        ).first()[0]
        or 1
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "prompt", "text"),
        F.lit(math.ceil(total_bytes / pool_bytes)),
    )
    get_encoder = shared_encoder(examples.sparkSession, tokenizer_path)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = key[0].as_py() << 32
        for chunk in _split_oversized_pool(batches, 2 * pool_bytes):
            pieces = _pack_pool(
                chunk, get_encoder(), limits, end_id, shortest_cut, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    partitioned = (
        df.withColumn("pool", pool_id)
        .repartition("pool")
        .sortWithinPartitions("pool", "doc_id", "prompt", "text")
    )
    return partitioned.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def fill_sequences(
    sizes: np.ndarray,
    prompt_sizes: np.ndarray,
    limits: SequenceLimits,
    shortest_cut: int | None = None,
) -> Iterator[list[Piece]]:
    """Yield the pieces of each packed sequence, given each example's total and prompt token counts.

    Sequences are filled greedily: among the pieces that fit, pick the one whose demand vector has the
    largest dot product with the remaining capacity, both expressed as fractions of the limits.
    """

    def take_prefix(
        example: int, start: int, end: int, max_tokens: int, max_loss_tokens: int
    ) -> Piece:
        prompt_tokens = max(0, prompt_sizes[example] - start)
        length = min(end - start, max_tokens, prompt_tokens + max_loss_tokens)
        return Piece(example, start, length, max(0, length - prompt_tokens))

    pending = []
    for example, size in enumerate(sizes.tolist()):
        start = 0
        while start < size:
            piece = take_prefix(example, start, size, limits.tokens, limits.loss_tokens)
            start += piece.length
            if piece.length == limits.tokens:
                yield [piece]
            else:
                pending.append(piece)

    capacity = np.array(limits, np.float64)
    demands = np.array(
        [(piece.length, 1, piece.loss_tokens) for piece in pending], np.float64
    ).T.copy()
    is_packed = np.zeros(len(pending), bool)
    while not is_packed.all():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            fits = (
                ~is_packed & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if fits.any():
                best_idx = int(np.argmax((remaining / capacity**2) @ demands * fits))
                piece, is_packed[best_idx] = pending[best_idx], True
            elif (
                shortest_cut
                and min(remaining[0], remaining[2]) >= shortest_cut
                and not is_packed.all()
            ):
                best_idx = int(np.argmax(demands[0] * ~is_packed))
                example, start, length, loss_tokens = pending[best_idx]
                piece = take_prefix(
                    example, start, start + length, int(remaining[0]), int(remaining[2])
                )
                pending[best_idx] = Piece(
                    example,
                    start + piece.length,
                    length - piece.length,
                    loss_tokens - piece.loss_tokens,
                )
                demands[:, best_idx] -= (piece.length, 0, piece.loss_tokens)
            else:
                break
            sequence.append(piece)
            remaining -= (piece.length, 1, piece.loss_tokens)
        yield sequence


def _split_oversized_pool(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted pool as one batch, or split it at each multiple of `limit` bytes if long or duplicate rows made it too large."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_seen = 0
        for batch in batches:
            sizes = (
                byte_lengths(batch["prompt"]).astype(np.int64)
                + byte_lengths(batch["text"])
                + _ROW_OVERHEAD_BYTES
            )
            chunk_ids = (bytes_seen + np.cumsum(sizes) - sizes) // limit
            bytes_seen += sizes.sum()
            yield from (
                (chunk_id, batch.filter(chunk_ids == chunk_id))
                for chunk_id in np.unique(chunk_ids)
            )

    for _, group in groupby(assign_chunk_ids(), itemgetter(0)):
        yield pa.concat_batches([sub_batch for _, sub_batch in group])


def _pack_pool(
    batch: pa.RecordBatch,
    encoder: Encoder,
    limits: SequenceLimits,
    end_id: int,
    shortest_cut: int | None,
    first_sequence_id: int,
) -> pa.RecordBatch:
    prompts = encoder.encode(batch["prompt"])
    texts = encoder.encode(batch["text"])
    token_ids = [
        np.concatenate(
            [prompt.values.to_numpy(), text.values.to_numpy(), [end_id]],
            dtype="<u4",
            casting="unsafe",
        )
        for prompt, text in zip(prompts, texts)
    ]
    sizes = np.array([len(example) for example in token_ids], np.int64)
    pieces, positions = [], []
    for sequence_idx, sequence in enumerate(
        fill_sequences(sizes, prompts.value_lengths().to_numpy(), limits, shortest_cut)
    ):
        offset = 0
        for piece in sequence:
            pieces.append(piece)
            positions.append((first_sequence_id + sequence_idx, offset))
            offset += piece.length
    example_indices, starts, lengths, loss_tokens = np.array(pieces, np.int64).T
    sequence_ids, offsets = np.array(positions, np.int64).T
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(example_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": sizes[example_indices],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": pa.array(
                [
                    token_ids[p.example][p.start : p.start + p.length].tobytes()
                    for p in pieces
                ],
                pa.binary(),
            ),
        }
    )
