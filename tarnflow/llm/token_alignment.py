"""Align the tokens of two tokenizers for cross-vocabulary distillation.

Both tokenizers encode the text with a leading space. Tokens with overlapping byte ranges are linked, and
shared token boundaries split the links into groups; see `merge_path`. Alignment needs no shuffle. Counting
linked id pairs shuffles one row per pair per task, since pairs are pre-aggregated by document and then by task.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from tarnflow.llm.batches import (
    byte_lengths,
    concat_by_ids,
    map_slices,
    cache_per_worker,
)
from tarnflow.llm.encoding import Encoder
from tarnflow.llm.merge_path import SEGMENT_STEPS, TokenLinks, overlaps
from tarnflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tarnflow.storage.scratch import materialize
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Maximum number of id pairs whose counts are broadcast, most frequent first. Each takes about 80 bytes.
MAX_BROADCAST_PAIRS = 1_000_000

_SLICE_BYTES = 1_000_000
_SPACE_MARKER = "▁"
_SEPARATORS = _IN_GROUP, _AFTER_A, _AFTER_B, _AT_END = ",", "|", ";", ""
_ALIGNMENT_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string,"
    " pairs array<struct<a_id: int, b_id: int, links: int>>"
)
_POSITIONS_SCHEMA = ", a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int, group: int>>"


class TokenizerAdapter(NamedTuple):
    """Common tokenizer interface: `encode` takes space-prefixed texts, and `token_bytes` maps each id to its bytes."""

    encode: Callable[[pa.Array], pa.ListArray]
    token_bytes: pa.Array

    def ends(self, ids: pa.ListArray) -> np.ndarray:
        return np.cumsum(byte_lengths(self.token_bytes)[ids.values.to_numpy()])


def align_tokens(
    documents_df: DataFrame,
    a_path: str,
    b_path: str,
    positions: bool = False,
    piece_steps: int = SEGMENT_STEPS,
) -> DataFrame:
    """Align two tokenizations of each row's text. Special tokens are treated as plain text.

    Text that is null, empty, or does not round-trip byte for byte through both tokenizers has no
    tokens and yields zeros, an empty string and empty lists. Duplicate rows and null ids are
    preserved. Text is never truncated, and memory use is proportional to its length.

    Args:
        a_path: Path to a byte-level `tokenizers` `.json` file or a `sentencepiece` `.model` file. Likewise `b_path`.
        positions: Also return `a_ids`, `b_ids` and all `links`, each with its token indices and `group`.
        piece_steps: Number of merge steps per segment. Does not affect the result.

    Returns:
        `doc_id`; the token counts `n_a` and `n_b`; `n_groups` and `n_links`; the ids in `groups`, formatted as
        `a1,a2|b1;a3|b2,b3`; and the sorted, distinct `pairs` of linked ids, each with its count of `links`.
    """
    tokenizer_files = [
        (Path(path).suffix, Path(path).read_bytes()) for path in (a_path, b_path)
    ]
    get_aligner = cache_per_worker(
        documents_df.sparkSession, _Aligner, *tokenizer_files
    )

    def align_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *get_aligner().columns(batch["text"], piece_steps, positions),
        ]

    prefixed_text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(
        ""
    )
    input_df = documents_df.select(
        F.col("doc_id").cast("bigint"), prefixed_text.alias("text")
    )
    return map_slices(
        input_df,
        align_batch,
        _ALIGNMENT_SCHEMA + _POSITIONS_SCHEMA * positions,
        _SLICE_BYTES,
    )


def count_token_pairs(alignments_df: DataFrame) -> DataFrame:
    """Count the `documents` containing each linked (`a_id`, `b_id`) pair.

    `is_best` flags the most frequent pair for each `a_id`, including ties. Duplicate rows count as separate documents.
    """
    counts_df = (
        alignments_df.select(F.inline("pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    # Each a_id has at most one row per b_id, which bounds the window partition size.
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    alignments_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace `pairs` with scores for how frequent each alignment's links are across the corpus.

    `n_best` counts links whose pair is flagged `is_best`, and `count_sum` sums the pair counts of all links; see
    `count_token_pairs`. Both are 0 if there are no links. The input is materialized, so drop unneeded columns first.

    The most frequent pairs cover most links and use a size-limited broadcast join. Only links with
    rarer pairs go through a shuffle join, which keeps that join small and free of hot keys.
    """
    passthrough_cols = [
        name
        for name in alignments_df.columns
        if name not in ("pairs", "n_best", "count_sum")
    ]
    indexed_df = alignments_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*passthrough_cols).alias("kept"),
        "pairs",
    )
    materialized_df = materialize(indexed_df, "alignments", large_rows=True)
    counts_df = materialize(count_token_pairs(materialized_df), "pair-counts")
    links_df = join_pair_counts(
        materialized_df.select("row", F.inline("pairs")), counts_df, max_broadcast_pairs
    )
    scores_df = links_df.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    )
    score_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")
    ]
    return (
        materialized_df.drop("pairs")
        .join(scores_df.hint("merge"), "row", "left")
        .select("kept.*", *score_cols)
    )


def join_pair_counts(
    links_df: DataFrame, counts_df: DataFrame, max_broadcast_pairs: int
) -> DataFrame:
    """Inner join links with the materialized output of `count_token_pairs` on `a_id` and `b_id`."""
    join_keys = ["a_id", "b_id"]
    threshold = broadcast_count_threshold(counts_df, max_broadcast_pairs)
    frequent_pairs_df = counts_df.where(F.col("documents") >= threshold)
    matched_df = links_df.join(F.broadcast(frequent_pairs_df), join_keys)
    if threshold == 1:
        return matched_df
    unmatched_df = links_df.join(
        F.broadcast(frequent_pairs_df.select(join_keys)), join_keys, "left_anti"
    )
    return matched_df.unionByName(
        unmatched_df.join(
            counts_df.where(F.col("documents") < threshold).hint("merge"), join_keys
        )
    )


def broadcast_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most `max_pairs` pairs have a count at or above it."""
    histogram = counts_df.groupBy(F.length(F.bin("documents"))).count().collect()
    return min(
        2**power
        for power in range(64)
        if sum(n for bit_length, n in histogram if bit_length > power) <= max_pairs
    )


class _Aligner:
    """Aligns a batch of texts as one byte sequence. Every text ends on a shared token boundary, so links never span texts."""

    def __init__(self, *tokenizer_files: tuple[str, bytes]):
        self.a, self.b = [
            {
                ".json": _load_byte_level_tokenizer,
                ".model": _load_sentencepiece_tokenizer,
            }[suffix](content)
            for suffix, content in tokenizer_files
        ]
        self.id_limit = max(len(self.a.token_bytes), len(self.b.token_bytes))
        self.labels = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(self.id_limit)
                for separator in _SEPARATORS
            ]
        )

    def columns(self, texts: pa.Array, piece_steps: int, positions: bool) -> list:
        a_ids, b_ids = self._lossless(texts)
        links = overlaps(self.a.ends(a_ids), self.b.ends(b_ids), piece_steps)
        a_offsets = a_ids.offsets.to_numpy()
        b_offsets = b_ids.offsets.to_numpy()
        group_ends = np.flatnonzero(np.diff(links.group, append=-1))
        link_offsets = np.searchsorted(links.a, a_offsets)
        group_offsets = np.searchsorted(group_ends, link_offsets)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(link_offsets))
        columns = [
            *map(np.diff, (a_offsets, b_offsets, group_offsets, link_offsets)),
            self._written(a_ids, b_ids, links, group_ends),
            self._pairs(
                text_indices,
                a_ids.values.to_numpy()[links.a],
                b_ids.values.to_numpy()[links.b],
                len(texts),
            ),
        ]
        if positions:
            local_indices = [
                indices - offsets[text_indices]
                for indices, offsets in zip(
                    links, (a_offsets, b_offsets, group_offsets)
                )
            ]
            columns += [
                a_ids,
                b_ids,
                _to_list_array(
                    link_offsets, dict(zip(TokenLinks._fields, local_indices))
                ),
            ]
        return columns

    def _lossless(self, texts: pa.Array) -> list[pa.ListArray]:
        encoded = [tokenizer.encode(texts) for tokenizer in (self.a, self.b)]
        decoded = [
            concat_by_ids(ids, tokenizer.token_bytes)
            for ids, tokenizer in zip(encoded, (self.a, self.b))
        ]
        is_lossless = pc.and_(
            *(
                pc.equal(decoded_bytes, texts.cast(pa.binary()))
                for decoded_bytes in decoded
            )
        )
        return (
            encoded
            if pc.all(is_lossless).as_py()
            else self._lossless(pc.if_else(is_lossless, texts, ""))
        )

    def _written(
        self,
        a_ids: pa.ListArray,
        b_ids: pa.ListArray,
        links: TokenLinks,
        group_ends: np.ndarray,
    ) -> pa.Array:
        run_lengths = np.column_stack(
            [
                np.diff(token_indices[group_ends], prepend=-1)
                for token_indices in (links.a, links.b)
            ]
        ).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ids, separator_codes = np.zeros((2, len(is_a)), np.int32)
        ids[is_a], ids[~is_a] = a_ids.values.to_numpy(), b_ids.values.to_numpy()
        run_ends = np.cumsum(run_lengths) - 1
        offsets = a_ids.offsets.to_numpy() + b_ids.offsets.to_numpy()
        for separator, indices in (
            (_AFTER_A, run_ends[::2]),
            (_AFTER_B, run_ends[1::2]),
            (_AT_END, offsets[offsets > 0] - 1),
        ):
            separator_codes[indices] = _SEPARATORS.index(separator)
        return concat_by_ids(
            pa.ListArray.from_arrays(offsets, ids * len(_SEPARATORS) + separator_codes),
            self.labels,
        )

    def _pairs(
        self,
        text_indices: np.ndarray,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        num_texts: int,
    ) -> pa.ListArray:
        bits = self.id_limit.bit_length()
        keys, link_counts = np.unique(
            (text_indices << bits | a_ids) << bits | b_ids, return_counts=True
        )
        fields = {
            "a_id": keys >> bits & (1 << bits) - 1,
            "b_id": keys & (1 << bits) - 1,
            "links": link_counts,
        }
        return _to_list_array(
            np.searchsorted(keys, np.arange(num_texts + 1) << 2 * bits), fields
        )


def _to_list_array(offsets: np.ndarray, fields: dict[str, np.ndarray]) -> pa.ListArray:
    items = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, items)


def _load_byte_level_tokenizer(definition: bytes) -> TokenizerAdapter:
    encoder = Encoder(json.dumps({**json.loads(definition), "added_tokens": []}))
    # Printable bytes map to themselves; the rest map, in order, to code points starting at U+0100.
    printable = {ord(character) for character in ByteLevel.alphabet()}
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    tokens = map(
        encoder.tokenizer.id_to_token, range(encoder.tokenizer.get_vocab_size())
    )
    return TokenizerAdapter(
        encoder.encode,
        pa.array(
            [token.translate(code_point_to_byte).encode("latin-1") for token in tokens]
        ),
    )


def _load_sentencepiece_tokenizer(definition: bytes) -> TokenizerAdapter:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = [model.id_to_piece(token_id) for token_id in range(model.get_piece_size())]
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def encode(texts: pa.Array) -> pa.ListArray:
        """Encode without the leading space, which the model adds itself unless the text is empty."""
        prefixed_texts = texts.to_pylist()
        encoded = model.encode([text[1:] for text in prefixed_texts], num_threads=1)
        return pa.array(
            [
                [model.piece_to_id(_SPACE_MARKER)] if text == " " else ids
                for text, ids in zip(prefixed_texts, encoded)
            ],
            TOKEN_IDS_TYPE,
        )

    preserves_spaces = model.normalize(" a  b ") == "  a  b ".replace(
        " ", _SPACE_MARKER
    )
    can_cache_words = preserves_spaces and not any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    )
    return TokenizerAdapter(
        WordCache(encode).encode if can_cache_words else encode, pa.array(token_bytes)
    )
