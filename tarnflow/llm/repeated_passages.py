"""Remove passages that already appear in an earlier document, using sharded Aho-Corasick automata.

1. Each window of words is assigned an anchor, its minimizer (smallest n-gram hash), so identical
   windows have identical anchors. Consecutive windows sharing an anchor form a segment. Only segments
   whose anchor occurs in at least two documents are kept, which is a small fraction of the corpus.
2. Distinct segments are compared window by window. Adjacent windows that recur in exactly the same
   segments are merged into a verified passage, whose text is taken from its earliest document.
3. Each shard of documents receives the passages for its segments, compiles them into a word-level
   automaton, and scans its full texts with it. Words are removed only on an automaton match.

Every grouping either uses partial aggregation or is bounded by a single document, so even a passage
shared by a third of the corpus causes no task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tarnflow.llm.batches import byte_lengths, apply_text_udf, slice_by_size
from tarnflow.llm.word_hashes import ngram_hashes, split_words, word_hashes
from tarnflow.operators.joins import lookup_join
from tarnflow.storage.scratch import materialize, scratch_scope
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# An automaton scans its passages' first words linearly, so small shards are faster. Only the
# passages of a very long text reach the automaton size limit. Memory use is about 80 bytes per word.
_SHARD_BYTES = 100_000
_AUTOMATON_BYTES = 1_000_000

# Word ids are encoded as code points starting here, above the surrogate range.
_FIRST_SYMBOL = 0x10000

# A segment spans `windows` windows from word `start`, with its anchor at word offset `lead`. `form` is its content hash.
_SEGMENT_FIELDS = ("anchor", "form", "start", "windows", "lead")
_SEGMENTS_TYPE = ArrayType(
    StructType([StructField(name, LongType()) for name in _SEGMENT_FIELDS])
)
_DOCUMENT = ["doc_id", "version"]
_FORM = ["anchor", "form"]


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated passages and return `doc_id`, `n_words`, `n_removed` and the remaining `text` for each row.

    A word is removed if it is part of `window` consecutive words that also appear in a document with
    a smaller id. The remaining words are joined with single spaces. Matching uses the original input,
    and repeats within a single document are ignored. Null or empty text has no words. Rows with the
    same id are each processed but not deduplicated against each other. Rows with a null id neither
    lose words nor cause removals from other rows. Each text is loaded in full, so memory use is
    proportional to its length.
    """
    docs_df = documents.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    with scratch_scope(documents.sparkSession):
        segments_df = _find_repeated_segments(docs_df, window)
        distinct_segments_df = _deduplicate_segments(docs_df, segments_df, window)
        doc_passages_df = (
            segments_df.select(*_DOCUMENT, *_FORM)
            .join(_verify_passages(distinct_segments_df, window), _FORM)
            .where(F.col("first_doc") < F.col("doc_id"))
            .groupBy(*_DOCUMENT)
            .agg(F.collect_set(F.struct("passage", "first_doc")).alias("passages"))
        )
        doc_passages_df = materialize(doc_passages_df, "passages", outlive_scope=True)
    joined_df = lookup_join(docs_df, doc_passages_df, _DOCUMENT).select(
        "doc_id", "text", "passages"
    )
    return joined_df.mapInArrow(
        _remove_passages_from_batches,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def _find_repeated_segments(docs_df: DataFrame, window: int) -> DataFrame:
    segments = apply_text_udf(
        partial(_extract_segments, window=window), _SEGMENTS_TYPE, F.col("text")
    )
    with scratch_scope(docs_df.sparkSession):
        segments_df = materialize(
            docs_df.where(F.col("doc_id").isNotNull()).select(
                *_DOCUMENT, F.inline(segments)
            ),
            "stretches",
        )
        anchors_df = (
            segments_df.groupBy("anchor")
            .agg((F.min("doc_id") < F.max("doc_id")).alias("recurs"))
            .where("recurs")
        )
        repeated_df = lookup_join(
            segments_df, anchors_df.drop("recurs"), ["anchor"], "inner"
        )
        return materialize(repeated_df, "stretches", outlive_scope=True)


def _deduplicate_segments(
    docs_df: DataFrame, segments_df: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment with its text, window hashes, and the first and last document containing it."""
    distinct_segments_df = segments_df.groupBy(*_FORM).agg(
        F.min(F.struct(*_DOCUMENT, "start", "windows", "lead")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    doc_segments_df = (
        distinct_segments_df.select(*_FORM, "first.*", "last_doc")
        .groupBy(*_DOCUMENT)
        .agg(F.collect_list(F.struct(*_SEGMENT_FIELDS, "last_doc")).alias("forms"))
    )
    all_words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    segment_words = F.slice(
        "all_words", F.col("start") + 1, F.col("windows") + window - 1
    )
    hashes = apply_text_udf(
        partial(_window_hashes, window=window), ArrayType(LongType()), F.col("joined")
    )
    segment_texts_df = (
        lookup_join(docs_df, doc_segments_df, _DOCUMENT, "inner")
        .select(
            F.col("doc_id").alias("first_doc"), all_words.alias("all_words"), "forms"
        )
        .select("first_doc", "all_words", F.inline_outer("forms"))
        .select(
            *_FORM,
            "first_doc",
            "last_doc",
            "lead",
            F.array_join(segment_words, " ").alias("joined"),
        )
        .distinct()
    )
    return materialize(segment_texts_df.withColumn("hashes", hashes), "forms")


def _verify_passages(distinct_segments_df: DataFrame, window: int) -> DataFrame:
    """Return each segment's passages that occur in multiple documents, with the earliest document as `first_doc`.

    Identical windows have the same offset (`reach`) from their anchor, which aligns all segments sharing an anchor.
    """
    windows_df = distinct_segments_df.select(
        *_FORM,
        "first_doc",
        "last_doc",
        "lead",
        F.posexplode("hashes").alias("at", "window"),
    )
    repeated_windows_df = (
        windows_df.groupBy("anchor", "window")
        .agg(
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
            F.min_by("form", "first_doc").alias("form"),
            F.bit_xor("form").alias("holders"),
            F.min(F.col("at") - F.col("lead")).alias("reach"),
        )
        .where(F.col("first_doc") < F.col("last_doc"))
    )
    ranges_df = repeated_windows_df.groupBy(*_FORM, "holders", "first_doc").agg(
        F.min("reach").alias("from"),
        F.max("reach").alias("to"),
        F.min_by("window", "reach").alias("window"),
    )
    words = F.slice(
        F.split("joined", " "),
        F.col("lead") + F.col("from") + 1,
        F.col("to") - F.col("from") + window,
    )
    passages_df = lookup_join(
        ranges_df, distinct_segments_df.select(*_FORM, "lead", "joined"), _FORM, "inner"
    ).select("anchor", "window", "first_doc", F.array_join(words, " ").alias("passage"))
    passages_df = materialize(passages_df, "passages")
    segment_passages_df = lookup_join(
        windows_df.select(*_FORM, "window"), passages_df, ["anchor", "window"], "inner"
    )
    return materialize(segment_passages_df.drop("window"), "passages")


def _extract_segments(texts: pa.Array, window: int) -> pa.ListArray:
    """Return the distinct segments of each text."""
    words, offsets = word_hashes(texts)
    starts, row_indices = _window_starts(offsets, window)
    ngram_size = max(1, 2 * window // 5)
    anchor_hashes = ngram_hashes(words, ngram_size)
    minimizer_positions = _minimizer_positions(anchor_hashes, window - ngram_size + 1)[
        starts
    ]
    first_windows = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
    segment_hashes = np.add.reduceat(ngram_hashes(words, window)[starts], first_windows)
    window_counts = np.diff(first_windows, append=len(starts))
    segment_rows = row_indices[first_windows]
    unique_idx = np.sort(
        np.unique(segment_hashes + segment_rows.astype(np.uint64), return_index=True)[1]
    )
    segment_starts = starts[first_windows[unique_idx]]
    anchor_positions = minimizer_positions[first_windows[unique_idx]]
    fields = (
        anchor_hashes[anchor_positions],
        segment_hashes[unique_idx],
        segment_starts - offsets[segment_rows[unique_idx]],
        window_counts[unique_idx],
        anchor_positions - segment_starts,
    )
    values = pa.StructArray.from_arrays(
        [field.view(np.int64) for field in fields], _SEGMENT_FIELDS
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(segment_rows[unique_idx], np.arange(len(texts) + 1)), values
    )


def _window_hashes(texts: pa.Array, window: int) -> pa.ListArray:
    words, offsets = word_hashes(texts)
    starts, row_indices = _window_starts(offsets, window)
    hashes = ngram_hashes(words, window)[starts].view(np.int64)
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), hashes
    )


def _window_starts(offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and row index of every window that fits within a single text."""
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(
        np.arange(len(row_indices)) + window <= offsets[row_indices + 1]
    )
    return starts, row_indices[starts]


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes, by their upper 32 bits."""
    keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in slice_by_size(byte_lengths(batch["text"]), _SHARD_BYTES):
            yield _remove_passages_from_shard(batch[shard_slice])


def _remove_passages_from_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_words(shard["text"])
    doc_ranges = list(
        zip(shard["doc_id"].to_pylist(), offsets.tolist(), offsets[1:].tolist())
    )
    keep_mask = np.ones(len(words), bool)
    for vocabulary, automaton in _build_automata(shard["passages"].flatten()):
        symbols = _encode_as_chars(
            pc.index_in(words, vocabulary).fill_null(len(vocabulary))
        )
        for doc_id, start, end in doc_ranges:
            for match_end, (length, first_doc) in automaton.iter(symbols[start:end]):
                if doc_id is not None and first_doc < doc_id:
                    keep_mask[
                        start + match_end + 1 - length : start + match_end + 1
                    ] = False
    kept_offsets = np.append(0, np.cumsum(keep_mask))[offsets]
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "text": pc.binary_join(
                pa.ListArray.from_arrays(kept_offsets, words.filter(keep_mask)), " "
            ),
        }
    )


def _build_automata(
    passages: pa.StructArray,
) -> Iterator[tuple[pa.Array, ahocorasick.Automaton]]:
    """Yield (vocabulary, automaton) pairs for the distinct passages, using vocabulary indices as symbols."""
    texts = pc.unique(passages.field("passage"))
    first_docs = (
        passages.field("first_doc")
        .take(pc.index_in(texts, passages.field("passage")))
        .to_pylist()
    )
    for chunk_slice in slice_by_size(byte_lengths(texts), _AUTOMATON_BYTES):
        words, offsets = split_words(texts[chunk_slice])
        words = words.dictionary_encode()
        symbols = _encode_as_chars(words.indices)
        automaton = ahocorasick.Automaton()
        for start, end, first_doc in zip(
            offsets.tolist(), offsets[1:].tolist(), first_docs[chunk_slice]
        ):
            automaton.add_word(symbols[start:end], (end - start, first_doc))
        automaton.make_automaton()
        yield words.dictionary, automaton


def _encode_as_chars(word_ids: pa.Array) -> str:
    """Encode word ids as a string with one character per word."""
    return (
        (word_ids.to_numpy() + _FIRST_SYMBOL)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
