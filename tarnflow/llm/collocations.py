"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

The corpus is read once to build an FM-index per shard of about two million words. N-grams are then grown
one word at a time. Each shard extends its intervals, the interval sizes are summed across shards by a 64-bit
phrase fingerprint, and the intervals of the frequent phrases feed the next iteration. From trigrams onward,
a phrase is counted only if both its (n-1)-word prefix and suffix are frequent (Apriori pruning, which is
lossless). Finally, each frequent phrase is decoded from the index of one shard that contains it.

Neither the texts nor the indexes are shuffled, and even the most common phrase costs only one row per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.llm.batches import (
    byte_lengths,
    slice_by_size,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tarnflow.llm.fm_index import SEPARATOR_SYMBOL, Index, Intervals
from tarnflow.settings import shuffle_partitions
from tarnflow.storage.scratch import materialize, scratch_scope
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

SHARD_WORDS = 2_000_000

# Default language code for documents with a null `lang`.
UNDETERMINED_LANG = "und"

# Word delimiters and segment delimiters. Both end a word, and phrases never span a segment delimiter.
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\v\f\r"

_SLICE_SIZE = 1_000_000

# A shard's index is split into rows of this many symbols, so neither Python nor the JVM copies it all at once.
_SYMBOLS_PER_ROW = 32_768

_INTERVALS_SCHEMA = "forward int, backward int, size int"
_WORDS_SCHEMA = f"array<struct<lang string, word string, {_INTERVALS_SCHEMA}>>"
_SHARD_SCHEMA = (
    f"shard bigint, part bigint, before binary, after binary, words {_WORDS_SCHEMA}"
)
_EXTENSIONS_SCHEMA = f"shard bigint, prefix bigint, suffix bigint, {_INTERVALS_SCHEMA}"


class _EncodedText(NamedTuple):
    """Dictionary-encoded text: a 1-based symbol per (language, word) pair, with `SEPARATOR_SYMBOL` after each segment."""

    symbols: np.ndarray
    langs: pa.Array
    words: pa.Array


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    nested_percent: int = 100,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Score the multi-word `frequent_phrases`, excluding those subsumed by a longer phrase.

    Splitting a phrase with count `a` into parts with counts `l` and `r`, in a language with `n` words
    in total, scores floor(1000 a n / (l r)) in exact arithmetic. The lowest-scoring split is reported,
    with ties going to the earliest one. `cut` is the number of words in its left part.

    Args:
        nested_percent: Drop a phrase if a longer frequent phrase containing it has at least this percentage of its count.
    """
    phrases = frequent_phrases(documents, min_count, max_words, shard_words)
    is_not_nested = 100 * F.greatest(
        "best_left", "best_right"
    ) < nested_percent * F.col("a")
    splits = (
        phrases.where(is_not_nested)
        .where("length > 1")
        .withColumn("cut", F.expr("explode(sequence(1, length - 1))"))
    )
    for count_col, index_expr in {"l": "cut", "r": "cut - length"}.items():
        part_counts = phrases.selectExpr("lang", "phrase AS part", f"a AS {count_col}")
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_expr})")
        ).join(part_counts, ["lang", "part"])
    a, n, left, right = (
        F.col(count_col).cast("decimal(19, 0)") for count_col in "anlr"
    )
    score = F.call_function("div", 1000 * a * n, left * right).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_splits.select("lang", "phrase", "a", "n", "weakest.*")


def rank_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top collocations per language with a 1-based `rank`, ordered by score, count, then phrase bytes."""
    sort_cols = F.desc("score"), F.desc("a"), "phrase"

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return df.withColumn("rank", rank.cast("bigint")).where(
            F.col("rank") <= per_language
        )

    # Salt the first pass so that many tasks prune each language before a single task does the final ranking.
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(shuffle_partitions(collocations.sparkSession))
    )
    return take_top_n(take_top_n(collocations, "lang", salt), "lang")


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Find every `phrase` of up to `max_words` words that occurs at least `min_count` times per `lang`, counting overlaps.

    Reads the `lang` and `text` columns. A-Z are lowercased, words are split on spaces and tabs, and no phrase
    spans a line break or any of `.,;:!?`. A null language becomes 'und', null or empty texts have no words,
    and duplicate rows are each counted. A very long text is never split across shards, so it enlarges its shard.
    The result does not depend on `shard_words` or on the input partitioning. Multi-word phrases are
    identified by fingerprint; the probability of a collision in ten billion words is about 1 in 500.

    Returns:
        One row per `lang` and `phrase`, with its `length`, its count `a`, the language's total word count `n`, and
        `best_left` and `best_right`: the highest count among its frequent extensions on that side, or 0 if none.
    """
    if min(min_count, max_words, shard_words) < 1:
        raise ValueError(
            "the count, the length and the size of a shard must be positive"
        )
    texts = documents.select(
        F.coalesce("lang", F.lit(UNDETERMINED_LANG)).alias("lang"),
        F.concat_ws("", "text", F.lit(".")).alias("text"),
    )
    shards = texts.mapInArrow(
        partial(_build_shard_indexes, shard_words=shard_words, depth=max_words),
        _SHARD_SCHEMA,
    )
    with scratch_scope(documents.sparkSession):
        shards = shards.withColumn(
            "shard", F.col("shard") + F.spark_partition_id() * F.lit(2**32)
        )
        shards = materialize(shards, "fm-index", large_rows=True, bucket_by="shard")
        words = shards.select(F.col("shard").alias("shard"), F.inline("words"))
        counts = words.groupBy("lang", F.col("word").alias("phrase")).agg(
            F.sum("size").alias("a")
        )
        counts = counts.where(F.col("a") >= min_count)
        if ngram_dfs := list(
            _mine_frequent_ngrams(shards, words, min_count, max_words)
        ):
            counts = counts.union(
                _cogroup_by_shard(
                    shards,
                    reduce(DataFrame.union, ngram_dfs),
                    _decode_phrases,
                    counts.schema,
                )
            )
        phrases = materialize(
            counts.withColumn("length", F.size(F.split("phrase", " "))), "phrases"
        )
        totals = words.groupBy("lang").agg(F.sum("size").alias("n"))
        return materialize(
            _with_best_extensions(phrases).join(totals, "lang"),
            "frequent-phrases",
            outlive_scope=True,
        )


def _mine_frequent_ngrams(
    shards: DataFrame, words: DataFrame, min_count: int, max_words: int
) -> Iterator[DataFrame]:
    """For each n >= 2, yield the frequent n-grams with their count `a` and index row in the first shard containing them."""
    frequent = words.select(
        "shard", F.xxhash64("lang", "word").alias("fingerprint"), *Intervals._fields
    )
    # A window lets us sum and filter in one shuffle, whereas a groupBy aggregate would have to be joined back.
    fingerprint_window = Window.partitionBy("fingerprint")
    window_cols = {
        "a": F.sum("size").over(fingerprint_window),
        "is_first": F.col("shard") == F.min("shard").over(fingerprint_window),
    }
    for length in range(2, max_words + 1):
        candidates = _cogroup_by_shard(
            shards.drop("words"),
            frequent.drop(*window_cols),
            _extend_phrases,
            _EXTENSIONS_SCHEMA,
        )
        candidates = candidates.select(
            "shard",
            F.xxhash64("prefix", "suffix").alias("fingerprint"),
            *Intervals._fields,
        )
        frequent = materialize(
            candidates.withColumns(window_cols).where(F.col("a") >= min_count),
            "extensions",
        )
        if frequent.isEmpty():
            return
        yield frequent.where("is_first").select(
            "shard", "forward", "a", F.lit(length).alias("length")
        )


def _cogroup_by_shard(
    shards: DataFrame, phrases: DataFrame, func: Callable, columns: StructType | str
) -> DataFrame:
    return (
        shards.groupBy("shard")
        .cogroup(phrases.groupBy("shard"))
        .applyInArrow(func, columns)
    )


def _with_best_extensions(phrases: DataFrame) -> DataFrame:
    suffix = "substring_index(phrase, ' ', 1 - length)"
    prefix = "substring_index(phrase, ' ', length - 1)"
    stack_expr = (
        f"stack(2, {suffix}, a, 0L, {prefix}, 0L, a) AS (phrase, best_left, best_right)"
    )
    extensions = phrases.where("length > 1").selectExpr("lang", stack_expr)
    count_cols = ["best_left", "best_right"]
    max_counts = extensions.groupBy("lang", "phrase").agg(
        *(F.max(name).alias(name) for name in count_cols)
    )
    return phrases.join(max_counts, ["lang", "phrase"], "left").fillna(0, count_cols)


def _extend_phrases(shard: pa.Table, phrases: pa.Table) -> pa.Table:
    intervals = Intervals(*(phrases[name].to_numpy() for name in Intervals._fields))
    prefixes, suffixes, extended = _load_index(shard).extend_both(intervals)
    fingerprints = phrases["fingerprint"].to_numpy()
    parent_fingerprints = {
        "prefix": fingerprints[prefixes],
        "suffix": fingerprints[suffixes],
    }
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(prefixes)),
            **parent_fingerprints,
            **extended._asdict(),
        }
    )


def _decode_phrases(shard: pa.Table, phrases: pa.Table) -> pa.Table:
    if not phrases.num_rows:
        return pa.schema(
            {"lang": pa.string(), "phrase": pa.string(), "a": pa.int64()}
        ).empty_table()
    vocabulary = pa.concat_arrays(
        [shard["words"][part].values for part in np.argsort(shard["part"].to_numpy())]
    )
    lengths = phrases["length"].to_numpy()
    vocab_indices = (
        _load_index(shard).spell(phrases["forward"].to_numpy(), lengths.max()) - 1
    )
    words = vocabulary.field("word").take(
        vocab_indices[np.arange(lengths.max()) < lengths[:, None]]
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), words), " "
    )
    return pa.table(
        {
            "lang": vocabulary.field("lang").take(vocab_indices[:, 0]),
            "phrase": texts,
            "a": phrases["a"],
        }
    )


def _load_index(shard: pa.Table) -> Index:
    part_order = np.argsort(shard["part"].to_numpy())
    return Index(
        *(
            np.concatenate(
                [_unpack_byte_planes(shard[name][part]) for part in part_order]
            )
            for name in Index._fields
        )
    )


def _build_shard_indexes(
    batches: Iterator[pa.RecordBatch], shard_words: int, depth: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[span]
        for batch in batches
        for span in slice_by_size(
            byte_lengths(batch["text"]), min(_SLICE_SIZE, shard_words)
        )
    )
    for shard_id, text in enumerate(
        iter(partial(_next_shard, map(_split, slices), shard_words), None)
    ):
        # Arrow's allocator would otherwise hold on to the hash tables' memory while NumPy sorts.
        pa.default_memory_pool().release_unused()
        yield from _index_shard(shard_id, text, depth)


def _split(rows: pa.RecordBatch) -> _EncodedText:
    """Tokenize and encode a batch. Each text must end in a segment delimiter so that words never span rows."""
    data, offsets = to_utf8_buffers(pc.ascii_lower(rows["text"]))
    is_break = np.isin(np.arange(256), list(_BREAKS))
    is_word_byte = ~np.isin(np.arange(256), list(_BLANKS + _BREAKS))
    word_mask = is_word_byte[data]
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    words = from_utf8_buffers(data[word_mask], np.append(0, np.cumsum(ends - starts)))
    encoded = _encode_words(
        rows["lang"], np.diff(np.searchsorted(starts, offsets)), words
    )
    segment_ends = np.unique(np.searchsorted(starts, np.flatnonzero(is_break[data])))
    return encoded._replace(
        symbols=np.insert(encoded.symbols, segment_ends, SEPARATOR_SYMBOL)
    )


def _next_shard(parts: Iterator[_EncodedText], shard_words: int) -> _EncodedText | None:
    buffered, word_count = [], 0
    while word_count < shard_words and (part := next(parts, None)):
        buffered.append(part)
        word_count += np.count_nonzero(part.symbols)
    if not word_count:
        return None
    symbols, langs, words = zip(*buffered)
    merged = _encode_words(pa.concat_arrays(langs), 1, pa.concat_arrays(words))
    mappings = np.split(merged.symbols, np.cumsum(list(map(len, words))))
    remapped = [
        np.insert(mapping, 0, SEPARATOR_SYMBOL)[local_symbols]
        for mapping, local_symbols in zip(mappings, symbols)
    ]
    return merged._replace(symbols=np.concatenate(remapped))


def _encode_words(
    langs: pa.Array, run_lengths: np.ndarray | int, words: pa.Array
) -> _EncodedText:
    """Dictionary-encode (language, word) pairs. Each entry of `langs` applies to its run of consecutive words."""
    langs = langs.dictionary_encode()
    words = words.dictionary_encode()
    pairs = (
        np.repeat(langs.indices.to_numpy().astype(np.int64) << 32, run_lengths)
        | words.indices.to_numpy()
    )
    symbols = pa.array(pairs).dictionary_encode()
    distinct_pairs = symbols.dictionary.to_numpy()
    vocabulary = langs.dictionary.take(distinct_pairs >> 32), words.dictionary.take(
        distinct_pairs.astype(np.int32)
    )
    return _EncodedText(symbols.indices.to_numpy() + 1, *vocabulary)


def _index_shard(
    shard: int, text: _EncodedText, depth: int
) -> Iterator[pa.RecordBatch]:
    """Build one shard's index and yield it as rows, each holding a chunk of both BWTs and of the vocabulary."""
    index = Index.of(text.symbols, depth)
    num_parts = math.ceil(len(text.symbols) / _SYMBOLS_PER_ROW)
    fields = [
        text.langs,
        text.words,
        *(values.astype(np.int32) for values in index.words()),
    ]
    vocabulary = pa.StructArray.from_arrays(
        fields, ["lang", "word", *Intervals._fields]
    )
    chunks = zip(
        *(
            np.array_split(values, num_parts)
            for values in (*index, np.arange(len(vocabulary)))
        )
    )
    for part, (before, after, vocab_indices) in enumerate(chunks):
        row = {
            "shard": [shard],
            "part": [part],
            "before": [_pack_byte_planes(before)],
            "after": [_pack_byte_planes(after)],
        }
        yield pa.record_batch(
            row
            | {
                "words": pa.ListArray.from_arrays(
                    [0, len(vocab_indices)], vocabulary.take(vocab_indices)
                )
            }
        )


def _pack_byte_planes(symbols: np.ndarray) -> bytes:
    """Serialize symbols as byte planes, least significant first. The high planes compress to almost nothing."""
    return symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(planes.as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<i4")
        .ravel()
    )
