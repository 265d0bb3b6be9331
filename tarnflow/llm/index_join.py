"""Single-pass join of corpus hashes against an index of any size, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.storage.scratch import materialize

# Each hash sets _BITS_SET bits in one 64-bit word. At 4 hashes per word, the false positive rate is 1 in 140.
_BITS_SET, _HASHES_PER_WORD = 3, 4


def make_index_join(
    index: DataFrame, hash_col: str, max_broadcast_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins a DataFrame with a stored index on a 64-bit hash column.

    An index with up to `max_broadcast_rows` rows is broadcast. For a larger index, a Bloom filter of at most
    that many words is broadcast instead, and rows that pass it go through a shuffle join, where Spark splits
    skewed keys. The filter has no false negatives, so the result is the same. Null hashes never match.
    """
    if (index_size := index.count()) <= max_broadcast_rows:
        return lambda df: df.join(F.broadcast(index), hash_col)
    num_words = min(max_broadcast_rows, index_size // _HASHES_PER_WORD + 1)
    bloom_df = materialize(
        build_bloom_filter(index, hash_col, num_words), "bloom-filter"
    )
    return lambda df: apply_bloom_filter(df, hash_col, bloom_df, num_words).join(
        index.hint("merge"), hash_col
    )


def build_bloom_filter(index: DataFrame, hash_col: str, num_words: int) -> DataFrame:
    """Build a blocked Bloom filter, with one row per non-zero word."""
    return index.groupBy(_bloom_word_index(hash_col, num_words).alias("_word")).agg(
        F.bit_or(_bloom_bit_mask(hash_col)).alias("_bits")
    )


def apply_bloom_filter(
    df: DataFrame, hash_col: str, bloom_df: DataFrame, num_words: int
) -> DataFrame:
    """Keep rows whose hash passes a `num_words`-word filter from `build_bloom_filter`, including false positives."""
    all_bits_set = F.col("_bits").bitwiseAND(
        _bloom_bit_mask(hash_col)
    ) == _bloom_bit_mask(hash_col)
    return df.join(
        F.broadcast(bloom_df),
        (_bloom_word_index(hash_col, num_words) == F.col("_word")) & all_bits_set,
        "left_semi",
    )


def _bloom_word_index(hash_col: str, num_words: int) -> Column:
    return F.shiftrightunsigned(hash_col, 6 * _BITS_SET) % num_words


def _bloom_bit_mask(hash_col: str) -> Column:
    bit_positions = [
        F.shiftrightunsigned(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_SET)
    ]
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
