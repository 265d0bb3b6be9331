"""64-bit hashes of words and word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words, and the start offset of each text followed by the final end offset."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_non_empty),
        np.append(0, np.cumsum(is_non_empty))[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `split_words`, but return the hash of each word."""
    words, offsets = split_words(texts)
    words = words.cast(pa.binary()).dictionary_encode()
    dictionary_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return dictionary_hashes[words.indices.to_numpy()], offsets


def ngram_hashes(unigram_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a polynomial hash of each word n-gram, built by combining windows of doubling width."""
    num_ngrams = max(0, len(unigram_hashes) - n + 1)
    hashes = np.full(num_ngrams, n, np.uint64)
    window_hashes = unigram_hashes
    offset = 0
    for width in (1 << bit for bit in range(n.bit_length())):
        factor = np.uint64(pow(int(_GOLDEN), width, 2**64))
        if n & width:
            hashes = hashes * factor + window_hashes[offset : offset + num_ngrams]
            offset += width
        if offset < n:
            window_hashes = window_hashes[:-width] * factor + window_hashes[width:]
    hashes = (hashes ^ hashes >> 30) * _MIX_1
    hashes = (hashes ^ hashes >> 27) * _MIX_2
    return hashes ^ hashes >> 31
