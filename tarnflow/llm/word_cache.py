"""Encode text word by word, caching token ids so that a worker does not re-encode repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnflow.llm.batches import from_utf8_buffers, to_utf8_buffers
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_CACHE_BYTES = 10_000_000


class WordCache:
    """Caches token ids per word. Only valid for tokenizers whose tokens never cross a `word_starts` boundary.

    Args:
        encode_words: Returns the token ids of each word. Every word after a text's first includes its leading space.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffers(texts)
        is_boundary = word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return self._joined(
            from_utf8_buffers(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
        )

    def encode_split(self, texts: pa.ListArray) -> pa.ListArray:
        """Like `encode`, but for texts that the caller has already split into words."""
        return self._joined(texts.values, texts.offsets.to_numpy())

    def _joined(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > _CACHE_BYTES:
            self._words, self._ids = pa.array([], pa.string()), pa.array(
                [], TOKEN_IDS_TYPE
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces that follow visible ASCII or U+00C0 to U+07FF."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == 0x20) & is_visible[:-1]
    return is_word_start
