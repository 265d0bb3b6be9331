"""Fast, memory-bounded tokenization that produces exactly the same token ids as the `tokenizers` library."""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarnflow.llm.batches import (
    byte_lengths,
    cache_per_worker,
    slice_by_size,
    from_utf8_buffers,
    to_utf8_buffers,
)
from tarnflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache, word_starts
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_ENCODE_BATCH_BYTES = 100_000
_PHRASE_WORDS = 64


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def shared_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder and its word cache. Only the driver needs access to the file."""
    return cache_per_worker(spark, Encoder, Path(path).read_text(encoding="utf-8"))


class _Chunk(NamedTuple):
    begin: int
    end: int
    encoding: Encoding
    ids: list[int]

    def word_starts(self, low: int, high: int) -> dict[int, int]:
        """Map the character offset of each pre-token starting in [low, high) to the index of its first token."""

        def char_offset(token: int) -> int:
            return self.begin + self.encoding.token_to_chars(token)[0]

        token_to_word = self.encoding.token_to_word
        tokens = range(len(self.ids))
        tokens_in_range = tokens[
            bisect_left(tokens, low, key=char_offset) : bisect_left(
                tokens, high, key=char_offset
            )
        ]
        return {
            char_offset(token): token
            for token in reversed(tokens_in_range)
            if token and token_to_word(token) != token_to_word(token - 1)
        }


class Encoder:
    """Encodes text to token ids without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark allocates one core per task.
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.margin = max(
            [8, *(len(token["content"]) for token in config["added_tokens"])]
        )
        self.by_words = _splits_before_spaces(config)
        self.words = WordCache(self._encode_words)
        # A byte-level vocabulary stores each byte as one character, but stores added tokens as plain text.
        bytes_by_id = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        bytes_by_id |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self.token_bytes = np.bincount(
            list(bytes_by_id), list(bytes_by_id.values())
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. If the tokenizer allows it, each distinct word is encoded only once."""
        return self.words.encode(texts) if self.by_words else self._encode_each(texts)

    def spliced(
        self,
        text: str,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> Iterator[list[int]]:
        """Encode a text of any length in overlapping chunks, yielding consecutive lists of token ids.

        Adjacent chunks are joined at a splice point (see `_seam`). If their overlap has none, e.g. inside a very
        long word, the overlap is doubled until one is found or the left chunk reaches the end of the text.
        """
        left = self._chunk(text, 0, chunk_chars)
        start_token = 0
        while left.end < len(text):
            begin = left.end - overlap_chars
            right = self._chunk(text, begin, left.end + chunk_chars)
            while (splice_point := self._seam(left, right)) is None and left.end < len(
                text
            ):
                left = self._chunk(text, left.begin, 2 * left.end - begin)
                right = self._chunk(text, begin, left.end + chunk_chars)
            if splice_point is None:
                break
            yield left.ids[start_token : splice_point[0]]
            left, start_token = right, splice_point[1]
        yield left.ids[start_token:]

    def _seam(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Find a splice point: the token index in each chunk from which the right chunk matches the full-text encoding.

        BPE merges never cross a pre-token boundary, and the pre-tokenizer scans left to right with a short
        lookahead. A pre-token far enough from the left chunk's truncated end is therefore also a pre-token of
        the full text, and a right chunk that starts a pre-token at the same offset is aligned from there on.
        The margin excludes special tokens split by a chunk boundary. As a safeguard against tokenizers
        that behave differently, both chunks must also produce the same ids for that pre-token.
        """
        left_starts, right_starts = (
            chunk.word_starts(right.begin + self.margin, left.end - self.margin)
            for chunk in (left, right)
        )
        for offset, next_offset in pairwise(
            sorted(left_starts.keys() & right_starts.keys())
        ):
            if (
                left.ids[left_starts[offset] : left_starts[next_offset]]
                == right.ids[right_starts[offset] : right_starts[next_offset]]
            ):
                return left_starts[offset], right_starts[offset]
        return None

    def _chunk(self, text: str, begin: int, end: int) -> _Chunk:
        encoding = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        return _Chunk(begin, min(end, len(text)), encoding, encoding.ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated into phrases to amortize tokenizer call overhead, then split the ids by token byte length."""
        data, offsets = to_utf8_buffers(words)
        is_phrase_boundary = ~word_starts(data)[offsets] | (
            np.arange(len(offsets)) % _PHRASE_WORDS == 0
        )
        ids = self._encode_each(
            from_utf8_buffers(data, offsets[is_phrase_boundary])
        ).values
        token_ends = np.cumsum(self.token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right"), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], TOKEN_IDS_TYPE)]
        for span in slice_by_size(byte_lengths(texts), _ENCODE_BATCH_BYTES):
            batch = texts[span].to_pylist()
            if len(batch) == 1:
                ids = [
                    np.fromiter(chain.from_iterable(self.spliced(batch[0])), np.uint32)
                ]
            else:
                ids = [
                    encoding.ids
                    for encoding in self.tokenizer.encode_batch_fast(
                        batch, add_special_tokens=False
                    )
                ]
            encoded_batches.append(pa.array(ids, TOKEN_IDS_TYPE))
        return pa.concat_arrays(encoded_batches)


def _splits_before_spaces(config: dict) -> bool:
    """Return whether a space after a visible character always starts a new pre-token, regardless of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and config["model"].get("type") == "BPE"
        and not (
            config["model"].get("continuing_subword_prefix")
            or config["model"].get("end_of_word_suffix")
        )
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
