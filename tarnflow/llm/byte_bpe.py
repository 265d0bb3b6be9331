"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of the tokens ending at
a given byte, exactly one is therefore compatible with the last token of the preceding prefix. A prefix
table of these last tokens captures the encoding of every prefix, and no entry depends on a later byte of
its piece. Stored tables can thus be appended to and edited without re-encoding the whole text.
All jobs in this module read each row once and require no shuffle.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tarnflow.llm.batches import concat_by_ids, map_slices, cache_per_worker
from tarnflow.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# The default pre-tokenization pattern. Each match, called a piece, is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# With the default pattern, a space after a non-whitespace character always starts a piece, regardless of context.
_WORD_START = re.compile(r"(?<=\S) |\Z")
_LAST_WORD_START = re.compile(r"(?s)(?:.*\S(?= ))?")
# The default pattern also never splits a word made up of plain letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PAIR_CACHE_SIZE = 1 << 18


class PrefixEncoder:
    """BPE encoder for one rank file. Bytes are represented as Latin-1 strings for the Aho-Corasick automaton.

    A custom pattern may match or look around across any space, so it is always applied to the full text.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        tokens = sorted(ranks, key=ranks.get)
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or sum(len(token) == 1 for token in tokens) < 256
        ):
            raise ValueError(
                "the ranks must count up from 0 and include every single byte"
            )
        self.token_bytes = pa.array(tokens, pa.binary())
        self._sizes = [len(token) for token in tokens]
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._endings = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            if len(token) > 1:
                self._add_merge(
                    rank,
                    [
                        (ranks.get(token[:n]), ranks.get(token[n:]))
                        for n in range(1, len(token))
                    ],
                )
            self._endings.add_word(token.decode("latin-1"), rank)
        self._endings.make_automaton()
        self._longest = max(self._sizes)
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        # Python's regex engines use different Unicode versions from tiktoken. This one agrees on letters and digits.
        self._splitter = Split(Regex(pattern), "isolated")
        self._parts_words = pattern == SPLIT_PATTERN
        self.words = WordCache(
            lambda words: pa.array(map(self._ids_of, words.to_pylist()), TOKEN_IDS_TYPE)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Recently seen words and pieces are served from a cache."""
        if self._parts_words:
            return self.words.encode(texts)
        pieces = [
            [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
            for text in texts.to_pylist()
        ]
        return self.words.encode_split(pa.array(pieces, pa.list_(pa.string())))

    def table(self, text: str) -> list[int]:
        """Build the prefix table: for each byte, the last token in the encoding of its piece up to that byte."""
        return [
            token for piece in self._pieces(text) for token in self._extended([], piece)
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Recover the token ids from a prefix table by backtracking from its end."""
        token_ids, end = [], len(table)
        while end:
            token_ids.append(table[end - 1])
            end -= self._sizes[token_ids[-1]]
        return token_ids[::-1]

    def edited(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> list[int]:
        """Return the table after replacing `text[start:end]`, re-encoding only changed pieces from the edit onward."""
        low, high = 0, len(text)
        if self._parts_words:
            low = _LAST_WORD_START.match(text, 0, start).end()
            high = _WORD_START.search(text, end + 1).start()
        window_offset = len(text[:low].encode())
        edit_offset = len(text[:start].encode())
        old_pieces = self._pieces(text[low:high])
        bounds = list(accumulate(map(len, old_pieces), initial=window_offset))
        piece_ends = dict(zip(bounds, bounds[1:]))
        tables_by_piece = {
            piece: table[offset : piece_ends[offset]]
            for piece, offset in zip(old_pieces, bounds)
        }
        new_table = table[:window_offset]
        for piece in self._pieces(text[low:start] + replacement + text[end:high]):
            offset = len(new_table)
            prefix = table[
                offset : min(
                    edit_offset, piece_ends.get(offset, offset), offset + len(piece)
                )
            ]
            new_table += tables_by_piece.get(piece) or self._extended(prefix, piece)
        return new_table + table[bounds[-1] :]

    def _ids_of(self, word: str) -> list[int]:
        """Encode a word or piece. Pieces are not re-split, as a pattern may match differently out of context."""
        if self._parts_words and not _PLAIN_WORD.fullmatch(word):
            return self.ids(self.table(word))
        return self.ids(self._extended([], word.encode().decode("latin-1")))

    def _extended(self, table: list[int], piece: str) -> list[int]:
        """Extend a partial prefix table in place to cover the whole piece, and return it."""
        is_compatible = self._fits
        sizes = self._sizes
        next_pos = len(table)
        for pos, token in self._endings.iter(piece, max(0, next_pos - self._longest)):
            if pos == next_pos and (
                pos < sizes[token] or is_compatible(table[pos - sizes[token]], token)
            ):
                table.append(token)
                next_pos += 1
        return table

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE preserves the boundary between two tokens.

        Their merges are undone in reverse order. At each step, the two sub-tokens at the boundary
        must not have a merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        get_merge_rank = self._merges.get
        parts = self._parts
        rank_limit = len(self._sizes)
        while get_merge_rank((left, right), rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _add_merge(
        self, rank: int, candidate_pairs: Sequence[tuple[int | None, int | None]]
    ) -> None:
        for pair in candidate_pairs:
            if None not in pair and all(
                part < rank or self._sizes[part] == 1 for part in pair
            ):
                if self._stay_apart(*pair):
                    self._parts[rank], self._merges[pair] = pair, rank
                    return
        raise ValueError(f"token {rank} is not a merge of two earlier ones")

    def _pieces(self, text: str) -> list[str]:
        return [
            piece.encode().decode("latin-1")
            for piece, _ in self._splitter.pre_tokenize_str(text)
        ]


def encode_documents(
    documents_df: DataFrame,
    ranks_path: str,
    decoded: bool = False,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and the token `ids`. Special tokens are neither added nor recognised.

    Null or empty text yields no tokens. Duplicate rows and null document ids are preserved. Time and memory
    are linear in the text length, even for a single long word. Equal-rank merges are applied leftmost first.

    Args:
        ranks_path: Path to a rank file with one line per token: its base64-encoded bytes and its rank.
        decoded: Whether to also decode the ids in the same task, into a `decoded` column.
        pattern: The vocabulary's split pattern, in `tokenizers` regex syntax. Text between
            matches also forms a piece, so no bytes are dropped.
    """
    get_encoder = _shared_prefix_encoder(documents_df.sparkSession, ranks_path, pattern)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = get_encoder().encode(batch["text"])
        return [
            batch["doc_id"],
            ids,
            *([concat_by_ids(ids, get_encoder().token_bytes)] if decoded else []),
        ]

    return map_slices(
        _select_texts(documents_df),
        encode,
        "doc_id bigint, ids array<int>" + ", decoded binary" * decoded,
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` bytes, which may end mid-character.

    `decoded` is null if `ids` is null or contains a null or out-of-vocabulary id.
    """
    get_encoder = _shared_prefix_encoder(encoded_df.sparkSession, ranks_path)

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        vocabulary = get_encoder().token_bytes
        ids = batch["ids"]
        in_vocabulary = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(vocabulary))
        )
        tokens = pa.ListArray.from_arrays(
            ids.offsets, vocabulary.take(pc.if_else(in_vocabulary, ids.values, None))
        )
        return [
            batch["doc_id"],
            pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None),
        ]

    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), "ids")
    return map_slices(ids_df, decode, "doc_id bigint, decoded binary")


def build_prefix_tables(
    documents_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Like `encode_documents`, but also return `text` and its `last_tokens` prefix table for incremental edits."""
    initial_df = documents_df.select(
        "doc_id", F.col("text").alias("whole"), F.lit("").alias("text")
    )
    initial_df = initial_df.withColumn("last_tokens", F.lit([]).cast("array<int>"))
    return append_text(initial_df, ranks_path, F.col("whole"), pattern)


def edit_text(
    tables_df: DataFrame,
    ranks_path: str,
    start: Column,
    end: Column,
    replacement: Column,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Replace the code points in `[start, end)` of each text and update its prefix table incrementally.

    The result equals running `build_prefix_tables` on the edited texts. Bounds are clamped to the text,
    a null bound means the end of the text, an `end` before `start` inserts, and a null replacement is
    treated as empty. The ranks and pattern must match those used to build the tables.
    """
    get_encoder = _shared_prefix_encoder(tables_df.sparkSession, ranks_path, pattern)

    def apply_edits(batch: pa.RecordBatch) -> list[Sequence]:
        edits = list(zip(*(column.to_pylist() for column in batch.columns[1:])))
        new_texts = [
            text[:low] + new_text + text[high:]
            for text, _, low, high, new_text in edits
        ]
        new_tables = [get_encoder().edited(*edit) for edit in edits]
        return [
            batch["doc_id"],
            new_texts,
            new_tables,
            [get_encoder().ids(table) for table in new_tables],
        ]

    text_length = F.length("text")
    low = F.least(text_length, F.greatest(F.coalesce(start, text_length), F.lit(0)))
    high = F.least(text_length, F.greatest(F.coalesce(end, text_length), low))
    edit_columns = (
        low.alias("low"),
        high.alias("high"),
        F.coalesce(replacement, F.lit("")).alias("replacement"),
    )
    edits_df = tables_df.select(
        F.col("doc_id").cast("bigint"), "text", "last_tokens", *edit_columns
    )
    return map_slices(
        edits_df,
        apply_edits,
        "doc_id bigint, text string, last_tokens array<int>, ids array<int>",
    )


def append_text(
    tables_df: DataFrame, ranks_path: str, suffix: Column, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Append `suffix` to each text and update its prefix table, without re-encoding a word the suffix continues."""
    return edit_text(
        tables_df, ranks_path, F.length("text"), F.length("text"), suffix, pattern
    )


def _select_texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def _shared_prefix_encoder(
    spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> Callable[[], PrefixEncoder]:
    return cache_per_worker(
        spark, PrefixEncoder, Path(ranks_path).read_bytes(), pattern
    )
