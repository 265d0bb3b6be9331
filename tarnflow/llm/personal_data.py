"""PII detection using strict regex patterns for fixed formats and a trained tagger for everything else.

The tagger is a conditional random field (CRF) over word shapes and surrounding context words.
Each line is one sequence, and all lines in a batch are decoded together. Detection needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.llm.batches import apply_text_udf, from_utf8_buffers, to_utf8_buffers
from tarnflow.llm.crf import Crf, train_crf
from tarnflow.llm.spans import SPANS_TYPE, Span, sort_spans, redact
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in text if digit.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) < 4 and int(value or 0) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


class PiiPattern(NamedTuple):
    """A PII regex whose leftmost non-overlapping matches are filtered by `valid`.

    Every match contains `sign` (or a digit if `sign` is empty), which allows a cheap prefilter.
    """

    kind: str
    sign: str
    expression: regex.Pattern
    valid: Callable[[str], bool]


# (*SKIP) avoids retrying from inside a run that just failed to match, which would take quadratic time.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    PiiPattern(
        "ip", ".", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4_address
    ),
    PiiPattern("card", "", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    PiiPattern(
        "phone",
        "+",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
)

_DIGIT = re.compile("[0-9]")
_PUNCTUATION = """.,;:!?"'"""
# Lookup table from byte to word-shape character. Non-ASCII bytes are treated as lowercase letters.
_CHAR_SHAPES = np.frombuffer(
    re.sub(
        rb"[0-9]",
        b"0",
        re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xff]", b"a", bytes(range(256)))),
    ),
    np.uint8,
)
# Token features as (property index, relative token position). See `_Tokens.properties`.
_FEATURE_TEMPLATES = (
    (0, 0),
    (1, -1),
    (1, 0),
    (1, 1),
    (2, -3),
    (2, -2),
    (2, -1),
    (2, 0),
    (2, 1),
)
_UNKNOWN, _EDGE, _RESERVED = 0, 1, 2


class PiiTagger(NamedTuple):
    kinds: list[str]  # Label 0 means no PII, and label i maps to kinds[i - 1].
    vocabulary: list[str]
    crf: Crf


def train_tagger(
    labelled_df: DataFrame, max_examples: int = 5_000, min_count: int = 4
) -> PiiTagger:
    """Train a tagger on short texts annotated with `spans`, such as those from `generate_labelled_examples`.

    Null texts and spans are treated as empty. Training data with no spans yields a tagger that detects nothing.

    Args:
        max_examples: Maximum number of rows collected to the driver, sampled by content hash.
        min_count: Minimum frequency of a word or shape. Rarer ones are treated as unknown.
    """
    rows = labelled_df.select(F.coalesce("text", F.lit("")).alias("text"), "spans")
    rows = rows.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    kinds = sorted({span.kind for row in rows for span in row.spans or []})
    tokens = _Tokens(pa.array([row.text for row in rows], pa.string()))
    counts = pa.concat_arrays(
        [values.take(tokens.words.indices) for values in tokens.properties]
    ).value_counts()
    vocabulary = sorted(
        counts.field("values")
        .filter(pc.greater_equal(counts.field("counts"), min_count))
        .to_pylist()
    )

    labels = np.zeros(len(tokens.starts), np.int64)
    starts, ends = tokens.code_points(np.arange(len(labels)))
    row_offsets = np.searchsorted(tokens.owners, np.arange(len(rows) + 1))
    for row, row_slice in zip(rows, map(slice, row_offsets, row_offsets[1:])):
        for span in row.spans or []:
            labels[row_slice][
                (starts[row_slice] < span.end) & (ends[row_slice] > span.start)
            ] = (kinds.index(span.kind) + 1)
    n_features = len(_FEATURE_TEMPLATES) * (len(vocabulary) + _RESERVED)
    crf = train_crf(
        tokens.features(vocabulary),
        tokens.line_lengths,
        labels,
        n_features,
        len(kinds) + 1,
    )
    return PiiTagger(kinds, vocabulary, crf)


def find_personal_data(documents: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each row, with spans sorted by start and then by kind.

    Matches from `PII_PATTERNS` are always kept, and tagger spans are added only if they overlap none
    of them. Each row is processed in full and independently, so duplicate rows and rows with null
    ids each get a result. Null or empty text produces no spans.
    """
    spans = apply_text_udf(
        lambda texts: _detect_spans(texts, tagger), SPANS_TYPE, F.col("text")
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_personal_data(
    text: Column, tagger: PiiTagger, mark: str = "<PRIVATE>"
) -> Column:
    """Replace PII in the text with `mark`. Nulls and text without PII are returned unchanged."""

    def redact_batch(texts: pa.Array) -> list[str]:
        return [
            redact(value, spans, mark)
            for value, spans in zip(texts.to_pylist(), _detect_spans(texts, tagger))
        ]

    return F.when(text.isNotNull(), apply_text_udf(redact_batch, StringType(), text))


def _detect_spans(texts: pa.Array, tagger: PiiTagger) -> list[list[Span]]:
    decoded = texts.to_pylist()
    spans_by_row = [list(_find_pattern_spans(text)) for text in decoded]
    tagger_spans: dict[int, list[Span]] = {}
    for row_idx, span in _predict_spans(texts, tagger):
        span_text = decoded[row_idx][span.start : span.end]
        if (trimmed_end := len(span_text.rstrip(_PUNCTUATION))) > (
            trimmed_start := len(span_text) - len(span_text.lstrip(_PUNCTUATION))
        ):
            tagger_spans.setdefault(row_idx, []).append(
                Span(span.kind, span.start + trimmed_start, span.start + trimmed_end)
            )
    for row_idx, spans in tagger_spans.items():
        pattern_mask = np.zeros(len(decoded[row_idx]), bool)
        for span in spans_by_row[row_idx]:
            pattern_mask[span.start : span.end] = True
        spans_by_row[row_idx] += [
            span for span in spans if not pattern_mask[span.start : span.end].any()
        ]
    kinds = [pattern.kind for pattern in PII_PATTERNS] + tagger.kinds
    return [sort_spans(spans, kinds) for spans in spans_by_row]


def _find_pattern_spans(text: str) -> Iterator[Span]:
    has_digit = _DIGIT.search(text)
    for kind, required_char, expression, is_valid in PII_PATTERNS:
        if required_char in text and (has_digit or kind == "email"):
            yield from (
                Span(kind, *match.span())
                for match in expression.finditer(text)
                if is_valid(match[0])
            )


def _predict_spans(texts: pa.Array, tagger: PiiTagger) -> Iterator[tuple[int, Span]]:
    tokens = _Tokens(texts)
    labels = tagger.crf.decode(tokens.features(tagger.vocabulary), tokens.line_lengths)
    is_boundary = (np.diff(labels, prepend=0) != 0) | (
        np.diff(tokens.lines, prepend=-1) != 0
    )
    first_tokens = np.flatnonzero(is_boundary & (labels > 0))
    last_tokens = np.flatnonzero(np.roll(is_boundary, -1) & (labels > 0))
    if len(first_tokens):
        starts = tokens.code_points(first_tokens)[0].tolist()
        ends = tokens.code_points(last_tokens)[1].tolist()
        for first_token, start, end in zip(first_tokens, starts, ends):
            yield int(tokens.owners[first_token]), Span(
                tagger.kinds[labels[first_token] - 1], start, end
            )


class _Tokens:
    """A batch of texts tokenized on ASCII whitespace, with the row index (`owners`) and line index of each token."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_utf8_buffers(texts)
        in_token = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_continuation = np.zeros(
            len(self.data) + 1, bool
        )  # True if a byte is in the same token as the previous byte
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[self.offsets] = False
        self.starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        self.owners = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.lines = self.owners + np.searchsorted(
            np.flatnonzero(self.data == 0x0A), self.starts
        )
        self.line_lengths = np.bincount(self.lines)
        self.words = from_utf8_buffers(
            self.data[in_token], np.append(0, np.cumsum(self.ends - self.starts))
        ).dictionary_encode()

    @property
    def properties(self) -> list[pa.Array]:
        """Per distinct word: its shape with non-digit runs collapsed, with all runs collapsed, and its normalized form."""
        data, offsets = to_utf8_buffers(self.words.dictionary)
        shapes = _CHAR_SHAPES[data]
        is_run_start = np.append(True, shapes[1:] != shapes[:-1])[: len(shapes)]
        is_run_start[offsets[:-1]] = True
        masks = [is_run_start | (shapes == ord("0")), is_run_start]
        word_shapes = [
            from_utf8_buffers(shapes[mask], np.append(0, np.cumsum(mask))[offsets])
            for mask in masks
        ]
        return [
            *word_shapes,
            pc.ascii_trim(pc.ascii_lower(self.words.dictionary), _PUNCTUATION),
        ]

    def features(self, vocabulary: list[str]) -> np.ndarray:
        vocabulary_array = pa.array(vocabulary, pa.string())
        word_ids = self.words.indices.to_numpy()
        property_ids = [
            pc.add(pc.index_in(values, vocabulary_array), _RESERVED)
            .fill_null(_UNKNOWN)
            .to_numpy()[word_ids]
            for values in self.properties
        ]
        positions = (
            np.arange(len(word_ids))
            - (np.cumsum(self.line_lengths) - self.line_lengths)[self.lines]
        )
        lengths = self.line_lengths[self.lines]
        features = np.empty((len(_FEATURE_TEMPLATES), len(word_ids)), np.int32)
        for template_idx, (property_idx, shift) in enumerate(_FEATURE_TEMPLATES):
            in_bounds = (positions + shift >= 0) & (positions + shift < lengths)
            features[template_idx] = np.where(
                in_bounds, np.roll(property_ids[property_idx], -shift), _EDGE
            )
            features[template_idx] += template_idx * (len(vocabulary) + _RESERVED)
        return features

    def code_points(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given tokens within their texts."""
        char_offsets = np.append(0, np.cumsum(self.data & 0xC0 != 0x80))
        text_starts = char_offsets[self.offsets[self.owners[token_indices]]]
        return (
            char_offsets[self.starts[token_indices]] - text_starts,
            char_offsets[self.ends[token_indices]] - text_starts,
        )
