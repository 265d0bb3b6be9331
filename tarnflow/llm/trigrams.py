"""Prefilter texts for regex matching using an inverted trigram index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8
bytes with A-Z lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnflow.llm.batches import to_utf8_buffers
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Subpatterns that can match more strings than this are not tracked as an exact set.
_MAX_ALTERNATIVES = 16


class TrigramQuery(NamedTuple):
    """A boolean query: the AND of its terms, or the OR if `either` is set. Each term is a trigram or a subquery."""

    either: bool
    terms: tuple[bytes | TrigramQuery, ...]

    def trigrams(self) -> Iterator[bytes]:
        for term in self.terms:
            yield from term.trigrams() if isinstance(term, TrigramQuery) else [term]


MATCH_ALL = TrigramQuery(False, ())


def build_trigram_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Build a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required."""
    if pattern.flags & re.IGNORECASE and not pattern.flags & re.ASCII:
        return MATCH_ALL  # Unicode case folding equates letters that the index treats as distinct.
    return _to_query(_analyze_sequence(syntax.parse(pattern.pattern, pattern.flags)))


class TrigramIndex:
    """Maps each given trigram to a posting list: the sorted indices of the texts that contain it."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]):
        data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
        data_int32 = data.astype(np.int32)
        codes = data_int32[:-2] << 16 | data_int32[1:-1] << 8 | data_int32[2:]
        trigram_to_code = {
            trigram: int.from_bytes(trigram, "big") for trigram in trigrams
        }
        positions = np.flatnonzero(
            np.isin(
                codes, np.fromiter(trigram_to_code.values(), np.int32), kind="table"
            )
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = positions + 3 <= offsets[text_indices + 1]
        codes, text_indices = codes[positions[in_bounds]], text_indices[in_bounds]
        self.everything = np.arange(len(texts))
        self.postings = {
            trigram: np.unique(text_indices[codes == code])
            for trigram, code in trigram_to_code.items()
        }

    def search(self, query: TrigramQuery) -> np.ndarray:
        posting_lists = [
            self.search(term) if isinstance(term, TrigramQuery) else self.postings[term]
            for term in query.terms
        ]
        return (
            reduce(np.union1d if query.either else np.intersect1d, posting_lists)
            if posting_lists
            else self.everything
        )


# The result of analyzing a subpattern: the exact set of strings it can match if small, otherwise a query.
_MatchInfo = frozenset[bytes] | TrigramQuery
_EMPTY_MATCH = frozenset([b""])


def _analyze_sequence(nodes: Iterable) -> _MatchInfo:
    queries, suffixes = [], _EMPTY_MATCH
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            queries += [_to_query(suffixes), match_info]
            suffixes = _EMPTY_MATCH
        elif len(suffixes) * len(match_info) > _MAX_ALTERNATIVES:
            queries.append(_to_query(suffixes))
            suffixes = match_info
        else:
            suffixes = frozenset(
                left + right for left in suffixes for right in match_info
            )
    if not queries:
        return suffixes
    return TrigramQuery(
        False,
        tuple(term for term in [*queries, _to_query(suffixes)] if term != MATCH_ALL),
    )


def _analyze_node(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return frozenset([chr(value).encode().lower()])
        case syntax.IN if all(kind is syntax.LITERAL for kind, _ in value):
            return _analyze_alternation([_analyze_node(*item) for item in value])
        case syntax.AT:
            return _EMPTY_MATCH
        case syntax.SUBPATTERN if not value[1]:
            return _analyze_sequence(value[3])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([_EMPTY_MATCH, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(body)) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        if len(merged := frozenset().union(*branches)) <= _MAX_ALTERNATIVES:
            return merged
    return _any_of([_to_query(branch) for branch in branches])


def _to_query(match_info: _MatchInfo) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    return _any_of(
        [
            TrigramQuery(False, tuple(text[i : i + 3] for i in range(len(text) - 2)))
            for text in sorted(match_info)
        ]
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return MATCH_ALL if MATCH_ALL in queries else TrigramQuery(True, tuple(queries))
