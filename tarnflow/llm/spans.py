"""Text spans reported by detectors. Offsets are in code points, and the end is exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

SPANS_TYPE = ArrayType(
    StructType()
    .add("kind", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the index of their kind in `kinds`."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def redact(text: str, spans: Iterable[Span], placeholder: str) -> str:
    """Replace each span with `placeholder`, merging overlapping spans. Spans must be sorted by start offset."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
