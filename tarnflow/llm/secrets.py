"""Detect credentials in text using a trigram index.

The index is document-partitioned, as in a search engine: each task indexes its own texts,
intersects the posting lists for a rule's query, and runs the rule's regex only on the candidate
texts. A rule with no required trigram scans every text. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.llm.batches import apply_text_udf
from tarnflow.llm.spans import SPANS_TYPE, Span, sort_spans, redact
from tarnflow.llm.trigrams import TrigramIndex, build_trigram_query
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)


class SecretRule(NamedTuple):
    """Finds leftmost non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: re.Pattern[str]
    min_length: int = 0
    group: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        for match in self.pattern.finditer(text):
            if len(match[self.group]) >= self.min_length:
                yield Span(self.kind, *match.span())


GENERIC_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.I | re.A,
        ),
        min_length=6,
        group=2,
    ),
    SecretRule("access", re.compile(r"AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile(r"[0-9a-f]{24,}")),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("github_token", re.compile(r"\bgh[opsru]_[A-Za-z0-9]{36,}")),
    SecretRule("slack_token", re.compile(r"\bxox[abprs]-[A-Za-z0-9-]{10,}")),
    SecretRule(
        "web_token",
        re.compile(r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A),
    ),
    SecretRule(
        "private_key",
        re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    ),
    SecretRule("url_password", re.compile(r"(?<=://)[^\s:/@]+:[^\s/@]{4,}(?=@)")),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents_df: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return `doc_id` and the `spans` of detected secrets for each row, sorted by start offset, then rule order.

    Each row is scanned in full and independently, so duplicate rows and null ids are preserved.
    Null or empty text yields no spans. Spans from different rules may overlap.
    """
    return documents_df.select(
        "doc_id",
        apply_text_udf(_SecretScanner(rules).spans, SPANS_TYPE, F.col("text")).alias(
            "spans"
        ),
    )


def without_secrets(
    text: Column, rules: Sequence[SecretRule] = RULES, placeholder: str = "<SECRET>"
) -> Column:
    """Replace each secret with `placeholder`. Nulls and text without secrets are returned unchanged."""
    scanner = _SecretScanner(rules)

    def redact_batch(texts: pa.Array) -> list[str]:
        return [
            redact(value, spans, placeholder)
            for value, spans in zip(texts.to_pylist(), scanner.spans(texts))
        ]

    return F.when(text.isNotNull(), apply_text_udf(redact_batch, StringType(), text))


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.queries = [build_trigram_query(rule.pattern) for rule in rules]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        index = TrigramIndex(
            texts, {trigram for query in self.queries for trigram in query.trigrams()}
        )
        decoded = texts.to_pylist()
        spans_by_text: list[list[Span]] = [[] for _ in decoded]
        for rule, query in zip(self.rules, self.queries):
            for candidate in index.search(query).tolist():
                spans_by_text[candidate] += rule.spans(decoded[candidate])
        kinds = [rule.kind for rule in self.rules]
        return [sort_spans(spans, kinds) for spans in spans_by_text]
