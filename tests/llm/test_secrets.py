"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import queries
from tarnflow.llm.secrets import RULES, find_secrets, without_secrets
from tarnflow.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import read_captured_table, create_documents_df
from tests.support import data_dir, sort_rows, collect_sorted_rows

KEY = "AKIA" + "A1" * 8
HEX = "0123456789abcdef" * 2


def reference_secret_scan(text: str) -> list[tuple[int, int, str, int]]:
    """Apply the generic rules without an index, filtering by length after matching."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return sorted(spans)


def search_candidates(pattern: re.Pattern, texts: list[str]) -> list[int]:
    query = build_trigram_query(pattern)
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .search(query)
        .tolist()
    )


def test_report_matches_reference_scan(spark):
    expected = []
    for row in read_captured_table("documents"):
        spans = reference_secret_scan(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans).encode()
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append((row["doc_id"], *counts, digest.hexdigest()))
    assert collect_sorted_rows(
        queries.secret_report(spark, data_dir("sf0.01")).drop("spans")
    ) == sort_rows(expected)
    assert sum(row[1] for row in expected) > 0


def test_handles_edge_case_rows(spark):
    cases = [
        (1, None, []),
        (2, "", []),
        (None, f"😀 {KEY}", [("access", 2, 22)]),
        *[(3, f"Api_Key: '{HEX}'", [("assign", 0, 42), ("hex", 10, 42)])] * 2,
        (4, "token=token: abcdefgh", []),
        (5, f"{KEY[:-1]} {HEX[:23]} paſſword=abcdefgh", []),
        (6, "x " * 1_500_000 + HEX, [("hex", 3_000_000, 3_000_032)]),
        (
            7,
            "ghp_" + "Z" * 36 + " https://me:hunter2@host",
            [("github_token", 0, 40), ("url_password", 49, 59)],
        ),
    ]
    actual = find_secrets(
        create_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(c[::2] for c in cases)
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = create_documents_df(
        spark, [(1, f"é token={HEX}; {KEY}."), (2, " clean\n"), (3, None)]
    )
    assert collect_sorted_rows(
        docs_df.select("doc_id", without_secrets(F.col("text")))
    ) == [
        (1, "é <SECRET>; <SECRET>."),
        (2, " clean\n"),
        (3, None),
    ]


def test_index_prunes_candidates_unless_rule_has_no_required_trigram():
    patterns_by_kind = {rule.kind: rule.pattern for rule in RULES}
    texts = ["nothing here", "PASSWD=1", "tok", "en", "an akia", "apikey"]
    assert search_candidates(patterns_by_kind["assign"], texts) == [1, 5]
    assert search_candidates(patterns_by_kind["access"], texts) == [4]
    assert [
        kind
        for kind, pattern in patterns_by_kind.items()
        if build_trigram_query(pattern) == MATCH_ALL
    ] == ["hex", "url_password"]


@pytest.mark.parametrize(
    "pattern",
    [
        "abc|ba+c",
        "a(bc)?ab",
        "(?ai)ABcé",
        "[ab]{2}cab*",
        "(ab|c)(c|)a$",
        "é[abc][abc][abc]a",
        "(abc){0,2}b",
        "(abc)+",
    ],
)
@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text("abcé", max_size=9), max_size=30))
def test_index_has_no_false_negatives(pattern, texts):
    compiled = re.compile(pattern)
    assert {i for i, text in enumerate(texts) if compiled.search(text)} <= set(
        search_candidates(compiled, texts)
    )
