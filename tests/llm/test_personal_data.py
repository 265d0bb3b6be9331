"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import personal_data, queries
from tarnflow.llm.crf import Crf
from tarnflow.llm.personal_data import (
    find_personal_data,
    train_tagger,
    redact_personal_data,
)
from tarnflow.llm.personal_data_examples import generate_labelled_examples
from tests.llm.support import read_captured_table, create_documents_df
from tests.support import data_dir, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def reference_pii_scan(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(match: re.Match) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (é", "0", "18", "256", "0000", "1.2.3", "@b.c"]),
        max_size=25,
    ).map("".join)
)
def test_linear_time_patterns_match_reference_scan(text):
    assert list(personal_data._find_pattern_spans(text)) == reference_pii_scan(text)


def test_report_matches_reference_scan_with_few_false_positives(spark):
    report = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, data_dir("sf0.01")).collect()
    }
    docs_with_extra_spans = 0
    for row in read_captured_table("documents"):
        expected_spans = sorted(
            reference_pii_scan(row["text"]), key=lambda span: span[1]
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        actual = report[row["doc_id"]]
        assert actual[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            actual.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        docs_with_extra_spans += actual.spans != serialized_spans
    assert docs_with_extra_spans <= 2


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_labelled_examples(spark, 600, seed=99).collect()
    spans_by_doc = dict(
        find_personal_data(
            create_documents_df(spark, enumerate(row.text for row in examples)), tagger
        ).collect()
    )
    predicted = {
        (doc_id, *span)
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        if span.kind in tagger.kinds
    }
    labelled = {
        (doc_id, *span) for doc_id, row in enumerate(examples) for span in row.spans
    }
    assert len(predicted & labelled) >= 0.95 * max(len(predicted), len(labelled))


# Handwritten, so independent of the training data generator. Brackets mark the expected PII spans.
SENTENCES = [
    "The scan was reviewed by Dr. [Smith] on the following morning.",
    "We thank Mrs. [Abernathy] for the flowers.",
    "Yesterday Mr. [O'Neill] resigned from the board.",
    "Hello, my name is [Priya Raman] and I teach chemistry.",
    "Ms. [Lindqvist] explained why the ferry was late.",
    "The lease was signed by [Tobias Wren] last spring.",
    "Prof. [McAllister] wrote the preface.",
    "The tenant lives at [42 Juniper Street] with two cats.",
    "The patient was born on [14 March 1987] in a small town.",
    "Her date of birth is [03/11/1990].",
    "Please call [555-010-4477] before noon.",
    "Dear Hiring Manager, I am writing about the vacancy.",
    "The Pacific Ocean borders New Zealand.",
    "Release 2.4.1 came out on 12 June 2020.",
    "Our Sales Team meets in Room 12 every Monday.",
]


def test_detects_pii_in_handwritten_sentences(spark, tagger):
    texts = [re.sub(r"[][]", "", sentence) for sentence in SENTENCES]
    for doc_id, spans in find_personal_data(
        create_documents_df(spark, enumerate(texts)), tagger
    ).collect():
        for _, start, end in reversed(spans):
            texts[doc_id] = (
                f"{texts[doc_id][:start]}[{texts[doc_id][start:end]}]{texts[doc_id][end:]}"
            )
    assert [text for text in texts if text not in SENTENCES] == []


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 5, 2])
    model = Crf(rng.standard_normal((8, 3)), rng.standard_normal((3, 3)))
    features = rng.integers(0, 8, (2, lengths.sum()))
    expected = []
    for scores in np.split(model.scores(features), np.cumsum(lengths)[:-1]):

        def score_path(labels: tuple[int, ...], scores: np.ndarray = scores) -> float:
            return sum(
                model.transitions[prev, curr] + emissions[curr]
                for prev, curr, emissions in zip((0, *labels), labels, scores)
            )

        expected += max(itertools.product(range(3), repeat=len(scores)), key=score_path)
    assert model.decode(features, lengths).tolist() == expected


def test_handles_edge_case_rows(spark, tagger):
    cases = [
        (1, None, []),
        (2, "", []),
        (3, " \n\n ", []),
        *[
            (
                None,
                "😀 é\nask Dr. Ada Quill, at 10.0.0.255",
                [("person", 12, 21), ("ip", 26, 36)],
            )
        ]
        * 2,
        (4, "call +1 (555) 010-9999 or 1.2.3.256", [("phone", 5, 22)]),
        (
            6,
            "so " * 1_022 + "Mr. Tam Holt, " + "so " * 300_000,
            [("person", 3_070, 3_078)],
        ),
        (
            5,
            "a" * 1_000_000 + " " + "1" * 200_000 + ". x@y.z",
            [("email", 1_200_003, 1_200_008)],
        ),
    ]
    actual = find_personal_data(
        create_documents_df(spark, [case[:2] for case in cases]), tagger
    ).collect()
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(c[::2] for c in cases)
    assert find_personal_data(create_documents_df(spark, []), tagger).collect() == []


def test_redaction_with_trained_and_untrained_taggers(spark, tagger):
    docs_df = create_documents_df(
        spark, [(1, "Mr. Tam Holt, 4111 1111 1111 1111"), (2, None)]
    )
    untrained_tagger = train_tagger(generate_labelled_examples(spark, 0))
    assert collect_sorted_rows(
        docs_df.select(
            "doc_id",
            *(
                redact_personal_data(F.col("text"), t)
                for t in (tagger, untrained_tagger)
            ),
        )
    ) == [
        (1, "Mr. <PRIVATE>, <PRIVATE>", "Mr. Tam Holt, <PRIVATE>"),
        (2, None, None),
    ]
