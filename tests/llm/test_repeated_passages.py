from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tarnflow.llm.repeated_passages import remove_repeated_passages
from tarnflow.llm.word_hashes import ngram_hashes
from tests.llm.support import create_documents_df, random_text, words
from tests.support import sort_rows, collect_sorted_rows


def brute_force_repeated_passages(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[start : start + window]), doc_id)
    result = []
    for doc_id, tokens in tokenized_rows:
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        removed_positions = {
            s + i
            for s in starts
            if first_doc_by_ngram[tuple(tokens[s : s + window])] < doc_id
            for i in range(window)
        }
        result.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                b" ".join(
                    w for i, w in enumerate(tokens) if i not in removed_positions
                ).decode(),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("window", [1, 7])
def test_random_texts_with_frequent_repeats_match_brute_force(spark, window):
    rng = Random(window)
    rows = [
        (i * 7 % 300, " ".join(rng.choices(["a", "b", "ab", "B"], k=rng.randrange(60))))
        for i in range(300)
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows), window)
    ) == brute_force_repeated_passages(rows, window)


def test_edge_case_rows_and_high_frequency_passage_match_brute_force(spark):
    rng = Random(0)
    passage = words(rng, 120)
    long_text = random_text(rng, 90_000)
    rows = [
        (
            doc_id,
            f"{random_text(rng, doc_id % 9)} {' '.join(passage[rng.randrange(45) : -rng.randrange(1, 45)])} end",
        )
        for doc_id in range(100, 400)
    ]
    repeated_text = random_text(rng, 60)
    base_text = random_text(rng, 55)
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, " ".join(passage)),
        (None, repeated_text),
        (4, f"{repeated_text} {repeated_text}"),
    ]
    rows += [
        (5, base_text),
        (5, f"x {base_text}"),
        *[(6, base_text.replace(" ", "\r\n\x0b"))] * 2,
    ]
    rows += [
        (7, base_text.replace(" ", " ", 30)),
        (8, long_text),
        (9, f"new {long_text} tail"),
    ]
    rows += [
        (10, "la " * 5_000),
        (11, "la " * 49),
        (12, "la " * 50),
        (-1, " ".join(passage[:49])),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == brute_force_repeated_passages(rows, 50)


@pytest.mark.parametrize("n", [1, 2, 5, 20, 50, 64])
def test_ngram_hash_is_position_independent_and_depends_on_every_word(n):
    word_hashes = np.random.default_rng(n).integers(0, 2**64, 100, np.uint64)
    hashes = ngram_hashes(word_hashes, n)
    assert hashes.tolist() == [
        ngram_hashes(word_hashes[i : i + n], n).item() for i in range(101 - n)
    ]
    assert len(ngram_hashes(word_hashes[: n - 1], n)) == 0
    word_hashes[70] ^= 1
    changed_indices = np.flatnonzero(ngram_hashes(word_hashes, n) != hashes)
    assert changed_indices.tolist() == list(range(71 - n, min(71, 101 - n)))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(create_documents_df(spark, [])))
        == []
    )
