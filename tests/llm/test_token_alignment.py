from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarnflow.llm import queries
from tarnflow.llm.encoding import resolve_tokenizer_path
from tarnflow.llm.merge_path import find_merge_splits, overlaps
from tarnflow.llm.token_alignment import (
    align_tokens,
    broadcast_count_threshold,
    count_token_pairs,
    score_links,
)
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    read_captured_table,
    create_documents_df,
    random_text,
)
from tests.support import (
    data_dir,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

A = resolve_tokenizer_path(queries.VOCABULARY_FILE)
B = resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
TOKEN_BOUNDARIES = st.sets(st.integers(1, 39)).map(
    lambda offsets: np.array(sorted({*offsets, 40}))
)


def brute_force_alignment(
    a_sizes: list[int], b_sizes: list[int]
) -> list[tuple[int, int, int]]:
    """Link the two tokens that cover each byte, starting a new group wherever both tokens change."""
    a_token_by_byte, b_token_by_byte = (
        [token for token, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    links = []
    for a, b in dict.fromkeys(zip(a_token_by_byte, b_token_by_byte)):
        links.append(
            (
                a,
                b,
                (
                    links[-1][2] + (a != links[-1][0] and b != links[-1][1])
                    if links
                    else 0
                ),
            )
        )
    return links


@pytest.fixture(scope="module")
def by_brute_force():
    """Return a function that encodes a full text with both tokenizers and returns their token IDs and links."""
    a_tokenizer = Tokenizer.from_file(A)
    b_tokenizer = SentencePieceProcessor(model_file=B)
    a_tokenizer.encode_special_tokens = True
    pieces = [
        b_tokenizer.id_to_piece(token_id)
        for token_id in range(b_tokenizer.get_piece_size())
    ]
    piece_bytes = [
        (
            bytes.fromhex(p[3:5])
            if b_tokenizer.is_byte(i)
            else p.replace("▁", " ").encode()
        )
        for i, p in enumerate(pieces)
    ]

    def align_text(text: str | None) -> tuple[list[int], list[int], list[tuple]]:
        if (
            not text
            or b"".join(piece_bytes[i] for i in b_tokenizer.encode(text))
            != f" {text}".encode()
        ):
            return [], [], []
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text)
        return (
            a_encoding.ids,
            b_ids,
            brute_force_alignment(
                list(map(len, a_encoding.tokens)), [len(piece_bytes[i]) for i in b_ids]
            ),
        )

    return align_text


def format_alignment(a_ids: list[int], b_ids: list[int], links: list[tuple]) -> str:
    def format_ids(ids: list[int], indices: tuple[int, ...]) -> str:
        return ",".join(str(ids[index]) for index in dict.fromkeys(indices))

    groups = [list(zip(*group)) for _, group in groupby(links, lambda link: link[2])]
    return ";".join(
        f"{format_ids(a_ids, a)}|{format_ids(b_ids, b)}" for a, b, _ in groups
    )


@settings(max_examples=300, deadline=None)
@given(a_ends=TOKEN_BOUNDARIES, b_ends=TOKEN_BOUNDARIES, piece_steps=st.integers(1, 90))
def test_merge_path_matches_bytewise_alignment_for_any_chunk_size(
    a_ends, b_ends, piece_steps
):
    merged = sorted([*((end, "a") for end in a_ends), *((end, "b") for end in b_ends)])
    expected_splits = np.cumsum([0, *(side == "a" for _, side in merged)])
    assert (
        find_merge_splits(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == expected_splits.tolist()
    )
    expected_links = brute_force_alignment(
        np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    )
    assert list(zip(*overlaps(a_ends, b_ends, piece_steps))) == expected_links


def test_edge_case_rows_match_brute_force(spark, by_brute_force):
    rng = Random(3)
    texts = [
        None,
        "",
        " ",
        "a ",
        "  a  b ",
        "lost ▁ on the way",
        "x" * 40_000,
        random_text(rng, 12_000),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=8)) for _ in range(300)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    actual = (
        align_tokens(
            create_documents_df(spark, rows), A, B, positions=True, piece_steps=7
        )
        .toArrow()
        .to_pylist()
    )
    assert Counter(row["doc_id"] for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        a_ids, b_ids, links = by_brute_force(dict(rows)[row["doc_id"]])
        pair_counts = Counter((a_ids[a], b_ids[b]) for a, b, _ in links)
        assert (
            row["a_ids"],
            row["b_ids"],
            [tuple(link.values()) for link in row["links"]],
        ) == (a_ids, b_ids, links)
        assert [tuple(pair.values()) for pair in row["pairs"]] == sorted(
            (*pair, count) for pair, count in pair_counts.items()
        )
        assert (row["n_a"], row["n_b"], row["n_links"]) == (
            len(a_ids),
            len(b_ids),
            len(links),
        )
        assert (row["n_groups"], row["groups"]) == (
            len({link[2] for link in links}),
            format_alignment(a_ids, b_ids, links),
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "▁")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_links_scores_zero(spark, rows):
    scored_df = score_links(
        align_tokens(create_documents_df(spark, rows).coalesce(1), A, B)
    )
    assert collect_sorted_rows(scored_df) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    ]


@pytest.mark.parametrize(("bound", "broadcast"), [(4, 4), (3, 1), (0, 0)])
def test_pair_counts_use_document_frequency_and_mark_all_ties_as_best(
    spark, monkeypatch, bound, broadcast
):
    broadcast_sizes = set()
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.add(df.count()) or original_broadcast(df),
    )
    rows = [
        (1, [(7, 1, 5), (8, 1, 1)]),
        (1, [(7, 1, 1), (7, 2, 9)]),
        (None, [(8, 3, 2)]),
        (4, []),
    ]
    aligned_df = create_df(
        spark, "row int, pairs array<struct<a_id: int, b_id: int, links: int>>", rows
    )
    assert collect_sorted_rows(count_token_pairs(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 1, False),
        (8, 1, 1, True),
        (8, 3, 1, True),
    ]
    scored_df = score_links(aligned_df, max_broadcast_pairs=bound)
    assert collect_sorted_rows(scored_df) == sort_rows(
        [(1, 6, 11), (1, 1, 11), (None, 2, 2), (4, 0, 0)]
    )
    assert broadcast_sizes == {broadcast}
    assert ("SortMergeJoin [a_id" in get_physical_plan(scored_df)) == (broadcast < 4)


def test_broadcast_threshold_selects_most_frequent_pairs_within_limit(spark):
    counts_df = create_df(spark, "documents bigint", zip([1, 1, 2, 3, 4, 7, 8, 2**40]))
    assert [
        broadcast_count_threshold(counts_df, max_pairs)
        for max_pairs in (8, 7, 5, 2, 1, 0)
    ] == [1, 2, 4, 8, 16, 2**41]


def test_report_matches_brute_force_on_captured_documents(spark, by_brute_force):
    alignments = {
        row["doc_id"]: by_brute_force(row["text"])
        for row in read_captured_table("documents", "sf0.001")
    }
    pairs_by_doc = {
        doc_id: [(a_ids[a], b_ids[b]) for a, b, _ in links]
        for doc_id, (a_ids, b_ids, links) in alignments.items()
    }
    doc_counts = Counter(pair for pairs in pairs_by_doc.values() for pair in set(pairs))
    max_count_by_a_id = defaultdict(int)
    for (a_id, _), count in doc_counts.items():
        max_count_by_a_id[a_id] = max(max_count_by_a_id[a_id], count)

    def build_expected_row(doc_id: int) -> tuple:
        (a_ids, b_ids, links), pairs = alignments[doc_id], pairs_by_doc[doc_id]
        scores = sum(
            doc_counts[pair] == max_count_by_a_id[pair[0]] for pair in pairs
        ), sum(doc_counts[pair] for pair in pairs)
        digest = (
            sha256(format_alignment(a_ids, b_ids, links).encode()).hexdigest()
            if links
            else ""
        )
        return (
            doc_id,
            len(a_ids),
            len(b_ids),
            len({link[2] for link in links}),
            len(links),
            *scores,
            digest,
        )

    assert collect_sorted_rows(
        queries.tokenizer_alignment_report(spark, data_dir("sf0.001"))
    ) == sort_rows(map(build_expected_row, alignments))
