"""Tests for token counting and sequence packing, using full-text tokenization as the reference."""

from __future__ import annotations

import zlib
from collections import defaultdict
from fractions import Fraction
from itertools import chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnflow.llm import queries
from tarnflow.llm.encoding import Encoder, resolve_tokenizer_path
from tarnflow.llm.packing import SequenceLimits, fill_sequences, pack_examples
from tarnflow.llm.token_counts import count_tokens
from tests.llm.support import read_captured_table, create_documents_df, random_text
from tests.support import data_dir, create_df, sort_rows, collect_sorted_rows

VOCABULARY = resolve_tokenizer_path(queries.VOCABULARY_FILE)
TOKENIZER = Tokenizer.from_file(VOCABULARY)
TEXT_FRAGMENTS = [
    *"a é'\n\t.1😀  \u0085語",
    " ",
    "  ",
    "'ll",
    "the",
    " the",
    "<|endoftext|>",
    "<|end",
    "x" * 40,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join)


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[queries.VOCABULARY_FILE, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(
        Path(resolve_tokenizer_path(request.param)).read_text(encoding="utf-8")
    )


@settings(max_examples=300, deadline=None, database=None)
@given(text=TEXTS, chunk=st.integers(41, 90), overlap=st.integers(1, 40))
def test_chunked_encoding_matches_full_text_encoding(encoder, text, chunk, overlap):
    assert list(
        chain.from_iterable(encoder.spliced(text, chunk, overlap))
    ) == encode_text(text, encoder.tokenizer)


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(t, encoder.tokenizer) for t in texts
    ]


def test_chunks_exceed_target_size_only_for_long_words(encoder):
    text = (
        f"{random_text(Random(0), 2_000)} {'z' * 3_000} {random_text(Random(1), 2_000)}"
    )
    chunk_sizes = sorted(map(len, encoder.spliced(text, 500, 60)))
    assert (
        sum(chunk_sizes) == len(encode_text(text, encoder.tokenizer))
        and len(chunk_sizes) > 40
        and chunk_sizes[-3] < 500
    )


def test_token_counts_on_captured_documents(spark):
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(encode_text(row["text"])))
        for row in read_captured_table("documents")
    ]
    counts_df = queries.document_token_counts(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*row, row[2] > 512) for row in expected
    )


def test_token_counts_handle_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é <|endoftext|>"),
        (3, " "),
        (3, " "),
        (4, random_text(Random(0), 60_000)),
    ]
    rows += [(5, "ab" * 60_000), (6, "\n" * 70_000)]
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(create_documents_df(spark, rows), VOCABULARY)
    ) == sort_rows(expected)
    assert (
        collect_sorted_rows(count_tokens(create_documents_df(spark, []), VOCABULARY))
        == []
    )


def group_by_sequence(segments: list) -> list[list]:
    """Group segments by sequence, asserting that each sequence is contiguous from offset 0."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def test_packs_captured_documents_with_minimal_padding(spark):
    segments = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    token_ids_by_doc = {
        row["doc_id"]: [*encode_text(row["text"]), 0]
        for row in read_captured_table("documents")
    }
    packed_counts = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = token_ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        ) and segment.length > 0
        assert segment.ids_crc32 == zlib.crc32(
            np.array(token_ids[segment.start :][: segment.length], "<u4").tobytes()
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = [
        sum(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    ]
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) > 0.995 * 1024 * len(
        sequence_lengths
    )


@pytest.mark.parametrize("shortest_cut", [None, 4])
def test_packing_instruction_data_respects_limits_and_preserves_token_ids(
    spark, shortest_cut
):
    rng = Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [(i, random_text(rng, rng.randrange(20))) for i in range(300)] + [
        (300, None),
        (301, random_text(rng, 3_000)),
    ]
    prompt = F.when(
        F.col("doc_id") % 3 > 0,
        F.repeat(F.lit(" ask"), (F.col("doc_id") % 150).cast("int")),
    )
    examples_df = create_documents_df(spark, rows).withColumn("question", prompt)
    results = [
        pack_examples(
            df, VOCABULARY, limits, "question", 7, shortest_cut, pool_bytes=100_000
        ).collect()
        for df in (examples_df, examples_df.coalesce(1))
    ]
    assert sorted(results[0]) == sorted(results[1])
    for sequence in group_by_sequence(results[0]):
        usage = (
            sum(s.length for s in sequence),
            len(sequence),
            sum(s.loss_tokens for s in sequence),
        )
        assert all(amount <= limit for amount, limit in zip(usage, limits))
    for doc_id, text in rows:
        doc_segments = sorted(
            (segment for segment in results[0] if segment.doc_id == doc_id),
            key=lambda segment: segment.start,
        )
        prompt_ids = encode_text(" ask" * (doc_id % 150 if doc_id % 3 else 0))
        assert np.frombuffer(
            b"".join(segment.ids for segment in doc_segments), "<u4"
        ).tolist() == [*prompt_ids, *encode_text(text), 7]
        assert (
            sum(segment.loss_tokens for segment in doc_segments)
            == len(encode_text(text)) + 1
        )


def test_packing_heuristic_pairs_examples_with_complementary_demands():
    lengths = np.array([50, 50, 50, 50])
    prompt_lengths = np.array([10, 10, 45, 45])
    sequences = fill_sequences(
        lengths, prompt_lengths, SequenceLimits(tokens=100, segments=4, loss_tokens=45)
    )
    assert [[segment.example for segment in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


@settings(max_examples=200, deadline=None)
@given(
    examples=st.lists(st.tuples(st.integers(0, 31), st.integers(1, 32)), max_size=30)
)
def test_packing_heuristic_matches_naive_packer(examples):
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=32)
    expected = []
    pending = {
        i: (prompt_length + answer_length, 1, answer_length)
        for i, (prompt_length, answer_length) in enumerate(examples)
    }
    while pending:
        remaining = list(limits)
        expected.append([])
        while candidates := [
            i
            for i in pending
            if all(
                demand <= capacity for demand, capacity in zip(pending[i], remaining)
            )
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    Fraction(demand * capacity, limit * limit)
                    for demand, capacity, limit in zip(pending[i], remaining, limits)
                ),
            )
            remaining = [
                capacity - demand
                for capacity, demand in zip(remaining, pending.pop(best))
            ]
            expected[-1].append(best)
    prompt_lengths, answer_lengths = np.array(examples, np.int64).reshape(-1, 2).T
    actual = fill_sequences(prompt_lengths + answer_lengths, prompt_lengths, limits)
    assert [
        [segment.example for segment in sequence] for sequence in actual
    ] == expected


def test_packing_oversized_pool_is_independent_of_row_order(spark, configure):
    rng, results = Random(4), []
    rows = [
        (i, random_text(rng, 9_000 if i == 20 else rng.randrange(150)))
        for i in range(60)
    ]
    for ordered_rows, batch_size in ((rows, 10_000), (rows[::-1], 2)):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        examples_df = create_df(spark, "doc_id bigint, text string", ordered_rows)
        results.append(
            collect_sorted_rows(
                pack_examples(examples_df, VOCABULARY, pool_bytes=20_000)
            )
        )
    assert results[0] == results[1]


def test_packing_handles_edge_case_rows(spark):
    rows = [(None, "a"), (1, None), (2, ""), *[(3, "same text")] * 200]
    segments = pack_examples(
        create_documents_df(spark, rows), VOCABULARY, pool_bytes=20_000
    ).collect()
    assert sort_rows(
        (segment.doc_id, segment.length) for segment in segments
    ) == sort_rows([(None, 2), (1, 1), (2, 1), *[(3, 3)] * 200])
    assert max(map(len, group_by_sequence(segments))) <= SequenceLimits().segments
    assert pack_examples(create_documents_df(spark, []), VOCABULARY).collect() == []
