from __future__ import annotations

import base64
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import byte_bpe, queries
from tarnflow.llm.byte_bpe import SPLIT_PATTERN, PrefixEncoder
from tarnflow.llm.encoding import resolve_tokenizer_path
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

RANKS = resolve_tokenizer_path(queries.RANKS_FILE)
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)

# Split patterns: groups of up to three digits, with newlines attached to punctuation; matches spanning spaces; lookahead.
OTHER_PATTERNS = [
    r"(?i:'s|'t|'ll)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]+|\s+(?!\S)|\s+",
    r"[^\n]+|\n",
    r"\S+(?=\s+\p{L})|[\s\S]",
]


def load_tiktoken_encoding(
    path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def build_rank_file(merged_tokens: list[bytes]) -> bytes:
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )


@pytest.fixture(scope="module")
def coder():
    return PrefixEncoder(Path(RANKS).read_bytes())


@pytest.fixture(scope="module")
def expected():
    return load_tiktoken_encoding(RANKS).encode_ordinary


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_encoding_matches_tiktoken(coder, expected, text):
    assert (
        coder.ids(coder.table(text))
        == coder.words.encode(pa.array([text]))[0].as_py()
        == expected(text)
    )


def test_unicode_splitting_matches_tiktoken(coder, expected):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert coder.ids(coder.table(text)) == expected(text)


def test_loads_alternative_vocabulary_from_rank_file():
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    text = "".join(EDGE_CASE_FRAGMENTS) + random_text(Random(1), 300)
    encoder = PrefixEncoder(Path(path).read_bytes())
    assert encoder.ids(encoder.table(text)) == load_tiktoken_encoding(
        path
    ).encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_encodes_every_prefix(seed):
    def apply_merges(text: bytes, tokens: list[bytes]) -> list[bytes]:
        parts = [bytes([byte]) for byte in text]
        while candidates := [
            (tokens.index(a + b), pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in tokens
        ]:
            rank, pos = min(candidates)
            parts[pos : pos + 2] = [tokens[rank]]
        return parts

    # A two-letter alphabet produces frequent overlapping merges and rank ties.
    rng, tokens = Random(seed), []
    for _ in range(12):
        tokens.append(
            b"".join(
                rng.choice(
                    list(
                        pairwise(apply_merges(bytes(rng.choices(b"aab", k=60)), tokens))
                    )
                )
            )
        )
    encoder = PrefixEncoder(build_rank_file(tokens))
    text = "".join(rng.choices("aab", k=40))
    table = encoder.table(text)
    for end in range(len(text) + 1):
        assert [
            encoder.token_bytes[token_id].as_py()
            for token_id in encoder.ids(table[:end])
        ] == apply_merges(text[:end].encode(), tokens)


def test_rejects_tokens_not_produced_by_a_merge():
    with pytest.raises(ValueError, match="not a merge"):
        PrefixEncoder(build_rank_file([b"abc"]))


@settings(max_examples=600, deadline=None)
@given(before=TEXTS, old=TEXTS, after=TEXTS, new=TEXTS)
def test_incremental_edit_matches_full_reencoding(coder, before, old, after, new):
    text = before + old + after
    edited_table = coder.edited(
        text, coder.table(text), len(before), len(before + old), new
    )
    assert edited_table == coder.table(before + new + after)


@pytest.fixture(scope="module", params=OTHER_PATTERNS)
def under_pattern(request):
    return (
        PrefixEncoder(Path(RANKS).read_bytes(), request.param),
        load_tiktoken_encoding(RANKS, request.param).encode_ordinary,
    )


@settings(max_examples=200, deadline=None)
@given(before=TEXTS, old=TEXTS, after=TEXTS, new=TEXTS)
def test_encode_and_edit_match_tiktoken_with_custom_patterns(
    under_pattern, before, old, after, new
):
    (encoder, reference_encode), text, edited_text = (
        under_pattern,
        before + old + after,
        before + new + after,
    )
    assert encoder.encode(pa.array([text, "", edited_text])).to_pylist() == [
        reference_encode(text),
        [],
        reference_encode(edited_text),
    ]
    edited_table = encoder.edited(
        text, encoder.table(text), len(before), len(before + old), new
    )
    assert edited_table == encoder.table(edited_text) and encoder.ids(
        edited_table
    ) == reference_encode(edited_text)


def test_jobs_accept_custom_pattern_and_preserve_unmatched_text(spark):
    texts = [None, "", "in 20245", "a" * 50_000 + "1"]
    digit_pattern = r"\p{N}{1,2}"
    reference_encode = load_tiktoken_encoding(
        RANKS, digit_pattern + r"|\P{N}+"
    ).encode_ordinary
    documents_df = create_documents_df(spark, enumerate(texts))
    encoded_df = byte_bpe.encode_documents(
        documents_df, RANKS, decoded=True, pattern=digit_pattern
    )
    assert collect_sorted_rows(encoded_df) == [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    appended_df = byte_bpe.append_text(
        byte_bpe.build_prefix_tables(documents_df, RANKS, digit_pattern),
        RANKS,
        F.lit("00!"),
        digit_pattern,
    )
    assert collect_sorted_rows(appended_df.select("doc_id", "ids")) == [
        (doc_id, reference_encode(f"{t or ''}00!")) for doc_id, t in enumerate(texts)
    ]


def test_edit_reencodes_only_nearby_bytes(coder, monkeypatch):
    text = "word " * 1000 + "x" * 5000
    reencoded = []
    original_extend = coder._extended
    table = coder.table(text)

    def spy_extend(prefix_table: list[int], piece: str) -> list[int]:
        reencoded.append(piece[len(prefix_table) :])
        return original_extend(prefix_table, piece)

    monkeypatch.setattr(coder, "_extended", spy_extend)
    coder.edited(text, table, 2502, 2503, "un")
    coder.edited(text, table, len(text), len(text), "yz")
    assert reencoded == ["und", "yz"]


def test_edge_case_rows_round_trip_without_shuffle(spark, expected):
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_FRAGMENTS),
        "ab" * 20_000,
        random_text(Random(2), 50) * 8_000,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = byte_bpe.encode_documents(
        create_documents_df(spark, rows), RANKS, decoded=True
    )
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, expected(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            byte_bpe.encode_documents(create_documents_df(spark, []), RANKS)
        )
        == []
    )
    assert "Exchange" not in get_physical_plan(
        queries.byte_bpe_round_trip(spark, data_dir("sf0.001"))
    )


def test_decode_returns_null_for_invalid_token_ids(spark, expected):
    id_lists = [
        expected("héllo 🌱"),
        expected("🌱")[:1],
        [],
        None,
        [1, None],
        [-1],
        [50_256],
    ]
    decoded_df = byte_bpe.decode_documents(
        create_df(spark, "doc_id int, ids array<int>", enumerate(id_lists)).coalesce(1),
        RANKS,
    )
    assert collect_sorted_rows(decoded_df) == list(
        enumerate(["héllo 🌱".encode(), "🌱".encode()[:2], b"", None, None, None, None])
    )


def test_persisted_prefix_tables_support_edits_and_appends(spark, expected, tmp_path):
    edits = [
        (0, "it'", 3, 3, "l"),
        (1, "a naïve café", 2, 7, None),
        (2, None, -5, 99, "new"),
        (3, "ab", None, 0, " c"),
    ]
    source_df = create_df(
        spark, "doc_id bigint, text string, start int, end int, new string", edits
    ).coalesce(1)
    byte_bpe.build_prefix_tables(source_df, RANKS).write.parquet(
        path := str(tmp_path / "tables")
    )
    prefix_tables_df = spark.read.parquet(path).join(source_df.drop("text"), "doc_id")
    edited_df = byte_bpe.edit_text(
        prefix_tables_df, RANKS, F.col("start"), F.col("end"), F.col("new")
    )
    appended_df = byte_bpe.append_text(edited_df, RANKS, F.lit("l do"))
    expected_texts = ["it'll do", "a  cafél do", "newl do", "ab cl do"]
    assert collect_sorted_rows(appended_df.drop("last_tokens")) == [
        (doc_id, text, expected(text)) for doc_id, text in enumerate(expected_texts)
    ]


def test_round_trip_query_matches_tiktoken_on_corpus(spark, expected):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = expected(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ),
        )

    expected_rows = sort_rows(
        build_expected_row(document["doc_id"], document["text"] or "")
        for document in read_captured_table("documents")
    )
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, data_dir("sf0.01")))
        == expected_rows
    )
