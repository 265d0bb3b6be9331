from __future__ import annotations

import re
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnflow.llm import collocations, queries, queries_sql
from tarnflow.llm.collocations import mine_collocations, rank_collocations
from tarnflow.llm.fm_index import SEPARATOR_SYMBOL, Index, Intervals
from tests.llm.support import read_captured_table
from tests.support import (
    assert_matches_sql,
    data_dir,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

COLUMNS = ["lang", "phrase", "a", "n", "score", "cut", "l", "r"]


def create_corpus_df(spark, rows: list[tuple[str | None, str | None]]):
    conflicting_columns = dict.fromkeys(
        ["shard", "word", "words", "phrase", "a", "n", "id", "size", "rank"],
        F.lit("extra"),
    )
    return (
        create_df(spark, "lang string, text string", rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def brute_force_collocations(
    rows: list[tuple], min_count: int, nested_percent: int
) -> list[tuple]:
    ngram_counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            word_totals[lang] += len(words)
            ngram_counts.update(
                (lang, *words[start : start + n])
                for n in range(1, 6)
                for start in range(len(words) - n + 1)
            )
    results = []
    frequent_ngrams = {
        key: count
        for key, count in ngram_counts.items()
        if count >= min_count and len(key) > 2
    }
    padded_phrases = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, *words), count in frequent_ngrams.items()
    ]
    for (lang, *words), phrase_count in frequent_ngrams.items():
        phrase = f" {' '.join(words)} "
        enclosing_counts = [
            count
            for other_lang, other_phrase, count in padded_phrases
            if other_lang == lang and phrase in other_phrase != phrase
        ]
        if not any(
            100 * count >= nested_percent * phrase_count for count in enclosing_counts
        ):
            splits = [
                (k, ngram_counts[lang, *words[:k]], ngram_counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            min_score_split = min(
                (
                    1000 * phrase_count * word_totals[lang] // (left * right),
                    k,
                    left,
                    right,
                )
                for k, left, right in splits
            )
            results.append(
                (lang, phrase[1:-1], phrase_count, word_totals[lang], *min_score_split)
            )
    return sort_rows(results)


@settings(max_examples=200, deadline=None)
@given(
    symbols=st.lists(st.integers(0, 3), max_size=60),
    symbol_scale=st.sampled_from([1, 3000]),
    rng=st.randoms(),
)
def test_fm_index_phrase_extension_matches_linear_scan(symbols, symbol_scale, rng):
    text = [*(symbol * symbol_scale for symbol in symbols), SEPARATOR_SYMBOL]
    index = Index.of(np.array(text, np.int32), depth=5)
    intervals = index.words()
    phrases = [(word,) for word in range(1, len(intervals.size) + 1)]
    for length in range(2, 6):
        sampled_indices = [
            i for i in np.flatnonzero(intervals.size) if rng.random() < 0.9
        ]
        rng.shuffle(sampled_indices)
        sampled_phrases = [phrases[i] for i in sampled_indices]
        prefixes, suffixes, intervals = index.extend_both(
            Intervals(*(values[sampled_indices] for values in intervals))
        )
        phrases = [
            (*sampled_phrases[prefix], sampled_phrases[suffix][-1])
            for prefix, suffix in zip(prefixes, suffixes)
        ]
        ngrams = [
            tuple(text[start : start + length]) for start in range(len(text) - length)
        ]
        expected = Counter(
            phrase
            for phrase in ngrams
            if phrase[:-1] in sampled_phrases and phrase[1:] in sampled_phrases
        )
        assert sorted(zip(phrases, intervals.size)) == sorted(expected.items())
        assert list(map(tuple, index.spell(intervals.forward, length))) == phrases


@pytest.mark.parametrize(("shard_words", "nested_percent"), [(150, 100), (10**6, 60)])
def test_collocations_match_brute_force_on_edge_case_rows(
    spark, shard_words, nested_percent
):
    rng = Random(shard_words)
    fragments = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "🌱 ",
        "～ ",
        "x y ",
        "new York city  ",
        ". ",
        ",",
        "\v",
        "\r\n",
    ]
    langs = ["en", "en", "EN", "", "und", None]
    rows = [
        (rng.choice(langs), "".join(rng.choices(fragments, k=rng.randrange(40))))
        for _ in range(150)
    ]
    rows += [
        ("en", None),
        ("none", ""),
        ("none", " ?! "),
        ("en", "one two three four five six seven"),
    ] * 4
    rows += [("long", "la " * 30_000), ("rare", "seen once")]
    collocations_df = mine_collocations(
        create_corpus_df(spark, rows),
        4,
        nested_percent=nested_percent,
        shard_words=shard_words,
    )
    expected = brute_force_collocations(rows, 4, nested_percent)
    assert collect_sorted_rows(collocations_df.select(*COLUMNS)) == expected

    ranked = sorted(expected, key=lambda row: (-row[4], -row[2], row[1].encode()))
    top_phrases_by_lang = {
        lang: [row[1] for row in ranked if row[0] == lang][:7] for lang, *_ in ranked
    }
    expected_ranks = [
        (lang, rank, phrase)
        for lang, phrases in top_phrases_by_lang.items()
        for rank, phrase in enumerate(phrases, 1)
    ]
    assert collect_sorted_rows(
        rank_collocations(collocations_df, 7).select("lang", "rank", "phrase")
    ) == sort_rows(expected_ranks)


def test_empty_corpus_has_no_collocations(spark):
    assert (
        collect_sorted_rows(
            rank_collocations(mine_collocations(create_corpus_df(spark, [])), 5)
        )
        == []
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14 + 1
    total_words = 3 * 10**15 + 29
    rows = [
        ("en", "x y", 2, phrase_count, total_words),
        ("en", "x", 1, left_count, total_words),
        ("en", "y", 1, right_count, total_words),
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, length int, a long, n long", rows
    )
    counts_df = counts_df.withColumns({"best_left": F.lit(0), "best_right": F.lit(0)})
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert (
        collect_sorted_rows(mine_collocations(counts_df).select("score"))
        == [(1000 * phrase_count * total_words // (left_count * right_count),)]
        == [(9999,)]
    )


def test_query_matches_reference_sql_without_shuffling_index(spark, monkeypatch):
    plans = {}
    original_materialize = collocations.materialize

    def spy_materialize(df, purpose: str, **kwargs):
        plans[purpose] = get_physical_plan(df)
        return original_materialize(df, purpose, **kwargs)

    monkeypatch.setattr(collocations, "materialize", spy_materialize)
    connection = duckdb.connect().register(
        "documents", pa.Table.from_pylist(read_captured_table("documents"))
    )
    actual = queries.top_collocations(spark, data_dir("sf0.01")).toArrow()
    assert_matches_sql(actual, connection, queries_sql.TOP_COLLOCATIONS_SQL)
    assert actual.num_rows > 0
    assert "Exchange" not in plans["fm-index"]
    assert plans["extensions"].count("Exchange hashpartitioning(shard") == 1
