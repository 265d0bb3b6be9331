from __future__ import annotations

from itertools import combinations
from random import Random

from tarnflow.llm import near_duplicates
from tarnflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import create_documents_df, random_text, words
from tests.support import sort_rows, collect_sorted_rows


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    )


def edited(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    rng = Random(0)
    original, boilerplate, chain, long_text = (
        words(rng, n) for n in (150, 60, 200, 30_000)
    )
    texts = [edited(rng, original, rng.randrange(9)) for _ in range(150)]
    texts += [boilerplate + words(rng, rng.randrange(5, 45)) for _ in range(150)]
    # Pairs that match only each other, but share long posting lists because of the boilerplate.
    for _ in range(20):
        suffix = words(rng, 25)
        texts += [boilerplate + suffix, boilerplate + suffix[:12] + words(rng, 9)]
    texts += [chain := edited(rng, chain, 4) for _ in range(25)]
    for size in (12, 24, 400):
        full_text = words(rng, size + 4)
        texts += [full_text, full_text[: size * 3 // 4 + 4], full_text[size // 4 + 1 :]]
    texts += [long_text, edited(rng, long_text, 600), edited(rng, long_text, 2_500)]
    rows = list(zip(rng.sample(range(-5, 10_000), len(texts)), map(" ".join, texts)))
    edge_cases = [
        None,
        "",
        " \n",
        None,
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    rows += [*enumerate(edge_cases, 20_000), *rows[:3]]
    assert collect_sorted_rows(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), block_shingles=9_000
        )
    ) == brute_force_near_duplicates(rows)


def test_candidate_filter_prunes_documents_that_only_share_a_template(
    spark, monkeypatch
):
    rng = Random(1)
    candidate_ids = []
    original_may_link = near_duplicates._may_link
    template, suffix = words(rng, 160), words(rng, 14)
    texts = [template + words(rng, 40) for _ in range(400)] + [
        template + suffix + words(rng, 26) for _ in "ab"
    ]

    def spy_may_link(*args):
        candidates_df = original_may_link(*args)
        candidate_ids.extend(doc_id for (doc_id,) in candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_may_link", spy_may_link)
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert set(candidate_ids) <= {400, 401}


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark):
    text = random_text(Random(0), 40)
    other_text = random_text(Random(1), 40)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
    ]
    corpus_df = create_documents_df(
        spark, [*rows, (6, other_text), (6, "another text under this id")]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in (2, None, None, 4, 5, 6, 6)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )
