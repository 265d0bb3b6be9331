from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tarnflow.llm import decontamination, queries
from tarnflow.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_contamination,
    add_simhash_fingerprints,
)
from tests.llm.support import (
    read_captured_table,
    create_documents_df,
    random_text,
    words,
)
from tests.support import (
    data_dir,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows).withColumn(
        "length", F.lit("extra")
    )


def simhash(hashes: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_simhash_without_python_udfs(spark):
    hashes = [Random(seed).getrandbits(64) - 2**63 for seed in range(40)]
    windows_df = add_simhash_fingerprints(
        create_df(spark, "shingles array<bigint>", [(hashes,)]), list(WINDOW_SIZES), 3
    )
    assert {
        (row.at, row.size): row.fingerprint % 2**64 for row in windows_df.collect()
    } == {
        (offset, size): simhash(hashes[offset : offset + size])
        for size in WINDOW_SIZES
        for offset in range(0, 41 - size, 3)
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(windows_df))


def test_block_lookup_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = Random(0)
    item_words = words(rng, 12)
    texts = [
        " ".join(
            word if rng.random() < 0.85 else words(rng, 1)[0] for word in item_words
        )
        for _ in range(200)
    ]
    corpus_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", F.lit(0).alias("version"), "text"
    )
    benchmark_df = create_df(
        spark, "item bigint, text string", [(0, " ".join(item_words))]
    )
    benchmark_df = benchmark_df.select(
        "item", decontamination._shingles("text")
    ).withColumn("length", F.size("shingles"))
    item_windows = add_simhash_fingerprints(benchmark_df, [7], 1).collect()
    doc_windows = add_simhash_fingerprints(
        corpus_df.select("doc_id", decontamination._shingles("text")), [7], 1
    ).collect()
    bit_diffs = [
        (doc.doc_id, doc.at - item.at, (doc.fingerprint ^ item.fingerprint) % 2**64)
        for doc in doc_windows
        for item in item_windows
    ]
    expected = {
        (doc_id, start) for doc_id, start, bits in bit_diffs if bits.bit_count() <= 11
    }
    assert (
        set(
            collect_sorted_rows(
                decontamination._find_candidates(corpus_df, benchmark_df, 11, 4).select(
                    "doc_id", "start"
                )
            )
        )
        == expected
    )


def test_benchmark_leaks_match_substring_search(spark):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (row["item_id"], normalize(row["text"]))
        for row in read_captured_table("benchmark")
    ]
    documents = [
        (row["doc_id"], normalize(row["text"]))
        for row in read_captured_table("documents")
    ]
    expected = sort_rows(
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    )
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, data_dir("sf0.01")).select(
                "doc_id", "item_id"
            )
        )
        == expected
        != []
    )


@pytest.mark.parametrize(
    ("sizes", "broadcast_rows"),
    [((2, 3, 4, 5, 9, 10), 700), ((11, 18, 19, 34, 35, 300), 500_000)],
)
def test_finds_exact_copies_at_any_length_and_offset(
    spark, monkeypatch, sizes, broadcast_rows
):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    items = {size: random_text(rng, size) for size in sizes}
    cases = [(size, offset) for size in items for offset in range(5)]
    rows = [
        (
            size * 10 + offset,
            f"{random_text(rng, offset)} {items[size]} {random_text(rng, offset % 2)}",
        )
        for size, offset in cases
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items.items())
    )
    assert collect_sorted_rows(matches_df) == sort_rows(
        (size * 10 + offset, size, 1.0, offset) for size, offset in cases
    )


def test_drops_near_duplicates_and_keeps_clean_and_edge_case_rows(spark):
    rng = Random(2)
    item_words = words(rng, 48)
    item_text = " ".join(item_words)
    contaminated_rows = [
        (1, ",\n".join(item_words).upper()),
        (
            2,
            " ".join(
                [
                    *item_words[:20],
                    "changed",
                    *item_words[21:30],
                    "and",
                    "added",
                    *item_words[30:],
                ]
            ),
        ),
        (3, " ".join(item_words[:30])),
        *[(4, f"{random_text(rng, 100_000)} {item_text}")] * 2,
        (None, item_text),
    ]
    clean_rows = [
        (5, None),
        (6, ""),
        (7, " ".join(item_words[:20])),
        (8, " ".join(sorted(item_words))),
        (1, "same id"),
        (None, "yes"),
    ]
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (2, None),
            (3, ""),
            (4, "yes"),
        ],
    )
    corpus_df = create_documents_df(spark, contaminated_rows + clean_rows)
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        clean_rows
    )
    assert (
        collect_sorted_rows(find_contamination(corpus_df.limit(0), benchmark_df)) == []
    )
    assert (
        collect_sorted_rows(find_contamination(corpus_df, benchmark_df.limit(0))) == []
    )


@pytest.mark.parametrize("broadcast_rows", [5_000, 500_000])
def test_fingerprints_find_copies_without_shingle_index(
    spark, monkeypatch, broadcast_rows
):
    original_suspects = decontamination._suspects
    monkeypatch.setattr(
        decontamination, "_suspects", lambda *args: original_suspects(*args).limit(0)
    )
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    # The benchmark items and their corrupted copies are synthetic.
    rng = Random(4)
    long_item = words(rng, 60)
    short_item = words(rng, 5)
    contaminated_rows = [
        (offset, " ".join(words(rng, offset) + long_item)) for offset in range(4)
    ]
    contaminated_rows += [
        (4, " ".join([*long_item[:30], "changed", *long_item[31:]])),
        (5, " ".join(words(rng, 7) + short_item)),
    ]
    # A quarter of an item matches its fingerprint but is below the similarity threshold.
    clean_rows = [(6, " ".join(long_item[:16])), (7, random_text(rng, 80))]
    corpus_df = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark_df = create_benchmark_df(
        spark, enumerate(map(" ".join, (long_item, short_item)))
    )
    assert collect_sorted_rows(
        drop_contaminated(corpus_df, benchmark_df).select("doc_id", "text")
    ) == sort_rows(clean_rows)
    matches_df = find_contamination(corpus_df, benchmark_df).select(
        "doc_id", "item_id", "start"
    )
    assert collect_sorted_rows(matches_df) == sort_rows(
        [*((offset, 0, offset) for offset in range(4)), (4, 0, 0), (5, 1, 7)]
    )


def scan(rows, items, min_similarity: float) -> list[tuple[int, int, float]]:
    """Brute-force the best weighted-shingle similarity of each (document, item) pair that reaches `min_similarity`."""
    items = {item_id: list(pairwise(text.split())) for item_id, text in items}
    shingle_counts = Counter(
        shingle for item in items.values() for shingle in set(item)
    )
    weights = {
        shingle: round(1e6 / count**0.5) for shingle, count in shingle_counts.items()
    }
    similarities = []
    for doc_id, text in rows:
        shingles = list(pairwise(text.split()))
        for item_id, item in items.items():
            item_shingles, window_size = set(item), len(item) + 2 * (len(item) // 8)
            overlaps = (
                item_shingles.intersection(shingles[offset : offset + window_size])
                for offset in range(len(shingles))
            )
            max_overlap_weight = max(
                sum(map(weights.get, overlap)) for overlap in overlaps
            )
            similarities.append(
                (
                    doc_id,
                    item_id,
                    max_overlap_weight / sum(map(weights.get, item_shingles)),
                )
            )
    return sort_rows(row for row in similarities if row[2] >= min_similarity)


@pytest.mark.parametrize("min_similarity", [0.5, 0.3])
def test_near_duplicate_detection_matches_brute_force(spark, min_similarity):
    # The benchmark items and their corrupted copies are synthetic.
    rng = Random(3)
    template = words(rng, 6)
    small_vocab = words(rng, 5)
    items = [words(rng, size) for size in (6, 15, 24, 38, 59, 120)]
    items += [
        template + words(rng, 20),
        template + words(rng, 30),
        rng.choices(small_vocab, k=30),
    ]
    copies = []
    for item in items:
        for edit_interval in (3, 4, 5, 6, 8, 10):
            for edit in (
                lambda word: ["changed"],
                lambda word: [],
                lambda word: [word, "added"],
            ):
                copies.append(
                    [
                        new_word
                        for pos, word in enumerate(item, 1)
                        for new_word in ([word] if pos % edit_interval else edit(word))
                    ]
                )
        chunks = [item[offset : offset + 3] for offset in range(0, len(item), 3)]
        copies.append([word for chunk in reversed(chunks) for word in chunk])
        copies.append([word for chunk in chunks for word in chunk + words(rng, 20)])
        copies.append(item[:3] * 20)
    texts = [
        " ".join(words(rng, rng.randrange(9)) + copy + words(rng, rng.randrange(9)))
        for copy in copies
    ]
    rows = list(enumerate(texts))
    items = list(enumerate(map(" ".join, items)))
    expected = scan(rows, items, min_similarity)
    corpus_df = create_documents_df(spark, rows)
    items = create_benchmark_df(spark, items)
    matches_df = find_contamination(corpus_df, items, min_similarity=min_similarity)
    assert (
        collect_sorted_rows(matches_df.select("doc_id", "item_id", "similarity"))
        == expected
    )
    clean_df = drop_contaminated(corpus_df, items, min_similarity=min_similarity)
    assert (
        {row.doc_id for row in clean_df.collect()}
        == set(range(len(rows))) - {row[0] for row in expected}
        != set()
    )
