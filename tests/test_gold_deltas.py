"""Tests that incremental gold refreshes read only rewritten silver key ranges and match a full recompute."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from random import Random
from uuid import uuid4

import pytest

from tarnflow import POSTS, Layers
from tarnflow.functions.clock import utc
from tarnflow.plans import gold_deltas
from tarnflow.plans.gold_deltas import advance_gold
from tarnflow.streaming.runs import run_increment
from tests.support import (
    create_df,
    sort_rows,
    make_post,
    responses,
    collect_sorted_rows,
    corrupt_parquet_files,
)

SMALL_RANGE_DATASET = replace(POSTS, range_keys=25, buckets=2)


def hour(hour_of_day: int):
    return utc(2024, 3, 1, hour_of_day)


def merge(layers: Layers, *posts: tuple[int | None, int | None]) -> None:
    """Upsert (user_id, id) pairs into silver. Unlike the layer jobs, this updates an existing post's author."""
    source_df = create_df(
        layers.silver.spark,
        POSTS.silver_schema,
        [(*pair, None, None, None, None) for pair in posts],
    )
    layers.silver.ensure(POSTS.silver_schema).upsert(source_df, ["user_id"])


def run_advance_gold(layers: Layers, run_hour: int, **options) -> bool:
    return advance_gold(
        layers.silver, layers.gold, layers.dataset, hour(run_hour), **options
    )


@pytest.fixture
def layers(spark, tmp_path):
    return Layers.under(
        spark, SMALL_RANGE_DATASET, str(tmp_path), f"test_{uuid4().hex}"
    )


@pytest.fixture
def counted(layers):
    """Return layers holding two authors with 50 posts each, with gold refreshed at hour 0."""
    merge(layers, *((n % 2, n) for n in range(100)))
    assert run_advance_gold(layers, 0)
    return layers


def test_incremental_refresh_skips_unchanged_key_ranges(counted, tmp_path):
    merge(counted, (1, 100), (None, 101))
    assert corrupt_parquet_files(tmp_path / "silver", unless="write_id=0000000002")
    assert run_advance_gold(counted, 1) and not run_advance_gold(counted, 2)
    assert collect_sorted_rows(counted.gold.read_by_name()) == sort_rows(
        [(0, 50, hour(0)), (1, 51, hour(1)), (None, 1, hour(1))]
    )


def test_inserts_updates_and_deletes_match_full_recompute(counted, monkeypatch):
    monkeypatch.delattr(gold_deltas, "recounted")
    rng, expected = Random(0), {0: (50, hour(0)), 1: (50, hour(0))}

    def generate_random_posts() -> list[tuple[int | None, int]]:
        return [
            (rng.choice([1, 2, 3, None]), 2 * n + 1) for n in rng.sample(range(70), 8)
        ]

    steps = [
        lambda: [
            merge(counted, *generate_random_posts(), (7, None), (7, 200), (8, 202)),
            merge(counted, *generate_random_posts(), (9, None)),
        ],
        lambda: counted.silver.rewrite(
            lambda target_df: target_df.where("id < 200 OR id IS NULL AND user_id = 7")
        ),
    ]
    for run_hour, step in enumerate(steps, 1):
        step()
        assert run_advance_gold(counted, run_hour)
        counts = Counter()
        for author, post_id in collect_sorted_rows(
            counted.silver.read().select("user_id", "id")
        ):
            counts[author] += post_id is not None
        previous_timestamps = {
            (author, count): timestamp
            for author, (count, timestamp) in expected.items()
        }
        expected = {
            author: (count, previous_timestamps.get((author, count), hour(run_hour)))
            for author, count in counts.items()
        }
        assert collect_sorted_rows(counted.gold.read()) == sort_rows(
            (author, *row) for author, row in expected.items()
        )
    assert (
        expected[7] == (0, hour(2))
        and expected[0] == (50, hour(0))
        and not {8, 9} & set(expected)
    )


def test_falls_back_to_full_recompute_if_replaced_ranges_are_deleted_or_gold_is_modified(
    counted,
):
    merge(counted, (2, 1))
    counted.silver.discard_replaced()
    assert run_advance_gold(counted, 1)
    assert collect_sorted_rows(counted.gold.read()) == [
        (0, 50, hour(0)),
        (1, 49, hour(1)),
        (2, 1, hour(1)),
    ]
    counted.gold.rewrite(
        lambda target_df: target_df.union(target_df).replace(49, 7, "post_count")
    )
    assert run_advance_gold(counted, 2)
    assert collect_sorted_rows(counted.gold.read()) == [
        (0, 50, hour(0)),
        (1, 49, hour(2)),
        (2, 1, hour(1)),
    ]


def test_retried_refresh_applies_deltas_once_and_empty_silver_is_noop(
    counted, monkeypatch
):
    merge(counted, (1, 100))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(counted.gold, "_create_marker", lambda _: 1 / 0)
        run_advance_gold(counted, 1)
    assert run_advance_gold(counted, 2)
    counted.silver.rewrite(lambda target_df: target_df.limit(0))
    assert not run_advance_gold(counted, 3)
    assert collect_sorted_rows(counted.gold.read()) == [
        (0, 50, hour(0)),
        (1, 51, hour(2)),
    ]


def test_successive_increments_run_full_recompute_only_once(
    spark, layers, tmp_path, monkeypatch
):
    def run(run_hour: int, *posts: dict) -> list[tuple]:
        responses_df = responses(spark, hour(run_hour), list(posts))
        return collect_sorted_rows(
            run_increment(layers, responses_df, f"{tmp_path}/bookmark", hour(run_hour))
        )

    assert run(0) == [] and not layers.gold.exists()
    assert run(1, make_post(1, 1), make_post(2, 2)) == [
        (1, 1, hour(1)),
        (2, 1, hour(1)),
    ]
    monkeypatch.delattr(gold_deltas, "recounted")
    assert run(2, make_post(2, 1, "edited"), make_post(2, 3)) == [
        (1, 1, hour(1)),
        (2, 2, hour(2)),
    ]
