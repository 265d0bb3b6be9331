"""Tests of reports against hand-computed results, using small synthetic inputs with ties and nulls."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tarnflow.functions.clock import utc
from tarnflow.queries import audits, gold, history, medallion
from tarnflow.queries.inputs import SCHEMAS
from tests.support import create_df, sort_rows, collect_sorted_rows, stamp


def hour(offset: float):
    """Return the timestamp `offset` hours after 2024-01-31 00:00 UTC."""
    return utc(2024, 1, 31) + timedelta(hours=offset)


def record(post_id, user_id, title, ingested, landed=None, body="b") -> tuple:
    ingestion_time = (
        ingested
        if ingested is None or isinstance(ingested, str)
        else stamp(hour(ingested))
    )
    return (
        post_id,
        user_id,
        title,
        body,
        ingestion_time,
        "file",
        hour(ingested if landed is None else landed),
    )


def run(run_id, silver_read, silver_committed, gold_committed=None) -> tuple:
    timestamps = [
        None if offset is None else hour(offset)
        for offset in (silver_read, silver_committed, gold_committed)
    ]
    return run_id, hour(0), *timestamps, "SUCCEEDED"


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables: list[tuple]) -> list[tuple]:
        for name, rows in tables.items():
            create_df(spark, SCHEMAS[name], rows).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


# Runs 2 and 3 share a read time, run 4 fails, run 5 commits exactly at midnight and run 6 just after.
RUNS = [
    run(3, 1, 1.2),
    run(2, 1, 1.5),
    run(4, 2, None),
    run(5, 3, 24),
    run(6, 4, 24.01),
    run(7, None, None),
]
DELIVERIES = [
    record(1, 10, "a", 1),
    record(1, 11, "b", 1),
    record(1, 12, None, 2),
    *[record(2, None, "x", None, landed=0)] * 2,
    record(2, 20, "x", 2.5),
    record(3, 30, "late", 0, landed=3.5),
    record(None, 40, "no id", 0),
]


def test_time_travel(answer):
    assert answer(
        history.silver_time_travel, bronze_posts=DELIVERIES, job_runs=RUNS
    ) == sort_rows(
        [
            (11, 1, None, "b", stamp(hour(1)), hour(24), 2),
            (None, 2, "x", "b", None, hour(24), 2),
        ]
    )


def test_commit_history(answer):
    assert answer(
        history.silver_commit_history, bronze_posts=DELIVERIES, job_runs=RUNS
    ) == [
        (2, hour(1.5), 4, 2, 0, 0, 2),
        (3, hour(1.2), 0, 0, 0, 2, 2),
        (5, hour(24), 2, 0, 1, 1, 2),
        (6, hour(24.01), 1, 1, 0, 2, 3),
    ]


def test_freshness_uses_earliest_gold_commit_among_later_reads(answer):
    runs = [run(1, 1, 1, 5), run(2, 2, 2, 3), run(3, 4, 4, None)]
    posts = [
        record(1, 1, "t", 0, 1),
        record(None, 1, "t", 0.5, 2),
        record(2, 1, "t", 1, 4),
    ]
    posts += [record(3, 1, "t", "bad", 0), record(4, 1, "t", 25)]
    assert answer(audits.layer_freshness, bronze_posts=posts, job_runs=runs) == [
        (date(2024, 1, 31), 3, 2, 1, 9900.0, 9900.0, 10800.0),
        (date(2024, 2, 1), 1, 0, 1, None, None, None),
    ]


def test_rollup_sums_records_and_new_posts_but_not_distinct_posts(answer):
    posts = [
        *[record(1, 10, "t", 23)] * 2,
        record(1, None, "t", 24),
        record(None, 11, "t", 24),
        record(2, 10, "t", 48),
    ]
    assert answer(
        gold.gold_activity_rollup,
        bronze_posts=[*posts, record(9, 9, "t", "2024-02-30T00:00:00", 0)],
    ) == [
        ("day", "2024-01-31", 2, 1, 1, 1),
        ("day", "2024-02-01", 2, 1, 1, 0),
        ("day", "2024-02-02", 1, 1, 1, 1),
        ("month", "2024-01", 2, 1, 1, 1),
        ("month", "2024-02", 3, 2, 2, 1),
        ("total", "all", 5, 2, 2, 2),
        ("year", "2024", 5, 2, 2, 2),
    ]


def test_reassignments_ignore_null_authors_and_reverted_changes(answer):
    reassigned = [
        record(1, None, "t", 0),
        record(1, 10, "t", 1),
        record(1, 20, "t", 2),
        record(1, None, "t", 3),
    ]
    reverted = [record(2, 10, "t", 0), record(2, 30, "t", 1), record(2, 10, "t", 2)]
    # The greater title breaks the tie, and that record has a null author, so the post stays with user 20.
    tied = [record(3, 20, "t", 0), record(3, 40, "a", 1), record(3, None, "b", 1)]
    posts = reassigned + reverted + tied
    assert answer(gold.author_reassignments, bronze_posts=posts) == [
        (10, 2, 1, 1, 0),
        (20, 1, 2, 0, 1),
    ]


def test_vanished_posts_excludes_post_last_seen_exactly_at_cutoff(answer):
    silver_rows = [
        (user_id, post_id, "t", "b", None, hour(0))
        for user_id, post_id in [(1, 1), (None, 2), (7, 2), (5, 2)]
    ]
    silver_rows += [
        (None, 3, "t", "b", None, hour(0)),
        (4, None, "t", "b", None, hour(0)),
    ]
    posts = [
        record(None, 1, "t", 14 * 24),
        record(1, 1, "t", 0),
        record(2, 1, "t", -1),
        record(3, 1, "t", "bad", 0),
    ]
    assert answer(
        audits.vanished_posts, bronze_posts=posts, silver_stored=silver_rows
    ) == [
        (2, 5, hour(-1), 3),
        (3, None, None, 1),
    ]


def test_catalog_counts_null_keys_from_both_runs(answer):
    # Silver ends with posts 1 to 3 and two null-id rows; gold with users 10 and 11 and two null-user rows.
    posts = [
        record(1, 10, "old", 1),
        record(1, 10, "a", 2),
        record(2, 10, "A", 2, body=None),
        record(3, None, "a", None, 2),
        record(None, 11, None, 1),
    ]
    silver_columns = [
        ("user_id", "bigint", 1, 2),
        ("id", "bigint", 2, 3),
        ("title", "string", 2, 2),
        ("body", "string", 1, 1),
        ("_ingestion_time", "string", 1, 2),
        ("updated_at", "timestamp", 0, 2),
    ]
    gold_columns = [
        ("user_id", "bigint", 2, 2),
        ("post_count", "bigint", 0, 3),
        ("calculated_at", "timestamp", 0, 2),
    ]
    assert answer(medallion.layer_catalog, bronze_posts=posts) == sort_rows(
        (
            table,
            name,
            position,
            data_type,
            "2",
            "true",
            row_count,
            null_count,
            distinct_count,
        )
        for table, row_count, columns in (
            ("posts_silver", 5, silver_columns),
            ("posts_analytics", 4, gold_columns),
        )
        for position, (name, data_type, null_count, distinct_count) in enumerate(
            columns, 1
        )
    )
