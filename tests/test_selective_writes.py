"""Tests that refetches, repairs and erasures rewrite only the key ranges containing changed rows."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from uuid import uuid4

import pytest

from tarnflow import POSTS, KeyedTable, Layers
from tarnflow.functions.clock import utc
from tarnflow.operators.merge import (
    effective,
    update_if_different,
    update_if_not_older,
    incoming,
    upsert,
)
from tarnflow.plans import repairs
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.plans.erasure import erase_groups
from tarnflow.plans.silver import merge_changes
from tarnflow.settings import BUCKET_TASK_BYTES
from tarnflow.storage import keyed_table
from tarnflow.storage.table import WriteConflictError
from tests.support import (
    assert_no_shuffle_of_stored_rows,
    create_df,
    sort_rows,
    get_physical_plan,
    make_post,
    responses,
    collect_sorted_rows,
)

THEN, NOW = utc(2024, 1, 1), utc(2024, 3, 1)
STORED_ROWS = [(n // 10, n, "title", None, "stamp", THEN) for n in range(100)]


def create_layers(spark, base_dir, rows: list[tuple]) -> Layers:
    layers = Layers.under(
        spark,
        replace(POSTS, range_keys=25, buckets=2),
        str(base_dir),
        f"test_{uuid4().hex}",
    )
    assert (
        len(
            layers.silver.create_from(
                create_df(spark, POSTS.silver_schema, rows)
            ).partitions()
        )
        > 4
    )
    return layers


def get_rewritten_ranges(table: KeyedTable) -> set[tuple[int, int]]:
    """Return the key ranges rewritten since the table's initial write."""
    return {
        partition.keys
        for partition in table.partitions()
        if not partition.write.startswith("0000000000")
    }


def get_ranges_for_ids(table: KeyedTable, *ids: int) -> set[tuple[int, int]]:
    return {
        part.keys
        for part in table.partitions()
        if any(part.keys.key_from <= n <= part.keys.key_to for n in ids)
    }


@pytest.mark.parametrize(
    "update",
    [
        [],
        ["a"],
        update_if_different(["a", "b"], by=["a"]),
        update_if_not_older(["a", "b"], by=["b"]),
        {"a": f"{incoming('b')} > b"},
    ],
)
def test_effective_returns_exactly_the_source_rows_that_change_target(spark, update):
    rng, schema = Random(0), "a int, id int, b int"

    def make_row(key: int | None) -> tuple:
        return rng.choice([None, 1, 2]), key, rng.choice([None, 1, 2])

    target_rows = [make_row(key) for key in [None, *rng.choices(range(60), k=80)]]
    source_rows = [make_row(key) for key in [None, *range(60)]]
    target_df = create_df(spark, schema, target_rows)
    source_df = create_df(spark, schema, source_rows)
    before = sort_rows(target_rows)
    after = collect_sorted_rows(
        upsert(target_df, source_df, ["id"], update, unique_source=True)
    )
    expected = [
        row
        for row in source_rows
        if [r for r in before if r[1] == row[1]] != [r for r in after if r[1] == row[1]]
    ]
    for co_located in (False, True):
        assert (
            collect_sorted_rows(
                effective(target_df, source_df, ["id"], update, co_located)
            )
            == sort_rows(expected)
            != sort_rows(source_rows)
        )


@pytest.mark.parametrize("task_bytes", [10**9, 0])
def test_full_refetch_rewrites_only_ranges_with_updates_or_inserts(
    spark, tmp_path, configure, task_bytes
):
    configure({BUCKET_TASK_BYTES.name: task_bytes})
    silver = create_layers(spark, tmp_path, STORED_ROWS).silver
    fetched_rows = [
        (77, n, "title", "edited" if n == 50 else None, "later")
        for n in [None, *range(101)]
    ]
    merge_changes(
        silver,
        source_df := create_df(spark, POSTS.record_schema, fetched_rows),
        POSTS,
        NOW,
    )
    assert get_rewritten_ranges(silver) == get_ranges_for_ids(silver, 50, 100)

    partitions = silver.partitions()
    merge_changes(silver, source_df, POSTS, utc(2024, 4, 1))
    assert silver.partitions() == partitions
    changed_rows = [
        (5, 50, "title", "edited", "stamp", NOW),
        (77, 100, "title", None, "later", NOW),
    ]
    assert collect_sorted_rows(silver.read_by_name()) == sort_rows(
        [*STORED_ROWS[:50], *STORED_ROWS[51:], *changed_rows]
    )


def test_change_detection_avoids_target_shuffle_and_prunes_columns(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    silver = create_layers(spark, tmp_path, STORED_ROWS).silver
    captured_dfs = []
    monkeypatch.setattr(
        keyed_table,
        "effective",
        lambda *args: captured_dfs.append(effective(*args)) or captured_dfs[-1],
    )
    source_df = spark.range(100).selectExpr(
        "id", "'title' AS title", "if(id = 7, 'new', NULL) AS note"
    )
    assert silver.upsert_changes(
        source_df, ["title", "note"], "a run"
    ) and not silver.upsert_changes(source_df, [], "a run")
    assert [assert_no_shuffle_of_stored_rows(df) for df in captured_dfs] == [1]
    assert "ReadSchema: struct<id:bigint,title:string>" in get_physical_plan(
        captured_dfs[0]
    )
    assert get_rewritten_ranges(silver) == get_ranges_for_ids(silver, 7)
    assert collect_sorted_rows(silver.read_by_name().select("id", "note").dropna()) == [
        (7, "new")
    ]


def test_concurrent_write_between_change_detection_and_merge_raises_conflict(
    spark, tmp_path, monkeypatch
):
    silver = create_layers(spark, tmp_path, STORED_ROWS).silver

    def detect_changes_with_concurrent_write(*args):
        KeyedTable(spark, silver.location, ["id"]).upsert(
            create_df(spark, "id long, title string", [(1, "")]), ["title"]
        )
        return effective(*args)

    monkeypatch.setattr(keyed_table, "effective", detect_changes_with_concurrent_write)
    with pytest.raises(WriteConflictError):
        silver.upsert_changes(
            create_df(spark, POSTS.silver_schema, STORED_ROWS), ["title"]
        )


def test_repairs_rewrite_only_affected_ranges(spark, tmp_path):
    untrimmed_row = (0, 0, " title ", None, "stamp", THEN)
    duplicate_row = (9, 99, "title", None, "stamp", THEN)
    silver = create_layers(
        spark,
        tmp_path,
        [
            untrimmed_row,
            *STORED_ROWS[1:],
            duplicate_row,
            (1, None, "title", None, None, THEN),
        ],
    ).silver
    cleaned_df = repairs.clean_text(silver, POSTS)
    assert collect_sorted_rows(cleaned_df.groupBy("changed").count()) == [
        (False, 101),
        (True, 1),
    ]
    assert get_rewritten_ranges(silver) == get_ranges_for_ids(silver, 0)
    repaired_df = repairs.repair_keys(silver, f"{tmp_path}/quarantine", POSTS)
    assert collect_sorted_rows(repaired_df.groupBy("merged_rows").count()) == [
        (1, 99),
        (2, 1),
    ]
    assert get_rewritten_ranges(silver) == get_ranges_for_ids(silver, -(2**63), 0, 99)
    assert collect_sorted_rows(silver.read_by_name()) == sort_rows(STORED_ROWS)


def test_erasure_rewrites_only_ranges_with_erased_authors_posts(spark, tmp_path):
    layers = create_layers(
        spark, tmp_path, [*STORED_ROWS, (9, None, "title", None, None, THEN)]
    )
    ingest_to_bronze(
        layers.bronze, responses(spark, THEN, [make_post(9, 99)]), "a load"
    )
    assert (
        erase_groups(
            layers, create_df(spark, "user_id bigint", [(9,)]), f"{tmp_path}/register"
        )
        == []
    )
    assert get_rewritten_ranges(layers.silver) == get_ranges_for_ids(
        layers.silver, -(2**63), *range(90, 100)
    )
    on_disk_df = spark.read.parquet(*map(str, (tmp_path / "silver").rglob("*.parquet")))
    assert (
        collect_sorted_rows(layers.silver.read_by_name())
        == collect_sorted_rows(on_disk_df)
        == sort_rows(STORED_ROWS[:90])
    )
