"""End-to-end tests of the medallion layers, using a few posts so results can be verified by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarnflow import POSTS, DayRange, Table, run_layers
from tarnflow.audits.quality import (
    QualityGateError,
    merge_if_unique,
    publish_with_quality_gate,
    standard_rules,
)
from tarnflow.audits.reconciliation import trace_key_lineage
from tarnflow.functions.clock import utc
from tarnflow.operators.aggregates import EmptySourceError
from tarnflow.operators.history import state_as_of, drop_unchanged_observations
from tarnflow.plans import gold, log_copies, repairs, silver
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.plans.erasure import erase_groups
from tarnflow.sources.raw_log import RawLog
from tarnflow.storage.day_table import DayPartitionedTable
from tests.support import (
    create_df,
    sort_rows,
    make_post,
    responses,
    collect_sorted_rows,
    stamp,
)

T1 = utc(2024, 1, 31, 23)
T2 = utc(2024, 2, 1)
T3 = utc(2024, 2, 1, 1)
S1, S2, S3 = map(stamp, (T1, T2, T3))

FIRST_LOAD = [
    make_post(1, 1, "a", "x"),
    make_post(1, 2, "b", "y"),
    make_post(2, 3, "c", "z"),
]
SECOND_LOAD = [
    make_post(1, 1, "a", "x"),
    make_post(9, 2, "b2", None),
    make_post(2, 4, "d", "w"),
]


def records(spark, *rows: tuple):
    return create_df(spark, POSTS.record_schema, rows)


def overwrite_table(table: Table, *rows: tuple) -> Table:
    return table.overwrite(create_df(table.spark, POSTS.silver_schema, rows))


def fail_commits(monkeypatch, table: Table) -> None:
    def raise_commit_error(state):
        raise OSError("stopped")

    monkeypatch.setattr(table, "_create_marker", raise_commit_error)


def test_second_load_updates_content_but_not_author(spark, layers):
    assert collect_sorted_rows(
        run_layers(layers, responses(spark, T1, FIRST_LOAD), T1)
    ) == [(1, 2, T1), (2, 1, T1)]
    assert collect_sorted_rows(
        run_layers(layers, responses(spark, T2, SECOND_LOAD), T2)
    ) == [(1, 2, T2), (2, 2, T2)]
    assert collect_sorted_rows(spark.table(layers.silver.name)) == [
        (1, 1, "a", "x", S1, T2),
        (1, 2, "b2", None, S1, T2),
        (2, 3, "c", "z", S1, T2),
        (2, 4, "d", "w", S2, T2),
    ]
    rebuilt_df = state_as_of(layers.bronze.read(), POSTS, T2).select(
        "user_id", "id", "title", "body"
    )
    assert collect_sorted_rows(rebuilt_df) == collect_sorted_rows(
        layers.silver.read().select("user_id", "id", "title", "body")
    )


def test_null_keys_never_match_and_are_inserted_on_each_run(spark, layers):
    run_layers(
        layers,
        responses(
            spark,
            T1,
            [
                make_post(7, None, "n1"),
                make_post(7, None, "n2"),
                make_post(None, 5, "e"),
            ],
        ),
        T1,
    )
    assert collect_sorted_rows(
        run_layers(layers, responses(spark, T2), T2)
    ) == sort_rows([(7, 0, T2), (None, 1, T1), (None, 1, T2)])
    assert collect_sorted_rows(
        layers.silver.read().select("id", "title", "updated_at")
    ) == sort_rows([(None, "n2", T1), (None, "n2", T2), (5, "e", T2)])


def test_empty_silver_does_not_create_gold(spark, layers):
    assert collect_sorted_rows(run_layers(layers, responses(spark, T1, []), T1)) == []
    assert layers.silver.exists()
    assert not layers.gold.exists()
    with pytest.raises(EmptySourceError):
        gold.silver_to_gold(layers.silver, layers.gold, POSTS, T1, on_empty="fail")


def test_empty_silver_leaves_existing_gold_unchanged(spark, layers):
    overwrite_table(layers.silver)
    layers.gold.overwrite(create_df(spark, POSTS.gold_schema, [(1, 5, T1)]))
    for job in (gold.silver_to_gold, gold.rebuild_gold, gold.incremental_gold):
        assert not job(layers.silver, layers.gold, POSTS, T2)
    assert layers.gold.state().version == 0


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_retry_reruns_only_incomplete_stages(spark, layers, monkeypatch, stage):
    run_layers(layers, responses(spark, T1, [make_post(1, 1)]), T1)
    second_batch = responses(spark, T2, [make_post(1, 2), make_post(None, None)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_commits(patch, getattr(layers, stage))
        run_layers(layers, second_batch, T2)
    assert layers.silver.read().count() == (1 if stage == "silver" else 3)
    assert collect_sorted_rows(layers.gold.read()) == [(1, 1, T1)]

    for _ in range(2):
        assert collect_sorted_rows(run_layers(layers, second_batch, T2)) == sort_rows(
            [(1, 2, T2), (None, 0, T2)]
        )
    assert layers.bronze.read().count() == layers.silver.read().count() == 3
    lineage_df = trace_key_lineage(
        layers.bronze.read(), layers.silver.read(), layers.gold.read(), POSTS
    )
    assert collect_sorted_rows(
        lineage_df.select("id", "landed_records", "post_count")
    ) == [(1, 1, 2), (2, 1, 2)]


def test_incremental_gold_advances_only_on_commit(spark, layers, monkeypatch):
    overwrite_table(layers.silver, (1, 1, "t", "b", S1, T1), (2, 2, "t", "b", S1, T1))
    assert gold.incremental_gold(layers.silver, layers.gold, POSTS, T3)
    assert not gold.incremental_gold(layers.silver, layers.gold, POSTS, T3)

    silver.merge_records(layers.silver, records(spark, (2, 3, "t", "b", S2)), POSTS, T2)
    next_run_time = utc(2024, 3, 1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_commits(patch, layers.gold)
        gold.incremental_gold(layers.silver, layers.gold, POSTS, next_run_time)
    assert gold.incremental_gold(layers.silver, layers.gold, POSTS, next_run_time)
    assert collect_sorted_rows(layers.gold.read()) == [
        (1, 1, T3),
        (2, 2, next_run_time),
    ]


def test_replaying_earlier_run_is_noop(spark, layers):
    first_batch = responses(spark, T1, [make_post(1, None)])
    second_batch = responses(spark, T2, [make_post(1, 1)])
    run_layers(layers, first_batch, T1)
    gold_rows = collect_sorted_rows(run_layers(layers, second_batch, T2))
    silver_rows = collect_sorted_rows(layers.silver.read())
    assert collect_sorted_rows(run_layers(layers, first_batch, T1)) == gold_rows
    assert collect_sorted_rows(layers.silver.read()) == silver_rows


def test_late_arriving_sequenced_record_propagates_to_gold(spark, layers):
    overwrite_table(layers.silver, (1, 1, "t", "b", S3, T3))
    assert gold.incremental_gold(layers.silver, layers.gold, POSTS, T3)
    silver.merge_sequenced(layers.silver, records(spark, (2, 2, "t", "b", S1)), POSTS)
    assert gold.incremental_gold(layers.silver, layers.gold, POSTS, T3)
    assert collect_sorted_rows(layers.gold.read()) == [(1, 1, T3), (2, 1, T3)]
    assert not gold.incremental_gold(layers.silver, layers.gold, POSTS, T3)


@pytest.mark.parametrize("stopped_in", [None, "silver", "bronze"])
def test_erasure_purges_records_from_all_data_files(
    spark, layers, tmp_path, monkeypatch, stopped_in
):
    # Post 2 is reassigned from the erased author (7) to author 8, and post 3 from 8 to 7.
    run_layers(
        layers,
        responses(
            spark,
            T1,
            [make_post(7, 1, "gone"), make_post(7, 2, "gone"), make_post(8, 3, "gone")],
        ),
        T1,
    )
    run_layers(
        layers,
        responses(
            spark,
            T2,
            [
                make_post(8, 2, "gone"),
                make_post(7, 3, "gone"),
                make_post(8, 4),
                make_post(8, None),
            ],
        ),
        T2,
    )
    run_layers(layers, responses(spark, T3, [make_post(9, 5)]), T3)
    unaffected_files = set(
        layers.bronze.lines()
        .where(F.col("line").contains('"id":5'))
        .select(F.input_file_name())
        .collect()
    )

    def run_erasure() -> list[str]:
        return erase_groups(
            layers,
            create_df(spark, "user_id bigint", [(7,), (7,), (None,)]),
            str(tmp_path / "register"),
        )

    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch_target = (
                (layers.silver, "rewrite_around")
                if stopped_in == "silver"
                else (layers.bronze.loads, "replace")
            )
            patch.setattr(*patch_target, lambda *_: 1 / 0)
            run_erasure()
    assert run_erasure() == []
    assert collect_sorted_rows(layers.bronze.read().select("id", "day")) == sort_rows(
        [(4, 1), (None, 1), (5, 1)]
    )
    assert collect_sorted_rows(layers.gold.read()) == [(8, 1, T3), (9, 1, T3)]
    assert unaffected_files <= set(
        layers.bronze.lines().select(F.input_file_name()).collect()
    )
    silver_file_contents = [
        pq.read_table(path).to_pylist()
        for path in (tmp_path / "silver").rglob("*.parquet")
    ]
    assert "gone" not in repr(
        [
            silver_file_contents,
            [path.read_text() for path in (tmp_path / "bronze").rglob("part-*")],
        ]
    )

    state_before = (
        layers.silver.state(),
        layers.gold.state(),
        layers.bronze.lines().inputFiles(),
    )
    run_erasure()
    assert (
        layers.silver.state(),
        layers.gold.state(),
        layers.bronze.lines().inputFiles(),
    ) == state_before


def test_sequenced_merge_ignores_stale_and_replayed_records(spark, layers):
    overwrite_table(
        layers.silver, (1, 1, "newer", "b", S1, T3), (1, 1, "older", "b", S1, T1)
    )
    source_df = records(spark, (9, 1, "offered", None, S2), (9, None, "t", "b", S2))
    for _ in range(2):
        silver.merge_sequenced(layers.silver, source_df, POSTS)
        assert collect_sorted_rows(layers.silver.read()) == [
            (1, 1, "newer", "b", S1, T3),
            (1, 1, "offered", None, S1, T2),
        ]


def test_batch_with_duplicate_keys_is_rejected(spark, layers):
    overwrite_table(layers.silver, (1, 1, "t", "b", S1, T1))
    batch_df = records(
        spark, (1, 1, "x", "b", S2), (1, 1, "y", "b", S2), (1, 2, "t", "b", S2)
    )
    assert collect_sorted_rows(merge_if_unique(layers.silver, batch_df, POSTS, T2)) == [
        (S2, 1, 2, 2, True, 1)
    ]
    assert layers.silver.state().version == 0
    assert (
        collect_sorted_rows(
            merge_if_unique(
                layers.silver, batch_df.where(F.col("title") != "x"), POSTS, T2
            )
        )
        == []
    )
    assert collect_sorted_rows(layers.silver.read().select("id", "title")) == [
        (1, "y"),
        (2, "t"),
    ]


def test_evolved_table_accepts_records_with_original_schema(spark, layers):
    silver.merge_with_schema_evolution(
        layers.silver,
        create_df(spark, "id bigint, title string, score int", [(1, "t", 5)]),
        POSTS,
        T1,
    )
    silver.merge_records(
        layers.silver,
        records(spark, (7, 1, "new", "b", S2), (7, 2, "t", "b", S2)),
        POSTS,
        T2,
    )
    assert collect_sorted_rows(
        spark.table(layers.silver.name).select("id", "title", "score")
    ) == [(1, "new", 5), (2, "t", None)]


def test_backfill_prunes_partitions_and_is_idempotent(spark, layers):
    ingest_to_bronze(
        layers.bronze,
        responses(spark, T1, FIRST_LOAD).union(responses(spark, T2, SECOND_LOAD)),
    )
    overwrite_table(layers.silver, (5, 1, "stored", "b", None, T1))
    january = DayRange(date(2024, 1, 1), date(2024, 1, 31))
    assert all("month=01" in path for path in layers.bronze.read(january).inputFiles())
    for run_time in (T2, T3):
        silver.backfill(layers.bronze, layers.silver, january, run_time)
        assert collect_sorted_rows(
            layers.silver.read().select("id", "title", "updated_at")
        ) == [
            (1, "stored", T1),
            (2, "b", T2),
            (3, "c", T2),
        ]


def test_merge_history_is_idempotent(spark, layers, tmp_path):
    overwrite_table(layers.silver, (1, 1, "a", "b", S1, T1))
    history = Table(spark, str(tmp_path / "history"))
    for _ in range(2):
        silver.merge_history(
            history,
            layers.silver,
            records(spark, (9, 1, "z", "b", S2), (9, 1, "a", "b", S3)),
            POSTS,
        )
        assert collect_sorted_rows(history.read()) == sort_rows(
            [
                (1, 1, "a", "b", T1, T2, False),
                (1, 1, "z", "b", T2, T3, False),
                (1, 1, "a", "b", T3, None, True),
            ]
        )


def test_quality_gate_blocks_gold_only_in_fail_mode(layers):
    overwrite_table(layers.silver, (1, 1, "", "b", S1, T1))
    with pytest.raises(QualityGateError, match="content_present"):
        publish_with_quality_gate(
            layers.silver, layers.gold, POSTS, T2, standard_rules(POSTS), "fail"
        )
    assert not layers.gold.exists()
    publish_with_quality_gate(
        layers.silver, layers.gold, POSTS, T2, standard_rules(POSTS), "warn"
    )
    assert collect_sorted_rows(layers.gold.read()) == [(1, 1, T2)]


def test_clean_text_persists_changes_and_is_idempotent(layers):
    overwrite_table(layers.silver, (1, 1, " a\r\n\tb\u00a0 ", " ", S1, T1))
    assert collect_sorted_rows(
        repairs.clean_text(layers.silver, POSTS).select("changed")
    ) == [(True,)]
    assert collect_sorted_rows(layers.silver.read()) == [
        (1, 1, "a b\u00a0", None, S1, T1)
    ]
    assert collect_sorted_rows(
        repairs.clean_text(layers.silver, POSTS).select("changed")
    ) == [(False,)]


def test_retried_key_repair_quarantines_each_row_once(
    spark, layers, tmp_path, monkeypatch
):
    null_key_rows = [(7, None, "t", "b", S1, T1)] * 2
    overwrite_table(
        layers.silver,
        (1, 1, "old", "b", S1, T1),
        (2, 1, "new", None, None, T2),
        *null_key_rows,
    )
    quarantine_path = str(tmp_path / "quarantine")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_commits(patch, layers.silver)
        repairs.repair_keys(layers.silver, quarantine_path, POSTS)
    repairs.repair_keys(layers.silver, quarantine_path, POSTS)
    assert collect_sorted_rows(layers.silver.read()) == [(1, 1, "new", None, S1, T2)]
    assert (
        collect_sorted_rows(
            DayPartitionedTable(spark, quarantine_path, POSTS.silver_schema).read()
        )
        == null_key_rows
    )


def test_rollback_deletes_and_restores_rows_in_silver(spark, layers):
    valid_rows = [(1, 1, "good", "b", S1), (1, 3, "later", "b", S3)]
    log_df = records(
        spark, *valid_rows, *[(1, post_id, "bad", "b", S2) for post_id in (1, 2, 3)]
    )
    silver.merge_records(layers.silver, log_df, POSTS, T2)
    repairs.roll_back(layers.silver, log_df, POSTS, F.col("_ingestion_time") == S2, T3)
    assert collect_sorted_rows(
        layers.silver.read().select("id", "title", "updated_at")
    ) == [(1, "good", T3), (3, "later", T2)]


def test_log_compaction_preserves_point_in_time_state(spark, tmp_path):
    log_df = records(
        spark,
        *[
            (1, 1, title, "b", stamp(utc(2024, 1, day)))
            for day, title in enumerate("aaabbaa", 1)
        ],
    )
    compacted_log = RawLog(spark, str(tmp_path), POSTS)
    log_copies.write_thinned_log(log_df, compacted_log)
    assert collect_sorted_rows(
        drop_unchanged_observations(log_df, POSTS).select(
            F.day("seen_at"), "stands_for"
        )
    ) == [(1, 3), (4, 2), (6, 1), (7, 1)]
    for day in (3, 5):
        states = [
            state_as_of(df, POSTS, utc(2024, 1, day)).drop("last_seen")
            for df in (log_df, compacted_log.read())
        ]
        assert collect_sorted_rows(states[0]) == collect_sorted_rows(states[1])


def test_dataset_rejects_unknown_or_key_columns_as_content():
    with pytest.raises(ValueError, match="headline"):
        replace(POSTS, content=("headline",))
    with pytest.raises(ValueError, match="keys"):
        replace(POSTS, content=("id",))
