"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tarnflow import POSTS
from tarnflow.functions.clock import utc
from tarnflow.operators.aggregates import dedup_by_key
from tarnflow.operators.evolution import evolve_schema
from tarnflow.operators.merge import upsert
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.plans.gold import compute_gold_counts, filter_by_groups
from tarnflow.plans.silver import latest_records
from tarnflow.queries import history, steps
from tarnflow.queries.inputs import load
from tarnflow.sources.layouts import (
    Between,
    TimePartitioning,
    Layout,
    evolve_partitions,
)
from tests.support import (
    data_dir,
    get_final_plan,
    create_df,
    get_physical_plan,
    make_post,
    responses,
    collect_sorted_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_gold_uses_column_pruning_and_partial_aggregation(spark):
    plan = get_final_plan(steps.count_by(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<user_id:bigint,id:bigint>" in plan
    assert "partial_count" in plan


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_merge_scans_and_parses_log_once(spark, configure, layers, settings):
    configure(settings)
    ingest_to_bronze(
        layers.bronze,
        responses(spark, utc(2024, 1, 1), [make_post(1, 1), make_post(1, 2)]),
    )
    target_df = create_df(spark, POSTS.record_schema, [(1, 1, "old", "b", None)])
    source_df = latest_records(layers.bronze.read(), POSTS)
    plan = get_final_plan(
        upsert(target_df, source_df, POSTS.keys, POSTS.content, unique_source=True)
    )
    assert plan.count("FileScan text") == plan.count("from_json(") == 1
    assert "Python" not in plan


def test_merge_into_empty_table_skips_join(spark, layers):
    target_df = layers.silver.ensure(POSTS.record_schema).read()
    source_df = create_df(spark, POSTS.record_schema, [(1, 1, "t", "b", None)])
    assert "Join" not in get_physical_plan(
        upsert(target_df, source_df, POSTS.keys, POSTS.content, unique_source=True)
    )


def test_small_source_is_broadcast_without_shuffling_target_rows(spark):
    target_df = spark.range(3_000_000).select("id", F.lit("stored").alias("text"))
    plan = get_physical_plan(
        upsert(
            target_df,
            create_df(spark, "id bigint, text string", [(1, "new")]),
            ["id"],
            ["text"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert all(
        "text" not in line and "coalesce" not in line
        for line in re.findall(r"Exchange hash.*", plan)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_in_target_triggers_aqe_skew_join(spark, configure, hot_key):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, F.lit(hot_key)).otherwise(id_col)
    text = F.md5(id_col.cast("string"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key.alias("id"), text.alias("text")
    )
    merged_df = upsert(
        skewed_df, dedup_by_key(skewed_df, ["id"]), ["id"], ["text"], unique_source=True
    )
    assert "skew=true" in get_final_plan(merged_df)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (history.state_as_of, "_ingestion_time"),
        (history.silver_time_travel, "landed_at"),
    ],
)
def test_point_in_time_query_pushes_down_time_filter(spark, configure, query, column):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert f"LessThanOrEqual({column},2024-0" in get_final_plan(
        query(spark, data_dir("sf0.001"))
    )


def test_gold_filters_silver_to_affected_authors_before_aggregation(spark):
    silver_df = load(spark, data_dir("sf0.001"), "silver_stored")
    plan = get_physical_plan(
        compute_gold_counts(
            filter_by_groups(silver_df, silver_df.limit(5), POSTS),
            POSTS,
            utc(2024, 1, 1),
        )
    )
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_as_of_lookup_filters_log_before_shuffle(spark):
    plan = get_physical_plan(history.post_lookup_as_of(spark, data_dir("sf0.001")))
    assert plan.index("REPARTITION_BY_COL") < plan.index("LeftSemi")


def test_change_history_shuffles_non_skewed_keys_once(spark):
    assert (
        get_final_plan(history.change_history(spark, data_dir("sf0.001"))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_range_filter_prunes_partitions_across_layouts(spark, tmp_path):
    df = create_df(
        spark,
        "time timestamp",
        [(utc(2024, month, day),) for month in (1, 2, 3) for day in (1, 2, 3)],
    )
    layouts = [
        Layout(str(tmp_path / grain), TimePartitioning("time", grain))
        for grain in ("month", "day")
    ]
    for layout in layouts:
        layout.append(df)
    for path in tmp_path.rglob("*.parquet"):
        if not re.search(r"=2024-02(-02)?/", str(path)):
            path.write_text("made-up content that cannot be read as Parquet")
    result_df = evolve_partitions(
        spark, layouts, df.schema, Between("time", utc(2024, 2, 2), utc(2024, 2, 3))
    )
    assert collect_sorted_rows(result_df.drop("time")) == [
        ("day", "2024-02-02"),
        ("month", "2024-02"),
    ]


def test_schema_evolution_handles_column_name_reused_after_rename(spark):
    versioned_dfs = [
        create_df(
            spark,
            "name string, dropped int, inner struct<a: int>",
            [("first", 0, {"a": 1})],
        ),
        create_df(
            spark,
            "inner struct<b: int, a: int>, title string, name string",
            [({"b": 2, "a": 1}, "second", "x")],
        ),
    ]
    evolved_df = evolve_schema(
        versioned_dfs, versioned_dfs[1].schema, [{"name": "title"}]
    )
    assert collect_sorted_rows(evolved_df) == [
        ({"b": 2, "a": 1}, "second", "x", 2),
        ({"b": None, "a": 1}, "first", None, 1),
    ]
