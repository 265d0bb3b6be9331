"""Tests for multi-feed lakes and for layers backed by non-filesystem storage."""

from __future__ import annotations

import json
from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tarnflow import POSTS
from tarnflow.cli import main
from tarnflow.functions.clock import utc
from tarnflow.plans.lake import (
    FailedFeedsError,
    Lake,
    LakeDefinition,
    Lookup,
    run_feeds,
)
from tests.support import (
    create_df,
    sort_rows,
    make_post,
    responses,
    collect_sorted_rows,
)

T1, T2 = utc(2024, 1, 1), utc(2024, 1, 1, 1)

DEFINITION = json.dumps(
    {
        "feeds": [
            {
                "name": "posts",
                "fields": "id long, userId long",
                "keys": ["id"],
                "content": [],
            },
            {
                "name": "users",
                "fields": "id long, team int",
                "keys": ["id"],
                "content": ["team"],
            },
            {
                "name": "teams",
                "fields": "id long, name string",
                "keys": ["id"],
                "content": ["name"],
            },
        ],
        "report": {
            "table": "posts_per_team",
            "facts": "posts",
            "lookups": [
                {"feed": "users", "on": ["userId"], "columns": ["team"]},
                {"feed": "teams", "on": ["users.team"], "columns": ["name"]},
            ],
            "groups": {"author_known": "users IS NOT NULL", "team": "teams.name"},
            "measures": {"posts": "count(*)"},
        },
    }
)


@pytest.fixture
def lake(spark, tmp_path):
    layer_paths = [str(tmp_path / layer) for layer in ("bronze", "silver", "gold")]
    return Lake.at(
        spark, LakeDefinition.from_json(DEFINITION), *layer_paths, f"db_{uuid4().hex}"
    )


def test_failed_feed_blocks_gold_refresh_and_late_records_update_gold(spark, lake):
    posts_df = responses(
        spark,
        T1,
        [make_post(1, 1), make_post(1, 2), make_post(2, 3), make_post(None, 4)],
    )
    users_df = create_df(spark, "id long, team int", [(2, 7), (None, 7)])
    assert collect_sorted_rows(
        run_feeds(lake, {"posts": posts_df, "users": users_df}, T1)
    ) == [(False, None, 3, T1), (True, None, 1, T1)]

    late_batches = {
        "users": create_df(spark, users_df.schema, [(1, 7)]),
        "teams": create_df(spark, "id long, name string", [(7, "red")]),
    }
    failing_df = late_batches["teams"].withColumn(
        "name", F.raise_error("on purpose").cast("string")
    )
    with pytest.raises(FailedFeedsError, match="teams"):
        run_feeds(lake, {**late_batches, "teams": failing_df}, T2)
    assert lake.feeds["users"].silver.read().where("id = 1").count() == 1
    assert collect_sorted_rows(
        spark.table(lake.gold.name).select("calculated_at").distinct()
    ) == [(T1,)]

    assert collect_sorted_rows(run_feeds(lake, late_batches, T2)) == sort_rows(
        [(False, None, 1, T2), (True, "red", 3, T2)]
    )
    assert lake.feeds["users"].bronze.read().count() == 3


def test_feeds_command_runs_from_definition_file(spark, tmp_path):
    (definition_path := tmp_path / "lake.json").write_text(DEFINITION)
    create_df(spark, "id long, userId long", [(1, 1)]).write.parquet(
        input_path := str(tmp_path / "posts")
    )
    path_args = [
        arg
        for name in ("bronze", "silver", "gold", "output")
        for arg in (f"--{name}", str(tmp_path / name))
    ]
    config_args = [
        "--definition",
        str(definition_path),
        "--delivery",
        "posts",
        input_path,
        "--database",
        f"db_{uuid4().hex}",
    ]
    main(["feeds", *path_args, *config_args])
    assert collect_sorted_rows(
        spark.read.parquet(path_args[-1]).drop("calculated_at")
    ) == [(False, None, 1)]


@pytest.mark.parametrize(
    "lookup", [Lookup("strangers", ["id"], []), Lookup("users", ["id", "userId"], [])]
)
def test_rejects_lookup_with_unknown_feed_or_mismatched_join_keys(spark, lookup):
    definition = LakeDefinition.from_json(DEFINITION)
    with pytest.raises(ValueError, match=lookup.feed):
        replace(definition, report=replace(definition.report, lookups=[lookup]))
