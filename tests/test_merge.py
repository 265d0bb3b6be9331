from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.aggregates import (
    EmptySourceError,
    dedup_by_key,
    guard_non_empty,
)
from tarnflow.operators.columns import align_to_target, rename_columns
from tarnflow.operators.merge import (
    AmbiguousMergeError,
    update_if_not_older,
    insert_missing,
    upsert,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

COLUMNS = "a int, b string, kept string, updated string, seq int"


def random_rows(rng: random.Random, count: int) -> list[tuple]:
    texts = [None, "", "x", "y"]
    return [
        (
            rng.choice([None, 0, 1, 2, 3]),
            rng.choice(texts),
            rng.choice(texts),
            rng.choice(texts),
            rng.randrange(3),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    ("sequenced", "nulls_match"), [(False, False), (True, False), (False, True)]
)
def test_upsert_matches_sql_merge(
    spark, configure, broadcast_limit, sequenced, nulls_match
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(f"{broadcast_limit}{sequenced}{nulls_match}")
    target_rows, source_rows = random_rows(rng, 25), random_rows(rng, 25)
    null_key_rows = (
        [] if nulls_match else [row for row in source_rows if None in row[:2]]
    )
    source_rows = list({row[:2]: row for row in source_rows}.values()) + null_key_rows

    conn = duckdb.connect()
    for name, rows in (("stored", target_rows), ("offered", source_rows)):
        conn.execute(f"CREATE TABLE {name} ({COLUMNS})").executemany(
            f"INSERT INTO {name} VALUES (?, ?, ?, ?, ?)", rows
        )
    equals = "IS NOT DISTINCT FROM" if nulls_match else "="
    conn.execute(f"""
        MERGE INTO stored t USING offered s ON t.a {equals} s.a AND t.b {equals} s.b
        WHEN MATCHED AND {"s.seq >= t.seq" if sequenced else "true"} THEN UPDATE SET updated = s.updated, seq = s.seq
        WHEN NOT MATCHED THEN INSERT""")

    update = (
        update_if_not_older(["updated", "seq"], by=["seq"])
        if sequenced
        else ["updated", "seq"]
    )
    target_df = create_df(spark, COLUMNS, target_rows)
    source_df = create_df(spark, COLUMNS, source_rows)
    merged_df = upsert(
        target_df, source_df, ["a", "b"], update, nulls_match=nulls_match
    )
    assert collect_sorted_rows(merged_df) == sort_rows(
        conn.execute("FROM stored").fetchall()
    )


def test_upsert_rejects_duplicate_source_keys(spark):
    df = create_df(
        spark, "id int, text string", [(1, "a"), (1, "a"), (None, "b"), (None, "c")]
    )
    with pytest.raises(AmbiguousMergeError):
        upsert(df, df, ["id"], ["text"])
    null_key_df = df.where(F.col("id").isNull())
    assert upsert(df, null_key_df, ["id"], ["text"]).count() == 6
    with pytest.raises(AmbiguousMergeError):
        upsert(df, null_key_df, ["id"], ["text"], nulls_match=True)


def test_insert_missing_preserves_existing_rows(spark):
    target_df = create_df(
        spark, "id int, text string", [(1, "old"), (1, "old"), (None, "old")]
    )
    source_df = create_df(
        spark, "text string, extra int, id int", [("new", 0, 1), ("new", 0, 2)]
    )
    assert collect_sorted_rows(
        insert_missing(target_df, source_df, ["id"])
    ) == sort_rows([*collect_sorted_rows(target_df), (2, "new")])


def test_dedup_keeps_whole_rows_and_is_idempotent(spark):
    rows = [(1, 1, "z"), (1, 2, None), (1, 2, None), (None, None, "b"), (None, 0, "a")]
    deduped_df = dedup_by_key(
        create_df(spark, "id int, version int, text string", rows),
        ["id"],
        ["version"],
        copies="copies",
    )
    assert collect_sorted_rows(deduped_df) == sort_rows(
        [(1, 2, None, 3), (None, 0, "a", 2)]
    )
    assert collect_sorted_rows(dedup_by_key(deduped_df, ["id"])) == collect_sorted_rows(
        deduped_df
    )


def test_align_to_target_raises_on_missing_column_or_overflow(spark):
    df = create_df(spark, "big bigint, text string", [(2**40, "x")])
    with pytest.raises(ValueError, match="absent"):
        align_to_target(df, StructType.fromDDL("text string, absent int"))
    with pytest.raises(Exception, match="OVERFLOW"):
        align_to_target(df, StructType.fromDDL("big int")).collect()


def test_rename_columns_can_swap_names(spark):
    assert rename_columns(
        create_df(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a", "c": "d"}
    ).columns == ["b", "a"]


def test_guard_non_empty_warns_or_raises_on_empty_source(spark, caplog):
    empty_df = create_df(spark, "id int", [])
    assert guard_non_empty(create_df(spark, "id int", [(None,)]), "fail")
    assert not guard_non_empty(empty_df, what="silver")
    assert "silver has no rows" in caplog.text
    with pytest.raises(EmptySourceError):
        guard_non_empty(empty_df, "fail")
