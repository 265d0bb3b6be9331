from __future__ import annotations

import re

from tarnflow.llm.index_join import (
    build_bloom_filter,
    make_index_join,
    apply_bloom_filter,
)
from tests.support import get_final_plan, collect_sorted_rows


def create_hashes_df(spark, start: int, end: int, id_column: str):
    return spark.range(start, end).selectExpr(
        "if(id = 7, NULL, xxhash64(id div 2)) AS hash", f"id AS {id_column}"
    )


def test_large_index_matches_inner_join_in_one_scan_without_broadcasting_index(
    spark, tmp_path
):
    create_hashes_df(spark, 0, 5_000, "row").write.parquet(
        path := str(tmp_path / "corpus")
    )
    corpus_df = spark.read.parquet(path)
    index_df = create_hashes_df(spark, 0, 400, "entry")
    joined_df = make_index_join(index_df, "hash", 50)(corpus_df)
    assert (
        collect_sorted_rows(joined_df)
        == collect_sorted_rows(make_index_join(index_df, "hash", 400)(corpus_df))
        == collect_sorted_rows(corpus_df.join(index_df, "hash"))
        != []
    )
    plan = get_final_plan(joined_df)
    assert (
        plan.count("struct<hash:bigint,row:bigint>")
        == plan.count("BroadcastExchange")
        == 1
    )
    assert "SortMergeJoin" in plan and not re.search("Python|Arrow|Pandas", plan)
    assert make_index_join(index_df.limit(0), "hash", 50)(corpus_df).isEmpty()


def test_bloom_filter_has_low_false_positive_rate(spark):
    bloom_filter = build_bloom_filter(
        create_hashes_df(spark, 0, 8_000, "entry"), "hash", 1_000
    )
    assert (
        apply_bloom_filter(
            create_hashes_df(spark, 10_000, 110_000, "row"), "hash", bloom_filter, 1_000
        ).count()
        < 1_000
    )
