"""Tests that keyed table merges touch only affected key ranges and are safe under failures and concurrent writes."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tarnflow import KeyedTable
from tarnflow.operators.key_ranges import HIGHEST, LOWEST, KeyRange, coalesce_ranges
from tarnflow.plans.medallion import taking_turns
from tarnflow.queries import silver, silver_sql
from tarnflow.settings import BUCKET_TASK_BYTES, CO_LOCATED_RUNS
from tarnflow.storage import files, keyed_table
from tarnflow.storage.table import WriteConflictError
from tarnflow.streaming.batches import start_batches
from tests.support import (
    assert_matches_sql,
    assert_no_shuffle_of_stored_rows,
    connect_duckdb,
    data_dir,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    corrupt_parquet_files,
)


def create_numbers_df(spark, start: int, end: int, text: str = "old"):
    return spark.range(start, end).withColumn("text", F.lit(text))


def create_table(spark, path, keys=("id",), range_keys: int = 25) -> KeyedTable:
    return KeyedTable(
        spark,
        str(path),
        keys,
        f"db_{uuid4().hex}.numbers",
        buckets=2,
        range_keys=range_keys,
    )


def reopen_table(table: KeyedTable) -> KeyedTable:
    """Reopen the table, simulating another process with an empty catalog and different settings."""
    return KeyedTable(
        table.spark, table.location, table.keys, f"db_{uuid4().hex}.numbers", buckets=5
    )


def list_data_files(table: KeyedTable) -> set[str]:
    return set(table.files.glob(f"{table.location}/*/*/*/part-*"))


@pytest.fixture
def table(spark, tmp_path):
    """Create a table of IDs 0-99, split into a few key ranges with two buckets each."""
    return create_table(spark, tmp_path / "it's a table").create_from(
        create_numbers_df(spark, 0, 100)
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that merges pass to the writer."""
    captured_dfs = []
    original_with_key_range = keyed_table.with_key_range
    monkeypatch.setattr(
        keyed_table,
        "with_key_range",
        lambda df, *args: captured_dfs.append(df) or original_with_key_range(df, *args),
    )
    return captured_dfs


def test_single_key_upsert_does_not_read_or_write_other_ranges(spark, table, tmp_path):
    partitions_before = table.partitions()
    (affected_partition,) = [
        partition
        for partition in partitions_before
        if partition.keys.key_from <= 50 <= partition.keys.key_to
    ]
    original_files = corrupt_parquet_files(
        tmp_path, unless=affected_partition.subfolder
    )
    table.upsert(create_numbers_df(spark, 50, 51, "new"), ["text"])
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and set(partitions_before) - set(table.partitions()) == {
        affected_partition
    }
    expected = sort_rows((n, "new" if n == 50 else "old") for n in range(100))
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(reopen_table(table).read_by_name())
        == expected
    )


def test_lookup_reads_only_matching_key_ranges(spark, table, tmp_path):
    lookup_df = create_df(
        spark, "id int, text int", [(0, 1), (99, 1), (99, 1), (None, 1), (500, 1)]
    )
    matching_dirs = [
        p.subfolder
        for p in table.partitions()
        if any(p.keys.overlaps(KeyRange(n, n)) for n in (0, 99))
    ]
    assert corrupt_parquet_files(tmp_path, unless="|".join(matching_dirs))
    assert collect_sorted_rows(
        table.read_around(lookup_df).join(lookup_df, "id", "left_semi")
    ) == [(0, "old"), (99, "old")]
    assert collect_sorted_rows(table.read_around(lookup_df.limit(0))) == []


def test_insert_missing_does_not_rewrite_ranges_without_new_keys(spark, table):
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.insert_missing(create_numbers_df(spark, 0, 103, "new"))
    assert files_before < set(table.read().inputFiles())
    assert collect_sorted_rows(reopen_table(table).read_by_name()) == sort_rows(
        (n, "old" if n < 100 else "new") for n in range(103)
    )


def test_bytes_written_for_recent_ids_are_independent_of_table_size(spark, tmp_path):
    bytes_written, range_counts = [], []
    for min_id in (2000, 0):
        table = create_table(spark, tmp_path / str(min_id), range_keys=400).create_from(
            create_numbers_df(spark, min_id, 4000)
        )
        size_before = table.files.size(table.location)
        table.upsert(create_numbers_df(spark, 3990, 4020, "new"), ["text"])
        bytes_written.append(table.files.size(table.location) - size_before)
        range_counts.append(len(table.partitions()))
    assert bytes_written[0] == bytes_written[1] < size_before / 2
    assert range_counts[0] < range_counts[1]


@pytest.mark.parametrize(
    ("key_type", "task_bytes"), [("bigint", 10**9), ("string", 0), ("string", 2000)]
)
def test_successive_merges_match_reference_model_and_keep_ranges_contiguous(
    spark, tmp_path, configure, key_type, task_bytes
):
    configure({BUCKET_TASK_BYTES.name: task_bytes})
    rng = Random(5)
    cast_key = str if key_type == "string" else int
    keys = [
        None,
        *map(
            cast_key,
            [LOWEST, HIGHEST, *range(-9, 9), *(rng.getrandbits(63) for _ in range(20))],
        ),
    ]
    table, expected, schema = (
        create_table(spark, tmp_path, range_keys=8),
        [],
        f"id {key_type}, kept int, updated int",
    )
    for batch_id in range(4):
        batch_keys = [None, *rng.sample(keys[1:], 15)]
        source_df = create_df(
            spark, schema, [(key, batch_id, batch_id) for key in batch_keys]
        )
        table.ensure(source_df.schema).upsert(source_df, ["updated"])
        expected = [
            (key, inserted, batch_id if key in batch_keys[1:] else updated)
            for key, inserted, updated in expected
        ]
        expected += [
            (key, batch_id, batch_id)
            for key in batch_keys
            if key is None or key not in [row[0] for row in expected]
        ]
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(reopen_table(table).read())
        == sort_rows(expected)
    )
    ranges = [partition.keys for partition in table.partitions()]
    assert len(ranges) > 4 and (ranges[0].key_from, ranges[-1].key_to) == (
        LOWEST,
        HIGHEST,
    )
    assert all(left.key_to + 1 == right.key_from for left, right in pairwise(ranges))


def test_only_source_is_shuffled_when_broadcast_is_disabled(
    spark, table, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    for _ in range(2):
        reopen_table(table).upsert(create_numbers_df(spark, 90, 110, "new"), ["text"])
    assert assert_no_shuffle_of_stored_rows(written[-1]) == 2
    assert len(table.read().inputFiles()) <= 2 * 2 * len(table.partitions())
    assert table.read().where("text = 'new'").count() == 20


def test_merge_exceeding_bucket_task_size_skips_bucketed_scan(
    spark, table, configure, written
):
    configure({BUCKET_TASK_BYTES.name: 10})
    table.upsert(create_numbers_df(spark, 0, 100, "new"), ["text"])
    assert "Bucketed: true" not in get_physical_plan(written[-1])
    assert collect_sorted_rows(spark.table(table.name).where("id = 7")) == [(7, "new")]


def test_coalesce_ranges_respects_size_limit_and_never_spans_oversized_range():
    sized_ranges = [
        (KeyRange(10 * n, 10 * n + 5), size)
        for n, size in enumerate([4, 6, 1, 11, 0, 10, 3])
    ]
    assert list(coalesce_ranges(sized_ranges, 10)) == [
        (0, 15),
        (20, 25),
        (40, 55),
        (60, 65),
    ]
    assert list(coalesce_ranges([], 10)) == []


def get_partition_sizes(table: KeyedTable) -> list[int]:
    return sorted(
        table.files.size(f"{table.location}/write_id={p.write}/{p.subfolder}")
        for p in table.partitions()
    )


def test_larger_merge_uses_more_tasks_without_shuffling_target(
    spark, table, configure, written
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            BUCKET_TASK_BYTES.name: get_partition_sizes(table)[-1] // 2 + 1,
        }
    )
    table.upsert(create_numbers_df(spark, 0, 100, "new"), ["text"])
    assert assert_no_shuffle_of_stored_rows(written[-1]) > 2 and len(written) == 1
    assert (
        len(
            {re.search(r"part-([0-9]+)", path)[1] for path in table.read().inputFiles()}
        )
        > 2
    )
    assert collect_sorted_rows(spark.table(table.name)) == sort_rows(
        (n, "new") for n in range(100)
    )


@pytest.mark.parametrize("runs", [1, 64])
def test_only_skewed_ranges_and_ranges_beyond_run_limit_skip_bucketed_scan(
    spark, tmp_path, configure, written, runs
):
    skewed_df = spark.range(3000).selectExpr("50L AS id", "md5(string(id)) AS text")
    table = create_table(spark, tmp_path).create_from(
        create_numbers_df(spark, 0, 100).union(skewed_df)
    )
    configure(
        {
            BUCKET_TASK_BYTES.name: get_partition_sizes(table)[-2] // 2 + 1,
            CO_LOCATED_RUNS.name: runs,
        }
    )
    table.upsert(
        create_numbers_df(spark, 0, 110, "new").withColumn(
            "id", F.col("id").cast("int")
        ),
        ["text"],
    )
    assert ["Bucketed: true" in get_physical_plan(df) for df in written[-2:]] == [
        True,
        False,
    ]
    assert collect_sorted_rows(spark.table(table.name)) == sort_rows(
        (n, "new") for n in [*range(110), *[50] * 3000]
    )


def test_catalog_table_supports_partition_pruning_and_statistics(
    spark, table, tmp_path, configure
):
    configure({"spark.sql.cbo.enabled": True})
    table.upsert(create_numbers_df(spark, 100, 101, "new"), ["text"])
    ranges_table = f"{table.analyze().name}__ranges"
    assert spark.sql(f"SHOW PARTITIONS {ranges_table}").count() == len(
        table.partitions()
    )
    assert (
        dict(spark.sql(f"DESCRIBE EXTENDED {ranges_table} id").collect())["max"]
        == "100"
    )
    assert (
        "rowCount=101"
        in spark.sql(f"EXPLAIN COST SELECT * FROM {table.name}").first()[0]
    )
    assert corrupt_parquet_files(tmp_path, unless="key_from=100/")
    assert collect_sorted_rows(
        spark.sql(f"SELECT * FROM {table.name} WHERE id = 100")
    ) == [(100, "new")]


def test_failed_or_out_of_range_merge_leaves_table_unchanged(spark, table):
    files_before = list_data_files(table)
    source_df = create_numbers_df(spark, 0, 3)
    with pytest.raises(Exception, match="on purpose"):
        table.merge(
            source_df,
            lambda target_df, _: target_df.withColumn(
                "text", F.raise_error("on purpose")
            ),
        )
    with pytest.raises(Exception, match="outside the ranges"):
        table.merge(
            source_df,
            lambda target_df, _: target_df.withColumn("id", F.col("id") + 1000),
        )
    assert list_data_files(table) == files_before
    assert spark.table(table.name).count() == 100


def test_uncommitted_write_is_not_visible(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_create_marker", lambda _: 1 / 0)
        table.upsert(create_numbers_df(spark, 0, 1, "lost"), ["text"])
    table.upsert(create_numbers_df(spark, 99, 100, "new"), ["text"])
    assert collect_sorted_rows(reopen_table(table).read().where("text <> 'old'")) == [
        (99, "new")
    ]


def test_merge_preserves_rows_of_partition_missing_from_catalog(spark, table):
    partition_spec = ", ".join(
        f"{name} = '{value}'" for name, value in table.partitions()[-2].values.items()
    )
    spark.sql(f"ALTER TABLE {table.name}__ranges DROP PARTITION ({partition_spec})")
    table.upsert(create_numbers_df(spark, 99, 100, "new"), ["text"])
    assert spark.table(table.name).count() == 100


def test_range_stays_empty_after_all_rows_are_deleted(spark, table):
    snapshots = table.read(), spark.table(table.name)
    table.rewrite(lambda target_df: target_df.where("id = 99"))
    assert collect_sorted_rows(reopen_table(table).read_by_name()) == [(99, "old")]
    assert [snapshot.count() for snapshot in snapshots] == [100, 100]


def test_only_first_of_two_conflicting_merges_commits(spark, table):
    def merge_after_concurrent_commit(target_df, _):
        reopen_table(table).upsert(create_numbers_df(spark, 0, 1, "rival"), ["text"])
        return target_df.withColumn("text", F.lit("late"))

    with pytest.raises(WriteConflictError):
        table.merge(create_numbers_df(spark, 0, 1), merge_after_concurrent_commit)
    assert collect_sorted_rows(table.read_by_name().where("text <> 'old'")) == [
        (0, "rival")
    ]


def test_sql_reads_consistent_snapshots_during_concurrent_merges(spark, table):
    def merge(writer_id: int) -> None:
        source_df = create_numbers_df(spark, 0, 100, str(writer_id)).union(
            create_numbers_df(spark, 200 + writer_id, 201 + writer_id)
        )
        taking_turns(
            partial(
                KeyedTable(spark, table.location, table.keys, table.name).upsert,
                source_df,
                ["text"],
            )
        )

    with ThreadPoolExecutor(3) as pool:
        futures = [pool.submit(merge, writer_id) for writer_id in range(3)]
        while not all(future.done() for future in futures):
            assert collect_sorted_rows(
                spark.sql(
                    f"SELECT count(*) FROM {table.name} WHERE id < 100 GROUP BY text"
                )
            ) == [(100,)]
    assert [future.exception() for future in futures] == [None] * 3
    assert spark.table(table.name).count() == 103


def test_streaming_upserts_keep_file_count_bounded(spark, table, tmp_path):
    spark.range(6, numPartitions=6).selectExpr(
        "0L AS id", "'new' AS text"
    ).write.parquet(input_path := f"{tmp_path}/inbox")
    stream_df = (
        spark.readStream.schema("id long, text string")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_path)
    )
    initial_file_count = len(list_data_files(table))
    file_counts = []

    def merge_batch(batch) -> None:
        file_counts.append(len(list_data_files(table)))
        table.upsert(batch.rows.distinct(), ["text"], batch.bookmark)

    start_batches(
        stream_df, f"{tmp_path}/checkpoint", merge_batch, tables=[table]
    ).awaitTermination()
    assert len(file_counts) > 3 and max(file_counts) <= initial_file_count + 2
    assert table.discard_replaced() == []
    assert len(list_data_files(table)) == initial_file_count
    assert spark.table(table.name).count() == reopen_table(table).read().count() == 100


def test_cleanup_lists_but_never_deletes_directories_of_other_processes(
    spark, table, monkeypatch
):
    files_before = list_data_files(table)
    first_partition = table.partitions()[1]
    monkeypatch.setattr(files, "_OWN_NAME", re.compile("no name is ours"))
    table.upsert(create_numbers_df(spark, 0, 1, "new"), ["text"])
    assert table.discard_replaced() == [
        f"{table.location}/write_id={first_partition.write}/{first_partition.subfolder}"
    ]
    table.rewrite(lambda target_df: target_df.limit(0))
    assert len(table.discard_replaced()) == 2
    assert list_data_files(table) > files_before


def test_rejects_mismatched_key_columns(spark, table):
    with pytest.raises(ValueError, match="not stored by"):
        KeyedTable(spark, table.location, ["text"]).read()


@pytest.mark.parametrize("tables", ["sf0.01", "odd_dir", "empty_dir"])
def test_merging_recent_posts_does_not_rewrite_older_files(spark, request, tables):
    input_dir = (
        data_dir(tables) if tables.startswith("sf") else request.getfixturevalue(tables)
    )
    merged = silver.silver_selective_merge(spark, input_dir).toArrow()
    connection = connect_duckdb(input_dir)
    assert_matches_sql(
        merged.drop(["written_by"]), connection, silver_sql.SILVER_AFTER_THREE_BATCHES
    )
    violations_sql = """SELECT count(*) FROM merged WHERE written_by > 1 AND id <= (SELECT max(id) FROM silver_stored)
               OR written_by IS NULL OR updated_at::DATE = '2024-03-01' AND written_by < hour(updated_at)"""
    assert connection.register("merged", merged).sql(violations_sql).fetchall() == [
        (0,)
    ]
