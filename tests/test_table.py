from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from threading import Barrier
from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType

from tarnflow import Table
from tarnflow.datasets import build_schema
from tarnflow.plans.medallion import taking_turns
from tarnflow.storage import catalog, scratch
from tarnflow.storage.day_table import DayPartitionedTable
from tarnflow.storage.files import FileStore
from tarnflow.storage.table import WriteConflictError
from tests.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = build_schema(n=LongType())


@pytest.fixture
def table(spark, tmp_path):
    """Return a catalog-registered table containing a single row with n = 1."""
    new_table = Table(
        spark,
        str(tmp_path / "it's a table"),
        f"db_{uuid4().hex}.numbers",
        {"team": "data's"},
    )
    return new_table.overwrite(create_df(spark, SCHEMA, [(1,)]))


def make_increment_transform(amount: int):
    return lambda df: df.select((F.col("n") + amount).alias("n"))


def test_catalog_reflects_latest_commit(spark, table):
    table.rewrite(make_increment_transform(1))
    assert collect_sorted_rows(catalog.read_table(spark, table.name)) == [(2,)]
    assert ("team", "data's") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_ensure_reregisters_table_missing_from_catalog(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(
        Table(spark, table.location, table.name).ensure(SCHEMA).read_by_name()
    ) == [(1,)]


def test_ensure_rejects_name_registered_to_another_table(spark, table, tmp_path):
    with pytest.raises(ValueError, match="is taken"):
        Table(spark, str(tmp_path / "other"), table.name).ensure(SCHEMA)
    assert collect_sorted_rows(spark.table(table.name)) == [(1,)]


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    raise_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("on purpose")
    )
    failing_df = spark.range(100, numPartitions=4).select(raise_on_last_row)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.rewrite(lambda _: failing_df.toDF("n"))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name))
        == [(1,)]
    )
    assert table.state().version == 0
    assert not {
        path
        for path in set(tmp_path.rglob("*")) - paths_before
        if path.suffix == ".parquet"
    }


def test_reader_snapshot_is_isolated_from_later_commits(table):
    snapshot_df = table.read()
    for _ in range(4):
        table.rewrite(make_increment_transform(1))
    assert collect_sorted_rows(snapshot_df) == [(1,)]


def test_superseded_directories_are_deleted_only_on_request(spark, table):
    table.rewrite(make_increment_transform(1))
    previous_state = table.state()
    table.rewrite(make_increment_transform(1))
    assert table.discard_replaced(previous_state) == []
    assert len(table.files.glob(f"{table.location}/write_id=*")) == 2
    assert collect_sorted_rows(table.read(previous_state)) == [(2,)]


def test_catalog_statistics_include_size_and_analyze_adds_row_count(
    spark, table, configure
):
    configure({"spark.sql.cbo.enabled": True})
    explain_sql = f"EXPLAIN COST SELECT * FROM {table.name}"
    assert (
        "bytes"
        in spark.sql(f"DESCRIBE EXTENDED {table.name}")
        .where("col_name = 'Statistics'")
        .first()[1]
    )
    assert "rowCount" not in spark.sql(explain_sql).first()[0]
    table.analyze()
    assert "rowCount=1" in spark.sql(explain_sql).first()[0]


def test_rewrite_skips_committed_run_id_after_later_runs(table):
    for run_id in ("a", "b/1", None, "a", "b/1"):
        table.rewrite(make_increment_transform(1), run_id=run_id)
    assert collect_sorted_rows(table.read()) == [(4,)]


def test_table_preserves_original_properties(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    Table(spark, table.location, table.name, {"team": "another"}).rewrite(
        make_increment_transform(1)
    )
    assert catalog.get_table_properties(spark, table.name)["team"] == "data's"


def test_rewrite_adds_new_columns_in_same_commit(spark, table):
    table.rewrite(
        lambda df: df,
        new_columns=build_schema(n=LongType(), tags=ArrayType(StringType())),
    )
    assert collect_sorted_rows(spark.table(table.name)) == [(1, None)]


def test_rewrite_skips_replayed_bookmark(table):
    for bookmark in ({"a": 0}, {"b": 0}, {"a": 0}, {"a": 1}):
        table.rewrite(make_increment_transform(1), bookmark)
    assert collect_sorted_rows(table.read()) == [(4,)]


def test_conflicting_write_retries_against_latest_version(spark, table):
    concurrent_writer = Table(spark, table.location, table.name)

    def increment_with_concurrent_write(df):
        if concurrent_writer.state().version == 0:
            concurrent_writer.rewrite(make_increment_transform(10))
        return make_increment_transform(100)(df)

    initial_state = table.state()
    taking_turns(partial(table.rewrite, increment_with_concurrent_write))
    assert collect_sorted_rows(spark.table(table.name)) == [(111,)]
    with pytest.raises(WriteConflictError):
        table.rewrite(make_increment_transform(1), base=initial_state)
    assert len(table.files.glob(f"{table.location}/write_id=*")) == 3


def test_concurrent_writes_are_atomic_with_no_lost_updates(spark, tmp_path):
    location = str(tmp_path / "shared")
    Table(spark, location).overwrite(
        spark.range(400, numPartitions=4).select(F.lit(0).alias("n"))
    )
    with ThreadPoolExecutor(4) as pool:
        futures = [
            pool.submit(
                taking_turns,
                partial(Table(spark, location).rewrite, make_increment_transform(1)),
            )
            for _ in range(4)
        ]
        while not all(future.done() for future in futures):
            assert [
                count
                for _, count in Table(spark, location)
                .read()
                .groupBy("n")
                .count()
                .collect()
            ] == [400]
    assert all(future.result() is not None for future in futures)
    assert collect_sorted_rows(Table(spark, location).read().distinct()) == [(4,)]


def test_exactly_one_concurrent_writer_creates_marker(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    barrier = Barrier(8)

    def create_marker(marker_path: str, writer_id: int) -> bool:
        barrier.wait()
        return store.create_once(marker_path, {"writer": writer_id})

    with ThreadPoolExecutor(8) as pool:
        for marker_path in [str(tmp_path / f"marker-{number}") for number in range(5)]:
            outcomes = list(pool.map(create_marker, [marker_path] * 8, range(8)))
            assert outcomes == [
                writer_id == store.read_json(marker_path)["writer"]
                for writer_id in range(8)
            ]
    assert len(list(tmp_path.iterdir())) == 5


def test_rewrite_does_not_modify_adopted_source_files(spark, tmp_path):
    source_dir = tmp_path / "original"
    create_df(spark, SCHEMA, [(1,)]).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = Table(spark, str(tmp_path / "table")).adopt(str(source_dir), SCHEMA)
    table.rewrite(make_increment_transform(1))
    assert collect_sorted_rows(table.read()) == [(2,)]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_replace_days_overwrites_only_specified_partitions(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    schema = build_schema(day=DateType(), text=StringType())
    table = DayPartitionedTable(spark, str(tmp_path), schema, "day")
    assert collect_sorted_rows(table.read()) == []
    for _ in range(2):
        table.append(
            create_df(spark, schema, [(day, "old") for day in [None, *days]]),
            "first load",
        )
    table.replace_days(
        create_df(spark, schema, [(days[0], "stray"), (days[1], "new")]), days[1:]
    )
    assert collect_sorted_rows(table.read()) == sort_rows(
        [(None, "old"), (days[0], "old"), (days[1], "new")]
    )


def test_scratch_tables_persist_in_checkpoint_dir_until_scope_exit(spark):
    store = FileStore(spark, checkpoint_dir := spark.conf.get(scratch.CHECKPOINT_DIR))
    retained_files = scratch.materialize(spark.range(3), "test").inputFiles()
    with scratch.scratch_scope(spark):
        scoped_files = scratch.materialize(spark.range(3), "test").inputFiles()
        retained_files += scratch.materialize(
            spark.range(3), "test", outlive_scope=True
        ).inputFiles()
        assert all(
            checkpoint_dir in path and store.exists(path)
            for path in retained_files + scoped_files
        )
    assert all(map(store.exists, retained_files))
    assert not any(map(store.exists, scoped_files))


def test_materialize_preserves_session_shuffle_cleanup_config(spark, configure):
    configure(
        {
            (
                conf_key := "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
            ): "false"
        }
    )
    scratch.materialize(spark.range(3), "test")
    assert spark.conf.get(conf_key) == "false"
    spark.conf.unset(conf_key)
    scratch.materialize(spark.range(3), "test")
    assert spark.conf.get(conf_key) == "true"
