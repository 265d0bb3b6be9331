"""Tests for schema evolution and partition evolution."""

from __future__ import annotations

import re
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tarnflow.functions.clock import utc
from tarnflow.operators.evolution import (
    AddField,
    DropField,
    RenameField,
    WidenField,
    evolve_schema,
    assign_field_ids,
)
from tarnflow.sources.layouts import (
    Between,
    HashPartitioning,
    TimePartitioning,
    ValuePartitioning,
    Layout,
    OneOf,
    evolve_partitions,
)
from tarnflow.storage import files
from tarnflow.storage.evolving_table import EvolvingTable
from tarnflow.storage.files import FileStore
from tarnflow.storage.loads import ReplacementConflictError
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    corrupt_parquet_files,
)


def test_readding_dropped_column_does_not_restore_old_values(spark):
    full_schema = "id int, note string, r struct<a: int, b: int>"
    version_dfs = [
        create_df(spark, full_schema, [(1, "old", {"a": 1, "b": 1})]),
        create_df(spark, "id int, r struct<a: int>", [(2, {"a": 2})]),
        create_df(spark, full_schema, [(3, "new", {"a": 3, "b": 3})]),
    ]
    assert collect_sorted_rows(
        evolve_schema(version_dfs, version_dfs[2].schema, [{}, {}])
    ) == [
        (1, None, {"a": 1, "b": None}, 1),
        (2, None, {"a": 2, "b": None}, 2),
        (3, "new", {"a": 3, "b": 3}, 3),
    ]


def test_renaming_nested_fields_preserves_values(spark):
    old_schema = "r struct<ups: int, downs: int>, l array<struct<x: int>>, m map<string, array<struct<x: int>>>"
    new_schema = "votes struct<ups: int, likes: long>, l array<struct<y: int>>, m map<string, array<struct<z: int>>>"
    old_df = create_df(
        spark,
        old_schema,
        [
            ({"ups": 1, "downs": 2}, [{"x": 3}, None], {"k": [{"x": 4}]}),
            (None, None, None),
        ],
    )
    new_df = create_df(spark, new_schema, [])
    renames = {
        "r": "votes",
        "r.ups": "votes.likes",
        "r.downs": "ups",
        "l.x": "l.y",
        "m.x": "z",
    }
    assert collect_sorted_rows(
        evolve_schema([old_df, new_df], new_df.schema, [renames])
    ) == sort_rows(
        [
            ({"ups": 2, "likes": 1}, [{"y": 3}, None], [("k", [{"z": 4}])], 1),
            (None, None, None, 1),
        ]
    )


def test_swapping_column_names_preserves_nested_column_pruning(spark, tmp_path):
    create_df(
        spark, "a int, b int, r struct<x: int, y: int>", [(1, 2, {"x": 3, "y": 4})]
    ).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    evolved_df = evolve_schema([df, df], df.schema, [{"a": "b", "b": "a"}])
    assert collect_sorted_rows(evolved_df.select("schema_version", "a", "b")) == [
        (1, 2, 1),
        (2, 1, 2),
    ]
    assert (
        get_physical_plan(evolved_df.select("r.x")).count(
            "ReadSchema: struct<r:struct<x:int>>"
        )
        == 2
    )


@pytest.mark.parametrize(
    "renames", [{"missing": "s"}, {"r.a": "s.a"}, {"r.a": "missing"}]
)
def test_rejects_invalid_renames(spark, renames):
    df = create_df(spark, "r struct<a: int>, s struct<a: int>", [])
    with pytest.raises(ValueError, match="do not fit"):
        evolve_schema([df, df], df.schema, [renames])


@pytest.mark.parametrize(
    "change",
    [
        AddField("N", "int"),
        AddField("n.x", "int"),
        DropField("x"),
        DropField("r.a"),
        RenameField("n", "r"),
        RenameField("n", "r.b"),
    ]
    + [
        WidenField("n", "int"),
        WidenField("n", "double"),
        WidenField("d", "decimal(5, 3)"),
    ],
    ids=repr,
)
def test_rejects_invalid_or_lossy_schema_changes(spark, change):
    with pytest.raises(ValueError, match=type(change).__name__):
        change.apply(
            assign_field_ids(
                StructType.fromDDL("n bigint, r struct<a: int>, d decimal(5, 2)")
            )
        )


def test_each_scheme_prunes_partitions_on_its_source_column(spark, tmp_path):
    data = [
        (utc(2024, 1, day), kind, user)
        for day in (1, 2, 3)
        for kind in ("a", "b", None)
        for user in range(6)
    ]
    df = create_df(spark, "time timestamp, kind string, user int", data)
    schemes = [
        TimePartitioning("time", "day"),
        ValuePartitioning("kind"),
        HashPartitioning("user", 4),
    ]
    layouts = [Layout(str(tmp_path / scheme.label), scheme) for scheme in schemes]
    for layout in layouts:
        layout.append(df)
    user1_bucket, user5_bucket = spark.sql(
        "SELECT pmod(xxhash64(1), 4), pmod(xxhash64(5), 4)"
    ).first()
    assert corrupt_parquet_files(
        tmp_path,
        unless=f"=(2024-01-02|a|__HIVE_DEFAULT_PARTITION__|{user1_bucket}|{user5_bucket})/",
    )

    filters = (
        Between("time", utc(2024, 1, 2), utc(2024, 1, 3)),
        OneOf("kind", ["a", None]),
        OneOf("user", [1, 5]),
    )
    result_df = evolve_partitions(spark, layouts, df.schema, *filters).drop(
        "partition_value"
    )
    expected = [
        (utc(2024, 1, 2), kind, user) for kind in ("a", None) for user in (1, 5)
    ]
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, scheme.label) for row in expected for scheme in schemes
    )
    sql_predicate = "time = '2024-01-02 00:00:00Z' AND kind LIKE 'a%' AND user = 5"
    assert (
        evolve_partitions(spark, layouts, df.schema).where(sql_predicate).count() == 3
    )
    assert evolve_partitions(spark, layouts, df.schema, OneOf("user", [])).count() == 0


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "string",
            [
                None,
                "",
                " ",
                "A",
                "a",
                "a/b=%+é'${x}",
                "~other",
                "__HIVE_DEFAULT_PARTITION__",
                "🌱" * 300,
            ],
        ),
        ("bigint", [None, -(2**63), 0]),
        ("date", [None, date(1969, 12, 31)]),
    ],
)
def test_value_partitioning_round_trips_values(spark, tmp_path, data_type, values):
    df = create_df(spark, f"v {data_type}", zip(values))
    layout = Layout(str(tmp_path), ValuePartitioning("v"))
    layout.append(df)
    assert collect_sorted_rows(layout.read(spark, df.schema).select("v")) == sort_rows(
        zip(values)
    )
    assert collect_sorted_rows(
        layout.read(spark, df.schema, OneOf("v", values[1::2])).select("v")
    ) == sort_rows(zip(values[1::2]))


class TestEvolvingTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        df = create_df(
            spark,
            "id int, seen date, kind string",
            [(n, date(2024, 1, 1), "gone") for n in range(8)],
        )
        table = EvolvingTable(
            spark, str(tmp_path / "table"), f"db_{uuid4().hex}.things"
        )
        return (
            table.ensure(df.schema, HashPartitioning("id", 4))
            .append(df, "first")
            .append(df, "first")
        )

    def test_filters_on_current_names_prune_every_generation_without_rewriting_files(
        self, spark, table, tmp_path
    ):
        original_files = {
            path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
        }
        table.evolve(
            [RenameField("id", "key"), WidenField("key", "bigint"), DropField("kind")],
            TimePartitioning("seen", "month"),
        )
        table.append(
            create_df(
                spark,
                "key long, seen date",
                [(3, date(2024, 1, 31)), (3, date(2024, 2, 1))],
            )
        )
        table.evolve(
            [RenameField("seen", "day"), AddField("kind", "string")],
            ValuePartitioning("kind"),
        )
        table.append(
            create_df(
                spark,
                "key long, day date, kind string",
                [(3, date(2024, 1, 2), k) for k in "xy"],
            )
        )
        assert {path: path.read_bytes() for path in original_files} == original_files

        bucket = spark.sql("SELECT pmod(xxhash64(3), 4)").first()[0]
        assert (
            len(
                corrupt_parquet_files(
                    tmp_path, unless=f"partition_value=({bucket}|2024-01|x)/"
                )
            )
            > 2
        )
        reopened = EvolvingTable(
            spark, table.location, f"db_{uuid4().hex}.things"
        ).register()
        filters = (
            OneOf("key", [3, 2**40]),
            Between("day", end=date(2024, 2, 1)),
            OneOf("kind", ["x", None]),
        )
        assert collect_sorted_rows(
            reopened.read(OneOf("key", [3]), *filters)
        ) == sort_rows(
            [
                (3, date(2024, 1, 1), None, 1),
                (3, date(2024, 1, 31), None, 2),
                (3, date(2024, 1, 2), "x", 3),
            ]
        )
        query_prefix = f"SELECT schema_version FROM {reopened.name} WHERE "
        assert collect_sorted_rows(
            spark.sql(query_prefix + "key = 3 AND day = '2024-01-01' AND kind IS NULL")
        ) == [(1,)]
        assert collect_sorted_rows(
            spark.sql(query_prefix + "kind IN ('x', 'gone')")
        ) == [(3,)]

    def test_evolve_is_atomic_and_idempotent(self, spark, table):
        with pytest.raises(ValueError, match="needs a new scheme"):
            table.evolve([DropField("kind"), DropField("id")])
        for _ in range(2):
            table.evolve([RenameField("id", "key")], change_id="call it key")
        assert [generation.scheme for generation in table.generations()] == [
            HashPartitioning("id", 4),
            HashPartitioning("key", 4),
        ]
        assert spark.table(table.name).columns == [
            "key",
            "seen",
            "kind",
            "schema_version",
        ]

    def test_load_without_commit_marker_is_not_visible(self, spark, table, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(FileStore, "create_once", lambda *_: 1 / 0)
            table.append(table.read())
        assert spark.table(table.register().name).count() == 8


class TestConsolidation:
    ROWS = sort_rows([(0, None), (1, None), (2, "a"), (2, "a"), (None, "b"), (3, "b")])

    @pytest.fixture
    def table(self, spark, tmp_path):
        """Create a table with three generations, the first of which still stores a dropped column's values."""
        initial_df = create_df(spark, "id int, kind string", [(0, "gone"), (1, "gone")])
        table = EvolvingTable(
            spark, str(tmp_path / "a table"), f"db_{uuid4().hex}.things"
        )
        table.ensure(initial_df.schema, HashPartitioning("id", 2)).append(
            initial_df
        ).evolve([DropField("kind"), AddField("kind", "string")])
        table.append(
            create_df(spark, initial_df.schema, [(2, "a"), (2, "a"), (None, "b")])
        )
        table.evolve([RenameField("id", "key")], ValuePartitioning("kind"))
        return table.append(create_df(spark, "key int, kind string", [(3, "b")]))

    @staticmethod
    def elsewhere(table: EvolvingTable) -> EvolvingTable:
        return EvolvingTable(table.spark, table.location, f"db_{uuid4().hex}.things")

    @staticmethod
    def by_name(table: EvolvingTable) -> list[tuple]:
        return collect_sorted_rows(table.spark.table(table.name).select("key", "kind"))

    def test_preserves_rows_purges_dropped_values_and_repartitions_by_latest_scheme(
        self, spark, table, tmp_path
    ):
        assert collect_sorted_rows(
            table.consolidate(up_to=1).read().groupBy("schema_version").count()
        ) == [(2, 3), (3, 3)]
        assert table.consolidate().consolidate().discard_replaced() == []
        assert (
            self.by_name(table)
            == self.by_name(self.elsewhere(table).register())
            == self.ROWS
        )
        assert "gone" not in repr(
            [
                pq.ParquetFile(path).read().to_pylist()
                for path in tmp_path.rglob("*.parquet")
            ]
        )
        assert not re.search(
            "things__v[12]", get_physical_plan(spark.table(table.name))
        )
        assert corrupt_parquet_files(tmp_path, unless="partition_value=a/")
        assert (
            collect_sorted_rows(spark.table(table.name).where("kind = 'a'"))
            == [(2, "a", 3)] * 2
        )

    def test_failed_commit_has_no_effect_and_cleanup_only_lists_loads_of_other_processes(
        self, table, tmp_path, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(FileStore, "create_once", lambda *_: 1 / 0)
            table.consolidate()
        assert table.discard_replaced() == [] and self.by_name(table) == self.ROWS
        files_before = set(tmp_path.rglob("*.parquet"))
        monkeypatch.setattr(files, "_OWN_NAME", re.compile("no name is ours"))
        assert len(table.consolidate(up_to=3).discard_replaced()) == 3
        assert (
            files_before < set(tmp_path.rglob("*.parquet"))
            and self.by_name(table) == self.ROWS
        )

    def test_concurrent_consolidation_conflicts_and_preserves_interleaved_append(
        self, spark, table, monkeypatch
    ):
        original_write = table._write

        def write_after_concurrent_commit(*args):
            self.elsewhere(table).append(
                create_df(spark, "key int, kind string", [(4, "c")])
            ).consolidate()
            return original_write(*args)

        monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
        with pytest.raises(ReplacementConflictError):
            table.consolidate()
        assert self.by_name(table.evolve([AddField("note", "string")])) == sort_rows(
            [*self.ROWS, (4, "c")]
        )
