from __future__ import annotations

import json
from uuid import uuid4

import pytest

from tarnflow.cli import main
from tarnflow.functions.clock import utc
from tests.support import data_dir, make_post, responses, collect_sorted_rows


@pytest.fixture
def cli(spark, tmp_path):
    """Return a function that runs a CLI command against the given layers and returns any output rows."""
    database = f"cli_{uuid4().hex}"

    def run_command(command: str, layers: str, *args: str) -> list[tuple] | None:
        location_args = [
            arg
            for layer in layers.split()
            for arg in (f"--{layer}", str(tmp_path / layer))
        ]
        argv = [
            command,
            *location_args,
            "--database",
            database,
            *[arg.format(db=database) for arg in args],
        ]
        if command not in ("run", "sql", "gate", "compact"):
            return main(argv)
        main([*argv, "--output", output_path := str(tmp_path / uuid4().hex)])
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


def make_source_args(tmp_path, records: list) -> list[str]:
    (source_file := tmp_path / f"{uuid4().hex}.json").write_text(json.dumps(records))
    return ["--url", source_file.as_uri(), "--allow-scheme", "file"]


def test_runs_stages_individually(cli, tmp_path):
    counts_sql = "SELECT user_id, post_count FROM {db}.authors"
    for post_id in (1, 2):
        cli("ingest", "bronze", *make_source_args(tmp_path, [make_post(7, post_id)]))
        cli("merge", "bronze silver", "--bookmark", str(tmp_path / "bookmark"))
        cli("count", "silver gold", "--gold-table", "authors", "--mode", "incremental")
        assert cli("sql", "silver gold", "--gold-table", "authors", counts_sql) == [
            (7, post_id)
        ]
    assert all(passed for *_, passed in cli("gate", "silver gold", "--mode", "fail"))


def test_run_with_bookmark_and_count_in_delta_mode(cli, tmp_path):
    bookmark_args = ["--bookmark", str(tmp_path / "bookmark")]
    (first_row,) = cli(
        "run",
        "bronze silver gold",
        *make_source_args(tmp_path, [make_post(7, 1)]),
        *bookmark_args,
    )
    cli("ingest", "bronze", *make_source_args(tmp_path, [make_post(8, 2)]))
    cli("merge", "bronze silver", *bookmark_args)
    cli("count", "silver gold", "--mode", "delta", "--at", "2024-02-01T00:00:00")
    assert cli("sql", "silver gold", "SELECT * FROM {db}.posts_analytics") == [
        first_row,
        (8, 1, utc(2024, 2, 1)),
    ]
    assert first_row[:2] == (7, 1)


def test_changes_only_merge_preserves_updated_at_of_unchanged_posts(cli, tmp_path):
    for day, title in ((1, "a draft"), (2, "edited")):
        cli(
            "ingest",
            "bronze",
            *make_source_args(tmp_path, [make_post(7, 1), make_post(7, 2, title)]),
        )
        cli(
            "merge",
            "bronze silver",
            "--changes-only",
            "--at",
            f"2024-02-0{day}T00:00:00",
        )
    update_times = cli(
        "sql", "silver gold", "SELECT id, updated_at FROM {db}.posts_silver"
    )
    assert update_times == [(1, utc(2024, 2, 1)), (2, utc(2024, 2, 2))]


def test_maintenance_commands(spark, cli, tmp_path):
    for post_id in (1, 2):
        responses(spark, utc(2024, 1, 5), [make_post(7, post_id)]).write.parquet(
            responses_path := str(tmp_path / f"{post_id}")
        )
        cli("ingest", "bronze", "--responses", responses_path)
        if post_id == 1:
            cli("merge", "bronze silver")
    date_range_args = ["--days", "2024-01-01", "2024-01-31"]
    assert cli("compact", "bronze", *date_range_args) == [
        ("raw/posts/year=2024/month=01/day=05", 2, 1)
    ]
    cli("backfill", "bronze silver", *date_range_args)
    cli("count", "silver gold", "--mode", "rebuild", "--at", "2024-02-01T00:00:00")
    cli("maintain", "bronze silver gold")
    assert cli("sql", "silver gold", "SELECT * FROM {db}.posts_analytics") == [
        (7, 2, utc(2024, 2, 1))
    ]


def test_runs_custom_dataset_from_config_file(cli, tmp_path):
    config = {
        "name": "readings",
        "fields": "site string, sensor int, degreesCelsius double",
        "renames": {"degreesCelsius": "celsius"},
        "keys": ["site", "sensor"],
        "content": ["celsius"],
        "recency": ["_ingestion_time", "celsius"],
        "group_by": ["site"],
        "counted": "celsius",
        "count_name": "working_sensors",
        "silver_table": "readings_silver",
        "gold_table": "sites",
    }
    (config_path := tmp_path / "readings.json").write_text(json.dumps(config))
    readings = [
        {"site": "north", "sensor": n, "degreesCelsius": value}
        for n, value in enumerate([1.5, 2, "?"])
    ]
    gold_rows = cli(
        "run",
        "bronze silver gold",
        "--dataset",
        str(config_path),
        *make_source_args(tmp_path, readings),
    )
    assert [row[:2] for row in gold_rows] == [("north", 2)]


def test_runs_query_by_name(spark, capsys):
    main(["query", "guard_non_empty", data_dir("sf0.001")])
    assert "proceed" in capsys.readouterr().out
