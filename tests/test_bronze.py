"""Tests for fetching, bronze ingestion and compaction. The malformed payloads and lines are synthetic."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.response
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnflow import POSTS, api_source
from tarnflow.functions.clock import utc
from tarnflow.plans import log_copies
from tarnflow.plans.bronze import FailedFetchError, ingest_rows, ingest_to_bronze
from tarnflow.plans.medallion import run_concurrently
from tarnflow.sources.raw_log import FOLDER, LINE, IncompleteLoadError
from tarnflow.storage.files import FileStore
from tarnflow.storage.scratch import materialize
from tests.support import (
    create_df,
    sort_rows,
    make_post,
    responses,
    collect_sorted_rows,
)

NOON = utc(2024, 1, 31, 12)
JANUARY_PARTITION = "raw/posts/year=2024/month=01"


def read_bronze_files(tmp_path: Path, subdir: str = "raw") -> dict[str, str]:
    """Return the contents of each part file under a bronze subdirectory, keyed by relative path."""
    root = tmp_path / "bronze"
    return {
        str(path.relative_to(root)): path.read_text()
        for path in (root / subdir).rglob("part-*")
    }


def fail_after_markers(monkeypatch, num_markers: int) -> None:
    """Simulate a crash by raising an error after `num_markers` commit markers have been created."""
    allowed_calls = iter(range(num_markers))
    create_once = FileStore.create_once

    def failing_create_once(*args) -> bool:
        if next(allowed_calls, None) is None:
            raise OSError("stopped")
        return create_once(*args)

    monkeypatch.setattr(FileStore, "create_once", failing_create_once)


def test_returns_one_response_per_input_url(spark, tmp_path):
    def open_url(url: str, timeout: float):
        scenario = url.rpartition("/")[2]
        if scenario == "silent":
            raise TimeoutError
        if scenario == "503":
            raise urllib.error.HTTPError(url, 503, "unavailable", None, io.BytesIO())
        body = b"\xff" if scenario == "binary" else " [é]\r\n".encode()
        return urllib.response.addinfourl(
            io.BytesIO(body), {}, url, 206 if scenario == "206" else 200
        )

    urls = [
        f"https://feed.example/{name}"
        for name in ("good", "good", "206", "503", "silent", "binary")
    ]
    urls_df = create_df(
        spark, "url string", [(url,) for url in [*urls, tmp_path.as_uri(), None]]
    )
    responses_df = api_source(urls_df, open_url=open_url)
    assert collect_sorted_rows(
        responses_df.select("ok", "http_status", "payload", "error")
    ) == sort_rows(
        [
            *[(True, 200, " [é]\r\n", None)] * 2,
            (False, 206, None, "status 206"),
            (False, 503, None, "status 503"),
            (False, None, None, "TimeoutError"),
            (False, 200, None, "UnicodeDecodeError"),
            *[(False, None, None, "a scheme that is not allowed")] * 2,
        ]
    )


def test_url_is_not_refetched_by_later_actions(spark, tmp_path):
    (source_file := tmp_path / "feed.json").write_text("[]")
    responses_df = api_source(
        create_df(spark, "url string", [(source_file.as_uri(),)]), schemes=["file"]
    )
    source_file.write_text("changed")
    assert collect_sorted_rows(responses_df.select("http_status", "payload")) == [
        (200, "[]")
    ]


def test_records_are_written_intact_and_partitioned_by_ingestion_date(
    spark, layers, tmp_path
):
    record = {
        "id": 5.0,
        "title": None,
        "nested": {"list": [1, {"deep": "é\n"}]},
        "_ingestion_time": "their own",
    }
    midnight = utc(2024, 2, 1)
    for fetched_at in (midnight - timedelta(microseconds=1), midnight):
        assert ingest_to_bronze(
            layers.bronze, responses(spark, fetched_at, [record], [])
        ) == (1, 0)
    assert {
        Path(key).parents[1].as_posix(): repr(json.loads(text))
        for key, text in read_bronze_files(tmp_path).items()
    } == {
        f"{JANUARY_PARTITION}/day=31": repr(
            {**record, "_ingestion_time": "2024-01-31T23:59:59.999999"}
        ),
        "raw/posts/year=2024/month=02/day=01": repr(
            {**record, "_ingestion_time": "2024-02-01T00:00:00"}
        ),
    }


def test_failed_responses_are_recorded_but_not_ingested(
    spark, layers, tmp_path, caplog
):
    responses_df = responses(
        spark,
        NOON,
        [make_post(1, 1)],
        '[{"id": 2}, {bad',
        "{}",
        [make_post(1, 3), None],
    )
    with pytest.raises(FailedFetchError):
        ingest_to_bronze(layers.bronze, responses_df, strict=True)
    assert read_bronze_files(tmp_path, "") == {}

    assert ingest_to_bronze(layers.bronze, responses_df) == (1, 3)
    assert "3 responses failed" in caplog.text
    assert collect_sorted_rows(layers.bronze.read().select("id")) == [(1,)]
    failures = [
        json.loads(line)
        for text in read_bronze_files(tmp_path, "failed").values()
        for line in text.splitlines()
    ]
    assert {f["response_id"]: f["verdict"] for f in failures} == {
        1: "invalid_json",
        2: "not_array",
        3: "bad_element",
    }
    assert layers.bronze.failures().count() == 3


def test_named_loads_are_idempotent_and_unnamed_loads_append(spark, layers, tmp_path):
    responses_df = responses(spark, NOON, [make_post(1, 1)])
    ingest_to_bronze(layers.bronze, responses_df, "hour/12")
    initial_files = read_bronze_files(tmp_path)
    assert ingest_to_bronze(layers.bronze, responses_df, "hour/12") == (1, 0)
    assert read_bronze_files(tmp_path) == initial_files
    ingest_to_bronze(layers.bronze, responses_df)
    assert initial_files.items() < read_bronze_files(tmp_path).items()


def test_uncommitted_load_is_invisible_and_retry_ingests_exactly_once(
    spark, layers, monkeypatch
):
    responses_df = responses(spark, NOON, [make_post(1, 1)], "{}").union(
        responses(spark, utc(2024, 2, 1), [make_post(1, 2)])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_after_markers(patch, 0)
        ingest_to_bronze(layers.bronze, responses_df, "load")
    assert (
        collect_sorted_rows(layers.bronze.read())
        == collect_sorted_rows(layers.bronze.failures())
        == []
    )
    for _ in range(2):
        assert ingest_to_bronze(layers.bronze, responses_df, "load") == (2, 1)

    # Uncommitted files are never opened, so they can be deleted while a query is running.
    bronze_df = layers.bronze.read()
    uncommitted_dirs = layers.bronze.unpublished()
    for directory in uncommitted_dirs:
        layers.bronze.files.discard(directory)
    assert len(uncommitted_dirs) == 2
    assert collect_sorted_rows(bronze_df.select("id")) == [(1,), (2,)]


def test_supports_concurrent_loads(spark, layers):
    loads = [
        partial(ingest_rows, layers.bronze, spark.range(50 * n, 50 * n + 50), NOON)
        for n in range(4)
    ]
    assert [future.result() for future in run_concurrently(spark, loads)] == [50] * 4
    assert collect_sorted_rows(
        layers.bronze.read().select("id")
    ) == collect_sorted_rows(spark.range(200))


def test_load_with_missing_files_is_not_committed(spark, layers, monkeypatch, tmp_path):
    monkeypatch.setattr(FileStore, "size", lambda *_: 0)
    with pytest.raises(IncompleteLoadError):
        ingest_rows(layers.bronze, spark.range(5), NOON)
    assert read_bronze_files(tmp_path, "") == {}


def test_read_raises_for_missing_log_but_not_empty_log(spark, layers):
    with pytest.raises(FileNotFoundError):
        layers.bronze.read()
    ingest_to_bronze(layers.bronze, responses(spark, NOON, []))
    assert collect_sorted_rows(layers.bronze.read()) == []


def test_path_traversal_cannot_write_outside_the_log(spark, layers, tmp_path):
    layers.bronze.land(
        create_df(
            spark, f"{FOLDER} string, line string", [("raw/../../elsewhere", "{}")]
        )
    )
    assert list(tmp_path.rglob("part-*")) == list(
        (tmp_path / "bronze/raw/posts").rglob("part-*")
    )
    assert collect_sorted_rows(layers.bronze.located_lines().select(FOLDER, LINE)) == [
        ("raw/../../elsewhere", "{}")
    ]


def test_response_with_null_fetch_time_is_rejected(spark, layers, tmp_path):
    with pytest.raises(ValueError, match="no folder"):
        ingest_to_bronze(layers.bronze, responses(spark, None, [make_post(1, 1)]))
    assert read_bronze_files(tmp_path, "") == {}


def test_single_day_load_is_written_in_parallel_and_not_moved_on_commit(
    spark, layers, monkeypatch, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    precommit_files = {}
    create_once = FileStore.create_once
    monkeypatch.setattr(
        FileStore,
        "create_once",
        lambda *args: precommit_files.update(read_bronze_files(tmp_path))
        or create_once(*args),
    )
    df = spark.range(20_000, numPartitions=1).select(
        "id", F.md5(F.col("id").cast("string")).alias("title")
    )
    assert ingest_rows(layers.bronze, df, NOON) == 20_000
    assert len(precommit_files) > 1
    assert read_bronze_files(tmp_path) == precommit_files


def test_payload_cannot_spoof_the_end_marker(spark, layers):
    spoofed_df = responses(spark, NOON, '[{"id":4}],[{"__end_of_text__":true}]] junk')
    assert ingest_to_bronze(layers.bronze, spoofed_df) == (0, 1)


def test_validation_accounts_for_every_line(spark, tmp_path):
    valid_line = json.dumps(
        {**make_post(1, 2), "_ingestion_time": "2024-01-01T00:00:00"}
    )
    lines_df = create_df(
        spark,
        "line string",
        [
            (valid_line,),
            (valid_line,),
            (" ",),
            ("{cut",),
            (valid_line.replace('"t"', "7"),),
        ],
    )
    result = log_copies.validate_lines(
        lines_df, "line", POSTS, {"id": "bad_id"}, str(tmp_path / "screened")
    )
    assert result.counts == {"accepted": 2, "rejected": 2, "skipped": 1}
    assert (
        collect_sorted_rows(result.accepted)
        == [(1, 2, "t", "b", "2024-01-01T00:00:00")] * 2
    )
    assert collect_sorted_rows(result.rejected.select("reason")) == [
        ("bad_text",),
        ("malformed",),
    ]
