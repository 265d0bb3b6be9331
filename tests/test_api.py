"""Tests for fetching URLs within a memory budget. All URLs and responses are synthetic."""

from __future__ import annotations

import http.client
import io
import urllib.response
from threading import Event
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnflow import api_source
from tarnflow.sources.api import Fetcher
from tests.support import create_df, collect_sorted_rows


def addresses(paths) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"url": [f"https://feed.example/{path}" for path in paths]})
    ]


def number_in(url: str) -> int:
    return int(url.rpartition("/")[2])


def test_large_responses_stay_within_budget_without_truncation():
    budget_bytes = 1_000_000
    sizes = [0, 3, *[62_499, 62_500, 62_501, 400_000] * 30, 3_000_000]
    read_sizes = []

    class TrackingBody(io.BytesIO):
        def read(self, size: int = -1) -> bytes:
            read_sizes.append(len(chunk := super().read(size)))
            return chunk

    def open_url(url: str, timeout: float):
        return urllib.response.addinfourl(
            TrackingBody(b"x" * number_in(url)), {}, url, 200
        )

    yielded_sizes = []
    for batch in Fetcher(1, 8, budget_bytes, ["https"], open_url).batches(
        addresses(sizes), "url"
    ):
        payload_sizes = [len(payload) for payload in batch["payload"].to_pylist()]
        assert payload_sizes == list(map(number_in, batch["url"].to_pylist()))
        assert sum(read_sizes) - sum(yielded_sizes) <= budget_bytes + payload_sizes[-1]
        yielded_sizes += payload_sizes
    assert sorted(yielded_sizes) == sorted(sizes)


def test_slow_url_does_not_block_other_requests():
    last_opened = Event()

    def open_url(url: str, timeout: float):
        if number_in(url) == 19:
            last_opened.set()
        return urllib.response.addinfourl(
            io.BytesIO(), {}, url, 200 if number_in(url) or last_opened.wait(9) else 504
        )

    (batch,) = Fetcher(1, 2, 100, ["https"], open_url).batches(
        addresses(range(20)), "url"
    )
    assert batch["http_status"].to_pylist() == [200] * 20


@pytest.mark.parametrize("received", [b"", b"[1", b"[1, 2, 3"])
def test_truncated_body_is_reported_as_failure(received):
    def open_url(url: str, timeout: float):
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n" + received
        )
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: raw_response)
        )
        response.begin()
        return response

    (batch,) = Fetcher(1, 1, 8, ["https"], open_url).batches(addresses([1]), "url")
    assert batch.select(["payload", "error"]).to_pylist() == [
        {"payload": None, "error": "IncompleteRead"}
    ]


def test_multibyte_character_split_across_reads_is_preserved_end_to_end(spark):
    def open_url(url: str, timeout: float):
        return urllib.response.addinfourl(
            io.BytesIO("€".encode() * 1_000_000), {}, url, 200
        )

    urls_df = create_df(spark, "url string", [("https://feed.example/large",)] * 12)
    responses_df = api_source(urls_df, budget_bytes=1024, open_url=open_url)
    assert (
        collect_sorted_rows(
            responses_df.select(F.col("payload") == F.repeat(F.lit("€"), 1_000_000))
        )
        == [(True,)] * 12
    )
