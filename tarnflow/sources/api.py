"""Fetch URLs in parallel on the executors."""

from __future__ import annotations

import http.client
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tarnflow.settings import shuffle_partitions
from tarnflow.storage.scratch import materialize
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

logger = logging.getLogger(__name__)

# Columns appended to each input row after its URL is fetched.
_FETCH_RESULT_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("payload", pa.string()),
        ("error", pa.string()),
    ]
)

MAX_BUFFER_BYTES = 32 * 1024 * 1024


class FetchResult(NamedTuple):
    fetched_at: int
    http_status: int | None
    payload: bytes | None
    error: str | None


@dataclass(frozen=True)
class Fetcher:
    """Fetches one task's URLs, buffering at most `budget_bytes` of response bodies plus the one being completed.

    Half of the budget holds completed results, which are emitted in batches. The other half is
    divided among in-flight requests. A request whose body exceeds its share is paused, and paused
    requests are read to completion one at a time, so no body is ever truncated.
    """

    timeout: float
    requests: int
    budget_bytes: int
    schemes: Sequence[str]
    open_url: Callable[..., Any]

    def batches(
        self, input_batches: Iterable[pa.RecordBatch], url_column: str
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of input rows with their fetch results appended, in completion order."""
        for batch in input_batches:
            buffered, buffered_bytes = {}, 0
            for row_index, result in self._answers(batch[url_column].to_pylist()):
                buffered[row_index], buffered_bytes = result, buffered_bytes + len(
                    result.payload or b""
                )
                if buffered_bytes >= self.budget_bytes // 2:
                    yield _append_fetch_results(batch, buffered)
                    buffered, buffered_bytes = {}, 0
            if buffered:
                yield _append_fetch_results(batch, buffered)

    def _answers(self, urls: Sequence[str | None]) -> Iterator[tuple[int, FetchResult]]:
        pending = enumerate(map(self._get, urls))
        in_flight = {}
        with ThreadPoolExecutor(self.requests) as pool:
            while True:
                for row_index, fetch in islice(pending, self.requests - len(in_flight)):
                    in_flight[pool.submit(next, fetch)] = row_index, fetch
                if not in_flight:
                    return
                for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                    row_index, fetch = in_flight.pop(future)
                    yield row_index, future.result() or next(fetch)

    def _get(self, url: str | None) -> Iterator[FetchResult | None]:
        """Yield the fetch result, first yielding None to pause if the body fills the per-request budget."""
        started_at = time.time_ns() // 1_000
        status = None
        payload = None
        error = "a scheme that is not allowed"
        request_budget = max(1, self.budget_bytes // (2 * self.requests))
        try:
            if urllib.parse.urlsplit(url or "").scheme in self.schemes:
                with self.open_url(url, timeout=self.timeout) as response:
                    # Only HTTP responses have a status; for other schemes, treat a successful open as 200.
                    status = response.status or 200
                    error = f"status {status}"
                    if status == 200:
                        if (
                            len(first_chunk := response.read(request_budget))
                            == request_budget
                        ):
                            yield None
                        payload, error = (
                            _validate_body(first_chunk + response.read(), response),
                            None,
                        )
        except urllib.error.HTTPError as http_error:
            status, error = http_error.code, f"status {http_error.code}"
            http_error.close()
        except Exception as exc:
            payload, error = None, type(exc).__name__
        yield FetchResult(started_at, status, payload, error)


def api_source(
    urls_df: DataFrame,
    url_column: str = "url",
    *,
    timeout: float = 30.0,
    requests_per_task: int = 8,
    budget_bytes: int = MAX_BUFFER_BYTES,
    schemes: Sequence[str] = ("http", "https"),
    open_url: Callable[..., Any] = urllib.request.urlopen,
) -> DataFrame:
    """Send one GET request per row and return the rows with the response columns appended.

    `ok` is true if the status was 200 and the body is valid UTF-8. In that case `payload` is set;
    otherwise `error` describes the failure. A failed request never affects other URLs. Responses
    are materialized before returning, so reusing the DataFrame does not repeat the requests.

    Args:
        requests_per_task: Maximum number of concurrent requests per task.
        budget_bytes: Per-task memory budget for response bodies. Larger bodies are still read in full, one at a time.
        schemes: Allowed URL schemes. URLs come from input data, so `file` must be enabled explicitly.
        open_url: A callable compatible with `urllib.request.urlopen`. Override it to add headers or a proxy.
    """
    fetcher = Fetcher(timeout, requests_per_task, budget_bytes, schemes, open_url)
    schema = StructType([*urls_df.schema, *from_arrow_schema(_FETCH_RESULT_SCHEMA)])
    repartitioned_df = urls_df.repartition(shuffle_partitions(urls_df.sparkSession))
    fetched_df = repartitioned_df.mapInArrow(
        lambda batches: fetcher.batches(batches, url_column), schema
    )
    responses_df = materialize(
        fetched_df.withColumn("ok", F.col("error").isNull()), "answers", large_rows=True
    )
    for failure in summarize_failures(responses_df, url_column).collect():
        logger.warning(
            "%d addresses failed with %s, such as %.200s",
            failure.addresses,
            failure.error,
            failure.example,
        )
    return responses_df


def summarize_failures(responses_df: DataFrame, url_column: str = "url") -> DataFrame:
    """Group failed requests by `error`, returning the URL count (`addresses`) and an `example` URL."""
    failed_df = responses_df.where(~F.col("ok"))
    return failed_df.groupBy("error").agg(
        F.count("*").alias("addresses"), F.min(url_column).alias("example")
    )


def _validate_body(body: bytes, response: Any) -> bytes:
    """Return the body, raising if it is shorter than the declared Content-Length or is not valid UTF-8."""
    if getattr(response, "length", None):
        raise http.client.IncompleteRead(body)
    body.decode("utf-8")
    return body


def _append_fetch_results(
    batch: pa.RecordBatch, results: dict[int, FetchResult]
) -> pa.RecordBatch:
    batch = batch.take(list(results))
    for field, values in zip(_FETCH_RESULT_SCHEMA, zip(*results.values())):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch
