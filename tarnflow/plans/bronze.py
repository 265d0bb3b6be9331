"""Bronze ingestion: load API responses or tabular rows into the raw log."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarnflow.datasets import INGESTION_TIME
from tarnflow.functions import json_text
from tarnflow.operators.columns import add_date_partitions, add_ingestion_timestamp
from tarnflow.operators.json_records import RECORD, explode_payload
from tarnflow.sources.raw_log import FOLDER, LINE, RawLog
from tarnflow.sources.responses import OK, classify_responses
from tarnflow.storage.loads import LoadReport
from tarnflow.storage.scratch import cached

logger = logging.getLogger(__name__)


class FailedFetchError(RuntimeError):
    """Raised in strict mode when a response cannot be ingested."""


class IngestionResult(NamedTuple):
    records: int
    failed_responses: int


def ingest_to_bronze(
    log: RawLog,
    responses_df: DataFrame,
    load_id: str | None = None,
    strict: bool = False,
) -> IngestionResult:
    """Ingest all records from successful responses, using the fetch time as the ingestion timestamp.

    All record fields are preserved. A failed response produces no records; its non-payload columns
    and `verdict` are written to the log's `failures` so that the fetch can be retried. Each response
    is classified once, and records and failures are published atomically.

    Args:
        responses_df: Must contain `fetched_at`, `http_status` and `payload`.
        load_id: Idempotency key. A load with this ID is written once, even if the job is rerun.
        strict: If true, raise and ingest nothing when any response failed.
    """
    fetched_at = F.col("fetched_at")
    is_ok = F.col("verdict") == OK
    metadata_cols = [name for name in responses_df.columns if name != "payload"]
    classified_df = classify_responses(responses_df).select(
        F.when(is_ok, F.col("payload")).alias("payload"),
        F.when(~is_ok, json_text.to_json_line(*metadata_cols, "verdict")).alias(
            "failure"
        ),
        fetched_at,
    )
    with cached(classified_df) as cached_df:

        def write_failures(path: str) -> LoadReport:
            failures_df = cached_df.select("failure").dropna().hint("rebalance")
            observation = Observation()
            failures_df.observe(observation, F.count("*").alias("failed")).write.text(
                path
            )
            if strict and observation.get["failed"]:
                raise FailedFetchError(
                    f"{observation.get['failed']} responses failed; nothing was landed"
                )
            return observation.get

        dated_df = add_date_partitions(
            add_ingestion_timestamp(cached_df, fetched_at), fetched_at
        )
        records_df = explode_payload(
            dated_df.select("payload", INGESTION_TIME, log.day_folder().alias(FOLDER)),
            "payload",
        )
        lines_df = records_df.withColumn(
            LINE,
            json_text.set_json_field(
                F.col(RECORD), INGESTION_TIME, F.col(INGESTION_TIME)
            ),
        )
        report = log.land(lines_df, load_id, write_failures)
    result = IngestionResult(report["lines"], report["failed"])
    logger.info("landed %d records in %s", result.records, log.root)
    if result.failed_responses:
        logger.warning(
            "%d responses failed; see %s", result.failed_responses, log.failures_root
        )
    return result


def ingest_rows(
    log: RawLog, rows: DataFrame, at: datetime, load_id: str | None = None
) -> int:
    """Ingest tabular rows as one batch with ingestion timestamp `at`, and return the row count."""
    record_count = log.write(
        add_date_partitions(add_ingestion_timestamp(rows, at), at), load_id
    )
    logger.info("landed %d records in %s", record_count, log.root)
    return record_count
