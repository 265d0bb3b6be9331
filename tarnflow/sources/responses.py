"""Validation of API responses before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tarnflow.functions import json_text
from tarnflow.operators.columns import evaluate_once

OK = "ok"

_OBJECT_ARRAY_TYPE = ArrayType(StructType([json_text.SENTINEL_FIELD]))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` column based on `http_status` and `payload`, and a `record_count` for valid responses.

    A response is 'ok' if its status is 200 and its payload is a single JSON array of objects.
    Otherwise the verdict is the first match among 'no_response', 'bad_status', 'invalid_json',
    'not_array' and 'bad_element'. Valid payloads are parsed once, without retaining their fields.
    Only invalid payloads are parsed again to determine the failure reason.
    """
    status = F.col("http_status")
    payload = F.col("payload")
    parts = F.col("_parts")
    parsed_payload = F.when(
        status == 200,
        json_text.parse_with_sentinel(
            payload, _OBJECT_ARRAY_TYPE, f"[{json_text.SENTINEL_OBJECT}]"
        ),
    )
    records = F.get(parts, 0)
    has_sentinel = F.get(F.get(parts, 1), 0)[json_text.SENTINEL_KEY]
    is_valid = (F.size(parts) == 2) & has_sentinel & F.forall(records, F.isnotnull)
    verdict = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(is_valid, OK)
        .when(~json_text.is_single_json_value(payload), "invalid_json")
        .when(~payload.rlike(r"\A\s*+\["), "not_array")
        .otherwise("bad_element")
    )
    record_count = F.when(is_valid, F.size(records).cast("bigint"))
    parsed_df = evaluate_once(responses, "_parts", parsed_payload)
    return parsed_df.withColumns(
        {"verdict": verdict, "record_count": record_count}
    ).drop("_parts")


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that `classify_responses` marks as 'ok'."""
    return (
        classify_responses(responses)
        .where(F.col("record_count").isNotNull())
        .drop("verdict", "record_count")
    )
