"""Jobs that copy or reparse the raw log without modifying it."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tarnflow.datasets import INGESTION_TIME, Dataset, build_schema
from tarnflow.functions import json_text
from tarnflow.functions.clock import parse_timestamp
from tarnflow.functions.text import is_blank
from tarnflow.operators.aggregates import dedup_by_key
from tarnflow.operators.columns import (
    add_date_partitions,
    all_not_null,
    empty_dataframe,
    rename_columns,
    add_ingestion_timestamp,
)
from tarnflow.operators.history import SEEN_AT, drop_unchanged_observations
from tarnflow.operators.json_records import (
    RECORD,
    parse_records,
    with_permissive_record,
)
from tarnflow.operators.statistics import sample_by_key
from tarnflow.sources.captures import record_line, restore_folders
from tarnflow.sources.raw_log import RawLog

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame
    counts: dict[str, int]


def write_thinned_log(records_df: DataFrame, target: RawLog) -> None:
    """Write a compacted log that drops unchanged refetches but yields the same change history.

    The output is a regular raw log whose lines have the extra field `stands_for`.
    """
    dataset, seen_at = target.dataset, F.col(SEEN_AT)
    compacted_df = add_date_partitions(
        add_ingestion_timestamp(
            drop_unchanged_observations(records_df, dataset), seen_at
        ),
        seen_at,
    ).drop(SEEN_AT)
    target.write(
        rename_columns(
            compacted_df, {column: field for field, column in dataset.renames.items()}
        )
    )


def write_key_sample(
    capture_df: DataFrame, target: RawLog, fraction: float, seed: int
) -> None:
    """Write a log with the full history of a sampled fraction of keys, preserving the original date partitions.

    Capture columns outside the record schema, such as `object_key`, become extra fields on each line.
    """
    dataset = target.dataset
    extra_cols = [
        name for name in capture_df.columns if name not in dataset.record_schema.names
    ]
    restore_folders(
        target,
        sample_by_key(capture_df, dataset.keys, fraction, seed),
        record_line(dataset, *extra_cols),
    )


def recover_fields(
    lines_df: DataFrame,
    line_col: str,
    dataset: Dataset,
    extra_schema: StructType,
    tiebreakers: list[str],
) -> DataFrame:
    """Extract fields outside the dataset's schema from the latest line for each key.

    Args:
        extra_schema: The fields to recover. Missing or mistyped values become null.
        tiebreakers: Columns of `lines_df` that break ties between lines with the same ingestion timestamp.
    """
    key_fields = [
        field
        for field in dataset.fields
        if dataset.renames.get(field.name, field.name) in dataset.keys
    ]
    read_schema = StructType(
        [*key_fields, dataset.bronze_schema[INGESTION_TIME], *extra_schema]
    )
    records_df = rename_columns(
        parse_records(
            lines_df.select(line_col, *tiebreakers),
            line_col,
            read_schema,
            strict_text=True,
        ),
        dataset.renames,
    )
    latest_df = dedup_by_key(
        records_df.where(all_not_null(dataset.keys)),
        dataset.keys,
        [INGESTION_TIME, *tiebreakers],
    )
    return latest_df.select(*dataset.keys, *extra_schema.names)


def validate_lines(
    lines_df: DataFrame,
    line_col: str,
    dataset: Dataset,
    required_fields: dict[str, str],
    output_path: str,
) -> ValidationResult:
    """Split raw lines into accepted records and quarantined lines in one pass, skipping blank lines.

    A line is rejected with the first reason that applies: 'malformed' if it is not a single JSON object,
    the configured reason if a required field is missing, null or mistyped, 'bad_text' if another field
    is mistyped, or 'bad_stamp' if the ingestion timestamp is invalid. Rejected lines keep their raw
    text and the other columns of `lines_df`.

    Args:
        required_fields: Maps each required field to its rejection reason, in evaluation order.
        output_path: A new directory for the Parquet partitions outcome=accepted and outcome=rejected.
    """
    schema = dataset.bronze_schema
    record = F.col(RECORD)
    typed_values = {
        field.name: json_text.strict_cast(record[field.name], field.dataType)
        for field in schema
    }
    reason = F.when(record.isNull(), "malformed")
    for name, missing_reason in required_fields.items():
        reason = reason.when(typed_values[name].isNull(), missing_reason)
    for field in dataset.fields:
        if field.name not in required_fields:
            reason = reason.when(
                json_text.has_type_mismatch(record[field.name], field.dataType),
                "bad_text",
            )
    reason = reason.when(
        parse_timestamp(typed_values[INGESTION_TIME]).isNull(), "bad_stamp"
    )

    validated_df = with_permissive_record(
        lines_df, line_col, json_text.to_variant_schema(schema)
    ).withColumn("reason", reason)
    outcome = (
        F.when(is_blank(line_col), "skipped")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    observation = Observation()
    outcomes = ("accepted", "rejected", "skipped")
    metrics = [F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    classified_df = validated_df.withColumn("outcome", outcome).select(
        "outcome",
        *[
            _when_outcome("accepted", value).alias(name)
            for name, value in typed_values.items()
        ],
        *[
            _when_outcome("rejected", F.col(name)).alias(name)
            for name in [*lines_df.columns, "reason"]
        ],
    )
    output_df = classified_df.observe(observation, *metrics).where(
        F.col("outcome") != "skipped"
    )
    output_df.write.partitionBy("outcome").parquet(output_path)

    spark = lines_df.sparkSession
    counts = observation.get
    logger.info("screened the lines into %s: %s", output_path, counts)

    def read_partition(name: str, read_schema: StructType) -> DataFrame:
        if not counts[name]:
            return empty_dataframe(spark, read_schema)
        return spark.read.schema(read_schema).parquet(f"{output_path}/outcome={name}")

    quarantine_schema = StructType(
        [*lines_df.schema, *build_schema(reason=StringType())]
    )
    return ValidationResult(
        read_partition("accepted", schema),
        read_partition("rejected", quarantine_schema),
        counts,
    )


def _when_outcome(outcome: str, value: Column) -> Column:
    return F.when(F.col("outcome") == outcome, value)
