"""Data quality gates that validate a table before downstream jobs consume it."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.datasets import INGESTION_TIME, Dataset
from tarnflow.functions.clock import parse_timestamp
from tarnflow.operators.columns import all_not_null, empty_dataframe
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.gold import silver_to_gold
from tarnflow.plans.silver import merge_records
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.scratch import materialize
from tarnflow.storage.table import Table

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when silver fails a quality check. Gold is left unchanged."""


def standard_rules(dataset: Dataset) -> dict[str, Column]:
    """Return the default row rules: non-null grouping keys, non-null and non-empty content, valid ingestion time."""
    group_name = "_".join(name.removesuffix("_id") for name in dataset.group_by)
    non_empty_conditions = [
        F.col(name).cast("string") != "" for name in dataset.content
    ]
    return {
        f"{group_name}_present": all_not_null(dataset.group_by),
        "content_present": reduce(and_, non_empty_conditions, F.lit(True)),
        "stamp_valid": parse_timestamp(INGESTION_TIME).isNotNull(),
    }


def check_silver(
    silver_df: DataFrame, dataset: Dataset, rules: Mapping[str, Column]
) -> DataFrame:
    """Run all quality checks in a single pass and return one row per check with its `failures` count.

    A row fails a rule that evaluates to false or null. In addition to `rules`, the table must be
    non-empty and its key non-null and unique. Every row with a duplicated key counts as a failure.
    """
    key_name = "_".join(dataset.keys)
    has_key = all_not_null(dataset.keys)
    rows_per_key = F.col("_copies")
    per_key_df = silver_df.groupBy(*dataset.keys).agg(
        F.count("*").alias("_copies"),
        *[
            F.count_if(~rule.eqNullSafe(True)).alias(name)
            for name, rule in rules.items()
        ],
    )
    failure_counts = {
        "not_empty": (F.count("*") == 0).cast("bigint"),
        f"{key_name}_present": F.sum(F.when(~has_key, rows_per_key)),
        f"{key_name}_unique": F.sum(F.when(has_key & (rows_per_key > 1), rows_per_key)),
        **{name: F.sum(name) for name in rules},
    }
    counts = {"total_rows": F.sum(rows_per_key), **failure_counts}
    totals_df = per_key_df.agg(
        *[F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()]
    )
    checks_df = totals_df.unpivot(
        "total_rows", list(failure_counts), "check_name", "failures"
    )
    return checks_df.select(
        "check_name", "total_rows", "failures", (F.col("failures") == 0).alias("passed")
    )


def publish_with_quality_gate(
    silver: Table,
    gold: Table,
    dataset: Dataset,
    run_time: datetime,
    rules: Mapping[str, Column],
    mode: Literal["warn", "fail"] = "warn",
) -> DataFrame:
    """Validate silver, refresh gold, and return the `check_silver` report.

    In 'warn' mode, failed checks are logged and the refresh is skipped only if silver is empty.

    Raises:
        QualityGateError: In 'fail' mode, if any check fails.
    """
    if mode not in ("warn", "fail"):
        raise ValueError(f"mode must be 'warn' or 'fail', not {mode!r}")
    report_df = materialize(check_silver(silver.read(), dataset, rules), "quality")
    failed_checks = {
        check.check_name: check.failures
        for check in report_df.where(~F.col("passed")).collect()
    }
    if failed_checks and mode == "fail":
        raise QualityGateError(f"{silver.location} failed the checks {failed_checks}")
    if failed_checks:
        logger.warning("%s failed the checks %s", silver.location, failed_checks)
    silver_to_gold(silver, gold, dataset, run_time)
    return report_df


def merge_if_unique(
    silver: KeyedTable, records_df: DataFrame, dataset: Dataset, run_time: datetime
) -> DataFrame:
    """Merge batches into silver, rejecting all of them if any batch contains a duplicate key.

    Returns:
        The result of `find_duplicate_keys`. If it is non-empty, the table was not modified.
    """
    silver_df = (
        silver.read()
        if silver.exists()
        else empty_dataframe(silver.spark, dataset.silver_schema)
    )
    duplicates_df = materialize(
        find_duplicate_keys(records_df, silver_df, dataset), "ambiguous-keys"
    )
    if duplicates_df.isEmpty():
        merge_records(silver, records_df, dataset, run_time)
    else:
        logger.warning(
            "refused to merge into %s: a batch holds some key more than once",
            silver.location,
        )
    return duplicates_df


def find_duplicate_keys(
    records_df: DataFrame, silver_df: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return keys that occur more than once with the same ingestion time, which blocks merging the batch.

    `variants` counts the distinct records among the `source_rows`: more than one is a conflict, whereas
    exact duplicates can be dropped safely. `stored_rows` is the number of silver rows a merge would match.
    """
    batch_key = [INGESTION_TIME, *dataset.keys]
    variants_df = (
        records_df.where(all_not_null(batch_key))
        .groupBy(*batch_key, *dataset.fixed, *dataset.content)
        .count()
    )
    source_counts_df = variants_df.groupBy(*batch_key).agg(
        F.sum("count").alias("source_rows"), F.count("*").alias("variants")
    )
    silver_counts_df = silver_df.groupBy(*dataset.keys).agg(
        F.count("*").alias("stored_rows")
    )
    return lookup_join(
        source_counts_df.where(F.col("source_rows") > 1), silver_counts_df, dataset.keys
    ).select(
        *batch_key,
        "source_rows",
        "variants",
        (F.col("variants") > 1).alias("conflicting"),
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
    )
