"""Scheduled incremental run through the bronze, silver and gold layers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tarnflow.operators.aggregates import OnEmpty
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.plans.gold_deltas import advance_gold
from tarnflow.plans.medallion import Layers, default_run_id, taking_turns
from tarnflow.streaming.silver import incremental_silver


def run_increment(
    layers: Layers,
    responses: DataFrame,
    bookmark: str,
    run_time: datetime,
    run_id: str | None = None,
    strict: bool = False,
    on_empty: OnEmpty = "skip",
) -> DataFrame:
    """Ingest responses into bronze, merge new loads into silver, then update and return gold.

    Each stage tracks its own progress, so the next run recovers from a failure at any point.

    Args:
        bookmark: Checkpoint directory that tracks which loads have been merged.
    """
    ingest_to_bronze(
        layers.bronze, responses, run_id or default_run_id(run_time), strict
    )
    incremental_silver(
        layers.bronze, layers.silver, bookmark, run_time
    ).awaitTermination()
    taking_turns(
        partial(
            advance_gold, layers.silver, layers.gold, layers.dataset, run_time, on_empty
        )
    )
    return layers.gold_rows()
