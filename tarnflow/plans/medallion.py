"""The bronze, silver and gold layers of a dataset, and the pipeline that runs through them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tarnflow.datasets import Dataset
from tarnflow.functions.clock import epoch_micros
from tarnflow.operators.aggregates import OnEmpty
from tarnflow.operators.columns import empty_dataframe
from tarnflow.plans.bronze import ingest_to_bronze
from tarnflow.plans.gold import silver_to_gold
from tarnflow.plans.silver import bronze_to_silver, merge_sequenced
from tarnflow.sources.raw_log import RawLog
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.table import Table, WriteConflictError

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "lakehouse_db"
MAX_ATTEMPTS = 20


def silver_table(
    spark: SparkSession,
    dataset: Dataset,
    layer_path: str,
    database: str,
    properties: Mapping[str, str] | None = None,
) -> KeyedTable:
    """Return the dataset's current-state table, located at `<layer_path>/<table name>`."""
    name = dataset.silver_table
    layout = (dataset.buckets, dataset.range_keys)
    return KeyedTable(
        spark,
        f"{layer_path}/{name}",
        dataset.keys,
        f"{database}.{name}",
        properties,
        *layout,
    )


def gold_table(
    spark: SparkSession,
    dataset: Dataset,
    layer_path: str,
    database: str,
    properties: Mapping[str, str] | None = None,
) -> Table:
    """Return the dataset's reporting table, located at `<layer_path>/<table name>`."""
    return Table(
        spark,
        f"{layer_path}/{dataset.gold_table}",
        f"{database}.{dataset.gold_table}",
        properties,
    )


@dataclass(frozen=True)
class Layers:
    """Handles to a dataset's bronze, silver and gold layers. All state is kept in storage."""

    dataset: Dataset
    bronze: RawLog
    silver: KeyedTable
    gold: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        dataset: Dataset,
        bronze: str,
        silver: str,
        gold: str,
        database: str = DEFAULT_DATABASE,
        properties: Mapping[str, str] | None = None,
    ) -> Layers:
        """Build layers from three locations (e.g. buckets) that datasets may share. `properties` apply to new tables."""
        return cls(
            dataset,
            RawLog(spark, bronze, dataset),
            silver_table(spark, dataset, silver, database, properties),
            gold_table(spark, dataset, gold, database, properties),
        )

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        dataset: Dataset,
        root: str,
        database: str = DEFAULT_DATABASE,
        properties: Mapping[str, str] | None = None,
    ) -> Layers:
        """Build layers from the `bronze`, `silver` and `gold` subdirectories of `root`."""
        return cls.at(
            spark,
            dataset,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            database,
            properties,
        )

    def gold_rows(self) -> DataFrame:
        """Read the gold table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.gold.read()
            if self.gold.exists()
            else empty_dataframe(self.gold.spark, self.dataset.gold_schema)
        )


def default_run_id(at: datetime) -> str:
    """Derive a run ID from the run timestamp."""
    return f"run-{epoch_micros(at)}"


def run_layers(
    layers: Layers,
    responses: DataFrame,
    at: datetime,
    run_id: str | None = None,
    strict: bool = False,
    on_empty: OnEmpty = "skip",
) -> DataFrame:
    """Ingest the responses, merge all of bronze into silver, aggregate silver into gold and return gold.

    Stages exchange data only through storage. If a stage fails, downstream stages are skipped and
    upstream writes are preserved. Retrying with the same `run_id` (derived from `at` by default)
    reruns only the stages that did not complete.
    """
    run_id = run_id or default_run_id(at)
    ingest_to_bronze(layers.bronze, responses, run_id, strict)
    return refresh_tables(layers, at, run_id, on_empty)


def refresh_tables(
    layers: Layers, at: datetime, run_id: str | None = None, on_empty: OnEmpty = "skip"
) -> DataFrame:
    """Run the silver and gold stages and return the gold rows."""
    taking_turns(partial(bronze_to_silver, layers.bronze, layers.silver, at, run_id))
    taking_turns(
        partial(
            silver_to_gold,
            layers.silver,
            layers.gold,
            layers.dataset,
            at,
            on_empty,
            run_id,
        )
    )
    return layers.gold_rows()


def merge_concurrently(
    layers: Layers, batches: Sequence[DataFrame], at: datetime
) -> None:
    """Process several batches of records through silver and gold concurrently.

    The runs share only the tables, like overlapping scheduled runs. A run that hits a write
    conflict retries its merge against the latest commit. Merges are sequenced by record
    timestamp, so each key ends up with its latest content regardless of commit order.

    Raises:
        UnsafeStoreError: If a table's store lacks the exclusive create needed to detect write conflicts.
    """
    dataset = layers.dataset
    for table in (layers.silver, layers.gold):
        table.files.require_exclusive_create()

    def process_batch(batch: DataFrame) -> None:
        taking_turns(
            partial(
                merge_sequenced,
                layers.silver,
                batch,
                dataset,
                tie_break=dataset.content,
            )
        )
        taking_turns(partial(silver_to_gold, layers.silver, layers.gold, dataset, at))

    for future in run_concurrently(
        layers.silver.spark, [partial(process_batch, batch) for batch in batches]
    ):
        future.result()


def taking_turns[Result](stage: Callable[[], Result]) -> Result:
    """Run a stage, retrying on write conflicts so that overlapping runs behave as if run serially."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return stage()
        except WriteConflictError as conflict:
            logger.info("%s; trying again", conflict)
    return stage()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], None]]
) -> list[Future]:
    """Run jobs concurrently in one session and return their futures once all have succeeded or failed."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
