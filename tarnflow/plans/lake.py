"""Process multiple feeds concurrently and build a reporting table that joins their silver tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.datasets import CALCULATED_AT, Dataset
from tarnflow.operators.columns import add_audit_timestamp, quoted
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.bronze import ingest_rows, ingest_to_bronze
from tarnflow.plans.medallion import (
    DEFAULT_DATABASE,
    Layers,
    default_run_id,
    run_concurrently,
    taking_turns,
)
from tarnflow.plans.silver import bronze_to_silver
from tarnflow.storage.table import Table

_RESPONSE_COLUMNS = {"fetched_at", "http_status", "payload"}


class FailedFeedsError(RuntimeError):
    """Raised when any feed in a run fails. Other feeds' writes stay committed, and gold is not modified."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(
            f"the feeds {sorted(failures)} failed, so gold was left as it is"
        )
        self.failures = failures


@dataclass(frozen=True)
class Lookup:
    """A lookup join that adds `columns` from the matching row of `feed`, as a struct named after that feed.

    `on` holds one SQL expression per key of the feed, and may reference earlier lookups. The struct is
    null if a join key is null or the feed has no matching row yet.
    """

    feed: str
    on: Sequence[str]
    columns: Sequence[str]


@dataclass(frozen=True)
class JoinedReport:
    """Definition of the gold `table`: the `facts` feed, enriched with `lookups` and aggregated.

    `groups` and `measures` map output column names to SQL expressions. Null is a valid group.
    """

    table: str
    facts: str
    lookups: Sequence[Lookup]
    groups: Mapping[str, str]
    measures: Mapping[str, str]


@dataclass(frozen=True)
class LakeDefinition:
    feeds: Sequence[Dataset]
    report: JoinedReport

    def __post_init__(self) -> None:
        feed_names = [feed.name for feed in self.feeds]
        table_names = [self.report.table, *(feed.silver_table for feed in self.feeds)]
        if len(set(feed_names)) < len(feed_names) or len(set(table_names)) < len(
            table_names
        ):
            raise ValueError("each feed and each table needs a name of its own")
        if unknown_feeds := {
            self.report.facts,
            *(lookup.feed for lookup in self.report.lookups),
        } - set(feed_names):
            raise ValueError(
                f"the report reads the unknown feeds {sorted(unknown_feeds)}"
            )
        for lookup in self.report.lookups:
            if len(lookup.on) != len(self.feeds[feed_names.index(lookup.feed)].keys):
                raise ValueError(
                    f"the lookup in {lookup.feed} needs one value for each of its keys"
                )

    @classmethod
    def from_json(cls, text: str) -> LakeDefinition:
        """Parse a JSON config whose `feeds` use the `Dataset.from_json` format. Requires an active Spark session."""
        config = json.loads(text)
        lookups = [Lookup(**lookup) for lookup in config["report"]["lookups"]]
        feeds = [Dataset.from_json(json.dumps(feed)) for feed in config["feeds"]]
        return cls(feeds, JoinedReport(**{**config["report"], "lookups": lookups}))


@dataclass(frozen=True)
class Lake:
    """Storage for the feeds and their report, which share the bronze, silver and gold roots and one database."""

    feeds: Mapping[str, Layers]
    report: JoinedReport
    gold: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        definition: LakeDefinition,
        bronze: str,
        silver: str,
        gold: str,
        database: str = DEFAULT_DATABASE,
        properties: Mapping[str, str] | None = None,
    ) -> Lake:
        storage_args = (bronze, silver, gold, database, properties)
        table_name = definition.report.table
        feeds = {
            feed.name: Layers.at(spark, feed, *storage_args)
            for feed in definition.feeds
        }
        return cls(
            feeds,
            definition.report,
            Table(
                spark, f"{gold}/{table_name}", f"{database}.{table_name}", properties
            ),
        )


def run_feeds(
    lake: Lake,
    batches: Mapping[str, DataFrame],
    at: datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Load each feed's batch into bronze and silver concurrently, then refresh and return gold.

    Rerunning with the same `run_id`, which is derived from `at` by default, retries only the
    steps that did not complete.

    Args:
        batches: Maps a feed name to its API responses (see `ingest_to_bronze`) or its tabular
            rows. Feeds without a batch are left unchanged.

    Raises:
        FailedFeedsError: If any feed failed. Raised after all feeds have finished.
    """
    run_id = run_id or default_run_id(at)

    def process_feed(layers: Layers, batch_df: DataFrame) -> None:
        if _RESPONSE_COLUMNS <= set(batch_df.columns) - set(
            layers.dataset.fields.names
        ):
            ingest_to_bronze(layers.bronze, batch_df, run_id)
        else:
            ingest_rows(layers.bronze, batch_df, at, run_id)
        taking_turns(
            partial(bronze_to_silver, layers.bronze, layers.silver, at, run_id)
        )

    jobs = [
        partial(process_feed, lake.feeds[name], batch_df)
        for name, batch_df in batches.items()
    ]
    futures = dict(zip(batches, run_concurrently(lake.gold.spark, jobs)))
    if failures := {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }:
        raise FailedFeedsError(failures) from next(iter(failures.values()))
    taking_turns(partial(refresh_report, lake, at, run_id))
    return lake.gold.read()


def refresh_report(lake: Lake, at: datetime, run_id: str | None = None) -> None:
    """Overwrite gold with the report computed from the current silver tables.

    This is a full refresh, so facts with late-arriving lookup matches move to the correct group,
    and any group left empty is removed.
    """

    def compute_report(*_: DataFrame) -> DataFrame:
        return add_audit_timestamp(build_joined_report(lake), CALCULATED_AT, at)

    if not lake.gold.exists():
        lake.gold.ensure(compute_report().schema)
    lake.gold.rewrite(compute_report, run_id=run_id)


def build_joined_report(lake: Lake) -> DataFrame:
    """Join the facts to their lookups and aggregate them.

    Silver has one row per key, so the joins cannot duplicate facts. Hot join keys are split to handle skew.
    """

    def read_silver(feed: str) -> DataFrame:
        layers = lake.feeds[feed]
        return layers.silver.ensure(layers.dataset.silver_schema).read_by_name()

    report = lake.report
    facts_df = read_silver(report.facts)
    for lookup in report.lookups:
        join_keys = {
            f"_key{index}": key
            for index, key in enumerate(lake.feeds[lookup.feed].dataset.keys)
        }
        lookup_struct = F.struct(
            *map(quoted, lookup.columns or join_keys.values())
        ).alias(lookup.feed)
        lookup_df = read_silver(lookup.feed).select(
            *(F.col(quoted(key)).alias(name) for name, key in join_keys.items()),
            lookup_struct,
        )
        facts_df = lookup_join(
            facts_df.withColumns(dict(zip(join_keys, map(F.expr, lookup.on)))),
            lookup_df,
            list(join_keys),
        ).drop(*join_keys)
    group_exprs = [F.expr(sql).alias(name) for name, sql in report.groups.items()]
    return facts_df.groupBy(*group_exprs).agg(
        *(F.expr(sql).alias(name) for name, sql in report.measures.items())
    )
