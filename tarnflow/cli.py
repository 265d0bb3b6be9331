"""Run a layer job, a maintenance job or a query. Schedule `run` hourly to keep a feed current."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.audits import quality
from tarnflow.datasets import POSTS, Dataset
from tarnflow.functions.clock import now
from tarnflow.functions.search import array_literal
from tarnflow.functions.text import is_blank
from tarnflow.plans import bronze, compaction, gold, silver
from tarnflow.plans.erasure import erase_groups
from tarnflow.plans.gold_deltas import advance_gold
from tarnflow.plans.lake import Lake, LakeDefinition, run_feeds
from tarnflow.plans.medallion import (
    DEFAULT_DATABASE,
    Layers,
    gold_table,
    run_layers,
    silver_table,
)
from tarnflow.queries import audits, history, medallion, steps, streams
from tarnflow.queries import bronze as bronze_queries
from tarnflow.queries import gold as gold_queries
from tarnflow.queries import silver as silver_queries
from tarnflow.session import build_session
from tarnflow.sources.api import api_source
from tarnflow.sources.raw_log import DayRange, RawLog
from tarnflow.storage.scratch import scratch_scope
from tarnflow.storage.table import Table
from tarnflow.streaming.runs import run_increment
from tarnflow.streaming.silver import incremental_silver

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarnflow").setLevel(logging.INFO)
    spark = build_session(master=options.master)
    with scratch_scope(spark):
        result = options.job(spark, options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(truncate=60)


def ingest(spark: SparkSession, options: Options) -> None:
    """Fetch addresses and land their records in the raw log."""
    bronze.ingest_to_bronze(
        _get_raw_log(spark, options),
        _build_api_source(spark, options),
        options.run_id,
        options.strict,
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Merge the raw log into the silver table: all of it, or with --bookmark only the new files."""
    log = _get_raw_log(spark, options)
    table = _silver(spark, options)
    if options.bookmark:
        incremental_silver(log, table, options.bookmark, options.at).awaitTermination()
    elif options.changes_only:
        silver.merge_changes(table, log.read(), log.dataset, options.at, options.run_id)
    else:
        silver.bronze_to_silver(log, table, options.at, options.run_id)


def count(spark: SparkSession, options: Options) -> None:
    """Count the silver table into the gold table."""
    arguments = (
        _silver(spark, options),
        _get_gold_table(spark, options),
        _resolve_dataset(options),
        options.at,
    )
    if options.mode == "incremental":
        gold.incremental_gold(*arguments)
    elif options.mode == "delta":
        advance_gold(*arguments, options.on_empty)
    elif options.mode == "rebuild":
        gold.rebuild_gold(*arguments, options.on_empty)
    else:
        gold.silver_to_gold(*arguments, options.on_empty, options.run_id)


def gate(spark: SparkSession, options: Options) -> DataFrame:
    """Check the silver table, then count it into the gold table unless the checks forbid it."""
    dataset = _resolve_dataset(options)
    tables = _silver(spark, options), _get_gold_table(spark, options)
    return quality.publish_with_quality_gate(
        *tables, dataset, options.at, quality.standard_rules(dataset), options.mode
    )


def run(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest, merge and count in order. Give the same --run-id to restart a run that stopped."""
    layers = _build_layers(spark, options)
    responses = _build_api_source(spark, options)
    settings = options.at, options.run_id, options.strict, options.on_empty
    if options.bookmark:
        return run_increment(layers, responses, options.bookmark, *settings)
    return run_layers(layers, responses, *settings)


def feeds(spark: SparkSession, options: Options) -> DataFrame:
    """Take several feeds through their bronze and silver, then publish the gold table that joins them."""
    definition = LakeDefinition.from_json(options.definition.read_text())
    places = options.bronze, options.silver, options.gold, options.database
    deliveries = {name: spark.read.parquet(path) for name, path in options.delivery}
    lake = Lake.at(spark, definition, *places, dict(options.property))
    return run_feeds(lake, deliveries, options.at, options.run_id)


def backfill(spark: SparkSession, options: Options) -> None:
    """Insert the keys from a range of day folders that the silver table lacks."""
    silver.backfill(
        _get_raw_log(spark, options),
        _silver(spark, options),
        DayRange(*options.days),
        options.at,
    )


def compact(spark: SparkSession, options: Options) -> DataFrame:
    """Rewrite the small files of a range of day folders into large ones."""
    return compaction.compact(_get_raw_log(spark, options), DayRange(*options.days))


def erase(spark: SparkSession, options: Options) -> None:
    """Erase the requested authors and their posts from all layers. Prints the folders left for you to delete."""
    for folder in erase_groups(
        _build_layers(spark, options),
        spark.read.parquet(options.requests),
        options.register,
    ):
        print(folder)


def maintain(spark: SparkSession, options: Options) -> None:
    """Give the catalog fresh statistics. Prints the folders that nothing reads any more, for you to delete."""
    layers = _build_layers(spark, options)
    tables = [
        table.analyze() for table in (layers.silver, layers.gold) if table.exists()
    ]
    for folder in chain(
        layers.bronze.superseded(), *(table.discard_replaced() for table in tables)
    ):
        print(folder)


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Answer SQL over the silver and gold tables, which it calls by their qualified names."""
    for table in (_silver(spark, options), _get_gold_table(spark, options)):
        if table.exists():
            table.register()
    return spark.sql(options.text)


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one of the ready-made queries on a folder of captured tables."""
    return queries_by_name()[options.name](spark, options.data_dir)


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules."""
    modules = (
        bronze_queries,
        silver_queries,
        gold_queries,
        medallion,
        history,
        audits,
        streams,
        steps,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_dataset(options: Options) -> Dataset:
    dataset = (
        Dataset.from_json(options.dataset.read_text()) if options.dataset else POSTS
    )
    names = {key: getattr(options, key, None) for key in ("silver_table", "gold_table")}
    return replace(dataset, **{key: name for key, name in names.items() if name})


def _get_raw_log(spark: SparkSession, options: Options) -> RawLog:
    return RawLog(spark, options.bronze, _resolve_dataset(options))


def _silver(spark: SparkSession, options: Options) -> Table:
    return silver_table(
        spark,
        _resolve_dataset(options),
        options.silver,
        options.database,
        dict(options.property),
    )


def _get_gold_table(spark: SparkSession, options: Options) -> Table:
    return gold_table(
        spark,
        _resolve_dataset(options),
        options.gold,
        options.database,
        dict(options.property),
    )


def _build_layers(spark: SparkSession, options: Options) -> Layers:
    return Layers(
        _resolve_dataset(options),
        _get_raw_log(spark, options),
        _silver(spark, options),
        _get_gold_table(spark, options),
    )


def _build_api_source(spark: SparkSession, options: Options) -> DataFrame:
    if options.responses:
        return spark.read.parquet(options.responses)
    if options.url_list:
        addresses = (
            spark.read.text(options.url_list)
            .where(~is_blank("value"))
            .select(F.trim("value").alias("url"))
        )
    else:
        addresses = spark.range(1).select(
            F.explode(array_literal(options.url, "string")).alias("url")
        )
    return api_source(
        addresses,
        timeout=options.timeout,
        schemes=["http", "https", *options.allow_scheme],
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarnflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *layers: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if job in (gate, run, feeds, compact, sql, query):
            sub.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
        if layers and job is not feeds:
            sub.add_argument(
                "--dataset",
                type=Path,
                help="a JSON file that describes the feed; by default, posts",
            )
        if layers:
            sub.add_argument("--database", default=DEFAULT_DATABASE)
            sub.add_argument(
                "--property",
                nargs=2,
                action="append",
                default=[],
                help="a new table's key and value",
            )
            sub.add_argument(
                "--at",
                type=datetime.fromisoformat,
                default=now(),
                help="the run's clock, in UTC",
            )
        for layer in layers:
            sub.add_argument(
                f"--{layer}", required=True, help=f"the location of the {layer} layer"
            )
            if layer != "bronze" and job is not feeds:
                sub.add_argument(
                    f"--{layer}-table", help=f"the name of the {layer} table"
                )
        return sub

    jobs = {
        ingest: command(ingest, "bronze"),
        merge: command(merge, "bronze", "silver"),
        count: command(count, "silver", "gold"),
        gate: command(gate, "silver", "gold"),
        run: command(run, "bronze", "silver", "gold"),
        feeds: command(feeds, "bronze", "silver", "gold"),
        backfill: command(backfill, "bronze", "silver"),
        compact: command(compact, "bronze"),
        erase: command(erase, "bronze", "silver", "gold"),
        maintain: command(maintain, "bronze", "silver", "gold"),
        sql: command(sql, "silver", "gold"),
        query: command(query),
    }
    for job in (ingest, run):
        source = jobs[job].add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url", action="append", help="an address to fetch; may be repeated"
        )
        source.add_argument("--url-list", help="text files with one address per line")
        source.add_argument(
            "--responses", help="a Parquet table of responses that were fetched earlier"
        )
        jobs[job].add_argument(
            "--timeout", type=float, default=30.0, help="seconds to wait for an address"
        )
        jobs[job].add_argument(
            "--allow-scheme",
            action="append",
            default=[],
            help="beside http(s), such as file",
        )
        jobs[job].add_argument(
            "--strict",
            action="store_true",
            help="fail and land nothing if any response failed",
        )
    for job in (ingest, merge, count, run, feeds):
        jobs[job].add_argument(
            "--run-id", help="a stage that has finished under this name is not repeated"
        )
    for job in (count, run):
        jobs[job].add_argument(
            "--on-empty",
            choices=["skip", "fail"],
            default="skip",
            help="if silver has no rows",
        )
    for job in (backfill, compact):
        jobs[job].add_argument(
            "--days",
            nargs=2,
            type=date.fromisoformat,
            required=True,
            metavar=("FIRST", "LAST"),
        )
    merge_mode = jobs[merge].add_mutually_exclusive_group()
    merge_mode.add_argument(
        "--changes-only",
        action="store_true",
        help="leave rows alone whose content is the same",
    )
    for arguments in (merge_mode, jobs[run]):
        arguments.add_argument(
            "--bookmark",
            help="a folder in which to remember the files that have been merged",
        )
    jobs[count].add_argument(
        "--mode",
        choices=["upsert", "incremental", "delta", "rebuild"],
        default="upsert",
    )
    jobs[gate].add_argument("--mode", choices=["warn", "fail"], default="warn")
    jobs[feeds].add_argument(
        "--definition",
        type=Path,
        required=True,
        help="a JSON file of the feeds and their report",
    )
    jobs[feeds].add_argument(
        "--delivery", nargs=2, action="append", default=[], metavar=("FEED", "PARQUET")
    )
    jobs[erase].add_argument(
        "--requests", required=True, help="a Parquet table of the authors to erase"
    )
    jobs[erase].add_argument(
        "--register", required=True, help="a folder in which to keep the erased keys"
    )
    jobs[sql].add_argument("text")
    jobs[query].add_argument(
        "name",
        choices=sorted(queries_by_name()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    jobs[query].add_argument("data_dir")
    return parser
