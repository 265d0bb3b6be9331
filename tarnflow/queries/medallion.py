"""End-to-end pipeline runs across the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tarnflow.audits.dictionary import data_dictionary
from tarnflow.datasets import CALCULATED_AT, POSTS, UPDATED_AT, Dataset, build_schema
from tarnflow.functions.clock import to_timestamp_column, utc
from tarnflow.operators.aggregates import count_by
from tarnflow.operators.columns import all_not_null
from tarnflow.operators.joins import lookup_join
from tarnflow.plans.bronze import ingest_rows
from tarnflow.plans.erasure import erase_groups, count_rows_per_group
from tarnflow.plans.gold import silver_to_gold
from tarnflow.plans.lake import JoinedReport, Lake, LakeDefinition, Lookup, run_feeds
from tarnflow.plans.medallion import (
    Layers,
    merge_concurrently,
    refresh_tables,
    run_layers,
)
from tarnflow.plans.silver import merge_records
from tarnflow.queries.inputs import RUN_TIME, MIDWAY, Workspace, load, load_posts
from tarnflow.sources.captures import (
    LANDED_AT,
    split_by_time,
    record_line,
    restore_folders,
)
from tarnflow.storage.scratch import materialize

# Silver holds the latest event per user and event type; gold counts users per event type.
EVENTS = Dataset(
    name="events",
    fields=build_schema(
        user_id=LongType(),
        event_type=StringType(),
        event_id=LongType(),
        ts=TimestampNTZType(),
        props=StringType(),
    ),
    keys=("user_id", "event_type"),
    content=("ts", "props"),
    recency=("ts", "event_id", "props"),
    group_by=("event_type",),
    counted="user_id",
    count_name="user_count",
    silver_table="events_silver",
    gold_table="events_analytics",
)

# Order and customer feeds, joined to report sales by market segment and month.
SALES = LakeDefinition(
    feeds=[
        Dataset(
            name="orders",
            fields=build_schema(
                o_orderkey=LongType(),
                o_custkey=LongType(),
                o_orderstatus=StringType(),
                o_totalprice=DoubleType(),
                o_orderdate=TimestampNTZType(),
            ),
            keys=("o_orderkey",),
            content=("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate"),
        ),
        Dataset(
            name="customer",
            fields=build_schema(
                c_custkey=LongType(), c_name=StringType(), c_mktsegment=StringType()
            ),
            keys=("c_custkey",),
            content=("c_name", "c_mktsegment"),
        ),
    ],
    report=JoinedReport(
        table="segment_sales",
        facts="orders",
        lookups=[Lookup("customer", on=["o_custkey"], columns=["c_mktsegment"])],
        groups={
            "customer_known": "customer IS NOT NULL",
            "segment": "customer.c_mktsegment",
            "order_month": "substring(string(o_orderdate), 1, 7)",
        },
        measures={
            "order_count": "count(*)",
            "customer_count": "count(DISTINCT o_custkey)",
            "revenue": "sum(o_totalprice)",
        },
    ),
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once from the API responses into the stored silver and gold tables, and return gold."""
    workspace = Workspace(spark, data_dir)
    workspace.stored_silver()
    workspace.stored_gold()
    return run_layers(
        workspace.layers, load(spark, data_dir, "api_responses"), RUN_TIME
    )


def medallion_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from scratch in four runs, each reprocessing all records landed so far."""
    layers = Workspace(spark, data_dir).layers
    posts_df = load_posts(spark, data_dir)
    for run_time in (utc(2024, 1, 25), utc(2024, 2, 1), utc(2024, 2, 8), RUN_TIME):
        landed_df = (
            posts_df
            if run_time == RUN_TIME
            else posts_df.where(F.col(LANDED_AT) < run_time)
        )
        merge_records(layers.silver, landed_df, POSTS, run_time)
        silver_to_gold(layers.silver, layers.gold, POSTS, run_time)
    return layers.gold_rows()


def medallion_other_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on events in two batches and return silver rows with non-null keys, joined to gold counts."""
    layers = Workspace(spark, data_dir, EVENTS).layers
    batches = split_by_time(load(spark, data_dir, "events"), "ts", [utc(2024, 1, 3)])
    for batch_df, run_time in zip(batches, (MIDWAY, RUN_TIME)):
        ingest_rows(layers.bronze, batch_df, run_time)
        refresh_tables(layers, run_time)
    keyed_df = (
        layers.silver.read()
        .where(all_not_null(EVENTS.keys))
        .select(*EVENTS.fields.names)
    )
    return lookup_join(
        keyed_df, layers.gold_rows().select("event_type", "user_count"), EVENTS.group_by
    )


def medallion_joined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders and customers in two runs, with half the customers arriving late, and return gold after each run."""
    workspace = Workspace(spark, data_dir)
    lake = Lake.at(
        spark,
        SALES,
        *map(workspace.path, ("bronze", "silver", "gold")),
        workspace.database,
    )
    order_batches = split_by_time(
        load(spark, data_dir, "orders"), "o_orderdate", [utc(1998, 1, 1)]
    )
    customers_df = load(spark, data_dir, "customer")
    is_even = (F.col("c_custkey") % 2).eqNullSafe(0)
    first_run_df, second_run_df = [
        run_feeds(
            lake,
            {"orders": orders_df, "customer": customers_df.where(customer_filter)},
            run_time,
        ).drop(CALCULATED_AT)
        for orders_df, customer_filter, run_time in zip(
            order_batches, (is_even, ~is_even), (MIDWAY, RUN_TIME)
        )
    ]
    return first_run_df.selectExpr("1 AS round_no", "*").union(
        second_run_df.selectExpr("2", "*")
    )


def concurrent_layer_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches of the log concurrently into the stored silver and gold tables.

    Returns the silver rows, which must show no lost updates. `counted_in_gold` indicates whether the
    gold count for the row's author matches the final silver table; it is true if the author is null.
    """
    workspace = Workspace(spark, data_dir)
    silver = workspace.stored_silver()
    gold = workspace.stored_gold()
    batches = split_by_time(
        load_posts(spark, data_dir), LANDED_AT, [utc(2024, 1, 27), utc(2024, 2, 5)]
    )
    merge_concurrently(workspace.layers, list(batches), RUN_TIME)
    silver_df = silver.read()
    gold_counts_df = (
        gold.read()
        .groupBy("user_id")
        .agg(F.min("post_count").alias("low"), F.max("post_count").alias("high"))
    )
    comparison_df = count_by(silver_df, POSTS.group_by, "id", "actual").join(
        gold_counts_df, "user_id", "left"
    )
    counts_match = F.col("actual").eqNullSafe(F.col("low")) & F.col(
        "actual"
    ).eqNullSafe(F.col("high"))
    author_checks_df = comparison_df.select("user_id", counts_match.alias("agrees"))
    checked_df = lookup_join(silver_df, author_checks_df, POSTS.group_by)
    return checked_df.select(
        "id",
        "title",
        "body",
        UPDATED_AT,
        F.coalesce("agrees", F.lit(True)).alias("counted_in_gold"),
    )


def erase_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the authors in audit lookups from 16 February on, and return removed and retained row counts per user."""
    workspace = Workspace(spark, data_dir)
    layers = workspace.layers
    restore_folders(layers.bronze, load_posts(spark, data_dir), record_line(POSTS))
    layers.silver.overwrite(load(spark, data_dir, "silver_stored"))
    layers.gold.overwrite(load(spark, data_dir, "gold_stored"))
    before_df = materialize(
        count_rows_per_group(layers, "bronze_before", "silver_before").drop(
            "post_count"
        ),
        "rows",
    )
    requests_df = load(spark, data_dir, "audit_lookups").where(
        F.col("as_of") >= to_timestamp_column(utc(2024, 2, 16))
    )
    erase_groups(layers, requests_df, workspace.path("erased_posts"))
    joined_df = lookup_join(
        before_df,
        count_rows_per_group(layers, "bronze_kept", "silver_kept"),
        POSTS.group_by,
        nulls_match=True,
    )
    count_columns = []
    for layer in ("bronze", "silver"):
        retained_count = F.coalesce(f"{layer}_kept", F.lit(0))
        count_columns += [
            (F.col(f"{layer}_before") - retained_count).alias(f"{layer}_removed"),
            retained_count.alias(f"{layer}_kept"),
        ]
    return joined_df.select("user_id", *count_columns, "post_count")


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver and gold jobs twice with different table properties and return the catalog's data dictionary."""
    workspace = Workspace(spark, data_dir)
    posts_df = load_posts(spark, data_dir)
    for run_time, format_version in ((MIDWAY, "2"), (RUN_TIME, "1")):
        properties = {"format-version": format_version, "write.upsert.enabled": "true"}
        layers = Layers.under(
            spark, POSTS, workspace.root, workspace.database, properties
        )
        merge_records(layers.silver, posts_df, POSTS, run_time)
        silver_to_gold(layers.silver, layers.gold, POSTS, run_time)
    property_columns = {
        "format_version": "format-version",
        "upsert_enabled": "write.upsert.enabled",
    }
    return workspace.publish(
        "dictionary", data_dictionary(spark, workspace.database, property_columns)
    )
