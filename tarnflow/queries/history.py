"""Time travel, change history, and schema and partition evolution queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.audits import runs
from tarnflow.datasets import POSTS, INGESTION_TIME
from tarnflow.functions.clock import utc
from tarnflow.operators import evolution, history
from tarnflow.operators.evolution import AddField, DropField, RenameField
from tarnflow.plans.silver import merge_history
from tarnflow.queries.inputs import MIDWAY, Workspace, load, load_posts
from tarnflow.sources import layouts
from tarnflow.sources.captures import LANDED_AT, split_by_time
from tarnflow.storage import catalog
from tarnflow.storage.evolving_table import EvolvingTable

# Columns renamed between the v1 and v2 exports.
EXPORT_RENAMES = {"author_id": "user_id", "headline": "title"}

# Post columns in the latest schema, with the reactions struct flattened.
_FLAT_POST = (
    *("id", "user_id", "title", "body", "category", "tags"),
    *(
        "reactions IS NOT NULL AS has_reactions",
        "reactions.upvotes",
        "reactions.reports",
    ),
    "ingested_at",
)

# Migrate from the v1 schema to v2, then to a schema that reuses the names of two dropped fields.
FIRST_MIGRATION = (
    RenameField("author_id", "user_id"),
    RenameField("headline", "title"),
    DropField("category"),
    AddField("tags", "array<string>"),
    AddField("reactions", "struct<likes: bigint, reports: bigint>"),
)
SECOND_MIGRATION = (
    RenameField("reactions.likes", "upvotes"),
    DropField("reactions.reports"),
    AddField("category", "string"),
    AddField("reactions.reports", "bigint"),
)


def state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MIDWAY
) -> DataFrame:
    """Return the current-state table as of the given ingestion time."""
    return history.state_as_of(load_posts(spark, data_dir), POSTS, moment)


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert and every change to a post's title or body, with old and new values."""
    return history.change_history(load_posts(spark, data_dir), POSTS)


def silver_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = utc(2024, 1, 25),
    later: datetime = utc(2024, 2, 8),
) -> DataFrame:
    """Return the net inserts and updates between two snapshots, for syncing a downstream copy."""
    return history.snapshot_diff(load_posts(spark, data_dir), POSTS, earlier, later)


def silver_time_travel(
    spark: SparkSession, data_dir: str, moment: datetime = MIDWAY
) -> DataFrame:
    """Return silver as readers saw it at the given time, accounting for failed runs and late-arriving files."""
    return runs.silver_as_of(
        load_posts(spark, data_dir), load(spark, data_dir, "job_runs"), POSTS, moment
    )


def silver_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows read, inserted, changed and unchanged for each silver commit."""
    return runs.commit_history(
        load_posts(spark, data_dir), load(spark, data_dir, "job_runs"), POSTS
    )


def scd2_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 history of posts, for tools that do not support time travel."""
    return Workspace(spark, data_dir).publish(
        "posts_history", history.build_scd2_history(load_posts(spark, data_dir), POSTS)
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed an SCD Type 2 table from the stored silver table, then merge in newer bronze records."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("posts_history")
    merge_history(table, workspace.stored_silver(), load_posts(spark, data_dir), POSTS)
    return table.read()


def post_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post's point-in-time content and original author for each audit lookup."""
    lookups_df = load(spark, data_dir, "audit_lookups").withColumnRenamed(
        "post_id", "id"
    )
    return history.lookup_as_of(
        load_posts(spark, data_dir), POSTS, lookups_df, "lookup_id", "as_of"
    )


def post_count_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author's point-in-time post count for each audit lookup."""
    lookups_df = load(spark, data_dir, "audit_lookups")
    counts_df = history.count_as_of(
        load_posts(spark, data_dir), POSTS, lookups_df, "lookup_id", "as_of"
    )
    return counts_df.withColumnRenamed("newest_at", "newest_post_at")


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exports under the current schema without rewriting the v1 export."""
    reaction_columns = ["reactions.likes", "reactions.reports"]
    columns = [
        "id",
        "user_id",
        "title",
        "body",
        "tags",
        *reaction_columns,
        "ingested_at",
        evolution.SCHEMA_VERSION,
    ]
    return _load_exports(spark, data_dir).select(*columns)


def silver_rebuild_across_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the current state from exports written before and after a schema change."""
    state_df = evolution.current_state(
        _load_exports(spark, data_dir), POSTS, "ingested_at"
    )
    return Workspace(spark, data_dir).publish("posts_rebuilt", state_df)


def evolve_partitions(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc(2024, 1, 29),
    end: datetime = utc(2024, 2, 5),
) -> DataFrame:
    """Partition the log by month, then by day from February on, and read a time range across both layouts."""
    workspace = Workspace(spark, data_dir)
    posts_df = load_posts(spark, data_dir).select(
        "id", "user_id", "title", "body", INGESTION_TIME, LANDED_AT
    )
    table_layouts = [
        layouts.Layout(
            workspace.path(grain), layouts.TimePartitioning(LANDED_AT, grain)
        )
        for grain in ("month", "day")
    ]
    for layout, batch_df in zip(
        table_layouts, split_by_time(posts_df, LANDED_AT, [MIDWAY])
    ):
        layout.append(batch_df)
    return layouts.evolve_partitions(
        spark, table_layouts, posts_df.schema, layouts.Between(LANDED_AT, start, end)
    )


def mixed_partition_schemes(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str | None] = ("error", "purchase", None),
    start: datetime = datetime(2024, 1, 3),
    end: datetime = datetime(2024, 1, 20),
) -> DataFrame:
    """Split events across layouts partitioned by day, type and user, then filter them by type and time range."""
    workspace = Workspace(spark, data_dir)
    events_df = load(spark, data_dir, "events")
    schemes = [
        layouts.TimePartitioning("ts", "day"),
        layouts.ValuePartitioning("event_type"),
        layouts.HashPartitioning("user_id", 8),
    ]
    table_layouts = [
        layouts.Layout(workspace.path(scheme.label), scheme) for scheme in schemes
    ]
    for index, layout in enumerate(table_layouts):
        layout.append(
            events_df.where(F.coalesce(F.pmod("event_id", F.lit(3)), F.lit(0)) == index)
        )
    filters = layouts.OneOf("event_type", types), layouts.Between("ts", start, end)
    filtered_df = layouts.evolve_partitions(
        spark, table_layouts, events_df.schema, *filters
    )
    return filtered_df.select(
        "event_id", "ts", "user_id", "event_type", "props", "layout"
    )


def migrate_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three batches, evolving the schema and partitioning in between, then reopen and read the table by name."""
    table = _build_migrated_table(workspace := Workspace(spark, data_dir))
    reopened_table = EvolvingTable(
        spark, table.location, f"{workspace.database}_reopened.posts"
    ).register()
    return catalog.read_table(spark, reopened_table.name).selectExpr(
        f"{evolution.SCHEMA_VERSION} AS load_no", *_FLAT_POST
    )


def consolidate_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a migrated table's older batches with the latest schema and partitioning, purging dropped fields."""
    table = _build_migrated_table(Workspace(spark, data_dir)).consolidate()
    table.discard_replaced()
    return catalog.read_table(spark, table.name).selectExpr(*_FLAT_POST)


def _build_migrated_table(workspace: Workspace) -> EvolvingTable:
    v1_df, v2_df = (
        load(workspace.spark, workspace.data_dir, name)
        for name in ("posts_v1", "posts_v2")
    )
    early_df, late_df = split_by_time(v2_df, "ingested_at", [MIDWAY])
    reactions = (
        F.col("reactions")
        .withField("upvotes", F.col("reactions.likes"))
        .dropFields("likes")
    )
    v3_df = late_df.withColumns({"reactions": reactions, "category": F.get("tags", 0)})

    table = EvolvingTable(
        workspace.spark, workspace.path("posts"), f"{workspace.database}.posts"
    )
    table.ensure(v1_df.schema, layouts.HashPartitioning("id", 8)).append(v1_df)
    table.evolve(
        FIRST_MIGRATION, layouts.TimePartitioning("ingested_at", "day")
    ).append(early_df)
    return table.evolve(SECOND_MIGRATION, layouts.ValuePartitioning("category")).append(
        v3_df
    )


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    v1_df = load(spark, data_dir, "posts_v1")
    v2_df = load(spark, data_dir, "posts_v2")
    return evolution.evolve_schema([v1_df, v2_df], v2_df.schema, [EXPORT_RENAMES])
