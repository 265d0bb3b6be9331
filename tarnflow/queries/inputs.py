"""Input table loaders and the scratch workspace that queries write to."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnflow.datasets import POSTS, Dataset
from tarnflow.functions.clock import utc
from tarnflow.plans.medallion import Layers
from tarnflow.sources.captures import split_by_time
from tarnflow.sources.raw_log import RawLog
from tarnflow.storage.keyed_table import KeyedTable
from tarnflow.storage.scratch import new_scratch_path
from tarnflow.storage.table import Table

# A run timestamp later than all captured data, and a cutoff in the middle of that data.
RUN_TIME = utc(2024, 3, 1)
MIDWAY = utc(2024, 2, 1)

# Explicit schemas avoid a schema inference job per query, and streaming reads require them.
SCHEMAS = {
    "api_responses": "response_id bigint, url string, fetched_at timestamp, http_status int, payload string",
    "bronze_lines": "object_key string, line_no int, raw_line string, landed_at timestamp",
    "bronze_posts": "id bigint, userid bigint, title string, body string, _ingestion_time string,"
    " object_key string, landed_at timestamp",
    "silver_stored": "user_id bigint, id bigint, title string, body string, _ingestion_time string,"
    " updated_at timestamp",
    "gold_stored": "user_id bigint, post_count bigint, calculated_at timestamp",
    "posts_v1": "id bigint, author_id bigint, headline string, body string, category string, ingested_at timestamp",
    "posts_v2": "id bigint, user_id bigint, title string, body string, tags array<string>,"
    " reactions struct<likes: bigint, reports: bigint>, ingested_at timestamp",
    "audit_lookups": "lookup_id bigint, post_id bigint, user_id bigint, as_of timestamp",
    "job_runs": "run_id bigint, scheduled_at timestamp, silver_read_at timestamp, silver_committed_at timestamp,"
    " gold_committed_at timestamp, outcome string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,"
    " o_orderdate timestamp_ntz, o_orderpriority string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured bronze posts, renaming columns to match the silver schema."""
    return load(spark, data_dir, "bronze_posts").withColumnRenamed("userid", "user_id")


class Workspace:
    """Empty medallion layers and an isolated database for a single query run."""

    def __init__(self, spark: SparkSession, data_dir: str, dataset: Dataset = POSTS):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_scratch_path(spark, "workspace")
        self.database = f"workspace_{uuid4().hex}"
        self.layers = Layers.under(spark, dataset, self.root, self.database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))

    def log(self, name: str) -> RawLog:
        """Return an additional raw log, separate from the bronze layer."""
        return RawLog(self.spark, self.path(name), self.layers.dataset)

    def stored_silver(self) -> KeyedTable:
        """Seed the silver layer from the captured silver table and return it."""
        return self.layers.silver.adopt(
            _path(self.data_dir, "silver_stored"), POSTS.silver_schema
        )

    def stored_gold(self) -> Table:
        """Seed the gold layer from the captured gold table and return it."""
        return self.layers.gold.adopt(
            _path(self.data_dir, "gold_stored"), POSTS.gold_schema
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with `df` and read it back."""
        return self.table(name).overwrite(df).read()

    def replay(
        self,
        df: DataFrame,
        time_column: str,
        start_query: Callable[..., StreamingQuery],
    ) -> None:
        """Stream `df` in two batches, restarting the query from its checkpoint in between.

        Args:
            start_query: Starts the query, given the streaming DataFrame and its `checkpoint` directory.
        """
        input_path = self.path("inbox")
        for batch_df in split_by_time(df, time_column, [MIDWAY]):
            batch_df.write.mode("append").parquet(input_path)
            stream_df = self.spark.readStream.schema(df.schema).parquet(input_path)
            start_query(
                stream_df, checkpoint=self.path("checkpoint")
            ).awaitTermination()


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
