"""Scratch storage in a directory shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.session import enable_shuffle_file_cleanup
from tarnflow.settings import shuffle_partitions
from tarnflow.storage.catalog import save_bucketed
from tarnflow.storage.files import FileStore, generate_unique_name

CHECKPOINT_DIR = "spark.checkpoint.dir"

# By default, Parquet buffers 100 rows before checking their size, and readers load thousands of rows per batch.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

# The directories written in each open scope, innermost last.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("scopes", default=())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(f'{purpose}-')}"


def materialize(
    rows: DataFrame,
    purpose: str,
    outlive_scope: bool = False,
    large_rows: bool = False,
    bucket_by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpointed
    DataFrame, the result gives the planner accurate size statistics and supports column pruning.

    Args:
        outlive_scope: Keep the data until the parent scope exits. Use this for the result of
            the innermost `scratch_scope`.
        large_rows: Limit how many rows writers and readers buffer, for rows that may be megabytes in size.
        bucket_by: Column to bucket by, so the result can be grouped or joined on it without a shuffle.
            Each task writes one file per bucket it sees, so a task should hold few distinct values.
    """
    spark = rows.sparkSession
    enable_shuffle_file_cleanup(spark)
    path = new_scratch_path(spark, purpose)
    if scopes := _scopes.get()[: -1 if outlive_scope else None]:
        scopes[-1].append(path)
    writer = rows.write.options(
        compression="zstd", **(_LARGE_ROW_WRITE_OPTIONS if large_rows else {})
    )
    if bucket_by:
        bucketed_writer = writer.bucketBy(shuffle_partitions(spark), bucket_by)
        return save_bucketed(
            spark, bucketed_writer, FileStore(spark, path).qualified(path)
        )
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that `materialize` wrote in this scope. Results must be saved before then."""
    scratch_paths: list[str] = []
    token = _scopes.set((*_scopes.get(), scratch_paths))
    try:
        yield
    finally:
        _scopes.reset(token)
        for path in scratch_paths:
            FileStore(spark, path).discard(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    # Spark matches caches by plan, which identifies files only by directory. A unique tag column keeps
    # other readers of the same directory from hitting this cache.
    cached_df = rows.withColumn(
        tag := generate_unique_name("_cached_"), F.lit(tag)
    ).persist()
    try:
        yield cached_df.drop(tag)
    finally:
        cached_df.unpersist()
