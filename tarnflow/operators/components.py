"""Distributed connected components for graphs too large for a single machine.

Iterates the large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) until every component is a star rooted at its minimum node. The iteration count
grows logarithmically with the longest path. Before each iteration, the edges are split into
bounded-size chunks and each chunk is path-compressed locally, which eliminates most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.joins import lookup_join
from tarnflow.storage.scratch import materialize
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each integer `node` to its `component`, identified by the component's minimum node.

    Minimum nodes and isolated nodes are omitted, since each is its own component ID.
    """
    endpoints = [F.col(src_col).cast("bigint"), F.col(dst_col).cast("bigint")]
    links_df = edges_df.where(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    while True:
        links_df = materialize(links_df.distinct(), "links")
        num_chunks = math.ceil(links_df.count() / chunk_size)
        collapsed_df = links_df.coalesce(max(1, num_chunks)).mapInArrow(
            partial(_collapse_chunks, limit=chunk_size), links_df.schema
        )
        links_df = materialize(collapsed_df, "links")
        if num_chunks <= 1 or _is_star_forest(links_df):
            return links_df.select("node", F.col("parent").alias("component"))
        links_df = _small_star(_large_star(links_df))


def _min_parents(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node to its parent's minimum parent."""
    grandparents_df = _min_parents(links_df).withColumnRenamed("node", "parent")
    return lookup_join(links_df, grandparents_df, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    joined_df = lookup_join(links_df, _min_parents(links_df), ["node"], "inner")
    relinked_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined_df.select(relinked_node.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(links_df: DataFrame) -> bool:
    roles_df = links_df.unpivot([], ["node", "parent"], "role", "vertex")
    degrees_df = roles_df.groupBy("vertex").agg(
        F.count_if(F.col("role") == "node").alias("up"), F.count("*").alias("all")
    )
    return degrees_df.where((F.col("up") > 0) & (F.col("all") > 1)).isEmpty()


def _collapse_chunks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= limit:
            yield collapse_edges(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield collapse_edges(pa.Table.from_batches(chunk))


def collapse_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return equivalent edges that link each node to the minimum node reachable within this table."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while not np.array_equal(left := root[left], right := root[right]):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[root][is_non_root]}
    )
