"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Vectors are sorted along
random projections. A vector collides with a query on a projection if it falls in a window centred on
the query, and vectors with enough collisions are scored exactly. Widening the windows replaces
rehashing at a larger radius, and stops once the k-th best scored vector lies within the radius.

Vectors are hash-partitioned once into shards of bounded size. Each task builds a shard's index once and
streams the queries through it in blocks. Nothing is broadcast, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import ixor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.binomial import binomial_lower_bound
from tarnflow.settings import shuffle_partitions
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024

# Window half-width as a multiple of the search radius. This value best separates near vectors from the rest.
_WINDOW_RADIUS = 1.5
# Collision counts fit in a byte. Windows align to page boundaries, and a full shard's index takes 0.4 MB per page.
_LINES, _PAGES = 192, 128
_NUM_PROBES = 64
# Number of queries whose collisions are counted together, sized to keep their counters in the CPU cache.
_QUERY_BATCH_SIZE = 64
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    risk: float = 0.05,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id`
    and the exact `score` in double precision. Ties go to the smaller id. A query never matches its own
    id or a vector of a different dimension, and returns all other vectors if there are `k` or fewer.

    Rows with a null id are ignored, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. For duplicate ids, the lexicographically smallest vector is used.

    Args:
        risk: The maximum probability of missing a given true neighbour, so recall is at least `1 - risk`.
    """
    queries = _clean_vectors(queries)
    vectors = _clean_vectors(vectors)
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    threshold = binomial_lower_bound(
        _LINES, math.erf(_WINDOW_RADIUS / math.sqrt(2)), risk
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, k, threshold, seed, block_rows)

    sharded_vectors = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard", "false AS asks"
    )
    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard", "true AS asks"
    )
    combined = sharded_vectors.union(replicated_queries).withColumn(
        "length", F.size("embedding")
    )
    partitioned = combined.repartition(
        max(num_shards, shuffle_partitions(combined.sparkSession)), "shard", "length"
    )
    partitioned = partitioned.sortWithinPartitions("shard", "length", "asks", "vec_id")
    candidates = partitioned.groupBy("shard", "length").applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        df.where(is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


class SearchResult(NamedTuple):
    """Row indices within a shard (`places`) and their exact `scores`, best match first."""

    places: np.ndarray
    scores: np.ndarray


class CollisionIndex:
    """An index of vectors sorted along each random projection and split into pages of equal size.

    Each page has a bitset of the vectors on that projection's earlier pages. The vectors between two pages
    are therefore the difference of two bitsets, so collisions can be counted 64 vectors at a time.

    An extra component maps all vectors onto the unit sphere, where maximising the inner product with a
    query is equivalent to minimising the distance to the normalised query.
    """

    def __init__(self, vectors: np.ndarray, threshold: int, seed: int):
        self.vectors, self.threshold = vectors, threshold
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        self.rounded = (vectors / self.scale).astype(np.float32)
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - (norms / self.scale) ** 2)]
        )
        projections = np.random.default_rng(seed).standard_normal(
            (_LINES, augmented.shape[1])
        )
        self.lines = projections[:, :-1]
        page_size = math.ceil(len(vectors) / _PAGES)
        self.earlier = np.zeros(
            (_LINES, _PAGES + 1, math.ceil(len(vectors) / 64)), np.uint64
        )
        page_starts = []
        next_page = np.arange(len(vectors)) // page_size + 1
        for projection, prefix_bitsets in zip(projections, self.earlier):
            projected = augmented @ projection
            order = np.argsort(projected, kind="stable")
            np.add.at(
                prefix_bitsets,
                (next_page, order >> 6),
                np.uint64(1) << (order & 63).astype(np.uint64),
            )
            np.bitwise_or.accumulate(prefix_bitsets, out=prefix_bitsets)
            page_starts.append(projected[order[page_size::page_size]])
        self.page_starts = np.array(page_starts)

    def usual_radius(self, k: int) -> float:
        """Estimate an initial search radius within which most sampled vectors have `k` neighbours."""
        probes = self.vectors[:: math.ceil(len(self.vectors) / _NUM_PROBES)]
        distances = [
            self._distance(probe, scores, k + 1)
            for probe, scores in zip(probes, probes @ self.vectors.T)
        ]
        return max(0.05, float(np.quantile(distances, 0.8)))

    def search(
        self, queries: np.ndarray, k: int, radius: float, allowed: np.ndarray
    ) -> list[SearchResult]:
        """Return the top `k` matches found for each query in a small batch, restricted to its row of the `allowed` mask."""
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        windows = QueryWindows(self, np.einsum("qj,lj->ql", directions, self.lines))
        unseen = allowed.copy()
        results = [SearchResult(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        active, radii = np.arange(len(queries)), np.full(len(queries), float(radius))
        while len(active):
            candidate_masks = windows.widen(active, radii)
            # The unit sphere has diameter 2, so at that radius every vector is a candidate.
            candidate_masks[radii >= 2] = True
            for i, mask in zip(active, candidate_masks):
                mask &= unseen[i]
                unseen[i] ^= mask
                indices = np.append(
                    results[i].places,
                    self._shortlist(np.flatnonzero(mask), directions[i], k),
                )
                scores = np.einsum("ij,j->i", self.vectors[indices], queries[i])
                top_k = np.lexsort((indices, -scores))[:k]
                results[i] = SearchResult(indices[top_k], scores[top_k])
            kth_distances = np.array(
                [self._distance(queries[i], results[i].scores, k) for i in active]
            )
            active, radii = (
                active[kth_distances > radii],
                np.minimum(kth_distances, 2 * radii)[kth_distances > radii],
            )
        return results

    def _shortlist(
        self, indices: np.ndarray, direction: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the indices that may be in the top `k`, scored in float32 with a margin for worst-case rounding error."""
        if len(indices) <= k:
            return indices
        scores = self.rounded.take(indices, axis=0) @ direction.astype(np.float32)
        return indices[
            scores
            >= np.partition(scores, -k)[-k]
            - 2 * (len(direction) + 2) * np.finfo(np.float32).eps
        ]

    def _distance(self, query: np.ndarray, scores: np.ndarray, k: int) -> float:
        """Convert the k-th best score to a Euclidean distance between points on the unit sphere."""
        if len(scores) < k:
            return 2.0
        cosine = np.partition(scores, -k)[-k] / (np.linalg.norm(query) * self.scale)
        return math.sqrt(min(4.0, max(0.0, 2 - 2 * cosine)))


class QueryWindows:
    """Per-projection search windows and per-vector collision counts for a batch of queries.

    The counters are bit-sliced, with one bit plane per binary digit in `digits`. They start at 256 minus
    the threshold, so the ninth plane marks the vectors that have reached the threshold.
    """

    def __init__(self, index: CollisionIndex, centres: np.ndarray):
        self._index, self._centres = index, centres.T
        self._edges = np.zeros((_LINES, 2, len(centres)), np.int64)
        self.digits = np.zeros((9, len(centres), index.earlier.shape[2]), "<u8")
        self.digits[[bit for bit in range(9) if (256 - index.threshold) >> bit & 1]] = (
            ~np.uint64(0)
        )

    def widen(self, active: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Widen the `active` queries' windows, count only new collisions, and return a mask of vectors that reach the threshold."""
        bounds = self._centres[:, None, active] + np.outer(
            [-_WINDOW_RADIUS, _WINDOW_RADIUS], radii
        )
        bounds[:, 1] = np.nextafter(bounds[:, 1], np.inf)
        edges = np.array(
            [
                starts.searchsorted(pair)
                for starts, pair in zip(self._index.page_starts, bounds)
            ]
        )
        edges[:, 1] += 1
        previous_edges = self._edges[:, :, active]
        delta_edges = (
            np.concatenate([edges, previous_edges], axis=1)
            if previous_edges.any()
            else edges
        )
        bit_planes = self.digits.take(active, axis=1)
        _add(
            bit_planes,
            (
                reduce(ixor, prefix_bitsets.take(pages, axis=0))
                for prefix_bitsets, pages in zip(self._index.earlier, delta_edges)
            ),
        )
        self._edges[:, :, active], self.digits[:, active] = edges, bit_planes
        return np.unpackbits(
            bit_planes[-1].view(np.uint8), 1, len(self._index.vectors), "little"
        ).view(bool)


def _add(bit_planes: np.ndarray, bitsets: Iterable[np.ndarray]) -> None:
    """Add `bitsets` to bit-sliced counters, overwriting both. Carries are buffered so one full adder handles two at once."""
    pending_carries: dict[int, np.ndarray] = {}
    for carry in bitsets:
        bit = 0
        while bit in pending_carries:
            plane = bit_planes[bit]
            other = pending_carries.pop(bit)
            other ^= carry
            carry ^= plane
            plane ^= other
            carry |= other
            carry ^= plane
            bit += 1
        pending_carries[bit] = carry
    for bit, carry in pending_carries.items():
        for plane in bit_planes[bit:]:
            carry, plane[:] = plane & carry, plane ^ carry


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    k: int,
    threshold: int,
    seed: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Index and search one shard. `batches` must contain its vectors sorted by id, followed by the queries."""
    vector_batches, index = [], None
    for batch in batches:
        query_rows = batch.filter(batch["asks"])
        if index is None:
            vector_batches.append(batch.filter(pc.invert(batch["asks"])))
            if query_rows.num_rows:
                if not (shard := pa.concat_batches(vector_batches)).num_rows:
                    return
                ids, vectors = _to_matrix(shard)
                index = CollisionIndex(vectors, threshold, seed)
                radius = index.usual_radius(k)
        for start in range(0, query_rows.num_rows, block_rows):
            query_ids, queries = _to_matrix(query_rows.slice(start, block_rows))
            chunks = [
                slice(offset, offset + _QUERY_BATCH_SIZE)
                for offset in range(0, len(queries), _QUERY_BATCH_SIZE)
            ]
            chunk_results = [
                index.search(queries[chunk], k, radius, ids != query_ids[chunk, None])
                for chunk in chunks
            ]
            indices, scores = zip(
                *(result for results in chunk_results for result in results)
            )
            repeated_query_ids = np.repeat(
                query_ids, [len(matches) for matches in indices]
            )
            yield pa.record_batch(
                [
                    repeated_query_ids,
                    ids[np.concatenate(indices)],
                    np.concatenate(scores),
                ],
                schema=_RESULT_SCHEMA,
            )


def _to_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch["embedding"].flatten().to_numpy()
    return batch["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        batch.num_rows, -1
    )
