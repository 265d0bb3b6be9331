"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. A single hash function orders all shingles, and a document's sketch is its k smallest hashes.
   Documents with identical shingle sets are collapsed into one representative.
2. Similar documents share many sketch values, so they co-occur in the posting list of one of their
   rarer values. Each list pairs its members with its shortest member instead of generating all pairs.
3. The bottom-k sketch of a pair's union estimates its Jaccard similarity and filters the candidates.
   The rest are verified on the full shingle sets, and the resulting edges define connected components.
4. A posting list that still spans several components may contain edges that step 2 missed.
   A lossless prefix and size filter prunes most members. Of the remainder, those outside the list's
   largest component are compared exactly with the rest, in blocks of bounded size.

Runtime is therefore linear in the size of a group of near duplicates or templated documents. An edge
can only be missed through sketch sampling error, whose probability is bounded by `risk`.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tarnflow.llm.batches import apply_text_udf
from tarnflow.llm.binomial import binomial_lower_bound
from tarnflow.llm.word_hashes import ngram_hashes, word_hashes
from tarnflow.operators.components import collapse_edges, connected_components
from tarnflow.operators.joins import lookup_join
from tarnflow.storage.scratch import materialize, scratch_scope
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

BLOCK_SHINGLES = 200_000

# Fixed cost added to each document's shingle count, so the number of documents per block is also bounded.
_ROW_OVERHEAD_SHINGLES = 200
_MATRIX_COLUMNS = 4096
_SHINGLE_SET_KEYS = ["n_shingles", "digest", "least"]


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    sketch_size: int = 64,
    risk: float = 1e-7,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every input row.

    A document's shingles are its distinct n-grams of `shingle_words` words, after ASCII lowercasing; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    `similarity`. `component_id` is the smallest id in the connected component, and that document is kept.

    Null or blank texts have no shingles and are never linked. Duplicate rows get the same result.
    Different texts with the same id are compared separately, and the shared id may merge their groups.
    Rows with a null id are never linked and are kept with a null component. Long texts are not
    truncated: all shingles are compared, at eight bytes each.

    Args:
        risk: The maximum probability that the sketches miss a link, reached at exactly `similarity`.
    """
    ratio = Fraction(str(similarity))
    min_overlap = max(1, binomial_lower_bound(sketch_size, similarity, risk))
    docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    shingles = apply_text_udf(
        partial(_shingle_sets, n=shingle_words), ArrayType(LongType()), F.col("text")
    )
    with scratch_scope(documents.sparkSession):
        sketches = docs.select("doc_id", shingles.alias("shingles")).select(
            "doc_id",
            F.size("shingles").cast("bigint").alias("n_shingles"),
            F.xxhash64("shingles").alias("digest"),
            F.get("shingles", 0).alias("least"),
            F.slice("shingles", 1, sketch_size).alias("sketch"),
        )
        sketches = materialize(sketches, "sketches")
        representatives = (
            sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
            .groupBy(*_SHINGLE_SET_KEYS)
            .agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch"))
        )
        representatives = materialize(representatives, "sketches")
        inverted_index = materialize(
            _build_inverted_index(representatives, ratio, min_overlap), "lists"
        )
        candidate_docs = docs.join(
            inverted_index.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
        sets = materialize(
            candidate_docs.select("doc_id", shingles.alias("shingles")), "shingles"
        )

        candidate_pairs = _filter_by_sketch(
            _star_pairs(inverted_index),
            representatives,
            ratio,
            min_overlap,
            sketch_size,
        )
        components = connected_components(
            _verify_pairs(candidate_pairs, sets, ratio), "one", "other"
        )
        missed_edges = materialize(
            _find_cross_component_edges(
                inverted_index, components, sets, ratio, block_shingles
            ),
            "links",
        )
        if not missed_edges.isEmpty():
            components = connected_components(
                components.union(missed_edges), "node", "component"
            )

        doc_nodes = lookup_join(
            sketches.drop("sketch"),
            representatives.select(*_SHINGLE_SET_KEYS, F.col("doc_id").alias("node")),
            _SHINGLE_SET_KEYS,
        )
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
        )
        groups = lookup_join(doc_nodes, components, ["node"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(groups, "groups", outlive_scope=True)


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    groups = find_near_duplicate_groups(documents, **kwargs)
    dropped_ids = (
        groups.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
        .where(~F.col("kept"))
    )
    # A large corpus has too many dropped ids to broadcast. In that case dropDuplicates reuses the join's shuffle.
    retained = documents.where(F.col("doc_id").isNotNull()).join(
        dropped_ids.select("doc_id"), "doc_id", "left_anti"
    )
    return documents.where(F.col("doc_id").isNull()).unionByName(
        retained.dropDuplicates(["doc_id", "text"])
    )


def _build_inverted_index(
    representatives: DataFrame, ratio: Fraction, min_overlap: int
) -> DataFrame:
    """Build an inverted index from each sketch `value` to its documents.

    Linked documents share at least `required_overlap` sketch values, so each can skip its `required_overlap - 1`
    most frequent ones. Boilerplate values therefore only index documents that are mostly boilerplate.
    """
    required_overlap = F.least(
        F.ceil(F.col("n_shingles") * ratio.numerator / ratio.denominator),
        F.lit(min_overlap),
    )
    postings = representatives.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    frequencies = (
        postings.groupBy("value")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id", "n_shingles").orderBy(
            F.desc("frequency"), F.desc("value")
        )
    )
    ranked = lookup_join(postings, frequencies, ["value"], "inner").withColumn(
        "rank", rank
    )
    return ranked.where(F.col("rank") >= required_overlap).select(
        "value", "doc_id", "n_shingles"
    )


def _star_pairs(inverted_index: DataFrame) -> DataFrame:
    centres = inverted_index.groupBy("value").agg(
        F.min(F.struct("n_shingles", "doc_id"))["doc_id"].alias("other")
    )
    pairs = lookup_join(inverted_index, centres, ["value"], "inner").select(
        F.col("doc_id").alias("one"), "other"
    )
    return pairs.where(F.col("one") != F.col("other")).distinct()


def _join_pair_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Add `column` for both documents of each pair, as `of_one` and `of_other`."""
    for join_key in ("one", "other"):
        lookup = table.select(
            F.col("doc_id").alias(join_key), F.col(column).alias(f"of_{join_key}")
        )
        pairs = lookup_join(pairs, lookup, [join_key], "inner")
    return pairs


def _filter_by_sketch(
    pairs: DataFrame,
    representatives: DataFrame,
    ratio: Fraction,
    min_overlap: int,
    sketch_size: int,
) -> DataFrame:
    union_sketch = F.slice(
        F.sort_array(F.array_union("of_one", "of_other")), 1, sketch_size
    )
    overlap = F.size(
        F.array_intersect(union_sketch, F.array_intersect("of_one", "of_other"))
    )
    is_candidate = (overlap >= min_overlap) | _meets_jaccard_threshold(
        overlap, F.size(union_sketch), ratio
    )
    return (
        _join_pair_values(pairs, representatives, "sketch")
        .where(is_candidate)
        .select("one", "other")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    total_size = F.size("of_one").cast("bigint") + F.size("of_other")
    overlap = F.size(F.array_intersect("of_one", "of_other")).cast("bigint")
    return (
        _join_pair_values(pairs, sets, "shingles")
        .where(_meets_jaccard_threshold(overlap, total_size - overlap, ratio))
        .select("one", "other")
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, union_size: Column | np.ndarray, ratio: Fraction
) -> Column | np.ndarray:
    return overlap * ratio.denominator >= union_size * ratio.numerator


def _find_cross_component_edges(
    inverted_index: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    ratio: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Find edges between components that share a posting list. Lists are grouped by their largest component (`crowd`)."""
    members = lookup_join(
        inverted_index, components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    largest_component = F.min(F.struct(-F.col("count"), "component"))["component"]
    unresolved_lists = (
        members.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            largest_component.alias("crowd"),
            ((F.count("*") > 1) & (F.sum("count") > 2)).alias("open"),
        )
        .where("open")
    )
    candidates = materialize(
        lookup_join(members, unresolved_lists, ["value"], "inner")
        .drop("value")
        .distinct(),
        "crowds",
    )
    if candidates.isEmpty():
        return components.limit(0)
    candidates = materialize(
        candidates.join(_may_link(candidates, sets, ratio), "doc_id", "left_semi"),
        "crowds",
    )

    is_outer = F.col("component") != F.col("crowd")
    weight = F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES
    block_counts = candidates.groupBy("crowd").agg(
        F.ceil(F.sum(F.when(is_outer, weight)) / block_shingles).alias("outer_blocks"),
        F.ceil(F.sum(F.when(~is_outer, weight)) / block_shingles).alias("inner_blocks"),
    )
    outer_blocks = F.col("outer_blocks")
    inner_blocks = F.col("inner_blocks")
    doc_hash = F.xxhash64("doc_id")
    assignments = lookup_join(
        lookup_join(candidates, block_counts, ["crowd"], "inner"),
        sets,
        ["doc_id"],
        "inner",
    ).select(
        "crowd",
        "component",
        "shingles",
        F.when(is_outer, F.pmod(doc_hash, outer_blocks))
        .otherwise(outer_blocks + F.pmod(doc_hash, inner_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_outer, outer_blocks + inner_blocks).otherwise(outer_blocks)
                - 1,
            )
        ).alias("partner"),
    )
    block_pairs = assignments.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return block_pairs.groupBy("crowd", "low", "high").applyInArrow(
        lambda block_pair: _find_block_edges(block_pair, ratio),
        "node bigint, parent bigint",
    )


def _may_link(crowds: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Apply a prefix and size filter, returning the ids of documents that may still link to another component.

    With shingles ordered by document frequency, the overlap of two sets cannot exceed the length of either
    suffix starting at their rarest shared shingle. This gives each set a `reach` at that shingle: the size of
    the largest set it could link to. In a linked pair, each set's size is within the other's reach there.
    """
    members = sets.join(crowds.select("doc_id", "component").distinct(), "doc_id")
    size = F.size("shingles").cast("bigint").alias("size")
    postings = members.select(
        "doc_id", "component", size, F.explode("shingles").alias("value")
    )
    spans_components = (F.min("component") < F.max("component")).alias("several")
    shared_shingles = (
        postings.groupBy("value")
        .agg(F.count("*").alias("frequency"), spans_components)
        .where("several")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id", "size").orderBy(
            F.desc("frequency"), F.desc("value")
        )
    )
    max_total_size = F.floor(
        suffix_length.cast("bigint")
        * (ratio.numerator + ratio.denominator)
        / ratio.numerator
    )
    prefixes = lookup_join(postings, shared_shingles, ["value"], "inner").withColumn(
        "reach", max_total_size - F.col("size")
    )
    prefixes = prefixes.where(
        _meets_jaccard_threshold(F.col("reach"), F.col("size"), ratio)
    ).drop("frequency", "several")
    prefixes = materialize(prefixes, "prefixes")
    bounds = prefixes.groupBy("value").agg(
        F.min("size").alias("least"), F.max("reach").alias("widest"), spans_components
    )
    candidates = lookup_join(
        prefixes, bounds.where("several AND least <= widest"), ["value"], "inner"
    )
    return (
        candidates.where("least <= reach AND size <= widest")
        .select("doc_id")
        .distinct()
    )


def _find_block_edges(block_pair: pa.Table, ratio: Fraction) -> pa.Table:
    """Find the edges between two blocks, or within one, collapsed to at most one per component."""
    blocks = [
        block_pair.filter(pc.equal(block_pair["block"], block_pair[col_name]))
        for col_name in ("low", "high")
    ]
    sets = [block["shingles"].combine_chunks() for block in blocks]
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in sets]
    overlap = _intersection_sizes(*sets)
    match_indices = np.nonzero(
        _meets_jaccard_threshold(overlap, sizes[0][:, None] + sizes[1] - overlap, ratio)
    )
    endpoints = [
        block["component"].to_numpy()[rows]
        for block, rows in zip(blocks, match_indices)
    ]
    return pa.table(collapse_edges(pa.table(endpoints, ["node", "parent"])))


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, `_MATRIX_COLUMNS` shared shingles at a time."""
    values = [side.flatten().to_numpy() for side in (left, right)]
    row_indices = [side.value_parent_indices().to_numpy() for side in (left, right)]
    vocabulary = np.intersect1d(*values)
    col_indices = [
        np.where(np.isin(side, vocabulary), np.searchsorted(vocabulary, side), -1)
        for side in values
    ]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(vocabulary) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, rows, cols in zip(matrices, row_indices, col_indices):
            in_chunk = (cols >= start) & (cols < start + width)
            matrix[rows[in_chunk], cols[in_chunk] - start] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap


def _shingle_sets(texts: pa.Array, n: int) -> pa.ListArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = word_hashes(pc.ascii_lower(texts))
    shingles = ngram_hashes(words, n)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes = (
            shingles[start : end - n + 1]
            if end - start >= n
            else ngram_hashes(words[start:end], max(1, end - start))
        )
        hashes = np.sort(hashes.view(np.int64))
        sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
    )
