"""Finding benchmark items in training documents, with DataFrame functions alone.

1. Text becomes shingles: pairs of consecutive words, in lower case and without punctuation.
2. Every document and item gets 64-bit SimHash fingerprints of its windows, at every position.
3. Multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
   2012) joins them. Two that differ in at most `radius` bits differ in at most `radius // blocks`
   bits of some block, so listing the items' blocks with all such changes finds them all.
4. A sweep over each candidate verifies it, by the exact weighted-shingle similarity of every item-sized passage.
5. Fingerprints miss heavily edited copies: those of windows that share half their shingles differ in
   about 21 bits, a distance at which unrelated windows meet too. So the pairs of document and item that
   they leave are bounded through an index of the items' rarer shingles. Those that may still match when
   they are granted all the commoner ones are verified in the same way.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.index_join import make_index_join
from tarnflow.operators.joins import lookup_join
from tarnflow.storage.scratch import materialize, scratch_scope

# Window sizes in shingles. At one less than a power of two, the majority is the top bit of a count.
WINDOW_SIZES = (1, 3, 7, 15, 31)

# A broadcast holds about so many narrow rows at most, some 100 MB.
BROADCAST_ROWS = 1_000_000

# So many fingerprints in an array take the room of one narrow row.
_FINGERPRINTS_PER_ROW = 10

_DOCUMENT_KEYS = ["doc_id", "version"]
_PAIR_KEYS = [*_DOCUMENT_KEYS, "item"]

_LookupFn = Callable[[DataFrame], DataFrame]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """One row for each `doc_id` and `item_id` such that the document holds the benchmark item.

    `similarity` is the share of the item's shingle weight that the best passage holds, and
    `start` is the first word of that passage, from 0. A passage is as long as its item, and is read
    an eighth wider on both sides to allow for added words. A tie goes to the closer fingerprints,
    then to the passage with more shingles in their places, then to the earlier one. A shingle weighs
    less the more items have it, so a template that items share proves little. Case, punctuation and
    spacing do not matter. Every passage that reaches `min_similarity` is found, however it was edited.

    Null, empty and one-word texts match nothing, on either side. Repeated rows give one result,
    and a null id is reported like any other. A very long text is searched at every position.

    Args:
        settings: `min_similarity` (0.5), the Hamming `radius` (7) and the number of `blocks` (4).
            The last two decide how much the fingerprints find, and so the ties, but not which pairs
            match. The corpus is fingerprinted once for each broadcast that their index fills. For
            thousands of items, a radius of 3 makes that index a seventeenth of the size.
    """
    matches = _find_matches(documents, benchmark, **settings)
    items = benchmark.select("item_id", F.xxhash64("text").alias("item")).distinct()
    ranks = [-F.col(name) for name in ("similarity", "closeness", "in_place")]
    best = F.min(F.struct(*ranks, "start", "similarity")).alias("best")
    found = matches.join(items, "item").groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", "best.similarity", "best.start")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """The rows in which `find_contamination` finds no item, with all their columns."""
    return _join_on_document(
        documents, _find_matches(documents, benchmark, **settings), "left_anti"
    )


def _join_on_document(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.select(*_DOCUMENT_KEYS).distinct().alias("found")
    same = F.col("rows.doc_id").eqNullSafe(F.col("found.doc_id")) & (
        F.xxhash64("rows.text") == F.col("found.version")
    )
    return documents.alias("rows").join(found, same, how)


def _join_on_pair(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    same = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"pairs.{name}")) for name in _PAIR_KEYS
    ]
    return rows.alias("rows").join(pairs.alias("pairs"), same, how)


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 7,
    blocks: int = 4,
) -> DataFrame:
    if blocks not in (2, 4, 8):
        raise ValueError("a fingerprint has 2, 4 or 8 blocks")
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    with scratch_scope(documents.sparkSession):
        items = (
            benchmark.select("text")
            .distinct()
            .select(F.xxhash64("text").alias("item"), _shingles("text"))
        )
        items = (
            materialize(items, "items")
            .withColumn("length", F.size("shingles"))
            .where(F.col("length") > 0)
        )
        weights = materialize(
            _compute_shingle_weights(items, min_similarity), "weights"
        )
        with_weights = make_index_join(weights, "shingle", BROADCAST_ROWS)

        candidates = materialize(
            _find_candidates(rows, items, radius, blocks), "candidates"
        )
        near = materialize(candidates.select(*_PAIR_KEYS).distinct(), "near")
        steps = _steps(rows, with_weights, near).unionByName(
            candidates, allowMissingColumns=True
        )
        by_fingerprints = _compute_similarities(steps)

        among_rarer = make_index_join(
            weights.where(~F.col("common")), "shingle", BROADCAST_ROWS
        )
        rest = materialize(
            _join_on_pair(
                _suspects(rows, among_rarer, min_similarity), near, "left_anti"
            ),
            "rest",
        )
        scored = by_fingerprints.unionByName(
            _compute_similarities(_steps(rows, with_weights, rest))
        )
        return materialize(
            scored.where(F.col("similarity") >= min_similarity),
            "matches",
            outlive_scope=True,
        )


def _shingles(text: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )

    def pairs(of: Column) -> Column:
        count = F.greatest(F.size(of) - 1, F.lit(0))
        return F.zip_with(
            F.slice(of, 1, count),
            F.slice(of, 2, count),
            lambda one, other: F.xxhash64(one, other),
        )

    # Going through an array of one binds the words once, where an alias could be inlined at each use.
    return F.get(F.transform(F.array(words), pairs), 0).alias("shingles")


def _parts(index: DataFrame) -> Iterator[DataFrame]:
    """The buckets of an index of fingerprints, in as few broadcasts as hold them."""
    rows = (
        index.agg(F.sum(1 + F.size("bucket") / _FINGERPRINTS_PER_ROW)).first()[0] or 1
    )
    parts = math.ceil(rows / BROADCAST_ROWS)
    for part in range(parts):
        yield F.broadcast(index.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part))


def _compute_shingle_weights(items: DataFrame, min_similarity: float) -> DataFrame:
    """Each item's distinct shingles, with their `weight`, their first place `item_at` and the item's `total`.

    The `common` ones are the lightest. Together they weigh `granted`, at most half of what a match needs.
    """
    shingles = items.select(
        "item", "length", F.posexplode("shingles").alias("item_at", "shingle")
    )
    shingles = shingles.groupBy("item", "length", "shingle").agg(
        F.min("item_at").alias("item_at")
    )
    rarity = shingles.groupBy("shingle").agg(
        F.round(1e6 / F.sqrt(F.count("*"))).cast("bigint").alias("weight")
    )
    item = Window.partitionBy("item")
    weights = lookup_join(shingles, rarity, ["shingle"], "inner").withColumn(
        "total", F.sum("weight").over(item)
    )
    so_far = F.sum("weight").over(item.orderBy("weight", "shingle"))
    weights = weights.withColumn(
        "common", so_far <= F.col("total") * min_similarity / 2
    )
    return weights.withColumn(
        "granted",
        F.sum(F.when(F.col("common"), F.col("weight")).otherwise(0)).over(item),
    )


def _suspects(
    rows: DataFrame, with_weights: _LookupFn, min_similarity: float
) -> DataFrame:
    """The pairs of document and item that may match, since no passage holds more than its whole document."""
    shingles = rows.select(
        *_DOCUMENT_KEYS, F.explode(F.array_distinct(_shingles("text"))).alias("shingle")
    )
    hits = with_weights(shingles)
    at_most = (F.sum("weight") + F.max("granted")) / F.max("total")
    return (
        hits.groupBy(*_PAIR_KEYS)
        .agg(at_most.alias("at_most"))
        .where(F.col("at_most") >= min_similarity)
        .select(*_PAIR_KEYS)
    )


def _steps(rows: DataFrame, with_weights: _LookupFn, pairs: DataFrame) -> DataFrame:
    """For a passage that slides over each pair, each `start` at which it has a `gain` or a shingle `in_place`."""
    texts = materialize(_join_on_document(rows, pairs, "left_semi").distinct(), "texts")
    hits = with_weights(
        texts.select(
            *_DOCUMENT_KEYS, F.posexplode(_shingles("text")).alias("at", "shingle")
        )
    )
    hits = _join_on_pair(hits, pairs, "left_semi")
    hits = hits.withColumn(
        "before",
        F.lag("at").over(Window.partitionBy(*_PAIR_KEYS, "shingle").orderBy("at")),
    )
    at = F.col("at")
    weight = F.col("weight")
    margin = F.floor(F.col("length") / 8)
    nothing = F.lit(0)
    # A repeated shingle counts only once its previous occurrence has left the passage.
    enters = F.greatest(at - F.col("length") - margin, F.col("before") + margin) + 1
    steps = [
        (enters, weight, 0),
        (at + margin + 1, -weight, 0),
        (at - F.col("item_at"), nothing, 1),
    ]
    steps = [
        F.struct(start.alias("start"), gain.alias("gain"), F.lit(n).alias("in_place"))
        for start, gain, n in steps
    ]
    return materialize(
        hits.select(
            *_PAIR_KEYS, "total", F.lit(0).alias("closeness"), F.inline(F.array(*steps))
        ),
        "steps",
    )


def _find_candidates(
    rows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Each `start` at which a document's fingerprints are near an `item`'s, with their summed `closeness`."""
    fitting = F.array_max(
        F.array(*(F.when(F.col("length") >= size, size) for size in WINDOW_SIZES))
    )
    # Half-size windows of under seven shingles would match by chance.
    halved = F.when(fitting > 7, F.shiftright(fitting, 1)).otherwise(fitting)
    items = items.withColumns({"full": fitting, "half": halved})
    classes = items.select("full", "half").distinct().collect()
    sizes = sorted({size for row in classes for size in (row.full, row.half)} or {1})

    own = add_simhash_fingerprints(items, sizes, 1).where(
        F.col("size").isin(F.col("full"), F.col("half"))
    )
    own = materialize(own.select("item", "at", "size", "fingerprint"), "windows")
    index = materialize(_build_multi_index(own, radius, blocks), "index")

    probes = _explode_block_keys(
        add_simhash_fingerprints(
            rows.select(*_DOCUMENT_KEYS, _shingles("text")), sizes, 1
        ),
        blocks,
    )
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))

    def hits_in(part: DataFrame) -> DataFrame:
        hits = (
            probes.join(part, "key")
            .withColumn("item_fingerprint", F.explode("bucket"))
            .where(distance <= radius)
        )
        window = F.xxhash64("size", "item_fingerprint").alias("window")
        return materialize(
            hits.select(*_DOCUMENT_KEYS, "at", window, distance.alias("distance")),
            "hits",
        )

    places = own.select(
        "item",
        F.col("at").alias("item_at"),
        F.xxhash64("size", "fingerprint").alias("window"),
    )
    hits = make_index_join(places, "window", BROADCAST_ROWS)(
        reduce(DataFrame.union, map(hits_in, _parts(index)))
    )
    start = F.col("at") - F.col("item_at")
    closeness = F.sum(radius + 1 - F.col("distance"))
    return hits.groupBy(*_PAIR_KEYS, start.alias("start")).agg(
        closeness.alias("closeness")
    )


def _build_multi_index(windows: DataFrame, radius: int, blocks: int) -> DataFrame:
    """For each block's `key`, the `bucket` of fingerprints whose own block is within `radius // blocks` bits."""
    flips = [
        bits
        for n in range(radius // blocks + 1)
        for bits in combinations(range(64 // blocks), n)
    ]
    keys = _explode_block_keys(windows.select("size", "fingerprint").distinct(), blocks)
    keys = keys.withColumn(
        "change", F.explode(F.lit([sum(1 << bit for bit in bits) for bits in flips]))
    )
    changed = F.col("key").bitwiseXOR(F.col("change")).alias("key")
    return keys.groupBy(changed).agg(F.collect_list("fingerprint").alias("bucket"))


def add_simhash_fingerprints(
    rows: DataFrame, sizes: list[int], stride: int
) -> DataFrame:
    """Adds the SimHash `fingerprint` of each window of `size` of the `shingles` from place `at`.

    A fingerprint's bit is the majority of that bit over the window's hashes. All 64 are counted
    at once by adders made of bitwise operations, in layers of projections that compile into one loop.
    """
    layers: dict[int, list[str]] = defaultdict(list)
    depth: dict[str, int] = {}

    def define(expression: str, *inputs: str) -> str:
        name = f"_bits_{len(depth)}"
        depth[name] = max((depth[source] + 1 for source in inputs), default=0)
        layers[depth[name]].append(f"{expression} AS {name}")
        return name

    majorities = {}

    def count(first: int, size: int) -> list[str]:
        """The binary digits, lowest first, of each bit's count over `size` hashes."""
        if size == 0:
            return []
        carry = define(f"coalesce(get(shingles, at + {first + size - 1}), 0L)")
        digits = []
        for a, b in zip(count(first, size // 2), count(first + size // 2, size // 2)):
            digits.append(define(f"{a} ^ {b} ^ {carry}", a, b, carry))
            carry = define(f"{a} & {b} | {carry} & ({a} | {b})", a, b, carry)
        if first == 0:
            majorities[size] = carry
        return [*digits, carry]

    count(0, max(sizes))
    windows = rows.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.size("shingles"), F.lit(stride)))
    )
    for level in sorted(layers):
        windows = windows.selectExpr("*", *layers[level])
    each_size = F.stack(
        F.lit(len(sizes)),
        *(part for size in sizes for part in (F.lit(size), F.col(majorities[size]))),
    )
    windows = windows.select(
        *rows.columns, "at", each_size.alias("size", "fingerprint")
    )
    return windows.where(F.col("at") + F.col("size") <= F.size("shingles"))


def _explode_block_keys(windows: DataFrame, blocks: int) -> DataFrame:
    """One row for each block of a fingerprint, whose `key` holds the window size, the block's number and its bits."""
    width = 64 // blocks
    keys = [
        F.shiftleft(F.col("size").cast("bigint") * blocks + block, width)
        + F.shiftrightunsigned("fingerprint", block * width).bitwiseAND(2**width - 1)
        for block in range(blocks)
    ]
    return windows.withColumn("key", F.explode(F.array(*keys)))


def _compute_similarities(steps: DataFrame) -> DataFrame:
    """At each step, the share of the item's weight in the passage. It stays the same until the next."""
    sums = [
        F.sum(F.coalesce(name, F.lit(0))).alias(name)
        for name in ("gain", "in_place", "closeness")
    ]
    starts = steps.groupBy(*_PAIR_KEYS, "start").agg(
        *sums, F.max("total").alias("total")
    )
    so_far = Window.partitionBy(*_PAIR_KEYS).orderBy("start")
    scored = starts.withColumn(
        "similarity", F.sum("gain").over(so_far) / F.max("total").over(so_far)
    )
    return scored.select(
        *_PAIR_KEYS,
        "closeness",
        "in_place",
        F.greatest("start", F.lit(0)).alias("start"),
        "similarity",
    )
