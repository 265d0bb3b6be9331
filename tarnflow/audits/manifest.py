"""Build a manifest of landed files and detect duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import evaluate_once
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.timeline import Timeline, running_sum
from tarnflow.sources.captures import LANDED_AT, OBJECT_KEY
from tarnflow.storage.scratch import materialize

# A file fingerprint consists of four sums, each over a 60-bit slice of the per-line SHA-256 hashes.
_LANES, _LANE_DIGITS = 4, 15


def build_file_manifest(
    lines_df: DataFrame, line_col: str, order_col: str
) -> DataFrame:
    """Return each file's line count and size. For duplicate files, `copy_of` identifies the original.

    Files are duplicates if they contain the same lines in the same order; the original is the one
    that landed first. Files are never reassembled: each line is hashed with its position and the
    hashes are summed, so only digests are shuffled and a very large file is split like any hot key.
    """
    digests_df = lines_df.select(
        OBJECT_KEY,
        order_col,
        LANDED_AT,
        F.octet_length(line_col).alias("bytes"),
        F.unhex(F.sha2(line_col, 256)).alias("digest"),
    )
    numbered_df = (
        Timeline.of(digests_df, [OBJECT_KEY], [order_col])
        .scan(position=running_sum(F.lit(1)))
        .rows
    )
    position = F.col("position").cast("string").cast("binary")
    hashed_df = evaluate_once(
        numbered_df, "hash", F.sha2(F.concat("digest", position), 256)
    )
    lane_sums = [
        F.sum(
            F.conv(
                F.substring("hash", 1 + lane * _LANE_DIGITS, _LANE_DIGITS), 16, 10
            ).cast("decimal(28, 0)")
        )
        for lane in range(_LANES)
    ]
    files_df = hashed_df.groupBy(OBJECT_KEY).agg(
        F.min(LANDED_AT).alias(LANDED_AT),
        F.count("*").alias("line_count"),
        (F.sum("bytes") + F.count("*") - 1).alias("size_bytes"),
        F.concat_ws("-", *lane_sums).alias("fingerprint"),
    )
    files_df = materialize(files_df, "file-fingerprints")
    originals_df = files_df.groupBy("fingerprint").agg(
        F.min(F.struct(LANDED_AT, OBJECT_KEY))[OBJECT_KEY].alias("original")
    )
    return lookup_join(files_df, originals_df, ["fingerprint"], "inner").select(
        OBJECT_KEY,
        LANDED_AT,
        "line_count",
        "size_bytes",
        F.nullif("original", OBJECT_KEY).alias("copy_of"),
    )
