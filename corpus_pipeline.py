"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input schema.
See the operator docstrings for how nulls, empty and very long texts, ties and duplicates are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.decontamination import drop_contaminated
from tarnflow.llm.near_duplicates import drop_near_duplicates
from tarnflow.llm.queries import load, pack_documents, toxicity_model
from tarnflow.llm.secrets import without_secrets
from tarnflow.llm.toxicity import drop_toxic
from tarnflow.storage.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(docs, load(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster and drop duplicate rows. Null and empty texts are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` if present. All rows and nulls are preserved."""
    redacted_df = docs.withColumn("text", without_secrets(F.col("text")))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 1024-token sequences with their ids. A null or empty text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for name, stage in STAGES:
            docs = materialize(
                stage(spark, docs, sf_dir), name, outlive_scope=name == STAGES[-1][0]
            )
    return docs
