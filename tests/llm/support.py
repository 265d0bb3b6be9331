"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = "spans score version shingles component kept pool passages item start length ids n_words key at".split()

# Text fragments whose boundaries often expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = [
    *(" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2028", "\x1c", "\x00", "\ufffd"),
    *(
        "a",
        " the",
        "ing",
        "'",
        "'s",
        "'l",
        "l",
        "12",
        "½",
        "...",
        "====",
        "é",
        "e\u0301",
        "Ж",
        "語",
        "🌱",
    ),
    *("<|endoftext|>", "<s>", "<0x41>"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(rng: Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def read_captured_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_dir(scale), f"{name}.parquet")).to_pylist()
