"""Queries that run each operator over a full corpus table, as functions of `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
When an operator returns texts, spans or ids, the query reports their counts and digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.byte_bpe import encode_documents
from tarnflow.llm.collocations import mine_collocations, rank_collocations
from tarnflow.llm.decontamination import find_contamination
from tarnflow.llm.encoding import resolve_tokenizer_path
from tarnflow.llm.main_text import extract_main_text
from tarnflow.llm.near_duplicates import find_near_duplicate_groups
from tarnflow.llm.neighbours import find_nearest_neighbours
from tarnflow.llm.packing import pack_examples
from tarnflow.llm.personal_data import PII_PATTERNS, find_personal_data, train_tagger
from tarnflow.llm.personal_data_examples import generate_labelled_examples
from tarnflow.llm.repeated_passages import remove_repeated_passages
from tarnflow.llm.secrets import GENERIC_RULES, find_secrets
from tarnflow.llm.token_alignment import align_tokens, score_links
from tarnflow.llm.token_counts import count_tokens
from tarnflow.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512
COLLOCATIONS_PER_LANGUAGE = 2000


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of generic secrets per document, along with all detected spans."""
    spans_df = find_secrets(load(spark, data_dir, "documents"))
    return _build_span_report(spans_df, [rule.kind for rule in GENERIC_RULES])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk's position and token id checksum."""
    return pack_documents(load(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents for pre-training, allowing any document to be split to avoid padding."""
    packed_df = pack_examples(
        documents, resolve_tokenizer_path(VOCABULARY_FILE), shortest_cut=8
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those that exceed the 512-token context length."""
    counts_df = count_tokens(
        load(spark, data_dir, "documents"), resolve_tokenizer_path(VOCABULARY_FILE)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    encoded_df = encode_documents(
        load(spark, data_dir, "documents"),
        resolve_tokenizer_path(RANKS_FILE),
        decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alignment groups and links between two tokenizers per document, scored by corpus link frequency."""
    aligned_df = align_tokens(
        load(spark, data_dir, "documents"),
        resolve_tokenizer_path(VOCABULARY_FILE),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = score_links(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among 2- to 5-word phrases that occur at least 100 times."""
    ranked_df = rank_collocations(
        mine_collocations(load(spark, data_dir, "documents")), COLLOCATIONS_PER_LANGUAGE
    )
    return ranked_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(load(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with match position and similarity."""
    return find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, excluding the embedding itself."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of regex-matched PII per document, along with all detected spans."""
    spans_df = find_personal_data(
        load(spark, data_dir, "documents"),
        train_tagger(generate_labelled_examples(spark)),
    )
    return _build_span_report(spans_df, [pattern.kind for pattern in PII_PATTERNS])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it was held out from training."""
    documents = load(spark, data_dir, "documents")
    scores_df = score_toxicity(
        documents, toxicity_model(documents, load(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 20% holdout set."""
    return train_toxicity(documents, labels.where(~held_out()))


def held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
