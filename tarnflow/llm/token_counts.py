"""Exact token counts for documents of any length, using overlapping chunks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tarnflow.llm.batches import apply_text_udf
from tarnflow.llm.encoding import CHUNK_CHARS, OVERLAP_CHARS, shared_encoder


def count_tokens(
    documents_df: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, the UTF-8 size `n_bytes` and the token count `n_tokens` for each row.

    Text longer than one chunk is encoded in overlapping chunks, which are spliced where both are
    guaranteed to match the full text's encoding (`Encoder.spliced`). Tokenizer memory is therefore
    bounded by the chunk size or the longest word, and neither chunk size nor overlap affects the
    count. No special tokens are added, but any that appear in the text count as one token each.

    Null or empty text has zero bytes and zero tokens. Duplicate rows and null ids are preserved.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    get_encoder = shared_encoder(documents_df.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> np.ndarray:
        encoder = get_encoder()
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunk_chars
        counts = np.zeros(len(texts), np.int64)
        counts[~needs_chunking] = (
            encoder.encode(texts.filter(~needs_chunking)).value_lengths().to_numpy()
        )
        for index in np.flatnonzero(needs_chunking):
            counts[index] = sum(
                map(
                    len,
                    encoder.spliced(texts[index].as_py(), chunk_chars, overlap_chars),
                )
            )
        return counts

    return documents_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        apply_text_udf(count_batch, LongType(), F.col("text")).alias("n_tokens"),
    )
