"""Score toxicity from the attacks (insults and threats) matched by a weighted clause grammar.

The grammar (`clause_grammar`) is trained on labelled documents in any language. Training learns additional
insult words and stems with their weights, cue words that target or negate an insult, weights for the target,
negation and reported-speech flags, and a calibration from total weight and text length to a probability.
Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tarnflow.llm.batches import apply_text_udf
from tarnflow.llm.clause_grammar import (
    FLAGS,
    INSULTS,
    NEGATION,
    STEM_LENGTHS,
    TARGET,
    THREAT,
    WORD_END,
    ClauseMatcher,
    FlagWeights,
)
from tarnflow.storage.scratch import materialize, scratch_scope
from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)

# In the untrained model, a threat or targeted insult makes a text toxic, but a single untargeted insult does not.
_PRIOR_WEIGHTS = {THREAT: 2.0} | {word + WORD_END: 0.5 for word in INSULTS}
_PRIOR_CALIBRATION = (0.5, 1.5, 0.0)

# Minimum log-likelihood ratio for a term. High enough that false positives are rare across thousands of terms.
_SIGNIFICANCE_THRESHOLD = 10.0

_MATCHES_SCHEMA = "struct<attacks: array<struct<term: string, flags: int, times: int>>, before: array<string>>"


class ToxicityModel(NamedTuple):
    weights: dict[str, float] = _PRIOR_WEIGHTS
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION
    factors: FlagWeights = FlagWeights()
    cues: tuple[tuple[str, int], ...] = ()

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 based only on the text. Null or empty text has no attacks and scores lowest."""
        matcher = ClauseMatcher(self.weights, self.factors, self.cues)

        def score_batch(texts: pa.Array) -> np.ndarray:
            decoded = texts.to_pylist()
            raw_scores = [
                sum(
                    self.weights[term] * n for term, n in matcher.attacks(value).items()
                )
                for value in decoded
            ]
            return _sigmoid(
                _calibration_features(
                    np.array(raw_scores), np.array([len(value) for value in decoded])
                )
                @ self.calibration
            )

        return apply_text_udf(score_batch, DoubleType(), text)


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return `doc_id` and `score` for each row. Duplicate rows and null ids are preserved, and text is never truncated."""
    return documents_df.select("doc_id", model.score(F.col("text")).alias("score"))


def drop_toxic(
    documents_df: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns."""
    return documents_df.where(model.score(F.col("text")) < threshold)


def train_toxicity(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Train the model on documents whose `toxic` label in `labels_df` is 0 or 1.

    Other label values and labels with no matching document are ignored. Texts are deduplicated and
    count as toxic if any duplicate is. Returns the untrained model unless both classes are present.

    Args:
        max_examples: Maximum number of labels to use, sampled by hash of `doc_id`. Also bounds the model size.
    """
    sampled_labels_df = labels_df.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", "toxic"
    )
    sampled_labels_df = sampled_labels_df.orderBy(F.xxhash64("doc_id"), "toxic").limit(
        max_examples
    )
    texts_df = documents_df.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    with scratch_scope(documents_df.sparkSession):
        examples_df = (
            texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        examples_df = materialize(examples_df, "examples")
        base_rate = examples_df.agg(F.avg("toxic")).first()[0]
        if not base_rate or base_rate == 1:
            return ToxicityModel()
        priors = (
            dict.fromkeys(_select_toxic_terms(examples_df, base_rate), 0.0)
            | _PRIOR_WEIGHTS
        )
        model, cues = _fit(priors, _match_examples(examples_df, ClauseMatcher(priors)))
        if cues:
            model, _ = _fit(
                priors,
                _match_examples(examples_df, ClauseMatcher(priors, more_cues=cues)),
            )
    return model._replace(cues=cues)


def _match_examples(examples_df: DataFrame, matcher: ClauseMatcher) -> pa.Table:
    """Collect each example's label, length, distinct `attacks` and the words `before` them. The input must be bounded."""

    def summarize_matches(text: str) -> tuple[list[tuple], list[str]]:
        attacks = list(matcher.matches(text))
        counts = Counter((attack.term, attack.flags) for attack in attacks)
        return [(*key, n) for key, n in counts.items()], sorted(
            {word for attack in attacks for word in attack.before}
        )

    matches = apply_text_udf(
        lambda texts: list(map(summarize_matches, texts.to_pylist())),
        DataType.fromDDL(_MATCHES_SCHEMA),
        F.col("text"),
    )
    columns = (
        F.xxhash64("text").alias("order"),
        "toxic",
        F.length("text").alias("length"),
        matches.alias("found"),
    )
    return (
        examples_df.select(*columns)
        .select("*", "found.*")
        .drop("found")
        .toArrow()
        .sort_by("order")
    )


def _select_toxic_terms(examples_df: DataFrame, base_rate: float) -> list[str]:
    """Return the words and stems that occur mostly in toxic examples and pass a likelihood-ratio test."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))

    def extract_stems(n: int) -> Column:
        return F.array_distinct(
            F.transform(
                F.filter("words", lambda w: F.length(w) >= n), lambda w: w.substr(1, n)
            )
        )

    terms = F.concat(
        F.transform("words", lambda word: F.concat(word, F.lit(WORD_END))),
        *map(extract_stems, STEM_LENGTHS),
    )
    term_stats_df = (
        examples_df.select("toxic", words.alias("words"))
        .select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.avg("toxic").alias("share"), F.count("*").alias("n"))
    )
    toxic_rate = F.col("share")
    non_toxic_component = F.when(
        toxic_rate < 1, (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    log_likelihood_ratio = F.col("n") * (
        toxic_rate * F.log(toxic_rate / base_rate) + non_toxic_component
    )
    significant_df = term_stats_df.where(
        (toxic_rate > (1 + base_rate) / 2)
        & (log_likelihood_ratio >= _SIGNIFICANCE_THRESHOLD)
    )
    return sorted(term for (term,) in significant_df.select("term").collect())


def _fit(
    priors: dict[str, float], examples: pa.Table
) -> tuple[ToxicityModel, tuple[tuple[str, int], ...]]:
    """Fit a model and return it with newly detected cue words that it does not yet use.

    This is a noisy-OR model: each attack independently makes its text toxic, at a rate equal to its term weight times
    its flag factors. EM assigns responsibilities to a text's attacks, then updates weights and factors in turn.
    """
    labels = examples["toxic"].to_numpy()
    term_to_id = {term: term_id for term_id, term in enumerate(priors)}
    attacks = examples["attacks"].combine_chunks()
    example_indices, (terms, flags, counts) = (
        attacks.value_parent_indices().to_numpy(),
        attacks.flatten().flatten(),
    )
    term_ids = np.array([term_to_id[term] for term in terms.to_pylist()], np.int64)
    flag_matrix = flags.to_numpy()[:, None] & FLAGS > 0
    prior_weights = np.array(list(priors.values()))
    weights, factors, background_rate = (
        np.full(len(priors), 0.5),
        np.array(FlagWeights()),
        0.01,
    )
    for _ in range(200):
        weighted_counts = counts.to_numpy() * np.prod(factors**flag_matrix, axis=1)
        posterior_scale = labels / -np.expm1(
            -background_rate
            - np.bincount(
                example_indices, weights[term_ids] * weighted_counts, len(labels)
            )
        )
        responsibilities = (
            weights[term_ids] * weighted_counts * posterior_scale[example_indices]
        )
        weights = (
            np.bincount(term_ids, responsibilities, len(priors)) + prior_weights
        ) / (np.bincount(term_ids, weighted_counts, len(priors)) + 1)
        for flag_index, has_flag in enumerate(flag_matrix.T):
            exposure = (
                weights[term_ids]
                * counts.to_numpy()
                * np.prod(factors**flag_matrix, axis=1)
                / factors[flag_index]
            )
            factors[flag_index] = (
                responsibilities @ has_flag + FlagWeights()[flag_index]
            ) / (exposure @ has_flag + 1)
        background_rate = max(1e-6, background_rate * posterior_scale.mean())
    weights[weights < 0.01] = 0

    raw_scores = np.bincount(
        example_indices,
        weights[term_ids] * counts.to_numpy() * np.prod(factors**flag_matrix, axis=1),
        len(labels),
    )
    features = _calibration_features(raw_scores, examples["length"].to_numpy())
    calibration = np.array(_PRIOR_CALIBRATION)
    for _ in range(200):
        probabilities = _sigmoid(features @ calibration)
        gradient = features.T @ (labels - probabilities) - (
            calibration - _PRIOR_CALIBRATION
        )
        step = np.linalg.solve(
            features.T * (probabilities * (1 - probabilities)) @ features
            + np.eye(len(calibration)),
            gradient,
        )
        calibration += step / max(1.0, 2 * np.abs(step).max())
    term_weights = {
        term: float(weight)
        for term, weight in zip(priors, weights)
        if weight or term == THREAT
    }
    cues = _select_cue_words(
        examples["before"].combine_chunks(), labels, _sigmoid(features @ calibration)
    )
    return (
        ToxicityModel(
            term_weights, tuple(calibration.tolist()), FlagWeights(*factors.tolist())
        ),
        cues,
    )


def _select_cue_words(
    preceding_words: pa.ListArray, labels: np.ndarray, probabilities: np.ndarray
) -> tuple[tuple[str, int], ...]:
    """Use a score test to select words that precede attacks in texts that are toxic much more or less often than predicted."""
    example_indices = preceding_words.value_parent_indices().to_numpy()
    words = preceding_words.flatten().dictionary_encode()
    residual_sums = np.bincount(
        words.indices.to_numpy(), (labels - probabilities)[example_indices]
    )
    variance = (
        np.bincount(
            words.indices.to_numpy(),
            (probabilities * (1 - probabilities))[example_indices],
        )
        + 1
    )
    significant_indices = np.flatnonzero(
        residual_sums**2 >= 2 * _SIGNIFICANCE_THRESHOLD * variance
    )
    return tuple(
        sorted(
            (words.dictionary[i].as_py(), TARGET if residual_sums[i] > 0 else NEGATION)
            for i in significant_indices
        )
    )


def _calibration_features(raw_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the intercept, log score and, for texts with attacks, log length (long texts have more false positives)."""
    log_length = np.log1p(lengths) - math.log(1_000)
    return np.column_stack(
        [
            np.ones(len(raw_scores)),
            np.log(raw_scores + 0.02),
            np.minimum(raw_scores, 1) * log_length,
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
