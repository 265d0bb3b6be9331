"""A linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated. Each token has one feature from each of a fixed number of templates, so the
features form an integer matrix of shape (n_templates, n_tokens). Label 0 is the start state of every sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tarnflow.workers import register_module_by_value

register_module_by_value(__name__)


class Crf(NamedTuple):
    emissions: np.ndarray  # shape (n_features, n_labels)
    transitions: (
        np.ndarray
    )  # shape (n_labels, n_labels), indexed by [label, next label]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the emission scores, with shape (n_tokens, n_labels)."""
        return sum(self.emissions.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the most likely path, using Viterbi decoding."""
        steps = _steps(lengths)
        scores = self.scores(features)
        trellis: list[np.ndarray] = (
            []
        )  # best path scores per time step, indexed by [label, sequence]
        for tokens in steps:
            if trellis:
                incoming = (
                    trellis[-1][:, None, : len(tokens)] + self.transitions[:, :, None]
                ).max(axis=0)
            else:
                incoming = self.transitions[0][:, None]
            trellis.append(incoming + scores[tokens].T)
        labels = np.zeros(len(scores), np.int64)
        next_labels = np.zeros(0, np.int64)
        for tokens, path_scores in zip(reversed(steps), reversed(trellis)):
            path_scores[:, : len(next_labels)] += self.transitions[:, next_labels]
            labels[tokens] = next_labels = path_scores.argmax(axis=0)
        return labels


def train_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    epochs: int = 80,
    l2_penalty: float = 0.2,
) -> Crf:
    """Train a CRF by maximizing the L2-regularized conditional log-likelihood with full-batch AdaGrad."""
    model = Crf(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    accumulators = [np.full_like(weights, 1e-8) for weights in model]
    steps = _steps(lengths)
    prev_labels = np.roll(labels, 1)
    prev_labels[steps[0] if steps else []] = 0
    observed_counts = np.bincount(
        prev_labels * n_labels + labels, minlength=n_labels**2
    ).reshape(n_labels, -1)
    for _ in range(epochs):
        marginals, expected_counts = _forward_backward(model, features, steps)
        errors = np.eye(n_labels)[labels] - marginals
        emission_grads = [
            np.bincount(features.ravel(), np.tile(error, len(features)), n_features)
            for error in errors.T
        ]
        for weights, accumulator, gradient in zip(
            model,
            accumulators,
            [np.array(emission_grads).T, observed_counts - expected_counts],
        ):
            gradient = gradient - l2_penalty * weights
            accumulator += gradient**2
            weights += gradient / np.sqrt(accumulator)
    return Crf(*(weights.astype(np.float32) for weights in model))


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        starts[:batch_size] + step
        for step, batch_size in enumerate(batch_sizes.tolist())
    ]


def _forward_backward(
    model: Crf, features: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    scores = model.scores(features)
    exp_transitions = np.exp(model.transitions)
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = np.zeros_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.ones((len(exp_scores), 1))
    for step, tokens in enumerate(steps):
        unnormalized = exp_scores[tokens] * (
            forward[tokens - 1] @ exp_transitions if step else exp_transitions[0]
        )
        scales[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scales[tokens]
    expected_counts = np.zeros_like(exp_transitions)
    for tokens in reversed(steps[1:]):
        weighted_backward = exp_scores[tokens] * backward[tokens] / scales[tokens]
        backward[tokens - 1] = weighted_backward @ exp_transitions.T
        expected_counts += exp_transitions * (forward[tokens - 1].T @ weighted_backward)
    marginals = forward * backward
    expected_counts[0] += marginals[steps[0] if steps else []].sum(axis=0)
    return marginals, expected_counts
