"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

With two tags, a forward or backward message reduces to a scalar: the odds of "inside". Each word
updates the odds with a linear fractional transform ``(p + q x) / (1 + u x)``. These transforms
compose, so exact inference runs as a vectorised prefix scan over any number of texts of any length.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from trendloom.llm.words import Words

FEATURE_BITS = 22
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
MAX_LOG_ODDS = 30
SCAN_WIDTH = 16
WORDS_PER_SCAN = 1 << 17


class TaggedWords(NamedTuple):
    """A training batch: :func:`extract_word_features` output, text offsets and per-word labels."""

    features: np.ndarray
    bounds: np.ndarray
    inside: np.ndarray


def extract_word_features(words: Words) -> np.ndarray:
    """Return hashed word features: one row for the full word and one per prefix length."""
    return np.stack(
        [words.buckets(FEATURE_BITS, length) for length in (None, *PREFIX_LENGTHS)]
    )


@dataclass
class ChainCrf:
    """A binary CRF with feature weights and a bias for the "inside" tag, plus transition scores.

    The model size is fixed at 16 MB. An untrained model tags every word as outside.
    """

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << FEATURE_BITS, np.float32)
    )
    bias: float = -9.0
    transitions: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each word's emission score for the "inside" tag."""
        return self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's probability of being inside a span, given all scores in its text."""
        return self._forward_backward(scores, bounds)[0]

    def gradients(self, batch: TaggedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the emission and transition scores."""
        scores = self.scores(batch.features)
        marginals, forward, backward = self._forward_backward(scores, batch.bounds)
        next_idx = np.flatnonzero(~_text_boundary_mask(batch.bounds)[:-1])
        ones = np.ones(len(next_idx))
        alpha = np.stack([ones, forward[next_idx - 1]])
        beta = np.stack([ones, backward[next_idx]])
        joint = alpha[:, None] * np.exp(self.transitions)[:, :, None] * beta[None]
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
        observed = np.bincount(
            2 * batch.inside[next_idx - 1] + batch.inside[next_idx], minlength=4
        )
        return marginals - batch.inside, expected - observed.reshape(2, 2)

    def _forward_backward(
        self, scores: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        emissions = np.exp(scores.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS))
        is_boundary = _text_boundary_mask(bounds)
        factors = np.exp(self.transitions - self.transitions[0, 0])
        forward = _forward_messages(emissions, is_boundary[:-1], factors)
        backward = _forward_messages(emissions[::-1], is_boundary[:0:-1], factors.T)[
            ::-1
        ]
        odds = forward * backward / emissions
        return odds / (1 + odds), forward, backward


def fit_crf(batches: Iterable[TaggedWords], learning_rate: float = 0.6) -> ChainCrf:
    """Maximise the conditional likelihood with one AdaGrad step per batch."""
    crf = ChainCrf()
    # Non-zero initial accumulators suppress updates from the many correctly tagged words.
    weight_accum = np.ones_like(crf.weights)
    transition_accum = np.ones((2, 2))
    bias_accum = 1.0
    shared_rate = learning_rate / 10
    for batch in batches:
        score_grad, transition_grad = crf.gradients(batch)
        feature_ids, inverse = np.unique(batch.features.ravel(), return_inverse=True)
        weight_grad = np.bincount(inverse, np.tile(score_grad, len(batch.features)))
        weight_accum[feature_ids] += weight_grad**2
        crf.weights[feature_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_accum[feature_ids])
        )
        transition_accum += transition_grad**2
        crf.transitions -= shared_rate * transition_grad / np.sqrt(transition_accum)
        bias_accum += score_grad.sum() ** 2
        crf.bias -= shared_rate * score_grad.sum() / np.sqrt(bias_accum)
    return crf


def _text_boundary_mask(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of text boundaries, with one entry before each word and one after the last."""
    is_boundary = np.zeros(bounds[-1] + 1, bool)
    is_boundary[bounds] = True
    return is_boundary


def _forward_messages(
    emissions: np.ndarray, is_first: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Return the odds of "inside" at each word, given its text up to and including that word."""
    odds = np.zeros(len(emissions) + 1)
    transitions = (factors[0, 1], factors[1, 1], factors[1, 0])
    for start in range(0, len(emissions), WORDS_PER_SCAN):
        chunk = slice(start, start + WORDS_PER_SCAN)
        enter, stay, leave = (
            np.where(is_first[chunk], 1.0, factor) for factor in transitions
        )
        odds[1:][chunk] = _scan(
            np.stack([emissions[chunk] * enter, emissions[chunk] * stay, leave]),
            odds[start],
        )
    return odds[1:]


def _scan(transforms: np.ndarray, start: float) -> np.ndarray:
    """Apply the ``(p, q, u)`` transforms cumulatively to ``start`` and return every result."""
    count = transforms.shape[1]
    padded = np.pad(transforms, ((0, 0), (0, -count % SCAN_WIDTH)), constant_values=1)
    p, q, u = padded.reshape(3, -1, SCAN_WIDTH).transpose(0, 2, 1).copy()
    # Compose the transforms within all blocks at once, then recurse for each block's initial value.
    for i in range(1, SCAN_WIDTH):
        scale = 1 / (1 + u[i] * p[i - 1])
        p[i], q[i], u[i] = (
            (p[i] + q[i] * p[i - 1]) * scale,
            (p[i] * u[i - 1] + q[i] * q[i - 1]) * scale,
            (u[i - 1] + u[i] * q[i - 1]) * scale,
        )
    block_inputs = np.full(p.shape[1], start)
    if count > SCAN_WIDTH:
        block_inputs[1:] = _scan(np.stack([p[-1], q[-1], u[-1]]), start)[:-1]
    return ((p + q * block_inputs) / (1 + u * block_inputs)).T.ravel()[:count]
