"""A linear-chain conditional random field (CRF) that tags tokens as inside or outside a span.

With binary tags, two kinds of weights suffice: a tag sequence's score is the sum of its tagged
tokens' feature weights, plus a ``coupling`` (transition) weight for each adjacent tagged pair.
Features are hashed: the token, its prefixes of length three to seven and its suffix of length three.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chunkyard.llm.arrays import (
    GOLDEN_RATIO_64,
    LEADING_BYTE_MASKS,
    WordSpans,
    flatten_bytes,
    pack_leading_bytes,
    counts_to_offsets,
    split_words,
)

STEM_LENGTHS = range(3, 8)

# Weight vector layout: the hashed features, then the bias and the coupling.
_FEATURE_HASH_BITS = 22
BIAS = 1 << _FEATURE_HASH_BITS
COUPLING = (1 << _FEATURE_HASH_BITS) + 1

_BATCH_TOKENS = 20_000
_LEARNING_RATE = 0.7
_PRIOR_LOG_ODDS = -6.0


class Marginals(NamedTuple):
    """Probabilities that each token is tagged, and that both it and the previous token are."""

    tagged: np.ndarray
    with_previous: np.ndarray


class Tokenizer:
    """Case-insensitive tokenizer for alphanumeric runs, with offsets in code points."""

    @cached_property
    def _codes(self) -> np.ndarray:
        """Lookup table from Basic Multilingual Plane code points to bytes; separators map to 0."""
        lower = np.array(
            [ord(chr(code_point).lower()[0]) for code_point in range(0x10000)]
        )
        is_alnum = np.array(
            [chr(code_point).isalnum() for code_point in range(0x10000)]
        )
        return (np.where(lower < 0x100, lower, 0x80 + lower % 127) * is_alnum).astype(
            np.uint8
        )

    def __call__(self, texts: pa.Array) -> WordSpans:
        code_points = np.frombuffer(
            str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        codes = self._codes.take(code_points, mode="clip")
        return split_words(
            codes, counts_to_offsets(pc.utf8_length(texts).to_numpy()), codes != 0
        )


@dataclass(frozen=True)
class LinearChainCrf:
    """A fitted CRF stored as sparse ``weights`` at the indices in ``slots``; all others are 0."""

    slots: np.ndarray
    weights: np.ndarray

    @cached_property
    def _vector(self) -> np.ndarray:
        vector = _init_weights()
        vector[self.slots] = self.weights
        return vector

    def marginals(self, tokens: WordSpans) -> Marginals:
        """Compute the marginals of all tokens, treating each text as an independent chain."""
        return _infer(self._vector, extract_features(tokens), tokens.bounds)


def extract_features(tokens: WordSpans) -> np.ndarray:
    """Return hashed feature indices, with one row per feature type and one column per token."""
    lengths = tokens.ends - tokens.starts
    prefixes = pack_leading_bytes(tokens.data, tokens.starts, lengths)
    suffix_lengths = np.minimum(lengths, 3)
    features = [
        tokens.hashes(),
        pack_leading_bytes(tokens.data, tokens.ends - suffix_lengths, suffix_lengths),
    ]
    features += [prefixes & LEADING_BYTE_MASKS[length] for length in STEM_LENGTHS]
    feature_ids = np.empty((len(features), len(lengths)), np.int32)
    for i, values in enumerate(features):
        feature_ids[i] = (values ^ np.uint64(i << 56)) * GOLDEN_RATIO_64 >> np.uint64(
            64 - _FEATURE_HASH_BITS
        )
    return feature_ids


def forward_backward(
    scores: np.ndarray, coupling: float, bounds: np.ndarray
) -> Marginals:
    """Compute marginals for each chain ``bounds[i]:bounds[i + 1]`` from token emission scores."""
    odds = np.exp(np.clip(scores, -60, 60))
    transition_factor = np.exp(coupling)
    has_previous = np.ones(len(odds) + 1, bool)
    has_previous[bounds] = False
    forward_odds = odds * _forward_messages(odds, transition_factor, has_previous)
    posterior_odds = (
        forward_odds
        * _forward_messages(odds[::-1], transition_factor, has_previous[::-1])[::-1]
    )
    tag_probs = posterior_odds / (1 + posterior_odds)
    prev_odds = transition_factor * np.roll(forward_odds, 1) * has_previous[:-1]
    return Marginals(tag_probs, tag_probs * prev_odds / (1 + prev_odds))


def train(
    feature_ids: np.ndarray, tags: np.ndarray, bounds: np.ndarray, epochs: int
) -> np.ndarray:
    """Fit the weight vector with AdaGrad, maximizing the conditional likelihood of ``tags``."""
    weights = _init_weights()
    grad_sq_sums = np.full(COUPLING + 1, 0.1, np.float32)
    batch_bounds = np.unique(
        np.searchsorted(bounds, [*range(0, bounds[-1], _BATCH_TOKENS), bounds[-1]])
    )
    for start, end in list(pairwise(batch_bounds)) * epochs:
        chain_bounds = bounds[start : end + 1] - bounds[start]
        batch = slice(bounds[start], bounds[end])
        marginals = _infer(weights, feature_ids[:, batch], chain_bounds)
        errors = tags[batch] - marginals.tagged
        tagged_pairs = tags[batch] & np.roll(tags[batch], 1)
        tagged_pairs[chain_bounds[chain_bounds < len(tagged_pairs)]] = False

        # Tokens with negligible error update the bias but not their features, keeping the model sparse.
        error_indices = np.flatnonzero(np.abs(errors) > 0.01)
        active_ids, inverse = np.unique(
            feature_ids[:, batch][:, error_indices].ravel(), return_inverse=True
        )
        gradient = np.bincount(
            inverse, np.tile(errors[error_indices], len(feature_ids))
        )
        shared_gradient = [
            errors.sum(),
            tagged_pairs.sum() - marginals.with_previous.sum(),
        ]
        active_ids = np.append(active_ids, [BIAS, COUPLING])
        gradient = np.append(gradient, shared_gradient)
        grad_sq_sums[active_ids] += gradient**2
        weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[active_ids])
        )
    return weights


def _init_weights() -> np.ndarray:
    weights = np.zeros(COUPLING + 1, np.float32)
    weights[BIAS] = _PRIOR_LOG_ODDS
    return weights


def _infer(
    weights: np.ndarray, feature_ids: np.ndarray, bounds: np.ndarray
) -> Marginals:
    scores = weights[feature_ids].sum(axis=0, dtype=np.float64) + weights[BIAS]
    return forward_backward(scores, float(weights[COUPLING]), bounds)


def _forward_messages(
    odds: np.ndarray, transition_factor: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute the factor by which earlier tokens in the chain scale each token's odds.

    Applies the forward recursion to all tokens at once, then repeats it for the successors of those
    that changed. Influence decays within a few tokens, so this converges in a few iterations.
    """
    messages = np.ones(len(odds))
    pending = np.flatnonzero(has_previous)
    while len(pending):
        prev_odds = odds[pending - 1] * messages[pending - 1]
        updated = (1 + transition_factor * prev_odds) / (1 + prev_odds)
        changed = np.abs(updated - messages[pending]) > 1e-9 * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[has_previous[pending]]
    return messages
