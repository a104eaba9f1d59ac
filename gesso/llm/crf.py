"""Inference and training for a linear-chain conditional random field (CRF) with two tags, 0 and 1.

Sequences are concatenated into flat arrays. Forward-backward is a prefix scan over their 2 x 2
potentials, so it takes a logarithmic number of array operations regardless of sequence lengths.
"""

from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0


class ChainWeights(NamedTuple):
    """CRF weights. `features[f]` is the emission score of tag 1 for feature f; index 0 means no feature.

    `transitions[a, b]` is the transition score from tag a to tag b. Sequences start from an implicit tag 0.
    """

    features: np.ndarray
    transitions: np.ndarray


def pair_marginals(
    weights: ChainWeights, features: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return P(previous tag = a, tag = b) for token t at index [a, b, t]. `features[k, t]` is t's k-th feature."""
    potentials = np.repeat(
        np.exp(weights.transitions)[:, :, None], len(is_first), axis=2
    )
    potentials[:, 1] *= np.exp(
        np.clip(weights.features[features].sum(axis=0), -_MAX_SCORE, _MAX_SCORE)
    )
    # Identical rows make each sequence's first token independent of the previous sequence.
    potentials[1][:, is_first] = potentials[0][:, is_first]
    forward = _forward_messages(potentials)
    backward = _forward_messages(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    joint = forward[:, None] * potentials * backward
    joint[0][:, is_first] += joint[1][:, is_first]
    joint[1][:, is_first] = 0
    return joint / joint.sum(axis=(0, 1))


def tag_marginals(
    weights: ChainWeights, features: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return P(tag = 1) for each token."""
    return np.minimum(
        pair_marginals(weights, features, is_first)[:, 1].sum(axis=0), 1.0
    )


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute each token's normalized forward message: a uniform row vector times all preceding potentials."""
    n_tokens = potentials.shape[2]
    messages = np.full((2, n_tokens), 0.5)
    if n_tokens > 1:
        even = potentials[:, :, 0::2]
        odd = potentials[:, :, 1::2]
        paired = even[:, :, : n_tokens // 2]
        products = even.copy()
        products[:, :, : n_tokens // 2] = (
            paired[:, :1] * odd[0] + paired[:, 1:] * odd[1]
        )
        messages[:, 0::2] = even_messages = _forward_messages(
            products / products.sum(axis=(0, 1))
        )
        odd_messages = (
            even_messages[0, : n_tokens // 2] * paired[0]
            + even_messages[1, : n_tokens // 2] * paired[1]
        )
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


def fit_chain(
    features: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    l2: float = 0.05,
    n_iter: int = 100,
) -> ChainWeights:
    """Fit the CRF by maximizing the L2-regularized conditional log-likelihood with Rprop.

    Sequence s occurs `counts[s]` times; its t-th token has tag `tags[s, t]` and features `features[:, s, t]`.
    """
    seq_len = tags.shape[1]
    features, counts, flat_tags = (
        features.reshape(len(features), -1),
        np.repeat(counts, seq_len),
        tags.ravel(),
    )
    is_first = np.arange(tags.size) % seq_len == 0
    observed = np.zeros((2, 2, tags.size))
    observed[np.roll(flat_tags, 1) * ~is_first, flat_tags, np.arange(tags.size)] = 1

    params = np.zeros(4 + n_features + 1)
    weights = ChainWeights(params[4:], params[:4].reshape(2, 2))
    step_sizes = np.full(len(params), 0.2)
    prev_grad_sign = np.zeros(len(params))
    for _ in range(n_iter):
        residuals = (observed - pair_marginals(weights, features, is_first)) * counts
        token_grad = residuals[:, 1].sum(axis=0)
        feature_grad = sum(
            np.bincount(row, token_grad, n_features + 1) for row in features
        )
        transition_grad = residuals.sum(axis=2)
        # Fix the weights of transitions to tag 0 at zero, so a span scores the same mid-text as at the end.
        feature_grad[0] = transition_grad[:, 0] = 0
        grad_sign = np.sign(
            np.concatenate([transition_grad.ravel(), feature_grad]) - l2 * params
        )
        sign_product = grad_sign * prev_grad_sign
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        prev_grad_sign = grad_sign * (sign_product >= 0)
        params += step_sizes * prev_grad_sign
    return weights
