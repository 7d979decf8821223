"""Batched forward-backward algorithm for a linear-chain CRF.

Each token has a matrix of potentials from the previous tag to the current one. The forward and backward messages are
cumulative products of these matrices, computed by a parallel prefix scan in O(log n) vectorised steps. Sequences are
concatenated: the matrix of each first token has identical rows, so messages do not cross sequence boundaries.
"""

import numpy as np

# Clip log-potentials to this magnitude so that products do not underflow to zero.
_SCORE_LIMIT = 40.0


def pair_marginals(
    emissions: np.ndarray, transitions: np.ndarray, sequence_starts: np.ndarray
) -> np.ndarray:
    """Compute ``result[a, b, t]``, the probability that token ``t`` has tag ``b`` and the previous tag is ``a``.

    Tags are binary. ``emissions`` scores tag 1 against tag 0 for each token, and ``transitions`` is a 2 x 2 score
    matrix. ``sequence_starts`` indexes the first token of each sequence, which is scored as if it followed tag 0.
    """
    if not len(emissions):
        return np.zeros((2, 2, 0))
    potentials = np.repeat(
        np.exp(np.clip(transitions, -_SCORE_LIMIT, _SCORE_LIMIT))[:, :, None],
        len(emissions),
        axis=2,
    )
    potentials[:, 1] *= np.exp(np.clip(emissions, -_SCORE_LIMIT, _SCORE_LIMIT))
    potentials[1][:, sequence_starts] = potentials[0][:, sequence_starts]
    forward, backward = _forward_backward_messages(potentials)
    marginals = forward[:, None] * potentials * backward
    marginals /= marginals.sum(axis=(0, 1))
    marginals[0][:, sequence_starts] += marginals[1][:, sequence_starts]
    marginals[1][:, sequence_starts] = 0
    return marginals


def _forward_backward_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the incoming forward and backward messages for each matrix, up to a scale factor."""
    count = potentials.shape[2]
    if count == 1:
        return np.ones((2, 1)), np.ones((2, 1))
    if count % 2:
        potentials = np.concatenate([potentials, np.eye(2)[:, :, None]], axis=2)
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    products = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
    pair_forward, pair_backward = _forward_backward_messages(
        products / products.sum(axis=(0, 1))
    )

    forward, backward = np.empty((2, 2, potentials.shape[2]))
    forward[:, 0::2], backward[:, 1::2] = pair_forward, pair_backward
    forward[:, 1::2] = _normalise_messages(
        pair_forward[0] * left[0] + pair_forward[1] * left[1]
    )
    backward[:, 0::2] = _normalise_messages(
        right[:, 0] * pair_backward[0] + right[:, 1] * pair_backward[1]
    )
    return forward[:, :count], backward[:, :count]


def _normalise_messages(messages: np.ndarray) -> np.ndarray:
    return messages / (messages[0] + messages[1])
