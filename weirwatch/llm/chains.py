"""A binary linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 200.0
_LBFGS_HISTORY_SIZE = 10


class Posterior(NamedTuple):
    """Per-item marginal probabilities of label 1, expected transition counts, and log Z."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> Posterior:
    """Run exact inference on sequences whose start positions are marked by ``is_first``.

    A labelling scores ``log_odds[i]`` for each item ``i`` labelled 1, plus ``transitions[s, t]``
    for each transition from label ``s`` to label ``t`` within a sequence.
    """
    shift = np.maximum(log_odds, 0)
    emissions = np.exp(np.maximum(np.stack([-shift, log_odds - shift]), -_MAX_LOG_ODDS))
    potentials = np.where(is_first, 1.0, np.exp(transitions)[:, :, None]) * emissions
    max_length = np.diff(np.flatnonzero(is_first), append=len(is_first)).max(initial=0)

    forward = _compute_messages(potentials, max_length)
    backward = _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1], max_length)[
        :, ::-1
    ]
    forward_scores = forward[:, None] * potentials
    pairs = forward_scores * backward
    pairs /= pairs.sum(axis=(0, 1))
    log_partition = np.log(forward_scores.sum(axis=(0, 1))).sum() + shift.sum()
    return Posterior(
        pairs[:, 1].sum(axis=0), pairs[:, :, ~is_first].sum(axis=2), log_partition
    )


def _compute_messages(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the normalised incoming message for each 2 x 2 matrix in ``potentials``.

    The prefix scan doubles its stride on each pass, so a million-item sequence takes twenty passes.
    Each sequence's first matrix has rank one, so messages do not leak across sequence boundaries.
    """
    products, stride = potentials.copy(), 1
    while stride < max_length:
        combined = np.einsum(
            "abn,bcn->acn", products[:, :, :-stride], products[:, :, stride:]
        )
        products[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    messages = np.ones(potentials.shape[1:])
    messages[:, 1:] = products[:, :, :-1].sum(axis=0)
    return messages / messages.sum(axis=0)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    The objective must be strictly convex and return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        if -(gradient @ step) <= tolerance * max(abs(value), 1.0):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
