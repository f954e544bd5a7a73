"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated and delimited by offsets. With two labels, each message is a scalar (the
log-odds of label 1 versus label 0), which avoids overflow regardless of sequence length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

UNLABELLED = -1
# Log-odds large enough to clamp a position to its observed label regardless of its features.
_CLAMPED_LOG_ODDS = 100.0


def _iter_timesteps(offsets: np.ndarray, direction: int) -> Iterator[np.ndarray]:
    """Yield the positions of active sequences at each timestep after the first, in `direction`."""
    order = np.argsort(np.diff(offsets))
    lengths = np.diff(offsets)[order]
    starts = offsets[order] if direction > 0 else offsets[order + 1] - 1
    for step in range(1, lengths.max(initial=0)):
        yield starts[lengths.searchsorted(step, "right") :] + direction * step


def _pass_messages(
    emissions: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    direction: int,
    combine: np.ufunc,
) -> np.ndarray:
    """Compute each position's log-odds with a sum-product or max-product pass in one direction."""
    log_odds = emissions.copy()
    for positions in _iter_timesteps(offsets, direction):
        previous = log_odds[positions - direction]
        positive_score = combine(transitions[0, 1], previous + transitions[1, 1])
        log_odds[positions] += positive_score - combine(
            transitions[0, 0], previous + transitions[1, 0]
        )
    return log_odds


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
):
    forward = _pass_messages(emissions, transitions, offsets, 1, np.logaddexp)
    backward = _pass_messages(emissions, transitions.T, offsets, -1, np.logaddexp)
    return forward, backward, 0.5 + 0.5 * np.tanh((forward + backward - emissions) / 2)


def _log_partition(emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray):
    """Return the log partition function and its gradients for emissions and transitions."""
    forward, backward, marginals = _forward_backward(emissions, transitions, offsets)
    is_last = np.zeros(len(emissions), bool)
    is_last[offsets[1:] - 1] = True
    alpha = forward[~is_last]
    beta = backward[np.roll(~is_last, 1)]
    log_z = np.logaddexp(transitions[0, 0], alpha + transitions[1, 0]).sum()
    log_z += np.logaddexp(0, forward[is_last]).sum()
    pair_scores = transitions.reshape(4, 1) + np.stack(
        [np.zeros_like(alpha), beta, alpha, alpha + beta]
    )
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    return log_z, marginals, (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)


def _minimise_bfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 80
) -> np.ndarray:
    """Run BFGS with a backtracking line search. `objective` returns a loss and its gradient."""
    identity = np.eye(len(params))
    loss, gradient = objective(params)
    inverse_hessian = identity / max(1.0, np.sqrt(np.linalg.norm(gradient)))
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
            if np.abs(step).max() < 1e-9:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-5 * loss:
            break
        if (curvature := step @ grad_delta) > 1e-12:
            factor = identity - np.outer(step, grad_delta) / curvature
            inverse_hessian = (
                factor @ inverse_hessian @ factor.T + np.outer(step, step) / curvature
            )
    return params


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF. `weights` map features to label 1 log-odds; `moves[a, b]` scores a -> b."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 0.1,
    ) -> Self:
        """Maximise the L2-regularised log-likelihood, marginalising over `UNLABELLED` positions."""
        clamp_bias = np.select(
            [labels == 1, labels == 0], [_CLAMPED_LOG_ODDS, -_CLAMPED_LOG_ODDS], 0.0
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = features @ params[4:]
            transitions = params[:4].reshape(2, 2)
            unclamped = _log_partition(emissions, transitions, offsets)
            clamped = _log_partition(emissions + clamp_bias, transitions, offsets)
            loss, grad_emissions, grad_transitions = (
                a - b for a, b in zip(unclamped, clamped)
            )
            loss += (
                _CLAMPED_LOG_ODDS * np.count_nonzero(labels == 1)
                + l2_penalty / 2 * params @ params
            )
            return (
                loss,
                np.concatenate([grad_transitions, grad_emissions @ features])
                + l2_penalty * params,
            )

        params = np.zeros(4 + features.shape[1])
        if len(labels):
            params = _minimise_bfgs(objective, params)
        return cls(params[4:], params[:4].reshape(2, 2))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each position's probability of label 1 using the forward-backward algorithm."""
        return _forward_backward(features @ self.weights, self.moves, offsets)[2]

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the most likely labelling of each sequence, choosing label 1 on ties."""
        log_odds = _pass_messages(
            features @ self.weights, self.moves, offsets, 1, np.maximum
        )
        labels = (log_odds >= 0).astype(np.int64)
        transition_diff = self.moves[1] - self.moves[0]
        for positions in _iter_timesteps(offsets, -1):
            labels[positions] = (
                log_odds[positions] + transition_diff[labels[positions + 1]] >= 0
            )
        return labels
