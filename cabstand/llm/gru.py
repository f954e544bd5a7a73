"""A bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

Both directions are computed in the same array operations: axis `d` below is the direction, and the
second direction reads each window in reverse. Gates use (1 + tanh(x)) / 2, which is equivalent to
sigmoid(2x).
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Padding token. Its update gate is saturated at 1, so the hidden state passes through unchanged.
PADDING = 256
_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """GRU model weights. Input windows are an integer array of shape (position, window)."""

    inputs: np.ndarray  # (gate, d * token, unit)
    recurrent: np.ndarray  # (gate, d, unit, unit)
    output: np.ndarray  # (d, label, unit)
    bias: np.ndarray  # (label, 1)

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Self:
        """Create a model with small random weights."""
        shapes = (
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, num_labels, hidden_size),
            (num_labels, 1),
        )
        model = cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))
        model.inputs[_UPDATE, PADDING::_VOCAB_SIZE] = 1e4
        return model

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window), with zeros at padding."""
        return self._label(self._states(_stack_bidirectional(windows)), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Compute gradients of mean per-position cross-entropy by backpropagation through time."""
        token_ids = _stack_bidirectional(windows)
        cache = []
        states = self._states(token_ids, cache)
        grad_logits = self._label(states, windows)
        grad_logits[:, labels, np.arange(len(labels))] -= windows != PADDING
        grad_logits /= np.count_nonzero(windows != PADDING)
        grad_directional = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_output = grad_directional.swapaxes(2, 3) @ self.output

        grad_inputs = np.empty((3, *states[1:].shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (update, reset, candidate), hidden_proj = cache[step]
            grad_state += grad_from_output[step]
            grad_gates = grad_inputs[:, step]
            grad_gates[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_state * (states[step] - candidate) * 2 * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[step].swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            token_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        grad_embeddings = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_inputs
        ]
        grad_output = (grad_directional @ states[1:]).sum(axis=0)
        grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
        grad_embeddings = np.reshape(grad_embeddings, self.inputs.shape)
        return type(self)(grad_embeddings, grad_recurrent, grad_output, grad_bias)

    def train(
        self,
        next_batch: Callable[[], tuple],
        num_steps: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Update the weights in place using Adam with linear learning rate decay."""
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(*next_batch())
            for weights, gradient, m, v in zip(
                self, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v) + 1e-7)

    def _states(self, token_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape (1 + position, d, window, unit), starting with zeros.

        If `cache` is given, append each step's gate activations to it for backpropagation.
        """
        num_steps, _, batch_size = token_ids.shape
        states = np.zeros(
            (num_steps + 1, 2, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        for step in range(num_steps):
            prev_state = states[step]
            next_state = states[step + 1]
            gates = self.inputs.take(token_ids[step], axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[_CANDIDATE]))
        return states

    def _label(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        directional_logits = self.output @ states[1:].swapaxes(2, 3)
        scores = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)


def extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract byte spans into a (position, window) array, padded to the longest span."""
    positions = np.arange(lengths.max())[:, None]
    window_bytes = data.take(starts + positions, mode="clip")
    return np.where(positions < lengths, window_bytes, np.int16(PADDING))
