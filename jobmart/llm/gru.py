"""A bidirectional GRU (Cho et al.) that classifies every byte of a window.

Windows are the columns of an integer array, padded with `PADDING`. Both directions are computed in
the same vectorized operations, with the backward direction reading the windows in reverse.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257
_GATES = _UPDATE, _RESET, _CANDIDATE = range(3)


class _StepActivations(NamedTuple):
    """Activations for one time step, each of shape (direction, window, unit)."""

    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


class ByteTagger(NamedTuple):
    """The network's weights, or a gradient of the same shape."""

    inputs: np.ndarray  # (gate, direction and symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def untrained(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> "ByteTagger":
        """Initialize random weights, biasing the update gates so that units cover a range of time scales."""
        inputs = rng.normal(0, 0.3, (len(_GATES), 2 * _VOCAB_SIZE, units))
        inputs[_UPDATE] += np.linspace(-1.5, 1, units)
        # Padding saturates the update gate at zero, so it never changes the state and gets no gradient.
        inputs[_UPDATE, PADDING::_VOCAB_SIZE] = -1e4
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (len(_GATES), 2, units, units))
        weights = (
            inputs,
            recurrent,
            rng.normal(0, 0.3, (2, num_classes, units)),
            np.zeros((num_classes, 1)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with zeros at padded positions."""
        return self._read_out(windows, self._steps(windows))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteTagger":
        """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time."""
        steps = list(self._steps(windows))
        is_byte = windows != PADDING
        grad_logits = self._read_out(windows, iter(steps))
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_direction_logits.swapaxes(2, 3) @ self.outputs

        # Vectorize the local derivatives over all positions to minimize work in the backward loop.
        prev_state, update, reset, hidden_proj, candidate, next_state = map(
            np.stack, zip(*steps)
        )
        grad_candidate = update * (1 - candidate**2)
        grad_update = (candidate - prev_state) * 2 * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_hidden_proj = np.stack(
            [grad_update, grad_reset, grad_candidate * reset], axis=1
        )
        recurrent_transposed = self.recurrent.swapaxes(2, 3).copy()
        grad_carry = 0
        for position in reversed(range(len(steps))):
            grad_state = grad_from_outputs[position] + grad_carry
            grad_hidden_proj[position] *= grad_state
            grad_candidate[position] *= grad_state
            grad_carry = grad_state * (1 - update[position]) + (
                grad_hidden_proj[position] @ recurrent_transposed
            ).sum(axis=0)

        units = self.inputs.shape[2]
        flat_indices = (
            _input_indices(windows)[..., None] * units + np.arange(units)
        ).ravel()
        grad_gates = (
            grad_hidden_proj[:, _UPDATE],
            grad_hidden_proj[:, _RESET],
            grad_candidate,
        )
        grad_inputs = np.stack(
            [
                np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
                for grad in grad_gates
            ]
        )
        grad_recurrent = (prev_state.swapaxes(2, 3)[:, None] @ grad_hidden_proj).sum(
            axis=0
        )
        grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
        return ByteTagger(
            grad_inputs.reshape(self.inputs.shape),
            grad_recurrent,
            (grad_direction_logits @ next_state).sum(axis=0),
            grad_bias,
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_StepActivations]:
        state = np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)
        for symbols in _input_indices(windows):
            gates = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid in place as (1 + tanh) / 2, which is much faster.
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= gates[_UPDATE]
            next_state += state
            yield _StepActivations(
                state,
                gates[_UPDATE],
                gates[_RESET],
                hidden_proj[_CANDIDATE],
                candidate,
                next_state,
            )
            state = next_state

    def _read_out(
        self, windows: np.ndarray, steps: Iterator[_StepActivations]
    ) -> np.ndarray:
        direction_logits = np.stack(
            [self.outputs @ step.after.swapaxes(1, 2) for step in steps]
        )
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            (windows != PADDING)[:, None] / exp_logits.sum(axis=1, keepdims=True)
        )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, of shape (position, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1, dtype=np.intp)
