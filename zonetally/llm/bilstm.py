"""A bidirectional LSTM in NumPy for binary sequence labeling.

Sequences are concatenated: sequence ``i`` is ``inputs[offsets[i] : offsets[i + 1]]``. Each timestep
advances all active sequences in both directions, so no padding or truncation is needed.
"""

from itertools import pairwise
from typing import Self

import numpy as np

from zonetally.llm.texts import lengths_to_offsets, owners, concat_ranges

_BATCH_SIZE = 32


class BiLSTM:
    """A dense embedding layer, one LSTM per direction, and a linear output layer over all three."""

    def __init__(self, n_inputs: int, width: int = 24, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._width = width
        shapes = {
            "embed": (n_inputs, width),
            "enter": (2, width, 4 * width),
            "recur": (2, width, 4 * width),
            "read": (3, width, 1),
        }
        self.weights = {
            name: self._random.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. The forget bias starts high to retain cell state.
        self.weights["bias"] = np.tile(
            np.repeat(np.float32([0, 2, 0, 0]), width), (2, 1, 1)
        )

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(inputs, offsets)[0]

    def fit(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int
    ) -> Self:
        """Minimize the log loss with AdamW, sampling a random mini-batch of sequences at each step."""
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = self._random.integers(len(offsets) - 1, size=_BATCH_SIZE)
            lengths = np.diff(offsets)[batch_indices]
            rows = concat_ranges(offsets[batch_indices], lengths)
            learning_rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            grads = self.gradients(
                inputs[rows], lengths_to_offsets(lengths), labels[rows]
            )
            for name, grad in grads.items():
                exp_avg, exp_avg_sq = moments[name]
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
                update = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-7)
                )
                self.weights[name] -= learning_rate * (
                    update + 0.05 * self.weights[name]
                )
        return self

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradients of the mean log loss by backpropagation through time."""
        weights, width = self.weights, self._width
        logits, embedded, order, timesteps, gates, cells, hidden = self._forward(
            inputs, offsets
        )
        d_logits = ((np.tanh(logits / 2) + 1) / 2 - labels)[:, None] / len(labels)
        d_logits = d_logits.astype(logits.dtype)
        d_hidden = d_logits[order] * weights["read"][:2].mT
        d_cells = np.zeros_like(cells)
        d_gates = np.empty_like(gates)
        prev_cells = np.zeros_like(cells)
        prev_hidden = np.zeros_like(hidden)
        for curr, prev in timesteps[1:]:
            prev_cells[:, curr], prev_hidden[:, curr] = cells[:, prev], hidden[:, prev]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_hidden_d_cell = output_gate * (1 - tanh_cells**2)
        local_grads = np.concatenate(
            [candidate, prev_cells, tanh_cells, input_gate], axis=2
        )
        local_grads[..., : 3 * width] *= gates[..., : 3 * width] * (
            1 - gates[..., : 3 * width]
        )
        local_grads[..., 3 * width :] *= 1 - candidate**2
        for curr, prev in reversed(timesteps):
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * d_hidden_d_cell[:, curr]
            upstream_grads = np.concatenate(
                [d_cell, d_cell, d_hidden[:, curr], d_cell], axis=2
            )
            d_gates[:, curr] = upstream_grads * local_grads[:, curr]
            if prev:
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_hidden[:, prev] += d_gates[:, curr] @ weights["recur"].mT
        d_embedded = d_logits * weights["read"][2].T
        for rows, grad in zip(order, d_gates @ weights["enter"].mT):
            d_embedded[rows] += grad
        return {
            "embed": inputs.T @ (d_embedded * (1 - embedded**2)),
            "enter": embedded[order].mT @ d_gates,
            "recur": prev_hidden.mT @ d_gates,
            "read": np.stack([*(hidden.mT @ d_logits[order]), embedded.T @ d_logits]),
            "bias": d_gates.sum(axis=1, keepdims=True),
        }

    def _forward(self, inputs: np.ndarray, offsets: np.ndarray) -> tuple:
        weights, width = self.weights, self._width
        order, timesteps = _pack_by_timestep(offsets)
        embedded = np.tanh(inputs @ weights["embed"])
        gates = embedded[order] @ weights["enter"] + weights["bias"]
        cells, hidden = np.empty((2, 2, len(inputs), width), gates.dtype)
        for curr, prev in timesteps:
            step_gates = gates[:, curr]
            if prev:
                step_gates += hidden[:, prev] @ weights["recur"]
            step_gates[..., : 3 * width] = (
                np.tanh(step_gates[..., : 3 * width] / 2) + 1
            ) / 2
            step_gates[..., 3 * width :] = np.tanh(step_gates[..., 3 * width :])
            cells[:, curr] = step_gates[..., :width] * step_gates[..., 3 * width :]
            if prev:
                cells[:, curr] += step_gates[..., width : 2 * width] * cells[:, prev]
            hidden[:, curr] = step_gates[..., 2 * width : 3 * width] * np.tanh(
                cells[:, curr]
            )
        logits = embedded @ weights["read"][2]
        for rows, direction_logits in zip(order, hidden @ weights["read"][:2]):
            logits[rows] += direction_logits
        return logits[:, 0], embedded, order, timesteps, gates, cells, hidden


def _pack_by_timestep(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the time-major row order for each direction, and each timestep's slice of that order.

    Sequences are sorted longest first, so those active at a timestep are a prefix of those active
    at the previous one. Each slice is paired with the slice of that prefix.
    """
    sequence_ids = owners(offsets)
    time_index = np.arange(offsets[-1]) - offsets[sequence_ids]
    forward_order = np.lexsort((-np.diff(offsets)[sequence_ids], time_index))
    backward_order = (offsets[sequence_ids + 1] - 1 - time_index)[forward_order]
    timesteps, prev_start = [], None
    for start, end in pairwise(lengths_to_offsets(np.bincount(time_index)).tolist()):
        prev_slice = slice(prev_start, prev_start + end - start) if start else None
        timesteps.append((slice(start, end), prev_slice))
        prev_start = start
    return np.stack([forward_order, backward_order]), timesteps
