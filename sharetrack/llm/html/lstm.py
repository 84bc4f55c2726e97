"""A NumPy bidirectional LSTM for binary sequence labelling.

Variable-length sequences are concatenated row-wise into one matrix and processed together, longest
first, so no padding or truncation is needed. Array operations are vectorised over both directions.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from sharetrack.llm.workers import lengths_to_offsets, concat_ranges


class Batch(NamedTuple):
    """A training batch: concatenated input rows, one label per row, and the sequence lengths."""

    inputs: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _build_timestep_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the row order for each direction and the slice of that order for each timestep."""
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    seq_indices = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    seq_offsets = lengths_to_offsets(lengths)
    order = np.array(
        [
            seq_offsets[seq_indices] + timesteps,
            seq_offsets[seq_indices + 1] - 1 - timesteps,
        ]
    )
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    return order, list(map(slice, step_offsets, step_offsets[1:]))


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a linear output layer over all three."""

    def __init__(
        self, n_inputs: int, n_dense: int = 32, n_hidden: int = 16, seed: int = 0
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self._n_hidden = n_hidden
        self.weights = {
            "dense": init_weights(n_inputs, n_dense),
            "dense_bias": np.zeros(n_dense, np.float32),
            # The last axis concatenates the input, forget and output gates and the cell candidate.
            "gates": init_weights(2, n_dense, 4 * n_hidden),
            "recurrent": init_weights(2, n_hidden, 4 * n_hidden),
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), n_hidden), (2, 1, 1)
            ),
            "score": init_weights(n_dense + 2 * n_hidden, 1)[:, 0],
            "score_bias": np.zeros(1, np.float32),
        }

    def scores(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each row."""
        return self._forward(inputs, *_build_timestep_schedule(lengths))[0]

    def _forward(
        self,
        inputs: np.ndarray,
        order: np.ndarray,
        steps: list[slice],
        cache: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and output layer inputs. Append per-step activations to `cache` if given."""
        w, n = self.weights, self._n_hidden
        dense = np.tanh(inputs @ w["dense"] + w["dense_bias"])
        input_proj = dense[order] @ w["gates"] + w["gate_bias"]
        outputs = np.empty((2, len(inputs), n), dense.dtype)
        hidden = cell = np.zeros((2, steps[0].stop if steps else 0, n), dense.dtype)
        for step in steps:
            hidden = hidden[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            preact = input_proj[:, step] + hidden @ w["recurrent"]
            gates = _sigmoid(preact[..., : 3 * n])
            candidate = np.tanh(preact[..., 3 * n :])
            new_cell = gates[..., :n] * candidate + gates[..., n : 2 * n] * cell
            cell_tanh = np.tanh(new_cell)
            if cache is not None:
                cache.append((hidden, cell, gates, candidate, cell_tanh))
            outputs[:, step] = hidden = gates[..., 2 * n :] * cell_tanh
            cell = new_cell
        ordered_outputs = np.take_along_axis(
            outputs, np.argsort(order)[..., None], axis=1
        )
        features = np.concatenate([*ordered_outputs, dense], axis=1)
        return features @ w["score"] + w["score_bias"], features

    def gradients(self, batch: Batch) -> dict[str, np.ndarray]:
        """Return the gradients of the batch's mean cross-entropy loss with respect to `weights`."""
        w, n, cache = self.weights, self._n_hidden, []
        order, steps = _build_timestep_schedule(batch.lengths)
        logits, features = self._forward(batch.inputs, order, steps, cache)
        d_logits = (_sigmoid(logits) - batch.labels) / len(logits)
        d_outputs = d_logits[order][..., None] * w["score"][: 2 * n].reshape(2, 1, n)

        d_preact = np.empty((2, len(logits), 4 * n), logits.dtype)
        d_hidden, d_cell = np.zeros((2, 2, steps[0].stop, n), logits.dtype)
        for step, (_, cell, gates, candidate, cell_tanh) in zip(
            steps[::-1], cache[::-1]
        ):
            active = np.s_[:, : step.stop - step.start]
            d_out = d_outputs[:, step] + d_hidden[active]
            d_new_cell = d_cell[active] + d_out * gates[..., 2 * n :] * (
                1 - cell_tanh * cell_tanh
            )
            d_gates = np.concatenate(
                [d_new_cell * candidate, d_new_cell * cell, d_out * cell_tanh], axis=2
            )
            d_preact[:, step, : 3 * n] = d_gates * gates * (1 - gates)
            d_preact[:, step, 3 * n :] = (
                d_new_cell * gates[..., :n] * (1 - candidate * candidate)
            )
            d_hidden[active] = d_preact[:, step] @ w["recurrent"].mT
            d_cell[active] = d_new_cell * gates[..., n : 2 * n]

        dense = features[:, 2 * n :]
        d_dense = np.outer(d_logits, w["score"][2 * n :])
        for rows, d_lstm_inputs in zip(order, d_preact @ w["gates"].mT):
            d_dense[rows] += d_lstm_inputs
        d_dense *= 1 - dense * dense
        return {
            "dense": batch.inputs.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "gates": dense[order].mT @ d_preact,
            "recurrent": np.concatenate([entry[0] for entry in cache], axis=1).mT
            @ d_preact,
            "gate_bias": d_preact.sum(axis=1, keepdims=True),
            "score": d_logits @ features,
            "score_bias": d_logits.sum(keepdims=True),
        }

    def fit(
        self, batches: Iterable[Batch], n_steps: int, learning_rate: float = 0.02
    ) -> None:
        """Train with Adam for `n_steps` batches, decaying the learning rate linearly towards zero."""
        first_moments = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(weights) for name, weights in self.weights.items()
        }
        for step, batch in zip(range(1, n_steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - step / (n_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (
                    gradient * gradient - second_moments[name]
                )
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
