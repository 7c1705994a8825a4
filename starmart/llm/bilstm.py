"""A bidirectional LSTM that outputs one logit per sequence item, with backpropagation through time.

Sequences are concatenated and indexed by offsets, without padding. Both directions of all sequences are processed
together, longest sequence first, so each time step is one matrix multiplication over the active sequences.
"""

from itertools import pairwise

import numpy as np

from starmart.llm.learning import Weights, sigmoid
from starmart.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)


def init_weights(
    n_inputs: int, n_embedded: int, n_hidden: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights with a positive forget-gate bias. Gate order is input, forget, output, candidate."""
    return {
        "embed": rng.normal(0, n_inputs**-0.5, (n_inputs, n_embedded)),
        "embed_bias": np.zeros(n_embedded),
        "input": rng.normal(0, n_embedded**-0.5, (2, n_embedded, 4 * n_hidden)),
        "recurrent": rng.normal(0, n_hidden**-0.5, (2, n_hidden, 4 * n_hidden)),
        "gate_bias": np.tile(np.repeat([0.0, 2.0, 0.0, 0.0], n_hidden), (2, 1, 1)),
        "from_hidden": np.zeros((2, n_hidden, 1)),
        "from_embedded": np.zeros(n_embedded),
        "bias": np.zeros(1),
    }


class ForwardPass:
    """A forward pass over a batch of sequences. Holds the `logits` and the activations for backpropagation."""

    def __init__(self, weights: Weights, inputs: np.ndarray, offsets: np.ndarray):
        self._weights, self._inputs = weights, inputs
        self._schedule(offsets)
        n_hidden = weights["recurrent"].shape[1]
        self._embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        self._gates = (
            self._embedded[self._items] @ weights["input"] + weights["gate_bias"]
        )
        # The extra last slot stays zero and serves as the initial state of every sequence.
        self._hidden, self._cells = np.zeros((2, 2, len(inputs) + 1, n_hidden))
        for step in self._steps:
            prev = self._previous[step]
            gates = self._gates[:, step]
            gates += self._hidden[:, prev] @ weights["recurrent"]
            gates[..., :-n_hidden], gates[..., -n_hidden:] = sigmoid(
                gates[..., :-n_hidden]
            ), np.tanh(gates[..., -n_hidden:])
            input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
            self._cells[:, step] = (
                forget_gate * self._cells[:, prev] + input_gate * candidate
            )
            self._hidden[:, step] = output_gate * np.tanh(self._cells[:, step])
        direction_logits = self._hidden[:, :-1] @ weights["from_hidden"]
        context_logits = np.bincount(
            self._items.ravel(), direction_logits.ravel(), len(inputs)
        )
        self.logits = (
            context_logits + self._embedded @ weights["from_embedded"] + weights["bias"]
        )

    def _schedule(self, offsets: np.ndarray) -> None:
        """Pack sequences in time-major order, recording each slot's input item per direction and its previous slot."""
        lengths = np.diff(offsets)
        seq_ids = offsets_to_row_indices(offsets)
        timesteps = concat_ranges(0, lengths)
        order = np.lexsort((seq_ids, -lengths[seq_ids], timesteps))
        self._items = np.stack([order, (offsets[seq_ids + 1] - 1 - timesteps)[order]])
        batch_sizes = np.bincount(timesteps)
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]
        self._previous = np.where(
            timesteps[order] > 0,
            np.arange(len(timesteps)) - batch_sizes[timesteps[order] - 1],
            -1,
        )

    def gradients(self, d_logits: np.ndarray) -> Weights:
        """Backpropagate the loss gradient from the logits and return the gradient for each weight."""
        weights = self._weights
        d_slot_logits = d_logits[self._items][..., None]
        d_hidden, d_cells = np.zeros((2, *self._hidden.shape))
        d_hidden[:, :-1] = d_slot_logits @ weights["from_hidden"].mT
        d_gates = np.zeros_like(self._gates)
        for step in reversed(self._steps):
            prev = self._previous[step]
            tanh_cell = np.tanh(self._cells[:, step])
            input_gate, forget_gate, output_gate, candidate = np.split(
                self._gates[:, step], 4, axis=2
            )
            d_cell = d_cells[:, step] + d_hidden[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * self._cells[:, prev] * forget_gate * (1 - forget_gate),
                d_hidden[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_gates[:, step] = np.concatenate(gate_grads, axis=2)
            d_hidden[:, prev] += d_gates[:, step] @ weights["recurrent"].mT
            d_cells[:, prev] = d_cell * forget_gate
        d_embedded = np.outer(d_logits, weights["from_embedded"])
        for item_indices, direction_grad in zip(
            self._items, d_gates @ weights["input"].mT
        ):
            d_embedded[item_indices] += direction_grad
        d_embedded *= 1 - self._embedded**2
        return {
            "embed": self._inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": self._embedded[self._items].mT @ d_gates,
            "recurrent": self._hidden[:, self._previous].mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_hidden": self._hidden[:, :-1].mT @ d_slot_logits,
            "from_embedded": self._embedded.T @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }
