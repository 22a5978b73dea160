"""A bidirectional LSTM with a linear-chain CRF on top (Lample et al., 2016), in NumPy.

Batches are time-major, with shape (sequence length, batch size). Tags use the BIO scheme: tag 0 is
outside any span, tag 2k + 1 begins a span of entity type k and tag 2k + 2 continues it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_FORBIDDEN_SCORE = -1e4
_CACHE_LINE_BYTES = 64


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so SIMD accesses do not cross cache lines."""
    num_bytes = np.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


class _LstmStep(NamedTuple):
    """Inputs, activations and state of one LSTM time step.

    ``admit``, ``keep`` and ``emit`` are the input, forget and output gates. ``offer`` is the
    candidate cell state and ``output`` is the hidden state.
    """

    inputs: np.ndarray
    admit: np.ndarray
    keep: np.ndarray
    emit: np.ndarray
    offer: np.ndarray
    cell: np.ndarray
    output: np.ndarray


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba) that updates the parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self.states = [(param, *np.zeros((2, *param.shape))) for param in parameters]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for (param, first_moment, second_moment), grad in zip(
            self.states, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class LstmCrf:
    """BiLSTM-CRF parameters. ``gates`` and ``readout`` hold one weight matrix per direction."""

    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        vocab_size: int,
        num_entity_types: int,
        hidden_dim: int = 12,
        embedding_dim: int = 8,
        steps: int = 600,
        batch_size: int = 32,
        learning_rate: float = 0.04,
        seed: int = 0,
    ) -> "LstmCrf":
        """Maximize the likelihood of the tags with Adam, decaying the learning rate at the end."""
        rng = np.random.default_rng(seed)
        tag_ids = np.arange(2 * num_entity_types + 1)
        is_allowed = (
            (tag_ids % 2 == 1)
            | (tag_ids == 0)
            | ((tag_ids[:, None] + 1) // 2 == tag_ids // 2)
        )
        gates = rng.normal(0, 0.25, (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1))
        gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.5
        initial_params = (
            rng.normal(0, 0.5, (vocab_size, embedding_dim)),
            gates,
            rng.normal(0, 0.25, (2, len(tag_ids), hidden_dim)),
            np.where(is_allowed, np.where(tag_ids == 0, 0, -1), _FORBIDDEN_SCORE),
        )
        parameters = [param.astype(np.float32) for param in initial_params]
        model = cls(*parameters)
        optimizer = _AdamOptimizer(parameters)
        for step in range(1, steps + 1):
            batch_indices = rng.integers(symbols.shape[1], size=batch_size)
            gradients = model.gradients(
                symbols[:, batch_indices], tags[:, batch_indices]
            )
            grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
            clipped_grads = [grad / max(grad_norm, batch_size) for grad in gradients]
            optimizer.step(
                clipped_grads, learning_rate * min(1, 3 * (1 - step / steps))
            )
        return model

    def _read(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        """Run the LSTM in both directions at once, yielding the activations of each time step."""
        hidden_dim = self.readout.shape[2]
        hidden = cell = np.zeros((2, hidden_dim, symbols.shape[1]), self.gates.dtype)
        bias_input = np.ones_like(cell[:, :1])
        for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
            embedded = self.embedding.take(step_symbols, axis=0).swapaxes(1, 2)
            inputs = np.concatenate([hidden, embedded, bias_input], axis=1)
            activations = self.gates @ inputs
            np.tanh(activations, out=activations)
            # A single tanh covers the gates and the candidate: (tanh(z) + 1) / 2 = sigmoid(2z).
            activations[:, : 3 * hidden_dim] += 1
            activations[:, : 3 * hidden_dim] *= 0.5
            in_gate, forget_gate, out_gate, candidate = activations.reshape(
                2, 4, hidden_dim, -1
            ).swapaxes(0, 1)
            cell = forget_gate * cell
            cell += in_gate * candidate
            hidden = np.tanh(cell)
            hidden *= out_gate
            yield _LstmStep(
                inputs, in_gate, forget_gate, out_gate, candidate, cell, hidden
            )

    def _emissions(
        self, steps: Iterable[_LstmStep], seq_len: int, batch_size: int
    ) -> np.ndarray:
        scores = np.zeros(
            (seq_len, len(self.transitions), batch_size), self.readout.dtype
        )
        for position, step in enumerate(steps):
            forward_scores, backward_scores = self.readout @ step.output
            scores[position] += forward_scores
            scores[-1 - position] += backward_scores
        return scores

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores, indexed by position, tag and sequence.

        This is the recurrence of ``_read`` without the activations saved for backpropagation. It
        runs over every character of a corpus, so it works in place, on buffers with one block per
        gate.
        """
        (seq_len, batch_size), hidden_dim, dtype = (
            symbols.shape,
            self.readout.shape[2],
            self.gates.dtype,
        )
        inputs, activations, cell = (
            _aligned_zeros((num_rows, 2, batch_size), dtype)
            for num_rows in (self.gates.shape[2], 4 * hidden_dim, hidden_dim)
        )
        hidden, embedded, inputs[-1] = inputs[:hidden_dim], inputs[hidden_dim:-1], 1
        in_gate, forget_gate, out_gate, candidate = np.split(activations, 4)
        # The gates and hidden state stay scaled by 2, so halve the weights to compensate.
        gates = self.gates.copy()
        readout = self.readout / 2
        gates[:, :, :hidden_dim] /= 2
        scores = _aligned_zeros((seq_len, len(self.transitions), batch_size), dtype)
        for position, step_symbols in enumerate(
            np.stack([symbols, symbols[::-1]], axis=1)
        ):
            embedded[...] = self.embedding.take(step_symbols, axis=0).transpose(2, 0, 1)
            np.matmul(gates, inputs.swapaxes(0, 1), out=activations.swapaxes(0, 1))
            np.tanh(activations, out=activations)
            activations[: 3 * hidden_dim] += 1
            candidate *= in_gate
            cell *= forget_gate
            cell += candidate
            cell *= 0.5
            np.tanh(cell, out=hidden)
            hidden *= out_gate
            forward_scores, backward_scores = readout @ hidden.swapaxes(0, 1)
            scores[position] += forward_scores
            scores[-1 - position] += backward_scores
        return scores

    def _expected_counts(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute tag marginals and expected transition counts by the forward-backward algorithm."""
        likelihood = np.exp(
            (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
        )
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        forward = likelihood.copy()
        backward = np.ones_like(likelihood)
        for step in range(len(forward)):
            if step:
                forward[step] *= exp_transitions.T @ forward[step - 1]
            normalizer = forward[step].sum(axis=0)
            forward[step] /= normalizer
            likelihood[step] /= normalizer
        for step in range(len(forward) - 1, 0, -1):
            backward[step - 1] = exp_transitions @ (likelihood[step] * backward[step])
        weighted_backward = (likelihood * backward)[1:].swapaxes(1, 2)
        return forward * backward, exp_transitions * (
            forward[:-1] @ weighted_backward
        ).sum(axis=0)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the summed negative log-likelihood, in parameter order."""
        (seq_len, batch_size), hidden_dim = symbols.shape, self.readout.shape[2]
        steps = list(self._read(symbols))
        d_emissions, d_transitions = self._expected_counts(
            self._emissions(steps, seq_len, batch_size)
        )
        d_emissions[np.arange(seq_len)[:, None], tags, np.arange(batch_size)] -= 1
        np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)

        inputs, in_gate, forget_gate, out_gate, candidate, cell, hidden = map(
            np.array, zip(*steps, strict=True)
        )
        d_emissions = np.stack(
            [d_emissions, d_emissions[::-1]], axis=1, dtype=cell.dtype
        )
        d_readout = (d_emissions @ hidden.swapaxes(2, 3)).sum(axis=0)
        d_outputs = self.readout.swapaxes(1, 2) @ d_emissions
        cell_update = in_gate * candidate
        cell_derivative = out_gate - hidden * np.tanh(cell)
        gate_derivatives = (
            2 * cell_update * (1 - in_gate),
            2 * (cell - cell_update) * (1 - forget_gate),
            2 * hidden * (1 - out_gate),
            in_gate - cell_update * candidate,
        )
        d_preactivations = np.concatenate(gate_derivatives, axis=2)
        d_inputs = np.empty_like(inputs)
        d_cell = d_recurrent = 0
        for step in reversed(range(seq_len)):
            d_hidden = d_outputs[step] + d_recurrent
            d_cell = d_cell + d_hidden * cell_derivative[step]
            d_preactivations[step] *= np.concatenate(
                (d_cell, d_cell, d_hidden, d_cell), axis=1
            )
            np.matmul(
                self.gates.swapaxes(1, 2), d_preactivations[step], out=d_inputs[step]
            )
            d_cell = d_cell * forget_gate[step]
            d_recurrent = d_inputs[step, :, :hidden_dim]
        d_gates = (d_preactivations @ inputs.swapaxes(2, 3)).sum(axis=0)
        d_embedded = (
            d_inputs[:, 0, hidden_dim:-1] + d_inputs[::-1, 1, hidden_dim:-1]
        ).swapaxes(0, 1)
        vocab_size = len(self.embedding)
        d_embedding = [
            np.bincount(symbols.ravel(), grad.ravel(), vocab_size)
            for grad in d_embedded
        ]
        return [np.transpose(d_embedding), d_gates, d_readout, d_transitions]

    def spans(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Run Viterbi decoding and yield spans as (sequence index, start, end, entity type, margin).

        The margin is how much higher the span scores than outside tags at the same positions.
        """
        trellis = self.emissions(symbols)
        transitions = self.transitions - self.transitions[0, 0]
        shape = (*transitions.shape, symbols.shape[1])
        tiled_transitions, candidates = (
            _aligned_zeros(shape, trellis.dtype) for _ in range(2)
        )
        tiled_transitions[...] = transitions[:, :, None]
        for step, scores in enumerate(trellis):
            scores -= scores[0].copy()
            if step:
                scores += np.add(
                    trellis[step - 1][:, None], tiled_transitions, out=candidates
                ).max(axis=0)

        # The all-outside path scores 0 here, so only sequences that score higher need backtracking.
        tagged = np.flatnonzero(trellis[-1].max(axis=0) > 0)
        trellis, tags = trellis[:, :, tagged], np.zeros(
            (len(trellis), len(tagged)), np.int64
        )
        tags[-1] = trellis[-1].argmax(axis=0)
        for step in range(len(trellis) - 1, 0, -1):
            tags[step - 1] = (trellis[step - 1] + transitions[:, tags[step]]).argmax(
                axis=0
            )
        margins = np.diff(
            np.take_along_axis(trellis, tags[:, None], 1)[:, 0], axis=0, prepend=0
        )
        for seq_index, path, margin in zip(
            tagged.tolist(), tags.T, margins.T, strict=True
        ):
            is_continuation = (path[1:] % 2 == 0) & ((path[1:] > 0) | (path[:-1] == 0))
            boundaries = (np.flatnonzero(~is_continuation) + 1).tolist()
            for start, end in pairwise([0, *boundaries, len(path)]):
                if path[start]:
                    entity_type = int(path[start] - 1) // 2
                    yield seq_index, start, end, entity_type, float(
                        margin[start : end + 1].sum()
                    )
