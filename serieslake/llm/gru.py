"""A gated recurrent unit (GRU) language model with a class-factored output softmax.

The cell follows Cho et al. (2014). As in Mikolov et al., "Extensions of Recurrent Neural Network
Language Model" (2011), P(symbol) = P(class) * P(symbol | class), so each step computes about
2 * sqrt(vocabulary size) logits. Classes are contiguous ranges of symbol ids. Hidden states are
column vectors: a batch has one row per hidden unit and one column per text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-text symbol. As an input, it resets the hidden state and starts the next text.
END = 0

_TEXTS_AT_ONCE = 512
_OUTPUTS_AT_ONCE = 16384
_ROWS_IN_CACHE = 768
# Up to this logit, exponentials and their sums fit in float32 without subtracting the maximum.
_SAFE_LOGIT = 70
_ADAM_DECAYS = 0.9, 0.99


class GruWeights(NamedTuple):
    """Views into a flat parameter array. Gates are stacked as reset, update and candidate."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


@dataclass(frozen=True)
class GruNetwork:
    """The network architecture. Each class spans the symbols between consecutive `class_bounds`."""

    class_bounds: np.ndarray
    embedding_size: int
    state_size: int

    def initial(self, priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random parameters so the untrained model predicts the given symbol priors."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        weights = self.weights(parameters)
        for matrix in (weights.embeddings, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        weights.symbol_bias[:, 0] = np.log(priors)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(priors, self.class_bounds[:-1])
        )
        return parameters

    def weights(self, parameters: np.ndarray) -> GruWeights:
        """Return the weight matrices as views into the flat parameter array."""
        shapes = self._shapes()
        parts = np.split(
            parameters, np.cumsum([rows * columns for rows, columns in shapes])
        )
        return GruWeights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def train(
        self,
        parameters: np.ndarray,
        symbols: np.ndarray,
        window: int,
        lr_schedule: np.ndarray,
    ) -> np.ndarray:
        """Train on concatenated texts, taking at most one Adam step per scheduled learning rate.

        The symbols are split into enough parallel sequences to cover them all. Backpropagation
        through time is truncated: hidden states carry over between windows, but gradients do not.
        """
        batch_size = -(-len(symbols) // (window * len(lr_schedule)))
        seq_len = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, seq_len)).T
            for stream in (np.roll(symbols, 1), symbols)
        )
        parameters = parameters.copy()
        state = np.zeros((self.state_size, batch_size), np.float32)
        first_moment, second_moment = np.zeros((2, len(parameters)), np.float32)
        for step, (start, lr) in enumerate(
            zip(range(0, seq_len, window), lr_schedule), start=1
        ):
            span = slice(start, start + window)
            gradient, state = self.gradient(
                parameters, inputs[span], targets[span], state
            )
            first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_DECAYS[1]) * (
                gradient * gradient - second_moment
            )
            step_size = float(lr) * (1 - _ADAM_DECAYS[1] ** step) ** 0.5
            step_size /= 1 - _ADAM_DECAYS[0] ** step
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
        return parameters

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a (time, batch) window, and the final state."""
        gradient = np.zeros_like(parameters)
        weights = self.weights(parameters)
        grads = self.weights(gradient)
        size = self.state_size
        embedded = weights.embeddings.take(inputs, 0)
        state_mask = (inputs != END).astype(parameters.dtype, order="C")
        tape = []
        states = np.empty((*inputs.shape, size), parameters.dtype)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            state, activations = self._step(weights, embedded[step], prev_state)
            tape.append((prev_state, *activations))
            states[step] = state.T
        d_states = self._output_errors(
            weights, grads, states.reshape(-1, size), targets.ravel()
        )

        d_states = d_states.reshape(states.shape)
        d_recurrent = 0
        d_embedded = np.empty_like(embedded)
        batch_ones = np.ones_like(state_mask[0])
        d_gates = np.empty((3 * size, len(batch_ones)), parameters.dtype)
        d_reset, d_update, d_candidate = np.split(d_gates, 3)
        for step in reversed(range(len(inputs))):
            prev_state, gates, state_proj, candidate = tape[step]
            d_state = d_states[step].T.copy()
            d_state += d_recurrent
            d_skip = d_state * gates[size:]
            d_state -= d_skip
            np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state * gates[size:], prev_state - candidate, out=d_update)
            d_state_proj = d_candidate * gates[:size]
            np.multiply(d_state_proj * state_proj, 1 - gates[:size], out=d_reset)
            grads.from_input[:] += d_gates @ embedded[step]
            grads.gate_bias[:, 0] += d_gates @ batch_ones
            d_embedded[step] = d_gates.T @ weights.from_input
            d_candidate[:] = d_state_proj
            grads.from_state[:] += d_gates @ prev_state.T
            d_recurrent = (d_skip + weights.from_state.T @ d_gates) * state_mask[step]
        input_ids = inputs.ravel().astype(np.intp)
        for dim, column in enumerate(d_embedded.reshape(len(input_ids), -1).T):
            grads.embeddings[:, dim] = np.bincount(
                input_ids, column, len(weights.embeddings)
            )
        return gradient / inputs.size, state

    def log_likelihoods(
        self, parameters: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log-likelihood, carrying its state across the whole text."""
        weights = self.weights(parameters)
        totals = np.zeros(len(bounds) - 1)
        layers = _get_softmax_layers(weights)
        longest_first = np.argsort(-np.diff(bounds), kind="stable")
        for start in range(0, len(totals), _TEXTS_AT_ONCE):
            text_indices = longest_first[start : start + _TEXTS_AT_ONCE]
            chunks = self._read(
                weights, symbols, bounds[text_indices], bounds[text_indices + 1]
            )
            for seq_ids, states, targets in chunks:
                order = np.argsort(targets, kind="stable")
                log_probs = self._log_probabilities(
                    layers, states.take(order, 0), targets[order]
                )
                totals[text_indices] += np.bincount(
                    seq_ids[order], log_probs, len(text_indices)
                )
        return totals

    def _read(
        self,
        weights: GruWeights,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[list[np.ndarray]]:
        """Yield chunks of sequence ids, states and targets. Texts must be sorted longest first."""
        seq_ids = np.arange(len(starts))
        lengths = ends - starts
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        state = np.zeros((self.state_size, len(seq_ids)), weights.embeddings.dtype)
        inputs, buffer, num_buffered = np.full(len(seq_ids), END), [], 0
        for step, batch_size in enumerate(batch_sizes):
            embedded = weights.embeddings.take(inputs[:batch_size], 0)
            state = self._step(
                weights, embedded, np.ascontiguousarray(state[:, :batch_size])
            )[0]
            inputs = symbols[starts[:batch_size] + step]
            buffer.append((seq_ids[:batch_size], state.T.copy(), inputs))
            num_buffered += batch_size
            if num_buffered >= _OUTPUTS_AT_ONCE or step == len(batch_sizes) - 1:
                yield [np.concatenate(parts) for parts in zip(*buffer)]
                buffer, num_buffered = [], 0

    def _step(
        self, weights: GruWeights, embedded: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        size = self.state_size
        input_proj = weights.from_input @ embedded.T
        state_proj = weights.from_state @ state
        input_proj += weights.gate_bias
        # All operations are in place. The sigmoid is computed via tanh, which is faster.
        gates = input_proj[: 2 * size]
        candidate = input_proj[2 * size :]
        gates += state_proj[: 2 * size]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[:size] * state_proj[2 * size :]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= gates[size:]
        next_state += candidate
        return next_state, (gates, state_proj[2 * size :], candidate)

    def _log_probabilities(
        self, layers: Sequence[_SoftmaxLayer], states: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target. `targets` must be sorted ascending."""
        log_probs = np.zeros(len(targets))
        for layer, units, rows, target_idx in self._choices(targets):
            scores, totals = layers[layer].odds(units, states[rows])
            log_probs[rows] += np.log(
                np.maximum(
                    scores.take(target_idx) / totals, np.finfo(scores.dtype).tiny
                )
            )
        return log_probs

    def _output_errors(
        self,
        weights: GruWeights,
        grads: GruWeights,
        states: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Accumulate output layer gradients in `grads` and return each state's loss gradient."""
        order = np.argsort(targets, kind="stable")
        states, d_states, layers = (
            states.take(order, 0),
            np.zeros_like(states),
            _get_softmax_layers(weights),
        )
        layer_grads = (grads.to_class, grads.class_bias), (
            grads.to_symbol,
            grads.symbol_bias,
        )
        for layer, units, rows, target_idx in self._choices(targets[order]):
            d_logits, totals = layers[layer].odds(units, states[rows])
            d_logits *= 1 / totals
            d_logits.ravel()[target_idx] -= 1
            layer_grads[layer][0][units] += d_logits @ states[rows]
            layer_grads[layer][1][units, 0] += d_logits @ np.ones_like(totals)
            d_states[rows] += d_logits.T @ layers[layer].matrix[units]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return d_states.take(inverse_order, 0)

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
        """Yield (layer, units, rows, flat target indices) per softmax, for ascending `targets`."""

        def to_flat_indices(target_units: np.ndarray) -> np.ndarray:
            return target_units * len(target_units) + np.arange(len(target_units))

        targets = targets.astype(np.intp)
        bounds = self.class_bounds.tolist()
        row_bounds = np.searchsorted(targets, bounds).tolist()
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(row_bounds))
        for start in range(0, len(targets), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            yield 0, slice(None), rows, to_flat_indices(classes[rows])
        for lo, hi, start, end in zip(bounds, bounds[1:], row_bounds, row_bounds[1:]):
            if end > start and hi - lo > 1:
                yield 1, slice(lo, hi), slice(start, end), to_flat_indices(
                    targets[start:end] - lo
                )

    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = int(self.class_bounds[-1])
        num_classes = len(self.class_bounds) - 1
        embed_dim = self.embedding_size
        state_dim = self.state_size
        gate_shapes = [
            (3 * state_dim, embed_dim),
            (3 * state_dim, state_dim),
            (3 * state_dim, 1),
        ]
        output_shapes = [
            (num_classes, state_dim),
            (num_classes, 1),
            (vocab_size, state_dim),
            (vocab_size, 1),
        ]
        return [(vocab_size, embed_dim), *gate_shapes, *output_shapes]


class _SoftmaxLayer:
    """A softmax layer."""

    def __init__(self, matrix: np.ndarray, bias: np.ndarray):
        self.matrix = matrix
        # Rescale logits to base 2, since exp2 takes half the time of exp.
        self._scaled = matrix / math.log(2)
        self._bias = bias / math.log(2)
        # Hidden state values lie in [-1, 1], which bounds the logits.
        self._may_overflow = (
            np.abs(matrix).sum(axis=1).max() + np.abs(bias).max() > _SAFE_LOGIT
        )

    def odds(self, units: slice, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unnormalized probabilities for `units`, one column per state, and column sums."""
        scores = self._scaled[units] @ states.T
        scores += self._bias[units]
        if self._may_overflow:
            scores -= scores.max(axis=0)
        np.exp2(scores, out=scores)
        return scores, np.ones(len(scores), scores.dtype) @ scores


def _get_softmax_layers(weights: GruWeights) -> tuple[_SoftmaxLayer, _SoftmaxLayer]:
    class_layer = _SoftmaxLayer(weights.to_class, weights.class_bias)
    return class_layer, _SoftmaxLayer(weights.to_symbol, weights.symbol_bias)
