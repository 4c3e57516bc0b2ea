"""NumPy implementation of a GRU (Cho et al., 2014) with a class-factored softmax, including backpropagation."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from marquee.llm.arrays import (
    lengths_to_offsets,
    segment_positions,
    runs,
    split_by_size,
)

# End-of-document symbol. Also used as the input for predicting a document's first symbol.
END_SYMBOL = 0

_LOGIT_LIMIT = 40
SCORED_AT_ONCE = 8192


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. Symbol s is member s % class_size of class s // class_size."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        """Number of distinct input and output symbols."""
        return self.classes * self.class_size

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return weight shapes by name. A leading 3 indexes the reset gate, update gate and candidate state."""
        return {
            "embedding": (self.symbols, self.hidden),
            "input": (3, self.hidden, self.hidden),
            "recurrent": (3, self.hidden, self.hidden),
            "gate_bias": (3, 1, self.hidden),
            "class": (self.hidden, self.classes),
            "class_bias": (self.classes,),
            "member": (self.classes, self.hidden, self.class_size),
            "member_bias": (self.classes, self.class_size),
        }


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(matrix.shape[-2], matrix.dtype) @ matrix


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each row in place."""
    np.exp(np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
    logits *= 1 / (logits @ np.ones((logits.shape[1], 1), logits.dtype))
    return logits


def _class_slices(sorted_classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts, lengths = runs(sorted_classes)
    return (
        (sorted_classes[start], slice(start, start + length))
        for start, length in zip(starts, lengths)
    )


class Network:
    """A GRU whose weights are stored in a single ``flat`` vector with named views."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None):
        sizes = [math.prod(dims) for dims in shape.layout().values()]
        self.shape = shape
        self.flat = np.zeros(sum(sizes), np.float32) if flat is None else flat
        parts = np.split(self.flat, np.cumsum(sizes)[:-1])
        self._views = {
            name: part.reshape(dims)
            for (name, dims), part in zip(shape.layout().items(), parts)
        }

    def __getitem__(self, name: str) -> np.ndarray:
        return self._views[name]

    def __reduce__(self):
        return Network, (self.shape, self.flat)

    @classmethod
    def untrained(cls, shape: NetworkShape, masses: np.ndarray, seed: int) -> "Network":
        """Initialise a network to predict the unigram distribution given by ``masses``, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(seed)
        network["embedding"][:] = rng.normal(0, 0.1, network["embedding"].shape)
        for name in ("input", "recurrent"):
            network[name][:] = rng.normal(0, shape.hidden**-0.5, network[name].shape)
        # Spread the update gates from 0.5 to nearly 1 so that units retain state over short and long time scales.
        network["gate_bias"][1] = np.linspace(0, 4, shape.hidden)
        masses_by_class = masses.reshape(shape.classes, shape.class_size)
        network["class_bias"][:] = np.log(masses_by_class.sum(axis=1) / masses.sum())
        network["member_bias"][:] = np.log(
            masses_by_class / masses_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def _projections(self) -> np.ndarray:
        """Return each symbol's input projection for the two gates and the candidate state."""
        return self["embedding"] @ self["input"] + self["gate_bias"]

    def _step(
        self, projected: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Run one time step, returning the new hidden states and the activations cached for the backward pass."""
        recurrent = state @ self["recurrent"]
        gates = np.tanh(0.5 * (projected[:2] + recurrent[:2]))
        gates += 1
        gates *= 0.5
        candidate = np.tanh(projected[2] + gates[0] * recurrent[2])
        gated_delta = gates[1] * (state - candidate)
        return candidate + gated_delta, (
            state,
            gates,
            recurrent[2],
            candidate,
            gated_delta,
        )

    def _predict(
        self, states: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities over all classes and within each row's class. Rows must be sorted by class."""
        member_logits = np.empty((len(states), self.shape.class_size), states.dtype)
        for class_id, rows in _class_slices(classes):
            np.add(
                states[rows] @ self["member"][class_id],
                self["member_bias"][class_id],
                out=member_logits[rows],
            )
        return _softmax(states @ self["class"] + self["class_bias"]), _softmax(
            member_logits
        )

    def _by_class(
        self, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(
            targets.astype(np.min_scalar_type(self.shape.symbols)), kind="stable"
        )
        return order, *np.divmod(targets[order], self.shape.class_size)

    def _log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order, classes, members = self._by_class(targets)
        class_probs, member_probs = self._predict(states.take(order, axis=0), classes)
        rows = np.arange(len(order))
        log_probs = np.empty(len(order))
        log_probs[order] = np.log(class_probs[rows, classes]) + np.log(
            member_probs[rows, members]
        )
        return log_probs

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, given concatenated documents that each end in END_SYMBOL.

        Documents are processed as one batch, sorted longest first. Hidden states carry over between windows of
        time steps, so every symbol is conditioned on all preceding symbols in its document.
        """
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        batch_sizes = (-lengths[order]).searchsorted(-np.arange(lengths.max()))
        projections = self._projections()
        inputs = np.roll(symbols, 1)
        state = np.zeros((len(lengths), self.shape.hidden), self.flat.dtype)
        totals = np.zeros(len(lengths))
        for window in split_by_size(batch_sizes, SCORED_AT_ONCE):
            seq_ids = segment_positions(batch_sizes[window])
            offsets = lengths_to_offsets(batch_sizes[window])
            positions = starts[seq_ids] + np.repeat(
                np.arange(window.start, window.stop), batch_sizes[window]
            )
            projected = projections.take(inputs[positions], axis=1)
            states = np.empty_like(projected[0])
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                state, _ = self._step(projected[:, start:end], state[: end - start])
                states[start:end] = state
            totals += np.bincount(
                order[seq_ids],
                self._log_probabilities(states, symbols[positions]),
                len(totals),
            )
        return totals

    def _output_gradient(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network"
    ) -> np.ndarray:
        """Write the gradients of both softmax layers to ``gradient`` and return the hidden state gradients."""
        order, classes, members = self._by_class(targets)
        states = states.take(order, axis=0)
        row_indices = np.arange(len(order))
        class_grads, member_grads = self._predict(states, classes)
        class_grads[row_indices, classes] -= 1
        member_grads[row_indices, members] -= 1
        gradient["class"][:], gradient["class_bias"][:] = (
            states.T @ class_grads,
            _column_sums(class_grads),
        )
        state_grads = class_grads @ self["class"].T
        for class_id, rows in _class_slices(classes):
            gradient["member"][class_id] = states[rows].T @ member_grads[rows]
            gradient["member_bias"][class_id] = _column_sums(member_grads[rows])
            state_grads[rows] += member_grads[rows] @ self["member"][class_id].T
        inverse_order = np.empty_like(order)
        inverse_order[order] = row_indices
        return state_grads.take(inverse_order, axis=0)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss over a (steps, batch_size) window, and the final hidden states.

        Backpropagation is truncated at the start of the window. An END_SYMBOL input resets its sequence's state.
        """
        gradient = Network(self.shape, np.zeros_like(self.flat))
        projections, caches = self._projections(), []
        states = np.empty((*inputs.shape, self.shape.hidden), self.flat.dtype)
        for step, symbols in enumerate(inputs):
            state = state.copy()
            state[symbols == END_SYMBOL] = 0
            state, cache = self._step(projections.take(symbols, axis=1), state)
            states[step] = state
            caches.append(cache)
        grads = self._output_gradient(
            states.reshape(inputs.size, -1), targets.ravel(), gradient
        ).reshape(states.shape)

        w_input_t, w_recurrent_t = (
            self[name].transpose(0, 2, 1).copy() for name in ("input", "recurrent")
        )
        next_grad = np.zeros_like(state)
        gate_grads = np.empty((3, *state.shape), state.dtype)
        for step in reversed(range(len(inputs))):
            prev_state, (reset, update), recurrent_term, candidate, gated_delta = (
                caches[step]
            )
            grad = grads[step] + next_grad
            direct_grad = grad * update
            grad -= direct_grad
            gate_grads[2] = grad * (1 - candidate * candidate)
            gate_grads[1] = grad * gated_delta
            recurrent_grad = gate_grads[2] * reset
            gate_grads[0] = recurrent_grad * recurrent_term * (1 - reset)
            gradient["input"][:] += (
                self["embedding"].take(inputs[step], axis=0).T @ gate_grads
            )
            gradient["gate_bias"][:, 0] += _column_sums(gate_grads)
            grads[step] = sum(gate_grads @ w_input_t)
            gate_grads[2] = recurrent_grad
            gradient["recurrent"][:] += prev_state.T @ gate_grads
            next_grad = sum(gate_grads @ w_recurrent_t, direct_grad)
            next_grad[inputs[step] == END_SYMBOL] = 0
        for unit, column in enumerate(grads.reshape(inputs.size, -1).T):
            gradient["embedding"][:, unit] = np.bincount(
                inputs.ravel(), column, self.shape.symbols
            )
        return gradient.flat, state


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    _MOST_LANES = 256
    _WINDOWS_PER_LANE = 32

    def __init__(self, network: Network, window: int, rate: float):
        self.network = Network(network.shape, network.flat.copy())
        self._window = window
        self._rate = rate
        self._updates = 0
        self._mean = np.zeros_like(network.flat)
        self._square = np.zeros_like(network.flat)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one epoch on concatenated documents, split into parallel sequences. The last one wraps around."""
        n_seqs = min(
            self._MOST_LANES,
            len(symbols) // (self._window * self._WINDOWS_PER_LANE) + 1,
        )
        steps = math.ceil(len(symbols) / n_seqs)
        inputs, targets = (
            np.resize(np.roll(symbols, lag), (n_seqs, steps)).T.astype(np.intp, "C")
            for lag in (1, 0)
        )
        state = np.zeros((n_seqs, self.network.shape.hidden), np.float32)
        for start in range(0, steps, self._window):
            window = slice(start, start + self._window)
            gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            # Smaller batches give noisier gradients, so scale down the learning rate.
            self._update(
                gradient / (n_seqs * self._window),
                self._rate * (n_seqs / self._MOST_LANES) ** 0.25,
            )

    def _update(self, gradient: np.ndarray, rate: float) -> None:
        self._updates += 1
        gradient /= max(1, np.linalg.norm(gradient))
        # The epsilons keep the moment estimates of unused weights from decaying into slow subnormal floats.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-14 - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.network.flat -= rate * bias_correction * self._mean / np.sqrt(self._square)
