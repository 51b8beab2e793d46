"""A small gated recurrent language model in NumPy: what one task does with its share of tokens.

The output is class-factored (Goodman 2001): a softmax over frequency classes, times a softmax over
the tokens of one class. States are laid out as (hidden, lanes), so that a step of many parallel
documents is a few calls on contiguous arrays.
"""

from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from airseries.llm.words import lengths_to_bounds

# The token that ends a document. As an input it begins the next one, from a blank state.
END = 0

_LANES = 256
_MIN_UPDATES_PER_CALL = 64
# A softmax takes this many positions at a time, so that its scores stay in the processor's cache.
_SOFTMAX_BLOCK = 768
# Scores up to this size can be exponentiated in single precision as they are.
_SAFE_SCORE = 60


class Weights(NamedTuple):
    """Views of one flat vector. The last column of both output matrices is a bias."""

    embedding: np.ndarray
    input: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray


class LanguageModel:
    """A model over tokens numbered like `counts`: END, then the others by falling frequency.

    Without a `vector` of weights it starts as the unigram model of those counts.
    """

    def __init__(
        self,
        counts: np.ndarray,
        hidden: int,
        classes: int,
        vector: np.ndarray | None = None,
    ) -> None:
        # Equal shares of the square roots keep the classes of frequent tokens small.
        mass = lengths_to_bounds(np.ceil(np.sqrt(counts)))
        cuts = mass.searchsorted(np.linspace(0, mass[-1], classes + 1))
        self._class_bounds = np.union1d(cuts, [END + 1])
        sizes = np.diff(self._class_bounds)
        self._class_of = np.repeat(np.arange(len(sizes), dtype=np.int16), sizes)
        self._hidden = hidden
        self._shapes = Weights(
            embedding=(len(counts), hidden),
            input=(3 * hidden, hidden),
            bias=(3 * hidden, 1),
            recurrent=(3 * hidden, hidden),
            classes=(len(sizes), hidden + 1),
            tokens=(len(counts), hidden + 1),
        )
        self.vector = self._initial_vector(counts) if vector is None else vector.copy()
        self._weights = self._views(self.vector)
        self._squares = np.full_like(self.vector, 10.0)

    def train(self, tokens: np.ndarray, window: int, learning_rate: float) -> None:
        """Learn once from each token of some whole documents, by Adagrad.

        The tokens run in parallel lanes. Gradients stop at the edge of a window; states go on.
        """
        lanes = int(np.clip(len(tokens) // (window * _MIN_UPDATES_PER_CALL), 1, _LANES))
        padding = (0, -len(tokens) % lanes)
        inputs = np.pad(np.roll(tokens, 1), padding).reshape(lanes, -1).T
        targets = np.pad(tokens, padding, constant_values=-1).reshape(lanes, -1).T
        state = np.zeros((self._hidden, lanes), self.vector.dtype)
        for first in range(0, len(inputs), window):
            steps = slice(first, first + window)
            gradient, state = self.gradient(inputs[steps], targets[steps], state)
            self._squares += gradient * gradient
            self.vector -= learning_rate * gradient / np.sqrt(self._squares)

    def log_likelihoods(
        self, tokens: np.ndarray, bounds: np.ndarray, window: int
    ) -> np.ndarray:
        """The natural log probability of each whole document between `bounds`.

        The state is carried from window to window, so `window` bounds only the memory.
        """
        totals = np.zeros(len(bounds) - 1)
        previous = np.roll(tokens, 1)
        longest_first = np.argsort(-np.diff(bounds))
        for first in range(0, len(totals), _LANES):
            docs = longest_first[first : first + _LANES]
            state = np.zeros((self._hidden, len(docs)), self.vector.dtype)
            done = 0
            while len(docs := docs[bounds[docs] + done < bounds[docs + 1]]):
                # As documents end, the remaining ones take longer windows in the same memory.
                left = bounds[docs[0] + 1] - bounds[docs[0]] - done
                steps = min(window * (_LANES // len(docs)), left)
                places = bounds[docs] + done + np.arange(steps)[:, None]
                inputs = previous.take(places, mode="clip")
                states, _ = self._unroll(inputs, state[:, : len(docs)])
                targets = np.where(
                    places < bounds[docs + 1], tokens.take(places, mode="clip"), -1
                )
                order, log_probabilities, _ = self._predict(states, targets)
                totals[docs] += np.bincount(
                    order % len(docs), log_probabilities, len(docs)
                )
                state, done = states[-1], done + steps
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of a window's negative log-likelihood, and the state at its end.

        `inputs` and `targets` are (steps, lanes); a negative target is padding.
        """
        weights, size = self._weights, self._hidden
        vector = np.zeros_like(self.vector)
        slopes = self._views(vector)
        states, trace = self._unroll(inputs, state)
        _, _, from_output = self._predict(states, targets, slopes)

        at_gates = np.empty((len(inputs), 3 * size, state.shape[1]), vector.dtype)
        carried = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            before, gates, echo, candidate, goes_on = trace[step]
            update, reset = gates[:size], gates[size:]
            at_state = carried + from_output[step]
            at_step = at_gates[step]
            at_step[2 * size :] = at_state * (1 - update) * (1 - candidate * candidate)
            at_step[:size] = at_state * (before - candidate)
            at_step[size : 2 * size] = at_step[2 * size :] * echo
            at_step[: 2 * size] *= gates * (1 - gates)
            at_recurrent = at_step.copy()
            at_recurrent[2 * size :] *= reset
            slopes.recurrent[:] += at_recurrent @ before.T
            carried = (at_state * update + weights.recurrent.T @ at_recurrent) * goes_on

        slopes.input[:] = (at_gates @ weights.embedding.take(inputs, axis=0)).sum(
            axis=0
        )
        slopes.bias[:, 0] = at_gates.sum(axis=0).sum(axis=1)
        at_embedding = weights.input.T @ at_gates
        seen = inputs.ravel().astype(np.intp)
        for unit in range(size):
            at_unit = at_embedding[:, unit].ravel()
            slopes.embedding[:, unit] = np.bincount(
                seen, at_unit, len(weights.embedding)
            )
        return vector, states[-1]

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """The state after each step, and what backpropagation needs to know of the step."""
        weights, size = self._weights, self._hidden
        driven = weights.input @ weights.embedding.take(inputs, axis=0).transpose(
            0, 2, 1
        )
        driven += weights.bias
        states = np.empty((len(inputs), *state.shape), state.dtype)
        trace = []
        half = np.array(0.5, state.dtype)
        for step, goes_on in enumerate((inputs != END).astype(state.dtype, order="C")):
            before = state * goes_on
            fed_back = weights.recurrent @ before
            gates = driven[step, : 2 * size]
            candidate = driven[step, 2 * size :]
            gates += fed_back[: 2 * size]
            gates *= half
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            echo = fed_back[2 * size :]
            candidate += gates[size:] * echo
            np.tanh(candidate, out=candidate)
            state = np.subtract(before, candidate, out=states[step])
            state *= gates[:size]
            state += candidate
            trace.append((before, gates, echo, candidate, goes_on))
        return states, trace

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, slopes: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """The flat places of the real targets, ordered by class, and their log probabilities.

        Given `slopes`, it fills in those of the output layer and also returns those of `states`.
        """
        steps, size, lanes = states.shape
        targets = targets.ravel()
        real = np.flatnonzero(targets >= 0)
        order = real[np.argsort(self._class_of[targets[real]], kind="stable")]
        targets = targets[order]
        classes = self._class_of[targets]
        biased = np.ones((steps, lanes, size + 1), states.dtype)
        biased[:, :, :size] = states.transpose(0, 2, 1)
        features = biased.reshape(-1, size + 1).take(order, axis=0)

        factors = [("classes", slice(None), 0, len(order), classes)]
        within_class = targets - self._class_bounds[classes]
        members = pairwise(
            classes.searchsorted(np.arange(len(self._class_bounds))).tolist()
        )
        for (low, high), (first, last) in zip(
            pairwise(self._class_bounds.tolist()), members
        ):
            if high - low > 1 and last > first:
                factors.append(("tokens", slice(low, high), first, last, within_class))

        log_probabilities = np.zeros(len(order))
        at_features = np.zeros_like(features)
        columns = np.arange(_SOFTMAX_BLOCK)
        for layer, outputs, first, last, picks in factors:
            matrix = getattr(self._weights, layer)[outputs]
            ones = np.ones(len(matrix), matrix.dtype)
            for start in range(first, last, _SOFTMAX_BLOCK):
                rows = slice(start, min(start + _SOFTMAX_BLOCK, last))
                scores = matrix @ features[rows].T
                if max(scores.max(), -scores.min()) > _SAFE_SCORE:
                    scores -= scores.max(axis=0)
                picked = picks[rows], columns[: rows.stop - start]
                chosen = scores[picked]
                totals = ones @ np.exp(scores, out=scores)
                log_probabilities[rows] += chosen - np.log(totals)
                if slopes is not None:
                    scores *= 1 / totals
                    scores[picked] -= 1
                    getattr(slopes, layer)[outputs] += scores @ features[rows]
                    at_features[rows] += scores.T @ matrix
        if slopes is None:
            return order, log_probabilities, None
        at_states = np.zeros((steps * lanes, size), states.dtype)
        at_states[order] = at_features[:, :size]
        return (
            order,
            log_probabilities,
            at_states.reshape(steps, lanes, size).transpose(0, 2, 1),
        )

    def _views(self, vector: np.ndarray) -> Weights:
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def _initial_vector(self, counts: np.ndarray) -> np.ndarray:
        vector = np.zeros(sum(map(prod, self._shapes)), np.float32)
        weights = self._views(vector)
        random = np.random.default_rng(0)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = random.normal(0, self._hidden**-0.5, matrix.shape)
        weights.embedding[:] = random.normal(0, 0.1, weights.embedding.shape)
        # An update gate that starts mostly closed lets the state remember from the first step.
        weights.bias[: self._hidden] = 1.0
        weights.tokens[:, -1] = np.log(counts)
        weights.classes[:, -1] = np.log(
            np.add.reduceat(counts, self._class_bounds[:-1])
        )
        return vector
