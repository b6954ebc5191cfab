"""A gated recurrent network that predicts the next word, in numpy.

The output is factored by class: the network gives the probability of the next word's
class and, for frequent words, of the word within its class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Shape:
    """``inputs`` different inputs; ``classes`` classes, of which the first ``open_classes`` hold
    ``members`` frequent words each."""

    inputs: int
    classes: int
    open_classes: int
    members: int
    hidden: int = 32


class GatedNetwork:
    """Weights by name: ``inner`` and ``entry`` feed the three gates, ``kind`` and ``word`` the output."""

    def __init__(self, shape: Shape, seed: int = 0):
        self.shape = shape
        draw = np.random.default_rng(seed)
        h = shape.hidden
        start = {
            "entry": (shape.inputs, 3 * h),
            "inner": (h, 3 * h),
            "kind": (h, shape.classes),
            "word": (shape.open_classes, h, shape.members),
        }
        self.weights = {k: draw.normal(0, 0.1, size).astype(np.float32) for k, size in start.items()}
        self.weights["kind_bias"] = np.zeros(shape.classes, np.float32)
        self.weights["word_bias"] = np.zeros((shape.open_classes, shape.members), np.float32)

    def advance(self, state: np.ndarray, inputs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step; ``inputs`` is steps by rows. ``keep`` collects what learning needs."""
        h = self.shape.hidden
        states = np.empty((*inputs.shape, h), np.float32)
        entry = self.weights["entry"][inputs]
        for step in range(len(inputs)):
            inner = state @ self.weights["inner"]
            gates = _sigmoid(entry[step, :, : 2 * h] + inner[:, : 2 * h])
            hold, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(entry[step, :, 2 * h :] + reset * inner[:, 2 * h :])
            if keep is not None:
                keep.append((state, hold, reset, fresh, inner[:, 2 * h :]))
            state = fresh + hold * (state - fresh)
            states[step] = state
        return states

    def log_probabilities(self, states: np.ndarray, kinds: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Natural log probability of each next class and, in open classes, of the word in it."""
        rows = np.arange(len(kinds))
        result = _log_softmax(states @ self.weights["kind"] + self.weights["kind_bias"])[rows, kinds]
        order = np.argsort(kinds, kind="stable")
        bounds = np.searchsorted(kinds[order], np.arange(self.shape.open_classes + 1))
        for kind, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b > a:
                at = order[a:b]
                inside = _log_softmax(states[at] @ self.weights["word"][kind] + self.weights["word_bias"][kind])
                result[at] += inside[np.arange(b - a), members[at]]
        return result

    def _slopes(self, state: np.ndarray, inputs: np.ndarray, kinds: np.ndarray, members: np.ndarray) -> tuple[dict, np.ndarray]:
        """Slopes of the mean log loss over one window, and the state after it."""
        h, (steps, rows) = self.shape.hidden, inputs.shape
        kept: list = []
        states = self.advance(state, inputs, kept)
        flat, kinds, members = states.reshape(-1, h), kinds.ravel(), members.ravel()
        slopes = {k: np.zeros_like(w) for k, w in self.weights.items()}
        error = np.exp(_log_softmax(flat @ self.weights["kind"] + self.weights["kind_bias"]))
        error[np.arange(len(kinds)), kinds] -= 1
        slopes["kind"], slopes["kind_bias"] = flat.T @ error, error.sum(axis=0)
        back = error @ self.weights["kind"].T
        order = np.argsort(kinds, kind="stable")
        bounds = np.searchsorted(kinds[order], np.arange(self.shape.open_classes + 1))
        for kind in np.flatnonzero(np.diff(bounds)):
            at = order[bounds[kind] : bounds[kind + 1]]
            inside = np.exp(_log_softmax(flat[at] @ self.weights["word"][kind] + self.weights["word_bias"][kind]))
            inside[np.arange(len(at)), members[at]] -= 1
            slopes["word"][kind], slopes["word_bias"][kind] = flat[at].T @ inside, inside.sum(axis=0)
            back[at] += inside @ self.weights["word"][kind].T
        back = back.reshape(steps, rows, h)
        carried, entered = np.zeros((rows, h), np.float32), np.empty((steps, rows, 3 * h), np.float32)
        for step in reversed(range(steps)):
            before, hold, reset, fresh, inner = kept[step]
            carried = carried + back[step]
            to_fresh = carried * (1 - hold) * (1 - fresh**2)
            to_hold = carried * (before - fresh) * hold * (1 - hold)
            to_reset = to_fresh * inner * reset * (1 - reset)
            to_entry = np.concatenate([to_hold, to_reset, to_fresh], axis=1)
            to_inner = np.concatenate([to_hold, to_reset, to_fresh * reset], axis=1)
            entered[step] = to_entry
            slopes["inner"] += before.T @ to_inner
            carried = carried * hold + to_inner @ self.weights["inner"].T
        order = np.argsort(inputs, axis=None, kind="stable")
        seen, first = np.unique(inputs.ravel()[order], return_index=True)
        slopes["entry"][seen] = np.add.reduceat(entered.reshape(-1, 3 * h)[order], first)
        return {k: s / kinds.size for k, s in slopes.items()}, states[-1]

    def learn(self, inputs: np.ndarray, kinds: np.ndarray, members: np.ndarray, passes: int = 2, pace: float = 0.01, part: int = 0, parts: int = 1) -> None:
        """Truncated back-propagation: slopes stop at a window's start, the state goes on.

        All arrays are steps by rows; each row is a stream of documents.  Of ``parts`` equal
        parts of all passes, only number ``part`` is done.
        """
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        windows = -(-len(inputs) // WINDOW)
        turns = passes * windows
        state = np.zeros((inputs.shape[1], self.shape.hidden), np.float32)
        for done, turn in enumerate(range(turns * part // parts, turns * (part + 1) // parts), 1):
            at = turn % windows * WINDOW
            if at == 0:
                state = np.zeros_like(state)
            window = slice(at, at + WINDOW)
            slopes, state = self._slopes(state, inputs[window], kinds[window], members[window])
            rate = pace * (1 - 0.9 * (turn + 1) / turns)
            for k, slope in slopes.items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**done)) / (np.sqrt(square[k] / (1 - 0.99**done)) + 1e-8)
