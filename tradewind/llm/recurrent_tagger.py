"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads a text in windows of ``WINDOW`` bytes, once from each end, and gives
every byte a probability for each class.  Both directions are computed together:
the first axis of all weights and states is the direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 64


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, the bytes in use of each, and each text's first row.

    An empty text has one row without bytes.
    """
    counts = np.array([max(1, -(-len(x) // WINDOW)) for x in texts], np.int64)
    firsts = np.cumsum(counts) - counts
    padded = b"".join(x.ljust(int(n) * WINDOW, b" ") for x, n in zip(texts, counts, strict=True))
    used = np.full(int(counts.sum()), WINDOW, np.int64)
    used[firsts + counts - 1] = [len(x) - (int(n) - 1) * WINDOW for x, n in zip(texts, counts, strict=True)]
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), used, firsts


@dataclass
class Tagger:
    """Weights: of bytes (2, 3 units, 256), of states (2, 3 units, units), and of the output.

    The three parts are the update gate, the reset gate and the new state.
    Windows are the last axis everywhere, so each part is one block of memory.
    """

    classes: list[str]
    bytes_in: np.ndarray
    states_in: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, classes: list[str], units: int, seed: int = 7) -> Tagger:
        random = np.random.default_rng(seed)

        def weights(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(units)).astype(np.float32)

        return cls(
            classes, weights(2, 3 * units, 256), weights(2, 3 * units, units),
            weights(2, len(classes), units), np.zeros(len(classes), np.float32),
        )

    def _read(self, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, 2, units, rows); step ``t`` of the second direction is byte ``WINDOW-1-t``."""
        units = self.states_in.shape[2]
        state = np.zeros((2, units, len(rows)), self.bytes_in.dtype)
        states = np.empty((WINDOW, *state.shape), state.dtype)
        given = np.empty((2, 3 * units, len(rows)), state.dtype)
        columns = np.ascontiguousarray(rows.T).astype(np.intp)
        for t in range(WINDOW):
            np.take(self.bytes_in[0], columns[t], axis=1, out=given[0], mode="clip")
            np.take(self.bytes_in[1], columns[WINDOW - 1 - t], axis=1, out=given[1], mode="clip")
            carried = self.states_in @ state
            gates = given[:, : 2 * units] + carried[:, : 2 * units]
            gates *= 0.5
            np.tanh(gates, out=gates)  # the logistic function is a tanh of half the value
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :units], gates[:, units:]
            new = reset * carried[:, 2 * units :]
            new += given[:, 2 * units :]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, update, reset, new, carried[:, 2 * units :]))
            state = np.subtract(state, new, out=states[t])
            state *= update
            state += new
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        """Class probabilities (steps, classes, rows) in the order of the bytes."""
        scores = self.out[0] @ states[:, 0]
        scores += self.out[1] @ states[::-1, 1]
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def pooled(self, texts: list[bytes], rows_at_once: int = 2048) -> np.ndarray:
        """For each text, the mean of its bytes' class probabilities."""
        rows, used, firsts = cut_windows(texts)
        sums = np.zeros((len(rows), len(self.classes)))
        for low in range(0, len(rows), rows_at_once):
            part = slice(low, low + rows_at_once)
            found = self._probabilities(self._read(rows[part]))
            found *= (np.arange(WINDOW)[:, None] < used[part])[:, None]
            sums[part] = found.sum(axis=0).T
        if not texts:
            return sums
        total = np.add.reduceat(sums, firsts)
        return total / np.maximum(np.add.reduceat(used, firsts), 1)[:, None]

    def _gradients(self, rows: np.ndarray, used: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all used bytes."""
        kept: list = []
        states = self._read(rows, kept)
        wrong = self._probabilities(states)
        wrong[:, labels, np.arange(len(rows))] -= 1
        wrong *= (np.arange(WINDOW)[:, None] < used)[:, None] / max(1, used.sum())
        by_step = np.stack([wrong, wrong[::-1]], axis=1)
        d_out = (by_step @ states.transpose(0, 1, 3, 2)).sum(axis=0)
        d_states = np.zeros_like(self.states_in)
        d_given = np.empty((2, self.bytes_in.shape[1], WINDOW, len(rows)), states.dtype)
        back = np.zeros_like(states[0])
        for t in reversed(range(WINDOW)):
            before, update, reset, new, carried = kept[t]
            back = back + self.out.transpose(0, 2, 1) @ by_step[t]
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (before - new) * update * (1 - update)
            d_reset = d_new * carried * reset * (1 - reset)
            d_given[:, :, t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_carried = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_states += d_carried @ before.transpose(0, 2, 1)
            back = back * update + self.states_in.transpose(0, 2, 1) @ d_carried
        d_bytes = np.zeros_like(self.bytes_in)
        for way, read in enumerate((rows.T, rows.T[::-1])):
            for i, part in enumerate(d_given[way]):
                d_bytes[way, i] = np.bincount(read.ravel(), part.ravel(), 256)
        return [d_bytes, d_states, d_out, wrong.sum(axis=(0, 2))]


def train(
    texts: list[bytes], labels: list[str], units: int = 8, steps: int = 300, rows: int = 256, seed: int = 7
) -> Tagger:
    """Fits a tagger to labelled texts with the Adam method; each step sees ``rows`` windows.

    Every class is drawn equally often.
    """
    classes = sorted(set(labels))
    model = Tagger.fresh(classes, units, seed)
    windows, used, firsts = cut_windows(texts)
    owner = np.searchsorted(firsts, np.arange(len(windows)), "right") - 1
    label = np.array([classes.index(x) for x in labels])[owner]
    by_class = [np.flatnonzero(label == i) for i in range(len(classes))]
    random = np.random.default_rng(seed)
    weights = [model.bytes_in, model.states_in, model.out, model.bias]
    first, second = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(x, -(-rows // len(classes))) for x in by_class])
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        for w, m, v, g in zip(
            weights, first, second, model._gradients(windows[chosen], used[chosen], label[chosen]), strict=True
        ):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model
