"""The probability of words by mixing several predictors of their next bit.

A word is spelt as its UTF-8 bytes and a space, eight bits a byte.  Four contexts
predict each bit: the last two to four bytes of the word, and all of it so far.
A context's hash and the bits of the byte so far lead to a slot with the numbers
of zeros and ones that followed it in the words learnt from.  A logistic mixer
adds up the predictions; how far it trusts each depends on how often the two
longest contexts were seen.  Its weights are learnt online, bit by bit, against
counts without the very word that is being predicted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tradewind.llm.words import scrambled, span_hashes

N_CONTEXTS = 4
#: Weight sets: four degrees of experience with each of the two longest contexts.
N_GATES = 16
#: Contexts from the third on are learnt only from words seen twice or more,
#: as a single word has no other to predict.
_LONG = 2
_EASE = 0.4
_NODE, _SLOT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


class SpeltWords:
    """The bytes of many words, one after the other, and the contexts of each byte."""

    def __init__(self, words: pa.Array):
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = words.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        n = len(words)
        self.starts = offsets[:-1] + np.arange(n)
        sizes = np.diff(offsets)
        self.word = np.repeat(np.arange(n), sizes + 1)
        self.bytes = np.full(len(data) + n, 32, np.uint8)
        self.bytes[np.arange(len(data)) + np.repeat(np.arange(n), sizes)] = data
        place = np.arange(len(self.bytes))
        begin = self.starts[self.word]
        last, short = np.zeros(len(place), np.uint64), []
        for back in range(1, N_CONTEXTS + 1):
            before = np.zeros(len(place), np.uint64)
            before[back:] = self.bytes[:-back]
            before[place - back < begin] = 0
            last = last | (before << np.uint64(8 * back))
            if back > 1:
                short.append(scrambled(last + np.uint64(back)))
        self.contexts = [*short, span_hashes(self.bytes, begin, place)]

    def bits(self, table_bits: int):
        """For each of a byte's eight bits: the bits, and the slot of every context."""
        for j in range(7, -1, -1):
            node = ((1 << (7 - j)) | (self.bytes.astype(np.uint64) >> np.uint64(j + 1))) * _NODE
            bit = (self.bytes >> j) & 1
            yield bit, [((x + node) * _SLOT >> np.uint64(64 - table_bits)).astype(np.int64) for x in self.contexts]


def count_bits(words: pa.Array, counts: np.ndarray, table: np.ndarray) -> None:
    """Adds what follows each context to ``table``: zeros and ones of each slot, in turns."""
    spelt = SpeltWords(words)
    weight = counts[spelt.word].astype(table.dtype)
    again = np.flatnonzero(weight > 1)
    for bit, slots in spelt.bits((len(table) // 2).bit_length() - 1):
        for i, slot in enumerate(slots):
            held = slice(None) if i < _LONG else again
            np.add.at(table, 2 * slot[held] + bit[held], weight[held])


def _experience(n: np.ndarray) -> np.ndarray:
    return (n > 0).astype(np.int8) + (n > 3) + (n > 31)


class Mixer:
    """Gated weights for the predictions of all contexts.

    ``table`` is what :func:`count_bits` made.
    """

    def __init__(self, table: np.ndarray, weights: np.ndarray | None = None):
        self.table = table.reshape(-1, 2)
        self.table_bits = len(self.table).bit_length() - 1
        self.weights = np.full((N_CONTEXTS, N_GATES), 0.35, np.float32) if weights is None else weights.astype(np.float32)
        self._odds = self._seen = None

    def _mixed(self, odds: list[np.ndarray], seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of a one, and the gate that they went through."""
        gate = (4 * seen[-1] + seen[-2]).astype(np.int64)
        return sum(self.weights[k].take(gate) * x for k, x in enumerate(odds)), gate

    def learn(self, words: pa.Array, counts: np.ndarray, rate: float = 2.0) -> None:
        """Moves the weights towards what would have predicted each bit of the words better."""
        spelt = SpeltWords(words)
        weight = counts[spelt.word].astype(np.float32)
        again = (weight > 1).astype(np.float32)
        for bit, slots in spelt.bits(self.table_bits):
            one = bit.astype(np.float32)
            odds, seen = [], []
            for k, slot in enumerate(slots):
                both = self.table.take(slot, axis=0).astype(np.float32)
                own = 1.0 if k < _LONG else again
                # Large counts may have been halved, so taking one out may leave less than none.
                zeros, ones = np.maximum(both[:, 0] - own * (1 - one), 0), np.maximum(both[:, 1] - own * one, 0)
                odds.append(np.log((ones + _EASE) / (zeros + _EASE)))
                seen.append(_experience(zeros + ones))
            logit, gate = self._mixed(odds, seen)
            error = weight * (one - 1 / (1 + np.exp(-logit)))
            total = np.bincount(gate, weight, N_GATES) + 1e-9
            power = np.bincount(gate, weight * sum(x * x for x in odds), N_GATES) + total
            for k, x in enumerate(odds):
                self.weights[k] += (rate * np.bincount(gate, error * x, N_GATES) / power).astype(np.float32)

    def log10_probabilities(self, words: pa.Array) -> np.ndarray:
        """The logarithm of the probability of each word, its end included."""
        spelt = SpeltWords(words)
        if not len(spelt.starts):
            return np.zeros(0)
        if self._odds is None:
            zeros, ones = self.table.T.astype(np.float32)
            self._odds, self._seen = np.log((ones + _EASE) / (zeros + _EASE)), _experience(zeros + ones)
        found = np.zeros(len(spelt.bytes), np.float32)
        for bit, slots in spelt.bits(self.table_bits):
            seen = [self._seen.take(x) if k >= N_CONTEXTS - 2 else None for k, x in enumerate(slots)]
            logit, _ = self._mixed([self._odds.take(x) for x in slots], seen)
            found -= np.log(1 + np.exp(np.where(bit == 1, -logit, logit)))
        return np.add.reduceat(found.astype(float), spelt.starts) / np.log(10)
