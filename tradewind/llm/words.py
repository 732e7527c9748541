"""Words and their hashes in whole batches of texts, as numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; several arrays of eight times that are in memory.
_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(characters: str) -> np.ndarray:
    """True for every byte whose character the regular expression class holds."""
    import re

    held = re.compile(characters)
    return np.array([x >= 128 or bool(held.fullmatch(chr(x))) for x in range(256)])


#: Anything but ASCII white space.
SPACED = byte_class(r"[^\x20\x09-\x0D]")
#: ASCII letters and digits, and everything beyond ASCII.
ALPHANUMERIC = byte_class(r"[0-9A-Za-z]")


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and where each text starts (and the last ends).

    Null texts are empty.  ``lower`` turns A-Z into a-z.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.null_count:
        return text_bytes(texts.fill_null(""), lower)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    whole = whole[offsets[0] : offsets[-1]]
    return (lowered(whole) if lower else whole), offsets - offsets[0]


def lowered(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def find_words(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words precede each text.

    A word is a run of bytes of ``kind`` within one text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    held = kind[data]
    first, last = held.copy(), held.copy()
    first[1:] &= ~held[:-1]
    last[:-1] &= ~held[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = held[edges]
    last[edges - 1] = held[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one map that spreads changes over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``; both arrays ascend."""
    found = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        # Powers are taken from the start of a block, so memory follows the block.
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        size = int(ends[j - 1] - low)
        room = max(_BLOCK, 1 << size.bit_length()) + 1
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            (data[low : low + size] + np.uint64(1)) * _powers(_BASE, room)[:size], out=sums[1:]
        )
        a, b = starts[i:j] - low, ends[i:j] - low
        found[i:j] = (sums[b] - sums[a]) * _powers(_INVERSE, room)[a] + (b - a).astype(np.uint64)
        i = j
    return scrambled(found)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` successive word hashes."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return scrambled(total)
