"""SentencePiece ids of texts of any length, by a max-plus scan over chunks.

A byte-pair model merges the best pair of a text again and again.  Its result is
the one sequence of pieces in which every two neighbours stay apart when they
are merged on their own.  So encoding is a best-path search: a step from one
piece to the next scores 0 if the two stay apart and minus infinity if not, and
exactly one path has score 0.

That makes it work in parallel.  The state at a cut is the piece over the last
character before it.  A chunk's matrix holds the best score from each state at
its start to each at its end; matrices are combined by adding and taking the
greatest; and once the state at every cut is known, each chunk gives its ids by
itself.

A word's start is a cut that every path passes, so the search runs from a
chunk's borders to the nearest one only, and the words between are encoded on
their own: each different word of many texts once, all words of a length together.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"
_FORBIDDEN = -np.inf
_WORD_START = re.compile(f"[^{SPACE}]{SPACE}")
#: Words up to this length are merged directly and remembered; the search, whose
#: time grows only with the length, reads longer ones again in every batch of texts.
_REMEMBERED = 48
_CODE_POINTS = 0x110000
#: Words and pairs of pieces that a worker remembers: about 14 and 60 MB.
MAX_WORDS, MAX_PAIRS = 400_000, 200_000


class PieceModel:
    """The pieces of a SentencePiece byte-pair model, with encoding and decoding."""

    def __init__(self, path: str, max_words: int = MAX_WORDS, max_pairs: int = MAX_PAIRS):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_file=path)
        ids = range(source.vocab_size())
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in ids]
        self.text = ["" if special[i] else source.id_to_piece(i) for i in ids]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        self.byte_of = {i: byte for byte, i in self.bytes.items()}
        self.ids = {self.text[i]: i for i in ids if not special[i] and not source.is_byte(i)}
        self.score = {piece: source.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # Words can be encoded one by one if no piece goes on after a word's end.
        self.by_word = not any(SPACE in x.lstrip(SPACE) for x in self.ids)
        self._index_pairs()
        self.apart: dict[tuple[str, str], bool] = {}
        self._forget_words()
        self.max_words, self.max_pairs = max_words, max_pairs

    def _index_pairs(self) -> None:
        """Every pair of symbols that merges, in order, with the piece it gives and its score.

        A symbol is the id of a piece or, for a character that is none, its code
        point after all ids.
        """
        n_ids = len(self.text)
        self.symbol = np.arange(n_ids, n_ids + _CODE_POINTS, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE)]

        def symbol(part: str) -> int | None:
            return int(self.symbol[ord(part)]) if len(part) == 1 else self.ids.get(part)

        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * (n_ids + _CODE_POINTS) + right] = i
        # The last place is for pairs that don't merge.
        keys = sorted(pairs)
        self.pair_keys = np.array([*keys, np.iinfo(np.int64).max])
        self.pair_ids = np.array([*map(pairs.__getitem__, keys), 0], np.int32)
        self.pair_scores = np.array([*(self.score[self.text[pairs[x]]] for x in keys), _FORBIDDEN])

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the index."""
        keys = left.astype(np.int64) * (len(self.text) + _CODE_POINTS) + right
        places = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[places] == keys, places, len(self.pair_keys) - 1).astype(np.int32)

    def _merge_words(self, words: pa.StringArray, length: int) -> pa.ListArray:
        """The ids of words of one length, merging the best pair of every word at once."""
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        parts = self.symbol[codes].reshape(-1, length)
        sizes = np.full(len(parts), length)
        todo, rows, pairs = np.arange(len(parts)), parts, self._find_pairs(parts[:, :-1], parts[:, 1:])
        while len(todo) and pairs.shape[1]:
            best = self.pair_scores[pairs].argmax(axis=1)
            merged = pairs[np.arange(len(todo)), best]
            going = merged < len(self.pair_keys) - 1
            parts[todo[~going], : rows.shape[1]] = rows[~going]
            todo, rows, pairs, best, merged = (x[going] for x in (todo, rows, pairs, best, merged))
            # The merged piece takes the left part's place, and all after it move up.
            place = np.arange(rows.shape[1] - 1)
            rows = np.where(place <= best[:, None], rows[:, :-1], rows[:, 1:])
            rows[np.arange(len(todo)), best] = self.pair_ids[merged]
            pairs = np.where(place[:-1] < best[:, None], pairs[:, :-1], pairs[:, 1:])
            sizes[todo] -= 1
            for left in (best - 1, best):
                i = np.flatnonzero((left >= 0) & (left < pairs.shape[1]))
                j = left[i]
                pairs[i, j] = self._find_pairs(rows[i, j], rows[i, j + 1])
        parts[todo, : rows.shape[1]] = rows
        return self._spell(parts[np.arange(length) < sizes[:, None]], sizes)

    def _spell(self, symbols: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
        """Lists of ``sizes`` symbols as ids: those of its bytes for a character that is no piece."""
        other = symbols >= len(self.text)
        ends = np.cumsum(sizes)
        if other.any():
            spelt = [self._ids([chr(x)]) for x in (symbols[other] - len(self.text)).tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[other] = list(map(len, spelt))
            symbols = np.repeat(symbols, counts)
            symbols[np.repeat(other, counts)] = np.concatenate(spelt)
            ends = np.cumsum(counts)[ends - 1]
        return _lists(np.concatenate([[0], ends]), symbols)

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, merging the best pair (the first of equals) each time."""
        parts, score = list(text), self.score.get
        pairs = [score(a + b, _FORBIDDEN) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > _FORBIDDEN:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], _FORBIDDEN)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], _FORBIDDEN)
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the two pieces are neighbours in some encoding; '' is the start of a text."""
        key = (left, right)
        found = self.apart.get(key)
        if found is None:
            if len(self.apart) >= self.max_pairs:
                self.apart.clear()
            found = self._merged(left + right) == ([left, right] if left else [right])
            self.apart[key] = found
        return found

    def crossing(self, text: str, cut: int) -> list[tuple[int, int]]:
        """All states at ``cut``: the pieces (start, end) over the character before it."""
        return [
            (i, j)
            for i in range(max(0, cut - self.longest), cut)
            for j in range(cut, min(len(text), i + self.longest) + 1)
            if j == i + 1 or text[i:j] in self.ids
        ]

    def _reach(self, text: str, state: tuple[int, int], end: int) -> dict[int, tuple[int, str]]:
        """From ``state`` on, the last piece of the only path to each place up to ``end``."""
        ids, longest, apart = self.ids, self.longest, self.stay_apart
        first, begin = state
        last = {begin: (first, text[first:begin])}
        for j in range(begin + 1, end + 1):
            for i in range(max(begin, j - longest), j):
                before = last.get(i)
                if before is not None:
                    piece = text[i:j]
                    if (piece in ids or j == i + 1) and apart(before[1], piece):
                        last[j] = (i, piece)
                        break
        return last

    def _pieces_to(self, text: str, state: tuple[int, int], end: int) -> list[str]:
        """The pieces after ``state`` up to ``end``."""
        last = self._reach(text, state, end)
        pieces, at = [], end
        while at > state[1]:
            at, piece = last[at]
            pieces.append(piece)
        return pieces[::-1]

    def _word_starts(self, text: str, low: int, high: int) -> tuple[int, int] | None:
        """The first and last word start from ``low`` to ``high``, if words are independent."""
        found = _WORD_START.search(text, max(low - 1, 0), high + 1) if self.by_word else None
        if found is None:
            return None
        first = found.end() - 1
        last = text.rfind(SPACE, first, high + 1)
        while text[last - 1] == SPACE:
            last -= 1
        return first, last

    def transfer(self, text: str, entries: list[tuple[int, int]], exits: list[tuple[int, int]]) -> np.ndarray:
        """The best score from each entry state to each exit state: 0 or minus infinity."""
        cuts = self._word_starts(text, max(j for _, j in entries), min(i for i, _ in exits))
        if cuts:
            first, last = cuts
            into = [first in self._reach(text, entry, first) for entry in entries]
            return np.where(np.array(into)[:, None], self._scores(text, [(last, last)], exits), _FORBIDDEN)
        return self._scores(text, entries, exits)

    def _scores(self, text: str, entries: list[tuple[int, int]], exits: list[tuple[int, int]]) -> np.ndarray:
        scores = np.full((len(entries), len(exits)), _FORBIDDEN)
        for row, entry in enumerate(entries):
            last = self._reach(text, entry, max(i for i, _ in exits))
            for column, (i, j) in enumerate(exits):
                if i in last and self.stay_apart(last[i][1], text[i:j]):
                    scores[row, column] = 0.0
        return scores

    def _ids(self, pieces: list[str]) -> list[int]:
        found: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.bytes:
                found += [self.bytes[x] for x in piece.encode()]
            else:
                found.append(0)
        return found

    def path(self, text: str, entry: tuple[int, int], leave: tuple[int, int]) -> list[int]:
        """The ids after ``entry`` up to and including the piece ``leave``."""
        final = text[leave[0] : leave[1]]
        cuts = self._word_starts(text, entry[1], leave[0])
        if cuts is None:
            return self._ids([*self._pieces_to(text, entry, leave[0]), final])
        first, last = cuts
        before = self._ids(self._pieces_to(text, entry, first))
        after = self._ids([*self._pieces_to(text, (last, last), leave[0]), final])
        return before + self.encode(text[first:last]).tolist() + after

    def _forget_words(self) -> None:
        self.known, self.known_ids = pa.array([], pa.string()), _lists(np.zeros(1), np.zeros(0))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of different words."""
        lengths = pc.utf8_length(words).to_numpy()
        order, found = [], []
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            same = words.take(pa.array(at))
            order.append(at)
            if length <= _REMEMBERED:
                found.append(self._merge_words(same, length))
            else:
                texts = [x.replace(" ", SPACE) for x in same.to_pylist()]
                ids = [self._ids(self._pieces_to(x, (0, 0), len(x))) for x in texts]
                found.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(order))))

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of different words, from memory where they are known."""
        if len(self.known) + len(words) > self.max_words:
            self._forget_words()
        at = pc.index_in(words, self.known).fill_null(-1).to_numpy().copy()
        new = words.filter(pa.array(at < 0))
        if not len(new):
            return self.known_ids.take(pa.array(at))
        at[at < 0] = len(self.known) + np.arange(len(new))
        new_ids = self._encode_words(new)
        found = pa.concat_arrays([self.known_ids, new_ids]).take(pa.array(at))
        short = pc.less_equal(pc.utf8_length(new), _REMEMBERED)
        if len(words) <= self.max_words:
            self.known = pa.concat_arrays([self.known, new.filter(short)])
            self.known_ids = pa.concat_arrays([self.known_ids, new_ids.filter(short)])
        return found

    def encode_all(self, prepared: pa.StringArray) -> pa.ListArray:
        """The ids of each prepared text, encoding every different word once."""
        texts = pc.replace_substring(prepared, SPACE, " ")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        is_start = np.zeros(len(data) + 1, bool)
        if self.by_word:
            space = np.frombuffer(data, np.uint8) == ord(" ")
            is_start[1:-1] = space[1:] & ~space[:-1]
        is_start[ends] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        words = words.dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return _lists(ids.offsets.to_numpy()[np.searchsorted(starts, ends)], ids.values)

    def encode(self, prepared: str) -> np.ndarray:
        """The ids of a prepared text."""
        return self.encode_all(pa.array([prepared], pa.string())).values.to_numpy()

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: spaces for their mark, without the one that encoding puts first."""
        text, byte_of = self.text, self.byte_of
        if self.byte_of and np.isin(ids, list(byte_of)).any():
            raw = b"".join(bytes([byte_of[i]]) if i in byte_of else text[i].encode() for i in ids.tolist())
            joined = raw.decode("utf-8", "replace")
        else:
            joined = "".join(map(text.__getitem__, ids.tolist()))
        return joined.replace(SPACE, " ").removeprefix(" ")


def prepare(text: str) -> str:
    """``text`` as the model reads it: a mark for each space, and one before a text that isn't empty."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _lists(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def worker_model(path: str) -> PieceModel:
    """One model per Python worker, kept between its tasks."""
    return PieceModel(path)
