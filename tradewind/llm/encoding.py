"""Token ids of texts, with each word encoded once per worker where words are independent."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np

#: The Latin-1 members of two Unicode classes, in lower case.
_LATIN = {r"\p{L}": "a-zªµºß-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾"}
_NOT_LATIN = re.compile("[^\x00-\x1b\x20-\xff]")


def _word_pattern(path: str) -> re.Pattern | None:
    """The words of a tokenizer that lower-cases a text and encodes each of its words alone.

    None for any other kind of tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    steps = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
    split, *rest = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{"type": ""}])
    alone = split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]
    if steps != ["NFC", "Replace", "Lowercase"] or not alone or any(x.get("use_regex") for x in rest):
        return None
    pattern = split["pattern"]["Regex"]
    for name, members in _LATIN.items():
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian id arrays.

    If the tokenizer encodes words alone, the words of Latin-1 texts are
    remembered, ``max_words`` at most; a full memory starts afresh.  All other
    texts, and those with special tokens in them, are encoded whole.
    """

    def __init__(self, path: str, dtype: str = "<u4", max_words: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = _word_pattern(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype, self.max_words = np.dtype(dtype), max_words
        self.known: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as raw bytes of ``dtype``."""
        if not self.words or _NOT_LATIN.search(text) or any(x in text for x in self.special):
            return self._encode_all([text])[0]
        words = self.words.findall(text.lower())
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            new = [x for x in set(words) if x not in known]
        if len(known) + len(new) > self.max_words:
            known.clear()
            new = list(set(words))
        known.update(zip(new, self._encode_all(new), strict=True))
        return b"".join(map(known.__getitem__, words))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // self.dtype.itemsize


@lru_cache(maxsize=1)
def worker_encoder(path: str, dtype: str) -> TextEncoder:
    """One encoder per Python worker, kept between its tasks.

    It uses one thread, as Spark runs a task on every core already.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, dtype)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file and of the library version that reads it."""
    import tokenizers

    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + tokenizers.__version__.encode()).hexdigest()
