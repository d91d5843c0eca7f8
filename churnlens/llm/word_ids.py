"""Token ids of whole texts, looked up word by word.

The split patterns of byte-level BPE tokenizers always begin a new piece at a
space that follows a visible character. The ids of a text are therefore those
of its words, each with its leading space, one after another. Most words
repeat, so a worker encodes each word once and joins stored ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def words_of(text: str) -> list[str]:
    """The text cut before every space that follows a visible character."""
    if _SPACE_RUN.search(text):
        return _WORD_START.split(text)
    first, *rest = text.split(" ")
    words = [" " + word for word in rest]
    return words if rest and not first else [first, *words]


def encode_joined(words: list[str], encode: Callable[[list[str]], Iterable[list[int]]], opens: np.ndarray, dtype: str) -> list[bytes]:
    """The ids of each word, from texts that join many words, which is faster than one call a word.

    Every word must begin with its only space, and ``opens`` must say of each
    id whether its token begins with a space; such an id then opens a word.
    """
    found: list[bytes] = []
    width = np.dtype(dtype).itemsize
    for ids in encode(["".join(words[at : at + 100]) for at in range(0, len(words), 100)]):
        coded = np.array(ids, dtype)
        raw, starts = coded.tobytes(), (np.flatnonzero(opens[coded]) * width).tolist()
        found += [raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)])]
    return found


class WordIds:
    """Stored ids by word; ``encode_words`` gives those of new words, as bytes.

    At most ``kept`` words are stored (about 200 bytes each). Words beyond
    these are encoded again in each group of texts.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], kept: int = 400_000):
        self.encode_words, self.kept = encode_words, kept
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [words_of(text) for text in texts]
        new = list(set().union(*words).difference(self.known))
        found = dict(zip(new, self.encode_words(new)))
        if len(self.known) + len(found) > self.kept:
            seen = {w: self.known[w] for w in set().union(*words).difference(found)}
            found |= seen
        else:
            self.known.update(found)
            found = self.known
        return [b"".join(map(found.__getitem__, w)) for w in words]
