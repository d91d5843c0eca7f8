"""Hashes of words, shingles and byte windows, computed for many texts at once.

Texts come as Arrow arrays, whose bytes lie back to back in one buffer, so
numpy sees the whole batch without a Python loop over texts. A running
polynomial sum over the bytes gives the hash of any stretch from two lookups.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}

_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def running_sum(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes, starting with the empty one."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte stretches, equal wherever the same bytes lie."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every stretch of ``width`` bytes."""
    sums = running_sum(data)
    return mix((sums[width:] - sums[:-width]) * _power(_INVERSE, len(sums) - width))


@dataclass
class Texts:
    """A run of whole texts: their bytes, and where each begins (and the last ends)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def whole_texts(column: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in runs of about ``chunk_bytes``; null counts as empty.

    Only a thousand texts are copied at a time.
    """
    for first in range(0, len(column), 1000):
        part = column.slice(first, 1000).fill_null("")
        part = (pc.utf8_lower(part) if lower else part).cast(pa.large_binary())
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(part):
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1)
            yield Texts(first + at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
            at = stop


@dataclass
class Words:
    """All words of a run of texts in order: hash, byte length, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


#: Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai, Balinese, Javanese, Kana, Bopomofo, Han and Yi.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
    (0x3040, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF),
    (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F),
)
_IN_WORD, _BETWEEN, _ALONE, _MARK = range(4)


@cache
def _character_kinds() -> np.ndarray:
    """For each character below U+20000: part of a word, between words, a word of its own, or a mark on one."""
    kinds = np.full(0x20000, _IN_WORD, np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] = _ALONE
    for code in range(128, len(kinds)):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category == "Cc" or code in (0x200B, 0xFEFF):
            kinds[code] = _BETWEEN
        elif kinds[code] == _ALONE and (category[0] == "M" or code in (0x0E33, 0x0EB3, 0xFF70, 0x30FC)):
            kinds[code] = _MARK
        elif kinds[code] == _ALONE and category[0] == "N" and category != "Nl":
            kinds[code] = _IN_WORD
    return kinds


def _split_beyond_ascii(data: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Clear ``own`` at characters between words; where words must start although the byte before is a word's too."""
    cut = np.zeros(len(data) + 1, bool)
    leads = np.flatnonzero(data >= 0xC2)
    leads = leads[data[leads] != 0xC3]  # accented Latin letters
    if not len(leads):
        return cut
    lead = data[leads]
    sizes = 2 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
    codes = (lead & (0x7F >> sizes).astype(np.uint8)).astype(np.int64)
    for i in range(1, 4):
        longer = sizes > i
        codes[longer] = codes[longer] << 6 | (data[leads[longer] + i] & 0x3F)
    kinds = np.where(codes < 0x20000, _character_kinds()[np.minimum(codes, 0x1FFFF)], np.where(codes < 0x40000, _ALONE, _IN_WORD))
    between, alone, mark = (kinds == k for k in (_BETWEEN, _ALONE, _MARK))
    for i in range(4):
        own[leads[between & (sizes > i)] + i] = False
    cut[leads[alone]] = True
    cut[(leads + sizes)[alone | mark]] = True
    cut[leads[mark]] = False
    return cut


def words(texts: Texts) -> Words:
    """Words are runs of letters and digits, and of symbols beyond ASCII.

    In scripts without spaces between words, each character is a word of its own.
    """
    own = _WORD_BYTE[texts.data]
    cut = _split_beyond_ascii(texts.data, own)
    before, after = np.empty_like(own), np.empty_like(own)
    before[1:], after[:-1] = own[:-1] & ~cut[1:-1], own[1:] & ~cut[1:-1]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    before[texts.offsets[:-1][filled]] = False
    after[texts.offsets[1:][filled] - 1] = False
    starts, ends = np.flatnonzero(own & ~before), np.flatnonzero(own & ~after) + 1
    return Words(span_hashes(running_sum(texts.data), starts, ends), starts, ends, np.searchsorted(starts, texts.offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` values in a row, order included."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(size if n > 0 else 0):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
