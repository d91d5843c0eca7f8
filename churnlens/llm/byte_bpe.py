"""Byte-level BPE by dynamic programming over prefixes, and decoding.

For every prefix of a piece there is exactly one token that ends the BPE
encoding of that prefix. Storing that token per byte gives the encoding of
the piece and of all its prefixes, so text can be appended without starting
over, and after an edit only the bytes near it are encoded again.

A token may follow another if the merge order of BPE, applied to the bytes of
both, never merges across their border.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import schema_with
from churnlens.llm.word_ids import WordIds

#: How the rank files' tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = float("inf")


class Vocabulary:
    """Token ranks, with the last merge that forms each token."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.reachable: dict[bytes, int] = {}
        self.endings: dict[bytes, tuple[int, ...]] = {}
        self.allowed: dict[int, bool] = {}
        sizes: dict[bytes, set[int]] = {}
        for token, rank in self.rank.items():
            halves = self._last_merge(token) if len(token) > 1 else [token]
            if len(halves) > 2:
                continue  # its own bytes merge differently, so no encoding holds it
            if len(halves) == 2:
                self.parts[rank] = (self.rank[halves[0]], self.rank[halves[1]])
            self.reachable[token] = rank
            for tail in (token,) if len(token) < 3 else (token[-3:],):
                sizes.setdefault(tail, set()).add(len(token))
        self.span = max(map(len, self.reachable))
        for tail in list(sizes):  # which token lengths can end in these bytes, the longest first
            shorter = {n for cut in (1, 2) for n in sizes.get(tail[cut:], ()) if n < 3 and n <= len(tail) - cut}
            self.endings[tail] = tuple(sorted(sizes[tail] | shorter, reverse=True))

    def _last_merge(self, token: bytes) -> list[bytes]:
        parts, own = [token[i : i + 1] for i in range(len(token))], self.rank[token]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest >= own:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between these two tokens alone.

        Going back in merge order, the tokens at the border are undone one
        merge at a time. They stood side by side until the earlier of the two
        merges that used them up; a merge of the two with a lower rank would
        have come first, and of equal ranks the left one does.
        """
        known = self.allowed.get(left << 32 | right)
        if known is None:
            known = self.allowed[left << 32 | right] = self._border_stays(left, right)
        return known

    def _border_stays(self, left: int, right: int) -> bool:
        left_used = right_used = _NEVER
        while True:
            merged = self.rank.get(self.token[left] + self.token[right], _NEVER)
            if merged < left_used and merged <= right_used and merged != _NEVER:
                return False
            can_left, can_right = left in self.parts, right in self.parts
            if can_left and (left > right or not can_right):
                left_used, left = left, self.parts[left][1]
            elif can_right:
                right_used, right = right, self.parts[right][0]
            else:
                return True


class PrefixEncoding:
    """The encoding of one piece of text, kept for all its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for the earlier prefixes stays."""
        self.data += data
        for end in range(len(self.last) + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def truncate(self, length: int) -> None:
        """Keep only the first ``length`` bytes."""
        self.data, self.last = self.data[:length], self.last[:length]

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Replace the bytes from ``start`` to ``stop``, encoding again only near them.

        A prefix's last token depends on the stored tokens of the bytes that a
        token can span. Once that many in a row are as before the edit, the
        rest is as before too.
        """
        old, shift = self.last, len(data) - (stop - start)
        span = self.vocabulary.span
        self.data = self.data[:start] + data + self.data[stop:]
        self.last, same = old[:start], 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))
            settled = end > start + len(data) and old[end - shift - 1] == self.last[-1]
            same = same + 1 if settled else 0
            if same >= span:
                self.last += old[end - shift :]
                break

    def _last_token(self, end: int) -> int:
        vocabulary, data = self.vocabulary, self.data
        tokens, endings = vocabulary.reachable, vocabulary.endings
        tail = data[max(0, end - 3) : end]
        sizes = endings.get(tail) or endings.get(tail[-2:]) or endings[tail[-1:]]
        for size in sizes:
            if size > end:
                continue
            token = tokens.get(data[end - size : end])
            if token is not None and (size == end or vocabulary.may_follow(self.last[end - size - 1], token)):
                return token
        raise ValueError("the vocabulary lacks a byte of the text")

    def ids(self) -> list[int]:
        """The token ids, followed back from the last one."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.token[out[-1]])
        return out[::-1]


class TextCodec:
    """Encodes whole texts and decodes ids, both as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes, pattern: str):
        import regex

        self.vocabulary = Vocabulary(rank_file)
        self.pieces_of = regex.compile(pattern).findall
        self.bytes_of = [self.vocabulary.token.get(i, b"") for i in range(max(self.vocabulary.token) + 1)]
        self.texts = WordIds(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.texts.encode(texts)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """In sorted order, so that each piece continues from the prefix it shares with the one before."""
        pieces = [self.pieces_of(w) for w in words]
        ids, encoding = {}, PrefixEncoding(self.vocabulary)
        for data in sorted({p.encode() for own in pieces for p in own}):
            shared = len(commonprefix([encoding.data, data]))
            encoding.truncate(shared)
            encoding.append(data[shared:])
            ids[data] = array("I", encoding.ids()).tobytes()
        return [b"".join([ids[p.encode()] for p in own]) for own in pieces]


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> TextCodec:
    return TextCodec(rank_file, pattern)


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Every row of ``docs`` with three more columns; a map without a shuffle.

    ``token_ids`` (binary, little-endian unsigned 32-bit integers),
    ``n_tokens`` and ``decoded`` (the bytes that those ids decode to). Null
    and empty texts have no tokens. Columns of these names are replaced; all
    other columns pass through, whatever their names.
    """
    made = ["token_ids", "n_tokens", "decoded"]
    with open(rank_file, "rb") as source:
        shared = docs.sparkSession.sparkContext.broadcast(source.read())

    def run(batches):
        codec = _codec(shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                ids = codec.encode(piece.column(piece.num_columns - 1).fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        *piece.columns[:-1],
                        pa.array(ids, pa.binary()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array([codec.decode(i) for i in ids], pa.binary()),
                    ],
                    names=[*piece.schema.names[:-1], *made],
                )

    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in made], F.col(f"`{text_col}`").alias("_text_to_encode"))
    return source.mapInArrow(run, schema_with(source, "token_ids binary, n_tokens bigint, decoded binary", 1))
