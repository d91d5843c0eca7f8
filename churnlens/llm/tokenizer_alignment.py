"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends; all
tokens of one group that come from different tokenizers are linked. Most groups
hold one token of each with the same bytes, and an array from ids of the first
tokenizer to ids of the second tells which. These links are counted in arrays as
long as the vocabulary; only the links of other groups are shuffled, once for
each block of documents that holds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.token_files import LibraryEncoder, byte_letters
from churnlens.llm.word_ids import WordIds, encode_joined

#: Characters of text in a block; a longer text is a block of its own.
BLOCK_CHARS = 1_000_000
#: Blocks that are written and read at once. A block is one row of megabytes, and Parquet would gather at least a hundred rows in memory.
BLOCKS_AT_ONCE = 8
#: Words whose ids a worker stores, for each tokenizer.
KEPT_WORDS = 200_000
#: Links of a group that are listed one by one; larger groups are counted by distinct ids.
LISTED_LINKS = 1024

_PIECE_SPACE = "▁"
_PER_DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_BLOCK = (
    "block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, same_ends array<int>, same_ids array<int>, same_times array<int>, "
    "pair_ends array<int>, pair_at array<int>, pair_times array<int>, pairs array<bigint>, pair_documents array<int>"
)
_RESULT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class PieceEncoder:
    """Ids from a sentence-piece model, which adds the space before a text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.opens = np.array([p.startswith(_PIECE_SPACE) for p in self.pieces])
        # Merges stay within words if a space can only begin a piece and the model keeps all spaces.
        self.by_word = not any(_PIECE_SPACE in p.lstrip(_PIECE_SPACE) for p in self.pieces) and self.model.decode(self.model.encode("a  a ")) == "a  a "
        self.known = WordIds(self._encode_words, kept=KEPT_WORDS)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode([t[1:] for t in texts], num_threads=1)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        plain = [w for w in words if w[:1] == " " and w[1:].isalpha()]
        found = dict(zip(plain, encode_joined(plain, self._encode, self.opens, "u4")))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, (np.array(ids, "u4").tobytes() for ids in self._encode(rest))))
        return [found[w] for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of texts that all begin with the added space."""
        if not self.by_word:
            return [np.array(ids, "u4").tobytes() for ids in self._encode(texts)]
        whole = [t.endswith(" ") or _PIECE_SPACE in t for t in texts]
        by_word = iter(self.known.encode([t for t, alone in zip(texts, whole) if not alone]))
        return [np.array(self._encode([t])[0], "u4").tobytes() if alone else next(by_word) for t, alone in zip(texts, whole)]

    def token_bytes(self) -> list[bytes]:
        return [
            bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(_PIECE_SPACE, " ").encode()
            for i, p in enumerate(self.pieces)
        ]


def _byte_level_tokens(encoder: LibraryEncoder) -> list[bytes]:
    """The bytes of each id; special tokens and unused ids stand for none."""
    byte = {letter: value for value, letter in byte_letters().items()}
    tokens = [b""] * len(encoder.opens)
    for token, i in encoder.tokenizer.get_vocab(with_added_tokens=False).items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else b""
    return tokens


class TokenPair:
    """The two tokenizers, with what each id stands for and which ids of both stand for the same."""

    def __init__(self, definition: str, model: bytes):
        library, self.pieces = LibraryEncoder(definition, "I", KEPT_WORDS), PieceEncoder(model)
        self.library = library.texts
        tokens_a, tokens_b = _byte_level_tokens(library), self.pieces.token_bytes()
        # A piece written as a byte only stands in for characters without a piece, so a real piece goes first.
        by_bytes = {b: i for i, b in reversed(list(enumerate(tokens_b))) if b}
        by_bytes |= {b: i for i, b in enumerate(tokens_b) if b and not self.pieces.model.is_byte(i)}
        self.same = np.array([by_bytes.get(b, -1) if b else -1 for b in tokens_a], np.int64)
        self.bytes_a, self.bytes_b = np.array(tokens_a, object), np.array(tokens_b, object)
        self.size_a, self.size_b = (np.array([len(b) for b in t], np.int64) for t in (tokens_a, tokens_b))
        self.n_a, self.n_b = len(tokens_a), len(tokens_b)
        # Each id as text, followed by the sign that may come after it.
        a, b = [str(i) for i in range(self.n_a)], [str(i) for i in range(self.n_b)]
        self.signs = np.array([x + s for ids, s in ((a, ","), (a, "|"), (b, ","), (b, ";")) for x in ids], object)


@lru_cache(maxsize=1)
def _token_pair(definition: str, model: bytes) -> TokenPair:
    return TokenPair(definition, model)


def _total(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of ``times`` of each."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(times, starts)


class _Side:
    """The tokens of one tokenizer over the texts of a block."""

    def __init__(self, coded: list[bytes], sizes: np.ndarray):
        self.ids = np.frombuffer(b"".join(coded), "u4").astype(np.int64)
        self.edges = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype(np.int64)
        self.ends = np.cumsum(sizes[self.ids])

    def group(self, others: np.ndarray) -> None:
        """Number the groups, which end where a token of the other tokenizer ends too."""
        closes = others[np.searchsorted(others, self.ends)] == self.ends
        self.last = np.flatnonzero(closes)
        self.first = np.concatenate([[0], self.last[:-1] + 1])
        self.counts = self.last - self.first + 1
        self.group_of = np.repeat(np.arange(len(self.last)), self.counts)


def _kept_whole(data: list[bytes], coded: list[bytes], tokens: np.ndarray) -> np.ndarray:
    """Which texts the tokens spell byte for byte."""
    return np.array([b"".join(tokens[np.frombuffer(c, "u4")].tolist()) == d for d, c in zip(data, coded)], bool)


def _irregular_links(a: _Side, b: _Side, groups: np.ndarray, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids (as one number) and times of every link in these groups."""
    links = a.counts[groups] * b.counts[groups]
    listed, n = groups[links <= LISTED_LINKS], links[links <= LISTED_LINKS]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    of, width = np.repeat(listed, n), np.repeat(b.counts[listed], n)
    pairs = a.ids[a.first[of] + within // width] * n_b + b.ids[b.first[of] + within % width]
    found = [(of, pairs, np.ones(len(of), np.int64))]
    for g in groups[links > LISTED_LINKS]:
        (ids_a, times_a), (ids_b, times_b) = (np.unique(s.ids[s.first[g] : s.last[g] + 1], return_counts=True) for s in (a, b))
        pairs = (ids_a[:, None] * n_b + ids_b).ravel()
        found.append((np.full(len(pairs), g), pairs, (times_a[:, None] * times_b).ravel()))
    return tuple(np.concatenate(c) for c in zip(*found))


def _group_digests(a: _Side, b: _Side, v: TokenPair, group_edges: np.ndarray) -> list[str]:
    """The hashes of ``a1,a2|b1;a3|b2,b3`` of each text: ids in order, groups apart by semicolons."""
    last_a, last_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    last_a[a.last], last_b[b.last] = True, True
    signs = np.empty(len(a.ids) + len(b.ids), np.int64)
    before_b = np.concatenate([[0], np.cumsum(b.counts)[:-1]])
    signs[np.arange(len(a.ids)) + before_b[a.group_of]] = a.ids + last_a * v.n_a
    signs[np.arange(len(b.ids)) + np.cumsum(a.counts)[b.group_of]] = 2 * v.n_a + b.ids + last_b * v.n_b
    ends = np.concatenate([[0], np.cumsum(a.counts + b.counts)])[group_edges]
    return [hashlib.sha256("".join(v.signs[signs[i:j]].tolist())[:-1].encode()).hexdigest() for i, j in zip(ends[:-1], ends[1:])]


def align_texts(texts: list[str | None], v: TokenPair) -> dict[str, np.ndarray | list]:
    """Group and link the tokens of a block of texts; the arrays are those of a stored block."""
    filled = np.array([i for i, t in enumerate(texts) if t], np.int64)
    spaced = [" " + texts[i] for i in filled]
    data = [t.encode() for t in spaced]
    coded_a, coded_b = v.library.encode(spaced), v.pieces.encode(spaced)
    whole = _kept_whole(data, coded_a, v.bytes_a) & _kept_whole(data, coded_b, v.bytes_b)
    own = filled[whole]
    a = _Side([c for c, w in zip(coded_a, whole) if w], v.size_a)
    b = _Side([c for c, w in zip(coded_b, whole) if w], v.size_b)
    n = {name: np.zeros(len(texts), np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    digests = np.full(len(texts), "", object)
    none = np.zeros(0, np.int64)
    same = pairs = none, none
    if len(own):
        a.group(b.ends)
        b.group(a.ends)
        text_of = np.repeat(own, np.diff(a.edges))[a.last]
        group_edges = np.searchsorted(a.last, a.edges)
        links = np.concatenate([[0], np.cumsum(a.counts * b.counts)])
        n["n_a"][own], n["n_b"][own] = np.diff(a.edges), np.diff(b.edges)
        n["n_groups"][own], n["n_links"][own] = np.diff(group_edges), np.diff(links[group_edges])
        digests[own] = _group_digests(a, b, v, group_edges)
        single = (a.counts == 1) & (b.counts == 1)
        regular = single & (v.same[a.ids[a.first]] == b.ids[b.first])
        of, found, times = _irregular_links(a, b, np.flatnonzero(~regular), v.n_b)
        alike = v.same[found // v.n_b] == found % v.n_b
        same = _total(
            np.concatenate([text_of[regular] * v.n_a + a.ids[a.first[regular]], text_of[of[alike]] * v.n_a + found[alike] // v.n_b]),
            np.concatenate([np.ones(regular.sum(), np.int64), times[alike]]),
        )
        pairs = _total(text_of[of[~alike]] * (v.n_a * v.n_b) + found[~alike], times[~alike])
    distinct, at = np.unique(pairs[0] % (v.n_a * v.n_b), return_inverse=True)
    bounds = np.arange(1, len(texts) + 1)
    return n | {
        "groups_sha256": digests.tolist(),
        "same_ends": np.searchsorted(same[0], bounds * v.n_a),
        "same_ids": same[0] % v.n_a,
        "same_times": same[1],
        "pair_ends": np.searchsorted(pairs[0], bounds * (v.n_a * v.n_b)),
        "pair_at": at,
        "pair_times": pairs[1],
        "pairs": distinct,
        "pair_documents": np.bincount(at, minlength=len(distinct)),
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts in runs of bounded size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(i)
            texts.append(text.as_py())
            size += len(texts[-1] or "") + 50
            if size >= BLOCK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.schema([(name, pa.list_(kinds[kind[6:-1]]) if kind.startswith("array") else kinds[kind]) for name, kind in fields])


def _one_value(value, kind: pa.DataType) -> pa.Array:
    """A column of one row."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    items = pa.array(value, kind.value_type)
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values`` that stop at ``ends``."""
    totals = np.concatenate([[0], np.cumsum(values)])[ends]
    return np.diff(totals, prepend=0)


def align_tokenizers(docs: DataFrame, definition_file: str, model_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link the tokens of both tokenizers in every text, and count each linked pair over the corpus.

    ``definition_file`` names a byte-level BPE definition (A) and ``model_file``
    a sentence-piece model (B); both encode the text after one space. One row
    per row of ``docs``: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent one of its A
    id, ties included), ``count_sum`` (over the links, in how many documents
    the pair is linked) and ``groups_sha256``.

    Null and empty texts, and texts that one of the tokenizers does not spell
    byte for byte, have no tokens: zeros and an empty hash. Rows that share an
    id are counted apart. Intermediate tables are written below ``folder``.
    """
    spark = docs.sparkSession
    with open(definition_file, encoding="utf-8") as definition, open(model_file, "rb") as model:
        shared = spark.sparkContext.broadcast((definition.read(), model.read()))
    vocabulary = _token_pair(*shared.value)
    n_a, n_b = vocabulary.n_a, vocabulary.n_b
    stored_schema, result_schema = _arrow_schema(_BLOCK), _arrow_schema(_RESULT)

    def align(batches):
        v, task = _token_pair(*shared.value), TaskContext.get().partitionId()
        for number, (ids, texts) in enumerate(_blocks(batches)):
            row = align_texts(texts, v) | {"block": task << 32 | number, "doc_id": ids}
            columns = [_one_value(row[f.name], f.type) for f in stored_schema]
            yield pa.RecordBatch.from_arrays(columns, schema=stored_schema)

    source = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    source.mapInArrow(align, _BLOCK).write.option("parquet.block.row.count.limit", BLOCKS_AT_ONCE).parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def count_same(batches):
        documents = np.zeros(n_a, np.int64)
        for batch in batches:
            documents += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_a)
        ids = np.flatnonzero(documents)
        yield pa.RecordBatch.from_pydict({"id": ids, "documents": documents[ids]})

    def by_id(rows: DataFrame, total) -> np.ndarray:
        """A number for each A id; at most one row per id comes to the driver."""
        out = np.zeros(n_a, np.int64)
        for row in rows.groupBy("id").agg(total("documents").alias("documents")).collect():
            out[row["id"]] = row["documents"]
        return out

    def list_pairs(batches):
        for batch in batches:
            for block, pairs, documents in zip(*batch.columns):
                of = np.full(len(pairs), block.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of), pa.array(np.arange(len(of), dtype=np.int32)), pairs.values, documents.values], names=["block", "at", "pair", "documents"]
                )

    same_documents = by_id(blocks.select("same_ids").mapInArrow(count_same, "id bigint, documents bigint"), F.sum)
    listed = blocks.select("block", "pairs", "pair_documents").mapInArrow(list_pairs, "block bigint, at int, pair bigint, documents int")
    listed.groupBy("pair").agg(F.sum("documents").alias("documents")).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    best_pair = by_id(counted.select(F.expr(f"pair div {n_b}").alias("id"), "documents"), F.max)
    known = spark.sparkContext.broadcast((same_documents, np.maximum(same_documents, best_pair)))

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        same_documents, best = known.value
        row = {name: block.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in block.column_names if name != "block"}
        documents = np.zeros(len(row["pairs"]), np.int64)
        documents[counts.column("at").to_numpy()] = counts.column("documents").to_numpy()
        same, times = row["same_ids"], row["same_times"].astype(np.int64)
        at, pair_times = row["pair_at"], row["pair_times"].astype(np.int64)
        is_best = documents == best[row["pairs"] // n_b]
        n_best = _sums(times * (same_documents[same] == best[same]), row["same_ends"]) + _sums(pair_times * is_best[at], row["pair_ends"])
        count_sum = _sums(times * same_documents[same], row["same_ends"]) + _sums(pair_times * documents[at], row["pair_ends"])
        columns = {name: block.column(name).combine_chunks().flatten() for name in _PER_DOCUMENT} | {"n_best": n_best, "count_sum": count_sum}
        return pa.Table.from_pydict({f.name: columns[f.name] for f in result_schema}, schema=result_schema)

    counts = listed.select("block", "at", "pair").join(counted, "pair").select("block", "at", "documents")
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, _RESULT)
