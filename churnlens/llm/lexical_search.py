"""Ranked search for whole documents by the words of a query.

The index holds, for each document, its distinct terms with their frequencies
and a sketch: terms are hashed to coordinates, and each coordinate keeps the
highest frequency of the terms that fell on it. A document can score no more
for a query than its sketch says, so a search reads all sketches, takes the
documents with the highest bounds first, scores them exactly from their terms,
and stops when no bound reaches the best scores found so far.
"""

from __future__ import annotations

import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Coordinates for each distinct term, in each of the two halves of a sketch.
SPREAD = 16
#: A stored frequency of 255 stands for any from there on.
MOST = 255
#: Queries that share one pass over the index.
QUERIES_A_PASS = 500
#: Documents whose bounds are computed together.
DOCUMENTS_A_STEP = 256

_INDEX = "doc_id bigint, n_terms bigint, sketch binary, terms binary, frequencies array<int>"
# Letters, digits and all bytes of other characters than ASCII form terms; the rest parts them.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _places(terms: list[bytes]) -> np.ndarray:
    """Two hashes of each term, one row for each half of a sketch."""
    hashed = np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)
    return np.stack([hashed & np.uint64(0xFFFFFFFF), hashed >> np.uint64(32)]).astype(np.int64)


def sketch_of(terms: list[bytes], frequencies: np.ndarray) -> bytes:
    """The highest frequency on each coordinate, packed, as most are 0; each half is ``SPREAD`` to twice ``SPREAD`` times as wide as there are terms."""
    width = 1 << max(6, (SPREAD * len(terms) - 1).bit_length())
    sketch = np.zeros((2, width), np.uint8)
    rising = np.argsort(frequencies, kind="stable")
    highest = np.minimum(frequencies[rising], MOST)
    for half, places in zip(sketch, _places(terms)[:, rising]):
        half[places & (width - 1)] = highest  # of terms on one coordinate, the last and so the highest stays
    return zlib.compress(sketch.tobytes(), 1)


def build_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the index of ``docs`` to ``folder`` and return it.

    Rows whose text is null or has no term are left out, since no query finds
    them. Rows that share an id stay apart. No shuffle.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                rows = []
                for doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1)):
                    counts = Counter(terms_of(text.as_py()))
                    if counts:
                        terms, times = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
                        rows.append((doc_id, int(times.sum()), sketch_of(terms, times), b" ".join(terms), times))
                if rows:
                    ids, sizes, sketches, terms, times = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(terms, pa.binary()), pa.array(times, pa.list_(pa.int32()))],
                        names=["doc_id", "n_terms", "sketch", "terms", "frequencies"],
                    )

    source = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    source.mapInArrow(run, _INDEX).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


class QueryBlock:
    """Queries that are searched together: their distinct terms, and which terms each one holds."""

    def __init__(self, queries: list[list[bytes]]):
        self.terms = sorted(set().union(*queries))
        self.number = {t: i for i, t in enumerate(self.terms)}
        own = [sorted({self.number[t] for t in q}) for q in queries]
        self.size, self.places = len(queries), _places(self.terms)
        self.term = np.array([t for q in own for t in q], np.int64)
        self.starts = np.cumsum([0, *map(len, own)])[:-1]
        self.weight = np.zeros(len(self.terms), np.int64)
        self.documents, self.all_terms = 0, 0

    def weigh(self, documents: int, all_terms: int, found_in: np.ndarray) -> None:
        """Set the weight of each term from the number of documents that hold it."""
        self.documents, self.all_terms = documents, all_terms
        self.weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * found_in + 1))).astype(np.int64)

    def scores(self, frequencies: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Documents by queries: the scores that these frequencies of all terms give."""
        length = 100 - 90 + (90 * n_terms * self.documents) // self.all_terms
        impacts = self.weight * ((1_000_000_000 * frequencies) // np.maximum(1000 * frequencies + 8 * length[:, None], 1))
        return np.add.reduceat(impacts[:, self.term], self.starts, axis=1)

    def bounds(self, packed: list[bytes], n_terms: np.ndarray) -> np.ndarray:
        """The scores that the documents could have at most."""
        sketches = [zlib.decompress(p) for p in packed]
        highest = np.zeros((len(sketches), len(self.terms)), np.int64)
        widths = np.array([len(s) // 2 for s in sketches])
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            halves = np.frombuffer(b"".join([sketches[i] for i in rows]), np.uint8).reshape(-1, 2, width)
            first, second = self.places & (width - 1)
            highest[rows] = np.minimum(halves[:, 0, first], halves[:, 1, second])
        highest[highest == MOST] = 1 << 31
        return self.scores(highest, n_terms)


class BestScores:
    """The best documents of every query so far; equal scores go by ascending id, a missing id first."""

    def __init__(self, block: QueryBlock, k: int):
        self.block, self.k = block, k
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(block.size)]
        self.least = np.ones(block.size, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for q in np.flatnonzero((scores >= self.least).any(axis=0)):
            rows = np.flatnonzero(scores[:, q] >= self.least[q])
            best = sorted([*self.found[q], *zip((-scores[rows, q]).tolist(), ids[rows].tolist())])[: self.k]
            self.found[q] = best
            if len(best) == self.k:
                self.least[q] = -best[-1][0]

    def search(self, batch: pa.RecordBatch) -> None:
        """Score the documents of ``batch`` in descending order of their bounds, while a bound reaches the best scores."""
        ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        sizes, terms, times = batch.column("n_terms").to_numpy(), batch.column("terms"), batch.column("frequencies")
        bounds = self.block.bounds(batch.column("sketch").to_pylist(), sizes)
        open_rows = np.arange(len(ids))
        while len(open_rows := open_rows[(bounds[open_rows] >= self.least).any(axis=1)]):
            order = np.argsort(-(bounds[open_rows] / self.least).max(axis=1), kind="stable")
            now, open_rows = open_rows[order[:32]], open_rows[order[32:]]
            exact = np.zeros((len(now), len(self.block.terms)), np.int64)
            for row, i in zip(exact, now.tolist()):
                number = self.block.number
                held = [(at, number[t]) for at, t in enumerate(terms[i].as_py().split(b" ")) if t in number]
                if held:
                    at, term = zip(*held)
                    row[list(term)] = times[i].values.to_numpy()[list(at)]
            self.add(ids[now], self.block.scores(exact, sizes[now]))


def _weigh(index: DataFrame, block: QueryBlock) -> None:
    """Count the documents that hold each term of the block; one row per term comes to the driver."""

    def count(batches):
        found = np.zeros(len(block.terms), np.int64)
        for batch in batches:
            for terms in batch.column(0):
                found[[block.number[t] for t in block.number.keys() & terms.as_py().split(b" ")]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": held, "documents": found[held]})

    totals = index.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    found_in = np.zeros(len(block.terms), np.int64)
    for row in index.select("terms").mapInArrow(count, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("n")).collect():
        found_in[row["term"]] = row["n"]
    block.weigh(totals["n"], totals["terms"], found_in)


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    ``index`` comes from ``build_index``. The score of a document sums, over the
    distinct terms of the query, the rarity of the term times its damped
    frequency in the document, less for longer documents. Documents without a
    term of the query are left out; equal scores go by ascending ``doc_id``.
    Queries that share an id are one query; those without a term find nothing.
    Queries are taken in groups of about 500, each with two passes over the index.
    """
    own = queries.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    passes = -(-own.count() // QUERIES_A_PASS) or 1
    found = [_search_block(index, own.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number), k) for number in range(passes)]
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)


def _search_block(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    terms: dict = {}
    for row in queries.collect():
        terms.setdefault(row["id"], []).extend(terms_of(row["text"]))
    ids = [i for i, own in terms.items() if own]
    named = queries.sparkSession.createDataFrame(list(enumerate(ids)), StructType([StructField("query", LongType()), queries.schema["id"]]))
    block = QueryBlock([terms[i] for i in ids])
    if ids:
        _weigh(index, block)
    shared = queries.sparkSession.sparkContext.broadcast(block)

    def run(batches):
        best = BestScores(shared.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows if ids else 0, DOCUMENTS_A_STEP):
                best.search(batch.slice(at, DOCUMENTS_A_STEP))
        found = [(q, doc_id, -score) for q, own in enumerate(best.found) for score, doc_id in own]
        if found:
            query, doc_ids, scores = map(np.array, zip(*found))
            missing = doc_ids == np.iinfo(np.int64).min
            yield pa.RecordBatch.from_pydict({"query": query, "doc_id": pa.array(doc_ids, mask=missing), "score": scores})

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = index.mapInArrow(run, "query bigint, doc_id bigint, score bigint").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).join(named, "query").select("id", "rank", "doc_id", "score")
