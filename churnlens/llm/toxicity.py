"""Toxicity of texts, from the most similar labelled examples.

Texts are vectors over word parts of five letters that mark toxic examples,
weighted by frequency and rarity (TF-IDF). A text's score comes from the
examples with the highest cosine, each voting with its similarity; the votes are
calibrated on the examples themselves. The nearest examples are also returned,
as evidence.

The examples lie in an inverted index: for each term, the blocks of examples
that hold it with the highest weight there. The sum of these weights bounds the
similarity of all examples in a block, so only blocks that may hold one of the
nearest are compared, and the nearest found are exact.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import schema_with, stored

#: Letters in a word part, its borders included.
PART = 5
#: Examples in a block of the index.
BLOCK = 32
#: Nearest examples that vote.
NEAREST = 15
#: Labelled rows to learn from, and examples in the index, at most; taken by a hash of their id.
MOST_LABELS = 50_000
MOST_EXAMPLES = 20_000
#: Terms, at most; those that mark toxic examples most clearly.
MOST_TERMS = 20_000

_WORD = re.compile(r"\w+")


def word_parts(word: str) -> list[str]:
    """The distinct runs of five letters in a word with its borders marked; a shorter word is one part."""
    marked = f"<{word}>"
    return list({marked[i : i + PART] for i in range(max(1, len(marked) - PART + 1))})


class TermCounter:
    """Term frequencies of texts; the known terms of each word seen are kept, for at most a million words."""

    def __init__(self, number: dict[str, int]):
        self.number, self.known = number, {}

    def _of_word(self, word: str) -> list[int]:
        found = [self.number[p] for p in word_parts(word) if p in self.number]
        if len(self.known) < 1_000_000:
            self.known[word] = found
        return found

    def count(self, text: str | None) -> Counter:
        found: Counter = Counter()
        for word, times in Counter(_WORD.findall((text or "").lower())).items():
            terms = self.known.get(word)
            for term in self._of_word(word) if terms is None else terms:
                found[term] += times
        return found


def marking_terms(examples: DataFrame, folder: str) -> list[str]:
    """The word parts that mark toxic examples.

    ``examples`` has ``text`` and ``toxic`` (0 or 1). A term is kept if most
    examples that hold it are toxic, and so many more than by chance that, of
    all terms tried, less than one in twenty such would be expected.
    """

    def count(batches):
        def table():
            return pa.RecordBatch.from_pydict({"term": list(seen), "toxic": [x for x, _ in seen.values()], "other": [y for _, y in seen.values()]})

        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                for term in {p for w in set(_WORD.findall((text.as_py() or "").lower())) for p in word_parts(w)}:
                    seen.setdefault(term, [0, 0])[0 if toxic else 1] += 1
                if len(seen) > 500_000:
                    yield table()
                    seen.clear()
        yield table()

    sizes = examples.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).first()
    n1, n0 = sizes["toxic"], sizes["other"]
    if not n1 or not n0:
        return []
    counted = examples.select("text", "toxic").mapInArrow(count, "term string, toxic bigint, other bigint")
    terms = stored(counted.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b")), f"{folder}/terms")
    a, b, n = F.col("a"), F.col("b"), n1 + n0

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    held = a + b
    surprise = part(a, held * n1 / n) + part(b, held * n0 / n) + part(n1 - a, (n - held) * n1 / n) + part(n0 - b, (n - held) * n0 / n)
    clear = terms.withColumn("surprise", surprise).where((a > b) & (a * n0 > b * n1) & (F.col("surprise") > float(np.log(20 * max(terms.count(), 1)))))
    return sorted(r["term"] for r in clear.orderBy(F.desc("surprise"), "term").limit(MOST_TERMS).collect())


def _with_terms(rows: DataFrame, terms: list[str]) -> DataFrame:
    """``rows``, whose last column is a text, with its ``terms`` and ``times`` instead; a map without a shuffle."""
    shared = rows.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def run(batches):
        counter = TermCounter(shared.value)
        for batch in batches:
            found = [sorted(counter.count(t.as_py()).items()) for t in batch.column(batch.num_columns - 1)]
            lists = [pa.array([[x[i] for x in own] for own in found], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *lists], names=[*batch.schema.names[:-1], "terms", "times"])

    return rows.mapInArrow(run, schema_with(rows, "terms array<int>, times array<int>", 1))


class ExampleIndex:
    """Labelled vectors of length one, in blocks of similar ones, with the highest weight of each term in each block."""

    def __init__(self, ids: list[int | None], labels: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        order = sorted(range(len(ids)), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), vectors[i][0].tolist(), ids[i] is not None, ids[i] or 0))
        self.ids, self.labels = [ids[i] for i in order], np.array([labels[i] for i in order], float)
        rows = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        terms = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, int)])
        weights = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])
        by_term = np.lexsort((rows, terms))
        self.rows, self.weights = rows[by_term], weights[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        place = terms[by_term] * (len(order) // BLOCK + 1) + self.rows // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.blocks, self.block_of = self.rows[first] // BLOCK, place[first] // (len(order) // BLOCK + 1)
        self.highest = np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.posting = np.append(first, len(place))
        self.block_starts = np.searchsorted(self.block_of, np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, left_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, and these; equal ones in the order of the index."""
        spans = [(self.block_starts[t], self.block_starts[t + 1], w) for t, w in zip(terms, weights)]
        at = np.concatenate([np.arange(i, j) for i, j, _ in spans] or [np.zeros(0, int)])
        own = np.concatenate([np.full(j - i, w) for i, j, w in spans] or [np.zeros(0)])
        blocks, inverse = np.unique(self.blocks[at], return_inverse=True)
        bounds = np.bincount(inverse, own * self.highest[at], len(blocks)) + 1e-9
        order = np.argsort(-bounds, kind="stable")
        entries = np.argsort(inverse, kind="stable")
        edges = np.searchsorted(inverse[entries], np.arange(len(blocks) + 1))
        found, cosines = np.zeros(0, int), np.zeros(0)
        for start in range(0, len(order), 8):
            some = order[start : start + 8]
            if len(found) == k and bounds[some[0]] < cosines[-1]:
                break
            use = np.concatenate([entries[edges[b] : edges[b + 1]] for b in some])
            first, stop = self.posting[at[use]], self.posting[at[use] + 1]
            postings = np.repeat(first - np.concatenate([[0], np.cumsum(stop - first)[:-1]]), stop - first) + np.arange((stop - first).sum())
            rows, of = np.unique(self.rows[postings], return_inverse=True)
            sums = np.bincount(of, np.repeat(own[use], stop - first) * self.weights[postings], len(rows))
            kept = rows != left_out
            found, cosines = np.concatenate([found, rows[kept]]), np.concatenate([cosines, np.round(sums[kept], 9)])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


@dataclass
class ToxicityModel:
    """What ``score_toxicity`` needs: the terms, their rarity, the examples, and the calibration of the votes."""

    terms: list[str]
    rarity: np.ndarray
    index: ExampleIndex | None
    unmarked: float  # share of toxic ones among examples without any term
    slope: float = 1.0
    shift: float = 0.0
    known: dict = field(default_factory=dict, repr=False)

    def vector(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(times)) * self.rarity[terms]
        return weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def vote(self, terms: np.ndarray, weights: np.ndarray, left_out: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes as log odds; texts without a term stand by their own share, with one vote."""
        found, cosines = self.index.nearest(terms, weights, NEAREST, left_out)
        share = (self.unmarked + (cosines * self.index.labels[found]).sum()) / (1 + cosines.sum())
        return float(np.log(share / (1 - share))), found, cosines

    def score(self, terms: list[int], times: list[int]) -> tuple[float, list[dict]]:
        """The score of a text, and the three nearest examples."""
        key = tuple(terms), tuple(times)
        if not terms or self.index is None:
            return self.unmarked, []
        if key not in self.known:
            own = np.array(terms)
            odds, found, cosines = self.vote(own, self.vector(own, np.array(times)))
            score = float(1 / (1 + np.exp(-np.clip(self.slope * odds + self.shift, -30, 30))))
            near = [{"doc_id": self.index.ids[i], "similarity": float(c), "toxic": int(self.index.labels[i])} for i, c in zip(found[:3], cosines)]
            if len(self.known) >= 100_000:
                return score, near
            self.known[key] = score, near
        return self.known[key]


def _calibration(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from votes to labels, by Newton steps with a small penalty towards 1 and 0."""
    x, w = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + (w - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(w[0], 0.0)), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[ToxicityModel, DataFrame]:
    """The model learned from ``labels`` (an id and ``toxic``, 0 or 1), and all rows of ``docs`` with their terms.

    Of the labelled rows, at most 50,000 are learned from and at most 20,000
    with a term become examples, both taken by a hash of their id. Rows with a
    null id or label teach nothing, and equal texts count once. The rarity of
    terms comes from all rows of ``docs``. With labels of one kind only, every
    text gets that label; without any, 0.5. The rows come back without
    their text, with ``terms`` and ``times`` for ``score_toxicity``; they are
    stored below ``folder``.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col), F.col("toxic").cast("int").alias("toxic"))
    chosen = stored(known.distinct().orderBy(F.xxhash64(id_col), id_col).limit(MOST_LABELS), f"{folder}/labels")
    texts = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text")).where(F.col("text").isNotNull())
    distinct = texts.join(F.broadcast(chosen), id_col).groupBy(F.xxhash64("text"), F.length("text")).agg(F.min_by(F.struct(id_col, "text", "toxic"), id_col).alias("row"))
    examples = stored(distinct.select("row.*"), f"{folder}/examples")
    terms = marking_terms(examples, folder)

    kept = docs.drop(text_col, "terms", "times")
    source = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.col(f"`{text_col}`").alias("_text"))
    described = stored(_with_terms(source, terms), f"{folder}/documents")
    vectors = _with_terms(examples.select(id_col, "toxic", "text"), terms)
    marked = stored(vectors, f"{folder}/vectors")
    sizes = marked.groupBy((F.size("terms") > 0).alias("marked"), "toxic").count().collect()
    count = {(r["marked"], r["toxic"]): r["count"] for r in sizes}
    toxic, other = (sum(n for (_, label), n in count.items() if label == kind) for kind in (1, 0))
    if not toxic or not other:
        return ToxicityModel(terms, np.zeros(0), None, 1.0 if toxic else 0.0 if other else 0.5), described

    plain = count.get((False, 1), 0), count.get((False, 0), 0)
    unmarked = (plain[0] + toxic / (toxic + other)) / (sum(plain) + 1)
    rarity = np.zeros(len(terms))
    totals = described.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    documents = described.count()
    for row in totals:
        rarity[row["term"]] = np.log((documents + 1) / row["count"])
    model = ToxicityModel(terms, rarity, None, float(unmarked))
    rows = marked.where(F.size("terms") > 0).orderBy(F.xxhash64(id_col), id_col).limit(MOST_EXAMPLES).collect()
    if rows:
        own = [np.array(r["terms"]) for r in rows]
        weights = [model.vector(t, np.array(r["times"])) for t, r in zip(own, rows)]
        model.index = ExampleIndex([r[id_col] for r in rows], [r["toxic"] for r in rows], list(zip(own, weights)), len(terms))
        place = {i: at for at, i in enumerate(model.index.ids)}
        some = range(0, len(rows), max(1, len(rows) // 2000))
        odds = np.array([model.vote(own[i], weights[i], place[rows[i][id_col]])[0] for i in some])
        model.slope, model.shift = _calibration(odds, np.array([rows[i]["toxic"] for i in some], float))
    return model, described


def score_toxicity(described: DataFrame, model: ToxicityModel) -> DataFrame:
    """``described`` with ``score`` (0 to 1, higher is more toxic) and ``evidence`` in place of its terms.

    ``evidence`` lists the nearest examples with their similarity and label.
    Texts that are null, empty or without a known term get the share of toxic
    ones among such examples, and no evidence.
    """
    kept = described.drop("terms", "times", "score", "evidence")
    source = described.select(*[F.col(f"`{c}`") for c in kept.columns], "terms", "times")
    shared = described.sparkSession.sparkContext.broadcast(model)
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))

    def run(batches):
        for batch in batches:
            found = [shared.value.score(*x) for x in zip(batch.column("terms").to_pylist(), batch.column("times").to_pylist())]
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], near)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], names=[*batch.schema.names[:-2], "score", "evidence"])

    added = "score double, evidence array<struct<doc_id: bigint, similarity: double, toxic: int>>"
    return source.mapInArrow(run, schema_with(source, added, 2))
