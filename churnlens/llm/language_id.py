"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed letter groups, and a
softmax over a linear layer gives the languages' probabilities. The model is
trained by stochastic gradient descent on a bounded sample of labelled texts.
Texts whose best probability falls below what nearly all labelled texts reach
are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import schema_with
from churnlens.llm.text_hashing import Texts, mix, whole_texts

UNKNOWN = "und"
BUCKET_BITS = 16
GROUP_SIZES = (2, 3, 4)

#: Bytes as they count: letters in lower case, everything else in ASCII as one space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text number of every group of 2 to 4 bytes that has no space inside.

    A space may be the first or last byte, which marks where words begin and end.
    """
    data = np.empty(len(texts.data) + 2 * len(texts) + 2, np.uint8)
    data.fill(32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    data[np.arange(len(owner)) + 2 * owner + 1] = _PLAIN[texts.data]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets) + 2)
    wide, inner = data.astype(np.uint64), data != 32
    buckets, owners = [], []
    value, solid = wide[: len(rows)], None
    for size in range(2, max(GROUP_SIZES) + 1):
        n = len(rows) - size + 1
        if n <= 0:
            break
        value = (value[:n] << np.uint64(8)) | wide[size - 1 : size - 1 + n]
        solid = inner[:n] | inner[1 : n + 1] if size == 2 else (inner[1 : n + 1] if size == 3 else solid[:n] & inner[size - 2 : size - 2 + n])
        used = np.flatnonzero(solid & (rows[:n] == rows[size - 1 : size - 1 + n]))
        buckets.append((mix(value[used] + np.uint64(size << 40)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(rows[used])
    if not buckets:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate(buckets), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Languages with what each bucket adds to their scores, and the rejection limit."""

    languages: list[str]
    effects: np.ndarray
    scale: float
    limit: float

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text; texts without a letter get equal values."""
        found = [np.zeros((0, len(self.languages)))]
        for texts in whole_texts(column, lower=True, chunk_bytes=500_000):
            buckets, owners = subwords(texts)
            counts = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
            scores = np.column_stack([np.bincount(owners, e[buckets], len(texts)) for e in self.effects.T]) / counts[:, None]
            found.append(_softmax(scores * self.scale))
        return np.concatenate(found)


def _softmax(scores: np.ndarray) -> np.ndarray:
    values = np.exp(scores - scores.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def train(
    texts: list[str], labels: list[str], dimensions: int = 16, passes: int = 8, rate: float = 2.0, accepted: float = 0.995, seed: int = 7
) -> LanguageModel:
    """Fit embeddings and linear layer on four fifths of the texts, and calibrate on the rest.

    Calibration scales the scores so that the probabilities fit best, then
    sets the limit that a share ``accepted`` of the held-back texts reach.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels], int)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 1 / dimensions, (2**BUCKET_BITS, dimensions))
    layer = np.zeros((dimensions, len(languages)))
    bags = []
    for run in whole_texts(pa.array(texts, pa.string()), lower=True):
        buckets, owners = subwords(run)
        order = np.argsort(owners, kind="stable")
        for own in np.split(buckets[order], np.cumsum(np.bincount(owners, minlength=len(run)))[:-1]):
            used, counts = np.unique(own, return_counts=True)
            bags.append((used, counts / max(len(own), 1)))
    order = random.permutation(len(bags))
    held, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    steps = passes * len(fitted)
    for step in range(steps):
        if step % len(fitted) == 0:
            random.shuffle(fitted)
        at = fitted[step % len(fitted)]
        used, shares = bags[at]
        average = shares @ embeddings[used]
        error = _softmax((average @ layer)[None])[0]
        error[target[at]] -= 1
        now = rate * (1 - step / steps)
        toward = layer @ error
        layer -= now * np.outer(average, error)
        embeddings[used] -= now * np.outer(shares, toward) * len(used) ** 0.5
    effects = embeddings @ layer
    held = held if len(held) else fitted
    scores = np.array([shares @ effects[used] for used, shares in (bags[i] for i in held)]).reshape(len(held), len(languages))
    truth = (np.arange(len(held)), target[held])
    scales = np.geomspace(0.1, 30, 60)
    fits = [-np.log(_softmax(scores * s)[truth] + 1e-12).mean() + 1e-4 * s for s in scales]
    scale = float(scales[int(np.argmin(fits))])
    limit = float(np.quantile(_softmax(scores * scale).max(axis=1), 1 - accepted))
    return LanguageModel(languages, effects.astype(np.float32), scale, limit)


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 500) -> LanguageModel:
    """Train on about ``per_language`` whole texts of each language, sampled by the hash of the text.

    Rows without text or label are left out. Languages with fewer texts give all they have.
    """
    text, label = F.col(f"`{text_col}`"), F.col(f"`{label_col}`")
    usable = labelled.where(text.isNotNull() & label.isNotNull()).select(text.alias("text"), label.alias("label"))
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not sizes:
        raise ValueError("no labelled text to learn from")
    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = sorted((r["text"], r["label"]) for r in usable.where(place < share[F.col("label")]).collect())
    return train([t for t, _ in sample], [x for _, x in sample])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``rejected``; no shuffle.

    Null texts and texts without a letter get ``und`` with score 0 and are
    rejected. Input columns with these names are replaced.
    """
    made = ["lang_pred", "score", "rejected"]
    kept = docs.drop(text_col, *made)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            lettered = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
            chances = model.probabilities(batch.column(batch.num_columns - 2))
            best = chances.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-2],
                    pa.array(np.where(lettered, names[chances.argmax(axis=1)], UNKNOWN), pa.string()),
                    pa.array(np.where(lettered, best, 0.0)),
                    pa.array(~lettered | (best < model.limit)),
                ],
                names=[*batch.schema.names[:-2], *made],
            )

    text = F.col(f"`{text_col}`")
    source = docs.select(
        *[F.col(f"`{c}`") for c in kept.columns], text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    )
    return source.mapInArrow(run, schema_with(source, "lang_pred string, score double, rejected boolean", 2))
