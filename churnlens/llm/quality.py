"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents is described by the mean and covariance of a
few statistics of its texts. A document's score compares its Mahalanobis
distances to the two classes. Covariances are shrunk towards their diagonal,
so that they can be inverted when a class has few or near-constant rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import schema_with
from churnlens.llm.text_hashing import whole_texts, words
from churnlens.session import work_path

STATISTICS = ["length", "word_length", "line_length", "short_words", "repeated_words", "capitals", "digits", "sentence_marks", "symbols"]

#: Shares in short texts vary by chance, so each is counted with this many more units, of which this part counts.
USUAL_SIZE, USUAL_SHARE = 100, 0.02

_MARKS = np.isin(np.arange(256), list(b".,;:?'-"))
_SYMBOLS = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:?'-"])
_CAPITALS = np.isin(np.arange(256), range(65, 91))
_DIGITS = np.isin(np.arange(256), range(48, 58))


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text.

    Sizes are logarithms and shares go through the arcsine of the square root,
    which brings both near a normal shape. Empty texts have the values of a text of size 0.
    """
    found = [np.zeros((0, len(STATISTICS)))]
    for texts in whole_texts(column):
        sizes = np.diff(texts.offsets)
        own = words(texts)
        counts, lengths = np.diff(own.offsets), own.ends - own.starts
        again = np.zeros(len(lengths), bool)
        again[1:] = own.hashes[1:] == own.hashes[:-1]
        again[own.offsets[:-1][counts > 0]] = False

        def total(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
            return np.arcsin(np.sqrt((part + USUAL_SHARE * USUAL_SIZE) / (whole + USUAL_SIZE)))

        found.append(
            np.column_stack(
                [
                    np.log1p(sizes),
                    np.log1p(total(lengths, own.offsets) / np.maximum(counts, 1)),
                    np.log1p(sizes / (1 + total(texts.data == 10, texts.offsets))),
                    share(total(lengths <= 3, own.offsets), counts),
                    share(total(again, own.offsets), counts),
                    *[share(total(kind[texts.data], texts.offsets), sizes) for kind in (_CAPITALS, _DIGITS, _MARKS, _SYMBOLS)],
                ]
            )
        )
    return np.concatenate(found)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text and with ``statistics``; a map without a shuffle."""
    kept = docs.drop(text_col, "statistics")

    def run(batches):
        for batch in batches:
            values = text_statistics(batch.column(batch.num_columns - 1))
            flat = pa.array(np.ascontiguousarray(values).ravel(), pa.float64())
            offsets = pa.array(np.arange(len(values) + 1) * len(STATISTICS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, flat)], names=[*batch.schema.names[:-1], "statistics"]
            )

    source = docs.select(*[F.col(f"`{c}`") for c in kept.columns], F.col(f"`{text_col}`").alias("_text"))
    return source.mapInArrow(run, schema_with(source, "statistics array<double>", 1))


@dataclass
class ClassShape:
    """Mean, inverted Cholesky factor and log-density constant of one class."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * np.sum(((rows - self.mean) @ self.whiten.T) ** 2, axis=1)


def _shape(n: float, sums: np.ndarray, products: np.ndarray, share: float, shrinkage: float, floor: np.ndarray) -> ClassShape:
    mean = sums / n
    covariance = products / n - np.outer(mean, mean)
    diagonal = np.diag(np.maximum(np.diag(covariance), 0) + floor)
    factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + np.diag(floor))
    return ClassShape(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))


@dataclass
class QualityModel:
    """The two classes; ``good`` is null if only one label was seen, ``only`` is then its score."""

    good: ClassShape | None
    bad: ClassShape | None
    only: float = 0.5

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How likely label 1 is, from 0 to 1."""
        if self.good is None or self.bad is None:
            return np.full(len(rows), self.only)
        difference = np.clip(self.good.log_density(rows) - self.bad.log_density(rows), -500, 500)
        return 1 / (1 + np.exp(-difference))


def fit_quality(labelled: DataFrame, label_col: str = "quality", shrinkage: float = 0.01) -> QualityModel:
    """Learn from ``statistics`` and a 0/1 label; rows with a null label are left out.

    Spark adds up counts, sums and products over all labelled rows; the driver
    only sees these sums, whose number depends on the statistics alone.
    """
    d = len(STATISTICS)
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("statistics")[i] for i in range(d)]
    rows = labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("s"), F.array(*[F.sum(x[i] * x[j]) for i, j in upper]).alias("p")
    )
    seen = {}
    for row in rows.collect():
        products = np.zeros((d, d))
        for (i, j), value in zip(upper, row["p"]):
            products[i, j] = products[j, i] = value
        seen[row["label"]] = (row["n"], np.array(row["s"]), products)
    if len(seen) < 2:
        return QualityModel(None, None, float(next(iter(seen), 0.5)))
    n = sum(s[0] for s in seen.values())
    mean = sum(s[1] for s in seen.values()) / n
    floor = 1e-4 * (np.diag(sum(s[2] for s in seen.values())) / n - mean**2) + 1e-9
    good, bad = (_shape(*seen[k], seen[k][0] / n, shrinkage, floor) for k in (1, 0))
    return QualityModel(good, bad)


def learn_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id") -> tuple[QualityModel, DataFrame]:
    """The model learned from the labels of the ``usable`` rows, and all rows with their statistics.

    Texts are read once: the statistics are stored in the shared folder, and
    both learning and scoring start from there.
    """
    spark = docs.sparkSession
    path = work_path(spark, "text_statistics", fresh=True)
    with_statistics(docs).write.parquet(path)
    described = spark.read.parquet(path)
    known = labels.select(F.col(id_col), F.col("quality").alias("_label"))
    return fit_quality(described.where(usable).join(known, id_col), "_label"), described


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """``described`` with ``score`` in place of ``statistics``."""
    kept = described.drop("statistics", "score")

    def run(batches):
        for batch in batches:
            rows = batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.scores(rows))], names=[*batch.schema.names[:-1], "score"])

    source = described.select(*[F.col(f"`{c}`") for c in kept.columns], "statistics")
    return source.mapInArrow(run, schema_with(source, "score double", 1))


def drop_low_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``least``; a map without a shuffle."""
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.scores(text_statistics(batch.column(at))) >= least))

    return docs.mapInArrow(run, docs.schema)
