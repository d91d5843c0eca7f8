"""Toxicity scores: the nearest examples against all cosines, and held-out accuracy on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlens.llm import toxicity
from churnlens.session import work_path
from tests.llm.conftest import prose

# Made-up words that stand for insults.
MARKS = ["glubbert", "snorfle", "wuzzock", "plimbat"]


def _texts(first: int, n: int) -> list[tuple]:
    out = []
    for i in range(first, first + n):
        pick, words = random.Random(i), prose(i, 30 + i % 50).split()
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(MARKS) + pick.choice(["", "s", "ing"]))
        out.append((i, " ".join(words), toxic))
    return out


def test_nearest_examples_are_exact():
    pick = np.random.default_rng(5)
    vectors = []
    for _ in range(700):
        terms = np.sort(pick.choice(60, pick.integers(1, 6), replace=False))
        weights = pick.integers(1, 4, len(terms)).astype(float)
        vectors.append((terms, weights / np.sqrt((weights**2).sum())))
    index = toxicity.ExampleIndex(list(range(700)), [0] * 700, vectors, 60)
    dense = np.zeros((700, 60))
    for row, i in zip(dense, index.ids):
        row[vectors[i][0]] = vectors[i][1]
    for terms, weights in vectors[:200]:
        cosines = np.round(dense[:, terms] @ weights, 9)
        expected = np.lexsort((np.arange(700), -cosines))[:15]
        found, got = index.nearest(terms, weights, 15)
        held = cosines[expected] > 0
        assert found.tolist() == expected[held].tolist()
        assert np.allclose(got, cosines[expected][held])


def test_toxicity_of_unseen_texts(spark, odd_docs):
    seen, unseen = _texts(0, 600), _texts(5000, 200)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in seen + unseen], "doc_id bigint, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, int(x)) for i, _, x in seen] + [(None, 1), (1, None), (77777, 0)], "doc_id bigint, toxic int")
    model, described = toxicity.learn_toxicity(docs, labels, work_path(spark, "test_toxicity", fresh=True))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(described, model).collect()}
    assert len(found) == 800
    right = [(found[i]["score"] >= 0.5) == x for i, _, x in unseen]
    assert np.mean(right) >= 0.98
    near = next(found[i]["evidence"] for i, _, x in unseen if x)
    assert near[0]["toxic"] == 1 and near[0]["doc_id"] < 600 and 0 < near[0]["similarity"] <= 1


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (5, 0)], None)])
def test_odd_texts_and_few_labels(spark, odd_docs, odd_rows, no_docs, labels, expected):
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model, described = toxicity.learn_toxicity(odd_docs, table, work_path(spark, "test_toxicity", fresh=True))
    rows = toxicity.score_toxicity(described, model).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)
    assert expected is None or {r["score"] for r in rows} == {expected}
    model, described = toxicity.learn_toxicity(no_docs, table, work_path(spark, "test_toxicity", fresh=True))
    assert toxicity.score_toxicity(described, model).count() == 0
