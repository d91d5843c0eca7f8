"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from churnlens.llm import lexical_search
from churnlens.session import work_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

# Made-up queries: repeated words, a word that no text has, other scripts, no word at all, a shared id, and nulls.
QUERIES = [
    (1, "Kalo ka KA mir, lone 日本語 Größe"), (2, "ha text only absentword"), (3, "!!! ..."), (4, None), (5, "ka"), (5, "sumir vota ka"), (None, "end é ta"),
    (6, " ".join(["ka", "lo", "mir", "ta", "ne", "su", "vo", "ri", "kalo", "lomir", "mirta", "tane", "nesu"])),
]


def _expected(rows, queries, k):
    docs = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    total, all_terms = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    own = {}
    for i, text in queries:
        own.setdefault(i, set()).update(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in own.items():
        scored = []
        for doc_id, counts, n in docs:
            m = 100 - 90 + (90 * n * total) // all_terms
            weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) for t in terms}
            score = sum(weight[t] * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 8 * m)) for t in terms if counts[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("k", "queries_a_pass"), [(3, 500), (10, 2)])
def test_search_finds_the_best_documents(spark, odd_docs, odd_rows, monkeypatch, k, queries_a_pass):
    monkeypatch.setattr(lexical_search, "QUERIES_A_PASS", queries_a_pass)
    monkeypatch.setattr(lexical_search, "DOCUMENTS_A_STEP", 4)
    words = " ".join(t or "" for _, t, *_ in odd_rows).split()
    more = [(100 + i, " ".join(words[i * 7 % 3000 : i * 7 % 3000 + 5 + i % 60])) for i in range(300)]
    more += [(900, "ka " * 400), (901, "ka " * 400), (902, "kalo " * 300 + "ka")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id bigint, text string").repartition(5))
    index = lexical_search.build_index(docs, work_path(spark, "test_search", fresh=True))
    queries = spark.createDataFrame([(*q, 7) for q in QUERIES], "item_id bigint, text string, score int")
    found = lexical_search.search(index, queries, k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == _expected([r[:2] for r in odd_rows] + more, QUERIES, k)


def test_search_without_documents_or_queries(spark, odd_docs, no_docs):
    queries = spark.createDataFrame(QUERIES, "item_id bigint, text string")
    empty = lexical_search.build_index(no_docs, work_path(spark, "test_search", fresh=True))
    assert lexical_search.search(empty, queries).count() == 0
    index = lexical_search.build_index(odd_docs, work_path(spark, "test_search", fresh=True))
    assert lexical_search.search(index, queries.where("false")).count() == 0
