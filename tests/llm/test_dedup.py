"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, near_dedup, repeated_text, resharding
from churnlens.session import work_path
from tests.llm.conftest import prose


def test_exact_copies_keep_one_row_with_the_largest_id(odd_docs, odd_rows, no_docs):
    rows = exact_dedup.exact_copies(odd_docs.drop("group_size")).collect()
    sizes = Counter(r[1] or "" for r in odd_rows)
    assert len(rows) == len(odd_rows)
    for row in rows:
        ids = [r[0] for r in odd_rows if (r[1] or "") == (row["text"] or "") and r[0] is not None]
        assert (row["group_size"], row["keep_id"]) == (sizes[row["text"] or ""], max(ids, default=None))
    assert Counter(r["text"] or "" for r in rows if r["kept"]) == Counter(set(sizes))
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(sizes)
    assert exact_dedup.exact_copies(no_docs).count() == 0


def _changed(text: str, at: list[int]) -> str:
    words = text.split()
    for i in at:
        words[i] = "zzz"
    return " ".join(words)


def test_near_copies_are_chained_and_others_left_alone(spark, odd_docs, odd_rows, no_docs):
    base = prose(10, 200)
    once, twice = _changed(base, [20]), _changed(base, [20, 60, 100])
    rows = [(10, base), (11, once), (12, twice), (13, _changed(base, list(range(0, 200, 8)))), (14, prose(11, 200)), (15, base.upper())]
    # a group larger than one block, whose members differ from each other
    rows += [(100 + i, _changed(prose(12, 300), [i % 290])) for i in range(700)]
    found = {r["doc_id"]: r for r in near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {found[i]["class_id"] for i in (10, 11, 12, 15)} == {10}
    assert [found[i]["class_id"] for i in (13, 14)] == [13, 14]
    assert {found[100 + i]["class_id"] for i in range(700)} == {100} and found[100]["class_size"] == 700
    kept = near_dedup.drop_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r[1] or "" for r in odd_rows}) - 1  # the long text with one more word
    assert near_dedup.near_copies(no_docs).count() == 0


def test_near_copies_in_scripts_without_spaces(spark):
    pick = random.Random(1)
    base = "".join(chr(pick.randrange(0x4E00, 0x5200)) for _ in range(200))
    rows = [(1, base), (2, base[:100] + "。" + base[101:]), (3, base[::-1])]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 3}


def _brute_force(rows: list[tuple]) -> Counter:
    """Row by row with a set of all 100-byte strings seen."""
    seen, out = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i : i + 100], (doc_id, i)) != (doc_id, i):
                gone[i : i + 100] = [True] * 100
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id, bytes(b for b, g in zip(data, gone) if not g), sum(gone), spans] += 1
    return out


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_repeated_passages_match_brute_force(spark, no_docs, block, monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    shared, line = prose(20, 40), "ha " * 70
    rows = [(None, prose(21, 50)), (1, f"{prose(22, 30)} {shared} {prose(23, 30)}"), (2, shared), (3, f"x{shared[5:]}{line}"), (4, None), (5, ""), (6, line)]
    rows += [(7, f"{prose(22, 30)} {shared}"), (8, prose(21, 50)), (9, "é" * 150), (10, shared[:99]), (11, shared[:100])]
    rows += [(20 + i, f"{prose(30 + i, 20)} {shared[i:]} {prose(60 + i, 20)}") for i in range(25)]
    found = repeated_text.cut_repeated_text(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert Counter((r["doc_id"], bytes(r["kept_bytes"]), r["n_removed"], r["n_spans"]) for r in found) == _brute_force(rows)
    assert repeated_text.cut_repeated_text(no_docs).count() == 0


def test_columns_named_like_inner_ones_pass_through(spark):
    """Made-up rows whose other columns have the names of intermediate and result columns."""
    names = ["_size", "_head", "component", "_group", "_class", "kept", "shard", "text_key", "_n", "_file"]
    rows = spark.createDataFrame([(i, "same words in both of them", *range(10)) for i in (1, 2)], ["doc_id", "text", *names])
    exact = exact_dedup.exact_copies(rows).collect()
    near = near_dedup.near_copies(rows).collect()
    moved = resharding.reshard(rows, F.col("_group"), 2, work_path(spark, "test_names", fresh=True)).collect()
    assert {(r["keep_id"], r["_size"], r["component"]) for r in exact} == {(2, 0, 2)}
    assert {(r["class_id"], r["component"], r["_class"]) for r in near} == {(1, 2, 4)}
    assert {(r["_group"], r["_n"], r["_file"]) for r in moved} == {(3, 8, 9)} and {r["slot"] for r in moved} == {0}
