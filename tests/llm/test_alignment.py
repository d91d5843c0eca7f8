"""Tokenizer alignment against a plain count of all links."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm import tokenizer_alignment, token_files
from churnlens.session import work_path

RESULT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _expected(rows, folder):
    """Every document's groups by walking both token lists, and all links one by one."""
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {letter: value for value, letter in token_files.byte_letters().items()}

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    aligned = []
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        size_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        size_b = [bytes_b(i) for i in ids_b]
        groups = []
        if text and b"".join(size_a) == b"".join(size_b) == (" " + text).encode():
            i = j = 0
            while i < len(ids_a):
                left, right = [ids_a[i]], [ids_b[j]]
                at_a, at_b = len(size_a[i]), len(size_b[j])
                i, j = i + 1, j + 1
                while at_a != at_b:
                    if at_a < at_b:
                        left.append(ids_a[i])
                        at_a, i = at_a + len(size_a[i]), i + 1
                    else:
                        right.append(ids_b[j])
                        at_b, j = at_b + len(size_b[j]), j + 1
                groups.append((left, right))
        aligned.append((doc_id, groups))
    links = [[(x, y) for left, right in groups for x in left for y in right] for _, groups in aligned]
    count = Counter(pair for found in links for pair in set(found))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for (doc_id, groups), found in zip(aligned, links):
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if groups else ""
        sizes = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups)
        out.append((doc_id, *sizes, len(groups), len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found), digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("links_listed", [1024, 0])
def test_alignment_counts_every_link(spark, odd_docs, odd_rows, tokenizers, monkeypatch, links_listed):
    monkeypatch.setattr(tokenizer_alignment, "LISTED_LINKS", links_listed)
    extra = [  # made-up texts with runs of spaces, bytes without a piece, and repeats that the tokenizers cut differently
        (20, "  two  spaces   and\ttabs \n\n ends here  "), (21, " "), (22, "▁ looks like a space"), (23, "ab" * 700), (24, "don't we'll <s> </s> <unk> <0x41>"),
        (25, "　 wide  \x00 zero"), (26, "ไทย 中文 ½ ﬁ é é"), (27, "a"), (28, "1234567 12,345.67 %%% *** $$$"), (29, "the idiotthble inean eranenes, whou."),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id bigint, text string"))
    folder = work_path(spark, "test_alignment", fresh=True)
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = tokenizer_alignment.align_tokenizers(docs, *files, folder).select(*RESULT).collect()
    assert sorted(map(tuple, found), key=repr) == _expected([r[:2] for r in odd_rows] + extra, tokenizers)


def test_alignment_of_nothing(spark, no_docs, tokenizers):
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert tokenizer_alignment.align_tokenizers(no_docs, *files, work_path(spark, "test_alignment", fresh=True)).count() == 0


def test_few_blocks_are_written_at_once(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "BLOCKS_AT_ONCE", 1, raising=False)
    docs = spark.createDataFrame([(i, " ka" * 350_000) for i in range(3)], "doc_id bigint, text string").coalesce(1)  # each fills a block
    folder = work_path(spark, "test_alignment", fresh=True)
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizer_alignment.align_tokenizers(docs, *files, folder)
    stored = [pq.ParquetFile(f).metadata for f in Path(folder.removeprefix("file:"), "blocks").glob("*.parquet")]
    assert [m.row_group(i).num_rows for m in stored for i in range(m.num_row_groups)] == [1, 1, 1]
