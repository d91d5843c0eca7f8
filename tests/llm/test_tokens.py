"""Token files and byte-level BPE against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import byte_bpe, token_files
from churnlens.session import work_path


@pytest.fixture(scope="module")
def reference(tokenizers):
    found = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_all_texts_in_order(spark, odd_docs, odd_rows, no_docs, tokenizers, reference):
    folder = work_path(spark, "test_tokens", fresh=True)
    token_files.write_token_files(odd_docs, os.path.join(tokenizers, "byte_bpe_50k.json"), folder, end_id=2)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    ordered = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    start = 0
    for row, (doc_id, text, *_) in zip(rows, ordered, strict=True):
        ids = [*reference(text), 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["token_ids"]) == (doc_id, start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = work_path(spark, "test_tokens", fresh=True)
    token_files.write_token_files(no_docs, os.path.join(tokenizers, "byte_bpe_50k.json"), empty, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_prefix_encoding_matches_and_round_trips(odd_docs, no_docs, tokenizers, reference):
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    rows = byte_bpe.encode_texts(odd_docs, ranks).collect()
    texts = [r["text"] for r in odd_docs.collect()]
    assert sorted(r["decoded"] for r in rows) == sorted((t or "").encode() for t in texts)
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == reference(row["text"])
        assert row["n_tokens"] == len(row["token_ids"]) // 4
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


def test_appends_and_edits_equal_a_fresh_encoding(tokenizers):
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as source:
        vocabulary = byte_bpe.Vocabulary(source.read())
    text = b"internationalisation" * 30
    grown = byte_bpe.PrefixEncoding(vocabulary)
    for i in range(0, len(text), 7):
        grown.append(text[i : i + 7])
    assert grown.ids() == byte_bpe.PrefixEncoding(vocabulary, text).ids()
    for start, stop, new in [(0, 3, b"x"), (100, 100, b"believable"), (250, 290, b""), (len(text) - 2, len(text), b"ng")]:
        edited = byte_bpe.PrefixEncoding(vocabulary, text)
        edited.replace(start, stop, new)
        assert edited.last == byte_bpe.PrefixEncoding(vocabulary, text[:start] + new + text[stop:]).last
