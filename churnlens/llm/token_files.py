"""Token ids as flat binary files with 64-bit document offsets.

Documents are ordered by id and dealt into ranges, one per task. Each task
writes three files that training code can map into memory:

``tokens-<n>.bin``   the ids of its documents, back to back, as little-endian
                     unsigned 16-bit integers (32-bit if the vocabulary needs it)
``offsets-<n>.bin``  one unsigned 64-bit offset per document, counted in tokens
                     from the start of the file, and the end offset
``ids-<n>.bin``      the document ids as signed 64-bit integers

Where a file begins in the whole collection is the sum of the token counts of
the files before it, so no task has to see more than its own range.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.shared_files import open_folder, write_whole
from churnlens.llm.word_ids import WordIds, encode_joined

#: Stands for a missing document id in the id files.
NO_ID = np.iinfo(np.int64).min

_PUNCTUATION = ".,;:!?"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class LibraryEncoder:
    """Ids of words from a tokenizer definition, as an array of ``typecode``; those of at most ``kept`` words are stored."""

    def __init__(self, definition: str, typecode: str, kept: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.typecode = Tokenizer.from_str(definition), typecode
        self.tokenizer.encode_special_tokens = True
        vocabulary, space = self.tokenizer.get_vocab(), byte_letters()[ord(" ")]
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self.texts = WordIds(self._encode_words, kept=kept)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Words of letters are encoded many at a time, and apart from punctuation at their end, a piece of its own."""
        cores = [w.rstrip(_PUNCTUATION) for w in words]
        plain = {c for c in set(cores) if c[:1] == " " and c[1:].isalpha()}
        known = self.texts.known
        new = [c for c in plain if c not in known]
        ids = dict(zip(new, encode_joined(new, self._encode, self.opens, self.typecode)))
        others = list({w[len(c) :] if c in plain else w for w, c in zip(words, cores)})
        rest = {w: array(self.typecode, e).tobytes() for w, e in zip(others, self._encode(others))}
        return [(ids.get(c) or known[c]) + rest[w[len(c) :]] if c in plain else rest[w] for w, c in zip(words, cores)]


@lru_cache(maxsize=2)
def _encoder(definition: str, typecode: str) -> WordIds:
    return LibraryEncoder(definition, typecode).texts


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the files; return the file table.

    One row per file: ``part``, ``documents``, ``tokens``, ``base`` (tokens in
    all files before it) and ``width`` (bytes per id). Null texts count as
    empty and hold only ``end_id``; rows with a null id come first; rows that
    share an id are ordered by text. An empty input gives no file. The file
    table is also stored in ``folder`` for later readers.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    vocabulary = json.loads(definition)
    highest = max([end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", []))])
    typecode = "H" if highest < 2**16 else "I"
    shared = spark.sparkContext.broadcast(definition)

    def write_range(batches):
        encoder, end = _encoder(shared.value, typecode), array(typecode, [end_id]).tobytes()
        width, lengths, ids = len(end), [], []

        def encoded():
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    piece = batch.slice(at, 1000)
                    ids.append(piece.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False))
                    for tokens in encoder.encode(piece.column(1).to_pylist()):
                        lengths.append(len(tokens) // width + 1)
                        yield tokens + end

        part = TaskContext.get().partitionId()
        write_whole(folder, f"tokens-{part}.bin", encoded())
        if lengths:
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
            write_whole(folder, f"offsets-{part}.bin", [offsets.tobytes()])
            write_whole(folder, f"ids-{part}.bin", [np.concatenate(ids).astype("<i8").tobytes()])
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "documents": [len(lengths)], "tokens": [int(offsets[-1])], "width": pa.array([width], pa.int32())}
            )

    ordered = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    files = ordered.mapInArrow(write_range, "part int, documents bigint, tokens bigint, width int")
    files.write.mode("overwrite").parquet(f"{folder}/files")
    return file_table(spark, folder)


def file_table(spark: SparkSession, folder: str) -> DataFrame:
    """The token files of ``folder`` with their place in the whole collection (one row per file)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def map_tokens(folder: str, part: int, width: int) -> np.ndarray:
    """The ids of one file: mapped into memory where the folder is mounted, else read from the store."""
    files, root = open_folder(folder)
    path = f"{root}/tokens-{part}.bin"
    if files.type_name == "local":
        return np.memmap(path, dtype=f"<u{width}", mode="r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype=f"<u{width}")


def _read_numbers(folder: str, name: str, dtype: str) -> np.ndarray:
    files, root = open_folder(folder)
    with files.open_input_file(f"{root}/{name}") as source:
        return np.frombuffer(source.read_buffer(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document, read back from the files.

    ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    if asked for, the ids themselves in ``token_ids``.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", token_ids array<int>" if with_ids else "")

    def read(batches):
        for batch in batches:
            for file in batch.to_pylist():
                tokens = map_tokens(folder, file["part"], file["width"])
                offsets = _read_numbers(folder, f"offsets-{file['part']}.bin", "<u8").astype(np.int64)
                ids = _read_numbers(folder, f"ids-{file['part']}.bin", "<i8")
                for at in range(0, len(ids), 1000):
                    ends = offsets[at : at + 1001]
                    documents = [tokens[a:b].astype("<u4") for a, b in zip(ends[:-1], ends[1:])]
                    keys = ids[at : at + 1000]
                    columns = [
                        pa.array(keys, mask=keys == NO_ID),
                        pa.array(ends[:-1] + file["base"]),
                        pa.array(np.diff(ends)),
                        pa.array([zlib.crc32(d) for d in documents], pa.int64()),
                    ]
                    if with_ids:
                        columns.append(pa.array([d.astype(np.int32) for d in documents], pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    files = file_table(spark, folder)
    return files.repartition(max(1, files.count()), "part").mapInArrow(read, schema)
