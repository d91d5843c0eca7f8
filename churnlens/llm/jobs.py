"""Ready-made corpus jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, applies one operator with production
settings to a whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    lexical_search,
    near_dedup,
    quality,
    repeated_text,
    resharding,
    token_files,
    tokenizer_alignment,
    toxicity,
)
from churnlens.session import work_path
from churnlens.sources.tables import read_table

#: Stands between documents in token files.
DOCUMENT_END = 2


def _held_out() -> Column:
    """A third of the documents, by id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; where each lies in them, and the checksum of its ids."""
    folder = work_path(spark, "token_files", fresh=True)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), folder, DOCUMENT_END)
    return token_files.read_token_files(spark, folder, with_ids=False)


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), "text", "lang")
    model = language_id.fit_language_model(docs.where(~F.col("held_out")))
    return language_id.predict_language(docs.drop("lang"), model)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of identical texts and the one that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_dedup.exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", digest)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", _held_out().alias("held_out"), "text")
    model, described = quality.learn_quality(docs, read_table(spark, data_dir, "labels"), ~F.col("held_out"))
    return quality.score_quality(described, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))


def rebalance_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the documents, kept in 32 shards by id so far, over 40 shards of near equal size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    now = F.pmod(F.xxhash64("doc_id"), F.lit(32))
    stored = resharding.reshard(docs, now, 40, work_path(spark, "shards", fresh=True))
    return stored.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other names, numbers or units."""
    return decontamination.benchmark_leaks(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark").select("item_id", "text")
    )


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in every document."""
    return tokenizer_alignment.align_tokenizers(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        _tokenizer("byte_bpe_50k.json"),
        _tokenizer("piece_bpe_32k.model"),
        work_path(spark, "aligned_tokens", fresh=True),
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index = lexical_search.build_index(docs, work_path(spark, "search_index", fresh=True))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=10)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model, described = toxicity.learn_toxicity(docs, labels, work_path(spark, "toxicity", fresh=True))
    return toxicity.score_toxicity(described, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its class of near duplicates, named by the smallest id in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_dedup.near_copies(docs).select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of 100 bytes or more that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.cut_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
