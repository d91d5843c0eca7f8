"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. All but the last return the columns of ``docs``; the last adds
the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import byte_bpe, decontamination, exact_dedup, near_dedup, quality
from churnlens.session import work_path
from churnlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, does not reject."""
    model, _ = quality.learn_quality(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"), F.lit(True))
    return quality.drop_low_quality(docs, model)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def add_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(docs, ranks).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("benchmark leaks", keep_unleaked),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored in the shared folder before the next begins."""
    docs, folder = read_table(spark, data_dir, "documents"), work_path(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
