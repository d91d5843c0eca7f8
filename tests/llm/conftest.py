"""Small corpora for the operator tests. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, score string, group_size int"


def prose(seed: int, n: int) -> str:
    """Made-up words from a few syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mir", "ta", "ne", "su", "vo", "ri"], k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, ties and repeated rows."""
    long = prose(1, 3000)
    return [
        (1, prose(2, 60), "a", 1), (2, prose(2, 60), None, 2), (2, prose(2, 60), None, 2), (3, None, "b", None), (4, "", None, 3),
        (None, "only text", "c", 4), (None, None, None, None), (5, long, "d", 5), (6, long + " end", "e", 6), (7, "!!! ???", None, 7),
        (8, "ha " * 80, "f", 8), (9, "Größe  é\t\n 日本語 🙂 don't <|endoftext|>", "g", 9), (9, prose(3, 40), "h", 10),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with columns named like those that operators add."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
