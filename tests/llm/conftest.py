"""Small tables of documents that the tests build."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, part string, band string, u string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words with a few line breaks."""
    rng = random.Random(seed)
    out = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]
    return "".join(word + rng.choice((" ", " ", " ", "\n", "  ")) for word in out)


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and white texts, repeated rows, one id with two texts, a very long text."""
    long_text = prose(1, 120_000)
    texts = [(1, prose(2, 300)), (1, prose(2, 300)), (2, prose(3, 90)), (2, prose(4, 90)), (3, None), (4, ""), (5, " \n\t "),
             (6, "one"), (7, "Two words"), (None, prose(5, 80)), (None, None), (8, long_text), (9, long_text + " end"),
             (10, "word " * 500), (11, "é漢字😀 " * 40), (12, prose(2, 300)), (13, "\x00 \x0b x")]
    rows = [(key, text, None if k % 5 == 0 else "xx", None if k % 7 == 0 else "web", None, "p", "b", "v")
            for k, (key, text) in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def copies(spark):
    """Prose with copies, near copies and shared passages, and the same as a dictionary."""
    texts = {}
    shared, block = prose(99, 40), prose(98, 120)
    for key in range(60):
        text = prose(100 + key, 30 + 7 * key)
        if key % 6 == 1:
            text = texts[key - 1]
        elif key % 6 == 2:
            words = texts[key - 2].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        elif key % 6 == 3:
            text = text[:80] + shared + text[80:]
        elif key % 6 == 4:
            text = block + text + block
        texts[key] = text
    frame = spark.createDataFrame([(k, t, "xx", "web", len(t), "p", "b", "v") for k, t in texts.items()], COLUMNS)
    return frame.repartition(4).cache(), texts
