"""Groups of words that are spelling variants of each other.

Two words are near if they differ by one inserted, deleted or replaced letter.
Comparing all words would take quadratic time, and the one-edit neighbourhood
of a word over a full alphabet is large. So letters are first hashed to a few
symbols: words that are one edit apart stay at most one edit apart in this
reduced alphabet, where a neighbourhood is small enough to be written out in
full. A join with the reduced vocabulary finds the candidates, and the
original spellings decide.

Each word then points to its most frequent near word, if that is much more
frequent, and following these pointers leads to the word's root.

Edge cases: null and empty texts have no words; a word without near words is
its own root; equally frequent near words are told apart by code-point order;
repeated rows count as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.functions.joins import broadcast_if_small
from lapidary.session import written

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SYMBOLS = 8
#: A reduced word is the number whose digits to this (odd) base, modulo 2**64, are its symbols.
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A-Z are lower-cased."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("raw"))
    # Folding case word by word is slow, so equal spellings are counted first.
    return (words.groupBy("raw").count().groupBy(F.translate("raw", UPPER, LOWER).alias("word"))
            .agg(F.sum("count").alias("n")))


def reduced_words(words: pa.Array, edits: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words and their reduced forms as numbers; with ``edits``, all reduced words within one edit."""
    lengths = pc.utf8_length(words).to_numpy()
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        powers = np.full(length + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        for some in np.array_split(rows, 1 + len(rows) * int(length) * 2 * SYMBOLS // _BLOCK):
            symbols = points[starts[some, None] + np.arange(length)] % SYMBOLS + 1
            before = np.zeros((len(some), length + 1), np.uint64)
            np.cumsum(symbols * powers[:-1], 1, np.uint64, before[:, 1:])
            whole = before[:, -1:]
            if not edits:
                yield some, whole[:, 0]
                continue
            behind = whole - before
            every = [before[:, :-1] + behind[:, 1:] * np.uint64(_BACK)]
            for symbol in range(1, SYMBOLS + 1):
                here = before + np.uint64(symbol) * powers
                every += [here[:, :-1] + behind[:, 1:], here + behind * np.uint64(_BASE)]
            found = np.sort(np.concatenate(every, 1), 1)
            first = np.ones(found.shape, bool)
            first[:, 1:] = found[:, 1:] != found[:, :-1]
            yield some[np.nonzero(first)[0]], found[first]


def reduced_codes(words: DataFrame, edits: bool) -> DataFrame:
    """``id`` and ``code`` for each word's reduced form, or for everything within one edit of it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, codes in reduced_words(batch.column("word"), edits):
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(codes.view(np.int64))], ["id", "code"])

    return words.select("id", "word").mapInArrow(read, "id long, code long")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words, in both directions: ``id``, ``near`` and ``near_n``."""
    # Few bytes of words turn into many edits, so the words are dealt out before.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = reduced_codes(words.repartition(tasks, "id"), edits=True)
    vocabulary = broadcast_if_small(reduced_codes(words, edits=False).withColumnRenamed("id", "near_id"))
    texts = broadcast_if_small(words)
    return (edits.join(vocabulary, "code").where("id <> near_id")
            .join(texts.select("id", "word"), "id")
            .join(texts.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_id")
            .where(F.levenshtein("word", "near", 1) == 1).select("id", "near", "near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, for all words with a form.

    Each round doubles the distance covered. A form is always more frequent
    than its word, so there are no circles.
    """
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return roots


def spelling_forms(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word with at least ``min_letters`` letters and ``min_count`` occurrences.

    Returns ``word``, ``form`` (its most frequent near word, if at least
    ``times`` as frequent), ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counts = word_counts(docs).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = written(counts.withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    ample = -F.col("best.less") >= times * F.col("n")
    words = written(words.join(near, "id", "left").select(
        "word", F.when(ample, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(ample, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow(words.where("form IS NOT NULL").select("word", "form"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
