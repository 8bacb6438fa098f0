"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few counts over its whole text. A rule rejects a
document when one of its ratios, such as repeated words per word, exceeds a
cutoff. All rules share one cutoff per length class: starting from the most
lenient one, a stricter cutoff is accepted as long as an exact binomial test on
the documents labelled good shows that all rules together reject at most the
allowed share of them. Tests go in a fixed order and stop at the first failure,
and the error level is divided among the classes, so that all certificates hold
together. Classes with too few good labels to certify anything are judged
together with their neighbours; only if all labels are too few does no rule
reject anything.

A floor that needs no labels comes first: texts under 50 words, and texts of
which more than half the words lie in repeated three-word windows, fail.

Edge cases: null and empty texts have no words and fail the floor; a document
with several labels counts once for each; repeated rows are judged alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta
from lapidary.session import checkpoint_root

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Share of good documents that all rules together may reject, and the chance that a certificate is wrong.
FALSE_REJECTION = 0.02
ERROR_LEVEL = 0.05
#: Upper word counts of the length classes; longer texts form the last one.
LENGTH_CLASSES = (150, 400, 1000)
STEPS = 50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")


def rules() -> dict[str, Column]:
    """Each rule's ratio; high values speak against a text, and 1 stands for anything above.

    Prose has few symbols, so theirs enters by its root: a cutoff of 0.3 allows 0.09 symbols per word.
    """
    return {
        "symbols": F.sqrt(F.least(F.lit(1.0), F.try_divide("n_symbols", "n_words"))),
        "repeats": F.try_divide("n_repeat_words", "n_words"),
        "lines": F.try_divide("n_dup_lines", "n_lines"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
    }


def _repeated_words(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words that lie in a three-word window found at least twice in their row."""
    windows = ta.window_codes(codes, 3)
    row_of = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))[:len(windows)]
    places = np.flatnonzero(ta.inside_rows(rows, 3))
    keys = ta.mix(windows[places] + row_of[places] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(places), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return ta.covered(places[twice], 3, len(codes))


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, over whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_data, all_offsets = ta.text_bytes(batch.column("text"))
            columns: list[list[np.ndarray]] = [[] for _ in _COUNTS]
            for low, high in ta.row_blocks(all_offsets):
                offsets = all_offsets[low:high + 1] - all_offsets[low]
                data = all_data[all_offsets[low]:all_offsets[high]]
                starts, rows = ta.word_starts(data, offsets)

                def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(flags)))[edges])

                raw = data.tobytes()
                lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)
                found = (np.diff(rows), per_row(((data & 0xC0) != 0x80) & ~ta.IS_SPACE[data], offsets),
                         per_row(_SYMBOL[data], offsets), lines[:, 0],
                         per_row(_repeated_words(ta.word_codes(data, starts), rows), rows),
                         per_row(_CAPITAL[data], offsets), lines[:, 1])
                for column, values in zip(columns, found):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.concatenate(c or [np.zeros(0, np.int64)])) for c in columns)],
                ["doc_id", *_COUNTS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """The probability of k successes or fewer in n trials, exactly."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate(([0.0], np.cumsum(np.log((n - i + 1) / i) + np.log(p / (1 - p))))) + n * np.log1p(-p)
    top = logs.max()
    return float(min(1.0, np.exp(top) * np.exp(logs - top).sum()))


def certified_cutoff(bins: dict[int, int], share: float, level: float) -> float | None:
    """The strictest cutoff that is shown to reject at most ``share`` of the good documents.

    ``bins`` counts good documents by their ratio in steps, rounded up.
    """
    total, above, cutoff = sum(bins.values()), 0, None
    for step in range(STEPS - 1, -1, -1):
        above += bins.get(step + 1, 0)
        if chance_of_at_most(above, total, share) > level:
            break
        cutoff = step / STEPS
    return cutoff


def _length_class() -> Column:
    return sum(((F.col("n_words") > limit).cast("int") for limit in LENGTH_CLASSES), F.lit(0))


def _floor() -> Column:
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def pooled_classes(sizes: list[int], share: float, level: float) -> list[list[int]]:
    """Runs of neighbouring length classes, each with enough good documents to certify a cutoff if any run has."""
    runs: list[list[int]] = [[]]
    for length in range(len(sizes)):
        if chance_of_at_most(0, sum(sizes[k] for k in runs[-1]), share) <= level:
            runs.append([])
        runs[-1].append(length)
    if len(runs) > 1 and chance_of_at_most(0, sum(sizes[k] for k in runs[-1]), share) > level:
        runs[-2:] = [runs[-2] + runs[-1]]
    return runs


def learn_cutoffs(counts: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                  level: float = ERROR_LEVEL) -> dict[int, float]:
    """Certified cutoffs by length class; only small histograms reach this process."""
    good = (labels.where(F.col("quality") == 1).select(F.col("doc_id").cast("long").alias("doc_id"))
            .join(counts.where(~_floor()), "doc_id"))
    histogram = (good.groupBy(_length_class().alias("length_class"),
                              F.ceil(F.greatest(*rules().values()) * STEPS).cast("int").alias("step")).count().collect())
    bins: list[Counter[int]] = [Counter() for _ in range(len(LENGTH_CLASSES) + 1)]
    for row in histogram:
        bins[row["length_class"]][row["step"]] += row["count"]
    level /= len(bins)
    cutoffs = {}
    for run in pooled_classes([b.total() for b in bins], false_rejection, level):
        cutoff = certified_cutoff(sum((bins[length] for length in run), Counter()), false_rejection, level)
        if cutoff is not None:
            cutoffs |= dict.fromkeys(run, cutoff)
    return cutoffs


def apply_rules(docs: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                level: float = ERROR_LEVEL) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept``, and the rules that reject it."""
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    cutoffs = learn_cutoffs(counts, labels, false_rejection, level)
    cutoff = F.coalesce(*(F.when(_length_class() == length, F.lit(c)) for length, c in cutoffs.items()), F.lit(1.0))
    broken = F.array(*(F.when(ratio > cutoff, F.lit(rule)) for rule, ratio in rules().items()))
    return (counts.withColumn("base_failed", _floor())
            .withColumn("broken_rules", F.array_compact(broken))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select("doc_id", *_COUNTS[:5], "base_failed", "kept", "broken_rules"))


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the folder's documents by rules certified on its labels."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet"),
                       spark.read.parquet(f"{folder}/labels.parquet"))
