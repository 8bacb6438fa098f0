"""Mixing documents to target shares of sources, languages and topics.

Words are counted per cell, a combination of source, language and topic, and
cells get inclusion probabilities by iterative proportional fitting: the
factors of each marginal are set in turn so that the expected words of every
level meet its target, until all marginals agree. No probability exceeds one,
so nothing is repeated; where a level has too little text, all of it is taken.
Each document is then drawn with its cell's probability, from a hash of its id,
so a rerun draws the same documents.

Topics are clusters of the documents' pooled word vectors. Spark adds up all
vectors by region of their space, and the few thousand sums are clustered. By
default, targets flatten the marginals: a level's share is its share of words to
the power 0.7.

Every source and language is a level of its own, however many there are. A
small table of cells is fitted in this process, a larger one by grouped sums in
Spark; both meet the same targets.

Edge cases: a null source or language is a level too; documents without words
are drawn like others of their cell; repeated rows are drawn together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.quality_model import DIMENSIONS, pooled_documents, word_vectors
from lapidary.session import checkpoint_root, new_work_dir

MARGINALS = ("source", "lang", "topic")
TOPICS = 8
#: Vectors are added up by the sides of this many planes on which they lie.
PLANES = 12
#: Up to this many cells are fitted in this process and broadcast.
CELLS_HERE = 100_000
FLATTENING = 0.7
KEPT_SHARE = 0.8
#: Vectors are summed as whole numbers of this size, so that the order of the rows changes no topic.
_ONE = 1 << 20
_NORMALS = np.random.default_rng(3).normal(size=(DIMENSIONS, PLANES))


def _word_vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(-1, 2 * DIMENSIONS)[:, :DIMENSIONS]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def summed_directions(pooled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mean vector of all documents with words, and their directions from it, summed by region."""
    pooled = pooled.where("n_words > 0")
    count, *totals = pooled.agg(F.count("*"), *(
        F.sum((F.col("features")[k] * _ONE).cast("long")) for k in range(DIMENSIONS))).first()
    if not count:
        return np.zeros(DIMENSIONS), np.zeros((0, DIMENSIONS))
    middle = np.array(totals, np.float64) / count / _ONE

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << PLANES, DIMENSIONS), np.int64)
        for batch in batches:
            directions = _unit(_word_vectors_of(batch) - middle)
            regions = (directions @ _NORMALS > 0) @ (1 << np.arange(PLANES))
            for k, column in enumerate(np.rint(directions * _ONE).T):
                sums[:, k] += np.bincount(regions, column, len(sums)).astype(np.int64)
        filled = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(list(sums[filled]), pa.list_(pa.int64()))],
                                         ["region", "sums"])

    regions = (pooled.select("features").mapInArrow(add_up, "region long, sums array<long>").groupBy("region")
               .agg(*(F.sum(F.col("sums")[k]) for k in range(DIMENSIONS))).orderBy("region").collect())
    return middle, np.array([row[1:] for row in regions], np.float64).reshape(-1, DIMENSIONS) / _ONE


def fit_topics(sums: np.ndarray, topics: int = TOPICS, rounds: int = 25) -> np.ndarray:
    """Unit centres of clusters by cosine, from the summed directions of regions.

    The first centre is the region with the largest sum; each further one has
    the largest sum times its distance from the centres before it.
    """
    weights, directions = np.linalg.norm(sums, axis=1), _unit(sums)
    if not weights.any():
        return np.eye(1, DIMENSIONS)
    centres, apart = np.zeros((0, DIMENSIONS)), np.ones(len(sums))
    while len(centres) < topics and (weights * apart).max() > 1e-9:
        centres = np.vstack([centres, directions[(weights * apart).argmax()]])
        apart = np.minimum(apart, np.maximum(0, 1 - directions @ centres[-1]))
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(1)
        for k in range(len(centres)):
            total = sums[nearest == k].sum(0)
            if total.any():
                centres[k] = total / np.linalg.norm(total)
    return centres


def within_reach(target: np.ndarray, available: np.ndarray) -> np.ndarray:
    """Targets that no level's words fall short of; what a level lacks is spread over the others."""
    for _ in range(len(target)):
        short = target > available
        lacking = (target - available)[short].sum()
        target = np.where(short, available, target)
        open_ = ~short & (target > 0) & (target < available)
        if lacking <= 1e-9 * available.sum() or not open_.any():
            break
        target = np.where(open_, target * (1 + lacking / target[open_].sum()), target)
    return np.minimum(target, available)


def rake(words: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], rounds: int = 60) -> np.ndarray:
    """Inclusion probabilities of cells whose expected words meet every marginal's targets.

    ``levels`` has each cell's level in each marginal, ``targets`` the words wanted for each level.
    """
    factors = [np.ones(len(target)) for target in targets]
    for _ in range(rounds):
        worst = 0.0
        for k, target in enumerate(targets):
            rest = np.prod([factors[j][levels[j]] for j in range(len(targets)) if j != k], axis=0)
            low, high = np.zeros(len(target)), np.full(len(target), 1 / max(rest.min(), 1e-12))
            for _ in range(80):  # the expected words grow with the factor
                middle = (low + high) / 2
                found = np.bincount(levels[k], words * np.minimum(1, middle[levels[k]] * rest), len(target))
                low, high = np.where(found < target, middle, low), np.where(found < target, high, middle)
            worst = max(worst, float(np.abs(high / np.maximum(factors[k], 1e-12) - 1).max()))
            factors[k] = high
        if worst < 1e-6:
            break
    return np.minimum(1, np.prod([f[level] for f, level in zip(factors, levels)], axis=0))


Targets = dict[str, dict[str | None, float]]


def fit_cells_here(cells: DataFrame, targets: Targets | None, kept_share: float) -> DataFrame:
    """The cells with their ``probability``, fitted in this process."""
    rows = cells.select(*MARGINALS, "words").collect()
    words = np.array([row["words"] for row in rows], np.float64)
    levels, wanted = [], []
    for marginal in MARGINALS:
        order = {name: k for k, name in enumerate(dict.fromkeys(row[marginal] for row in rows))}
        levels.append(np.array([order[row[marginal]] for row in rows], np.int64))
        available = np.bincount(levels[-1], words, len(order))
        if targets and marginal in targets:
            shares = np.array([targets[marginal].get(name, 0.0) for name in order])
        else:
            shares = available ** FLATTENING
        wanted.append(within_reach(kept_share * words.sum() * shares / max(shares.sum(), 1e-12), available))
    found = rake(words, levels, wanted) if rows else []
    return cells.sparkSession.createDataFrame(
        [(*row[:3], float(p)) for row, p in zip(rows, found)],
        ", ".join(f"{marginal} string" for marginal in MARGINALS) + ", probability double")


def _level_targets(cells: DataFrame, marginal: str, shares: dict[str | None, float] | None, total: float) -> DataFrame:
    """Each ``level`` of a marginal and its ``target``: the words wanted, as far as the level has them."""
    levels = cells.groupBy(F.col(marginal).alias("level")).agg(F.sum("words").alias("available"))
    if shares is None:
        levels = levels.withColumn("share", F.pow("available", F.lit(FLATTENING)))
    else:
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in shares.items()], "name string, share double")
        levels = (levels.join(given, F.col("level").eqNullSafe(F.col("name")), "left")
                  .select("level", "available", F.coalesce("share", F.lit(0.0)).alias("share")))
    levels = levels.checkpoint()
    scale = 0.0
    while True:  # what short levels lack is spread over the others, until no further level falls short
        wanted = scale * F.col("share")
        found, open_ = levels.agg(F.sum(F.least("available", wanted)),
                                  F.sum(F.when(wanted < F.col("available"), F.col("share")))).first()
        if not open_ or total - found <= 1e-9 * total:
            return levels.select("level", F.least("available", wanted).alias("target"))
        scale += (total - found) / open_


def fit_cells_in_spark(cells: DataFrame, targets: Targets | None, kept_share: float, rounds: int = 60) -> DataFrame:
    """The cells with their ``probability``, fitted by grouped sums over any number of cells.

    Each visit to a marginal moves the factor of every level once: in proportion
    where too many words are expected, and by a Newton step where too few are.
    Neither goes past the solution.
    """
    spark, work = cells.sparkSession, new_work_dir(cells.sparkSession, "mixing")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        """The rows read back from files; a checkpoint would carry over constraints that grow with every step."""
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    total = kept_share * (cells.agg(F.sum("words")).first()[0] or 0)
    for marginal in MARGINALS:
        wanted = _level_targets(cells, marginal, targets.get(marginal) if targets else None, total)
        cells = (cells.join(wanted, F.col(marginal).eqNullSafe(F.col("level"))).drop("level")
                 .withColumnRenamed("target", f"{marginal}_target").withColumn(f"{marginal}_factor", F.lit(1.0)))
    cells = stored(cells, "start")
    probability = F.least(F.lit(1.0), F.col("source_factor") * F.col("lang_factor") * F.col("topic_factor"))
    for number in range(rounds):
        cells = cells.withColumn("before", probability)
        for marginal in MARGINALS:
            factor = f"{marginal}_factor"
            one, two = (F.col(f"{other}_factor") for other in MARGINALS if other != marginal)
            sums = cells.groupBy(F.col(marginal).alias("level")).agg(
                F.first(factor).alias("old"), F.first(f"{marginal}_target").alias("target"),
                F.sum(F.col("words") * probability).alias("found"),
                F.sum(F.when(probability < 1, F.col("words") * one * two)).alias("open"))
            new = sums.select("level", F.coalesce(
                F.when(F.col("found") > F.col("target"), F.col("old") * F.col("target") / F.col("found"))
                .otherwise(F.col("old") + F.try_divide(F.col("target") - F.col("found"), F.col("open"))), "old").alias("new"))
            cells = stored(cells.join(new, F.col(marginal).eqNullSafe(F.col("level")))
                           .withColumn(factor, F.col("new")).drop("level", "new"), f"{number}-{marginal}")
        if (cells.agg(F.max(F.abs(probability - F.col("before")))).first()[0] or 0) < 1e-4:
            break
    return cells.select(*MARGINALS, probability.alias("probability"))


def mix_documents(docs: DataFrame, targets: Targets | None = None,
                  kept_share: float = KEPT_SHARE) -> DataFrame:
    """One row per document: its cell, ``n_words``, ``probability`` and whether it is ``kept``.

    ``targets`` may give, for ``source``, ``lang`` or ``topic``, the wanted
    share of each level; levels that it leaves out get none. ``kept_share`` is
    the share of all words to keep.
    """
    checkpoint_root(docs.sparkSession)
    pooled = pooled_documents(docs, word_vectors(docs), ("source", "lang")).checkpoint()
    middle, sums = summed_directions(pooled)
    centres = fit_topics(sums)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = ((_word_vectors_of(batch) - middle) @ centres.T).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "source", "lang", "n_words")] + [pa.array(topics).cast(pa.string())],
                ["doc_id", "source", "lang", "n_words", "topic"])

    named = pooled.mapInArrow(assign, "doc_id long, source string, lang string, n_words long, topic string")
    cells = named.groupBy(*MARGINALS).agg(F.sum("n_words").cast("double").alias("words")).checkpoint()
    if cells.count() <= CELLS_HERE:
        fitted = F.broadcast(fit_cells_here(cells, targets, kept_share))
    else:
        fitted = fit_cells_in_spark(cells, targets, kept_share)
    fitted = fitted.select(*(F.col(marginal).alias(f"{marginal}_level") for marginal in MARGINALS), "probability")
    cell = [F.col(marginal).eqNullSafe(F.col(f"{marginal}_level")) for marginal in MARGINALS]
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    return (named.join(fitted, cell[0] & cell[1] & cell[2])
            .select("doc_id", "source", "lang", "topic", "n_words", "probability", (draw < F.col("probability")).alias("kept")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the folder's documents so that sources, languages and topics are flatter than they come."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet"))
