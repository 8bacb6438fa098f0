"""Language identification by cross-parsing.

For each language, a suffix automaton of some labelled text knows every
substring of it. A document is parsed against each automaton into the longest
phrases that occur in that language's text; the language that needs the
fewest phrases, weighted by the size of its text, wins.

Texts are reduced to lower-case letters with single spaces between them and
read whole, in lanes of a fixed length that numpy advances together. The end
of a lane ends a phrase, for all languages alike.

Edge cases: null text, and text without a letter, is ``und`` with score 0, and
so is every text if there is nothing to learn from; ties go to the language
whose name comes first.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bounds of what is learned from, for each language.
TRAINING_DOCUMENTS = 60
TRAINING_LETTERS = 30_000
#: Every chosen document has an equal share of the letters, taken from so many places of its text.
PIECES = 4
SYMBOLS = 64
LANE = 256
_BLOCK_CHARS = 1 << 19


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions of the automaton of all substrings; row 1 is the start, 0 means none."""
    size = 2 * len(symbols) + 2
    step = np.zeros((size, SYMBOLS), np.int32)
    link, length = [0] * size, [0] * size
    last, used = 1, 2
    length[0] = -1
    for symbol in symbols.tolist():
        new, at, used = used, last, used + 1
        length[new] = length[last] + 1
        while at and not step[at, symbol]:
            step[at, symbol] = new
            at = link[at]
        if not at:
            link[new] = 1
        else:
            to = int(step[at, symbol])
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy, used = used, used + 1
                length[copy], link[copy] = length[at] + 1, link[to]
                step[copy] = step[to]
                link[to] = link[new] = copy
                while at and step[at, symbol] == to:
                    step[at, symbol] = copy
                    at = link[at]
        last = new
    return step[:used]


@dataclass
class Languages:
    """The automata of all languages, one below the other, and what their text weighs."""

    names: list[str]
    symbol_of: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        first = self.steps[self.starts]
        self.restart = np.where(first > 0, first, self.starts[:, None]).astype(np.int32)
        self.cost = np.where(first > 0, 1, 2).astype(np.int32)

    def phrases(self, lanes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases that each lane of symbols needs in each language; the longest lanes come first."""
        state = np.repeat(self.starts[None].astype(np.int32), len(lanes), 0)
        count = np.ones(state.shape, np.int32)
        flat = self.steps.ravel()
        active = np.searchsorted(-lengths, -np.arange(lanes.shape[1]), "left")
        for at, n in enumerate(active.tolist()):
            if not n:
                break
            symbol = lanes[:n, at]
            after = flat[state[:n] * SYMBOLS + symbol[:, None]]
            ended = after == 0
            count[:n] += ended * self.cost.T[symbol]
            state[:n] = np.where(ended, self.restart.T[symbol], after)
        return count


def reduce_text(points: np.ndarray, rows: np.ndarray, symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts with runs of other characters as one 0, and the rows' new offsets."""
    symbols = symbol_of[points]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    return symbols[keep], np.concatenate(([0], np.cumsum(keep)))[rows]


def letter_symbols(texts: list[str]) -> np.ndarray:
    """A symbol for every code point: 0 for what is no letter, own ones for the commonest letters."""
    counts = Counter(c for text in texts for c in text.lower() if c.isalpha())
    own = {c: k + 1 for k, (c, _) in enumerate(sorted(counts.items(), key=lambda p: (-p[1], p[0]))[:SYMBOLS - 9])}
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()[0]
            table[code] = own.get(lower) or SYMBOLS - 8 + ord(lower) % 8
    return table


def spread_sample(text: Column, size: Column) -> Column:
    """A short text as it is; of a longer one ``size`` characters in pieces spread over all of it."""
    piece = F.floor(size / PIECES).cast("int")
    last = F.length(text) - piece
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)),
                         lambda k: F.substring(text, F.floor(k * last / (PIECES - 1)).cast("int") + 1, piece))
    return F.when(F.length(text) <= size, text).otherwise(F.array_join(pieces, " "))


def learn_languages(texts: dict[str, list[str]], letters: int = TRAINING_LETTERS) -> Languages:
    """Automata from labelled texts, of which at most ``letters`` characters a language are used."""
    names = sorted(texts)
    symbol_of = letter_symbols([text for own in texts.values() for text in own])
    tables, starts, weights, base = [], [], [], 0
    for name in names:
        joined = " ".join(texts[name])
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        symbols = reduce_text(points, np.array([0, len(points)]), symbol_of)[0][:letters]
        table = suffix_automaton(symbols)
        tables.append(np.where(table > 0, table + base, 0).astype(np.int32))
        starts.append(base + 1)
        weights.append(np.log(len(symbols) + 2))
        base += len(table)
    return Languages(names, symbol_of, np.concatenate(tables), np.array(starts), np.array(weights))


def parse_texts(texts: list[str], languages: Languages) -> tuple[np.ndarray, np.ndarray]:
    """Weighted phrases for each text and language, and whether the text has a letter."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    rows = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    symbols, rows = reduce_text(points, rows, languages.symbol_of)
    counts = np.diff(rows)
    lanes = -(-counts // LANE)
    of = np.repeat(np.arange(len(texts)), lanes)
    within = np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    begins = rows[:-1][of] + within * LANE
    lengths = np.minimum(LANE, rows[1:][of] - begins)
    order = np.argsort(-lengths, kind="stable")
    places = np.minimum(begins[order, None] + np.arange(LANE), max(0, len(symbols) - 1))
    total = np.zeros((len(texts), len(languages.names)))
    if len(of):
        np.add.at(total, of[order], languages.phrases(symbols[places], lengths[order]))
    letters = np.concatenate(([0], np.cumsum(symbols > 0)))
    return total * languages.weights / languages.weights.mean(), letters[rows[1:]] > letters[rows[:-1]]


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document.

    Languages are learned from ``lang`` and ``text`` of documents that meet
    the condition ``learn_from`` on ``doc_id``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    # Ids are chosen first, by partial lists per language; only their texts are then read.
    chosen = (labelled.select("lang", "doc_id", F.xxhash64("doc_id").alias("h")).withColumn("r", F.expr(
        "row_number() OVER (PARTITION BY lang ORDER BY h, doc_id)")).where(F.col("r") <= TRAINING_DOCUMENTS))
    chosen = [(row["doc_id"], row["lang"]) for row in chosen.collect()]
    each = Counter(lang for _, lang in chosen)
    sizes = docs.sparkSession.createDataFrame([(key, TRAINING_LETTERS // each[lang] - PIECES) for key, lang in chosen], "doc_id long, size int")
    texts: dict[str, list[str]] = {}
    for row in labelled.join(F.broadcast(sizes), "doc_id").select(
            "doc_id", "lang", spread_sample(F.col("text"), F.col("size")).alias("text")).orderBy("doc_id").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(texts) if texts else None)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = model.value
        for batch in batches:
            all_texts = [text or "" for text in batch.column("text").to_pylist()]
            names, scores, low = [], [], 0
            while low < len(all_texts):
                high, chars = low, 0
                while high < len(all_texts) and (high == low or chars + len(all_texts[high]) <= _BLOCK_CHARS):
                    chars += len(all_texts[high])
                    high += 1
                if languages is None:
                    names += [UNDETERMINED] * (high - low)
                    scores += [0.0] * (high - low)
                else:
                    phrases, lettered = parse_texts(all_texts[low:high], languages)
                    best = phrases.argmin(1)
                    score = 1 / np.exp(np.maximum(phrases.min(1)[:, None] - phrases, -50)).sum(1)
                    names += [languages.names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
                    scores += np.where(lettered, score, 0.0).tolist()
                low = high
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's documents; a quarter of them is never learned from."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(spark.read.parquet(f"{folder}/documents.parquet"), ~held)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
