"""Packing, mixing, and the pipeline over all stages."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapidary.llm import exact_dedup, mixing, near_dedup, packing, passage_dedup, quality_rules, suffix_dedup
from tests.llm.conftest import odd_rows


def test_every_token_is_packed_once(odd):
    definition = packing.read_tokenizer()
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.pack_documents(odd, definition).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for row in rows:
        assert zlib.crc32(np.array(row["token_ids"], "<u4").tobytes()) == row["ids_crc32"]
        sequences[row["sequence_id"]].append(row)
        found[row["doc_id"]].append(row)
    lengths = []
    for pieces in sequences.values():
        end = 0
        for row in sorted(pieces, key=lambda row: row["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end == pieces[0]["sequence_tokens"] <= 4096
        lengths.append(end)
    assert sum(length & (length - 1) > 0 for length in lengths) <= odd.rdd.getNumPartitions()
    for key, text in ((row[0], row[1]) for row in odd_rows() if row[0] and row[0] > 2):
        ids = [i for row in sorted(found[key], key=lambda row: row["start"]) for i in row["token_ids"]]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_raking_meets_all_marginals():
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    words = np.array([100.0, 300, 500, 100])
    targets = [np.array([200.0, 300]), np.array([250.0, 250])]
    expected = words * mixing.rake(words, levels, targets)
    for level, target in zip(levels, targets):
        assert np.allclose(np.bincount(level, expected), target, rtol=1e-3)


def test_topics_are_fitted_on_all_documents(spark):
    """A few documents among many, on words of their own, still get topics of their own."""
    themes = [[f"{theme}{k}" for k in range(30)] for theme in ("ring", "boat", "leaf")]
    rng = np.random.default_rng(4)
    rows = [(k, " ".join(rng.choice(themes[theme], 60)), theme) for k in range(3000)
            for theme in [0 if k % 100 else 1 + k // 100 % 2]]
    docs = spark.createDataFrame([(k, text, "xx", str(theme)) for k, text, theme in rows],
                                 "doc_id long, text string, lang string, source string")
    found = defaultdict(set)
    for parts in (3, 7):  # the same topics, however the rows are spread
        mixed = mixing.mix_documents(docs.repartition(parts)).collect()
        for row in mixed:
            found[row["source"]].add(row["topic"])
        topics = {row["doc_id"]: row["topic"] for row in mixed}
        assert topics == found.setdefault("topics", topics)
    assert not found["0"] & found["1"] and not found["0"] & found["2"] and not found["1"] & found["2"]


def test_mixture_follows_given_targets(spark):
    rows = [(k, f"word{k} and some more words {k % 7}", "a" if k % 10 else "b") for k in range(20_000)]
    docs = spark.createDataFrame([(k, t, "xx", s) for k, t, s in rows], "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(docs, {"source": {"a": 0.8, "b": 0.2}}, kept_share=0.4)
    kept = {row["source"]: row["count"] for row in mixed.where("kept").groupBy("source").count().collect()}
    assert abs(kept["b"] / sum(kept.values()) - 0.2) < 0.03
    assert abs(sum(kept.values()) / 20_000 - 0.4) < 0.05


def test_every_source_keeps_its_target(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('word', id % 7, ' and some more words') AS text",
                                        "'xx' AS lang", "concat('site', id % 1500) AS source")
    alike = mixing.mix_documents(docs, {"topic": {str(k): 1.0 for k in range(8)}}, kept_share=0.5)
    sources = alike.groupBy("source").agg({"probability": "avg"}).toPandas().iloc[:, 1]
    assert len(sources) == 1500 and sources.max() - sources.min() < 0.35
    wanted = mixing.mix_documents(docs, {"source": {f"site{k}": 1.0 for k in range(900, 1000)}}, kept_share=0.05)
    assert {row[0] for row in wanted.where("probability > 0.01").select("source").distinct().collect()} == {
        f"site{k}" for k in range(900, 1000)}


def test_cells_are_fitted_alike_here_and_in_spark(spark):
    rng = np.random.default_rng(5)
    rows = [(f"s{s}" if s else None, f"l{l}", str(t), float(rng.integers(1, 900)) * (1 + 20 * (s == 3)))
            for s in range(12) for l in range(2) for t in range(3)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, words double")
    targets = {"source": {None: 1.0, "s3": 2.0, "s5": 1.0, "s7": 1.0}}
    here, there = ({row[:3]: row[3] for row in fit(cells, targets, 0.2).collect()}
                   for fit in (mixing.fit_cells_here, mixing.fit_cells_in_spark))
    assert here.keys() == there.keys()
    assert max(abs(here[key] - there[key]) for key in here) < 1e-3


@pytest.mark.parametrize("operator, expected", [
    (exact_dedup.exact_duplicates, True), (near_dedup.near_duplicates, True), (passage_dedup.remove_repeated_passages, True),
    (suffix_dedup.remove_repeated_strings, True), (mixing.mix_documents, True),
    (lambda docs: packing.pack_documents(docs, packing.read_tokenizer()), False),
    (lambda docs: quality_rules.apply_rules(docs, docs.selectExpr("doc_id", "1 AS quality")), True)])
def test_odd_and_empty_tables(odd, empty, operator, expected):
    count = operator(odd).count()
    assert count == odd.count() if expected else count >= odd.count()
    assert operator(empty).count() == 0


def test_pipeline_stages_keep_columns_and_act(spark, odd, tmp_path):
    docs = odd
    labels = odd.selectExpr("doc_id", "CAST(doc_id <> 10 AS INT) AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "packed":
            assert after.columns == odd.columns
            assert after.count() <= docs.count()
        if name == "distinct texts":
            assert after.where("doc_id IN (1, 12)").count() <= 1
        if name == "no near copies":
            assert after.where("doc_id IN (8, 9)").count() == 1
        docs = after
    assert docs.count() > 0


def test_a_word_is_kept_once_for_all_its_forms():
    tokenizer = packing.WordTokenizer(packing.read_tokenizer())
    forms = "ring Ring RING ring, Ring. café Café! Ã© x2"
    plain = Tokenizer.from_str(packing.read_tokenizer()).encode(forms, add_special_tokens=False).ids
    assert tokenizer.encode(forms.encode()).tolist() == plain
    kept = [name for name, value in vars(tokenizer).items() if isinstance(value, dict) and "ring" in value]
    assert b"ring" in tokenizer and not kept
