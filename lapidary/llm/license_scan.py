"""License scan: names and notices of licenses, found by voting on diagonals.

Templates are license names and longer notices. Every run of words of a
document is hashed and joined with the places of the same run in the templates.
Each hit votes for a diagonal, the distance between its place in the document
and its place in the template: a copied notice puts all its votes on one
diagonal, and an inserted or missing word moves the rest to one nearby.
Neighbouring diagonals are merged, and a span counts if its votes cover enough
of the template's words. A name must be there word for word.

All steps are DataFrame expressions, so that no text leaves the JVM.

Words are runs of ASCII letters, digits and non-ASCII characters, in lower
case.

Edge cases: null and empty texts have no words and no labels; repeated rows are
found alike and returned as often as they occur; a null ``doc_id`` is a value
like any other. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapidary.functions.joins import broadcast_if_small

#: Names that label a document wherever they stand.
NAMES = [("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]

#: Notices by which licenses are granted, mostly without the license's name.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Words in a hashed run: names are short, and longer runs keep common word pairs from voting.
NAME_RUN, NOTICE_RUN = 2, 4
#: How far apart neighbouring diagonals of a notice may be, and the share of its words that must be found.
SLACK, SHARE = 3, 0.8

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_KELVIN = "K"  # the only other character whose lower case is a single ASCII letter


def _words(text: Column) -> Column:
    """An empty word, then the words of a text, then an empty word if it ends in a separator."""
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(_KELVIN), F.lit("κ")))
    return F.split(F.concat(F.lit(" "), lower), _SEPARATORS)


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """``place`` and the words ``w0`` to ``w3`` that start there, for each place in ``words``."""
    parts = [F.slice("words", F.lit(k + 1), F.greatest(F.size("words") - k, F.lit(0))) for k in range(NOTICE_RUN)]
    zipped = F.arrays_zip(*(part.alias(f"w{k}") for k, part in enumerate(parts)))
    placed = rows.select(*keys, F.posexplode(zipped).alias("place", "run"))
    return placed.select(*keys, "place", "run.*")


def _sized(rows: DataFrame, widths: Column) -> DataFrame:
    """One row per run and width, with the words beyond the width removed, and the run's hash."""
    rows = rows.withColumn("width", F.explode(widths))
    for k in range(NAME_RUN, NOTICE_RUN):
        rows = rows.withColumn(f"w{k}", F.when(F.col("width") > k, F.col(f"w{k}")))
    return rows.withColumn("hash", F.xxhash64(*(f"w{k}" for k in range(NOTICE_RUN))))


def template_runs(spark: SparkSession, names: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Every run of every template, with its place and what its template asks for."""
    rows = [(k, label, text, NAME_RUN, 0, 1.0) for k, (label, text) in enumerate(names)]
    rows += [(len(names) + k, label, text, NOTICE_RUN, SLACK, SHARE) for k, (label, text) in enumerate(notices)]
    templates = spark.createDataFrame(rows, "template int, label string, text string, width int, slack int, share double")
    templates = templates.withColumn("words", F.filter(_words(F.col("text")), lambda w: w != ""))
    templates = templates.withColumn("template_words", F.size("words"))
    keys = ("template", "label", "slack", "share", "template_words")
    runs = _sized(_runs(templates, *keys, "width").withColumnRenamed("width", "own"), F.array("own"))
    whole = runs.where(F.col("place") + F.col("width") <= F.col("template_words"))
    return whole.select(*keys, "hash", F.col("place").alias("template_place"), *(F.col(f"w{k}").alias(f"t{k}") for k in range(NOTICE_RUN)))


def license_spans(docs: DataFrame, names: list[tuple[str, str]] | None = None,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per distinct row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``copies``, and the array ``spans``.

    A span has a ``label``, the places of its first and last word, the
    ``share`` of the template's words in it, and whether it is a ``name``.
    """
    names, notices = NAMES if names is None else names, NOTICES if notices is None else notices
    runs = broadcast_if_small(template_runs(docs.sparkSession, names, notices))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    texts = texts.withColumn("n_words", F.size("words") - 1 - (F.element_at("words", -1) == "").cast("int"))
    row = ["doc_id", "text_hash", "n_words"]
    placed = _sized(_runs(texts, *row), F.array(F.lit(NAME_RUN), F.lit(NOTICE_RUN)))
    # The empty word before each text hits nothing; its row stands for the document.
    first = (F.col("place") == 0) & (F.col("width") == NAME_RUN)
    same = reduce(lambda a, b: a & b, (F.col(f"w{k}").eqNullSafe(F.col(f"t{k}")) for k in range(NOTICE_RUN)))
    hits = placed.join(runs, placed["hash"] == runs["hash"], "left").where(first | (F.col("template").isNotNull() & same))

    # Rows of one document share a task from here on, and no later step shuffles again.
    template = ["template", "label", "slack", "share", "template_words"]
    votes = (hits.select(*row, *template, "template_place", (F.col("place") - 1 - F.col("template_place")).alias("diagonal"))
             .repartition(*row).groupBy(*row, *template, "diagonal")
             .agg(F.count("*").alias("rows"), F.collect_set("template_place").alias("votes")))
    by_diagonal = Window.partitionBy(*row, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.col("slack")
    merged = (votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("group", F.sum("apart").over(by_diagonal)).groupBy(*row, *template, "group")
              .agg(F.max("rows").alias("rows"), F.array_distinct(F.flatten(F.collect_list("votes"))).alias("votes"),
                   F.min(F.col("diagonal") + F.array_min("votes")).alias("start"),
                   F.max(F.col("diagonal") + F.array_max("votes")).alias("last")))
    width = F.when(F.col("template") < len(names), NAME_RUN).otherwise(NOTICE_RUN)
    covered = F.size(F.array_distinct(F.flatten(F.transform("votes", lambda v: F.sequence(v, v + width - 1)))))
    found = merged.withColumn("found", covered / F.col("template_words"))
    span = F.struct("label", F.col("start").cast("long").alias("start"), (F.col("last") + width - 1).cast("long").alias("end"),
                    F.col("found").alias("share"), (F.col("template") < len(names)).alias("name"))
    return found.groupBy(*row).agg(
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
        F.array_sort(F.collect_list(F.when(F.col("found") >= F.col("share"), span))).alias("spans"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: its words, where license names stand, and all labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    names, ``labels`` also the notices, and ``score`` is the largest share of a
    template that was found.
    """
    names = F.filter("spans", lambda s: s["name"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(names, lambda s: s["start"])
    return license_spans(docs).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"), "spans")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or granted in the folder's documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
