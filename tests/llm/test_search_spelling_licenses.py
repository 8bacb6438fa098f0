"""Search, spelling variants and the license scan against plain Python versions of their rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lapidary.llm import lexical_search, license_scan, spelling
from tests.llm.conftest import odd_rows, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
QUERY_COLUMNS = "item_id long, text string, doc_id string, score int"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def plain_search(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counted = [(key, terms(text)) for key, text in docs]
    held = Counter(term for _, doc in counted for term in doc)
    n, total = sum(1 for _, doc in counted if doc), sum(sum(doc.values()) for _, doc in counted)
    out = []
    for item, text in queries:
        scores = []
        for key, doc in counted:
            length = 75 + 25 * sum(doc.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                        * (10**9 * doc[term] // (1000 * doc[term] + 12 * length)) for term, times in terms(text).items() if doc[term])
            if score:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, queries_at_once", [(20, 500), (3, 2)])
def test_search_equals_scoring_every_document(spark, copies, tmp_path, monkeypatch, top, queries_at_once):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", queries_at_once)
    frame, texts = copies
    queries = [(1, texts[3][:200], "x", 0), (1, texts[10], "x", 0), (2, None, "x", 0), (3, "nothing-known", "x", 0), (4, prose(99, 40), None, 0),
               (5, texts[50].upper(), "x", 0)]
    index = lexical_search.build_index(frame, f"{tmp_path}/index")
    found = lexical_search.search(index, spark.createDataFrame(queries, QUERY_COLUMNS), "item_id", f"{tmp_path}/found", top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(list(texts.items()), [q[:2] for q in queries], top)


def test_search_over_odd_rows(spark, odd, empty, tmp_path):
    queries = spark.createDataFrame([(1, "word one two 漢字😀 é", "x", 0), (2, prose(1, 500), "x", 0)], QUERY_COLUMNS)
    index = lexical_search.build_index(odd, f"{tmp_path}/index")
    found = lexical_search.search(index, queries, "item_id", f"{tmp_path}/found").collect()
    expected = plain_search([row[:2] for row in odd_rows()], [tuple(row[:2]) for row in queries.collect()], 20)
    assert sorted((row["item_id"], row["rank"], row["score"]) for row in found) == [(row[0], row[1], row[3]) for row in expected]
    nothing = lexical_search.build_index(empty, f"{tmp_path}/none")
    assert lexical_search.search(nothing, queries, "item_id", f"{tmp_path}/found2").count() == 0


def plain_forms(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(run.translate(LOWER) for text in texts for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    nears = {a: [b for b in words if near(a, b)] for a in words}
    best = {a: min(found, key=lambda b: (-words[b], b)) for a, found in nears.items() if found}
    forms = {a: b for a, b in best.items() if words[b] >= 5 * words[a]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {a: (forms.get(a), root(a), words[a], len(nears[a]), words.get(forms.get(a))) for a in words}


def test_spelling_forms_equal_comparing_all_words(spark):
    rng = random.Random(3)
    texts = [None, "", "Éclairs Éclairs éclairs " * 9, "necklace " * 300 + "neclace " * 40 + "neclac " * 6 + "NECKLACES " * 5, "é" * 3000 + " "]
    texts += [("e" * 3000 + "x ") * 6, ("e" * 3001 + "x ") * 30]
    for _ in range(150):  # made-up words, each with a few misspellings
        word = "".join(rng.choices("abcdeñ", k=rng.randint(5, 9)))
        texts.append(f"{word} " * rng.choice((5, 30, 200)))
        for _ in range(3):
            place = rng.randrange(len(word))
            texts.append(f"{word[:place]}{rng.choice(('', 'a', 'ñb', word[place] * 2))}{word[place + 1:]}, " * rng.randint(4, 9))
    frame = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int").repartition(5)
    expected = plain_forms(texts)
    found = {row["word"]: tuple(row)[1:] for row in spelling.spelling_forms(frame).collect()}
    assert found == expected
    assert expected["neclac"][:2] == ("neclace", "necklace")
    assert sum(form is not None for form, *_ in expected.values()) > 50


def test_no_words_no_forms(empty):
    assert spelling.spelling_forms(empty).count() == 0


def test_license_names_equal_a_word_by_word_search(spark, odd, empty):
    rng = random.Random(4)
    pieces = ["GNU", "General", "public-license", "Apache", "License", "CC", "by", "MIT", "license", "é", "2.0", "\n"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)]
    frame = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, label string")
    found = {row["doc_id"]: tuple(row)[1:6] for row in license_scan.scan_licenses(frame).collect()}
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        hits = [(k, label) for label, name in license_scan.NAMES for k in range(len(words))
                if words[k:k + len(name.split())] == name.split()]
        places = [k for k, _ in hits]
        assert found[key] == (len(words), len(hits), min(places, default=None), max(places, default=None),
                              ",".join(sorted({label for _, label in hits})))
    assert license_scan.scan_licenses(odd).count() == odd.count()
    assert license_scan.scan_licenses(empty).count() == 0


def test_notices_are_found_without_the_name(spark):
    notice = dict(license_scan.NOTICES)["bsd"]
    words = notice.split()
    texts = {1: notice.upper(), 2: "# " + notice.replace(" ", "\n# "), 3: " ".join([*words[:9], "any", "added", *words[9:]]),
             4: " ".join(words[:9]), 5: "source and binary forms " * 30}
    found = {row["doc_id"]: row for row in license_scan.scan_licenses(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [found[key]["labels"] for key in sorted(texts)] == ["bsd", "bsd", "bsd", "", ""]
    assert all(row["base_labels"] == "" and row["n_base"] == 0 for row in found.values())
    assert found[3]["spans"][0]["end"] == len(words) + 1
