"""Deduplication operators against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapidary.llm import exact_dedup, near_dedup, passage_dedup, ranges, suffix_dedup, text_arrays
from lapidary.llm.exact_dedup import exact_duplicates

SPACES = re.compile(r"[\x20\x09-\x0D]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def words_of(text: str) -> list[bytes]:
    return (text or "").encode().split()


def found(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


@pytest.mark.parametrize("chunk_bytes, hash_bits", [(64, 64), (64, 6), (2048, 64), (2048, 1)])
def test_exact_duplicates_match_plain_grouping(copies, chunk_bytes, hash_bits):
    frame, texts = copies
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[SPACES.sub("", text)].append((-len(text), key))
    expected = {key: (min(g)[1], len(g), min(g)[1] == key, sha(text.encode())) for text, g in groups.items() for _, key in g}
    assert found(exact_duplicates(frame, chunk_bytes, hash_bits), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_exact_duplicates_ignore_white_space_and_keep_the_longest(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "ab "), (4, "a b"), (5, None), (6, " ")], "doc_id long, text string")
    got = found(exact_duplicates(frame), "keep_id", "group_size", "kept")
    assert got == {1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True)}


def test_one_of_several_identical_rows_stays(odd):
    rows = exact_duplicates(odd).where("doc_id in (1, 12)").collect()
    assert len(rows) == 3 and sum(row["kept"] for row in rows) == 1
    assert {row["keep_id"] for row in rows} == {1}
    assert exact_duplicates(odd).count() == odd.count()


@pytest.mark.parametrize("share", [0, 0.04, 2])
def test_large_groups_of_equal_texts_are_found_alike(spark, monkeypatch, share):
    monkeypatch.setattr(exact_dedup, "LARGE_GROUP", share)
    frame = spark.range(90).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'hot text', concat('text ', id div 2)) AS text")
    got = found(exact_duplicates(frame), "keep_id", "group_size")
    assert len(got) == 90 and all(got[key] == (0, 30) for key in range(0, 90, 3))
    assert got[1] == (1, 1) and got[4] == got[5] == (4, 2)


@pytest.mark.parametrize("range_bytes", [3000, 1 << 20])
def test_passages_stay_in_the_first_document_only(copies, range_bytes):
    frame, texts = copies
    first = {}
    for key in sorted(texts):
        words = words_of(texts[key])
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i:i + 13]), key)
    expected = {}
    for key, text in texts.items():
        words, gone = words_of(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i:i + 13])] < key:
                gone.update(range(i, i + 13))
        expected[key] = len(words), len(gone), sha(b" ".join(w for i, w in enumerate(words) if i not in gone))
    got = passage_dedup.remove_repeated_passages(frame, range_bytes)
    assert found(got, "n_words", "n_removed", "kept_sha256") == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


@pytest.mark.parametrize("range_bytes", [3000, 1 << 20])
def test_repeated_strings_go_everywhere(copies, range_bytes):
    frame, texts = copies
    raw = {key: text.encode() for key, text in texts.items()}
    seen = Counter(text[i:i + 400] for text in raw.values() for i in range(len(text) - 399))
    expected = {}
    for key, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", gone))
        expected[key] = len(text), sum(gone), spans, sha(bytes(b for b, g in zip(text, gone) if not g))
    got = suffix_dedup.remove_repeated_strings(frame, range_bytes)
    assert found(got, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert sum(removed for _, removed, *_ in expected.values()) > 5000


def test_a_periodic_text_repeats_itself(spark):
    frame = spark.createDataFrame([(1, "ab" * 400), (2, "x" * 401), (3, "y" * 400)], "doc_id long, text string")
    got = found(suffix_dedup.remove_repeated_strings(frame), "n_removed", "n_spans")
    assert got == {1: (800, 1), 2: (401, 1), 3: (0, 0)}


def test_levels_find_what_several_batches_share():
    levels = suffix_dedup.SuffixLevels()
    batches = [({1: 8, 2: 8}), ({2: 8, 3: 8}), ({3: 16, 4: 8}), ({2: 8, 5: 8}), ({6: 4})]
    for batch in batches:
        levels.add(np.array(list(batch), np.uint64), np.array(list(batch.values()), np.uint64))
    alike, several = levels.repeats()
    assert alike.tolist() == [2] and several.tolist() == [3]
    assert len(levels.levels) < len(batches)


def test_packed_fingerprints_come_back():
    for values in ([], [5], [5, 5], [0, 1, 2**63, 2**64 - 1], list(range(0, 10**6, 977))):
        array = np.array(values, np.uint64)
        assert ranges.unpack(ranges.pack(array)).tolist() == values


def plain_groups(texts: dict[int, str]) -> dict[int, tuple]:
    sets = {}
    for key, text in texts.items():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {key: (len(sets[key]), group[key], group[key] == key) for key in sets}


def test_near_duplicates_match_all_pairs(copies):
    frame, texts = copies
    expected = plain_groups(texts)
    assert found(near_dedup.near_duplicates(frame), "n_shingles", "component_id", "kept") == expected
    assert sum(not kept for *_, kept in expected.values()) >= 15


def test_chains_of_near_copies_form_one_group(spark):
    """Neighbours in the chain are similar, its ends are not; blocks of one member force every path."""
    words = [f"w{n}" for n in range(400)]
    texts = {key: " ".join(words[12 * key:12 * key + 120]) for key in range(20)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(near_dedup.near_duplicates(frame), "n_shingles", "component_id", "kept") == plain_groups(texts)


def test_bounds_drop_few_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 256, (20_000, near_dedup.HASHES), dtype=np.uint8)
    for similarity, at_least, at_most in ((0.75, 0.995, 1), (0.3, 0, 0.01)):
        right = np.where(rng.random(left.shape) < similarity, left, rng.integers(0, 256, left.shape, dtype=np.uint8))
        alive, _ = near_dedup.similar(left, right, near_dedup.least_matches())
        assert at_least <= len(alive) / len(left) <= at_most


def test_one_table_of_powers_serves_all_lengths():
    longest = text_arrays.powers(5000)
    assert all(text_arrays.powers(n)[k] is longest[k] for n in (1, 70, 4096) for k in (0, 1))
    assert np.all(longest[0][:5000] * longest[1][:5000] == 1)
