"""Near-duplicate groups by MinHash with sequential Bayesian verification.

A document is the set of its five-word shingles. Documents with equal sets are
one class from the start. Bands of MinHash signatures put similar classes into
common buckets. Candidate pairs are then compared signature batch by signature
batch; a pair is dropped as soon as the chance that its similarity reaches the
threshold, given the matches so far, falls below the allowed miss. Survivors are
confirmed on their full shingle sets.

Large buckets never emit all their pairs. First every member is compared with
the bucket's smallest id only, which joins most of them in one group. Members
left outside are then looked up in an index of the shingles of that whole
group, which gives at most one link each, and compared among themselves.

Edge cases: null and empty texts have no shingles and stay alone; texts of one to
four words are one shingle; a null id stays alone, with itself as its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm import text_arrays as ta
from lapidary.operators.components import connected_components
from lapidary.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.75
HASHES, BAND_ROWS = 128, 4
#: Signatures are compared in batches of this size.
BATCH = 16
MISS = 1e-4
#: Members of a bucket or group that one task compares with outsiders, and outsiders at a time.
BLOCK = 1000

_CODE_BITS = 50
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(7).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of rows, all rows' distinct shingle codes in order and the rows' offsets."""
    data, offsets = ta.text_bytes(column)
    for low, high in ta.row_blocks(offsets):
        starts, rows = ta.word_starts(block := _LOWER[data[offsets[low]:offsets[high]]], offsets[low:high + 1] - offsets[low])
        words, counts = ta.word_codes(block, starts), np.diff(rows)
        codes, places = [], []
        for width in range(1, SHINGLE + 1):
            windows = ta.window_codes(words, width)
            if width == SHINGLE:
                at = np.flatnonzero(ta.inside_rows(rows, width))
            else:  # a short text is one shingle
                at = rows[:-1][counts == width]
            codes.append(windows[at] + np.uint64(width))
            places.append(at)
        row_of = (np.searchsorted(rows, np.concatenate(places), "right") - 1).astype(np.uint64)
        keys = np.unique(row_of << np.uint64(_CODE_BITS) | np.concatenate(codes) >> np.uint64(64 - _CODE_BITS))
        edges = np.searchsorted(keys, np.arange(high - low + 1, dtype=np.uint64) << np.uint64(_CODE_BITS))
        yield keys & np.uint64((1 << _CODE_BITS) - 1), edges


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a fingerprint of the set, a byte per hash, and a key per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts, sets = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            least, low = np.zeros((n, HASHES), np.uint64), 0
            for codes, edges in shingle_sets(batch.column("text")):
                size = np.diff(edges)
                filled, counts[low:low + len(size)] = np.flatnonzero(size), size
                if len(filled):
                    begins, codes = edges[filled], ta.mix(codes + np.uint64(1))
                    sets[low + filled, 0] = np.add.reduceat(codes, begins)
                    sets[low + filled, 1] = np.add.reduceat(ta.mix(codes), begins)
                    for k, factor in enumerate(_FACTORS):
                        least[low + filled, k] = np.minimum.reduceat(codes * factor, begins)
                low += len(size)
            bands = ta.mix(least >> np.uint64(32)).reshape(n, -1, BAND_ROWS)
            keys = bands[..., 0].copy()
            for k in range(1, BAND_ROWS):
                keys = ta.mix(keys * np.uint64(3) + bands[..., k])
            keys += np.arange(keys.shape[1], dtype=np.uint64)
            brief = (least >> np.uint64(40)).astype(np.uint8)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in brief], pa.binary()), lists.cast(pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def least_matches(similarity: float = SIMILARITY, miss: float = MISS) -> list[int]:
    """For each batch, the matches below which a pair reaches the similarity with less than the allowed chance."""
    grid = (np.arange(2000) + 0.5) / 2000
    match = grid + (1 - grid) / 256  # bytes of different hashes are equal now and then
    out = []
    for seen in range(BATCH, HASHES + 1, BATCH):
        for matches in range(seen + 1):
            logs = matches * np.log(match) + (seen - matches) * np.log1p(-match)
            weight = np.exp(logs - logs.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                break
        out.append(matches)
    return out


def similar(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature arrays that are never pruned, and their matches."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, bound in enumerate(bounds):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches += (left[alive, part] == right[alive, part]).sum(1)
        keep = matches >= bound
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _first_pairs(members: DataFrame, classes: DataFrame, bounds: list[int]) -> DataFrame:
    """Every bucket's members with its smallest id, as far as their signatures allow."""
    hubs = members.groupBy("band").agg(F.min("id").alias("hub"))
    pairs = members.join(hubs, "band").where("id > hub").select("id", "hub").distinct()
    signed = (pairs.join(classes.select("id", F.col("signature").alias("left")), "id")
              .join(classes.select(F.col("id").alias("hub"), F.col("signature").alias("right")), "hub"))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, _ = similar(_matrix(batch.column("left")), _matrix(batch.column("right")), bounds)
            yield batch.select(["id", "hub"]).take(pa.array(alive)).rename_columns(["a", "b"])

    return signed.select("id", "hub", "left", "right").mapInArrow(prune, "a long, b long")


def _blocks(count: str) -> Column:
    return F.ceil(F.col(count) / BLOCK).cast("int")


def _each(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), blocks - 1))


def _outsiders(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members outside their bucket's largest group: ``band``, ``id``, ``group`` and that group as ``main``."""
    named = members.join(groups, members["id"] == groups["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("group"))
    main = (named.groupBy("band", "group").count().groupBy("band")
            .agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("n")).where("n > 1"))
    return named.join(main, "band").where(F.col("group") != F.col("main")).select("band", "id", "group", "main")


def _pairs_outside(outsiders: DataFrame, classes: DataFrame, bounds: list[int]) -> DataFrame:
    """Pairs of a bucket's outsiders from different groups, as far as their signatures allow."""
    sizes = outsiders.groupBy("band").count().where("count > 1")
    dealt = (outsiders.join(sizes, "band").withColumn("home", F.pmod(F.hash("id"), _blocks("count")))
             .withColumn("block", _each(_blocks("count")))
             .select("band", "block", "id", "group", (F.col("home") == F.col("block")).alias("own"))
             .join(classes.select("id", "signature"), "id"))

    def compare(table: pa.Table) -> pa.Table:
        ids, group = table.column("id").to_numpy(), table.column("group").to_numpy()
        own, signed = np.flatnonzero(table.column("own").to_numpy()), _matrix(table.column("signature"))
        pairs = [np.zeros((0, 2), np.int64)]
        for row, key in enumerate(ids):
            others = own[(group[own] != group[row]) & (ids[own] < key)]
            alive, _ = similar(np.broadcast_to(signed[row], (len(others), HASHES)), signed[others], bounds)
            pairs.append(np.column_stack((np.full(len(alive), key), ids[others[alive]])))
        a, b = np.concatenate(pairs).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("band", "block").applyInArrow(compare, "a long, b long").distinct()


def _links_to_groups(outsiders: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """A link for each outsider that is similar enough to any member of its buckets' largest groups."""
    percent = round(100 * similarity)
    visits = outsiders.select("id", F.col("main").alias("group")).distinct()
    inside = groups.select(F.col("node").alias("id"), F.col("component").alias("group"))
    alone = visits.select(F.col("group").alias("id"), "group").distinct().join(inside, "group", "left_anti")
    sizes = (visits.groupBy("group").agg(F.count("*").alias("visitors"))
             .join(inside.unionByName(alone).groupBy("group").agg(F.count("*").alias("members")), "group"))
    place = F.pmod(F.hash("id"), _blocks("members")), F.pmod(F.hash("id"), _blocks("visitors"))
    residents = (inside.unionByName(alone).join(sizes, "group").withColumn("block", place[0])
                 .withColumn("slice", _each(_blocks("visitors"))).withColumn("visitor", F.lit(False)))
    guests = (visits.join(sizes, "group").withColumn("slice", place[1])
              .withColumn("block", _each(_blocks("members"))).withColumn("visitor", F.lit(True)))
    dealt = (residents.unionByName(guests).select("group", "block", "slice", "visitor", "id").join(sets, "id"))

    def look_up(table: pa.Table) -> pa.Table:
        ids, visitor = table.column("id").to_numpy(), table.column("visitor").to_numpy()
        own = [np.frombuffer(codes, np.uint64) for codes in table.column("codes").to_pylist()]
        members, links = np.flatnonzero(~visitor), []
        sizes = np.array([len(own[m]) for m in members], np.int64)
        codes = np.concatenate([own[m] for m in members] or [np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        codes, holder = codes[order], np.repeat(np.arange(len(members)), sizes)[order]
        for row in np.flatnonzero(visitor) if len(members) else ():
            low, high = np.searchsorted(codes, own[row]), np.searchsorted(codes, own[row], "right")
            counts = high - low
            places = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(holder[places], minlength=len(members))
            near = np.flatnonzero(100 * common >= percent * (sizes + len(own[row]) - common))
            if len(near):
                links.append((ids[row], ids[members[near[0]]]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("group", "block", "slice").applyInArrow(look_up, "a long, b long").checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    percent = round(100 * similarity)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("codes").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("codes").alias("right")), "b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                merged = np.sort(np.concatenate((left, right)))
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long").checkpoint()


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [codes[a:b].tobytes() for codes, edges in shingle_sets(batch.column("text"))
                     for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary())], ["id", "codes"])

    return docs.join(ids, docs["doc_id"] == ids["id"], "left_semi").mapInArrow(collect, "id long, codes binary")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, miss: float = MISS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the shared share of their shingles reaches
    ``similarity``. ``component_id`` is the smallest id that links lead to, and
    that document is the one kept.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bounds = least_matches(similarity, miss)
    rows = signatures(docs).checkpoint()
    filled = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = filled.groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    classes = (filled.join(leaders, "set_key").where("doc_id = leader").dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("id"), "signature", "bands")).checkpoint()
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").count().where("count > 1").select("band")
    members = members.join(shared, "band").checkpoint()
    sets = _full_sets(docs, members.select("id").distinct()).checkpoint()

    links = _confirmed(_first_pairs(members, classes, bounds), sets, similarity)
    groups = connected_components(links, "a", "b")
    outsiders = _outsiders(members, groups).checkpoint()
    links = (groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
             .unionByName(_links_to_groups(outsiders, groups, sets, similarity))
             .unionByName(_confirmed(_pairs_outside(outsiders, classes, bounds), sets, similarity)))
    groups = connected_components(links, "a", "b")
    found = rows.join(leaders, "set_key", "left").join(groups, F.col("leader") == F.col("node"), "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "leader", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among the folder's documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
