"""Products bought or liked together.

Pair counting is the one place where work grows with the square of a group's
size.  Two exact measures keep it in check:

* support pruning (A-Priori): a pair can only reach ``min_support`` if each
  of its products does, so products below it are dropped before pairs are
  formed;
* salting of hot groups: the items of a group with more than ``hot_items``
  items are split into blocks by hash, and each pair of blocks is expanded by
  a different task, so one huge basket or one prolific liker is spread over
  many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.operators.snapshot import distinct_lines


def co_occurrence(memberships: DataFrame, group: str, item: str, min_support: int,
                  hot_items: int = 2000, blocks: int = 16) -> DataFrame:
    """(item_a < item_b, together) for pairs sharing at least ``min_support`` groups.

    ``memberships`` holds distinct (group, item) rows.  Also returns, per item,
    its group count as ``count_a`` / ``count_b``.
    """
    counts = memberships.groupBy(item).agg(F.count(F.lit(1)).alias("_cnt"))
    frequent = counts.where(F.col("_cnt") >= min_support).select(item)
    m = memberships.join(frequent, item, "left_semi")
    size = m.groupBy(group).agg(F.count(F.lit(1)).alias("_gs"))
    m = m.join(size, group).withColumn(
        "_blk", F.when(F.col("_gs") > hot_items,
                       F.pmod(F.xxhash64(F.col(item)), F.lit(blocks))).otherwise(F.lit(0)))
    # Pair blocks (i <= j); ordinary groups have a single block 0.
    left = m.select(F.col(group).alias("_g"), F.col(item).alias("item_a"),
                    F.col("_blk").alias("_ba"), "_gs")
    right = m.select(F.col(group).alias("_g2"), F.col(item).alias("item_b"),
                     F.col("_blk").alias("_bb"))
    left = left.withColumn("_bb_t", F.explode(F.sequence(F.col("_ba"),
                           F.when(F.col("_gs") > hot_items, F.lit(blocks - 1)).otherwise(F.lit(0)))))
    pairs = left.join(right, (left["_g"] == right["_g2"]) & (left["_bb_t"] == right["_bb"])
                      & (left["item_a"] != right["item_b"]))
    pairs = pairs.where(
        ((F.col("_ba") == F.col("_bb")) & (F.col("item_a") < F.col("item_b")))
        | (F.col("_ba") < F.col("_bb")))
    pairs = pairs.select(F.least("item_a", "item_b").alias("item_a"),
                         F.greatest("item_a", "item_b").alias("item_b"))
    together = (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
                .where(F.col("together") >= min_support))
    ca = counts.select(F.col(item).alias("item_a"), F.col("_cnt").alias("count_a"))
    cb = counts.select(F.col(item).alias("item_b"), F.col("_cnt").alias("count_b"))
    return together.join(ca, "item_a").join(cb, "item_b")


def product_pair_copurchase(feeds, min_orders: int = 20) -> DataFrame:
    baskets = (distinct_lines(feeds["order_line_feed"]).select("order_id", "product_id")
               .distinct())
    n = baskets.select("order_id").distinct().count()
    pairs = co_occurrence(baskets, "order_id", "product_id", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
        F.col("together").alias("orders"),
        (F.col("together") * F.lit(n) / (F.col("count_a") * F.col("count_b")))
        .cast("double").alias("lift"))


def product_similarity_from_likes(feeds, min_common: int = 3, k: int = 10) -> DataFrame:
    likers = feeds["product_likes"].select("customer_id", "product_id").distinct()
    pairs = co_occurrence(likers, "customer_id", "product_id", min_common)
    sim = pairs.select("item_a", "item_b", F.col("together").alias("common"),
                       (F.col("together") / F.sqrt(F.col("count_a") * F.col("count_b")))
                       .cast("double").alias("cosine"))
    both = (sim.select(F.col("item_a").alias("product_id"), F.col("item_b").alias("neighbor_id"),
                       "common", "cosine")
            .unionByName(sim.select(F.col("item_b").alias("product_id"),
                                    F.col("item_a").alias("neighbor_id"), "common", "cosine")))
    w = Window.partitionBy("product_id").orderBy(F.desc("cosine"), F.desc("common"),
                                                 F.asc("neighbor_id"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("product_id", "neighbor_id", "common", "cosine",
                        F.col("rank").cast("int")))


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

PRODUCT_PAIR_COPURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id
           FROM (SELECT DISTINCT line_id, order_id, product_id FROM order_line_feed)),
     n AS (SELECT count(DISTINCT order_id) AS n FROM b),
     c AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
           GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, orders,
       CAST(orders AS DOUBLE) * n.n / (ca.k * cb.k) AS lift
FROM p, n, c ca, c cb WHERE ca.product_id = product_a AND cb.product_id = product_b
"""

PRODUCT_SIMILARITY_FROM_LIKES_SQL = """
WITH l AS (SELECT DISTINCT customer_id, product_id FROM product_likes),
     c AS (SELECT product_id, count(*) AS k FROM l GROUP BY 1),
     p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS common
           FROM l x JOIN l y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
           GROUP BY 1, 2 HAVING count(*) >= 3),
     s AS (SELECT a, b, common, common / sqrt(ca.k * cb.k) AS cosine
           FROM p JOIN c ca ON ca.product_id = a JOIN c cb ON cb.product_id = b),
     r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY cosine DESC, common DESC, b) AS rank
           FROM s)
SELECT a AS product_id, b AS neighbor_id, common, cosine, CAST(rank AS INT) AS rank
FROM r WHERE rank <= 10
"""
