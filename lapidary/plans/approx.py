"""Approximate answers in one pass with bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge:
daily sketches are unioned into rolling windows without revisiting rows.
Quantiles use Spark's Greenwald-Khanna ``percentile_approx``.  Heavy hitters
are found from per-product counts that combine map-side.  Samples are drawn by
ranking orders on a seeded hash, so the same seed gives the same sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import month_start
from lapidary.operators.snapshot import distinct_lines, latest_rows

# log2 of HLL buckets: 2^16 buckets gives about 0.4% relative standard error.
HLL_LG_K = 16


def _buyer_orders(feeds) -> DataFrame:
    return (latest_rows(feeds["order_feed"], "order_id")
            .where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()))


def approx_buyers_by_category_month(feeds) -> DataFrame:
    orders = _buyer_orders(feeds).select("order_id", "customer_id",
                                         month_start("created_at").alias("month"))
    lines = distinct_lines(feeds["order_line_feed"]).select("order_id", "product_id")
    cat = latest_rows(feeds["product_feed"], "product_id").select(
        "product_id", F.col("category_name").alias("category"))
    j = lines.join(orders, "order_id").join(cat, "product_id", "left")
    return (j.groupBy("category", "month")
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K))
                  .cast("double").alias("buyers_estimate")))


def approx_order_value_quantiles(feeds, accuracy: int = 10000) -> DataFrame:
    o = (latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
         .select(month_start("created_at").alias("month"), F.col("total_cost").cast("double")
                 .alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return (o.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
             .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                     F.col("_q")[2].alias("p99")))


def approx_heavy_hitter_products(feeds, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all lines, with their share.

    Per-product counts combine map-side, so the shuffle carries one partial
    count per product per task, never the lines themselves.
    """
    lines = distinct_lines(feeds["order_line_feed"]).select("product_id")
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).persist()
    total = counts.agg(F.sum("_n")).first()[0] or 1
    shares = counts.select("product_id",
                           (F.col("_n") / F.lit(total)).cast("double").alias("est_share"))
    return shares.where(F.col("est_share") >= support)


def approx_daily_active_buyers(feeds, window_days: int = 28) -> DataFrame:
    o = _buyer_orders(feeds).select("customer_id", F.to_date("created_at").alias("date"))
    daily = (o.groupBy("date").agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_sk"))
             .persist())
    # Each day's sketch feeds the windows ending on it and the next 27 days.
    spread = (daily.select(F.explode(F.sequence(F.col("date"),
                                                F.date_add("date", window_days - 1))).alias("end"),
                           "_sk"))
    rolling = spread.groupBy("end").agg(F.hll_union_agg("_sk").alias("_u"))
    return (daily.join(rolling, daily["date"] == rolling["end"])
                 .select("date",
                         F.hll_sketch_estimate("_sk").cast("double").alias("daily_estimate"),
                         F.hll_sketch_estimate("_u").cast("double").alias("rolling_estimate")))


def sampled_order_audit(feeds, seed: int = 7, k: int = 100) -> DataFrame:
    """Up to ``k`` orders per month, uniformly without replacement.

    The draw ranks each month's orders on a seeded 64-bit hash of the order id
    and keeps the first ``k``; Spark applies the ``rank <= k`` limit per task
    before the shuffle, so a month's orders are never gathered in one place.
    """
    o = (latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
         .select(month_start("created_at").alias("month"), "order_id"))
    h = F.xxhash64(F.lit(seed), F.col("order_id"))
    w = Window.partitionBy("month").orderBy(h, F.col("order_id"))
    return (o.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
             .select("month", "order_id"))
