"""Customer and product analytics on current orders, lines and likes.

Orders are taken as the store holds them now (latest row per order_id) and
lines once per line_id.  Everything is grouped per customer or per product
with partial aggregation; per-customer windows only see one customer's orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import (digits_only, fold_key, is_cancelled_or_returned,
                                      line_amount, month_start, wide_money)
from lapidary.operators.components import connected_components
from lapidary.operators.ranking import count_smaller
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.plans.warehouse import customer_snapshot


def buyer_orders(feeds) -> DataFrame:
    """Current orders with a known buyer."""
    return latest_rows(feeds["order_feed"], "order_id").where(F.col("customer_id").isNotNull())


def order_revenue(feeds, orders: DataFrame) -> DataFrame:
    """Per order: line revenue over its distinct lines (NULL when it has none)."""
    per = (distinct_lines(feeds["order_line_feed"]).groupBy("order_id")
           .agg(F.sum(line_amount()).alias("line_revenue")))
    return orders.join(per, "order_id", "left")


def customer_lifetime_value(feeds) -> DataFrame:
    o = order_revenue(feeds, buyer_orders(feeds))
    net = F.when(~is_cancelled_or_returned(), F.col("line_revenue"))
    return (o.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at"),
                 wide_money(F.coalesce(F.sum("line_revenue"), F.lit(0))).alias("gross_revenue"),
                 wide_money(F.coalesce(F.sum(net), F.lit(0))).alias("net_revenue")))


def rfm_scores(feeds, as_of=dt.date(2025, 1, 1)) -> DataFrame:
    cut = dt.datetime.combine(as_of, dt.time())
    o = buyer_orders(feeds).where(
        (F.col("created_at") < F.lit(cut).cast("timestamp_ntz")) & ~is_cancelled_or_returned())
    o = order_revenue(feeds, o)
    per = (o.groupBy("customer_id")
           .agg(F.datediff(F.lit(as_of), F.to_date(F.max("created_at"))).cast("int")
                 .alias("recency_days"),
                F.count(F.lit(1)).alias("frequency"),
                wide_money(F.coalesce(F.sum("line_revenue"), F.lit(0))).alias("monetary")))
    # "customers with a smaller value" is an exact global rank, computed
    # without gathering all customers into one ordered window.
    per = per.persist()
    n = per.count()
    scored = count_smaller(per, "recency_days", "_lt_r")
    scored = count_smaller(scored, "frequency", "_lt_f")
    scored = count_smaller(scored, "monetary", "_lt_m")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (5 - F.floor(5 * F.col("_lt_r") / F.lit(n))).cast("int").alias("r_score"),
        (1 + F.floor(5 * F.col("_lt_f") / F.lit(n))).cast("int").alias("f_score"),
        (1 + F.floor(5 * F.col("_lt_m") / F.lit(n))).cast("int").alias("m_score"))


def monthly_cohort_retention(feeds) -> DataFrame:
    o = (buyer_orders(feeds).where(F.col("created_at").isNotNull())
         .select("customer_id", month_start("created_at").alias("month")).distinct())
    cohort = o.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (o.join(cohort, "customer_id")
               .withColumn("months_since",
                           F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
                  .select("cohort_month", "months_since", "active", "cohort_size",
                          (F.col("active") / F.col("cohort_size")).cast("double")
                          .alias("retention")))


def repeat_purchase_intervals(feeds) -> DataFrame:
    """Shortest, longest and mean gap between a customer's consecutive orders.

    A busy account (the shop's walk-in account places a few percent of all
    orders) must not sort all its orders in one task, so gaps are found per
    (customer, month): gaps inside a month from a window over that month,
    and the gap across each month boundary from the month's first and last
    order.  The mean needs no gaps at all: consecutive gaps add up to last
    minus first order time.
    """
    o = (buyer_orders(feeds).where(F.col("created_at").isNotNull())
         .select("customer_id", "order_id", "created_at",
                 F.trunc(F.to_date("created_at"), "month").alias("_m")))
    minute = F.unix_timestamp(F.col("created_at").cast("timestamp")) / 60
    w = Window.partitionBy("customer_id", "_m").orderBy("created_at", "order_id")
    inside = (o.withColumn("_gap", (minute - F.lag(minute).over(w)).cast("long"))
               .groupBy("customer_id", "_m")
               .agg(F.min("_gap").alias("_gmin"), F.max("_gap").alias("_gmax"),
                    F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    # One row per customer and month with orders: the boundary window is small.
    wm = Window.partitionBy("customer_id").orderBy("_m")
    first_min = F.unix_timestamp(F.col("_first").cast("timestamp")) / 60
    prev_last = F.unix_timestamp(F.lag("_last").over(wm).cast("timestamp")) / 60
    months = inside.withColumn("_cross", (first_min - prev_last).cast("long"))
    per = months.groupBy("customer_id").agg(
        F.sum("_n").alias("orders"),
        F.least(F.min("_gmin"), F.min("_cross")).alias("min_gap_minutes"),
        F.greatest(F.max("_gmax"), F.max("_cross")).alias("max_gap_minutes"),
        F.min("_first").alias("_f"), F.max("_last").alias("_l"))
    span = (F.unix_timestamp(F.col("_l").cast("timestamp"))
            - F.unix_timestamp(F.col("_f").cast("timestamp"))) / 60
    return (per.where(F.col("orders") >= 2)
               .select("customer_id", F.col("orders").cast("long"),
                       F.col("min_gap_minutes").cast("long"), F.col("max_gap_minutes").cast("long"),
                       (span / (F.col("orders") - 1) / F.lit(1440.0)).cast("double")
                       .alias("mean_gap_days")))


def likes_to_orders_conversion(feeds) -> DataFrame:
    likes = (feeds["product_likes"].groupBy("customer_id", "product_id")
             .agg(F.min("liked_at").alias("liked_at")))
    o = (buyer_orders(feeds).where(F.col("created_at").isNotNull())
         .select("order_id", "customer_id", "created_at"))
    bought = (distinct_lines(feeds["order_line_feed"]).select("order_id", "product_id")
              .join(o, "order_id")
              .groupBy("customer_id", "product_id")
              .agg(F.max("created_at").alias("_last_bought")))
    j = likes.join(bought, ["customer_id", "product_id"], "left")
    conv = F.coalesce(F.col("_last_bought") > F.col("liked_at"), F.lit(False))
    return (j.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("likers"), F.sum(conv.cast("long")).alias("converted"))
            .withColumn("conversion", (F.col("converted") / F.col("likers")).cast("double")))


def top_liked_products_monthly(feeds, n: int = 10) -> DataFrame:
    per = (feeds["product_likes"]
           .select(month_start("liked_at").alias("month"), "product_id", "customer_id")
           .groupBy("month", "product_id")
           .agg(F.count_distinct("customer_id").alias("likers")))
    w = Window.partitionBy("month").orderBy(F.desc("likers"), F.asc("product_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
               .select("month", "product_id", "likers", F.col("rank").cast("int")))


def customer_identity_clusters(feeds, as_of=dt.date(9999, 12, 31)) -> DataFrame:
    """Connected groups of accounts sharing an email, a phone or a default address.

    Accounts sharing a key are linked to the smallest of them (a star, never
    all pairs), and the components of these links are the clusters.
    """
    cust = latest_rows(feeds["customer_feed"], "customer_id")
    snap = customer_snapshot(feeds["customer_feed"], feeds["address_feed"], as_of)
    phone = digits_only("phone")
    members = (cust.select("customer_id", F.concat(F.lit("e:"), fold_key("email")).alias("g"))
               .unionByName(cust.where(F.length(phone) >= 7)
                            .select("customer_id", F.concat(F.lit("p:"), phone).alias("g")))
               .unionByName(snap.where(F.col("address").isNotNull())
                            .select("customer_id",
                                    F.concat(F.lit("a:"), fold_key("address")).alias("g")))
               .where(F.col("g").isNotNull()).distinct())
    first = members.groupBy("g").agg(F.min("customer_id").alias("first"))
    found = connected_components(members.join(first, "g"), "customer_id", "first")
    size = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return found.join(size, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

_BUYER_ORDERS = """
o AS (SELECT * FROM order_feed
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
b AS (SELECT * FROM o WHERE customer_id IS NOT NULL),
lines AS (SELECT DISTINCT line_id, order_id, product_id, quantity, price FROM order_line_feed)
"""

CUSTOMER_LIFETIME_VALUE_SQL = "WITH " + _BUYER_ORDERS + """
, rev AS (SELECT order_id, sum(quantity * price) AS r FROM lines GROUP BY order_id)
SELECT b.customer_id, count(*) AS orders, min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       CAST(coalesce(sum(rev.r), 0) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(sum(CASE WHEN coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'returned'),
                                            TRUE) THEN rev.r END), 0) AS DECIMAL(38,2)) AS net_revenue
FROM b LEFT JOIN rev ON rev.order_id = b.order_id GROUP BY b.customer_id
"""

RFM_SCORES_SQL = "WITH " + _BUYER_ORDERS + """
, rev AS (SELECT order_id, sum(quantity * price) AS r FROM lines GROUP BY order_id),
  k AS (SELECT * FROM b WHERE created_at < TIMESTAMP '2025-01-01 00:00:00'
        AND coalesce(lower(trim(order_status)) NOT IN ('cancelled', 'returned'), TRUE)),
  per AS (SELECT k.customer_id,
                 CAST(DATE '2025-01-01' - CAST(max(created_at) AS DATE) AS INT) AS recency_days,
                 count(*) AS frequency,
                 CAST(coalesce(sum(rev.r), 0) AS DECIMAL(38,2)) AS monetary
          FROM k LEFT JOIN rev ON rev.order_id = k.order_id GROUP BY k.customer_id),
  n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rank() OVER (ORDER BY recency_days) - 1) / n) AS INT) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INT) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INT) AS m_score
FROM per, n
"""

MONTHLY_COHORT_RETENTION_SQL = "WITH " + _BUYER_ORDERS + """
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
        FROM b WHERE created_at IS NOT NULL),
  c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
  s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
  a AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, m.month) AS INT) AS months_since,
               count(*) AS active
        FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT a.cohort_month, months_since, active, cohort_size,
       CAST(active AS DOUBLE) / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""

REPEAT_PURCHASE_INTERVALS_SQL = "WITH " + _BUYER_ORDERS + """
, g AS (SELECT customer_id,
               datediff('minute', lag(created_at) OVER (PARTITION BY customer_id
                                                        ORDER BY created_at, order_id),
                        created_at) AS gap
        FROM b WHERE created_at IS NOT NULL)
SELECT customer_id, count(*) AS orders, min(gap) AS min_gap_minutes, max(gap) AS max_gap_minutes,
       avg(gap) / 1440.0 AS mean_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""

LIKES_TO_ORDERS_CONVERSION_SQL = "WITH " + _BUYER_ORDERS + """
, lk AS (SELECT customer_id, product_id, min(liked_at) AS t FROM product_likes GROUP BY 1, 2),
  bought AS (SELECT b.customer_id, l.product_id, max(b.created_at) AS last_at
             FROM lines l JOIN b ON l.order_id = b.order_id
             WHERE b.created_at IS NOT NULL GROUP BY 1, 2)
SELECT lk.product_id, count(*) AS likers,
       CAST(sum(CASE WHEN bought.last_at > lk.t THEN 1 ELSE 0 END) AS BIGINT) AS converted,
       sum(CASE WHEN bought.last_at > lk.t THEN 1 ELSE 0 END) / count(*) AS conversion
FROM lk LEFT JOIN bought USING (customer_id, product_id) GROUP BY lk.product_id
"""

TOP_LIKED_PRODUCTS_MONTHLY_SQL = """
WITH g AS (SELECT CAST(date_trunc('month', liked_at) AS DATE) AS month, product_id,
                  count(DISTINCT customer_id) AS likers
           FROM product_likes GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY likers DESC, product_id) AS rank
           FROM g)
SELECT month, product_id, likers, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10
"""
