"""Current-state tables and histories kept by upserting the daily files.

Applying files one day at a time as upserts keyed by id leaves, per id, the
values of its latest row plus a few counters of how it moved.  Those counters
only compare each row with the previous row of the same id, so the whole
history is one window per id: no per-day loop, and the same answer as the
daily upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.operators.snapshot import latest_rows
from lapidary.plans.warehouse import dim_customer


def _changed(cols: list[str]) -> F.Column:
    """True when any column differs from the previous row (NULL-safe)."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return out


def customer_current_state(feeds) -> DataFrame:
    cols = ["full_name", "email", "password", "phone", "created_at"]
    rows = feeds["customer_feed"].dropDuplicates(["customer_id", "feed_date"])
    w = Window.partitionBy("customer_id").orderBy("feed_date")
    prev = rows.select("customer_id", "feed_date", *cols,
                       *[F.lag(c).over(w).alias(f"_prev_{c}") for c in cols],
                       F.row_number().over(w).alias("_i"))
    flagged = prev.withColumn("_chg", (F.col("_i") > 1) & _changed(cols))
    agg = flagged.groupBy("customer_id").agg(
        F.max_by(F.struct(*cols), "feed_date").alias("_last"),
        F.min("feed_date").alias("first_seen"), F.max("feed_date").alias("last_seen"),
        F.sum(F.col("_chg").cast("int")).cast("int").alias("changes"))
    return agg.select("customer_id", *[F.col(f"_last.{c}").alias(c) for c in cols],
                      "first_seen", "last_seen", "changes")


ORDER_VALUE_COLS = ["customer_id", "address_id", "total_cost", "order_status",
                    "payment_method", "created_at"]


def order_current_state(feeds) -> DataFrame:
    return order_state_from_rows(feeds["order_feed"])


def order_state_from_rows(order_rows: DataFrame) -> DataFrame:
    """Current row, first status, first/last seen and status moves per order."""
    rows = order_rows.dropDuplicates(["order_id", "feed_date"])
    w = Window.partitionBy("order_id").orderBy("feed_date")
    flagged = rows.select(
        "order_id", "feed_date", *ORDER_VALUE_COLS,
        (F.row_number().over(w) > 1).alias("_later"),
        F.lag("order_status").over(w).alias("_prev_status"))
    flagged = flagged.withColumn(
        "_chg", F.col("_later") & ~F.col("order_status").eqNullSafe(F.col("_prev_status")))
    agg = flagged.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_VALUE_COLS), "feed_date").alias("_last"),
        F.min_by("order_status", "feed_date").alias("first_status"),
        F.min("feed_date").alias("first_seen"), F.max("feed_date").alias("last_seen"),
        F.sum(F.col("_chg").cast("int")).cast("int").alias("status_changes"))
    return agg.select("order_id", *[F.col(f"_last.{c}").alias(c) for c in ORDER_VALUE_COLS],
                      "first_status", "first_seen", "last_seen", "status_changes")


def product_price_history(feeds) -> DataFrame:
    """Type 2 periods of each product's list price (gaps-and-islands)."""
    rows = feeds["product_feed"].dropDuplicates(["product_id", "feed_date"]).select(
        "product_id", "feed_date", "price")
    w = Window.partitionBy("product_id").orderBy("feed_date")
    starts = (rows.withColumn("_prev", F.lag("price").over(w))
                  .withColumn("_i", F.row_number().over(w))
                  .where((F.col("_i") == 1) | ~F.col("price").eqNullSafe(F.col("_prev"))))
    nxt = F.lead("feed_date").over(w)
    return starts.select(
        "product_id", "price", F.col("feed_date").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"), nxt.isNull().alias("is_current"))


def point_in_time_sales(feeds) -> DataFrame:
    """Each order with the customer version valid on its order date."""
    orders = (latest_rows(feeds["order_feed"], "order_id")
              .where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .select("order_id", "customer_id", F.to_date("created_at").alias("order_date")))
    dim = dim_customer(feeds["customer_feed"], feeds["address_feed"]).select(
        F.col("customer_id").alias("_c"), "customer_key", "email", "address",
        F.col("start_date").alias("_s"), F.col("end_date").alias("_e"))
    cond = ((orders["customer_id"] == dim["_c"]) & (dim["_s"] <= orders["order_date"])
            & (dim["_e"].isNull() | (dim["_e"] >= orders["order_date"])))
    return orders.join(dim, cond, "left").select("order_id", "customer_id", "order_date",
                                                 "customer_key", "email", "address")


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

CUSTOMER_CURRENT_STATE_SQL = """
WITH r AS (SELECT DISTINCT customer_id, feed_date, full_name, email, password, phone, created_at
           FROM customer_feed),
     w AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date) AS i,
                  lag(full_name) OVER x AS pf, lag(email) OVER x AS pe, lag(password) OVER x AS pp,
                  lag(phone) OVER x AS ph, lag(created_at) OVER x AS pc
           FROM r WINDOW x AS (PARTITION BY customer_id ORDER BY feed_date)),
     chg AS (SELECT customer_id, CAST(sum(CASE WHEN i > 1 AND (
                 full_name IS DISTINCT FROM pf OR email IS DISTINCT FROM pe
                 OR password IS DISTINCT FROM pp OR phone IS DISTINCT FROM ph
                 OR created_at IS DISTINCT FROM pc) THEN 1 ELSE 0 END) AS INT) AS changes,
                 min(feed_date) AS first_seen, max(feed_date) AS last_seen
             FROM w GROUP BY customer_id),
     last AS (SELECT * FROM r
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1)
SELECT last.customer_id, full_name, email, password, phone, created_at, first_seen, last_seen, changes
FROM last JOIN chg USING (customer_id)
"""

ORDER_CURRENT_STATE_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_feed),
     w AS (SELECT *, row_number() OVER x AS i, lag(order_status) OVER x AS ps
           FROM r WINDOW x AS (PARTITION BY order_id ORDER BY feed_date)),
     agg AS (SELECT order_id, min(feed_date) AS first_seen, max(feed_date) AS last_seen,
                    CAST(sum(CASE WHEN i > 1 AND order_status IS DISTINCT FROM ps THEN 1 ELSE 0 END)
                         AS INT) AS status_changes,
                    max(CASE WHEN i = 1 THEN order_status END) AS first_status
             FROM w GROUP BY order_id),
     last AS (SELECT * FROM r
              QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1)
SELECT last.order_id, customer_id, address_id, total_cost, order_status, payment_method, created_at,
       first_status, first_seen, last_seen, status_changes
FROM last JOIN agg USING (order_id)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT product_id, feed_date, price FROM product_feed),
     w AS (SELECT *, row_number() OVER x AS i, lag(price) OVER x AS pp
           FROM r WINDOW x AS (PARTITION BY product_id ORDER BY feed_date)),
     s AS (SELECT product_id, price, feed_date FROM w
           WHERE i = 1 OR price IS DISTINCT FROM pp)
SELECT product_id, price, feed_date AS valid_from,
       CAST(lead(feed_date) OVER y - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(feed_date) OVER y IS NULL AS is_current
FROM s WINDOW y AS (PARTITION BY product_id ORDER BY feed_date)
"""
