"""What discounts cost the shop, and how long deliveries take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.functions.exprs import line_amount, status_key, wide_money
from lapidary.functions.joins import broadcast_if_small
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.plans.history import product_price_history


def discount_from_list_price(feeds) -> DataFrame:
    """Charged and list value of order lines per category and month of the order.

    Lines are summed per product and day before they meet the price history, so
    the best seller's lines never gather in one task.
    """
    placed = latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull()).select(
        "order_id", F.to_date("created_at").alias("day"))
    lines = distinct_lines(feeds["order_line_feed"]).where("quantity IS NOT NULL AND price IS NOT NULL")
    daily = lines.join(placed, "order_id").groupBy("product_id", "day").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), wide_money(F.sum(line_amount())).alias("charged"))
    prices = broadcast_if_small(product_price_history(feeds).select(
        F.col("product_id").alias("_product"), F.col("price").alias("list_price"), "valid_from", "valid_to"))
    valid = ((F.col("product_id") == F.col("_product")) & (F.col("valid_from") <= F.col("day"))
             & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("day"))))
    categories = latest_rows(feeds["product_feed"], "product_id").select("product_id", F.col("category_name").alias("category"))
    priced = F.col("list_price").isNotNull()
    return (daily.join(prices, valid, "left").join(broadcast_if_small(categories), "product_id", "left")
            .groupBy("category", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.sum("lines").alias("lines"), F.sum(F.when(priced, 0).otherwise(F.col("lines"))).alias("unpriced_lines"),
                 wide_money(F.sum(F.when(priced, F.col("charged")))).alias("charged"),
                 wide_money(F.sum(F.col("units").cast("decimal(18,0)") * F.col("list_price"))).alias("list_value"))
            .withColumn("discount", wide_money(F.col("list_value") - F.col("charged"))))


def delivery_time_by_country(feeds) -> DataFrame:
    """Days until a file first reports an order delivered, per destination country and month of the order.

    Orders that their first file already reports delivered are left out.
    """
    delivered = F.coalesce(status_key() == "delivered", F.lit(False))
    orders = feeds["order_feed"].groupBy("order_id").agg(
        F.min_by(delivered, "feed_date").alias("at_once"), F.min(F.when(delivered, F.col("feed_date"))).alias("delivered_on"),
        F.max_by(F.struct("created_at", "address_id"), "feed_date").alias("last"))
    late = orders.where(~F.col("at_once") & F.col("delivered_on").isNotNull() & F.col("last.created_at").isNotNull())
    countries = latest_rows(feeds["address_feed"], "address_id").select("address_id", "country")
    days = late.select(F.col("last.address_id").alias("address_id"), F.to_date("last.created_at").alias("day"),
                       F.datediff("delivered_on", F.to_date("last.created_at")).alias("days"))
    return (days.join(countries, "address_id", "left")
            .groupBy("country", F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.count("*").alias("orders"), F.median("days").alias("median_days"), F.max("days").alias("longest_days")))


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

DISCOUNT_FROM_LIST_PRICE_SQL = """
WITH o AS (SELECT * FROM order_feed
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     l AS (SELECT * FROM order_line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feed_date) = 1),
     f AS (SELECT DISTINCT product_id, feed_date, price FROM product_feed),
     p AS (SELECT product_id, price, feed_date AS since,
                  lead(feed_date) OVER (PARTITION BY product_id ORDER BY feed_date) AS until FROM f),
     c AS (SELECT * FROM product_feed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1),
     j AS (SELECT c.category_name AS category, o.created_at, l.quantity, l.price AS paid, p.price AS listed
           FROM l JOIN o ON o.order_id = l.order_id
                  LEFT JOIN p ON p.product_id = l.product_id AND CAST(o.created_at AS DATE) >= p.since
                                 AND (p.until IS NULL OR CAST(o.created_at AS DATE) < p.until)
                  LEFT JOIN c ON c.product_id = l.product_id
           WHERE o.created_at IS NOT NULL AND l.quantity IS NOT NULL AND l.price IS NOT NULL)
SELECT category, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       count(*) AS lines, count(*) - count(listed) AS unpriced_lines,
       sum(CASE WHEN listed IS NOT NULL THEN quantity * paid END) AS charged,
       sum(quantity * listed) AS list_value,
       sum(quantity * listed) - sum(CASE WHEN listed IS NOT NULL THEN quantity * paid END) AS discount
FROM j GROUP BY 1, 2, 3
"""

DELIVERY_TIME_BY_COUNTRY_SQL = """
WITH r AS (SELECT DISTINCT order_id, feed_date, created_at, address_id,
                  coalesce(lower(trim(order_status)) = 'delivered', FALSE) AS delivered FROM order_feed),
     d AS (SELECT order_id, min(feed_date) AS delivered_on FROM r WHERE delivered GROUP BY 1),
     s AS (SELECT order_id, min(feed_date) AS first_seen, max(feed_date) AS last_seen FROM r GROUP BY 1),
     a AS (SELECT * FROM address_feed
           QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY feed_date DESC) = 1),
     t AS (SELECT a.country, r.created_at, date_diff('day', CAST(r.created_at AS DATE), d.delivered_on) AS days
           FROM s JOIN d ON d.order_id = s.order_id AND d.delivered_on > s.first_seen
                  JOIN r ON r.order_id = s.order_id AND r.feed_date = s.last_seen
                  LEFT JOIN a ON a.address_id = r.address_id
           WHERE r.created_at IS NOT NULL)
SELECT country, CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       count(*) AS orders, median(days) AS median_days, CAST(max(days) AS INT) AS longest_days
FROM t GROUP BY 1, 2, 3
"""
