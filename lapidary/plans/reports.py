"""The shop's standard reports and the sales reports built on the same data.

Standard reports (the four the shop runs every night):

* ``orders_per_customer`` - orders per customer name since the first day of
  the previous month.
* ``top_products``        - the product names on the most order lines.
* ``monthly_orders``      - sales facts per month since January of last year.
* ``revenue_by_category`` - each order's whole total credited to the category
  of every distinct product in it.  This over-counts on purpose (it is the
  shop's established figure); ``revenue_by_category_lines`` gives true line
  revenue.

Report periods are anchored on an explicit ``as_of`` date rather than the
clock, so a report can be re-run for any day and gives the same answer.
Names group exactly as typed, so namesakes merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import (is_cancelled, line_amount, month_start,
                                      normalised_status, wide_money)
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.functions.joins import broadcast_if_small
from lapidary.plans.warehouse import (address_as_of, first_order_rows, order_line_totals,
                                      shipping_status)

DEFAULT_AS_OF = dt.date(2025, 1, 15)


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def previous_month_start(as_of) -> dt.date:
    a = _d(as_of)
    return dt.date(a.year - 1, 12, 1) if a.month == 1 else dt.date(a.year, a.month - 1, 1)


def previous_year_start(as_of) -> dt.date:
    return dt.date(_d(as_of).year - 1, 1, 1)


def current_orders(feeds, as_of=None) -> DataFrame:
    return latest_rows(feeds["order_feed"], "order_id", as_of)


def orders_per_customer(feeds, as_of=DEFAULT_AS_OF) -> DataFrame:
    cutoff = dt.datetime.combine(previous_month_start(as_of), dt.time())
    orders = (current_orders(feeds, as_of)
              .where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
              .select("customer_id"))
    cust = latest_rows(feeds["customer_feed"], "customer_id", as_of).select(
        "customer_id", "full_name")
    return (orders.join(cust, "customer_id")
                  .groupBy(F.col("full_name").alias("customer_name"))
                  .agg(F.count(F.lit(1)).alias("total_orders"))
                  .orderBy(F.desc("total_orders"), F.asc("customer_name")))


def top_products(feeds, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    lines = distinct_lines(feeds["order_line_feed"].where(
        F.col("feed_date") <= F.lit(_d(as_of)))).select("product_id")
    prods = latest_rows(feeds["product_feed"], "product_id", as_of).select("product_id", "name")
    # Count per product first (map-side combine), then join the small result.
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_product.join(prods, "product_id")
                       .groupBy(F.col("name").alias("product_name"))
                       .agg(F.sum("_n").cast("long").alias("times_ordered"))
                       .orderBy(F.desc("times_ordered"), F.asc("product_name"))
                       .limit(n))


def monthly_orders(feeds, as_of=DEFAULT_AS_OF, warehouse=None) -> DataFrame:
    """Sales facts per month since January of the previous year.

    With a stored ``warehouse`` the facts and the date dimension are read
    from it.  Otherwise the facts loaded by ``as_of`` are derived from the
    feeds directly: a fact's date key stands for the date of its order, so
    the date dimension adds nothing but a join and is skipped.
    """
    since = previous_year_start(as_of)
    if warehouse is not None:
        t = (warehouse.tables["dim_time"].where(F.col("date") >= F.lit(since))
             .select("time_key", "year", "month"))
        facts = warehouse.tables["fact_sales"].select("order_id", "time_key").join(
            broadcast_if_small(t), "time_key")
    else:
        orders = first_order_rows(feeds.cut(as_of)["order_feed"])
        facts = (orders.where(F.col("created_at") >= F.lit(
            dt.datetime.combine(since, dt.time())).cast("timestamp_ntz"))
            .select("order_id", F.year("created_at").alias("year"),
                    F.month("created_at").alias("month")))
    return (facts.groupBy("year", "month").agg(F.count("order_id").alias("total_orders"))
                 .select(F.col("year").cast("int"), F.col("month").cast("int"), "total_orders")
                 .orderBy("year", "month"))


def revenue_by_category(feeds, as_of=DEFAULT_AS_OF, warehouse=None) -> DataFrame:
    """Each order's whole sales total credited to the category of every distinct product in it.

    This is the shop's established figure and over-counts on purpose: an
    order with two products of one category adds its total twice.  Products
    match on product_id (never the surrogate key).
    """
    since = previous_year_start(as_of)
    if warehouse is not None:
        t = (warehouse.tables["dim_time"].where(F.col("date") >= F.lit(since))
             .select("time_key"))
        facts = warehouse.tables["fact_sales"].join(broadcast_if_small(t), "time_key")
        prods = warehouse.tables["dim_product"].select("product_id", "category")
    else:
        cut = feeds.cut(as_of)
        facts = (order_line_totals(cut["order_feed"], cut["order_line_feed"])
                 .where(F.col("created_at") >= F.lit(
                     dt.datetime.combine(since, dt.time())).cast("timestamp_ntz")))
        prods = (latest_rows(cut["product_feed"], "product_id", earliest=True)
                 .select("product_id", F.col("category_name").alias("category")))
    exploded = facts.select(
        "total_sales",
        F.explode(F.array_distinct(F.filter("product_ids", lambda x: x.isNotNull())))
        .alias("product_id"))
    return (exploded.join(prods, "product_id")
                    .groupBy(F.col("category").alias("product_category"))
                    .agg(wide_money(F.sum("total_sales")).alias("total_revenue"))
                    .orderBy(F.desc_nulls_first("total_revenue"), F.asc("product_category")))


def revenue_by_category_lines(feeds, as_of=DEFAULT_AS_OF) -> DataFrame:
    since = dt.datetime.combine(previous_year_start(as_of), dt.time())
    orders = (current_orders(feeds, as_of)
              .where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
              .select("order_id"))
    lines = distinct_lines(feeds["order_line_feed"].where(F.col("feed_date") <= F.lit(_d(as_of))))
    prods = latest_rows(feeds["product_feed"], "product_id", as_of).select(
        "product_id", F.col("category_name").alias("product_category"))
    return (lines.join(orders, "order_id", "left_semi")
                 .join(prods, "product_id", "left")
                 .groupBy("product_category")
                 .agg(wide_money(F.sum(line_amount())).alias("revenue"),
                      F.sum("quantity").cast("long").alias("units"),
                      F.countDistinct("order_id").alias("orders")))


# ---- sales reports on current orders ------------------------------------------------

def _current_lines(feeds, orders: DataFrame) -> DataFrame:
    """Distinct lines of the given orders (one shuffle on order_id)."""
    return distinct_lines(feeds["order_line_feed"]).join(orders, "order_id")


def product_daily_sales(feeds) -> DataFrame:
    orders = (current_orders(feeds).where(F.col("created_at").isNotNull())
              .select("order_id", F.to_date("created_at").alias("date")))
    lines = _current_lines(feeds, orders)
    return (lines.groupBy("product_id", "date")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("quantity").cast("long").alias("units"),
                      wide_money(F.sum(line_amount())).alias("revenue")))


def order_status_by_month(feeds) -> DataFrame:
    o = current_orders(feeds)
    return (o.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                      normalised_status().alias("status"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  wide_money(F.sum("total_cost")).alias("value"))
             .select(F.col("year").cast("int"), F.col("month").cast("int"), "status", "orders",
                     "value"))


def payment_mix_by_month(feeds) -> DataFrame:
    o = current_orders(feeds).where(F.col("created_at").isNotNull())
    g = (o.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                   "payment_method")
          .agg(F.count(F.lit(1)).alias("orders"), wide_money(F.sum("total_cost")).alias("value")))
    w = Window.partitionBy("year", "month")
    return g.select(F.col("year").cast("int"), F.col("month").cast("int"), "payment_method",
                    "orders", "value",
                    (F.col("orders") / F.sum("orders").over(w)).cast("double").alias("order_share"))


def top_products_per_category(feeds, n: int = 10) -> DataFrame:
    units = (distinct_lines(feeds["order_line_feed"]).groupBy("product_id")
             .agg(F.sum("quantity").cast("long").alias("units")))
    prods = (latest_rows(feeds["product_feed"], "product_id")
             .select("product_id", F.trim("category_name").alias("category"))
             .where(F.col("category").isNotNull()))
    ranked = units.join(prods, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category")
                                    .orderBy(F.desc_nulls_last("units"), F.asc("product_id"))))
    return ranked.where(F.col("rank") <= n).select("category", "product_id", "units",
                                                   F.col("rank").cast("int"))


def daily_sales_calendar(feeds) -> DataFrame:
    orders = (current_orders(feeds).where(F.col("created_at").isNotNull())
              .select("order_id", F.to_date("created_at").alias("date")))
    per_day_orders = orders.groupBy("date").agg(F.count(F.lit(1)).alias("orders"))
    per_day_rev = (_current_lines(feeds, orders).groupBy("date")
                   .agg(F.sum(line_amount()).alias("revenue")))
    span = orders.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = (days.join(per_day_orders, "date", "left").join(per_day_rev, "date", "left")
               .select("date", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                       wide_money(F.coalesce("revenue", F.lit(0))).alias("revenue")))
    # The calendar has one row per day of the trading span (bounded by the
    # calendar, not by order volume), so a single ordered window is cheap.
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return cal.withColumn("revenue_7d", wide_money(F.sum("revenue").over(w)))


def revenue_by_location_month(feeds) -> DataFrame:
    """Sales per shipping country, state and month, as the sales and shipping facts hold them.

    A shipping fact's location is the (city, state, country) of its order's
    address on the load day, so the place is taken straight from that
    address; the location key would only be joined back to the same text.
    """
    facts = order_line_totals(feeds["order_feed"], feeds["order_line_feed"])
    located = address_as_of(facts, feeds["address_feed"])
    return (located.groupBy("country", "state", F.year("created_at").alias("year"),
                            F.month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 wide_money(F.sum("total_sales")).alias("sales"),
                 F.sum((shipping_status() == "Delivered").cast("long")).alias("delivered"),
                 F.sum((shipping_status() == "Cancelled").cast("long")).alias("cancelled"))
            .select("country", "state", F.col("year").cast("int"), F.col("month").cast("int"),
                    "orders", "sales", "delivered", "cancelled"))


def cancellation_rate_by_segment(feeds) -> DataFrame:
    o = current_orders(feeds)
    tc = F.col("total_cost")
    band = (F.when(tc < 100, "under 100").when(tc < 500, "100-499.99")
             .when(tc < 2000, "500-1999.99").otherwise("2000 and over"))
    return (o.groupBy("payment_method", band.alias("band"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum(is_cancelled().cast("long")).alias("cancelled"))
             .withColumn("rate", (F.col("cancelled") / F.col("orders")).cast("double")))


def order_value_percentiles(feeds) -> DataFrame:
    """Exact nearest-rank percentiles per month.

    Orders are first counted per (month, value), which combines map-side, so
    the ranking window runs over distinct values per month rather than over
    every order.  The p-th percentile is the first value whose running count
    reaches ceil(p * n / 100), computed in integers.
    """
    o = (current_orders(feeds).where(F.col("created_at").isNotNull())
         .select(month_start("created_at").alias("month"), "total_cost"))
    counted = o.groupBy("month", "total_cost").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("month").orderBy("total_cost")
    ranked = (counted.withColumn("_cum", F.sum("_c").over(
                  w.rowsBetween(Window.unboundedPreceding, 0)))
                     .withColumn("_n", F.sum("_c").over(Window.partitionBy("month"))))

    def at(p):
        pos = F.floor((F.lit(p) * F.col("_n") + F.lit(99)) / F.lit(100))
        return F.min(F.when(F.col("_cum") >= pos, F.col("total_cost")))

    return ranked.groupBy("month").agg(
        F.sum("_c").cast("long").alias("orders"), at(50).alias("p50"), at(90).alias("p90"),
        at(99).alias("p99"), F.max("total_cost").alias("max_value"))


def monthly_revenue_growth(feeds) -> DataFrame:
    orders = (current_orders(feeds).where(F.col("created_at").isNotNull())
              .select("order_id", month_start("created_at").alias("month")))
    rev = _current_lines(feeds, orders).groupBy("month").agg(F.sum(line_amount()).alias("_r"))
    span = orders.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    series = months.join(rev, "month", "left").select(
        "month", wide_money(F.coalesce("_r", F.lit(0))).alias("revenue"))
    # One row per calendar month of the span: small and bounded by the calendar.
    w = Window.orderBy("month")

    def growth(k):
        prev = F.lag("revenue", k).over(w)
        return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
            F.col("revenue").cast("double") / prev.cast("double") - 1)

    return series.select("month", "revenue", growth(1).alias("mom_growth"),
                         growth(12).alias("yoy_growth"))


def sales_rollup(feeds) -> DataFrame:
    lines = distinct_lines(feeds["order_line_feed"]).select("product_id", "quantity", "price")
    prods = latest_rows(feeds["product_feed"], "product_id").select(
        "product_id", F.col("category_name").alias("category"), "brand", "material")
    j = lines.join(prods, "product_id", "left")
    g = (j.rollup("category", "brand", "material")
          .agg(F.sum("quantity").cast("long").alias("units"),
               wide_money(F.sum(line_amount())).alias("revenue"),
               F.grouping_id().alias("_gid")))
    # grouping_id bits: category=4, brand=2, material=1; rollup yields 0, 1, 3, 7.
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
              .when(F.col("_gid") == 3, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "category", "brand", "material",
                    "units", "revenue")


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------
# Independent statements of what the reports return, with as_of = 2025-01-15.

ORDERS_PER_CUSTOMER_SQL = """
WITH o AS (SELECT * FROM order_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     c AS (SELECT * FROM customer_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1)
SELECT c.full_name AS customer_name, count(*) AS total_orders
FROM o JOIN c ON o.customer_id = c.customer_id
WHERE o.created_at >= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY c.full_name
"""

TOP_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, product_id FROM order_line_feed
           WHERE feed_date <= DATE '2025-01-15'),
     p AS (SELECT * FROM product_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1)
SELECT p.name AS product_name, count(*) AS times_ordered
FROM l JOIN p ON l.product_id = p.product_id
GROUP BY p.name ORDER BY times_ordered DESC, product_name LIMIT 5
"""

REVENUE_BY_CATEGORY_LINES_SQL = """
WITH o AS (SELECT * FROM order_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     l AS (SELECT DISTINCT line_id, order_id, product_id, quantity, price FROM order_line_feed
           WHERE feed_date <= DATE '2025-01-15'),
     p AS (SELECT * FROM product_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1)
SELECT p.category_name AS product_category,
       CAST(sum(l.quantity * l.price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN p ON l.product_id = p.product_id
WHERE o.created_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1
"""

_CURRENT_ORDERS = """
cur AS (SELECT * FROM order_feed
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
lines AS (SELECT DISTINCT line_id, order_id, product_id, quantity, price, feed_date
          FROM order_line_feed)
"""

PRODUCT_DAILY_SALES_SQL = "WITH " + _CURRENT_ORDERS + """
SELECT l.product_id, CAST(o.created_at AS DATE) AS date, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.price) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN cur o ON l.order_id = o.order_id
WHERE o.created_at IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_BY_MONTH_SQL = "WITH " + _CURRENT_ORDERS + """
SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
       CASE lower(trim(order_status)) WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
            WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
            WHEN 'returned' THEN 'Returned' ELSE 'Unknown' END AS status,
       count(*) AS orders, CAST(sum(total_cost) AS DECIMAL(38,2)) AS value
FROM cur GROUP BY 1, 2, 3
"""

PAYMENT_MIX_BY_MONTH_SQL = "WITH " + _CURRENT_ORDERS + """
, g AS (SELECT CAST(year(created_at) AS INT) AS year, CAST(month(created_at) AS INT) AS month,
              payment_method, count(*) AS orders, CAST(sum(total_cost) AS DECIMAL(38,2)) AS value
       FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY year, month) AS order_share
FROM g
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT line_id, product_id, quantity FROM order_line_feed),
     p AS (SELECT product_id, trim(category_name) AS category FROM product_feed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1),
     u AS (SELECT p.category, l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units
           FROM lines l JOIN p ON l.product_id = p.product_id
           WHERE p.category IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY category
                                        ORDER BY units DESC NULLS LAST, product_id) AS rank
           FROM u)
SELECT category, product_id, units, CAST(rank AS INT) AS rank FROM r WHERE rank <= 10
"""

DAILY_SALES_CALENDAR_SQL = "WITH " + _CURRENT_ORDERS + """
, o AS (SELECT order_id, CAST(created_at AS DATE) AS d FROM cur WHERE created_at IS NOT NULL),
  days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date
           FROM o),
  oc AS (SELECT d, count(*) AS n FROM o GROUP BY d),
  rv AS (SELECT o.d, sum(l.quantity * l.price) AS r FROM lines l JOIN o ON l.order_id = o.order_id
         GROUP BY o.d),
  cal AS (SELECT days.date, CAST(coalesce(oc.n, 0) AS BIGINT) AS orders,
                 CAST(coalesce(rv.r, 0) AS DECIMAL(38,2)) AS revenue
          FROM days LEFT JOIN oc ON oc.d = days.date LEFT JOIN rv ON rv.d = days.date)
SELECT *, CAST(sum(revenue) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
               AS DECIMAL(38,2)) AS revenue_7d
FROM cal
"""

CANCELLATION_RATE_BY_SEGMENT_SQL = "WITH " + _CURRENT_ORDERS + """
SELECT payment_method,
       CASE WHEN total_cost < 100 THEN 'under 100' WHEN total_cost < 500 THEN '100-499.99'
            WHEN total_cost < 2000 THEN '500-1999.99' ELSE '2000 and over' END AS band,
       count(*) AS orders,
       CAST(sum(CASE WHEN lower(trim(order_status)) = 'cancelled' THEN 1 ELSE 0 END) AS BIGINT)
         AS cancelled,
       sum(CASE WHEN lower(trim(order_status)) = 'cancelled' THEN 1 ELSE 0 END) / count(*) AS rate
FROM cur GROUP BY 1, 2
"""

ORDER_VALUE_PERCENTILES_SQL = "WITH " + _CURRENT_ORDERS + """
, o AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, total_cost
        FROM cur WHERE created_at IS NOT NULL),
  r AS (SELECT month, total_cost,
               row_number() OVER (PARTITION BY month ORDER BY total_cost) AS pos,
               count(*) OVER (PARTITION BY month) AS n FROM o)
SELECT month, count(*) AS orders,
       max(CASE WHEN pos = CAST(ceil(50 * n / 100.0) AS BIGINT) THEN total_cost END) AS p50,
       max(CASE WHEN pos = CAST(ceil(90 * n / 100.0) AS BIGINT) THEN total_cost END) AS p90,
       max(CASE WHEN pos = CAST(ceil(99 * n / 100.0) AS BIGINT) THEN total_cost END) AS p99,
       max(total_cost) AS max_value
FROM r GROUP BY month
"""

MONTHLY_REVENUE_GROWTH_SQL = "WITH " + _CURRENT_ORDERS + """
, o AS (SELECT order_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM cur
        WHERE created_at IS NOT NULL),
  months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month
             FROM o),
  rv AS (SELECT o.m, sum(l.quantity * l.price) AS r FROM lines l JOIN o ON l.order_id = o.order_id
         GROUP BY o.m),
  s AS (SELECT months.month, CAST(coalesce(rv.r, 0) AS DECIMAL(38,2)) AS revenue
        FROM months LEFT JOIN rv ON rv.m = months.month)
SELECT month, revenue,
       CASE WHEN lag(revenue, 1) OVER w IS NULL OR lag(revenue, 1) OVER w = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(lag(revenue, 1) OVER w AS DOUBLE) - 1 END
         AS mom_growth,
       CASE WHEN lag(revenue, 12) OVER w IS NULL OR lag(revenue, 12) OVER w = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(lag(revenue, 12) OVER w AS DOUBLE) - 1 END
         AS yoy_growth
FROM s WINDOW w AS (ORDER BY month)
"""

SALES_ROLLUP_SQL = """
WITH lines AS (SELECT DISTINCT line_id, product_id, quantity, price FROM order_line_feed),
     p AS (SELECT * FROM product_feed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1),
     j AS (SELECT p.category_name AS category, p.brand, p.material, l.quantity, l.price
           FROM lines l LEFT JOIN p ON l.product_id = p.product_id)
SELECT 0 AS level, category, brand, material, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue FROM j GROUP BY category, brand, material
UNION ALL
SELECT 1, category, brand, NULL, CAST(sum(quantity) AS BIGINT),
       CAST(sum(quantity * price) AS DECIMAL(38,2)) FROM j GROUP BY category, brand
UNION ALL
SELECT 2, category, NULL, NULL, CAST(sum(quantity) AS BIGINT),
       CAST(sum(quantity * price) AS DECIMAL(38,2)) FROM j GROUP BY category
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(quantity) AS BIGINT),
       CAST(sum(quantity * price) AS DECIMAL(38,2)) FROM j
"""
