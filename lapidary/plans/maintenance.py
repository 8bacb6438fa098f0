"""Deletes, defaults and the likes load.

Parquet tables are immutable, so a delete produces the reduced tables as new
DataFrames (written as new versions by the caller) plus an account of what
was removed.  Cascades are semi and anti joins applied parents first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.operators.integrity import apply_defaults
from lapidary.plans.quality import current_state


def _ids(spark, values, name: str, dtype: str = "bigint") -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def cascade_delete_customers(state: dict[str, DataFrame], doomed: DataFrame) -> dict[str, DataFrame]:
    """Tables with the given customers and everything depending on them removed.

    ``doomed`` has one column ``customer_id``.  Returns, per table, the removed
    rows (``removed_*``) and the kept rows (``kept_*``).  An order goes when its
    buyer goes *or* when it ships to a removed address, whoever placed it.
    """
    d = doomed.select("customer_id").distinct()
    cust, addr, order, line, like = (state["customer"], state["address"], state["order"],
                                     state["line"], state["like"])
    gone_addr = addr.join(d, "customer_id", "left_semi")
    gone_addr_ids = gone_addr.select("address_id").distinct()
    by_buyer = order.join(d, "customer_id", "left_semi")
    by_address = order.join(gone_addr_ids, "address_id", "left_semi")
    gone_order = by_buyer.unionByName(by_address).dropDuplicates()
    gone_order_ids = gone_order.select("order_id").distinct()
    return {
        "removed_customers": cust.join(d, "customer_id", "left_semi"),
        "kept_customers": cust.join(d, "customer_id", "left_anti"),
        "removed_addresses": gone_addr,
        "kept_addresses": addr.join(d, "customer_id", "left_anti"),
        "removed_orders": gone_order,
        "kept_orders": order.join(gone_order_ids, "order_id", "left_anti"),
        "removed_order_details": line.join(gone_order_ids, "order_id", "left_semi"),
        "kept_order_details": line.join(gone_order_ids, "order_id", "left_anti"),
        "removed_liked_products": like.join(d, "customer_id", "left_semi"),
        "kept_liked_products": like.join(d, "customer_id", "left_anti"),
    }


def delete_customers_cascade(feeds, doomed: DataFrame | None = None) -> DataFrame:
    """What erasing customers removes: one row per (table, id) with rows removed.

    By default every customer_id divisible by 50 is erased.
    """
    st = current_state(feeds)
    if doomed is None:
        doomed = (st["customer"].select("customer_id")
                  .where(F.col("customer_id") % 50 == 0))
    res = cascade_delete_customers(st, doomed)
    parts = [("customers", "removed_customers", "customer_id"),
             ("addresses", "removed_addresses", "address_id"),
             ("orders", "removed_orders", "order_id"),
             ("order_details", "removed_order_details", "line_id"),
             ("liked_products", "removed_liked_products", "customer_id")]
    out = None
    for table, key, col in parts:
        p = (res[key].groupBy(F.col(col).alias("row_id")).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(table).alias("table_name"), "row_id", "rows"))
        out = p if out is None else out.unionByName(p)
    return out


def delete_categories_set_null(feeds, names=("Watches", "Tiaras")) -> DataFrame:
    """Products that lose their category when the named categories are deleted."""
    prods = current_state(feeds)["product"]
    doomed = _ids(prods.sparkSession, list(names), "category_name", "string")
    hit = prods.join(F.broadcast(doomed), "category_name", "left_semi")
    return hit.select("product_id", "name", F.col("category_name").alias("old_category"))


def products_after_category_delete(products: DataFrame, names) -> DataFrame:
    """The products table with deleted categories' references set to NULL."""
    doomed = _ids(products.sparkSession, list(names), "_gone", "string").withColumn(
        "_hit", F.lit(True))
    j = products.join(F.broadcast(doomed), products["category_name"] == doomed["_gone"], "left")
    return j.withColumn("category_name", F.when(F.col("_hit"), F.lit(None).cast("string"))
                        .otherwise(F.col("category_name"))).drop("_gone", "_hit")


# Column defaults the operational tables declare.
def table_defaults(run_at: dt.datetime) -> dict[str, dict[str, F.Column]]:
    return {
        "orders": {"order_status": F.lit("Pending"),
                   "created_at": F.lit(run_at).cast("timestamp_ntz")},
        "products": {"availability_status": F.lit(True)},
        "addresses": {"is_default": F.lit(False)},
    }


def load_with_defaults(feeds, run_at=dt.datetime(2025, 1, 15)) -> DataFrame:
    """Load stand-ins of three feeds that omit their defaulted columns.

    Only omitted columns are filled; a present column keeps its NULLs.
    """
    defaults = table_defaults(run_at)
    stand_ins = {
        "orders": ("order_id", feeds["order_feed"].drop("order_status", "created_at")),
        "products": ("product_id", feeds["product_feed"].drop("availability_status")),
        "addresses": ("address_id", feeds["address_feed"].drop("is_default")),
    }
    cols = {"order_status": "string", "created_at": "timestamp_ntz",
            "availability_status": "boolean", "is_default": "boolean"}
    out = None
    for table, (idc, df) in stand_ins.items():
        filled = apply_defaults(df, defaults[table])
        sel = [F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), "feed_date"]
        for c, t in cols.items():
            sel.append((F.col(c) if c in filled.columns else F.lit(None)).cast(t).alias(c))
        part = filled.select(*sel)
        out = part if out is None else out.unionByName(part)
    return out


def load_liked_products(likes: DataFrame, customers: DataFrame, products: DataFrame):
    """(kept pairs, quarantined likes) against loaded customers and products."""
    c = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    p = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    j = likes.join(c, "customer_id", "left").join(p, "product_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_c").isNull(), F.lit("unknown customer_id")),
        F.when(F.col("_p").isNull(), F.lit("unknown product_id"))))
    j = j.withColumn("_r", reasons)
    kept = (j.where(F.size("_r") == 0).groupBy("customer_id", "product_id")
            .agg(F.min("liked_at").alias("liked_at")))
    quarantine = j.where(F.size("_r") > 0).select(
        "customer_id", "product_id", "liked_at", F.explode("_r").alias("reason"))
    return kept, quarantine


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

DELETE_CATEGORIES_SET_NULL_SQL = """
WITH p AS (SELECT * FROM product_feed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date DESC) = 1)
SELECT product_id, name, category_name AS old_category FROM p
WHERE category_name IN ('Watches', 'Tiaras')
"""

LOAD_WITH_DEFAULTS_SQL = """
SELECT 'orders' AS table_name, order_id AS row_id, feed_date, 'Pending' AS order_status,
       TIMESTAMP '2025-01-15 00:00:00' AS created_at, CAST(NULL AS BOOLEAN) AS availability_status,
       CAST(NULL AS BOOLEAN) AS is_default FROM order_feed
UNION ALL
SELECT 'products', product_id, feed_date, NULL, NULL, TRUE, NULL FROM product_feed
UNION ALL
SELECT 'addresses', address_id, feed_date, NULL, NULL, NULL, FALSE FROM address_feed
"""

DELETE_CUSTOMERS_CASCADE_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customer_feed),
     d AS (SELECT customer_id FROM c WHERE customer_id % 50 = 0),
     a AS (SELECT * FROM address_feed
           QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY feed_date DESC) = 1),
     o AS (SELECT * FROM order_feed
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     l AS (SELECT DISTINCT line_id, order_id FROM order_line_feed),
     da AS (SELECT address_id FROM a WHERE customer_id IN (SELECT customer_id FROM d)),
     dor AS (SELECT order_id FROM o WHERE customer_id IN (SELECT customer_id FROM d)
                                     OR address_id IN (SELECT address_id FROM da))
SELECT 'customers' AS table_name, customer_id AS row_id, count(*) AS rows FROM d GROUP BY 2
UNION ALL SELECT 'addresses', address_id, count(*) FROM da GROUP BY 2
UNION ALL SELECT 'orders', order_id, count(*) FROM dor GROUP BY 2
UNION ALL SELECT 'order_details', line_id, count(*) FROM l
          WHERE order_id IN (SELECT order_id FROM dor) GROUP BY 2
UNION ALL SELECT 'liked_products', customer_id, count(*) FROM product_likes
          WHERE customer_id IN (SELECT customer_id FROM d) GROUP BY 2
"""
