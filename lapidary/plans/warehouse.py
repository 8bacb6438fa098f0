"""Store-to-warehouse load: four dimensions, sales and shipping facts.

The warehouse is loaded once per feed day from that day's snapshot of the
feeds.  All days of a run are computed in one declarative plan per table, and a
run that continues a stored warehouse only computes what its own files add:

* ``dim_customer`` - type 2 history from the per-customer fold
  (``lapidary.operators.scd2``), keyed by (start_date, customer_id).
* ``dim_product``  - each product once, described by its first row.
* ``dim_time``     - each order date once, keyed by the day it first appeared.
* ``dim_location`` - each exact (city, state, country) once.
* ``fact_sales``   - one row per order, fixed on the order's first day ``d``:
  the customer version current at the end of ``d``, the date key, the product
  ids of lines that had arrived by ``d`` in line order, units and revenue.
* ``fact_shipping``- one row per order with the destination of its address as
  the store held it on ``d`` and a status mapped from the order status.

Facts are joined to dimensions with equi-joins; the customer version is an
equi-join on customer_id with the validity range as a residual filter, which
AQE can split when one account (the shop's walk-in account) is hot.

Stored keys never change.  Files that arrive late, after later days are loaded,
load as of one run day behind all files: they add what is missing, but no
stored version or fact is judged again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import line_amount
from lapidary.functions.joins import broadcast_if_small
from lapidary.functions.keys import dense_key, max_key
from lapidary.operators.scd2 import address_text, customer_versions
from lapidary.operators.snapshot import latest_rows
from lapidary.schemas import WAREHOUSE, WAREHOUSE_ORDER


def _shape(df: DataFrame, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in WAREHOUSE[table].fields] + list(extra))


# ---- snapshots -----------------------------------------------------------------

def customer_snapshot(customer_feed: DataFrame, address_feed: DataFrame, as_of) -> DataFrame:
    """Customers as the store holds them on ``as_of`` with their default address text."""
    cust = latest_rows(customer_feed, "customer_id", as_of)
    addr = latest_rows(address_feed, "address_id", as_of)
    default = (addr.where(F.col("customer_id").isNotNull()
                          & F.coalesce(F.col("is_default"), F.lit(False)))
                   .groupBy("customer_id")
                   .agg(F.min_by(address_text(), F.col("address_id")).alias("address")))
    return (cust.join(default, "customer_id", "left")
                .select("customer_id", F.col("full_name").alias("name"), "email", "phone",
                        "address"))


# ---- dimensions ------------------------------------------------------------------

def dim_customer(customer_feed: DataFrame, address_feed: DataFrame) -> DataFrame:
    versions = customer_versions(customer_feed, address_feed)
    return _shape(dense_key(versions, ["start_date", "customer_id"], "customer_key"),
                  "dim_customer")


def unseen(rows: DataFrame, stored: DataFrame | None, *keys: str) -> DataFrame:
    """Rows whose key is not stored yet.

    The new keys are few, so they are looked up in one scan of the stored key
    columns, and the stored table is not shuffled.
    """
    if stored is None:
        return rows
    wanted = broadcast_if_small(rows.select(*keys).distinct())
    known = stored.select(*keys).join(wanted, [stored[k].eqNullSafe(wanted[k]) for k in keys], "left_semi").distinct()
    known = known.toDF(*[f"_{k}" for k in keys])
    return rows.join(known, [rows[k].eqNullSafe(known[f"_{k}"]) for k in keys], "left_anti")


def dim_product(product_feed: DataFrame, stored: DataFrame | None = None, run_day=None) -> DataFrame:
    first = unseen(_loaded_rows(product_feed, "product_id", run_day), stored, "product_id")
    keyed = dense_key(first, ["feed_date", "product_id"], "product_key", max_key(stored, "product_key"))
    return _shape(keyed.withColumn("category", F.col("category_name")), "dim_product",
                  ("feed_date",)).withColumnRenamed("feed_date", "first_day")


def dim_time(order_feed: DataFrame, stored: DataFrame | None = None, run_day=None) -> DataFrame:
    dates = (order_feed.where(F.col("created_at").isNotNull())
                       .groupBy(F.to_date("created_at").alias("date"))
                       .agg(_first_day(run_day)))
    keyed = dense_key(unseen(dates, stored, "date"), ["first_day", "date"], "time_key", max_key(stored, "time_key"))
    return _shape(keyed.withColumn("day", F.dayofmonth("date"))
                       .withColumn("month", F.month("date"))
                       .withColumn("quarter", F.quarter("date"))
                       .withColumn("year", F.year("date")), "dim_time", ("first_day",))


def dim_location(address_feed: DataFrame, stored: DataFrame | None = None, run_day=None) -> DataFrame:
    places = address_feed.groupBy("city", "state", "country").agg(_first_day(run_day))
    keyed = dense_key(unseen(places, stored, "city", "state", "country"), ["first_day", "city", "state", "country"],
                      "location_key", max_key(stored, "location_key"))
    return _shape(keyed, "dim_location", ("first_day",))


def _first_day(run_day) -> Column:
    day = F.min("feed_date") if run_day is None else F.max(F.lit(run_day))
    return day.alias("first_day")


def _loaded_rows(feed: DataFrame, key: str, run_day) -> DataFrame:
    """The row that a new entity is loaded from: its first one, or on a later run day its latest."""
    rows = latest_rows(feed, key, earliest=run_day is None)
    return rows if run_day is None else rows.withColumn("feed_date", F.lit(run_day))


# ---- facts -------------------------------------------------------------------------

def first_order_rows(order_feed: DataFrame, stored: DataFrame | None = None, run_day=None) -> DataFrame:
    """The row each order is loaded from; ``load_day`` is the day the warehouse loads it."""
    rows = unseen(_loaded_rows(order_feed, "order_id", run_day), stored, "order_id")
    return rows.withColumnRenamed("feed_date", "load_day")


def _customer_key(orders: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """The customer version current at the end of each order's load day."""
    v = dim_cust.select(F.col("customer_id").alias("_vc"), "customer_key",
                        F.col("start_date").alias("_vs"), F.col("end_date").alias("_ve"))
    cond = ((orders["customer_id"] == v["_vc"]) & (v["_vs"] <= orders["load_day"])
            & (v["_ve"].isNull() | (v["_ve"] >= orders["load_day"])))
    return orders.join(v, cond, "left").drop("_vc", "_vs", "_ve")


def _time_key(orders: DataFrame, dim_t: DataFrame) -> DataFrame:
    t = broadcast_if_small(dim_t.select(F.col("date").alias("_td"), "time_key"))
    return (orders.join(t, F.to_date(orders["created_at"]) == t["_td"], "left").drop("_td"))


def order_keys(orders: DataFrame, dim_cust: DataFrame, dim_t: DataFrame) -> DataFrame:
    """Orders with the keys of their customer version and date, which both facts hold."""
    orders = orders.select("order_id", "load_day", "customer_id", "address_id", "order_status", "created_at")
    return _time_key(_customer_key(orders, dim_cust), dim_t)


def order_line_totals(order_feed: DataFrame, line_feed: DataFrame) -> DataFrame:
    """Per order, as loaded on its first day: ids, product ids and line totals."""
    orders = first_order_rows(order_feed)
    return line_totals(orders.select("order_id", "load_day", "customer_id", "address_id", "order_status", "created_at"), line_feed)


def line_totals(orders: DataFrame, line_feed: DataFrame) -> DataFrame:
    """Orders with their product ids and line totals.

    Lines count when they had arrived by the order's load day.  Repeats of a
    line belong to one order, so one shuffle on order_id serves their removal,
    the join and the sums.
    """
    lines = line_feed.repartition("order_id").dropDuplicates(["order_id", "line_id"]).select(
        F.col("order_id").alias("_lo"), "line_id", "product_id", "quantity", "price",
        F.col("feed_date").alias("_lf"))
    joined = orders.join(lines, (orders["order_id"] == lines["_lo"])
                         & (lines["_lf"] <= orders["load_day"]), "left")
    return joined.groupBy(*orders.columns).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("line_id", "product_id"))),
                    lambda x: x["product_id"]).alias("product_ids"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(line_amount()).alias("total_sales"))


def fact_sales(orders: DataFrame, line_feed: DataFrame) -> DataFrame:
    """Sales facts of orders given with their load day and keys."""
    orders = orders.select("order_id", "load_day", "customer_key", "time_key")
    return _shape(line_totals(orders, line_feed), "fact_sales", ("load_day",))


def address_as_of(orders: DataFrame, address_feed: DataFrame, columns: tuple[str, ...] = ("city", "state", "country")) -> DataFrame:
    """Orders with columns of their address in the snapshot of their load day.

    Each address row holds until the next one, so an order meets at most one.
    A copy of a row ends on the day it starts and is never met.
    """
    by_address = Window.partitionBy("address_id").orderBy("feed_date")
    held = address_feed.withColumn("_until", F.lead("feed_date").over(by_address)).select(
        F.col("address_id").alias("_aid"), F.col("feed_date").alias("_from"), "_until", *columns)
    met = ((orders["address_id"] == held["_aid"]) & (held["_from"] <= orders["load_day"])
           & (held["_until"].isNull() | (held["_until"] > orders["load_day"])))
    return orders.join(held, met, "left").drop("_aid", "_from", "_until")


def shipping_status(c: str = "order_status"):
    """Delivered and Cancelled pass through exactly; everything else is Shipped."""
    return (F.when(F.col(c) == "Delivered", F.lit("Delivered"))
             .when(F.col(c) == "Cancelled", F.lit("Cancelled"))
             .otherwise(F.lit("Shipped")))


def fact_shipping(orders: DataFrame, address_feed: DataFrame, dim_loc: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Shipping facts of orders given with their load day and keys."""
    loc = broadcast_if_small(dim_loc.select(F.col("city").alias("_c"), F.col("state").alias("_s"),
                                            F.col("country").alias("_k"), "location_key"))
    # Addresses are fewer than orders, and a key is shorter than a place.
    placed = address_feed.join(loc, (F.col("city") == loc["_c"]) & (F.col("state") == loc["_s"])
                               & (F.col("country") == loc["_k"]), "left")
    orders = orders.select("order_id", "load_day", "address_id", "customer_key", "time_key",
                           shipping_status().alias("shipping_status"), F.to_date("created_at").alias("shipping_date"))
    facts = address_as_of(orders, placed, ("location_key",)).drop("address_id")
    keyed = dense_key(facts, ["load_day", "order_id"], "shipping_id", max_key(stored, "shipping_id"))
    return _shape(keyed.withColumn("shipping_cost", F.lit(0).cast("decimal(10,2)")), "fact_shipping", ("load_day",))


# ---- whole warehouse -------------------------------------------------------------

class Warehouse:
    """The six warehouse tables, built on first use.

    Each table carries the day its rows were added (``first_day``,
    ``start_date`` or ``load_day``) so runs can append per day.  Tables are
    built lazily, so a job that needs two dimensions never pays for the
    others; tables are kept (memory, then disk) once built, since facts read
    the dimensions and a run reads each table twice (rows and statistics).
    """

    _ADDED_ON = {"dim_customer": "start_date", "dim_product": "first_day",
                 "dim_time": "first_day", "dim_location": "first_day",
                 "fact_sales": "load_day", "fact_shipping": "load_day"}

    def __init__(self, feeds=None, tables: dict[str, DataFrame] | None = None,
                 persist: bool = True):
        self.feeds = feeds
        self.persist = persist
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self.tables = _LazyTables(self)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.persist() if self.persist else df

    def _build(self, name: str) -> DataFrame:
        f = self.feeds
        if name == "orders":
            return self._keep(order_keys(first_order_rows(f["order_feed"]), self.get("dim_customer"), self.get("dim_time")))
        if name == "dim_customer":
            return self._keep(dim_customer(f["customer_feed"], f["address_feed"]))
        if name == "dim_product":
            return self._keep(dim_product(f["product_feed"]))
        if name == "dim_time":
            return self._keep(dim_time(f["order_feed"]))
        if name == "dim_location":
            return self._keep(dim_location(f["address_feed"]))
        if name == "fact_sales":
            return self._keep(fact_sales(self.get("orders"), f["order_line_feed"]))
        if name == "fact_shipping":
            return self._keep(fact_shipping(self.get("orders"), f["address_feed"], self.get("dim_location")))
        raise KeyError(name)

    def release(self) -> None:
        """Free the kept tables."""
        for df in self._tables.values():
            df.unpersist()
        self._tables.clear()

    def get(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def clean(self, name: str) -> DataFrame:
        """A table with exactly its declared columns."""
        return _shape(self.get(name), name)

    def added_on(self, name: str) -> str:
        """The column holding the day a row was added."""
        return self._ADDED_ON[name]


class _LazyTables:
    def __init__(self, wh: Warehouse):
        self._wh = wh

    def __getitem__(self, name: str) -> DataFrame:
        return self._wh.get(name)

    def __contains__(self, name: str) -> bool:
        return name in WAREHOUSE_ORDER


def build_warehouse_tables(feeds, persist: bool = True) -> Warehouse:
    """The warehouse as daily runs up to the feeds' last day leave it (built lazily)."""
    return Warehouse(feeds, persist=persist)


def rows_added_per_day(wh: Warehouse, run_days: DataFrame) -> DataFrame:
    """(run_date, table_name, rows_added) for every run day and table, zeros included."""
    out = None
    for name in WAREHOUSE_ORDER:
        col = wh.added_on(name)
        counts = (wh.tables[name].groupBy(F.col(col).alias("run_date"))
                                 .agg(F.count(F.lit(1)).alias("_n")))
        part = (run_days.join(counts, "run_date", "left")
                        .select("run_date", F.lit(name).alias("table_name"),
                                F.coalesce("_n", F.lit(0)).cast("long").alias("rows_added")))
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_delete_guard(wh: Warehouse, dates: DataFrame | None = None,
                           customer_ids: DataFrame | None = None) -> DataFrame:
    """Fact rows that reference dimension rows about to be deleted.

    Defaults: every date of December 2022 and every customer_id divisible by 50
    (all its versions).  An empty result means the delete may proceed.
    """
    import datetime as _dt
    dt_ = wh.tables["dim_time"]
    dc = wh.tables["dim_customer"]
    if dates is None:
        doomed_t = dt_.where(F.col("date").between(F.lit(_dt.date(2022, 12, 1)),
                                                  F.lit(_dt.date(2022, 12, 31))))
    else:
        doomed_t = dt_.join(dates.select("date"), "date", "left_semi")
    if customer_ids is None:
        doomed_c = dc.where(F.col("customer_id") % 50 == 0)
    else:
        doomed_c = dc.join(customer_ids.select("customer_id"), "customer_id", "left_semi")
    tk = doomed_t.select(F.col("time_key").alias("key_value"))
    ck = doomed_c.select(F.col("customer_key").alias("key_value"))
    out = None
    for fact in ("fact_sales", "fact_shipping"):
        f = wh.tables[fact]
        for col, keys in (("time_key", tk), ("customer_key", ck)):
            hit = (f.select("order_id", F.col(col).alias("key_value"))
                    .where(F.col("key_value").isNotNull())
                    .join(keys, "key_value", "left_semi")
                    .select(F.lit(fact).alias("fact"), "order_id", F.lit(col).alias("blocking"),
                            "key_value"))
            out = hit if out is None else out.unionByName(hit)
    return out


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

CUSTOMER_SNAPSHOT_SQL = """
WITH c AS (SELECT * FROM customer_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1),
     a AS (SELECT * FROM address_feed WHERE feed_date <= DATE '2025-01-15'
           QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY feed_date DESC) = 1),
     d AS (SELECT customer_id, arg_min(address_line1 || ', ' || city || ', ' || state || ', ' || country,
                                       address_id) AS address
           FROM a WHERE is_default AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.full_name AS name, c.email, c.phone, d.address
FROM c LEFT JOIN d ON d.customer_id = c.customer_id
"""

DIM_PRODUCT_SQL = """
WITH f AS (SELECT * FROM product_feed
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_date) = 1)
SELECT row_number() OVER (ORDER BY feed_date, product_id) AS product_key, product_id, name,
       category_name AS category, price, material, brand
FROM f
"""

DIM_TIME_SQL = """
WITH d AS (SELECT CAST(created_at AS DATE) AS date, min(feed_date) AS f FROM order_feed
           WHERE created_at IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY f, date) AS time_key, date, CAST(day(date) AS INT) AS day,
       CAST(month(date) AS INT) AS month, CAST(quarter(date) AS INT) AS quarter,
       CAST(year(date) AS INT) AS year
FROM d
"""

DIM_LOCATION_SQL = """
WITH d AS (SELECT city, state, country, min(feed_date) AS f FROM address_feed GROUP BY 1, 2, 3)
SELECT row_number() OVER (ORDER BY f, city, state, country) AS location_key, city, state, country
FROM d
"""
