"""File-to-store load: customers, categories, products, addresses, orders
and order details, with quarantine and per-day load statistics.

The store is loaded as if each day's files were applied in date order: a row
is rejected when it lacks a required value or refers to a parent not loaded on
or before its day, and is inserted only when its match key is new (see
``lapidary.operators.incremental``).  All days of a batch are handled in one
declarative plan per table, so a year of files costs a handful of shuffles
rather than a job per day.  ``existing`` holds the tables as earlier batches
left them; a batch never contains a day that was already loaded.

What the store already holds counts as loaded before, whatever the dates of its
files.  So a day that arrives late finds all parents, and rows that were once
rejected can be loaded again when their parents have arrived.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapidary.functions.joins import broadcast_if_small
from lapidary.functions.keys import dense_key, max_key
from lapidary.operators.incremental import (first_day_inserts, flag_first_day_inserts,
                                            rejected_duplicate_files)
from lapidary.operators.integrity import missing_reasons, reasons_array, reference_loaded
from lapidary.schemas import FEED_ID, FEEDS, OPERATIONAL

REQUIRED = {
    "customer_feed": ["full_name", "email", "password"],
    "product_feed": ["name", "price", "category_name"],
    "address_feed": ["address_line1", "city", "state", "country"],
    "order_feed": ["total_cost", "payment_method"],
    "order_line_feed": ["quantity", "price"],
}

TABLE_FEED = {
    "customers": "customer_feed",
    "categories": "product_feed",
    "products": "product_feed",
    "addresses": "address_feed",
    "orders": "order_feed",
    "order_details": "order_line_feed",
}


class Staging:
    """Tables kept in memory or on local disk while a load uses them."""

    def __init__(self) -> None:
        self._kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist())
        return df

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept.clear()


@dataclass
class OperationalBatch:
    """New rows per table, rejected rows per feed with their reasons, and per-day statistics."""
    tables: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    stats: DataFrame
    staging: Staging = field(default_factory=Staging)

    @property
    def quarantine(self) -> DataFrame:
        """One row per rejected feed row and reason."""
        parts = [rows.select(F.lit(feed).alias("feed"), F.col(FEED_ID[feed]).alias("row_id"), "feed_date",
                             F.explode("reasons").alias("reason")) for feed, rows in self.rejected.items()]
        return reduce(DataFrame.unionByName, parts)


def _shape(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in OPERATIONAL[table].fields])


def first_loaded(existing: DataFrame | None, new: DataFrame | None, id_col: str) -> DataFrame:
    """The day from which on each id can be referred to; stored ids always can."""
    parts = [] if new is None else [new.select(id_col, "loaded_on")]
    if existing is not None:
        parts.append(existing.select(id_col, F.lit("0001-01-01").cast("date").alias("loaded_on")))
    return reduce(DataFrame.unionByName, parts).where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min("loaded_on").alias("first_day"))


def _reasons(feed: str, *extra: Column) -> Column:
    return reasons_array(*missing_reasons(REQUIRED[feed]), *extra)


def _judged(rows: DataFrame, reasons: Column, key: list[str], existing: DataFrame | None) -> DataFrame:
    """Feed rows with their reasons, flagged as rejected or to be inserted.

    The reasons are spelled out last, so that no shuffle carries them.
    """
    flagged = flag_first_day_inserts(rows.withColumn("_ok", F.size(reasons) == 0), key, "_ok",
                                     None if existing is None else existing.select(*key))
    return flagged.withColumn("_rejected", ~F.col("_ok")).withColumn("_reasons", reasons)


def rejected_rows(checked: DataFrame, feed: str) -> DataFrame:
    """Whole rejected feed rows and the array of their reasons."""
    return checked.where("_rejected").select(*FEEDS[feed].names, F.col("_reasons").alias("reasons"))


def inserted_rows(checked: DataFrame, table: str) -> DataFrame:
    return _shape(checked.where("_insert").withColumn("loaded_on", F.col("feed_date")), table)


def _stats(checked: DataFrame, table: str) -> DataFrame:
    """Rows read, inserted, rejected and skipped per file, from one flagged frame."""
    return (checked.groupBy("feed_date").agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.sum(F.col("_insert").cast("long")).alias("rows_inserted"),
                F.sum(F.col("_rejected").cast("long")).alias("rows_rejected"))
            .select("feed_date", F.lit(table).alias("table_name"), "rows_read",
                    "rows_inserted", "rows_rejected",
                    (F.col("rows_read") - F.col("rows_inserted") - F.col("rows_rejected"))
                    .alias("rows_skipped")))


def check_customers(feed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Customers with an unseen exact email; a file repeating a new email is rejected whole."""
    reasons = _reasons("customer_feed")
    known = existing.select("email") if existing is not None else None
    bad_files = rejected_duplicate_files(feed.where(F.size(reasons) == 0), ["email"], known)
    checked = feed.join(F.broadcast(bad_files.withColumn("_bad_file", F.lit(True))), "feed_date", "left")
    whole_file = F.col("_bad_file").isNotNull() & (F.size(reasons) == 0)
    reasons = F.when(whole_file, F.array(F.lit("repeated new email in file"))).otherwise(reasons)
    return _judged(checked, reasons, ["email"], existing).withColumn("name", F.col("full_name"))


def load_categories(product_feed: DataFrame, existing: DataFrame | None):
    """Categories named in the product files and not seen before, numbered by (day, name)."""
    names = (product_feed.where(F.col("category_name").isNotNull())
                         .select("feed_date", F.col("category_name").alias("name")).distinct())
    known = existing.select("name") if existing is not None else None
    new = first_day_inserts(names, ["name"], known)
    start = max_key(existing, "id")
    new = dense_key(new, ["feed_date", "name"], "id", start)
    rows = _shape(new.withColumn("description", F.lit(None).cast("string"))
                     .withColumn("loaded_on", F.col("feed_date")), "categories")
    # A day whose products all lack a category still has its row.
    stats = (product_feed.select("feed_date", "category_name").distinct()
                  .groupBy("feed_date").agg(F.count("category_name").alias("rows_read"))
                  .join(rows.groupBy(F.col("loaded_on").alias("feed_date"))
                            .agg(F.count(F.lit(1)).alias("rows_inserted")), "feed_date", "left")
                  .select("feed_date", F.lit("categories").alias("table_name"), "rows_read",
                          F.coalesce("rows_inserted", F.lit(0)).cast("long").alias("rows_inserted"),
                          F.lit(0).cast("long").alias("rows_rejected"))
                  .withColumn("rows_skipped", F.col("rows_read") - F.col("rows_inserted")))
    return rows, stats


def check_products(feed: DataFrame, categories: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Products with an unseen exact (name, category); category resolved to its id."""
    checked = _judged(feed, _reasons("product_feed"), ["name", "category_name"], existing)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return checked.join(cats, "category_name", "left")


def check_addresses(feed: DataFrame, customers_first: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Addresses of known customers with an unseen (customer_id, address_line1)."""
    j = reference_loaded(feed, "customer_id", customers_first, "customer_id")
    reasons = [F.when(~F.col("customer_id_ok"), F.lit("unknown customer_id"))]
    return _judged(j, _reasons("address_feed", *reasons), ["customer_id", "address_line1"], existing)


def check_orders(feed: DataFrame, customers_first: DataFrame, addresses_first: DataFrame,
                 existing: DataFrame | None) -> DataFrame:
    """Orders with loaded references and an unseen (customer_id, created_at)."""
    j = reference_loaded(feed, "customer_id", customers_first, "customer_id")
    j = reference_loaded(j, "address_id", addresses_first, "address_id")
    reasons = [F.when(~F.col("customer_id_ok"), F.lit("unknown customer_id")),
               F.when(~F.col("address_id_ok"), F.lit("unknown address_id"))]
    return _judged(j, _reasons("order_feed", *reasons), ["customer_id", "created_at"], existing)


def check_order_details(feed: DataFrame, orders_first: DataFrame, products_first: DataFrame,
                        existing: DataFrame | None) -> DataFrame:
    """Lines of loaded orders and products with an unseen (order_id, product_id)."""
    # Orders last: the search for repeated lines then reuses their partitioning,
    # and no task holds all lines of the best-selling product.
    j = reference_loaded(feed, "product_id", broadcast_if_small(products_first), "product_id")
    j = reference_loaded(j, "order_id", orders_first, "order_id")
    reasons = [F.when(~F.col("order_id_ok"), F.lit("unknown order_id")),
               F.when(~F.col("product_id_ok"), F.lit("unknown product_id"))]
    return _judged(j, _reasons("order_line_feed", *reasons), ["order_id", "product_id"], existing)


def load_operational(feeds, existing: dict[str, DataFrame] | None = None) -> OperationalBatch:
    """Load a batch of days into the six operational tables.

    ``feeds`` maps feed names to the batch's rows (a dict or ``Feeds``).  Each
    checked feed is staged, since its rows, rejects and statistics come from the
    same checks and later tables refer to it; release the batch's ``staging``
    once its tables are written.
    """
    old = (existing or {}).get
    staging, tables, rejected, stats = Staging(), {}, {}, []

    def first(table: str, id_col: str) -> DataFrame:
        return first_loaded(old(table), tables[table], id_col)

    def take(table: str, checked: DataFrame) -> None:
        checked, feed = staging.keep(checked), TABLE_FEED[table]
        tables[table] = inserted_rows(checked, table)
        rejected[feed] = rejected_rows(checked, feed)
        stats.append(_stats(checked, table))

    take("customers", check_customers(feeds["customer_feed"], old("customers")))
    new, counts = load_categories(feeds["product_feed"], old("categories"))
    tables["categories"] = staging.keep(new)
    stats.append(counts)
    categories = new if old("categories") is None else old("categories").unionByName(new)
    take("products", check_products(feeds["product_feed"], categories, old("products")))
    take("addresses", check_addresses(feeds["address_feed"], first("customers", "customer_id"), old("addresses")))
    take("orders", check_orders(feeds["order_feed"], first("customers", "customer_id"), first("addresses", "address_id"),
                                old("orders")))
    take("order_details", check_order_details(feeds["order_line_feed"], first("orders", "order_id"),
                                              first("products", "product_id"), old("order_details")))
    return OperationalBatch(tables, rejected, reduce(DataFrame.unionByName, stats), staging)
