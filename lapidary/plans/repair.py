"""Jobs that repair a store after files came late, incomplete or wrong.

* ``retry_quarantined`` loads rejected rows again once their customer, address,
  order or product has arrived.
* ``refresh_facts`` brings stored facts up to date with order lines and statuses
  that came after the facts were loaded.
* ``rebuild_store`` drops both layers and loads all history again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.functions.joins import broadcast_if_small
from lapidary.operators.snapshot import latest_rows
from lapidary.plans.maintenance import load_liked_products
from lapidary.plans.operational import (Staging, check_addresses, check_order_details, check_orders, first_loaded,
                                        inserted_rows)
from lapidary.plans.pipeline import pending_days, run_operational, run_warehouse
from lapidary.plans.store import TableStore
from lapidary.plans.warehouse import line_totals, shipping_status
from lapidary.plans.warehouse_runs import RESTATED, read_warehouse
from lapidary.schemas import FEED_ID, FEEDS, OPERATIONAL, OTHER_OPERATIONAL, WAREHOUSE
from lapidary.session import written

REASONS = T.StructField("reasons", T.ArrayType(T.StringType()))
RETRIED = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("feed_date", T.DateType())])
RETRY_ORDER = {"address_feed": "addresses", "order_feed": "orders", "order_line_feed": "order_details"}


def quarantined_rows(store: TableStore, feed: str) -> DataFrame:
    """Whole rows of a feed that are still in quarantine, with their reasons."""
    spark, schema = store.spark, T.StructType([*FEEDS[feed].fields, REASONS])
    rows = store.read("operational", f"_rejected_{feed}", schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    retried = store.read("operational", f"_retried_{feed}", RETRIED)
    if retried is None:
        return rows
    gone = retried.withColumnRenamed("row_id", FEED_ID[feed]).distinct()
    return rows.join(gone, [FEED_ID[feed], "feed_date"], "left_anti").select(*schema.names)


def retry_quarantined(store: TableStore) -> DataFrame:
    """Load quarantined addresses, orders and lines again, in this order.

    Every parent that the store holds now counts, whatever its date.  Recovered
    and skipped rows leave the quarantine.  Returns one row per quarantined row:
    ``table_name``, ``row_id``, ``feed_date`` and ``outcome``.
    """
    run, out = store.new_run_id(), []
    tables = {t: store.read("operational", t, OPERATIONAL[t]) for t in OPERATIONAL}

    def present(table: str, id_col: str) -> DataFrame:
        return first_loaded(tables[table], None, id_col)

    def check(feed: str, rows: DataFrame) -> DataFrame:
        if feed == "address_feed":
            return check_addresses(rows, present("customers", "customer_id"), tables["addresses"])
        if feed == "order_feed":
            return check_orders(rows, present("customers", "customer_id"), present("addresses", "address_id"), tables["orders"])
        return check_order_details(rows, present("orders", "order_id"), present("products", "product_id"), tables["order_details"])

    for feed, table in RETRY_ORDER.items():
        staging = Staging()
        checked = staging.keep(check(feed, quarantined_rows(store, feed).drop("reasons")))
        recovered = store.write("operational", table, run, inserted_rows(checked, table))
        tables[table] = tables[table].unionByName(recovered)
        outcome = F.when(F.col("_insert"), "recovered").when(F.col("_rejected"), "rejected").otherwise("skipped")
        outcomes = written(checked.select(F.lit(table).alias("table_name"), F.col(FEED_ID[feed]).alias("row_id"), "feed_date",
                                          outcome.alias("outcome")), "retried")
        store.write("operational", f"_retried_{feed}", run,
                    outcomes.where("outcome <> 'rejected'").select("row_id", "feed_date"))
        staging.release()
        out.append(outcomes)
    store.commit("operational", run)
    return reduce(DataFrame.unionByName, out)


def refresh_facts(feeds, store: TableStore) -> DataFrame:
    """Restate the stored facts of orders that files since the last refresh mention.

    Units, sales and products follow from all lines of an order, whatever their
    day, and the shipping status from its latest row.  All other columns stay as
    first loaded.  Returns the orders that changed, with their old values.
    """
    spark, schema = feeds.spark, ("order_id long, product_ids array<long>, total_quantity int, total_sales decimal(10,2), "
                                  "shipping_status string, old_total_sales decimal(10,2), old_shipping_status string")
    days = pending_days(feeds, store, "refreshed")
    if not days:
        return spark.createDataFrame([], schema)
    orders, lines = feeds["order_feed"], feeds["order_line_feed"]
    # The first refresh restates every stored fact, so there is nothing to look up.
    if not store.done_days("refreshed").isEmpty():
        new = feeds.on(days)
        named = written(new["order_feed"].select("order_id").unionByName(new["order_line_feed"].select("order_id")).distinct(), "named")
        named = broadcast_if_small(named)
        orders, lines = (rows.join(named, "order_id", "left_semi") for rows in (orders, lines))
    orders = latest_rows(orders, "order_id")
    totals = line_totals(orders.select("order_id", "order_status", F.lit("9999-12-31").cast("date").alias("load_day")), lines)
    now = totals.withColumn("shipping_status", shipping_status())

    stored = read_warehouse(store)
    sales, shipping = (stored.get(table).select("order_id", *(F.col(c).alias(f"old_{c}") for c in columns))
                       for table, columns in RESTATED.items())
    columns = [f for table, names in RESTATED.items() for f in WAREHOUSE[table] if f.name in names]
    both = now.select("order_id", *(F.col(f.name).cast(f.dataType).alias(f.name) for f in columns)).join(
        sales, "order_id").join(shipping, "order_id")
    same = reduce(lambda a, b: a & b, (F.col(f.name).eqNullSafe(F.col(f"old_{f.name}")) for f in columns))
    changed = written(both.where(~same), "changed")

    run = store.new_run_id()
    for table, names in RESTATED.items():
        differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in names))
        store.write("warehouse", f"_restated_{table}", run, changed.where(differs).select("order_id", *names))
    store.commit("warehouse", run)
    store.commit("refreshed", run, spark.createDataFrame([(day,) for day in days], "feed_date date"))
    return changed.select("order_id", *(f.name for f in columns), "old_total_sales", "old_shipping_status")


def rebuild_store(feeds, store: TableStore) -> DataFrame:
    """Drop and create every table of both layers, load all files, and count the rows per table.

    Nothing that the store held before survives, not even rows that no file explains.
    """
    layers = {"operational": OPERATIONAL | OTHER_OPERATIONAL, "warehouse": WAREHOUSE}
    for layer, tables in layers.items():
        store.recreate(layer, tables)
    store.recreate("refreshed", {})
    run_operational(feeds, store)
    customers, products = (store.read("operational", t, OPERATIONAL[t]) for t in ("customers", "products"))
    likes, _ = load_liked_products(feeds["product_likes"], customers, products)
    run = store.new_run_id()
    store.write("operational", "liked_products", run, likes.select(OTHER_OPERATIONAL["liked_products"].names))
    store.commit("operational", run)
    run_warehouse(feeds, store)
    counts = [(layer, table, store.read(layer, table, schema).count())
              for layer, tables in layers.items() for table, schema in tables.items()]
    return feeds.spark.createDataFrame(counts, "layer string, table_name string, row_count long")
