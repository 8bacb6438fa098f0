"""The standard warehouse reports agree whether read from the warehouse or derived from feeds."""

from __future__ import annotations

from lapidary.plans import reports as rp
from lapidary.plans.warehouse import build_warehouse_tables
from lapidary.sources.feeds import Feeds
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_orders_and_revenue_paths_agree(spark):
    feeds = Feeds(spark, data_dir("sf0.01"))
    wh = build_warehouse_tables(feeds.cut(rp.DEFAULT_AS_OF))
    for fn in (rp.monthly_orders, rp.revenue_by_category):
        direct = fn(feeds)
        stored = fn(feeds, warehouse=wh)
        assert_same_rows(_rows(direct), direct.columns, _rows(stored), stored.columns)


def test_revenue_by_category_is_sorted_largest_first(spark):
    rows = rp.revenue_by_category(Feeds(spark, data_dir("sf0.01"))).collect()
    values = [r["total_revenue"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert len(rows) > 0


def test_revenue_by_location_matches_the_facts(spark):
    feeds = Feeds(spark, data_dir("odd"))
    wh = build_warehouse_tables(feeds)
    from pyspark.sql import functions as F
    sales = wh.tables["fact_sales"].select("order_id", "total_sales")
    ship = wh.tables["fact_shipping"].select("order_id", "location_key", "shipping_status",
                                             "shipping_date")
    loc = wh.tables["dim_location"].select("location_key", "country", "state")
    expected = (sales.join(ship, "order_id").join(loc, "location_key", "left")
                .groupBy("country", "state", F.year("shipping_date").alias("year"),
                         F.month("shipping_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.sum("total_sales").cast("decimal(38,2)").alias("sales"),
                     F.sum((F.col("shipping_status") == "Delivered").cast("long")).alias("delivered"),
                     F.sum((F.col("shipping_status") == "Cancelled").cast("long")).alias("cancelled")))
    got = rp.revenue_by_location_month(feeds)
    assert_same_rows(_rows(got), got.columns, _rows(expected), expected.columns)
