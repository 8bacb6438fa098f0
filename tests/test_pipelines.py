"""Pipelines that write: reruns add nothing, exports round trip, files reproduce feeds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lapidary import jobs
from lapidary.plans.exports import export_warehouse_partitioned, multiset_equal
from lapidary.plans.maintenance import load_liked_products
from lapidary.plans.store import TableStore
from lapidary.plans.warehouse import build_warehouse_tables
from lapidary.session import new_work_dir
from lapidary.sources.feeds import Feeds
from tests.bruteforce import load_feeds, simulate_operational
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_feed_csv_roundtrip_reproduces_every_feed(spark):
    rows = jobs.feed_csv_roundtrip(spark, data_dir("odd")).collect()
    assert len(rows) == 5
    assert all(r["same"] and r["rows_written"] == r["rows_read"] for r in rows)


def test_partitioned_export_rewrites_only_changed_partitions(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    root = new_work_dir(spark, "test-export")
    store = TableStore(spark, root)
    wh = build_warehouse_tables(feeds)
    export_warehouse_partitioned(feeds, root, store.new_run_id(), warehouse=wh)
    back = spark.read.parquet(f"{root}/fact_sales").drop("year", "month")
    assert multiset_equal(back.select(*wh.clean("fact_sales").columns), wh.clean("fact_sales"))

    def stamps():
        out = {}
        for base, _dirs, files in os.walk(root):
            for f in files:
                if f.endswith(".parquet") and "_manifests" not in base:
                    out[os.path.join(base, f)] = os.stat(os.path.join(base, f)).st_mtime_ns
        return out

    before = stamps()
    export_warehouse_partitioned(feeds, root, store.new_run_id(), warehouse=wh)
    assert stamps() == before


def test_liked_products_against_simulated_store(spark):
    sim = simulate_operational(load_feeds(data_dir("odd")))
    customers = {r[0] for r in sim["customers"]}
    products = {r[0] for r in sim["products"]}
    likes = load_feeds(data_dir("odd"))["product_likes"].to_dict("records")
    first = {}
    for r in likes:
        if r["customer_id"] in customers and r["product_id"] in products:
            k = (r["customer_id"], r["product_id"])
            first[k] = min(first.get(k, r["liked_at"]), r["liked_at"])
    expected = [(c, p, t) for (c, p), t in first.items()]
    got = jobs.ingest_liked_products(spark, data_dir("odd"))
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, expected, got.columns)


def test_delete_guard_lists_only_blocking_facts(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    wh = build_warehouse_tables(feeds)
    got = jobs.warehouse_delete_guard(spark, data_dir("sf0.001"))
    dec = wh.tables["dim_time"].where(F.col("year") == 2022).where(F.col("month") == 12)
    expected_time = (wh.tables["fact_sales"].join(dec.select("time_key"), "time_key")
                     .select("order_id").count())
    assert got.where((F.col("fact") == "fact_sales") & (F.col("blocking") == "time_key")).count() \
        == expected_time
    assert got.where(F.col("key_value").isNull()).isEmpty()
