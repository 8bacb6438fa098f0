"""Jobs that repair a store, against plain loops over the same rows."""

from __future__ import annotations
from decimal import Decimal

from pyspark.sql import functions as F

from lapidary.plans import repair
from lapidary.plans.repair import rebuild_store
from lapidary.plans.store import TableStore
from lapidary.plans.text_loads import LAYER, load_text_feed
from lapidary.schemas import FEEDS, OPERATIONAL, OTHER_OPERATIONAL, WAREHOUSE
from lapidary.session import new_work_dir
from lapidary.sources.csv import write_feed_csv
from lapidary.sources.feeds import Feeds
from tests.conftest import data_dir


def stored(store, table):
    return [tuple(row) for row in store.read("operational", table, OPERATIONAL[table]).collect()]


def test_a_rebuilt_store_forgets_what_it_held(spark):
    feeds, store = Feeds(spark, data_dir("sf0.001")).cut("2022-06-30"), TableStore(spark, new_work_dir(spark, "test-rebuild"))
    first = {tuple(row) for row in rebuild_store(feeds, store).collect()}
    run = store.new_run_id()
    store.write("operational", "admins", run, spark.createDataFrame(
        [(1, "made-up name", None, None, None)], OTHER_OPERATIONAL["admins"]))
    store.commit("operational", run)
    assert store.read("operational", "admins", OTHER_OPERATIONAL["admins"]).count() == 1
    assert {tuple(row) for row in rebuild_store(feeds, store).collect()} == first
    assert len(first) == len(OPERATIONAL | OTHER_OPERATIONAL | WAREHOUSE) and ("operational", "admins", 0) in first
    assert store.read("warehouse", "dim_time", WAREHOUSE["dim_time"]).agg(F.min("time_key")).first()[0] == 1


def test_text_files_load_whole_or_not_at_all(spark):
    # Made-up order lines as they might arrive in text files.
    rows = [("1", "2024-01-01", "7", "3", "2", "12.345"), ("2", "2024-01-01", "7", "4", None, None),
            ("3", "2024-01-02", "8", "3", "two", "n/a"), ("4", "2024-01-02", "8", "4", "1", "5.00"),
            ("5", "2024-01-03", "9", "3", "1", "99999999.995"), ("6", "2024-01-04", "9", "3", "1", "-0.005")]
    names, work = FEEDS["order_line_feed"].names, new_work_dir(spark, "test-text")
    text = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names)).withColumn("file_date", F.col("feed_date"))
    write_feed_csv(text, f"{work}/sent", "file_date")
    store, staged = TableStore(spark, f"{work}/store"), len(spark.sparkContext._jsc.getPersistentRDDs())
    found = {str(row["feed_date"]): tuple(row)[2:] for row in load_text_feed(store, "order_line_feed", f"{work}/sent").collect()}
    assert found == {"2024-01-01": (2, 0, True, Decimal("12.35")), "2024-01-02": (2, 2, False, None),
                     "2024-01-03": (1, 1, False, None), "2024-01-04": (1, 0, True, Decimal("-0.01"))}
    kept = store.read(LAYER, "order_line_feed", FEEDS["order_line_feed"])
    assert sorted(row["line_id"] for row in kept.collect()) == [1, 2, 6]
    bad = store.read(LAYER, "_bad_values", spark.createDataFrame([], "row_id string, column string, value string").schema)
    assert {tuple(row) for row in bad.collect()} == {("3", "quantity", "two"), ("3", "price", "n/a"), ("5", "price", "99999999.995")}
    again = load_text_feed(store, "order_line_feed", f"{work}/sent")
    assert {str(row["feed_date"]) for row in again.collect()} == {"2024-01-02", "2024-01-03"}
    assert kept.count() == store.read(LAYER, "order_line_feed", FEEDS["order_line_feed"]).count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == staged
