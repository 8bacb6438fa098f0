"""Plan checks: no pair-producing joins, pushed filters and pruned columns at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from lapidary import jobs
from lapidary.plans.operational import check_order_details
from lapidary.plans.warehouse import address_as_of, fact_sales
from lapidary.schemas import FEEDS
from tests.conftest import data_dir

LAZY_JOBS = [
    "orders_per_customer", "top_products", "revenue_by_category_lines", "product_daily_sales",
    "order_status_by_month", "payment_mix_by_month", "top_products_per_category",
    "daily_sales_calendar", "cancellation_rate_by_segment", "order_value_percentiles",
    "monthly_revenue_growth", "sales_rollup", "validate_feeds", "duplicate_customer_emails",
    "repeated_likes", "orphan_references", "default_address_conflicts",
    "order_total_reconciliation", "late_line_audit", "customer_current_state",
    "order_current_state", "product_price_history", "customer_lifetime_value",
    "monthly_cohort_retention", "repeat_purchase_intervals", "likes_to_orders_conversion",
    "top_liked_products_monthly", "monthly_orders", "revenue_by_category",
    "revenue_by_location_month", "customer_snapshot", "masked_customer_export",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_or_nested_loop_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_report_cutoff_reaches_the_scan(spark):
    plan = _plan(jobs.orders_per_customer(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(feed_date), LessThanOrEqual(feed_date" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.top_products(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "order_line_feed" in line and "ReadSchema" in line]
    assert scans and all("quantity" not in s and "price" not in s for s in scans)


def test_masked_export_never_reads_passwords(spark):
    df = jobs.masked_customer_export(spark, data_dir("sf0.001"))
    reads = [line for line in _plan(df).splitlines() if "ReadSchema" in line]
    assert reads and all("password" not in line for line in reads)
    assert "password" not in df.columns


def test_sample_limits_each_month_before_the_shuffle(spark):
    plan = _plan(jobs.sampled_order_audit(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, before)


def test_facts_shuffle_each_feed_once(spark, large_tables):
    orders = spark.createDataFrame([], "order_id long, load_day date, customer_key long, time_key long, address_id long")
    lines, addresses = (spark.createDataFrame([], FEEDS[name]) for name in ("order_line_feed", "address_feed"))
    for facts in (fact_sales(orders, lines), address_as_of(orders, addresses)):
        assert _plan(facts).count("Exchange hashpartitioning") == 2


def test_an_order_takes_the_address_of_its_load_day(spark):
    days = {n: dt.date(2024, 1, n) for n in range(1, 9)}
    rows = [(7, days[2], "Oslo"), (7, days[5], "Bergen"), (7, days[5], "Bergen"), (8, days[4], None)]
    addresses = spark.createDataFrame(rows, "address_id long, feed_date date, city string")
    orders = spark.createDataFrame([(n, days[n], 7) for n in range(1, 8)] + [(8, days[8], 8), (9, days[8], None)],
                                   "order_id long, load_day date, address_id long")
    found = address_as_of(orders, addresses, ("city",)).select("order_id", "city").collect()
    assert sorted(map(tuple, found), key=lambda row: row[0]) == [
        (1, None), (2, "Oslo"), (3, "Oslo"), (4, "Oslo"), (5, "Bergen"), (6, "Bergen"), (7, "Bergen"), (8, None), (9, None)]


def test_lines_are_not_shuffled_to_find_their_products(spark, large_tables):
    lines = spark.createDataFrame([], FEEDS["order_line_feed"])
    orders, products = (spark.createDataFrame([], f"{name} long, first_day date") for name in ("order_id", "product_id"))
    assert _plan(check_order_details(lines, orders, products, None)).count("Exchange hashpartitioning") == 2
