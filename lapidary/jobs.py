"""Runnable jobs: each takes a Spark session and the folder holding the feeds.

These are the entry points a scheduler or a notebook calls.  Each reads the
feeds it needs from ``folder`` (one Parquet dataset per feed) and returns the
job's result as a DataFrame; jobs that keep tables write them below the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapidary.plans import approx as ap
from lapidary.plans import baskets as bk
from lapidary.plans import customers as cu
from lapidary.plans import history as hi
from lapidary.plans import maintenance as mt
from lapidary.plans import models as md
from lapidary.plans import quality as qa
from lapidary.plans import reports as rp
from lapidary.plans import service as sv
from lapidary.plans import warehouse as wh
from lapidary.plans.operational import load_operational
from lapidary.sources.feeds import Feeds


def _feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(spark, folder)


# ---- operational store -----------------------------------------------------------

def _operational(spark, folder):
    return load_operational(_feeds(spark, folder))


def ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["customers"]


def ingest_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["categories"]


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["products"]


def ingest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["addresses"]


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["orders"]


def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _operational(spark, folder).tables["order_details"]


def ingest_liked_products(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    batch = load_operational(f)
    kept, _ = mt.load_liked_products(f["product_likes"], batch.tables["customers"],
                                     batch.tables["products"])
    return kept


# ---- warehouse ------------------------------------------------------------------------

def customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return wh.customer_snapshot(f["customer_feed"], f["address_feed"], rp.DEFAULT_AS_OF)


def dim_customer_scd2(spark: SparkSession, folder: str) -> DataFrame:
    f = _feeds(spark, folder)
    return wh.dim_customer(f["customer_feed"], f["address_feed"])


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return wh.build_warehouse_tables(_feeds(spark, folder)).clean("dim_product")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return wh.build_warehouse_tables(_feeds(spark, folder)).clean("dim_time")


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return wh.build_warehouse_tables(_feeds(spark, folder)).clean("dim_location")


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return wh.build_warehouse_tables(_feeds(spark, folder)).clean("fact_sales")


def fact_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return wh.build_warehouse_tables(_feeds(spark, folder)).clean("fact_shipping")


# ---- standard reports --------------------------------------------------------------

def orders_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return rp.orders_per_customer(_feeds(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_products(_feeds(spark, folder))


def monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rp.monthly_orders(_feeds(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return rp.revenue_by_category(_feeds(spark, folder))


def revenue_by_category_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rp.revenue_by_category_lines(_feeds(spark, folder))


# ---- sales reports ---------------------------------------------------------------

def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return rp.product_daily_sales(_feeds(spark, folder))


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rp.order_status_by_month(_feeds(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return rp.payment_mix_by_month(_feeds(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return rp.top_products_per_category(_feeds(spark, folder))


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return rp.daily_sales_calendar(_feeds(spark, folder))


def revenue_by_location_month(spark: SparkSession, folder: str) -> DataFrame:
    return rp.revenue_by_location_month(_feeds(spark, folder))


def cancellation_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return rp.cancellation_rate_by_segment(_feeds(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return rp.order_value_percentiles(_feeds(spark, folder))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return rp.monthly_revenue_growth(_feeds(spark, folder))


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rp.sales_rollup(_feeds(spark, folder))


def discount_from_list_price(spark: SparkSession, folder: str) -> DataFrame:
    return sv.discount_from_list_price(_feeds(spark, folder))


def delivery_time_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return sv.delivery_time_by_country(_feeds(spark, folder))


# ---- data quality ------------------------------------------------------------------

def validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return qa.validate_feeds(_feeds(spark, folder))


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return qa.profile_nulls(_feeds(spark, folder))


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_customer_emails(_feeds(spark, folder))


def repeated_likes(spark: SparkSession, folder: str) -> DataFrame:
    return qa.repeated_likes(_feeds(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return qa.orphan_references(_feeds(spark, folder))


def default_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return qa.default_address_conflicts(_feeds(spark, folder))


def location_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return qa.location_spelling_variants(_feeds(spark, folder))


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return qa.category_name_variants(_feeds(spark, folder))


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    return qa.namesake_customers(_feeds(spark, folder))


def masked_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    return qa.masked_customer_export(_feeds(spark, folder))


def order_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return qa.order_total_reconciliation(_feeds(spark, folder))


def late_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return qa.late_line_audit(_feeds(spark, folder))


# ---- history and current state -------------------------------------------------------

def customer_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return hi.customer_current_state(_feeds(spark, folder))


def order_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return hi.order_current_state(_feeds(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return hi.product_price_history(_feeds(spark, folder))


def point_in_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    return hi.point_in_time_sales(_feeds(spark, folder))


# ---- maintenance ---------------------------------------------------------------------

def delete_customers_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return mt.delete_customers_cascade(_feeds(spark, folder))


def delete_categories_set_null(spark: SparkSession, folder: str) -> DataFrame:
    return mt.delete_categories_set_null(_feeds(spark, folder))


def load_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return mt.load_with_defaults(_feeds(spark, folder))


# ---- customer analytics ----------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customer_lifetime_value(_feeds(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return cu.rfm_scores(_feeds(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cu.monthly_cohort_retention(_feeds(spark, folder))


def repeat_purchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return cu.repeat_purchase_intervals(_feeds(spark, folder))


def likes_to_orders_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return cu.likes_to_orders_conversion(_feeds(spark, folder))


def top_liked_products_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return cu.top_liked_products_monthly(_feeds(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customer_identity_clusters(_feeds(spark, folder))


# ---- approximate answers and samples ---------------------------------------------

def approx_buyers_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_buyers_by_category_month(_feeds(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_order_value_quantiles(_feeds(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_heavy_hitter_products(_feeds(spark, folder))


def approx_daily_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_daily_active_buyers(_feeds(spark, folder))


def sampled_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ap.sampled_order_audit(_feeds(spark, folder))


# ---- baskets, likes and models ------------------------------------------------------

def product_pair_copurchase(spark: SparkSession, folder: str) -> DataFrame:
    return bk.product_pair_copurchase(_feeds(spark, folder))


def product_similarity_from_likes(spark: SparkSession, folder: str) -> DataFrame:
    return bk.product_similarity_from_likes(_feeds(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return md.product_recommendations(_feeds(spark, folder))


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    return md.cancellation_model(_feeds(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return md.customer_segments(_feeds(spark, folder))


def repurchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return md.repurchase_propensity(_feeds(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return md.category_demand_forecast(_feeds(spark, folder))


# ---- pipelines (write tables below the session's shared checkpoint folder) -----------

def _store(spark: SparkSession, purpose: str, store: str | None = None):
    """The store in the folder ``store``, which later calls may continue, or a new one."""
    from lapidary.plans.store import TableStore
    from lapidary.session import new_work_dir
    return TableStore(spark, store or new_work_dir(spark, purpose))


def ingest_all_feeds(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    from lapidary.plans.pipeline import run_operational
    return run_operational(_feeds(spark, folder), _store(spark, "store", store))


def build_warehouse(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    from lapidary.plans.pipeline import run_warehouse
    return run_warehouse(_feeds(spark, folder), _store(spark, "warehouse", store))


def nightly_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    from lapidary.plans.pipeline import nightly_refresh as refresh
    return refresh(_feeds(spark, folder), _store(spark, "nightly", store))


def retry_quarantined_rows(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load all new files, then the rows that were rejected for want of a parent once more."""
    from lapidary.plans.pipeline import run_operational
    from lapidary.plans.repair import retry_quarantined
    kept = _store(spark, "retry", store)
    run_operational(_feeds(spark, folder), kept)
    return retry_quarantined(kept)


def refresh_changed_facts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load all new files into the warehouse, then restate facts that they change."""
    from lapidary.plans.pipeline import run_warehouse
    from lapidary.plans.repair import refresh_facts
    feeds, kept = _feeds(spark, folder), _store(spark, "refresh", store)
    run_warehouse(feeds, kept)
    return refresh_facts(feeds, kept)


def rebuild_store(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Start both layers of a store again from nothing."""
    from lapidary.plans.repair import rebuild_store as rebuild
    return rebuild(_feeds(spark, folder), _store(spark, "rebuild", store))


def feed_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    from lapidary.plans.exports import feed_csv_roundtrip as roundtrip
    from lapidary.session import new_work_dir
    return roundtrip(_feeds(spark, folder), new_work_dir(spark, "csv"))


def export_warehouse_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    from lapidary.plans.exports import export_warehouse_partitioned as export
    from lapidary.plans.store import TableStore
    from lapidary.session import new_work_dir
    root = new_work_dir(spark, "export")
    return export(_feeds(spark, folder), root, TableStore(spark, root).new_run_id())


def warehouse_delete_guard(spark: SparkSession, folder: str) -> DataFrame:
    return wh.warehouse_delete_guard(wh.build_warehouse_tables(_feeds(spark, folder)))
