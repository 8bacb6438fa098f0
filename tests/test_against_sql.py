"""Each job equals an independently written DuckDB statement of its result."""

from __future__ import annotations

import pytest

from lapidary import jobs
from lapidary.plans import (baskets, customers, history, maintenance, quality, reports,
                            service, warehouse)
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = {
    "discount_from_list_price": service.DISCOUNT_FROM_LIST_PRICE_SQL,
    "delivery_time_by_country": service.DELIVERY_TIME_BY_COUNTRY_SQL,
    "orders_per_customer": reports.ORDERS_PER_CUSTOMER_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "revenue_by_category_lines": reports.REVENUE_BY_CATEGORY_LINES_SQL,
    "product_daily_sales": reports.PRODUCT_DAILY_SALES_SQL,
    "order_status_by_month": reports.ORDER_STATUS_BY_MONTH_SQL,
    "payment_mix_by_month": reports.PAYMENT_MIX_BY_MONTH_SQL,
    "top_products_per_category": reports.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "daily_sales_calendar": reports.DAILY_SALES_CALENDAR_SQL,
    "cancellation_rate_by_segment": reports.CANCELLATION_RATE_BY_SEGMENT_SQL,
    "order_value_percentiles": reports.ORDER_VALUE_PERCENTILES_SQL,
    "monthly_revenue_growth": reports.MONTHLY_REVENUE_GROWTH_SQL,
    "sales_rollup": reports.SALES_ROLLUP_SQL,
    "duplicate_customer_emails": quality.DUPLICATE_CUSTOMER_EMAILS_SQL,
    "repeated_likes": quality.REPEATED_LIKES_SQL,
    "orphan_references": quality.ORPHAN_REFERENCES_SQL,
    "default_address_conflicts": quality.DEFAULT_ADDRESS_CONFLICTS_SQL,
    "masked_customer_export": quality.MASKED_CUSTOMER_EXPORT_SQL,
    "order_total_reconciliation": quality.ORDER_TOTAL_RECONCILIATION_SQL,
    "late_line_audit": quality.LATE_LINE_AUDIT_SQL,
    "validate_feeds": quality.VALIDATE_FEEDS_SQL,
    "profile_nulls": quality.PROFILE_NULLS_SQL,
    "location_spelling_variants": quality.LOCATION_SPELLING_VARIANTS_SQL,
    "category_name_variants": quality.CATEGORY_NAME_VARIANTS_SQL,
    "namesake_customers": quality.NAMESAKE_CUSTOMERS_SQL,
    "delete_categories_set_null": maintenance.DELETE_CATEGORIES_SET_NULL_SQL,
    "load_with_defaults": maintenance.LOAD_WITH_DEFAULTS_SQL,
    "delete_customers_cascade": maintenance.DELETE_CUSTOMERS_CASCADE_SQL,
    "customer_current_state": history.CUSTOMER_CURRENT_STATE_SQL,
    "order_current_state": history.ORDER_CURRENT_STATE_SQL,
    "product_price_history": history.PRODUCT_PRICE_HISTORY_SQL,
    "customer_lifetime_value": customers.CUSTOMER_LIFETIME_VALUE_SQL,
    "rfm_scores": customers.RFM_SCORES_SQL,
    "monthly_cohort_retention": customers.MONTHLY_COHORT_RETENTION_SQL,
    "repeat_purchase_intervals": customers.REPEAT_PURCHASE_INTERVALS_SQL,
    "likes_to_orders_conversion": customers.LIKES_TO_ORDERS_CONVERSION_SQL,
    "top_liked_products_monthly": customers.TOP_LIKED_PRODUCTS_MONTHLY_SQL,
    "customer_snapshot": warehouse.CUSTOMER_SNAPSHOT_SQL,
    "dim_product": warehouse.DIM_PRODUCT_SQL,
    "dim_time": warehouse.DIM_TIME_SQL,
    "dim_location": warehouse.DIM_LOCATION_SQL,
    "product_pair_copurchase": baskets.PRODUCT_PAIR_COPURCHASE_SQL,
    "product_similarity_from_likes": baskets.PRODUCT_SIMILARITY_FROM_LIKES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck(folder, CASES[name])
    assert_same_rows(rows, df.columns, expected, cols)
