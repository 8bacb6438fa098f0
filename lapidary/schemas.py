"""Declared schemas of the feeds, the operational store and the warehouse.

Every table has one explicit ``StructType``; nothing is ever inferred from
data.  Money is ``decimal(10,2)``, timestamps carry no zone, ids are 64 bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- daily feeds, as the loads receive them --------------------------------
FEEDS: dict[str, T.StructType] = {
    "customer_feed": _schema(
        ("customer_id", T.LongType()), ("feed_date", T.DateType()),
        ("full_name", T.StringType()), ("email", T.StringType()),
        ("password", T.StringType()), ("phone", T.StringType()),
        ("created_at", T.TimestampNTZType())),
    "address_feed": _schema(
        ("address_id", T.LongType()), ("feed_date", T.DateType()),
        ("customer_id", T.LongType()), ("address_line1", T.StringType()),
        ("address_line2", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("country", T.StringType()),
        ("is_default", T.BooleanType())),
    "product_feed": _schema(
        ("product_id", T.LongType()), ("feed_date", T.DateType()),
        ("name", T.StringType()), ("description", T.StringType()),
        ("price", MONEY), ("category_name", T.StringType()),
        ("availability_status", T.BooleanType()), ("material", T.StringType()),
        ("brand", T.StringType())),
    "order_feed": _schema(
        ("order_id", T.LongType()), ("feed_date", T.DateType()),
        ("customer_id", T.LongType()), ("address_id", T.LongType()),
        ("total_cost", MONEY), ("order_status", T.StringType()),
        ("payment_method", T.StringType()), ("created_at", T.TimestampNTZType())),
    "order_line_feed": _schema(
        ("line_id", T.LongType()), ("feed_date", T.DateType()),
        ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("quantity", T.IntegerType()), ("price", MONEY)),
    "product_likes": _schema(
        ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("liked_at", T.TimestampNTZType())),
}

# The five dated feeds in load order (likes are not dated files).
DATED_FEEDS = ["customer_feed", "product_feed", "address_feed", "order_feed",
               "order_line_feed"]

# Row id of each feed: the entity id its first column carries.
FEED_ID = {
    "customer_feed": "customer_id",
    "address_feed": "address_id",
    "product_feed": "product_id",
    "order_feed": "order_id",
    "order_line_feed": "line_id",
    "product_likes": "customer_id",
}

# ---- operational store ------------------------------------------------------
OPERATIONAL: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", T.LongType()), ("name", T.StringType()),
        ("email", T.StringType()), ("password", T.StringType()),
        ("phone", T.StringType()), ("created_at", T.TimestampNTZType()),
        ("loaded_on", T.DateType())),
    "categories": _schema(
        ("id", T.LongType()), ("name", T.StringType()),
        ("description", T.StringType()), ("loaded_on", T.DateType())),
    "products": _schema(
        ("product_id", T.LongType()), ("name", T.StringType()),
        ("description", T.StringType()), ("price", MONEY),
        ("category_id", T.LongType()), ("category_name", T.StringType()),
        ("availability_status", T.BooleanType()), ("material", T.StringType()),
        ("brand", T.StringType()), ("loaded_on", T.DateType())),
    "addresses": _schema(
        ("address_id", T.LongType()), ("customer_id", T.LongType()),
        ("address_line1", T.StringType()), ("address_line2", T.StringType()),
        ("city", T.StringType()), ("state", T.StringType()),
        ("country", T.StringType()), ("is_default", T.BooleanType()),
        ("loaded_on", T.DateType())),
    "orders": _schema(
        ("order_id", T.LongType()), ("customer_id", T.LongType()),
        ("address_id", T.LongType()), ("total_cost", MONEY),
        ("order_status", T.StringType()), ("payment_method", T.StringType()),
        ("created_at", T.TimestampNTZType()), ("loaded_on", T.DateType())),
    "order_details": _schema(
        ("line_id", T.LongType()), ("order_id", T.LongType()),
        ("product_id", T.LongType()), ("quantity", T.IntegerType()),
        ("price", MONEY), ("loaded_on", T.DateType())),
}

# Tables of the operational store that no dated feed fills.
OTHER_OPERATIONAL: dict[str, T.StructType] = {
    "liked_products": _schema(
        ("customer_id", T.LongType()), ("product_id", T.LongType()),
        ("liked_at", T.TimestampNTZType())),
    "admins": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
        ("password", T.StringType()), ("created_at", T.TimestampNTZType())),
}

# Operational tables in load order.
OPERATIONAL_ORDER = ["customers", "categories", "products", "addresses",
                     "orders", "order_details"]

# ---- warehouse ----------------------------------------------------------------
WAREHOUSE: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_key", T.LongType()), ("customer_id", T.LongType()),
        ("name", T.StringType()), ("email", T.StringType()),
        ("phone", T.StringType()), ("address", T.StringType()),
        ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("is_current", T.BooleanType())),
    "dim_product": _schema(
        ("product_key", T.LongType()), ("product_id", T.LongType()),
        ("name", T.StringType()), ("category", T.StringType()),
        ("price", MONEY), ("material", T.StringType()), ("brand", T.StringType())),
    "dim_time": _schema(
        ("time_key", T.LongType()), ("date", T.DateType()),
        ("day", T.IntegerType()), ("month", T.IntegerType()),
        ("quarter", T.IntegerType()), ("year", T.IntegerType())),
    "dim_location": _schema(
        ("location_key", T.LongType()), ("city", T.StringType()),
        ("state", T.StringType()), ("country", T.StringType())),
    "fact_sales": _schema(
        ("order_id", T.LongType()), ("customer_key", T.LongType()),
        ("product_ids", T.ArrayType(T.LongType(), True)),
        ("time_key", T.LongType()), ("total_quantity", T.IntegerType()),
        ("total_sales", MONEY)),
    "fact_shipping": _schema(
        ("shipping_id", T.LongType()), ("order_id", T.LongType()),
        ("customer_key", T.LongType()), ("location_key", T.LongType()),
        ("time_key", T.LongType()), ("shipping_status", T.StringType()),
        ("shipping_cost", MONEY), ("shipping_date", T.DateType())),
}

WAREHOUSE_ORDER = ["dim_customer", "dim_product", "dim_time", "dim_location",
                   "fact_sales", "fact_shipping"]
