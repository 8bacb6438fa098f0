"""Data quality and integrity jobs over the feeds.

These answer "what is wrong with the data" as whole-table scans and joins:
required values and references (``validate_feeds``), column profiles
(``profile_nulls``), duplicate keys (``duplicate_customer_emails``,
``repeated_likes``), dangling references (``orphan_references``), ambiguous
default addresses, spelling variants of places, categories and names, and
stated totals that disagree with their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.functions.exprs import collapse_blanks, fold_key, line_amount, lower_key, wide_money
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.plans.operational import REQUIRED
from lapidary.schemas import FEED_ID, FEEDS

# (child feed, reference column, parent feed, parent id)
FEED_REFERENCES = [
    ("address_feed", "customer_id", "customer_feed", "customer_id"),
    ("order_feed", "customer_id", "customer_feed", "customer_id"),
    ("order_feed", "address_id", "address_feed", "address_id"),
    ("order_line_feed", "order_id", "order_feed", "order_id"),
    ("order_line_feed", "product_id", "product_feed", "product_id"),
]


# A product without a category is kept out of the store but is no fault of the feed.
REPORTED = REQUIRED | {"product_feed": ["name", "price"]}


def validate_feeds(feeds) -> DataFrame:
    """Every feed row lacking a required value or referencing nothing, per reason."""
    parts = []
    for feed, required in REPORTED.items():
        df = feeds[feed]
        reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
        for child, col, parent, pid in FEED_REFERENCES:
            if child != feed:
                continue
            ids = feeds[parent].select(F.col(pid).alias(f"_p_{col}")).distinct()
            df = df.join(ids, df[col] == ids[f"_p_{col}"], "left")
            reasons.append(F.when(F.col(col).isNotNull() & F.col(f"_p_{col}").isNull(),
                                  F.lit(f"unknown {col}")))
        parts.append(df.select(F.lit(feed).alias("feed"), F.col(FEED_ID[feed]).alias("row_id"),
                               "feed_date",
                               F.explode(F.array_compact(F.array(*reasons))).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_nulls(feeds) -> DataFrame:
    """Rows, NULLs, blank texts and the text 'NULL' per column of every feed (one scan each)."""
    parts = []
    for feed, schema in FEEDS.items():
        df = feeds[feed]
        aggs = [F.count(F.lit(1)).alias("rows")]
        structs = []
        for f in schema.fields:
            c = F.col(f.name)
            nulls = F.sum(c.isNull().cast("long"))
            if isinstance(f.dataType, T.StringType):
                blanks = F.sum((F.trim(F.regexp_replace(c, r"^\s+|\s+$", "")) == "").cast("long"))
                nt = F.sum((F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")) == "null").cast("long"))
            else:
                blanks = F.lit(0).cast("long")
                nt = F.lit(0).cast("long")
            aggs += [nulls.alias(f"n_{f.name}"), blanks.alias(f"b_{f.name}"), nt.alias(f"t_{f.name}")]
            structs.append(F.struct(F.lit(f.name).alias("column_name"),
                                    F.coalesce(F.col(f"n_{f.name}"), F.lit(0)).alias("nulls"),
                                    F.coalesce(F.col(f"b_{f.name}"), F.lit(0)).alias("blanks"),
                                    F.coalesce(F.col(f"t_{f.name}"), F.lit(0)).alias("null_text")))
        one = df.agg(*aggs)
        parts.append(one.select(F.lit(feed).alias("feed"), "rows",
                                F.explode(F.array(*structs)).alias("s"))
                        .select("feed", "s.column_name", "rows",
                                F.col("s.nulls").cast("long").alias("nulls"),
                                F.col("s.blanks").cast("long").alias("blanks"),
                                F.col("s.null_text").cast("long").alias("null_text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_emails(feeds) -> DataFrame:
    cust = latest_rows(feeds["customer_feed"], "customer_id").select(
        "customer_id", lower_key("email").alias("email_key"))
    return (cust.where(F.col("email_key").isNotNull())
                .groupBy("email_key")
                .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
                .withColumn("accounts", F.size("customer_ids").cast("long"))
                .where(F.col("accounts") >= 2))


def repeated_likes(feeds) -> DataFrame:
    return (feeds["product_likes"].groupBy("customer_id", "product_id")
            .agg(F.count(F.lit(1)).alias("likes"), F.min("liked_at").alias("first_liked_at"),
                 F.max("liked_at").alias("last_liked_at"))
            .where(F.col("likes") >= 2))


def current_state(feeds) -> dict[str, DataFrame]:
    """The store's current state: latest row per id, distinct lines, all likes."""
    return {
        "customer": latest_rows(feeds["customer_feed"], "customer_id"),
        "address": latest_rows(feeds["address_feed"], "address_id"),
        "product": latest_rows(feeds["product_feed"], "product_id"),
        "order": latest_rows(feeds["order_feed"], "order_id"),
        "line": distinct_lines(feeds["order_line_feed"]),
        "like": feeds["product_likes"],
    }


def orphan_references(feeds) -> DataFrame:
    st = current_state(feeds)
    refs = [("address", "customer_id", "customer", "customer_id"),
            ("order", "customer_id", "customer", "customer_id"),
            ("order", "address_id", "address", "address_id"),
            ("line", "order_id", "order", "order_id"),
            ("line", "product_id", "product", "product_id"),
            ("like", "customer_id", "customer", "customer_id"),
            ("like", "product_id", "product", "product_id")]
    parts = []
    for child, col, parent, pid in refs:
        ids = st[parent].select(F.col(pid).alias("_pid"), F.lit(True).alias("_hit"))
        # Count per reference value first, so the join sees one row per value.
        vals = st[child].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        j = vals.join(ids, vals["_v"] == ids["_pid"], "left")
        orphan = F.col("_v").isNotNull() & F.col("_hit").isNull()
        parts.append(j.agg(
            F.sum("_n").cast("long").alias("child_rows"),
            F.sum(F.when(orphan, F.col("_n")).otherwise(0)).cast("long").alias("orphan_rows"),
            F.sum(orphan.cast("long")).cast("long").alias("orphan_ids"))
            .select(F.lit(f"{child}.{col}").alias("reference"),
                    F.coalesce("child_rows", F.lit(0)).alias("child_rows"),
                    F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
                    F.coalesce("orphan_ids", F.lit(0)).alias("orphan_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def default_address_conflicts(feeds) -> DataFrame:
    st = current_state(feeds)
    per = (st["address"].where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("addresses"),
                F.sum(F.coalesce(F.col("is_default"), F.lit(False)).cast("long")).alias("defaults"),
                F.min(F.when(F.coalesce(F.col("is_default"), F.lit(False)), F.col("address_id")))
                 .alias("chosen_address_id")))
    cust = st["customer"].select("customer_id")
    j = cust.join(per, "customer_id", "left").select(
        "customer_id", F.coalesce("addresses", F.lit(0)).cast("long").alias("addresses"),
        F.coalesce("defaults", F.lit(0)).cast("long").alias("defaults"), "chosen_address_id")
    return j.where((F.col("defaults") == 0) | (F.col("defaults") >= 2))


def location_spelling_variants(feeds) -> DataFrame:
    a = feeds["address_feed"].select("address_id", "city", "state", "country")
    keyed = a.select("address_id", "city", "state", "country",
                     fold_key("city").alias("city_key"), fold_key("state").alias("state_key"),
                     fold_key("country").alias("country_key"))
    return (keyed.groupBy("city_key", "state_key", "country_key")
            .agg(F.count_distinct("city", "state", "country").alias("spellings"),
                 F.count_distinct("address_id").alias("addresses"))
            .where(F.col("spellings") >= 2))


def category_name_variants(feeds) -> DataFrame:
    p = (feeds["product_feed"].where(F.col("category_name").isNotNull())
         .select("product_id", F.col("category_name").alias("spelling")))
    per = p.groupBy("spelling").agg(F.count_distinct("product_id").alias("products"))
    per = per.withColumn("category_key", fold_key("spelling"))
    w = Window.partitionBy("category_key")
    canon = F.min_by("spelling", F.struct(-F.col("products"), F.col("spelling"))).over(w)
    return per.select("spelling", "category_key", "products", canon.alias("canonical"))


def namesake_customers(feeds) -> DataFrame:
    c = latest_rows(feeds["customer_feed"], "customer_id").select("customer_id", "full_name")
    keyed = c.withColumn("name_key", fold_key("full_name", nfc=True))
    return (keyed.where(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.count_distinct("customer_id").alias("accounts"),
                 F.count_distinct("full_name").alias("spellings"))
            .where(F.col("accounts") >= 2))


def masked_customer_export(feeds) -> DataFrame:
    """Current customers with personal data reduced; the password never leaves."""
    c = latest_rows(feeds["customer_feed"], "customer_id")
    domain = F.when(F.instr("email", "@") > 0,
                    F.lower(F.trim(F.substring_index("email", "@", -1))))
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    last4 = F.when(F.length(digits) >= 4, F.substring(digits, -4, 4))
    return c.select("customer_id", F.col("full_name").alias("name"),
                    domain.alias("email_domain"), last4.alias("phone_last4"), "created_at")


def order_total_reconciliation(feeds) -> DataFrame:
    o = latest_rows(feeds["order_feed"], "order_id").select("order_id", "total_cost")
    per = (distinct_lines(feeds["order_line_feed"]).groupBy("order_id")
           .agg(F.sum(line_amount()).alias("_lt"), F.count(F.lit(1)).alias("lines")))
    j = o.join(per, "order_id", "left").select(
        "order_id", "total_cost", wide_money(F.coalesce("_lt", F.lit(0))).alias("line_total"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
    return (j.where(F.col("total_cost") != F.col("line_total"))
             .select("order_id", "total_cost", "line_total",
                     wide_money(F.col("total_cost") - F.col("line_total")).alias("difference"),
                     "lines"))


def late_line_audit(feeds) -> DataFrame:
    o = feeds["order_feed"].groupBy("order_id").agg(F.min("feed_date").alias("loaded_on"))
    lines = distinct_lines(feeds["order_line_feed"])
    late = (lines.join(o, "order_id").where(F.col("feed_date") > F.col("loaded_on")))
    return (late.groupBy("order_id", "loaded_on")
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.sum("quantity").cast("long").alias("late_units"),
                 wide_money(F.sum(line_amount())).alias("late_revenue"),
                 F.max("feed_date").alias("last_line_date")))


# ---- reference SQL (DuckDB, over views named after the feeds) ---------------------------

DUPLICATE_CUSTOMER_EMAILS_SQL = """
WITH c AS (SELECT customer_id, lower(trim(email)) AS k FROM customer_feed
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1)
SELECT k AS email_key, list_sort(list(DISTINCT customer_id)) AS customer_ids,
       count(DISTINCT customer_id) AS accounts
FROM c WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT customer_id) >= 2
"""

REPEATED_LIKES_SQL = """
SELECT customer_id, product_id, count(*) AS likes, min(liked_at) AS first_liked_at,
       max(liked_at) AS last_liked_at
FROM product_likes GROUP BY 1, 2 HAVING count(*) >= 2
"""

ORPHAN_REFERENCES_SQL = """
WITH c AS (SELECT DISTINCT customer_id AS id FROM customer_feed),
     a AS (SELECT * FROM address_feed
           QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY feed_date DESC) = 1),
     p AS (SELECT DISTINCT product_id AS id FROM product_feed),
     o AS (SELECT * FROM order_feed
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     l AS (SELECT DISTINCT line_id, order_id, product_id FROM order_line_feed),
     refs AS (
       SELECT 'address.customer_id' AS reference, customer_id AS v,
              customer_id IN (SELECT id FROM c) AS hit FROM a
       UNION ALL SELECT 'order.customer_id', customer_id, customer_id IN (SELECT id FROM c) FROM o
       UNION ALL SELECT 'order.address_id', address_id,
                        address_id IN (SELECT address_id FROM a) FROM o
       UNION ALL SELECT 'line.order_id', order_id, order_id IN (SELECT order_id FROM o) FROM l
       UNION ALL SELECT 'line.product_id', product_id, product_id IN (SELECT id FROM p) FROM l
       UNION ALL SELECT 'like.customer_id', customer_id, customer_id IN (SELECT id FROM c)
                 FROM product_likes
       UNION ALL SELECT 'like.product_id', product_id, product_id IN (SELECT id FROM p)
                 FROM product_likes)
SELECT reference, count(*) AS child_rows,
       CAST(sum(CASE WHEN v IS NOT NULL AND NOT hit THEN 1 ELSE 0 END) AS BIGINT) AS orphan_rows,
       count(DISTINCT CASE WHEN v IS NOT NULL AND NOT hit THEN v END) AS orphan_ids
FROM refs GROUP BY reference
"""

DEFAULT_ADDRESS_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customer_feed),
     a AS (SELECT * FROM address_feed
           QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY feed_date DESC) = 1),
     s AS (SELECT c.customer_id, count(a.address_id) AS addresses,
                  count(CASE WHEN a.is_default THEN 1 END) AS defaults,
                  min(CASE WHEN a.is_default THEN a.address_id END) AS chosen_address_id
           FROM c LEFT JOIN a ON a.customer_id = c.customer_id GROUP BY c.customer_id)
SELECT * FROM s WHERE defaults = 0 OR defaults >= 2
"""

MASKED_CUSTOMER_EXPORT_SQL = """
WITH c AS (SELECT * FROM customer_feed
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1)
SELECT customer_id, full_name AS name,
       CASE WHEN strpos(email, '@') > 0
            THEN lower(trim(string_split(email, '@')[-1])) END AS email_domain,
       CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 4
            THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) END AS phone_last4,
       created_at
FROM c
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH o AS (SELECT * FROM order_feed
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_date DESC) = 1),
     l AS (SELECT order_id, sum(quantity * price) AS t, count(*) AS n
           FROM (SELECT DISTINCT line_id, order_id, quantity, price FROM order_line_feed)
           GROUP BY order_id),
     j AS (SELECT o.order_id, o.total_cost, CAST(coalesce(l.t, 0) AS DECIMAL(38,2)) AS line_total,
                  coalesce(l.n, 0) AS lines FROM o LEFT JOIN l ON l.order_id = o.order_id)
SELECT order_id, total_cost, line_total, CAST(total_cost - line_total AS DECIMAL(38,2)) AS difference,
       lines FROM j WHERE total_cost <> line_total
"""

LATE_LINE_AUDIT_SQL = """
WITH o AS (SELECT order_id, min(feed_date) AS loaded_on FROM order_feed GROUP BY order_id),
     l AS (SELECT DISTINCT line_id, order_id, quantity, price, feed_date FROM order_line_feed)
SELECT o.order_id, o.loaded_on, count(*) AS late_lines, CAST(sum(l.quantity) AS BIGINT) AS late_units,
       CAST(sum(l.quantity * l.price) AS DECIMAL(38,2)) AS late_revenue,
       max(l.feed_date) AS last_line_date
FROM l JOIN o ON l.order_id = o.order_id WHERE l.feed_date > o.loaded_on
GROUP BY o.order_id, o.loaded_on
"""

VALIDATE_FEEDS_SQL = """
WITH r AS (
  SELECT 'customer_feed' AS feed, customer_id AS row_id, feed_date, 'missing full_name' AS reason
    FROM customer_feed WHERE full_name IS NULL
  UNION ALL SELECT 'customer_feed', customer_id, feed_date, 'missing email' FROM customer_feed
    WHERE email IS NULL
  UNION ALL SELECT 'customer_feed', customer_id, feed_date, 'missing password' FROM customer_feed
    WHERE password IS NULL
  UNION ALL SELECT 'address_feed', address_id, feed_date, 'missing address_line1' FROM address_feed
    WHERE address_line1 IS NULL
  UNION ALL SELECT 'address_feed', address_id, feed_date, 'missing city' FROM address_feed
    WHERE city IS NULL
  UNION ALL SELECT 'address_feed', address_id, feed_date, 'missing state' FROM address_feed
    WHERE state IS NULL
  UNION ALL SELECT 'address_feed', address_id, feed_date, 'missing country' FROM address_feed
    WHERE country IS NULL
  UNION ALL SELECT 'address_feed', address_id, feed_date, 'unknown customer_id' FROM address_feed
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'product_feed', product_id, feed_date, 'missing name' FROM product_feed
    WHERE name IS NULL
  UNION ALL SELECT 'product_feed', product_id, feed_date, 'missing price' FROM product_feed
    WHERE price IS NULL
  UNION ALL SELECT 'order_feed', order_id, feed_date, 'missing total_cost' FROM order_feed
    WHERE total_cost IS NULL
  UNION ALL SELECT 'order_feed', order_id, feed_date, 'missing payment_method' FROM order_feed
    WHERE payment_method IS NULL
  UNION ALL SELECT 'order_feed', order_id, feed_date, 'unknown customer_id' FROM order_feed
    WHERE customer_id IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_feed', order_id, feed_date, 'unknown address_id' FROM order_feed
    WHERE address_id IS NOT NULL
      AND address_id NOT IN (SELECT address_id FROM address_feed WHERE address_id IS NOT NULL)
  UNION ALL SELECT 'order_line_feed', line_id, feed_date, 'missing quantity' FROM order_line_feed
    WHERE quantity IS NULL
  UNION ALL SELECT 'order_line_feed', line_id, feed_date, 'missing price' FROM order_line_feed
    WHERE price IS NULL
  UNION ALL SELECT 'order_line_feed', line_id, feed_date, 'unknown order_id' FROM order_line_feed
    WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_line_feed', line_id, feed_date, 'unknown product_id' FROM order_line_feed
    WHERE product_id IS NOT NULL
      AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL))
SELECT * FROM r
"""

PROFILE_NULLS_SQL = r"""
SELECT 'customer_feed' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'feed_date' AS column_name, count(*) AS rows, count(*) - count(feed_date) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'full_name' AS column_name, count(*) AS rows, count(*) - count(full_name) AS nulls, CAST(count(CASE WHEN regexp_replace(full_name, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(full_name, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'email' AS column_name, count(*) AS rows, count(*) - count(email) AS nulls, CAST(count(CASE WHEN regexp_replace(email, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'password' AS column_name, count(*) AS rows, count(*) - count(password) AS nulls, CAST(count(CASE WHEN regexp_replace(password, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(password, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'phone' AS column_name, count(*) AS rows, count(*) - count(phone) AS nulls, CAST(count(CASE WHEN regexp_replace(phone, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(phone, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'customer_feed' AS feed, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM customer_feed
UNION ALL
SELECT 'address_feed' AS feed, 'address_id' AS column_name, count(*) AS rows, count(*) - count(address_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'feed_date' AS column_name, count(*) AS rows, count(*) - count(feed_date) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'address_line1' AS column_name, count(*) AS rows, count(*) - count(address_line1) AS nulls, CAST(count(CASE WHEN regexp_replace(address_line1, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(address_line1, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'address_line2' AS column_name, count(*) AS rows, count(*) - count(address_line2) AS nulls, CAST(count(CASE WHEN regexp_replace(address_line2, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(address_line2, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls, CAST(count(CASE WHEN regexp_replace(city, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'state' AS column_name, count(*) AS rows, count(*) - count(state) AS nulls, CAST(count(CASE WHEN regexp_replace(state, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'country' AS column_name, count(*) AS rows, count(*) - count(country) AS nulls, CAST(count(CASE WHEN regexp_replace(country, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'address_feed' AS feed, 'is_default' AS column_name, count(*) AS rows, count(*) - count(is_default) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM address_feed
UNION ALL
SELECT 'product_feed' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'feed_date' AS column_name, count(*) AS rows, count(*) - count(feed_date) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls, CAST(count(CASE WHEN regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls, CAST(count(CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'category_name' AS column_name, count(*) AS rows, count(*) - count(category_name) AS nulls, CAST(count(CASE WHEN regexp_replace(category_name, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(category_name, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'availability_status' AS column_name, count(*) AS rows, count(*) - count(availability_status) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'material' AS column_name, count(*) AS rows, count(*) - count(material) AS nulls, CAST(count(CASE WHEN regexp_replace(material, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(material, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'product_feed' AS feed, 'brand' AS column_name, count(*) AS rows, count(*) - count(brand) AS nulls, CAST(count(CASE WHEN regexp_replace(brand, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM product_feed
UNION ALL
SELECT 'order_feed' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'feed_date' AS column_name, count(*) AS rows, count(*) - count(feed_date) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'address_id' AS column_name, count(*) AS rows, count(*) - count(address_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'total_cost' AS column_name, count(*) AS rows, count(*) - count(total_cost) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'order_status' AS column_name, count(*) AS rows, count(*) - count(order_status) AS nulls, CAST(count(CASE WHEN regexp_replace(order_status, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'payment_method' AS column_name, count(*) AS rows, count(*) - count(payment_method) AS nulls, CAST(count(CASE WHEN regexp_replace(payment_method, '^\s+|\s+$', '', 'g') = '' THEN 1 END) AS BIGINT) AS blanks, CAST(count(CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) = 'null' THEN 1 END) AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_feed' AS feed, 'created_at' AS column_name, count(*) AS rows, count(*) - count(created_at) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'line_id' AS column_name, count(*) AS rows, count(*) - count(line_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'feed_date' AS column_name, count(*) AS rows, count(*) - count(feed_date) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'order_line_feed' AS feed, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM order_line_feed
UNION ALL
SELECT 'product_likes' AS feed, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_likes
UNION ALL
SELECT 'product_likes' AS feed, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_likes
UNION ALL
SELECT 'product_likes' AS feed, 'liked_at' AS column_name, count(*) AS rows, count(*) - count(liked_at) AS nulls, CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS null_text FROM product_likes
"""

# Case folding is written as lower(): the two differ only for a few letters
# (such as the German sharp s), none of which the shop's place names use.
LOCATION_SPELLING_VARIANTS_SQL = r"""
WITH k AS (SELECT address_id, city, state, country,
                  lower(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS city_key,
                  lower(regexp_replace(regexp_replace(state, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS state_key,
                  lower(regexp_replace(regexp_replace(country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS country_key
           FROM address_feed)
SELECT city_key, state_key, country_key, count(DISTINCT (city, state, country)) AS spellings,
       count(DISTINCT address_id) AS addresses
FROM k GROUP BY 1, 2, 3 HAVING count(DISTINCT (city, state, country)) >= 2
"""

CATEGORY_NAME_VARIANTS_SQL = r"""
WITH s AS (SELECT category_name AS spelling, count(DISTINCT product_id) AS products
           FROM product_feed WHERE category_name IS NOT NULL GROUP BY 1),
     k AS (SELECT *, lower(regexp_replace(regexp_replace(spelling, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                       AS category_key FROM s)
SELECT spelling, category_key, products,
       first(spelling ORDER BY products DESC, spelling) OVER (PARTITION BY category_key)
         AS canonical
FROM k
"""

NAMESAKE_CUSTOMERS_SQL = r"""
WITH c AS (SELECT customer_id, full_name FROM customer_feed
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC) = 1),
     k AS (SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(full_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
                       AS name_key FROM c)
SELECT name_key, count(DISTINCT customer_id) AS accounts, count(DISTINCT full_name) AS spellings
FROM k WHERE name_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""
