"""Quality bounds of the models and the approximate answers, checked against exact values."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lapidary import jobs
from lapidary.functions.exprs import is_cancelled, month_start
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.plans import models
from lapidary.sources.feeds import Feeds
from tests.conftest import data_dir

FOLDER = "sf0.01"


def test_cancellation_model_auc_and_calibration(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    scored = jobs.cancellation_model(spark, data_dir(FOLDER))
    orders = latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
    truth = orders.where(F.col("created_at") >= F.lit(dt.datetime(2024, 7, 1))) \
        .select("order_id", is_cancelled().cast("double").alias("label"))
    j = scored.join(truth, "order_id")
    assert j.count() == truth.count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_cancel", labelCol="label").evaluate(j)
    means = j.agg(F.avg("p_cancel"), F.avg("label")).first()
    assert auc >= 0.60, auc
    assert abs(means[0] - means[1]) <= 0.03, means
    assert j.where((F.col("p_cancel") < 0) | (F.col("p_cancel") > 1)).isEmpty()


def test_recommendations_beat_popularity(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    likes = feeds["product_likes"].select("customer_id", "product_id", "liked_at").distinct()
    held, train = models._split_last_like(likes)
    recs = jobs.product_recommendations(spark, data_dir(FOLDER))
    users = held.select("customer_id").distinct()
    baseline = models._recommend(train, users, 0.0, 10)
    model_rate = models._hit_rate(recs, held)
    base_rate = models._hit_rate(baseline, held)
    assert model_rate >= base_rate, (model_rate, base_rate)
    per_user = recs.groupBy("customer_id").agg(F.count_distinct("product_id").alias("n"))
    assert per_user.where(F.col("n") != 10).isEmpty()
    liked = train.select("customer_id", "product_id").distinct()
    assert recs.join(liked, ["customer_id", "product_id"]).isEmpty()


def test_approx_buyers_within_error(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    est = jobs.approx_buyers_by_category_month(spark, data_dir(FOLDER))
    orders = latest_rows(feeds["order_feed"], "order_id").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    cat = latest_rows(feeds["product_feed"], "product_id").select(
        "product_id", F.col("category_name").alias("category"))
    exact = (distinct_lines(feeds["order_line_feed"]).join(orders.select(
        "order_id", "customer_id", month_start("created_at").alias("month")), "order_id")
        .join(cat, "product_id", "left").groupBy("category", "month")
        .agg(F.count_distinct("customer_id").alias("n")))
    j = exact.join(est, [exact["category"].eqNullSafe(est["category"]),
                         exact["month"] == est["month"]], "full")
    assert j.where(F.col("n").isNull() | F.col("buyers_estimate").isNull()).isEmpty()
    bad = j.where(F.when(F.col("n") < 40, F.abs(F.col("buyers_estimate") - F.col("n")) > 2)
                  .otherwise(F.abs(F.col("buyers_estimate") - F.col("n")) > 0.05 * F.col("n")))
    assert bad.isEmpty()


def test_approx_daily_active_within_error(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    est = jobs.approx_daily_active_buyers(spark, data_dir(FOLDER))
    o = latest_rows(feeds["order_feed"], "order_id").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()).select(
        "customer_id", F.to_date("created_at").alias("d"))
    days = o.select(F.col("d").alias("date")).distinct()
    daily = o.groupBy(F.col("d").alias("date")).agg(F.count_distinct("customer_id").alias("dn"))
    roll = (days.join(o, (o["d"] <= days["date"]) & (o["d"] >= F.date_sub(days["date"], 27)))
            .groupBy("date").agg(F.count_distinct("customer_id").alias("rn")))
    j = est.join(daily, "date").join(roll, "date")
    assert j.count() == days.count() == est.count()

    def off(e, n):
        return F.when(F.col(n) < 50, F.abs(F.col(e) - F.col(n)) > 1).otherwise(
            F.abs(F.col(e) - F.col(n)) > 0.02 * F.col(n))
    assert j.where(off("daily_estimate", "dn") | off("rolling_estimate", "rn")).isEmpty()


def test_approx_quantiles_within_rank_error(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    est = jobs.approx_order_value_quantiles(spark, data_dir(FOLDER))
    o = latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull()) \
        .select(month_start("created_at").alias("month"), F.col("total_cost").cast("double").alias("v"))
    j = o.join(est, "month")
    for p, col in ((50, "p50"), (90, "p90"), (99, "p99")):
        c = j.groupBy("month", "orders").agg(
            F.sum((F.col("v") <= F.col(col)).cast("long")).alias("le"),
            F.sum((F.col("v") < F.col(col)).cast("long")).alias("lt"))
        bad = c.where((F.col("le") < (p / 100 - 0.01) * F.col("orders"))
                      | (F.col("lt") > (p / 100 + 0.01) * F.col("orders")))
        assert bad.isEmpty(), p


def test_heavy_hitters(spark):
    feeds = Feeds(spark, data_dir(FOLDER))
    est = jobs.approx_heavy_hitter_products(spark, data_dir(FOLDER))
    lines = distinct_lines(feeds["order_line_feed"])
    n = lines.count()
    exact = lines.groupBy("product_id").agg((F.count(F.lit(1)) / n).alias("share"))
    must = exact.where(F.col("share") >= 0.01).select("product_id")
    assert must.join(est, "product_id", "left_anti").isEmpty()
    j = est.join(exact, "product_id")
    assert j.where(F.col("share") < 0.005).isEmpty()
    assert j.where(F.abs(F.col("share") - F.col("est_share")) > 0.001).isEmpty()


def test_sample_counts_and_reproducibility(spark):
    a = jobs.sampled_order_audit(spark, data_dir(FOLDER))
    b = jobs.sampled_order_audit(spark, data_dir(FOLDER))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    feeds = Feeds(spark, data_dir(FOLDER))
    pop = (latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
           .groupBy(month_start("created_at").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    got = a.groupBy("month").agg(F.count(F.lit(1)).alias("k"))
    j = pop.join(got, "month", "left")
    assert j.where(F.coalesce("k", F.lit(0)) != F.least(F.col("n"), F.lit(100))).isEmpty()
