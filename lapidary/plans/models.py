"""Predictive jobs trained with Spark ML.

Features are built with DataFrame expressions and joins, models are Spark ML
estimators (logistic regression, k-means), so training and scoring run on the
executors.  Each job keeps its training and scoring periods apart and logs
the quality it reached.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import is_cancelled, is_cancelled_or_returned, line_amount
from lapidary.functions.joins import broadcast_if_small
from lapidary.operators.ranking import count_smaller
from lapidary.operators.snapshot import distinct_lines, latest_rows
from lapidary.plans.baskets import co_occurrence
from lapidary.session import written

log = logging.getLogger(__name__)

WALK_IN_CUSTOMER = 1  # the shop's shared counter account
HUB_NEIGHBOURS = 1000  # a product liked together with more others than this is a hub


def _order_features(feeds) -> DataFrame:
    """Per current order: what is known when it is placed (never its status)."""
    orders = latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
    lines = (distinct_lines(feeds["order_line_feed"]).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                  F.sum(line_amount()).alias("line_total")))
    o = orders.join(lines, "order_id", "left")
    return o.select(
        "order_id", "customer_id", "created_at", "order_status",
        F.coalesce(F.col("payment_method"), F.lit("(none)")).alias("payment"),
        F.log1p(F.col("total_cost").cast("double")).alias("log_cost"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"),
        F.log1p(F.greatest(F.lit(0.0), F.abs(F.col("total_cost").cast("double")
                                             - F.coalesce(F.col("line_total"), F.lit(0))
                                             .cast("double")))).alias("log_mismatch"),
        F.col("customer_id").isNull().cast("double").alias("guest"),
        (F.col("customer_id") == WALK_IN_CUSTOMER).cast("double").alias("walk_in"),
        F.hour("created_at").cast("double").alias("hour"),
        F.dayofweek("created_at").cast("double").alias("dow"))


def cancellation_model(feeds, split=dt.date(2024, 7, 1)) -> DataFrame:
    """P(order ends cancelled) for orders placed from ``split`` on, trained before it."""
    feats = _order_features(feeds).withColumn("label", is_cancelled().cast("double"))
    feats = feats.fillna({"walk_in": 0.0, "log_cost": 0.0})
    cut = F.lit(dt.datetime.combine(split, dt.time())).cast("timestamp_ntz")
    train = feats.where(F.col("created_at") < cut)
    score = feats.where(F.col("created_at") >= cut)
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="payment", outputCol="pay_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pay_ix"], outputCols=["pay_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["pay_vec", "log_cost", "n_lines", "units", "log_mismatch",
                                   "guest", "walk_in", "hour", "dow"], outputCol="features",
                        handleInvalid="keep"),
        LogisticRegression(maxIter=50, regParam=0.001)])
    model = pipe.fit(train)
    scored = model.transform(score).withColumn(
        "p_cancel", vector_to_array("probability")[1].cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                        labelCol="label").evaluate(scored)
    log.info("cancellation_model: AUC on scored orders = %.4f", auc)
    return scored.select("order_id", "p_cancel")


def _rfm(feeds, as_of: dt.datetime) -> DataFrame:
    orders = latest_rows(feeds["order_feed"], "order_id").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
        & ~is_cancelled_or_returned())
    orders = orders.where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
    rev = (distinct_lines(feeds["order_line_feed"]).groupBy("order_id")
           .agg(F.sum(line_amount()).alias("_rev")))
    o = orders.join(rev, "order_id", "left")
    ref = F.lit(as_of).cast("date")
    per = o.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("monetary"))
    return per.withColumn("recency_days", F.datediff(ref, F.to_date("last_order_at")))


def customer_segments(feeds, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments on log recency, frequency and spend (standardised)."""
    max_day = (latest_rows(feeds["order_feed"], "order_id")
               .agg(F.max("created_at")).first()[0])
    as_of = (max_day + dt.timedelta(days=1)) if max_day else dt.datetime(2025, 1, 1)
    rfm = _rfm(feeds, as_of)
    x = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                   F.log1p(F.col("recency_days").cast("double")).alias("lr"),
                   F.log1p(F.col("frequency").cast("double")).alias("lf"),
                   F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("lm"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["lr", "lf", "lm"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    out = pipe.fit(x).transform(x)
    return out.select("customer_id", F.col("segment").cast("int"), "recency_days",
                      "frequency", F.col("monetary").cast("decimal(38,2)").alias("monetary"))


def _propensity_features(feeds, as_of: dt.datetime) -> DataFrame:
    """Each customer's orders and likes before ``as_of``, with the statuses known by then."""
    rfm = _rfm(feeds.cut((as_of - dt.timedelta(days=1)).date()), as_of)
    likes = (feeds["product_likes"].where(F.col("liked_at") < F.lit(as_of).cast("timestamp_ntz"))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("likes")))
    return (rfm.join(likes, "customer_id", "left")
               .select("customer_id", "recency_days", "frequency", "monetary",
                       F.coalesce("likes", F.lit(0)).cast("double").alias("likes"),
                       F.log1p(F.col("recency_days").cast("double")).alias("lr"),
                       F.log1p(F.col("frequency").cast("double")).alias("lf"),
                       F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("lm")))


def repurchase_propensity(feeds, horizon_days: int = 90) -> DataFrame:
    """P(customer orders again within ``horizon_days``), scored at the last order day.

    Trained on the state as it was known ``horizon_days`` earlier, labelled by
    whether each customer ordered in the following ``horizon_days``.  A fifth of
    the customers, chosen by a hash of their id, is left out of training and
    measures the model.
    """
    orders = latest_rows(feeds["order_feed"], "order_id").where(
        F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    last = orders.agg(F.max("created_at")).first()[0]
    score_at = dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())
    train_at = score_at - dt.timedelta(days=horizon_days)
    later = (orders.where((F.col("created_at") >= F.lit(train_at).cast("timestamp_ntz"))
                          & (F.col("created_at") < F.lit(score_at).cast("timestamp_ntz")))
             .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    train = (_propensity_features(feeds, train_at).join(later, "customer_id", "left")
             .fillna({"label": 0.0})
             .withColumn("held_out", F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0))
    assembler = VectorAssembler(inputCols=["lr", "lf", "lm", "likes"], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50)]).fit(train.where("NOT held_out"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(train.where("held_out")))
    log.info("repurchase_propensity: AUC on held-out customers = %.4f", auc)
    scored = model.transform(_propensity_features(feeds, score_at))
    return scored.select("customer_id", "recency_days", "frequency",
                         F.col("monetary").cast("decimal(38,2)").alias("monetary"),
                         vector_to_array("probability")[1].cast("double").alias("p_repurchase"))


def category_demand_forecast(feeds, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Daily units per category for the next ``horizon_days`` days.

    A seasonal average: each future day gets the mean units of the same
    weekday over the last ``weeks`` weeks of history (days without sales count
    as zero).  Categories are keyed on their trimmed, lower-cased name so
    spelling variants of one line are forecast together.
    """
    orders = (latest_rows(feeds["order_feed"], "order_id").where(F.col("created_at").isNotNull())
              .select("order_id", F.to_date("created_at").alias("date")))
    cat = (latest_rows(feeds["product_feed"], "product_id")
           .select("product_id", F.lower(F.trim("category_name")).alias("category"))
           .where(F.col("category").isNotNull()))
    daily = (distinct_lines(feeds["order_line_feed"]).join(orders, "order_id")
             .join(cat, "product_id")
             .groupBy("category", "date")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    last = orders.agg(F.max("date")).first()[0]
    first_hist = last - dt.timedelta(days=7 * weeks - 1)
    hist = (daily.where(F.col("date") >= F.lit(first_hist))
            .groupBy("category", F.dayofweek("date").alias("dow"))
            .agg((F.sum("units") / F.lit(float(weeks))).alias("forecast_units")))
    future = F.sequence(F.lit(last + dt.timedelta(days=1)),
                        F.lit(last + dt.timedelta(days=horizon_days)))
    cats = cat.select("category").distinct()
    days = cats.select("category", F.explode(future).alias("date"))
    return (days.join(hist, (days["category"] == hist["category"])
                      & (F.dayofweek(days["date"]) == hist["dow"]), "left")
                .select(days["category"], days["date"],
                        F.coalesce(F.col("forecast_units"), F.lit(0.0)).cast("double")
                        .alias("forecast_units")))


def _split_last_like(likes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(held-out last like per customer with 3+ distinct products, the other likes)."""
    distinct_products = likes.groupBy("customer_id").agg(
        F.count_distinct("product_id").alias("_np"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("liked_at"), F.desc("product_id"))
    ranked = (likes.join(distinct_products, "customer_id")
                   .withColumn("_r", F.row_number().over(w)))
    held = ranked.where((F.col("_r") == 1) & (F.col("_np") >= 3)).select(
        "customer_id", "product_id", "liked_at")
    rest = ranked.where(~((F.col("_r") == 1) & (F.col("_np") >= 3))).select(
        "customer_id", "product_id", "liked_at")
    return held, rest


def _neighbours(train: DataFrame) -> DataFrame:
    """The cosine of every two products liked together, from the side of each (``src``)."""
    sim = co_occurrence(train.select("customer_id", "product_id").distinct(), "customer_id", "product_id", 1)
    cosine = (F.col("together") / F.sqrt(F.col("count_a") * F.col("count_b"))).alias("_cos")
    sides = [sim.select(F.col(a).alias("src"), F.col(b).alias("product_id"), cosine)
             for a, b in (("item_a", "item_b"), ("item_b", "item_a"))]
    return written(sides[0].unionByName(sides[1]), "neighbours")


def _by_similarity(liked: DataFrame, want: DataFrame, near: DataFrame, base: DataFrame, alpha: float,
                   most: int) -> DataFrame:
    """Scores of all products that can be among a user's best by similarity to what the user liked.

    Very popular products (hubs) have very many neighbours and very many likers,
    so their neighbours are not listed per user.  Users who like the same hubs
    share one ranked list of the hubs' neighbours, and each takes only its top.
    Neighbours of a user's other products get the hubs' cosines added.
    """
    hubs = broadcast_if_small(near.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
                              .where(F.col("_n") > HUB_NEIGHBOURS).select("src"))
    sources = liked.withColumnRenamed("product_id", "src")
    hubs_of = written(sources.join(hubs, "src", "left_semi").groupBy("customer_id")
                      .agg(F.array_sort(F.collect_set("src")).alias("_hubs")), "hubs")
    shared = written(hubs_of.select("_hubs").distinct().select("_hubs", F.explode("_hubs").alias("src"))
                     .join(near, "src").groupBy("_hubs", "product_id").agg(F.sum("_cos").alias("_hub_cos")), "shared")
    score = F.col("_p") + F.lit(alpha) * F.col("_hub_cos")
    w = Window.partitionBy("_hubs").orderBy(F.desc("_score"), F.asc("product_id"))
    top = (shared.join(base, "product_id").select("_hubs", "product_id", score.alias("_score"))
           .withColumn("_prank", F.row_number().over(w)).where(F.col("_prank") <= most))
    from_hubs = want.join(hubs_of, "customer_id").join(broadcast_if_small(top), ["_hubs", "_prank"])
    others = (sources.join(hubs, "src", "left_anti").join(near, "src")
              .groupBy("customer_id", "product_id").agg(F.sum("_cos").alias("_cf"))
              .join(hubs_of, "customer_id", "left")
              .join(broadcast_if_small(shared), ["_hubs", "product_id"], "left").join(base, "product_id"))
    cosines = F.col("_cf") + F.coalesce("_hub_cos", F.lit(0.0))
    return (from_hubs.select("customer_id", "product_id", "_score")
            .unionByName(others.select("customer_id", "product_id", (F.col("_p") + F.lit(alpha) * cosines).alias("_score"))))


def _recommend(train: DataFrame, users: DataFrame, alpha: float, k: int, near: DataFrame | None = None) -> DataFrame:
    """Top ``k`` unliked products per user: popularity plus ``alpha`` x item similarity.

    A product's similarity to a user is the sum of its cosines with every
    product the user liked, however seldom the two were liked together.
    ``near`` holds the cosines of ``train``, if they are known already.
    """
    pairs = train.select("customer_id", "product_id").distinct()
    pop = written(pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("_likers")), "likers")
    top = pop.agg(F.max("_likers")).first()[0] or 1
    base = broadcast_if_small(pop.select("product_id", (F.col("_likers") / F.lit(float(top))).alias("_p")))
    liked = written(pairs.join(users, "customer_id", "left_semi"), "liked")
    n_liked = liked.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_nl"))
    # Enough candidates to survive removing what the user already liked.
    most = k + (n_liked.agg(F.max("_nl")).first()[0] or 0)
    want = users.join(n_liked, "customer_id", "left").select(
        "customer_id", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("_nl", F.lit(0))))
        .alias("_prank"))
    pop_rank = count_smaller(
        pop.withColumn("_place", F.struct((-F.col("_likers")).alias("n"), "product_id")), "_place", "_better"
    ).select("product_id", "_likers", (F.col("_better") + 1).alias("_prank")).where(F.col("_prank") <= most)
    cands = (want.join(broadcast_if_small(pop_rank), "_prank")
             .select("customer_id", "product_id",
                     (F.col("_likers") / F.lit(float(top))).alias("_score")))
    if alpha > 0:
        near = _neighbours(train) if near is None else near
        cands = cands.unionByName(_by_similarity(liked, want, near, base, alpha, most))
    cands = (cands.groupBy("customer_id", "product_id").agg(F.max("_score").alias("_score"))
             .join(liked, ["customer_id", "product_id"], "left_anti"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("_score"), F.asc("product_id"))
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("customer_id", "product_id", F.col("rank").cast("int")))


def _hit_rate(recs: DataFrame, held: DataFrame) -> float:
    hits = recs.join(held.select("customer_id", "product_id"), ["customer_id", "product_id"])
    n = held.count()
    return (hits.count() / n) if n else 0.0


def product_recommendations(feeds, k: int = 10, alphas=(0.0, 0.5, 2.0)) -> DataFrame:
    """Ten new products per evaluation customer, learned from likes.

    Each customer with three or more liked products has their last like held
    out; the model trains on the other likes.  The blend of popularity and
    item-to-item similarity is chosen on a validation split (the like before
    the last), where weight 0 is exactly the popularity baseline, so the
    chosen model does at least as well as the baseline there.
    """
    likes = feeds["product_likes"].select("customer_id", "product_id", "liked_at").distinct()
    held, train = (written(part, "likes") for part in _split_last_like(likes))
    val_held, val_train = _split_last_like(train)
    val_held, val_train = written(val_held, "held"), written(val_train, "train")
    val_users, val_near = val_held.select("customer_id").distinct(), _neighbours(val_train)
    best, best_rate = 0.0, -1.0
    for a in alphas:
        rate = _hit_rate(_recommend(val_train, val_users, a, k, val_near), val_held)
        log.info("product_recommendations: validation hit rate alpha=%s: %.4f", a, rate)
        if rate > best_rate + 1e-12:
            best, best_rate = a, rate
    users = held.select("customer_id").distinct()
    recs = written(_recommend(train, users, best, k), "recommendations")
    log.info("product_recommendations: alpha=%s hit rate %.4f, baseline %.4f", best,
             _hit_rate(recs, held), _hit_rate(_recommend(train, users, 0.0, k), held))
    return recs
