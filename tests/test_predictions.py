"""Segments, forecasts, propensities and recommendations, on small feeds that the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapidary.plans import models
from lapidary.schemas import FEEDS
from lapidary.sources.feeds import Feeds

START = dt.date(2024, 1, 1)  # a Monday
PRICE = Decimal(5)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def noon(n: int) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(12))


def feeds_of(spark, **rows) -> Feeds:
    return Feeds(spark, frames={name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in FEEDS.items()})


def order(key: int, customer: int | None, created: int | None, status: str | None = "Pending", arrived: int | None = None):
    arrived = created if arrived is None else arrived
    return (key, day(arrived), customer, None, PRICE, status, "Card", None if created is None else noon(created))


def line(key: int, order_key: int, product: int, quantity: int | None, on: int):
    return (key, day(on), order_key, product, quantity, PRICE)


def test_forecast_is_the_mean_of_each_weekday(spark):
    """Eight weeks with four rings each Monday and one more ring in total on Tuesdays; a repeated line counts once."""
    mondays = range(0, 56, 7)
    orders = [order(n, 7, n) for n in mondays] + [order(100, 7, 1), order(101, 7, 55), order(102, 7, None, arrived=3)]
    lines = [line(n, n, 1, 4, n) for n in mondays] * 2 + [line(100, 100, 1, 1, 1), line(101, 101, 2, None, 55)]
    products = [(1, day(0), "a", None, PRICE, " Ring", True, None, None), (2, day(0), "b", None, PRICE, "ring ", True, None, None),
                (3, day(0), "c", None, PRICE, "Chain", True, None, None), (4, day(0), "d", None, PRICE, None, True, None, None)]
    feeds = feeds_of(spark, order_feed=orders, order_line_feed=lines, product_feed=products)
    rows = models.category_demand_forecast(feeds).collect()
    assert len(rows) == 2 * 28 and {row["date"] for row in rows} == {day(n) for n in range(56, 84)}
    for row in rows:
        expected = {0: 4.0, 1: 1 / 8}.get(row["date"].weekday(), 0.0) if row["category"] == "ring" else 0.0
        assert row["forecast_units"] == pytest.approx(expected)


def test_features_hold_only_what_was_known(spark):
    """An order cancelled after the day in question still counts on it; one that came later does not."""
    feeds = feeds_of(spark, order_feed=[order(1, 7, 2), order(1, 7, 2, "Cancelled", arrived=30), order(2, 7, 3),
                                        order(3, 7, 4, "Cancelled"), order(4, 7, 20), order(5, None, 3)],
                     product_likes=[(7, 1, noon(1)), (7, 2, noon(25))])
    early, late = (models._propensity_features(feeds, dt.datetime.combine(day(n), dt.time())).collect() for n in (10, 40))
    assert [(row["customer_id"], row["frequency"], row["likes"]) for row in early] == [(7, 2, 1.0)]
    assert [(row["customer_id"], row["frequency"], row["likes"]) for row in late] == [(7, 2, 2.0)]


def test_propensity_is_higher_for_regular_customers(spark):
    """Even customers order every month, odd ones ordered once, long ago."""
    orders = [order(1000 * c + n, c, n + c % 5) for c in range(1, 121) for n in (range(0, 360, 30) if c % 2 == 0 else [0])]
    scores = models.repurchase_propensity(feeds_of(spark, order_feed=orders)).collect()
    regular, once = ([row["p_repurchase"] for row in scores if row["customer_id"] % 2 == rest] for rest in (0, 1))
    assert len(regular) == len(once) == 60
    assert all(0 <= p <= 1 for p in regular + once) and min(regular) > max(once)


def test_segments_separate_kinds_of_customers(spark):
    orders = [order(1000 * c + n, c, n + c % 5) for c in range(1, 41) for n in (range(300) if c % 2 == 0 else [0])]
    found = models.customer_segments(feeds_of(spark, order_feed=orders), k=2).groupBy("segment").agg(
        F.collect_set(F.col("customer_id") % 2).alias("kinds"), F.count("*").alias("n")).collect()
    assert sorted((row["kinds"], row["n"]) for row in found) == [([0], 20), ([1], 20)]


def test_products_liked_together_once_are_recommended(spark):
    """Customer 1 likes product 1, customer 2 likes it and 60 others, and all the rest like product 99."""
    likes = [(1, 1), (2, 1), *((2, p) for p in range(10, 70)), *((c, 99) for c in range(3, 9))]
    train = spark.createDataFrame([(c, p, noon(0)) for c, p in likes], FEEDS["product_likes"])
    users = spark.createDataFrame([(1,)], "customer_id long")

    def best(alpha: float, k: int) -> list[int]:
        rows = models._recommend(train, users, alpha, k).orderBy("rank").collect()
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        return [row["product_id"] for row in rows]

    assert best(0.0, 3) == [99, 10, 11]
    assert best(5.0, 61) == [*range(10, 70), 99]


def test_recommendations_with_very_popular_products(spark, monkeypatch):
    """Neighbours of very popular products are ranked once for all their likers, with the same result as per user."""
    monkeypatch.setattr(models, "HUB_NEIGHBOURS", 12)
    likes = {(c, p) for c in range(40) for p in (c * c % 23, c * 7 % 19, c * 5 % 31, *([50] if c % 2 else []), *([51] if c % 3 else []))}
    train = spark.createDataFrame([(c, p, noon(0)) for c, p in likes], FEEDS["product_likes"])
    likers = {p: {c for c, q in likes if q == p} for _, p in likes}
    most = max(map(len, likers.values()))

    def score(customer: int, product: int) -> float:
        cosines = (len(likers[p] & likers[product]) / (len(likers[p]) * len(likers[product])) ** 0.5
                   for p in likers if customer in likers[p])
        return len(likers[product]) / most + 2 * sum(cosines)

    expected = {(c, p): round(score(c, p), 9) for c in range(40) for p in likers if c not in likers[p]}
    rows = models._recommend(train, train.select("customer_id").distinct(), 2.0, 5).collect()
    found = {(row["customer_id"], row["rank"]): expected[row["customer_id"], row["product_id"]] for row in rows}
    assert found == {(c, n + 1): s for c in range(40)
                     for n, s in enumerate(sorted((s for (d, _), s in expected.items() if d == c), reverse=True)[:5])}
