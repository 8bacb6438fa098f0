"""Global ranks, dense keys and checked broadcasts on small tables with ties and gaps."""

from __future__ import annotations

from lapidary.functions.exprs import lower_key
from lapidary.functions.joins import broadcast_if_small
from lapidary.functions.keys import dense_key
from lapidary.operators.ranking import count_smaller


def test_count_smaller_with_ties_and_nulls(spark):
    values = [3, 1, None, 3, 2, 3, 1, -5, None] + [7] * 50 + list(range(10, 40))
    got = count_smaller(spark.createDataFrame([(v,) for v in values], "v int"), "v", "n").collect()
    known = [v for v in values if v is not None]
    assert len(got) == len(values)
    assert all(r.n == (None if r.v is None else sum(v < r.v for v in known)) for r in got)


def test_count_smaller_of_an_empty_table(spark):
    assert count_smaller(spark.createDataFrame([], "v int"), "v", "n").collect() == []


def test_dense_keys_continue_in_order(spark):
    rows = [(i * 7919 % 1000,) for i in range(1000)]
    got = dense_key(spark.createDataFrame(rows, "v int").repartition(6), ["v"], "key", start=10).collect()
    assert sorted((r.v, r.key) for r in got) == [(v, v + 11) for v in range(1000)]


def test_only_small_sides_are_broadcast(spark):
    table = spark.createDataFrame([("x" * 100, None)] * 10, "a string, b int")
    plan = "ResolvedHint"
    assert plan in broadcast_if_small(table, 1200)._jdf.queryExecution().analyzed().toString()
    assert plan not in broadcast_if_small(table, 1000)._jdf.queryExecution().analyzed().toString()


def test_email_keys_ignore_outer_white_space(spark):
    got = spark.createDataFrame([("\t A b@X.example \n",), (None,)], "e string").select(lower_key("e")).collect()
    assert [r[0] for r in got] == ["a b@x.example", None]
