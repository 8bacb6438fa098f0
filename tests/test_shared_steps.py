"""Steps that several jobs share: comparing tables, and the files that streams leave."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest

from lapidary.plans.exports import differing_rows, multiset_equal

DAY = dt.date(2024, 1, 1)


def test_tables_differ_by_how_often_a_row_occurs(spark):
    a, b = (spark.createDataFrame(rows, "id long, name string") for rows in (
        [(1, None), (1, None), (2, "x"), (3, "y")], [(3, "y"), (1, None), (2, "x"), (2, "x")]))
    assert sorted(map(tuple, differing_rows(a, b).collect())) == [(1, None, 1), (2, "x", -1)]
    assert not multiset_equal(a, b) and multiset_equal(a, a)


def _stored(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(path))
    return spark.read.schema(schema).parquet(str(path))
