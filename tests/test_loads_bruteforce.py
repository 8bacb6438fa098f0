"""The all-days-at-once loads equal a plain day-by-day simulation."""

from __future__ import annotations

import pytest

from lapidary import jobs
from lapidary.plans.operational import load_operational
from lapidary.sources.feeds import Feeds
from tests.bruteforce import (load_feeds, simulate_dim_customer, simulate_facts,
                              simulate_operational)
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def simulated(scale):
    return simulate_operational(load_feeds(data_dir(scale)))


@pytest.mark.parametrize("table", ["customers", "categories", "products", "addresses", "orders",
                                   "order_details"])
def test_operational_tables(spark, scale, simulated, table):
    batch = load_operational(Feeds(spark, data_dir(scale)))
    df = batch.tables[table]
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, simulated[table], df.columns)


def test_load_statistics(spark, scale, simulated):
    df = jobs.ingest_all_feeds(spark, data_dir(scale))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, simulated["_stats"], df.columns)


def test_load_in_two_batches_equals_one(spark, scale):
    """Loading the days in two batches (the second seeing the first's tables) changes nothing."""
    feeds = Feeds(spark, data_dir(scale))
    whole = load_operational(feeds)
    cut = "2023-06-30"
    first = load_operational(feeds.between("1900-01-01", cut))
    second = load_operational(feeds.between("2023-07-01", "2999-12-31"), first.tables)
    for t in whole.tables:
        both = first.tables[t].unionByName(second.tables[t])
        assert both.exceptAll(whole.tables[t]).isEmpty(), t
        assert whole.tables[t].exceptAll(both).isEmpty(), t


def test_dim_customer_scd2(spark, scale):
    df = jobs.dim_customer_scd2(spark, data_dir(scale))
    expected = simulate_dim_customer(load_feeds(data_dir(scale)))
    assert_same_rows([tuple(r) for r in df.collect()], df.columns, expected, df.columns)


def test_facts(spark, scale):
    f = load_feeds(data_dir(scale))
    sales, shipping = simulate_facts(f, simulate_dim_customer(f))
    got = jobs.fact_sales(spark, data_dir(scale))
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, sales, got.columns)
    got = jobs.fact_shipping(spark, data_dir(scale))
    assert_same_rows([tuple(r) for r in got.collect()], got.columns, shipping, got.columns)
