"""Long chains, late feed days and interrupted streams."""

from __future__ import annotations

import datetime as dt

from lapidary.operators.components import connected_components
from lapidary.plans.warehouse import customer_snapshot


def test_a_chain_of_accounts_is_one_component(spark):
    links = [(k, k + 1) for k in range(1, 300)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row["node"]: row["component"] for row in found} == {k: 1 for k in range(1, 301)} | {500: 500, 501: 500}


def test_components_of_few_links_take_few_tasks(spark):
    few = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(10 * few), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"), "a", "b")
        assert found.rdd.getNumPartitions() <= 2 * few
        assert {tuple(row) for row in found.collect()} == {(1, 1), (2, 1), (3, 1)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
