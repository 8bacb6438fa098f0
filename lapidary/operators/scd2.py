"""Type 2 customer history.

The dimension is rebuilt from daily snapshots: on each feed day the customer
snapshot (latest customer row, plus the text of its default address with the
lowest id) is compared with the customer's current version.  A difference in
name, email, phone or address counts only when both values are non-NULL, so a
change is judged against the *current version*, not the previous snapshot: a
fold, not a window comparison.

The fold runs per customer over that customer's change events only: its own
feed rows and the start and end of each default-flagged address version.  The
events are hash-partitioned by customer and sorted, and one ``mapInPandas``
pass walks each partition in order, keeping the open default addresses of the
current customer in a small heap.  No step collects a customer's rows into a
single in-memory group or sends anything to the driver.

A stored dimension is continued in the same way: the stored current version is
a customer's first event, and only customers that the new files touch take part.
"""

from __future__ import annotations

import datetime as dt
import heapq
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.functions.exprs import pg_concat
from lapidary.functions.joins import broadcast_if_small
from lapidary.session import written

VERSION_SCHEMA = ("customer_id bigint, name string, email string, phone string, "
                  "address string, start_date date, end_date date, is_current boolean, customer_key bigint")

# Event kinds, in the order they apply within one day.
_STORED, _END, _START, _CUSTOMER = -1, 0, 1, 2


def address_text():
    """The warehouse's one-line address: line 1, city, state, country."""
    return pg_concat(F.col("address_line1"), F.col("city"), F.col("state"), F.col("country"))


def change_events(customer_feed: DataFrame, address_feed: DataFrame) -> DataFrame:
    """Per customer, the days its snapshot may change, as typed events.

    A copy of a row gives the same event again, which changes nothing.
    """
    cust = (customer_feed.select("customer_id", F.col("feed_date").alias("day"),
                                 F.lit(_CUSTOMER).alias("kind"),
                                 F.lit(None).cast("long").alias("address_id"),
                                 F.col("full_name").alias("name"), "email", "phone",
                                 F.lit(None).cast("string").alias("address")))
    w = Window.partitionBy("address_id").orderBy("feed_date")
    versions = (address_feed.withColumn("_next", F.lead("feed_date").over(w))
                            .where(F.col("customer_id").isNotNull()
                                   & F.coalesce(F.col("is_default"), F.lit(False))))
    starts = versions.select("customer_id", F.col("feed_date").alias("day"),
                             F.lit(_START).alias("kind"), "address_id",
                             F.lit(None).cast("string").alias("name"),
                             F.lit(None).cast("string").alias("email"),
                             F.lit(None).cast("string").alias("phone"),
                             address_text().alias("address"))
    ends = (versions.where(F.col("_next").isNotNull())
                    .select("customer_id", F.col("_next").alias("day"),
                            F.lit(_END).alias("kind"), "address_id",
                            F.lit(None).cast("string").alias("name"),
                            F.lit(None).cast("string").alias("email"),
                            F.lit(None).cast("string").alias("phone"),
                            F.lit(None).cast("string").alias("address")))
    return cust.unionByName(starts).unionByName(ends)


def _differs(a, b) -> bool:
    return a is not None and b is not None and a != b


_COLUMNS = ["customer_id", "name", "email", "phone", "address", "start_date", "end_date", "is_current", "customer_key"]


def _text(value):
    return None if pd.isna(value) else value


def _fold(batches: Iterator[pd.DataFrame], first_day: dt.date = dt.date.min,
          run_day: dt.date | None = None) -> Iterator[pd.DataFrame]:
    """Versions of each customer; nothing changes before ``first_day``, or on any day but ``run_day``."""
    out: list[tuple] = []
    cur_id = None
    state = None

    def flush_customer():
        if state is None:
            return
        evaluate(run_day or state["pending"])
        if state["version"] is not None:
            v = state["version"]
            out.append((cur_id, v[0], v[1], v[2], v[3], v[4], None, True, v[5]))

    def evaluate(day):
        if state["row"] is None or day < first_day or day != (run_day or day):
            return
        heap, active = state["heap"], state["active"]
        while heap and heap[0] not in active:
            heapq.heappop(heap)
        addr = active[heap[0]] if heap else None
        name, email, phone = state["row"]
        v = state["version"]
        if v is None or _differs(name, v[0]) or _differs(email, v[1]) \
                or _differs(phone, v[2]) or _differs(addr, v[3]):
            if v is not None:
                out.append((cur_id, v[0], v[1], v[2], v[3], v[4],
                            day - dt.timedelta(days=1), False, v[5]))
            state["version"] = (name, email, phone, addr, day, None)

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("customer_id", "day", "kind", "address_id", "name", "email",
                                          "phone", "address", "start_date", "customer_key")]
        for cid, day, kind, aid, name, email, phone, addr, start, key in zip(*cols):
            if cid != cur_id:
                flush_customer()
                cur_id = cid
                state = {"row": None, "version": None, "active": {}, "heap": [], "pending": day}
            if state["pending"] != day:
                evaluate(state["pending"])
            state["pending"] = day
            if kind == _STORED:
                state["version"] = (_text(name), _text(email), _text(phone), _text(addr), start, int(key))
            elif kind == _CUSTOMER:
                state["row"] = (_text(name), _text(email), _text(phone))
            elif kind == _START:
                state["active"][aid] = _text(addr)
                heapq.heappush(state["heap"], aid)
            else:
                state["active"].pop(aid, None)
        if len(out) > 10000:
            yield pd.DataFrame(out, columns=_COLUMNS).astype({"customer_key": "Int64"})
            out.clear()
    flush_customer()
    if out:
        yield pd.DataFrame(out, columns=_COLUMNS).astype({"customer_key": "Int64"})


def _walk(events: DataFrame, **limits) -> DataFrame:
    for name, kind in (("start_date", "date"), ("customer_key", "long")):
        if name not in events.columns:
            events = events.withColumn(name, F.lit(None).cast(kind))
    ordered = (events.repartition("customer_id")
                     .sortWithinPartitions("customer_id", "day", "kind", "address_id"))
    return ordered.mapInPandas(partial(_fold, **limits), VERSION_SCHEMA)


def customer_versions(customer_feed: DataFrame, address_feed: DataFrame) -> DataFrame:
    """All customer versions the daily runs would have produced (without keys)."""
    return _walk(change_events(customer_feed, address_feed)).drop("customer_key")


def continued_versions(customer_feed: DataFrame, address_feed: DataFrame, new_customers: DataFrame,
                       new_addresses: DataFrame, stored: DataFrame, first_day: dt.date,
                       run_day: dt.date | None = None) -> DataFrame:
    """What new files change in a stored dimension: new versions, and stored ones that end.

    ``new_customers`` and ``new_addresses`` are the rows of the new files, which
    the feeds contain too.  Stored versions keep their ``customer_key``; new ones
    have none yet.  With ``run_day`` all changes happen on that day.
    """
    # An address may move, which touches its old owner too.
    moved = address_feed.join(broadcast_if_small(new_addresses.select("address_id").distinct()), "address_id", "left_semi")
    touched = broadcast_if_small(written(
        new_customers.select("customer_id").unionByName(moved.select("customer_id")).dropna().distinct(), "touched"))
    owned = address_feed.join(touched, "customer_id", "left_semi").select("address_id").distinct()
    events = change_events(customer_feed.join(touched, "customer_id", "left_semi"),
                           address_feed.join(owned, "address_id", "left_semi")).join(touched, "customer_id", "left_semi")
    current = stored.where("is_current").join(touched, "customer_id", "left_semi").select(
        "customer_id", F.lit("0001-01-01").cast("date").alias("day"), F.lit(_STORED).alias("kind"), "name", "email", "phone", "address",
        "start_date", "customer_key")
    found = _walk(events.unionByName(current, allowMissingColumns=True), first_day=first_day, run_day=run_day)
    return found.where("customer_key IS NULL OR end_date IS NOT NULL")
