"""Day-by-day simulations of the loads, written plainly in pandas.

They apply each feed day in order exactly as the rules are stated, one row at
a time, and serve as the brute-force reference for the declarative Spark
plans that handle all days at once.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT or v is pd.NA


def load_feeds(folder: str) -> dict[str, pd.DataFrame]:
    out = {}
    for t in ["customer_feed", "address_feed", "product_feed", "order_feed", "order_line_feed",
              "product_likes"]:
        df = pd.read_parquet(os.path.join(folder, f"{t}.parquet"))
        out[t] = df.astype(object).where(df.notna(), None)
    return out


def _rows(df: pd.DataFrame, day) -> list[dict]:
    return [r for r in df.to_dict("records") if r["feed_date"] == day]


def simulate_operational(f: dict[str, pd.DataFrame], late=lambda day: False):
    """Days for which ``late`` holds load after all others."""
    days = sorted(set().union(*[set(f[t]["feed_date"]) for t in
                                ["customer_feed", "address_feed", "product_feed", "order_feed",
                                 "order_line_feed"]]), key=lambda day: (late(day), day))
    tables = {t: [] for t in ["customers", "categories", "products", "addresses", "orders",
                              "order_details"]}
    emails, cat_ids, prod_pairs = set(), {}, set()
    cust_ids, addr_ids, order_ids, prod_ids = set(), set(), set(), set()
    addr_pairs, order_pairs, line_pairs = set(), set(), set()
    by_day = {t: {} for t in f}
    for t, df in f.items():
        if "feed_date" in df:
            for r in df.to_dict("records"):
                by_day[t].setdefault(r["feed_date"], []).append(r)
    stats = []

    def stat(d, table, read, inserted, rejected):
        if read or table == "categories" and by_day["product_feed"].get(d):
            stats.append((d, table, read, inserted, rejected, read - inserted - rejected))

    for d in days:
        before = {t: len(v) for t, v in tables.items()}
        rejected = {t: 0 for t in tables}
        # customers
        rows = by_day["customer_feed"].get(d, [])
        valid = [r for r in rows if not any(_isnull(r[c]) for c in ("full_name", "email", "password"))]
        new = [r for r in valid if r["email"] not in emails]
        seen = {}
        for r in new:
            seen[r["email"]] = seen.get(r["email"], 0) + 1
        rejected["customers"] = len(rows) - len(valid)
        if any(v > 1 for v in seen.values()):
            rejected["customers"] = len(rows)
        else:
            for r in new:
                tables["customers"].append((r["customer_id"], r["full_name"], r["email"], r["password"],
                                            r["phone"], r["created_at"], d))
                emails.add(r["email"])
                cust_ids.add(r["customer_id"])
        # categories
        prows = by_day["product_feed"].get(d, [])
        names = sorted({r["category_name"] for r in prows if not _isnull(r["category_name"])})
        for n in names:
            if n not in cat_ids:
                cat_ids[n] = len(cat_ids) + 1
                tables["categories"].append((cat_ids[n], n, None, d))
        # products
        new_pairs = set()
        for r in prows:
            if any(_isnull(r[c]) for c in ("name", "price", "category_name")):
                rejected["products"] += 1
                continue
            key = (r["name"], r["category_name"])
            if key in prod_pairs:
                continue
            new_pairs.add(key)
            tables["products"].append((r["product_id"], r["name"], r["description"], r["price"],
                                       cat_ids[r["category_name"]], r["category_name"],
                                       r["availability_status"], r["material"], r["brand"], d))
            prod_ids.add(r["product_id"])
        prod_pairs |= new_pairs
        # addresses
        new_pairs = set()
        for r in by_day["address_feed"].get(d, []):
            if any(_isnull(r[c]) for c in ("address_line1", "city", "state", "country")):
                rejected["addresses"] += 1
                continue
            if not _isnull(r["customer_id"]) and r["customer_id"] not in cust_ids:
                rejected["addresses"] += 1
                continue
            if not _isnull(r["customer_id"]):
                key = (r["customer_id"], r["address_line1"])
                if key in addr_pairs:
                    continue
                new_pairs.add(key)
            tables["addresses"].append((r["address_id"], r["customer_id"], r["address_line1"],
                                        r["address_line2"], r["city"], r["state"], r["country"],
                                        r["is_default"], d))
            addr_ids.add(r["address_id"])
        addr_pairs |= new_pairs
        # orders
        new_pairs = set()
        for r in by_day["order_feed"].get(d, []):
            if _isnull(r["total_cost"]) or _isnull(r["payment_method"]) or (
                    not _isnull(r["customer_id"]) and r["customer_id"] not in cust_ids) or (
                    not _isnull(r["address_id"]) and r["address_id"] not in addr_ids):
                rejected["orders"] += 1
                continue
            if not _isnull(r["customer_id"]) and not _isnull(r["created_at"]):
                key = (r["customer_id"], r["created_at"])
                if key in order_pairs:
                    continue
                new_pairs.add(key)
            tables["orders"].append((r["order_id"], r["customer_id"], r["address_id"], r["total_cost"],
                                     r["order_status"], r["payment_method"], r["created_at"], d))
            order_ids.add(r["order_id"])
        order_pairs |= new_pairs
        # order lines
        new_pairs = set()
        for r in by_day["order_line_feed"].get(d, []):
            if _isnull(r["quantity"]) or _isnull(r["price"]) or r["order_id"] not in order_ids \
                    or r["product_id"] not in prod_ids:
                rejected["order_details"] += 1
                continue
            key = (r["order_id"], r["product_id"])
            if key in line_pairs:
                continue
            new_pairs.add(key)
            tables["order_details"].append((r["line_id"], r["order_id"], r["product_id"], r["quantity"],
                                            r["price"], d))
        line_pairs |= new_pairs
        reads = {"customers": len(rows), "categories": len(names), "products": len(prows),
                 "addresses": len(by_day["address_feed"].get(d, [])),
                 "orders": len(by_day["order_feed"].get(d, [])),
                 "order_details": len(by_day["order_line_feed"].get(d, []))}
        for t in tables:
            stat(d, t, reads[t], len(tables[t]) - before[t], rejected[t])
    tables["_stats"] = stats
    return tables


def _latest(rows: list[dict], key: str, day) -> dict:
    out = {}
    for r in rows:
        if r["feed_date"] <= day:
            cur = out.get(r[key])
            if cur is None or r["feed_date"] > cur["feed_date"]:
                out[r[key]] = r
    return out


def simulate_dim_customer(f: dict[str, pd.DataFrame]) -> list[tuple]:
    cust = f["customer_feed"].to_dict("records")
    addr = f["address_feed"].to_dict("records")
    days = sorted(set(f["customer_feed"]["feed_date"]) | set(f["address_feed"]["feed_date"]))
    versions: list[dict] = []
    current: dict = {}

    def differs(a, b):
        return not _isnull(a) and not _isnull(b) and a != b

    for d in days:
        cs = _latest(cust, "customer_id", d)
        as_ = _latest(addr, "address_id", d)
        default = {}
        for aid in sorted(as_):
            a = as_[aid]
            if a["is_default"] is True and not _isnull(a["customer_id"]) \
                    and a["customer_id"] not in default:
                default[a["customer_id"]] = ", ".join(
                    "" if _isnull(a[c]) else a[c]
                    for c in ("address_line1", "city", "state", "country"))
        for cid, c in cs.items():
            snap = {"name": c["full_name"], "email": c["email"], "phone": c["phone"],
                    "address": default.get(cid)}
            v = current.get(cid)
            if v is None or any(differs(snap[k], v[k]) for k in snap):
                if v is not None:
                    v["end_date"] = d - dt.timedelta(days=1)
                    v["is_current"] = False
                nv = {"customer_id": cid, **snap, "start_date": d, "end_date": None,
                      "is_current": True}
                versions.append(nv)
                current[cid] = nv
    versions.sort(key=lambda v: (v["start_date"], v["customer_id"]))
    return [(i + 1, v["customer_id"], v["name"], v["email"], v["phone"], v["address"],
             v["start_date"], v["end_date"], v["is_current"]) for i, v in enumerate(versions)]


def simulate_facts(f: dict[str, pd.DataFrame], dim_customer: list[tuple]):
    """Sales and shipping facts as daily loads fix them, from plain loops."""
    orders = f["order_feed"].to_dict("records")
    first: dict = {}
    for r in orders:
        cur = first.get(r["order_id"])
        if cur is None or r["feed_date"] < cur["feed_date"]:
            first[r["order_id"]] = r
    # date dimension: keyed by (earliest feed_date carrying the date, date)
    date_first: dict = {}
    for r in orders:
        if not _isnull(r["created_at"]):
            d = r["created_at"].date()
            date_first[d] = min(date_first.get(d, r["feed_date"]), r["feed_date"])
    time_key = {d: i + 1 for i, d in enumerate(sorted(date_first, key=lambda d: (date_first[d], d)))}
    place_first: dict = {}
    for r in f["address_feed"].to_dict("records"):
        k = (r["city"], r["state"], r["country"])
        place_first[k] = min(place_first.get(k, r["feed_date"]), r["feed_date"])
    loc_key = {k: i + 1 for i, k in enumerate(sorted(
        place_first, key=lambda k: (place_first[k],) + tuple("" if v is None else v for v in k)))}
    lines: dict = {}
    for r in f["order_line_feed"].to_dict("records"):
        lines.setdefault(r["order_id"], {})[r["line_id"]] = r
    addr_rows: dict = {}
    for r in f["address_feed"].to_dict("records"):
        addr_rows.setdefault(r["address_id"], []).append(r)
    versions: dict = {}
    for v in dim_customer:
        versions.setdefault(v[1], []).append(v)

    def ckey(cid, d):
        for v in versions.get(cid, []):
            if v[6] <= d and (v[7] is None or v[7] >= d):
                return v[0]
        return None

    sales, ship = [], []
    for oid, o in first.items():
        d = o["feed_date"]
        ls = sorted((l for l in lines.get(oid, {}).values() if l["feed_date"] <= d),
                    key=lambda l: l["line_id"])
        q = [int(l["quantity"]) for l in ls if not _isnull(l["quantity"])]
        amt = [int(l["quantity"]) * l["price"] for l in ls
               if not _isnull(l["quantity"]) and not _isnull(l["price"])]
        tk = None if _isnull(o["created_at"]) else time_key[o["created_at"].date()]
        ck = None if _isnull(o["customer_id"]) else ckey(o["customer_id"], d)
        sales.append((oid, ck, [int(l["product_id"]) for l in ls] or [None], tk,
                      sum(q) if q else None, sum(amt) if amt else None))
        loc = None
        if not _isnull(o["address_id"]):
            cands = [a for a in addr_rows.get(o["address_id"], []) if a["feed_date"] <= d]
            if cands:
                a = max(cands, key=lambda a: a["feed_date"])
                loc = loc_key.get((a["city"], a["state"], a["country"]))
        status = o["order_status"] if o["order_status"] in ("Delivered", "Cancelled") else "Shipped"
        ship.append([d, oid, ck, loc, tk, status, 0, None if _isnull(o["created_at"])
                     else o["created_at"].date()])
    ship.sort(key=lambda r: (r[0], r[1]))
    shipping = [(i + 1, *r[1:]) for i, r in enumerate(ship)]
    return sales, shipping
