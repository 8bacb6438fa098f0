"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; only the Unicode keys (NFC form and full case folding, which
Spark has no built-in for) go through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses the store uses, in their canonical spelling.
ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled", "Returned"]


def line_amount(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """quantity x unit price, exact decimal; NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(10,0)") * p


def wide_money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def status_key(c: str | Column = "order_status") -> Column:
    """Status trimmed and lower-cased, for case-insensitive tests."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def is_cancelled(c: str | Column = "order_status") -> Column:
    """True when the status, trimmed and ignoring case, is Cancelled; NULL is not."""
    return F.coalesce(status_key(c) == F.lit("cancelled"), F.lit(False))


def is_cancelled_or_returned(c: str | Column = "order_status") -> Column:
    return F.coalesce(status_key(c).isin("cancelled", "returned"), F.lit(False))


def normalised_status(c: str | Column = "order_status") -> Column:
    """Pending/Shipped/Delivered/Cancelled/Returned, else 'Unknown'."""
    k = status_key(c)
    expr = F.lit("Unknown")
    for s in reversed(ORDER_STATUSES):
        expr = F.when(k == F.lit(s.lower()), F.lit(s)).otherwise(expr)
    return expr


def pg_concat(*cols: Column, sep: str = ", ") -> Column:
    """Join texts with ``sep`` treating NULL as empty text (never NULL itself)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat(*parts)


def collapse_blanks(c: Column) -> Column:
    """Trim white space and make inner runs of it one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def lower_key(c: str | Column) -> Column:
    """Lower-cased, without outer white space (the key used for emails)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def digits_only(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"[^0-9]", "")


def _fold(s: str | None, nfc: bool) -> str | None:
    if s is None:
        return None
    if nfc:
        s = unicodedata.normalize("NFC", s)
    s = " ".join(s.split())
    return s.casefold()


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _fold(v, True), na_action="ignore")


def fold_key(c: str | Column, nfc: bool = False) -> Column:
    """Trim, collapse inner white space and apply Unicode case folding.

    With ``nfc`` the text is first brought to composed normal form, so that a
    name typed with combining accents meets its precomposed spelling.
    """
    col = F.col(c) if isinstance(c, str) else c
    return (_fold_nfc_udf if nfc else _fold_udf)(col)


def month_start(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")
