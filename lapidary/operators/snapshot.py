"""Point-in-time views of the feeds.

A feed row is the state of one entity as of its file's day.  The store as it
stands on a day holds, per id, the row with the latest ``feed_date`` on or
before that day.  Rows with the same id and day are identical copies, so any
one of them may be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, ids: str | list[str], as_of=None,
                order_col: str = "feed_date", earliest: bool = False) -> DataFrame:
    """Per id, the row with the latest (or earliest) ``order_col``.

    Written as ``row_number() = 1`` so Spark plans a per-group limit before the
    shuffle and sorts only what survives it.
    """
    ids = [ids] if isinstance(ids, str) else list(ids)
    if as_of is not None:
        df = df.where(F.col(order_col) <= F.lit(as_of).cast("date"))
    o = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy(*ids).orderBy(o)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id (repeats of a line are identical copies)."""
    return lines.dropDuplicates(["line_id"])


def first_seen(df: DataFrame, ids: str | list[str], col: str = "feed_date",
               alias: str = "first_day") -> DataFrame:
    ids = [ids] if isinstance(ids, str) else list(ids)
    return df.groupBy(*ids).agg(F.min(col).alias(alias))
