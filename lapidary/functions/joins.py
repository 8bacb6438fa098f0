"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in bytes of its values as text, that may be shipped to every executor.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring that the side has at most ``max_bytes``.

    The measure is one sum per partition.  Larger sides are returned unhinted,
    so Spark falls back to a shuffled join (with AQE splitting skewed keys).
    """
    # Each value also costs a fixed-width slot of eight bytes.
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in df.columns]
    size = df.agg(F.sum(reduce(lambda a, b: a + b, widths))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
