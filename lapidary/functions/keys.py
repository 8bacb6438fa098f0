"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` moves every row into one task.  Instead the rows are
range-partitioned on the ordering, sorted within partitions, and numbered
locally; the per-partition counts (one small row per partition) become
offsets.  The partition assignment depends on sampled range bounds, so the
numbered rows are written before the counts are taken: both reads see the
same partitions and the keys are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapidary.session import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_key(df: DataFrame, order: list[str | Column], key: str,
              start: int | Column = 0) -> DataFrame:
    """Add ``key`` = start + 1, 2, ... in the order of ``order``.

    ``order`` must be a total order (ties get an arbitrary but fixed order).
    ``start`` is the largest key already taken, so appends continue a table.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    start_col = start if isinstance(start, Column) else F.lit(start)
    ranged = written(df.repartitionByRange(*cols)
                       .sortWithinPartitions(*cols)
                       .withColumn("_kp", F.spark_partition_id())
                       .withColumn("_km", F.monotonically_increasing_id()), "keys")
    counts = ranged.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"))
    # One row per partition: the running total is tiny and bounded by the
    # partition count, so an unpartitioned window over it is fine.
    offsets = counts.withColumn(
        "_ko", F.coalesce(F.sum("_kn").over(
            Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_km") - F.shiftleft(F.col("_kp").cast("long"), _LOCAL_BITS)
    return (ranged.join(F.broadcast(offsets.select("_kp", "_ko")), "_kp")
                  .withColumn(key, (start_col + F.col("_ko") + local + 1).cast("long"))
                  .drop("_kp", "_km", "_ko"))


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest key of an existing table (0 when empty or absent)."""
    if df is None:
        return 0
    v = df.agg(F.max(key)).first()[0]
    return int(v or 0)
