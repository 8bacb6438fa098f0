"""Exact global ranks without a single-partition window.

"How many rows have a smaller value" needs one global order.  An unpartitioned
window would move every row into one task, so the rows are first counted per
distinct value.  The distinct values are cut into ranges, and the count of
smaller rows is the running total inside a value's range plus the totals of
the earlier ranges.  Rows then look their value up, so a value that very many
rows share costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapidary.session import checkpoint_root


def count_smaller(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``col`` is smaller.

    NULLs are not counted and get NULL.
    """
    checkpoint_root(df.sparkSession)
    # The bounds of the ranges are sampled; the checkpoint fixes them for both reads.
    values = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .repartitionByRange("_v").withColumn("_p", F.spark_partition_id()).checkpoint())
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the ordered window is bounded by the partition count.
    offsets = values.groupBy("_p").agg(F.sum("_n").alias("_n")).select(
        "_p", F.coalesce(F.sum("_n").over(earlier.orderBy("_p")), F.lit(0)).alias("_off"))
    inside = F.coalesce(F.sum("_n").over(earlier.partitionBy("_p").orderBy("_v")), F.lit(0))
    smaller = (values.withColumn("_in", inside).join(F.broadcast(offsets), "_p")
                     .select("_v", (F.col("_off") + F.col("_in")).cast("long").alias(out)))
    return df.join(smaller, F.col(col) == F.col("_v"), "left").drop("_v")
