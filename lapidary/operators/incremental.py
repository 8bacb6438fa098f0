"""Insert-if-new: the loads' rule for which feed rows enter a table.

The store applies its daily files in date order and inserts a row only when no
row inserted from an earlier file has the same match key.  Processing many
days at once gives the same result declaratively: among the valid rows of the
batch, a key's rows insert on the first day the key occurs, and only if the
key is not in the table already.  Repeats of a new key within that first file
all insert.  A NULL in any key part never matches, so such rows always insert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_day_inserts(valid: DataFrame, key: Sequence[str],
                      existing_keys: DataFrame | None = None,
                      day_col: str = "feed_date") -> DataFrame:
    """Rows of ``valid`` that the day-by-day load would insert."""
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    keyed = valid.where(~any_null)
    if existing_keys is not None:
        known = existing_keys.select(*key).where(~any_null).distinct()
        keyed = keyed.join(known, key, "left_anti")
    w = Window.partitionBy(*key)
    keyed = (keyed.withColumn("_first", F.min(day_col).over(w))
                  .where(F.col(day_col) == F.col("_first")).drop("_first"))
    return keyed.unionByName(valid.where(any_null))


def rejected_duplicate_files(valid: DataFrame, key: Sequence[str],
                             existing_keys: DataFrame | None = None,
                             day_col: str = "feed_date") -> DataFrame:
    """Files that hold one new key twice and are therefore rejected whole.

    Whether a key is new on a day depends on whether an earlier file holding it
    was itself rejected.  Only (file, key) pairs that repeat within a file take
    part, which is a small set; the fixpoint below grows the rejected set in
    date order until it is stable.  Each step is a Spark job over that set.
    """
    key = list(key)
    spark = valid.sparkSession
    dup = (valid.groupBy(day_col, *key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))
    if existing_keys is not None:
        dup = dup.join(existing_keys.select(*key).distinct(), key, "left_anti")
    empty = spark.createDataFrame([], f"{day_col} date")
    if dup.isEmpty():
        return empty
    dup = dup.cache()
    occ = valid.select(*key, F.col(day_col).alias("_prior")).distinct()
    cond = F.col("_prior") < F.col(day_col)
    for k in key:
        cond = cond & (dup[k] == occ[k])
    prior = (dup.join(occ, cond, "left").select(dup[day_col], *[dup[k] for k in key], "_prior")
                .cache())
    rejected: set = set()
    while True:
        r = spark.createDataFrame([(d,) for d in sorted(rejected)], "_prior date") \
                 .withColumn("_in", F.lit(True))
        judged = (prior.join(r, "_prior", "left")
                       .withColumn("_ok", F.col("_prior").isNull() | F.coalesce("_in", F.lit(False)))
                       .groupBy(day_col, *key).agg(F.min(F.col("_ok").cast("int")).alias("_all")))
        now = {row[0] for row in judged.where(F.col("_all") == 1).select(day_col).distinct().collect()}
        if now == rejected:
            break
        rejected = now
    dup.unpersist()
    prior.unpersist()
    return spark.createDataFrame([(d,) for d in sorted(rejected)], f"{day_col} date")


def flag_first_day_inserts(checked: DataFrame, key: Sequence[str], valid: str,
                           existing_keys: DataFrame | None = None,
                           day_col: str = "feed_date", flag: str = "_insert") -> DataFrame:
    """``first_day_inserts`` as a boolean column on all rows of a checked batch.

    Rows failing ``valid`` never insert and do not count as an earlier
    occurrence of their key.  Keeping every row (with the flag) lets the load
    derive inserts, rejects and skips from one cached frame.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    df = checked
    known = F.lit(False)
    if existing_keys is not None:
        ek = (existing_keys.select(*key).where(~any_null).distinct()
              .withColumn("_known", F.lit(True)))
        df = df.join(ek, key, "left")
        known = F.coalesce(F.col("_known"), F.lit(False))
    first = F.min(F.when(F.col(valid), F.col(day_col))).over(Window.partitionBy(*key))
    keyed_ok = ~known & (F.col(day_col) == first)
    out = df.withColumn(flag, F.col(valid) & (any_null | keyed_ok))
    return out.drop("_known") if existing_keys is not None else out
