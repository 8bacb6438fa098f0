"""Exports: feed files round trip and the partitioned fact export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.schemas import DATED_FEEDS, FEEDS
from lapidary.sources.csv import read_feed_csv, write_feed_csv


# Rows of one partition that one task writes.
ROWS_PER_FILE = 5_000_000


def differing_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often, with how often more ``a`` holds them (``_more``).

    Both sides are shuffled once, whichever side has the surplus.
    """
    both = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("_n").alias("_more")).where("_more <> 0")


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows the same number of times (NULLs included)."""
    return differing_rows(a, b).isEmpty()


def feed_csv_roundtrip(feeds, scratch: str) -> DataFrame:
    """Write each dated feed as CSV below ``scratch``, read it back, compare."""
    spark = feeds.spark
    rows = []
    for name in DATED_FEEDS:
        src = feeds[name]
        path = f"{scratch}/{name}"
        write_feed_csv(src, path)
        back = read_feed_csv(spark, path, FEEDS[name])
        rows.append((name, src.count(), back.count(), multiset_equal(src, back)))
    return spark.createDataFrame(rows, "feed string, rows_written bigint, rows_read bigint, "
                                       "same boolean")


def _fingerprints(df: DataFrame, part_cols: list[str]) -> DataFrame:
    """Per partition: row count and an order-insensitive hash of its rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns if c not in part_cols])
    return df.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.sum(h.cast("decimal(38,0)")).alias("fingerprint"))


def export_partitioned(df: DataFrame, path: str, part_cols: list[str],
                       run: str) -> DataFrame:
    """Write ``df`` partitioned by ``part_cols``, replacing only changed partitions.

    Each partition's fingerprint is compared with the manifest of the last
    export (kept below ``<path>/_manifests/run=<run>``, hidden from readers); only
    partitions that differ are written, with dynamic partition overwrite, so
    untouched partitions keep their files.  Large partitions are written by
    several tasks.  Spark's commit
    protocol stages the files and moves each partition in at job commit, so
    readers never see half a partition; the manifest is written afterwards.
    Returns the new manifest (partition, row_count, fingerprint).
    """
    spark = df.sparkSession
    new = _fingerprints(df, part_cols).persist()
    old = _last_manifest(spark, path)
    if old is None:
        changed = new.select(*part_cols, "row_count")
    else:
        j = new.alias("n").join(old.alias("o"), [new[c].eqNullSafe(old[c]) for c in part_cols],
                                "left")
        changed = j.where(F.col("o.fingerprint").isNull()
                          | (F.col("o.fingerprint") != F.col("n.fingerprint"))
                          | (F.col("o.row_count") != F.col("n.row_count"))).select(
            *[F.col(f"n.{c}").alias(c) for c in [*part_cols, "row_count"]])
    keys = [F.col(c) for c in part_cols]
    changed = changed.toDF(*[f"_{c}" for c in part_cols], "_rows")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in part_cols])
    spread = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / ROWS_PER_FILE))
    to_write = df.join(F.broadcast(changed), cond).select(*df.columns, spread.alias("_file"))
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        to_write.repartition(*keys, "_file").drop("_file").write.mode("overwrite").partitionBy(*part_cols).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    new.write.mode("errorifexists").parquet(f"{path}/_manifests/run={run}")
    return new


def _last_manifest(spark, path: str):
    try:
        m = spark.read.parquet(f"{path}/_manifests")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    runs = [r[0] for r in m.select("run").distinct().collect()]
    if not runs:
        return None
    return m.where(F.col("run") == max(runs)).drop("run")


def export_warehouse_partitioned(feeds, path: str, run: str, warehouse=None) -> DataFrame:
    """Write sales and shipping facts partitioned by order year and month."""
    from lapidary.plans.warehouse import build_warehouse_tables
    wh = warehouse or build_warehouse_tables(feeds)
    t = wh.tables["dim_time"].select("time_key", "year", "month")
    sales = (wh.clean("fact_sales").join(F.broadcast(t), "time_key", "left")
             .select(*wh.clean("fact_sales").columns,
                     F.col("year").cast("int").alias("year"),
                     F.col("month").cast("int").alias("month")))
    ship = wh.clean("fact_shipping").withColumn("year", F.year("shipping_date").cast("int")) \
        .withColumn("month", F.month("shipping_date").cast("int"))
    out = None
    for name, df in (("fact_sales", sales), ("fact_shipping", ship)):
        m = export_partitioned(df, f"{path}/{name}", ["year", "month"], run)
        part = m.select(F.lit(name).alias("fact"), "year", "month", "row_count")
        out = part if out is None else out.unionByName(part)
    return out
