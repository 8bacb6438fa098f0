"""Reading the operational tables from a relational database over JDBC.

Tables are discovered from the database's catalog and read in parallel
ranges of their id column, one range per Spark partition.  Connection
details and credentials always come from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.schemas import FEED_ID, FEEDS

# Catalog queries that list the tables of one schema.
CATALOG_QUERIES = {
    "postgresql": ("SELECT table_name FROM information_schema.tables "
                   "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"),
    "derby": ("SELECT t.tablename AS table_name FROM sys.systables t "
              "JOIN sys.sysschemas s ON t.schemaid = s.schemaid "
              "WHERE s.schemaname = '{schema}' AND t.tabletype = 'T'"),
}


def _dialect(url: str) -> str:
    return url.split(":")[1].lower()


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict) -> list[str]:
    """Names of the tables of ``schema``, from the database's own catalog."""
    query = CATALOG_QUERIES[_dialect(url)].format(schema=schema)
    df = spark.read.jdbc(url, f"({query}) catalog", properties=properties)
    # One row per table: a catalog listing, not data.
    return sorted(r[0] for r in df.collect())


def read_in_ranges(spark: SparkSession, url: str, table: str, id_col: str, properties: dict,
                   partitions: int = 16) -> DataFrame:
    """A table read in ``partitions`` parallel ranges of ``id_col``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
        properties=properties).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=id_col, lowerBound=int(bounds[0]),
                           upperBound=int(bounds[1]) + 1, numPartitions=partitions,
                           properties=properties)


def remote_snapshot_feeds(spark: SparkSession, url: str, schema: str, properties: dict,
                          as_of: dt.date, partitions: int = 16) -> dict[str, DataFrame]:
    """The feeds' snapshot tables of a database, as feeds of the single day ``as_of``.

    Tables are matched to feeds by name (case-insensitive); each is read in id
    ranges and given ``feed_date = as_of`` so the warehouse load treats the
    snapshot as one run day.
    """
    found = {t.lower(): t for t in list_tables(spark, url, schema, properties)}
    out = {}
    for name, sch in FEEDS.items():
        if name not in found:
            continue
        qualified = f"{schema}.{found[name]}"
        df = read_in_ranges(spark, url, qualified, FEED_ID[name], properties, partitions)
        df = df.toDF(*[c.lower() for c in df.columns])
        cols = []
        for f in sch.fields:
            if f.name == "feed_date":
                cols.append(F.lit(as_of).cast("date").alias("feed_date"))
            else:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        out[name] = df.select(cols)
    return out
