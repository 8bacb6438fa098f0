"""Reading the shop's feeds.

Feeds are stored one Parquet dataset per feed below a folder.  Reading selects
the declared columns in declared order, so Spark prunes everything else at the
scan and every plan sees the same types whatever the file layout.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.schemas import FEEDS
from lapidary.session import ship_library


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed, with its declared column order and types."""
    schema = FEEDS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Feeds:
    """Lazy access to the feeds of one folder, optionally cut at a day.

    ``upto`` keeps only rows whose file arrived on or before that date, which is
    exactly what the store or warehouse has seen after that day's run.  The
    filter is on a bare column against a literal, so it reaches the Parquet
    scan as a pushed filter.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 upto=None, frames: dict[str, DataFrame] | None = None):
        ship_library(spark)
        self.spark = spark
        self.folder = folder
        self.upto = upto
        # Feed DataFrames are defined once (one file listing each) and shared
        # by every cut of these feeds.
        self._frames = frames if frames is not None else {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.folder, name)
        df = self._frames[name]
        if self.upto is not None and "feed_date" in df.columns:
            df = df.where(F.col("feed_date") <= F.lit(self.upto).cast("date"))
        return df

    def cut(self, upto) -> "Feeds":
        """The same feeds as seen at the end of day ``upto``."""
        f = Feeds(self.spark, self.folder, upto, self._frames)
        if self.upto is not None and upto is not None:
            a = _to_date(self.upto)
            b = _to_date(upto)
            f.upto = min(a, b)
        return f

    def on(self, days: list) -> dict[str, DataFrame]:
        """Each dated feed restricted to the files of exactly these days."""
        out = {}
        for name in FEEDS:
            df = self[name]
            if "feed_date" in df.columns:
                df = df.where(F.col("feed_date").isin(days))
            out[name] = df
        return out

    def between(self, first, last) -> dict[str, DataFrame]:
        """Each dated feed restricted to files from ``first`` to ``last``."""
        dates = F.lit(first).cast("date"), F.lit(last).cast("date")
        return {name: self[name].where(F.col("feed_date").between(*dates))
                if "feed_date" in self[name].columns else self[name] for name in FEEDS}

    def with_frames(self, **frames: DataFrame) -> "Feeds":
        return Feeds(self.spark, self.folder, self.upto, {**self._frames, **frames})


def _to_date(v):
    import datetime as _dt
    if isinstance(v, _dt.date):
        return v
    return _dt.date.fromisoformat(str(v))


def feed_days(feeds: Feeds, names: Iterable[str]) -> DataFrame:
    """Distinct feed dates over the given feeds (one column ``feed_date``)."""
    days = None
    for n in names:
        d = feeds[n].select("feed_date").distinct()
        days = d if days is None else days.unionByName(d)
    return days.distinct()
