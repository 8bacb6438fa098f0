"""A folder of Parquet tables that loads append to, one committed run at a time.

Layout below ``root``::

    <layer>/<table>/run=<run id>/part-*.parquet
    _progress/                       one row per committed run and day

A run writes each table's new rows into its own ``run=`` folder and, when every
table is written, appends its days to ``_progress``.  Readers take only runs
listed there, so a run that stopped half way is invisible and a restart
simply processes its days again under a new run id.  Append tables are the
union of their committed runs; snapshot tables (rewritten whole, such as a
type 2 dimension whose versions get closed) are their latest committed run.
Nothing is ever overwritten in place.

Dropping a layer works the same way: a mark in ``_progress`` hides every run
before it, so the layer starts again empty and its days count as not loaded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROGRESS_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("run", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("committed_at", T.TimestampNTZType())])


_DROPPED = "dropped "  # stands before the name of a layer in _progress


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[str, list[tuple[str, str, str]]] = {}

    # ---- progress -------------------------------------------------------------
    def _progress(self) -> DataFrame:
        path = f"{self.root}/_progress"
        try:
            return self.spark.read.schema(PROGRESS_SCHEMA).parquet(path)
        except Exception as exc:  # a store that has never committed a run
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], PROGRESS_SCHEMA)
            raise

    def _layer_progress(self, layer: str) -> DataFrame:
        """Committed runs and days of a layer since it was last dropped."""
        progress = self._progress()
        dropped = progress.where(F.col("layer") == f"{_DROPPED}{layer}").agg(F.max("run")).first()[0]
        rows = progress.where(F.col("layer") == layer)
        return rows if dropped is None else rows.where(F.col("run") > dropped)

    def committed_runs(self, layer: str) -> list[str]:
        return sorted(r[0] for r in self._layer_progress(layer).select("run").distinct().collect())

    def done_days(self, layer: str) -> DataFrame:
        return (self._layer_progress(layer).where(F.col("day").isNotNull())
                .select(F.col("day").alias("feed_date")).distinct())

    def recreate(self, layer: str, tables: dict[str, T.StructType]) -> None:
        """Drop everything in a layer and create the given tables, empty and typed."""
        self.commit(f"{_DROPPED}{layer}", self.new_run_id())
        run = self.new_run_id()
        for table, schema in tables.items():
            self.write(layer, table, run, self.spark.createDataFrame([], schema))
        self.commit(layer, run)

    def new_run_id(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def commit(self, layer: str, run: str, days: DataFrame | None = None) -> None:
        """Record a run as committed, with the feed days it covered (if any)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if days is None:
            days = self.spark.createDataFrame([(None,)], "feed_date date")
        written = self._pending.pop(run, [])
        if written:
            # An empty result leaves no data files, so the writes themselves are
            # recorded: the latest snapshot of a table may legitimately be empty.
            (self.spark.createDataFrame(written, "layer string, tbl string, run string")
                 .coalesce(1).write.mode("append").parquet(f"{self.root}/_writes"))
        (days.select(F.lit(layer).alias("layer"), F.lit(run).alias("run"),
                     F.col("feed_date").alias("day"),
                     F.lit(now).cast("timestamp_ntz").alias("committed_at"))
             .coalesce(1).write.mode("append").parquet(f"{self.root}/_progress"))

    # ---- tables ------------------------------------------------------------------
    def write(self, layer: str, table: str, run: str, df: DataFrame) -> DataFrame:
        """Write a run's rows of a table; returns them as written, for the run's later steps."""
        path = f"{self.root}/{layer}/{table}/run={run}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        self._pending.setdefault(run, []).append((layer, table, run))
        return self.spark.read.schema(df.schema).parquet(path)

    def _latest_write(self, layer: str, table: str, runs: list[str]) -> str | None:
        try:
            w = self.spark.read.parquet(f"{self.root}/_writes")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        rows = (w.where((F.col("layer") == layer) & (F.col("tbl") == table)
                        & F.col("run").isin(runs)).agg(F.max("run")).first())
        return rows[0] if rows else None

    def read(self, layer: str, table: str, schema: T.StructType,
             snapshot: bool = False, with_run: bool = False) -> DataFrame | None:
        """Committed rows of a table, or None if no run has written it.

        ``with_run`` adds the column ``run``, the run that wrote the row.
        """
        runs = self.committed_runs(layer)
        if not runs:
            return None
        full = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        try:
            df = self.spark.read.schema(full).parquet(f"{self.root}/{layer}/{table}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        if snapshot:
            latest = self._latest_write(layer, table, runs)
            if latest is None:
                return None
            return df.where(F.col("run") == latest).drop("run")
        df = df.where(F.col("run").isin(runs))
        return df if with_run else df.drop("run")
