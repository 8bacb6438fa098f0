"""Loading feed files that arrive as plain text.

Every value is converted to its column's declared type.  A value that doesn't
convert is listed with its file, row and column, and refuses its whole file: a
file is loaded completely or not at all.  A refused file may be sent again;
files that are loaded are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapidary.plans.operational import Staging
from lapidary.plans.store import TableStore
from lapidary.schemas import FEED_ID, FEEDS, WIDE_MONEY
from lapidary.sources.csv import converted, read_feed_text

LAYER = "text feeds"
MONEY_COLUMN = {"product_feed": "price", "order_feed": "total_cost", "order_line_feed": "price"}
FILES = "feed string, feed_date date, rows_read long, bad_values long, accepted boolean, money_total decimal(38,2)"


def convert_rows(text: DataFrame, feed: str) -> DataFrame:
    """Typed rows with ``file_date`` and ``bad``, the columns and texts of values that don't convert."""
    fields = FEEDS[feed].fields
    bad = [F.when(F.col(f.name).isNotNull() & converted(F.col(f.name), f.dataType).isNull(),
                  F.struct(F.lit(f.name).alias("column"), F.col(f.name).alias("value"))) for f in fields]
    return text.select("file_date", F.col(FEED_ID[feed]).alias("row_id"), F.array_compact(F.array(*bad)).alias("bad"),
                       *(converted(F.col(f.name), f.dataType).alias(f.name) for f in fields))


def load_text_feed(store: TableStore, feed: str, folder: str) -> DataFrame:
    """Append the accepted files of a folder to the typed table ``feed``; returns one row per file."""
    schema = store.spark.createDataFrame([], FILES).schema
    text = read_feed_text(store.spark, folder, FEEDS[feed])
    loaded = store.read(LAYER, "_files", schema)
    if loaded is not None:
        done = loaded.where((F.col("feed") == feed) & F.col("accepted")).select(F.col("feed_date").alias("file_date"))
        text = text.join(F.broadcast(done.distinct()), "file_date", "left_anti")

    run, staging = store.new_run_id(), Staging()
    rows = staging.keep(convert_rows(text, feed))
    good = F.col("bad_values") == 0
    files = rows.groupBy(F.col("file_date").alias("feed_date")).agg(
        F.count("*").alias("rows_read"), F.sum(F.size("bad")).alias("bad_values"),
        F.sum(F.col(MONEY_COLUMN[feed]).cast(WIDE_MONEY)).cast(WIDE_MONEY).alias("money"))
    files = store.write(LAYER, "_files", run, files.select(
        F.lit(feed).alias("feed"), "feed_date", "rows_read", "bad_values", good.alias("accepted"),
        F.when(good, F.col("money")).alias("money_total")))
    # One row per file: bounded by the calendar.
    accepted = F.broadcast(files.where("accepted").select(F.col("feed_date").alias("file_date")))
    store.write(LAYER, feed, run, rows.join(accepted, "file_date", "left_semi").select(FEEDS[feed].names))
    store.write(LAYER, "_bad_values", run, rows.select(F.lit(feed).alias("feed"), "file_date", "row_id", F.inline("bad")))
    store.commit(LAYER, run)
    staging.release()
    return files
