"""The shop's comma-separated feed files.

Layout: one header line; columns bound by position; timestamps as
month/day/year hour:minute with month, day and hour unpadded; dates as
year-month-day; booleans TRUE/FALSE; decimals with two places; NULL as an
empty unquoted field and the empty string as two double quotes; fields with
commas, quotes or line breaks quoted, inner quotes doubled.

Files are always read with the declared schema (never inferred) and in
FAILFAST mode, so a malformed field stops the load instead of vanishing.  Files
that may hold values of the wrong type are read as text instead, and
``converted`` turns each value into its declared type or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "M/d/yyyy H:mm"
DATE_FORMAT = "yyyy-MM-dd"
# A value no feed holds; only unquoted empty fields then read as NULL, while a
# quoted empty field reads as the empty string.
_NULL_SENTINEL = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def to_csv_text(df: DataFrame) -> DataFrame:
    """Render booleans as TRUE/FALSE; other types are rendered by the writer."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_feed_csv(df: DataFrame, path: str, *file_keys: str) -> None:
    """Write rows as feed files into a new folder: one file per partition, or per value of ``file_keys``."""
    rows = to_csv_text(df.repartition(*file_keys) if file_keys else df)
    (rows.write.mode("errorifexists").partitionBy(*file_keys)
        .options(**_COMMON, emptyValue='""').csv(path))


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read feed files by column position with the declared types."""
    return _read(spark, path, schema.names, [f.dataType for f in schema])


def read_feed_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read feed files with every value as text, and ``file_date`` from the name of the file's folder."""
    return _read(spark, path, schema.names, [T.StringType()] * len(schema), T.StructField("file_date", T.DateType()))


def _read(spark: SparkSession, path: str, names: list[str], types: list[T.DataType], *folders: T.StructField) -> DataFrame:
    positional = [T.StructField(f"_c{i}", kind, True) for i, kind in enumerate(types)]
    df = (spark.read.schema(T.StructType([*positional, *folders]))
          .options(**_COMMON, multiLine="true", mode="FAILFAST", nullValue=_NULL_SENTINEL,
                   enforceSchema="true")
          .csv(path))
    return df.toDF(*names, *(f.name for f in folders))


def converted(text: Column, kind: T.DataType) -> Column:
    """A value as its declared type, or NULL if it has no such value; decimals round half away from zero."""
    if isinstance(kind, T.TimestampNTZType):
        return F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).cast(kind)
    return text.try_cast(kind)
