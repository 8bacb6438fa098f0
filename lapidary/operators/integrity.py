"""Integrity checks as whole-table jobs.

The operational store declares NOT NULL columns, unique keys and foreign keys.
Instead of enforcing them row by row, each check is one scan or one join that
returns the offending rows, so a load can quarantine them or refuse to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def missing_reasons(columns: Sequence[str]) -> list[Column]:
    """One 'missing <col>' reason per NULL required column (NULL otherwise)."""
    return [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in columns]


def reasons_array(*reasons: Column) -> Column:
    """Collect reasons into an array, dropping the NULLs of passing tests."""
    return F.array_compact(F.array(*reasons))


def reference_loaded(child: DataFrame, fk: str, parent_first: DataFrame,
                     parent_id: str, day_col: str = "feed_date",
                     flag: str | None = None) -> DataFrame:
    """Flag rows whose non-NULL ``fk`` was not loaded on or before their day.

    ``parent_first`` holds one row per parent id with ``first_day``, the day it
    was first loaded.  A NULL reference always passes.  The result carries a
    boolean column ``flag`` (default ``<fk>_ok``).
    """
    flag = flag or f"{fk}_ok"
    p = parent_first.select(F.col(parent_id).alias("_pid"),
                            F.col("first_day").alias("_pday"))
    joined = child.join(p, child[fk] == p["_pid"], "left")
    ok = F.col(fk).isNull() | (F.col("_pday").isNotNull()
                               & (F.col("_pday") <= F.col(day_col)))
    return joined.withColumn(flag, ok).drop("_pid", "_pday")


def check_not_null(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Rows with a missing required value: (id, reason), one row per reason."""
    return (df.select(F.col(id_col).alias("row_id"),
                      F.explode(reasons_array(*missing_reasons(columns))).alias("reason")))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > 1))


def check_primary_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values that repeat or have a NULL part."""
    nulls = F.lit(False)
    for c in columns:
        nulls = nulls | F.col(c).isNull()
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | nulls)


def check_foreign_key(child: DataFrame, parent: DataFrame, fk: str | Sequence[str],
                      pk: str | Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row."""
    fks = [fk] if isinstance(fk, str) else list(fk)
    pks = fks if pk is None else ([pk] if isinstance(pk, str) else list(pk))
    keys = parent.select(*[F.col(p).alias(f) for p, f in zip(pks, fks)]).distinct()
    cond = F.lit(True)
    for f in fks:
        cond = cond & F.col(f).isNotNull()
    return child.where(cond).join(keys, fks, "left_anti")


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill columns the input omits; a column present with NULLs stays as is."""
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
