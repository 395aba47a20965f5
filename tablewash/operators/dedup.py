"""Duplicate rows: removal, rates, re-delivered copies and rows shared across files.

Equality is SQL grouping equality: NULL equals NULL and NaN equals NaN.
Every operator here is a hash or sort aggregate keyed on the compared
columns with map-side partial aggregation, so even a group of copies that
holds a third of the table collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_duplicates_keep_first(df: DataFrame, compare, order_col: str) -> DataFrame:
    """One row per group of rows equal in ``compare``: the one with the smallest ``order_col``.

    Rows sharing ``order_col`` within a group must be identical (for landing
    ids they are re-delivered copies), so the choice is fixed.
    """
    compare = list(compare)
    rest = [c for c in df.columns if c not in compare and c != order_col]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("__first")
    kept = df.groupBy(*compare).agg(first)
    return kept.select(*[F.col(f"__first.{c}").alias(c) if c in rest or c == order_col else F.col(c)
                         for c in df.columns])


def duplicate_counts(df: DataFrame, compare) -> tuple[int, int]:
    """(rows, groups of equal rows) in one job."""
    groups = df.groupBy(*compare).agg(F.count(F.lit(1)).alias("__n"))
    row = groups.agg(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("g")).first()
    return row["n"] or 0, row["g"] or 0


def duplicate_rate(df: DataFrame, compare) -> DataFrame:
    """Rows, distinct groups, rows removed by de-duplication and their share."""
    n, g = duplicate_counts(df, compare)
    return df.sparkSession.createDataFrame(
        [(n, g, n - g, (n - g) / max(n, 1))],
        "n_rows bigint, n_distinct bigint, duplicates_removed bigint, duplicate_rate double")


def drop_identical_rows(df: DataFrame) -> DataFrame:
    """One copy of each row, comparing every column."""
    return df.dropDuplicates()


def rows_in_several_files(df: DataFrame, compare, order_col: str, file_col: str) -> DataFrame:
    """Groups of equal rows that come from at least two files.

    Two aggregations instead of a distinct count inside one: first per
    (values, file), then per values, so a hot group is reduced map-side twice.
    """
    compare = list(compare)
    per_file = (df.groupBy(*compare, file_col)
                .agg(F.count(F.lit(1)).alias("__n"), F.min(order_col).alias("__first")))
    groups = (per_file.groupBy(*compare)
              .agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
                   F.min(F.struct(F.col("__first"), F.col(file_col))).alias("__min")))
    return (groups.filter(F.col("n_files") >= 2)
            .select(F.col("__min.__first").alias("first_row_id"), F.col(f"__min.{file_col}").alias("first_file"),
                    F.col("n_rows").cast("bigint"), F.col("n_files").cast("bigint")))
