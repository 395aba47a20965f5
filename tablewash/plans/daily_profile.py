"""Column statistics kept per landing day, which add up to a profile of everything landed so far.

Each day leaves one small row per column: exact counts, a sketch of its
different values and a sketch of its numbers.  Sketches of several days merge
into that of all their rows, so a new day is added, and the whole development
shown, without reading earlier rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.schema import present_value

#: Sketch sizes: a standard error of 0.8 % of the distinct count, and of about 0.7 % in rank.
DISTINCT_SIZE, RANK_SIZE = 14, 400


def day_statistics(rows: DataFrame, time_col: str, columns, numbers: dict[str, Column]) -> DataFrame:
    """``(day, column, n_rows, n_missing, different, ranks)`` of the rows of each day.

    ``numbers`` gives the columns with a median and how to read their values.
    """
    none = F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("column"), present_value(rows, c).cast("string").alias("value"),
                      (numbers[c].cast("double") if c in numbers else none).alias("number")) for c in columns]
    return rows.select(F.to_date(time_col).alias("day"), F.explode(F.array(*cells)).alias("c")).groupBy("day", "c.column").agg(
        F.count("*").alias("n_rows"), (F.count("*") - F.count("c.value")).alias("n_missing"),
        F.hll_sketch_agg("c.value", DISTINCT_SIZE).alias("different"),
        F.kll_sketch_agg_double("c.number", RANK_SIZE).alias("ranks"), F.count("c.number").alias("n_numbers"))


def add_days(rows: DataFrame, path: str, time_col: str, columns, numbers: dict[str, Column]) -> None:
    """Save the statistics of newly landed rows beside those of earlier ones; rows of a day may come in parts."""
    day_statistics(rows, time_col, columns, numbers).write.mode("append").parquet(path)


def profile_by_day(spark: SparkSession, path: str) -> DataFrame:
    """``(day, column, n_rows, n_missing, n_distinct, median)`` of all rows landed up to the end of each day."""
    so_far = Window.partitionBy("column").orderBy("day")
    days = spark.read.parquet(path).groupBy("day", "column").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.sum("n_numbers").alias("n_numbers"),
        F.hll_union_agg("different").alias("different"), F.kll_merge_agg_double("ranks").alias("ranks"))
    grown = days.select("day", "column", *[F.sum(c).over(so_far).alias(c) for c in ("n_rows", "n_missing", "n_numbers")],
                        F.hll_sketch_estimate(F.hll_union_agg("different").over(so_far)).alias("n_distinct"),
                        F.kll_merge_agg_double("ranks").over(so_far).alias("ranks"))
    median = F.when(F.col("n_numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5)))
    return grown.select("day", "column", "n_rows", "n_missing", "n_distinct", median.alias("median"))
