"""Exact quantiles by rank, with bounded memory.

Values are counted first, so repeats shrink before anything is exchanged.  The
counts are dealt out by value range and kept as a table; the sizes of the ranges
tell in which one the value of a given rank lies, and only that range is sorted.
No task holds all values of a column, however many different ones there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.tables import stored


def number_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``(key, value, n)``: how often each value of the named columns occurs; missing ones are left out."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("key"), v.cast("double").alias("value")) for c, v in values.items()]))
    return df.select(cells.alias("c")).where("c.value is not null").groupBy("c.key", "c.value").agg(F.count("*").alias("n"))


def by_rank(counts: DataFrame) -> DataFrame:
    """``counts(key, value, n)`` as a table dealt out by ``(key, value)``; ``block`` numbers the ranges in that order."""
    return stored(counts.repartitionByRange("key", "value").withColumn("block", F.spark_partition_id()), "values-by-rank")


def exact_quantiles(ranked: DataFrame, probs, between: bool = True) -> DataFrame:
    """``(key, total, q)``: the quantiles ``probs`` of each key's values, weighted by ``n``.

    ``ranked`` comes from :func:`by_rank`.  A quantile lies linearly between the
    values of the two ranks around ``(total - 1) * p``; without ``between`` it is
    the smallest value that a share ``p`` of all does not exceed.  Keys may be null.
    """
    of_key = Window.partitionBy("key")
    spans = ranked.groupBy("key", "block").agg(F.sum("n").alias("size")).select(
        "key", "block", "size", (F.sum("size").over(of_key.orderBy("block")) - F.col("size")).alias("before"),
        F.sum("size").over(of_key).alias("total"))
    place = [(F.col("total") - 1) * F.lit(float(p)) if between
             else F.greatest(F.ceil(F.col("total") * F.lit(float(p))) - 1, F.lit(0)).cast("double") for p in probs]
    ranks = F.array_distinct(F.array(*[side(p).cast("long") for p in place for side in (F.floor, F.ceil)]))
    wanted = spans.withColumn("rank", F.explode(ranks)).where("rank >= before and rank < before + size")
    beside = wanted.select(F.struct("key").alias("of"), F.col("block").alias("in_block"), "total", "rank", "before")
    up_to = F.sum("n").over(Window.partitionBy("of", "rank").orderBy("value")) + F.col("before")
    found = ranked.join(beside, (F.struct("key") == F.col("of")) & (F.col("block") == F.col("in_block"))) \
        .withColumn("end", up_to).where("rank >= end - n and rank < end")
    at = found.groupBy("of").agg(F.first("total").alias("total"),
                                 F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def value_at(p: Column) -> Column:
        low, high = (F.element_at("at", side(p).cast("long")) for side in (F.floor, F.ceil))
        return F.when(F.floor(p) == F.ceil(p), low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    return at.select(F.col("of.key").alias("key"), "total", F.array(*[value_at(p) for p in place]).alias("q"))


def column_quantiles(df: DataFrame, values: dict[str, Column], probs) -> dict[str, list]:
    """Exact quantiles of several value columns; a column without values gives Nones."""
    found = {r["key"]: r["q"] for r in exact_quantiles(by_rank(number_counts(df, values)), probs).collect()} if values else {}
    return {c: found.get(c) or [None] * len(probs) for c in values}
