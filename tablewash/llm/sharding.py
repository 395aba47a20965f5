"""Deal rows into shards that all have the corpus's mixture of sources.

Every source is shuffled by a seeded key and its rows ranked; a row's place is
its rank as a fraction of its source.  Sorted by place, all sources interleave
in proportion, so equal cuts of that order are alike.  Ranks and places come
from counts of key ranges, so that no source is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.mixing import keyed

#: Stretches of the interleaved order that are sorted on their own.
STRETCHES = 4096


def sharded(rows: DataFrame, shards: int = 24, seed: int = 29, version: Column | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps) to rows with ``doc_id`` and ``source``.

    Shards differ by one row at most, and each holds every source in
    proportion.  Null sources form one source.  Repeated rows are dealt like
    others; with fewer rows than shards some shards stay empty.  ``version``
    tells different rows with the same id apart, so that a task that runs again
    deals them alike.
    """
    rows = keyed(rows, seed).withColumn("version", F.lit(0) if version is None else version)
    total = rows.count()
    ranges = rows.groupBy("stratum", "range").agg(F.count("*").alias("n"))
    of_source = Window.partitionBy("stratum")
    earlier = of_source.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("stratum", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                           F.sum("n").over(of_source).alias("source_rows"))
    in_range = Window.partitionBy("stratum", "range").orderBy("key", "doc_id", "version")
    placed = (rows.join(ranges, ["stratum", "range"])
              .withColumn("place", (F.col("start") + F.row_number().over(in_range) - 0.5) / F.col("source_rows"))
              .drop("start", "source_rows").withColumn("stretch", F.floor(F.col("place") * STRETCHES)))
    stretches = placed.groupBy("stretch").agg(F.count("*").alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(Window.partitionBy().orderBy("stretch").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    in_stretch = Window.partitionBy("stretch").orderBy("place", "stratum", "key", "doc_id", "version")
    return (placed.join(stretches, "stretch")
            .withColumn("position", F.col("first") + F.row_number().over(in_stretch) - 1)
            .withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.col("position") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .drop("stratum", "key", "version", "range", "place", "stretch", "first", "position"))
