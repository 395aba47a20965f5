"""Mix sources to target weights, with exact budgets and no group in one task.

Rows get a hash-random key.  Each source is cut into ranges of that key; the
ranges' word counts, summed up in order, place every range in its source, and a
running sum inside a range places every row.  Each source is then read in key
order, again from its start if need be, until its budget of words is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs without white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the key that name its range: 4096 ranges for each source.
RANGE_BITS = 12
_KEY = ("key", "doc_id", "size")


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def keyed(rows: DataFrame, seed: int) -> DataFrame:
    """Add a key that looks random but depends on the row's id alone, the range it falls into, and the source's name.

    ``stratum`` names the source and is never null, so that one exchange serves joins and windows.
    """
    return rows.withColumn("stratum", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))) \
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id")) \
        .withColumn("range", F.shiftrightunsigned("key", 64 - RANGE_BITS))


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(stratum, source, source_size, target)`` from ``(stratum, source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    out ``share`` times all words; none gets over ``most`` times its own size,
    and what it leaves goes to the others by weight.  One row per source is all
    that meets here.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    # Filled up together, a source is full once the level reaches most * size / weight.
    by_level = everything.orderBy("level", F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
            .withColumn("cap", F.col("source_size") * float(most))
            .withColumn("level", F.col("cap") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * float(share))
            .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
            .withColumn("full", F.sum("cap").over(by_level) + F.col("level") * F.col("open") <= F.col("budget"))
            .withColumn("left", F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything),
                                                             F.lit(0.0)))
            .withColumn("sharing", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
            .select("stratum", "source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(
                F.least("cap", F.col("left") * F.col("weight") / F.col("sharing"))).alias("target")))


def mixed(rows: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows that have ``doc_id``, ``source`` and ``size``.

    ``taken`` is how many of its words the mix takes, repeats counted: whole
    passes over the source, one more for the rows that come first in key order,
    and part of the row at which the budget ends.  A source's ``taken`` add up
    to its target, rounded.  Rows without words are taken 0 times.  Null
    sources form one source; rows that agree in id and size are alike.  Options
    are those of :func:`source_targets`.
    """
    rows = keyed(rows, seed)
    ranges = rows.groupBy("stratum", "range").agg(F.sum("size").alias("range_size"), F.first("source").alias("source"))
    sizes = source_targets(ranges.groupBy("stratum").agg(
        F.sum("range_size").alias("source_size"), F.first("source").alias("source")), **targets)
    earlier = Window.partitionBy("stratum").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(sizes, "stratum").select("stratum", "range", "start", "source_size", "target"))
    before = Window.partitionBy("stratum", "range").orderBy(*_KEY).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(ranges, ["stratum", "range"])
            .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(before), F.lit(0)))
            .withColumn("wanted", F.round("target").cast("long"))
            .withColumn("taken", F.expr(
                "if(source_size = 0, 0L, size * (wanted div nullif(source_size, 0)) + "
                "greatest(0L, least(size, wanted % nullif(source_size, 0) - before)))"))
            .drop("stratum", "key", "range", "start", "before", "wanted"))


def taken_texts(mix: DataFrame) -> DataFrame:
    """The mix itself: one row for every time a text is taken, the last one cut after its taken words."""
    words = F.expr(r"split(text, '(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])')")
    blank_first = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    part = F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int") + blank_first), "")
    return (mix.where("taken > 0")
            .withColumn("part", F.explode(F.expr(
                "transform(sequence(0L, (taken - 1) div size), k -> least(size, taken - k * size))")))
            .withColumn("text", F.when(F.col("part") < F.col("size"), part).otherwise(F.col("text"))).drop("part"))
