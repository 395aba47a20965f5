"""Mergeable text fingerprints that also compare very unequal texts.

A fingerprint keeps every hash of a run of five words that lies below a fixed
fraction of the hash range, the same for all texts.  So the fingerprint of joined
texts is the union of theirs, and a short text's part in a long one can be read
off.  A text without any hash that low keeps its smallest one, which a union
drops again as soon as it holds a lower one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One in so many hashes is kept.
FRACTION = 4
#: Documents that are put in order together when each is matched with its neighbour.
NEIGHBOURS = 500
_SEGMENTS = 64
_BLANKS = r"[\x20\x09-\x0D]+"


def sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the kept hashes, ascending, 32 bits each.

    Case is ignored.  A text of fewer than five words is one run; a null or
    empty text, or one of white space only, has no hashes.
    """
    words = F.filter(F.split(F.lower(text), _BLANKS), lambda w: w != "")
    runs = F.expr(
        "case when size(_w) = 0 then array() when size(_w) < 5 then array(shiftrightunsigned(xxhash64(_w), 32)) else "
        "transform(sequence(0, size(_w) - 5), i -> shiftrightunsigned("
        "xxhash64(_w[i], _w[i + 1], _w[i + 2], _w[i + 3], _w[i + 4]), 32)) end")
    return (rows.withColumn("_w", F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))
            .withColumn("_w", runs).withColumn(name, kept(F.col("_w"))).drop("_w"))


def kept(hashes: Column) -> Column:
    """The fingerprint of some hashes; of those of two fingerprints, the fingerprint of the joined texts."""
    low = F.filter(hashes, lambda h: h < (1 << 32) // FRACTION)
    return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))) \
        .when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(hashes)


def printed(hashes: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash, ascending."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the smaller text's runs that the other has too, 0 to 1, estimated from fingerprints.

    Two texts without runs are alike; one without runs is unlike all others.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(a == b, 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / smaller) \
        .cast("double")


def with_next(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next lower ``doc_id``; after the lowest comes the highest.

    Rows are ordered in blocks of neighbouring ids, and each block also gets
    the first row of the block that follows.  Rows with equal ids follow each
    other by a hash of their text; null ids come last.
    """
    ids = documents.agg(F.count("*"), F.percentile_approx(
        "doc_id", F.array(*[F.lit(k / _SEGMENTS) for k in range(_SEGMENTS + 1)]), F.lit(1000))).first()
    edges = sorted(set(ids[1] or [0]))
    lows, width = F.array(*[F.lit(e).cast("long") for e in edges]), -(-ids[0] // (_SEGMENTS * NEIGHBOURS)) or 1
    segment = F.greatest(F.size(F.filter(lows, lambda e: e <= F.col("doc_id"))), F.lit(1))
    rows = (documents.withColumn("_order", F.xxhash64("text")).withColumn("_segment", segment)
            .withColumn("_low", F.element_at(lows, F.col("_segment")))
            .withColumn("_high", F.coalesce(F.get(lows, F.col("_segment")), F.col("_low") + 1))
            .withColumn("_block", F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(
                F.col("_segment") * (width + 1) + F.greatest(F.lit(0), F.least(F.lit(width), F.floor(
                    (F.col("doc_id") - F.col("_low")).cast("double") * width / (F.col("_high") - F.col("_low"))))))
                .cast("long"))
            .drop("_segment", "_low", "_high").withColumn("_extra", F.lit(False)))
    first = F.max(F.struct(F.col("doc_id").alias("doc_id"), (-F.col("_order").cast("decimal(20,0)")).alias("order")))
    starts = rows.groupBy("_block").agg(first.alias("f"))
    upward = Window.partitionBy().orderBy("_block")
    lowest = F.min("_block").over(Window.partitionBy())
    starts = starts.select(F.col("_block").alias("own"), F.col("f.doc_id").alias("first_id"),
                           (-F.col("f.order")).cast("long").alias("first_order"),
                           F.coalesce(F.lead("_block").over(upward), lowest).alias("above"))
    # One small row per block; without the hint all texts would be exchanged to find the borders.
    borders = (rows.join(F.broadcast(starts), F.expr("_block = own and doc_id <=> first_id and _order = first_order"))
               .dropDuplicates(["own"]).withColumn("_block", F.col("above")).withColumn("_extra", F.lit(True))
               .select(rows.columns))
    down = Window.partitionBy("_block").orderBy("_extra", F.desc_nulls_last("doc_id"), "_order")
    following = rows.union(borders).withColumns({f"next_{c}": F.lead(c).over(down) for c in columns})
    return following.where(~F.col("_extra")).drop("_order", "_block", "_extra")
