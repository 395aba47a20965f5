"""Find benchmark items that occur in documents, also with some words replaced.

Seeds are spaced: a fixed mask looks at six words of a short window and ignores
the others, so replaced words in the ignored places do no harm.  Of any twelve
words in a row with two of them replaced, at least one of the masks still hits.
Seeds of documents and benchmark are joined by hash; around every hit the words
are then compared one by one along that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.tables import hash_filter
from tablewash.llm.words import PUNCTUATION, mix, owners, pieces, word_hashes
from tablewash.tables import stored

MASKS = ("111111", "1110111", "111010011")
#: Words in a row that are compared, and how many of them must be equal (in proportion for shorter items).
STRETCH, EQUAL = 12, 10


def _seeds(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every mask: seed hashes and the places of their first words."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    for k, mask in enumerate(MASKS):
        at = np.flatnonzero(np.arange(len(words)) + len(mask) <= ends)
        total = np.full(len(at), k + 1, np.uint64)
        for place in (i for i, used in enumerate(mask) if used == "1"):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[at + place]
        yield mix(total), at


def _numbers(start: int, n: int) -> np.ndarray:
    return (TaskContext.get().partitionId() << 40) + start + np.arange(n, dtype=np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values.view(np.int64))


def _stretches(batches: Iterator[pa.RecordBatch], known=None) -> Iterator[pa.RecordBatch]:
    """Stretches of words with their seeds: whole texts, or what lies around seeds that ``known`` lets through."""
    made = 0
    for batch in pieces(batches, 1):
        words, bounds = word_hashes(batch.column(1), PUNCTUATION)
        text_of = owners(bounds)
        seeds, at = [], []
        for found, places in _seeds(words, bounds):
            if known is not None:
                hit = known.value(found)
                found, places = found[hit], places[hit]
            seeds.append(found)
            at.append(places)
        seeds, at = np.concatenate(seeds), np.concatenate(at)
        order = np.argsort(at, kind="stable")
        seeds, at = seeds[order], at[order]
        if known is None:
            first, last, text = bounds[:-1], bounds[1:], np.arange(len(batch))
            seed_ends = np.searchsorted(at, last)
        else:
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 2 * STRETCH) | (np.diff(text_of[at]) > 0)
            opens = np.flatnonzero(new)
            seed_ends = np.append(opens[1:], len(at))[:len(opens)]
            text = text_of[at[opens]]
            first = np.maximum(at[opens] - STRETCH, bounds[text])
            last = np.minimum(at[seed_ends - 1] + 2 * STRETCH, bounds[text + 1])
        n = last - first
        ends = np.cumsum(n)
        taken = np.arange(n.sum()) + np.repeat(first - (ends - n), n)
        places = at - np.repeat(first, np.diff(np.concatenate([[0], seed_ends])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(_numbers(made, len(n))), batch.column(0).take(pa.array(text)), _lists(words[taken], ends),
             _lists(seeds, seed_ends), _lists(places.astype(np.int64), seed_ends)],
            names=["number", "id", "words", "seeds", "places"])
        made += len(n)


def _stretched(rows: DataFrame, name: str, known=None) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(partial(_stretches, known=known), f"number long, id {kind}, words array<long>, "
                                  "seeds array<long>, places array<long>"), name)


def _each_seed(stretches: DataFrame, number: str, place: str) -> DataFrame:
    return stretches.select(F.col("number").alias(number), F.explode(F.arrays_zip("seeds", "places")).alias("s")) \
        .select(number, F.col("s.seeds").alias("seed"), F.col("s.places").alias(place))


def contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id") -> DataFrame:
    """``(id, item_id, equal_words, item_words)`` for every document and benchmark item that overlap.

    They overlap if some alignment has twelve words in a row of which ten are
    equal; an item of 6 to 11 words must match as a whole in that proportion,
    shorter ones are never found.  Case and punctuation are ignored.  Rows
    that share an id give one row per item.  Null and empty texts match
    nothing, and an empty benchmark gives an empty result.
    """
    items = _stretched(benchmark.select(F.col(item_col).alias("id"), F.lower("text")), "benchmark-words")
    item_seeds = _each_seed(items, "item", "item_place")
    known = hash_filter(item_seeds, "seed")
    found = _stretched(documents.select(F.col(id_col).alias("id"), F.lower(text_col)), "seeded-words", known)
    aligned = _each_seed(found, "stretch", "place").join(item_seeds, "seed") \
        .select("stretch", "item", (F.col("item_place") - F.col("place")).alias("shift")).distinct()
    compared = (aligned
                .join(found.select(F.col("number").alias("stretch"), "id", "words"), "stretch")
                .join(items.select(F.col("number").alias("item"), F.col("id").alias(item_col),
                                   F.col("words").alias("wanted")), "item")
                .withColumn("n", F.size("wanted")).withColumn("span", F.least("n", F.lit(STRETCH)))
                .withColumn("equal", F.expr(
                    "transform(wanted, (w, k) -> int(k >= shift and coalesce(get(words, int(k - shift)) = w, false)))"))
                .withColumn("best", F.expr(
                    "array_max(transform(sequence(1, n - span + 1), "
                    "k -> aggregate(slice(equal, k, span), 0, (a, x) -> a + x)))"))
                .where(f"{STRETCH} * best >= {EQUAL} * span"))
    return compared.groupBy(F.col("id").alias(id_col), item_col).agg(
        F.max(F.expr("aggregate(equal, 0, (a, x) -> a + x)")).alias("equal_words"), F.max("n").alias("item_words"))
