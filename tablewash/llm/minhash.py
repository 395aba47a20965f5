"""Groups of near-duplicate documents by minima of many universal hashes.

Every text is a set of runs of five words.  For each of ``BANDS * BAND_ROWS``
hash functions it keeps the smallest value over its set; two texts agree in
each with the probability of their Jaccard similarity.  Texts that agree in all
minima of a band become candidates.  Candidates whose whole signatures are too
unlike are dropped, the others are compared on their full sets, and the links
that hold are joined into groups by alternating large-star and small-star steps.

At a similarity of exactly 0.85 a pair shares no band with probability
(1 - 0.85**6)**30, less than one in a million.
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
from tablewash.llm.words import distinct, mix, pieces, shingles, word_hashes
from tablewash.operators.components import connected_components
from tablewash.tables import Scratch

#: Texts link when 100 times their common runs reach so many times their joint runs.
LINK_PERCENT = 85
BANDS, BAND_ROWS = 30, 6
#: Candidates with a smaller share of equal minima are not compared on full sets: six standard
#: deviations below the similarity of a link.
LEAST_AGREEMENT = 0.69
#: Sets compared by one task; larger groups of candidates are split into blocks, compared two by two.
BLOCK_SETS = 4000
#: Bytes kept of each run's hash in the stored sets.
_RUN_BYTES = 6

_factors, _shifts = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(2, -1)
_factors |= np.uint64(1)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over every set, one row per set; all sets have members."""
    out = np.empty((len(_factors), len(bounds) - 1), np.uint32)
    work = np.empty(len(sets), np.uint64)
    for k, (factor, shift) in enumerate(zip(_factors, _shifts)):
        np.multiply(sets, factor, out=work)
        work += shift
        work >>= np.uint64(32)
        out[k] = np.minimum.reduceat(work, bounds[:-1])
    return np.ascontiguousarray(out.T)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for every band of each signature; equal minima in a band give equal keys."""
    parts = minima.reshape(len(minima), BANDS, BAND_ROWS).astype(np.uint64)
    weights = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(BANDS, BAND_ROWS) | np.uint64(1)
    return mix((mix(parts) * weights).sum(2, dtype=np.uint64))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a number of its own, its set and the hash of that, its band keys and its signature's low bits."""
    made = np.uint64(TaskContext.get().partitionId() << 40)
    for batch in pieces(batches, 1):
        runs, bounds = distinct(*shingles(*word_hashes(batch.column(1))))
        n = np.diff(bounds)
        full = n > 0
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs))])
        set_hash = mix((total[bounds[1:]] - total[bounds[:-1]]) ^ n.astype(np.uint64))
        minima = signatures(runs, np.append(bounds[:-1][full], bounds[-1])) if full.any() else \
            np.zeros((0, BANDS * BAND_ROWS), np.uint32)
        stored_runs = runs.view(np.uint8).reshape(-1, 8)[:, :_RUN_BYTES].tobytes()
        listed = lambda length, members: pa.array(np.concatenate([[0], np.cumsum(members * length)]).astype(np.int32))
        binary = lambda length, members, data: pa.Array.from_buffers(
            pa.binary(), len(n), [None, listed(length, members).buffers()[1], pa.py_buffer(data)])
        yield pa.RecordBatch.from_arrays([
            pa.array(mix(made + np.arange(len(n), dtype=np.uint64)).view(np.int64)), batch.column(0), pa.array(n), pa.array(set_hash.view(np.int64), mask=~full),
            pa.ListArray.from_arrays(listed(BANDS, full), pa.array(band_keys(minima).view(np.int64).ravel())),
            binary(2 * BANDS * BAND_ROWS, full, minima.astype(np.uint16).tobytes()),
            binary(_RUN_BYTES, n, stored_runs)], names=["row", "id", "n_shingles", "set_hash", "keys", "signature", "runs"])
        made += np.uint64(len(n))


def _of_candidates(batches: Iterator[pa.RecordBatch], rows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(rows.value(batch.column(0).to_numpy().view(np.uint64))))


def linked_sets(sets: list[np.ndarray], minima: np.ndarray, side: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the sets into their groups.

    With two different values in ``side`` only pairs across them count.  A pair
    that earlier links already join is skipped: its link would change no group.
    """
    n, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    across = len(np.unique(side)) > 1
    for i in range(len(sets) - 1):
        open_ = (group != group[i]) & (LINK_PERCENT * np.maximum(n, n[i]) <= 100 * np.minimum(n, n[i]))
        open_[:i] = False
        if across:
            open_ &= side != side[i]
        others = np.flatnonzero(open_)
        others = others[(minima[others] == minima[i]).mean(1) >= LEAST_AGREEMENT] if len(others) else others
        while len(others):
            some, others = others[:50], others[50:]
            flat = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[i], flat), n[i] - 1)
            common = np.add.reduceat((sets[i][at] == flat).astype(np.int64), np.concatenate([[0], np.cumsum(n[some])[:-1]]))
            for j in some[100 * common >= LINK_PERCENT * (n[i] + n[some] - common)].tolist():
                if group[j] != group[i]:
                    group[group == group[j]] = group[i]
                    yield i, j
            others = others[group[others] != group[i]]


def _confirmed(rows: pa.Table) -> pa.Table:
    """Links between the sets of one block, or of two."""
    row, first = np.unique(rows["row"].to_numpy(), return_index=True)
    if rows["left"][0].as_py() != rows["right"][0].as_py():
        side = rows["block"].to_numpy()[first]
    else:
        side = np.zeros(len(first))
    rows = rows.take(first)
    sets = []
    for data in rows["runs"].to_pylist():
        run = np.zeros((len(data) // _RUN_BYTES, 8), np.uint8)
        run[:, :_RUN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _RUN_BYTES)
        sets.append(np.sort(run.view(np.uint64).ravel()))
    minima = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(len(sets), -1)
    pairs = np.array(list(linked_sets(sets, minima, side)), np.int64).reshape(-1, 2)
    return pa.table({"a": row[pairs[:, 0]], "b": row[pairs[:, 1]]})


def _candidate_groups(sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """``(node, root)``: different sets that share bands, directly or through others."""
    entries = sets.select("row", "keys").join(distinct_sets.select("row"), "row") \
        .select("row", F.explode("keys").alias("key"))
    heads = entries.groupBy("key").agg(F.min("row").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    return connected_components(entries.join(heads, "key").where("row <> head")
                                .select(F.col("row").alias("a"), F.col("head").alias("b")))


def _in_blocks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where each candidate set is compared: ``(row, root, level, block, left, right)``.

    Linked sets are of similar size, so a set meets those of its own size class
    and of the next; a class with many sets is split into blocks that meet two by two.
    """
    step = float(np.log(100 / LINK_PERCENT))
    members = groups.join(sizes, F.col("node") == F.col("row")).select(
        "root", "row", F.floor(F.log("n_shingles") / step).alias("class"))
    members = members.withColumn("level", F.explode(F.array("class", F.col("class") + 1)))
    blocks = members.groupBy("root", "level").agg(F.count("*").alias("n"), F.max("class").alias("top")) \
        .where("n > 1 and top = level").select("root", "level", F.expr(f"1 + n div {BLOCK_SETS}").alias("n_blocks"))
    return members.join(blocks, ["root", "level"]).withColumn("block", F.expr("pmod(xxhash64(row), n_blocks)")) \
        .withColumn("other", F.explode(F.expr("sequence(0L, n_blocks - 1)"))) \
        .select("row", "root", "level", "block", F.least("block", "other").alias("left"),
                F.greatest("block", "other").alias("right"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row.

    Words are runs without white space, A-Z as a-z; a text is the set of its
    distinct runs of five words, or its whole sequence if it is shorter.
    ``component_id`` is the smallest id that links reach, ``kept`` whether that
    is the row's own.  Null and empty texts have no runs and keep to themselves.
    Equal sets always share a group, so repeated rows do.  Ids may be of any
    type with an order, may repeat and may be null; further columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tables = Scratch(spark, "near-duplicates")
    sets = tables.store(rows.mapInArrow(
        _signed, f"row long, id {rows.schema['id'].dataType.simpleString()}, n_shingles long, set_hash long, "
        "keys array<long>, signature binary, runs binary"), "sets")
    different = tables.store(sets.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("row").alias("row"), F.min("id").alias("least"), F.first("n_shingles").alias("n_shingles")), "different-sets")

    groups = tables.store(_candidate_groups(sets, different), "candidates")
    member = hash_filter(groups.select(F.col("node").alias("row")), "row")
    whole = sets.select("row", "signature", "runs").mapInArrow(
        partial(_of_candidates, rows=member), "row long, signature binary, runs binary")
    links = tables.store(_in_blocks(groups, different.select("row", "n_shingles")).join(whole, "row")
                         .groupBy("root", "level", "left", "right").applyInArrow(_confirmed, "a long, b long"), "links")

    found = connected_components(links)
    labelled = different.join(found, F.col("row") == F.col("node"), "left").select(
        "set_hash", "least", F.coalesce("root", "row").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("least").alias("component"))
    by_set = labelled.join(smallest, "root").select("set_hash", "component")
    component = F.when(F.col("set_hash").isNull(), F.col("id")).otherwise(F.col("component"))
    return sets.select("id", "n_shingles", "set_hash").join(by_set, "set_hash", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
