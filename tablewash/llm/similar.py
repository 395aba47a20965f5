"""Groups of documents whose word 5-grams overlap by 80 % or more, found exactly.

Every text becomes its set of distinct shingle hashes in one order that all
texts share: rare shingles first, widespread ones last.  Two sets that overlap
enough must meet in the first fifth of that order, so only those entries are
compared across the corpus, as narrow rows sorted by length in which each links
to the head of the run it could still match.  That splits the corpus into small
candidate clusters; inside a cluster the whole sets are joined by walking their
prefix tree, which decides every link exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.tables import hash_filter
from tablewash.llm.words import distinct, mix, pieces, shingles, word_hashes
from tablewash.operators.components import connected_components
from tablewash.tables import Scratch

#: Widespread shingles that are told apart in the shared order (8 bytes each on
#: every executor).  The list only makes the order better; any list gives the same links.
WIDESPREAD = 1 << 16
#: Shingles of one task of the exact join; larger clusters are joined block by block.
BLOCK_SHINGLES = 4_000_000
#: Parts in which entries are compared across the corpus, one after the other.
SLICES = 4
#: A set that links must share one in so many of its shingles within its compared entries.
COMPANY = 25
_TOP = np.uint64(1 << 63)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, ascending, with their bounds."""
    grams, bounds = shingles(*word_hashes(texts))
    return distinct(grams >> np.uint64(1), bounds)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a batch share, with how many share them."""
    for batch in batches:
        values, counts = np.unique(np.concatenate(
            [_sets(part.column(0))[0] for part in pieces([batch], 0)] or [np.zeros(0, np.uint64)]), return_counts=True)
        often = counts > 2
        yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                         names=["shingle", "n"])


def _ordered(texts: pa.Array, widespread) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets of some texts in the shared order, their bounds, and a hash of each set."""
    values, ranks = widespread.value
    grams, bounds = _sets(texts)
    if len(values):
        at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
        grams, bounds = distinct(np.where(values[at] == grams, _TOP | ranks[at], grams), bounds)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return grams, bounds, mix((total[bounds[1:]] - total[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64))


def _new(signature: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which signatures the task meets for the first time."""
    first = np.zeros(len(signature), bool)
    own, where = np.unique(signature, return_index=True)
    first[where] = [x not in seen for x in own.tolist()]
    seen.update(own.tolist())
    return first


def _heads(batches: Iterator[pa.RecordBatch], widespread) -> Iterator[pa.RecordBatch]:
    """Per text: number of shingles, a hash of the set, and the set's head in the shared order.

    A set that an earlier text of the task has keeps only its hash, so that
    groups of copies shrink before anything is exchanged.
    """
    seen: set[int] = set()
    for batch in pieces(batches, 1):
        grams, bounds, signature = _ordered(batch.column(1), widespread)
        n = np.diff(bounds)
        head = np.where(_new(signature, seen), np.minimum(n, n - -(-8 * n // 10) + 1 + n // COMPANY), 0)
        in_head = np.arange(len(grams)) - np.repeat(bounds[:-1], n) < np.repeat(head, n)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n.astype(np.int32)), pa.array(signature.view(np.int64), mask=n == 0),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(head)]).astype(np.int32)),
                                     pa.array(grams[in_head].view(np.int64)))], names=["id", "n_shingles", "signature", "head"])


def _whole_sets(batches: Iterator[pa.RecordBatch], widespread, members) -> Iterator[pa.RecordBatch]:
    """The whole sets, once in a task, of those texts whose signature the filter lets through."""
    seen: set[int] = set()
    for batch in pieces(batches, 0):
        grams, bounds, signature = _ordered(batch.column(0), widespread)
        wanted = np.flatnonzero(members.value(signature) & (np.diff(bounds) > 0))
        wanted = wanted[_new(signature[wanted], seen)]
        yield pa.RecordBatch.from_arrays([
            pa.array(signature[wanted].view(np.int64)),
            pa.array([grams[bounds[k]:bounds[k + 1]].tobytes() for k in wanted.tolist()], pa.binary())], names=["signature", "grams"])


def _may_be_in(batches: Iterator[pa.RecordBatch], members) -> Iterator[pa.RecordBatch]:
    """Rows whose signature, their first column, the filter lets through."""
    for batch in batches:
        yield batch.filter(pa.array(members.value(batch.column(0).to_numpy().view(np.uint64))))


def tree_links(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """``(i, partners)``: every set with all sets that it overlaps by 80 % of their union.

    The sets, each in the shared order, form a prefix tree: sorted, neighbours
    share the path up to their first difference.  The walk keeps, at every
    branching, how much each set overlaps the path so far, so sets below a
    branching share that work; a branch ends where the entries that remain can
    no longer bring any partner to the required overlap.
    """
    n = np.array([len(s) for s in sets])
    tokens, which = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), n)[np.argsort(which, kind="stable")]
    ends = np.cumsum(np.bincount(which, minlength=len(tokens)))
    starts = ends - np.bincount(which, minlength=len(tokens))
    paths = np.split(which, np.cumsum(n)[:-1])
    keys = [p.astype(">u4").tobytes() for p in paths]
    order = sorted(range(len(sets)), key=keys.__getitem__)
    shared = [0]
    for a, b in zip(order, order[1:]):
        k = min(n[a], n[b])
        differ = paths[a][:k] != paths[b][:k]
        shared.append(int(differ.argmax()) if differ.any() else int(k))
    shared.append(0)

    def add(overlap, path):
        if not len(path):
            return overlap
        spans = [holders[starts[t]:ends[t]] for t in path.tolist()]
        return overlap + np.bincount(np.concatenate(spans), minlength=len(sets))

    def reachable(overlap, depth, longest):
        return 9 * (overlap + longest - depth) >= 4 * (longest + n)

    branches = [(0, np.zeros(len(sets), np.int64))]
    at = 0
    while at < len(order):
        i = order[at]
        while branches[-1][0] > shared[at]:
            branches.pop()
        depth, overlap = branches[-1]
        down = shared[at + 1]
        if down > depth:
            overlap, depth = add(overlap, paths[i][depth:down]), down
            branches.append((depth, overlap))
            below = at + 1
            while shared[below] >= depth:
                below += 1
            longest = max(n[order[k]] for k in range(at, below))
            if np.count_nonzero(reachable(overlap, depth, longest)) == 0:
                at = below
                continue
        split = depth + (n[i] - depth) // 4  # most branches end within their first entries
        overlap, depth = add(overlap, paths[i][depth:split]), split
        if np.count_nonzero(reachable(overlap, depth, n[i])) > 1:
            overlap = add(overlap, paths[i][depth:])
            partners = np.flatnonzero(9 * overlap >= 4 * (n[i] + n))
            yield i, partners[partners != i]
        at += 1


def _joined(rows: pa.Table) -> pa.Table:
    """Links inside one cluster, or between two blocks of a large one: each set with one linked set and its count."""
    signature, first = np.unique(rows["signature"].to_numpy(), return_index=True)
    sets = [np.frombuffer(grams, np.uint64) for grams in rows["grams"].take(first).to_pylist()]
    block = rows["block"].take(first).to_numpy()
    across = rows["left"][0].as_py() != rows["right"][0].as_py()
    parent = list(range(len(sets)))
    links = np.zeros(len(sets), np.int64)

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, partners in tree_links(sets) if len(sets) > 1 else ():
        if across:
            partners = partners[block[partners] != block[i]]
        links[i] = len(partners)
        for j in partners.tolist():
            parent[root(j)] = root(i)
    return pa.table({"signature": signature, "linked": signature[[root(k) for k in range(len(sets))]],
                     "n_links": links})


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, n_links, component_id)`` for every row.

    Texts are compared as sets of distinct runs of five words (lower case A-Z,
    split at white space); a shorter text is one run.  Two texts link when 100
    times their common runs reach 80 times their joint runs.  ``n_links``
    counts the different sets a row's set links to; ``component_id`` is the
    smallest id reachable by links.  Null and empty texts have no runs and link
    with nothing.  Equal sets always link, so repeated rows share a group.  Ids
    may be of any type with an order, may repeat and may be null.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    often = (rows.select("text").mapInArrow(_repeated, "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(WIDESPREAD).toPandas())
    values = often["shingle"].to_numpy(np.int64).view(np.uint64)
    by_value = np.argsort(values)
    ranks = (len(values) - by_value).astype(np.uint64)
    widespread = spark.sparkContext.broadcast((values[by_value], ranks))
    id_type = rows.schema["id"].dataType.simpleString()
    tables = Scratch(spark, "similar-groups")
    sets = tables.store(rows.mapInArrow(
        partial(_heads, widespread=widespread), f"id {id_type}, n_shingles int, signature long, head array<long>"), "sets")
    texts = tables.store(sets.select("id", "n_shingles", "signature"), "texts")
    whole = sets.where("size(head) > 0")

    # Two linked sets are of similar length (n and 5 n / 4 at most), and their heads share more than
    # the smaller one has in n / COMPANY.
    # Lengths and places travel as one number.
    size, place = F.expr("size_and_place >> 32"), F.expr("size_and_place & 4294967295")
    by_length = Window.partitionBy("shingle").orderBy("size_and_place", "signature")
    # 48 bits of a shingle do here: should two meet, they only add candidates.
    entries = whole.select("signature", "n_shingles", F.posexplode("head").alias("place", "shingle")).select(
        "signature", F.col("shingle").bitwiseAND((1 << 48) - 1).alias("shingle"), F.expr("(bigint(n_shingles) << 32) + place").alias("size_and_place"))
    # Slices by shingle keep the disk that an exchange takes small beside the texts.
    close = []
    for k in range(SLICES):
        part = entries.where(F.pmod("shingle", F.lit(SLICES)) == k) \
            .withColumn("close", F.coalesce(5 * F.lag(size).over(by_length) >= 4 * size, F.lit(False))) \
            .withColumn("close", F.col("close") | F.coalesce(F.lead("close").over(by_length), F.lit(False)))
        close.append(tables.store(part.where("close").drop("close"), f"shared-{k}"))
    tables.drop("sets")
    shared = reduce(DataFrame.union, close)
    enough = shared.groupBy("signature").agg(F.count("*").alias("n"), F.max(size).alias("size")) \
        .where(f"n > 4 * size div {5 * COMPANY}").select("signature")
    # The smaller of them has n - place >= (4 / 9) * (both lengths) at the first entry
    # they share; "reach" is the longest partner that this allows.
    before = by_length.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_length.rowsBetween(Window.unboundedPreceding, 0)
    reach = F.floor((size - place) * 9 / 4) - size
    runs = shared.mapInArrow(partial(_may_be_in, members=hash_filter(enough, "signature")), shared.schema).withColumn(
        "open", F.coalesce(F.max(reach).over(before) >= size, F.lit(False)))
    heads = runs.withColumn("first", F.last(F.when(~F.col("open"), F.col("signature")), True).over(so_far))
    clusters = connected_components(heads.where("open").select(F.col("signature").alias("a"),
                                                               F.col("first").alias("b")))
    for k in range(SLICES):
        tables.drop(f"shared-{k}")

    members = clusters.join(texts.groupBy("signature").agg(F.first("n_shingles").alias("n_shingles")),
                            F.col("node") == F.col("signature"))
    blocks = members.groupBy("root").agg(
        F.expr(f"1 + sum(n_shingles) div {BLOCK_SHINGLES}").alias("n_blocks"))
    placed = (members.join(blocks, "root").select(
        "root", "signature", "n_blocks", F.expr("pmod(xxhash64(signature), n_blocks)").alias("block"))
        .withColumn("other", F.explode(F.expr("sequence(0L, n_blocks - 1)")))
        .select("root", "signature", "block", F.least("block", "other").alias("left"),
                F.greatest("block", "other").alias("right")))
    clustered = rows.select("text").mapInArrow(partial(
        _whole_sets, widespread=widespread, members=hash_filter(clusters, "node")), "signature long, grams binary")
    links = tables.store(placed.join(clustered, "signature").groupBy("root", "left", "right")
                         .applyInArrow(_joined, "signature long, linked long, n_links long"), "links")

    found = connected_components(links.select(F.col("signature").alias("a"), F.col("linked").alias("b")))
    found = found.join(links.groupBy("signature").agg(F.sum("n_links").alias("n_links")),
                       F.col("node") == F.col("signature")).select("signature", "root", "n_links")
    labelled = texts.join(found, "signature", "left") \
        .withColumn("root", F.coalesce("root", "signature"))
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    return labelled.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"))
