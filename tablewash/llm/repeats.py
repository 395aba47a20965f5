"""Finds stretches of a text in which the same words come round again and again.

A run is a longest possible stretch of words with a smallest period: words one
period apart are identical.  A run of three periods or more covers two
neighbouring steps of the grid 0, period, 2 * period, ...; so for each period
only grid places are looked at, and how far equality reaches from there to
either side gives the run.

How far two places agree is answered without comparing all words.  Suffixes are
sorted only where a difference cover samples the text: any two places reach
places that are both sampled within a few words.  Those few are compared, and the
rest follows from the smallest common prefix between the two in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.words import mix, pieces, word_hashes

#: Runs are reported from this many words and this many periods on.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Places sampled out of each ``CYCLE``: every distance is one between two of them.
CYCLE = 31
COVER = np.array([0, 1, 3, 8, 12, 18])

_number_in_cover = np.full(CYCLE, -1)
_number_in_cover[COVER] = np.arange(len(COVER))
#: Words from places with the given remainders to the next two that are both sampled.
_TO_SAMPLES = np.array([[next(d for d in range(CYCLE) if _number_in_cover[(a + d) % CYCLE] >= 0
                              and _number_in_cover[(b + d) % CYCLE] >= 0) for b in range(CYCLE)] for a in range(CYCLE)])
_FACTOR = 0x9E3779B97F4A7C15
_WEIGHTS = np.array([pow(_FACTOR, k + 1, 1 << 64) for k in range(CYCLE)], np.uint64)


class CommonReach:
    """How many words agree from any two places of a sequence on.

    ``words`` holds texts one after the other, each closed by a word that occurs
    nowhere else; ``text`` gives the text of each place.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        self.words = words
        places = (np.arange(0, len(words), CYCLE)[:, None] + COVER).ravel()
        places = places[places < len(words)]
        padded = np.concatenate([words, np.zeros(CYCLE, np.uint64)])
        block = mix(text[places].astype(np.uint64) + np.uint64(1))
        for k in range(CYCLE):
            block += padded[places + k] * _WEIGHTS[k]
        # Rank of each suffix by its first 1, 2, 4, ... blocks, until all differ.
        ranks = [np.unique(block, return_inverse=True)[1]]
        step = len(COVER)
        while ranks[-1].max(initial=-1) < len(places) - 1:
            following = np.zeros(len(places), np.int64)
            following[:-step] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + following, return_inverse=True)[1])
            step *= 2
        self._rank = ranks[-1]
        order = np.argsort(self._rank)
        a, b, common = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
        for k in reversed(range(len(ranks) - 1)):
            inside = np.maximum(a, b) < len(places)
            equal = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
            common += equal << k
            a, b = a + equal * (len(COVER) << k), b + equal * (len(COVER) << k)
        self._smallest = [common]
        while 2 << (len(self._smallest) - 1) <= len(common):
            last, width = self._smallest[-1], 1 << (len(self._smallest) - 1)
            self._smallest.append(np.minimum(last[:-width], last[width:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, ``most`` at most, one by one."""
        equal, active = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(CYCLE):
            active = active[most[active] > k]
            active = active[self.words[a[active] + k] == self.words[b[active] + k]]
            if not len(active):
                break
            equal[active] += 1
        return equal

    def _blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal blocks from two sampled places on."""
        a, b = (self._rank[x // CYCLE * len(COVER) + _number_in_cover[x % CYCLE]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self._smallest[k][low[at]], self._smallest[k][high[at] - (1 << k)])
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a[i]`` and ``b[i]`` on, for all i; the two must differ."""
        near = _TO_SAMPLES[a % CYCLE, b % CYCLE]
        reach = self._compare(a, b, near)
        far = np.flatnonzero(reach == near)
        reach[far] += CYCLE * self._blocks(a[far] + reach[far], b[far] + reach[far])
        reach[far] += self._compare(a[far] + reach[far], b[far] + reach[far], np.full(len(far), CYCLE))
        return reach


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, length, period)`` of all runs, ordered by these; ``start`` counts words of the text.

    ``bounds`` are the first word of each text in ``words`` and the end.
    """
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    order = order[n[order] >= LEAST_WORDS]
    none = np.zeros(0, np.int64)
    if not len(order):
        return none, none, none, none
    # Longest texts first, so that each period concerns the beginning of the sequence only.
    sizes = n[order] + 1
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(order)), sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    sequence = words[np.minimum(np.repeat(bounds[order], sizes) + place, len(words) - 1)]
    sequence[ends - 1] = mix(np.arange(len(order), dtype=np.uint64) + np.uint64(1 << 63))
    grid, periods = [], []
    for period in range(1, int(n[order[0]]) // LEAST_PERIODS + 1):
        end = ends[np.searchsorted(-n[order], -LEAST_PERIODS * period, "right") - 1]
        steps = sequence[0:end:period]
        found = np.flatnonzero((steps[:-2] == steps[1:-1]) & (steps[1:-1] == steps[2:]))
        if len(found):
            grid.append(found * period)
            periods.append(np.full(len(found), period))
    if not grid:
        return none, none, none, none
    grid, periods = np.concatenate(grid), np.concatenate(periods)
    after = CommonReach(sequence, text)(grid, grid + periods)
    # Backwards: the same on the reversed sequence, whose first word closes it then.
    last = len(sequence) - 1
    turned = np.concatenate([sequence[-2::-1], sequence[-1:]])
    inner = grid > 0
    before = np.zeros(len(grid), np.int64)
    before[inner] = CommonReach(turned, np.concatenate([text[-2::-1], text[-1:]]))(
        last - grid[inner], last - grid[inner] - periods[inner])
    start, length = grid - before, before + periods + after
    long_enough = np.flatnonzero(length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods))
    start, length, periods = start[long_enough], length[long_enough], periods[long_enough]
    by_place = np.lexsort((periods, length, start))
    start, length, periods = start[by_place], length[by_place], periods[by_place]
    # A run is found with every multiple of its period too, over the same words; the smallest comes first.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) > 0) | (np.diff(length) > 0)
    start, length, periods = start[new], length[new], periods[new]
    owner = order[text[start]]
    start = place[start]
    result = np.lexsort((periods, start, owner))
    return owner[result], start[result], length[result], periods[result]


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, 1):
        hashes, bounds = word_hashes(batch.column(1), fold_case=False)
        text, start, length, period = periodic_runs(hashes, bounds)
        ends = np.searchsorted(text, np.arange(len(batch) + 1))
        collapsed = []
        for k, value in enumerate(batch.column(1)):
            words = (value.as_py() or "").encode().split()
            if ends[k] < ends[k + 1]:
                drop = np.zeros(len(words), bool)
                for r in range(ends[k], ends[k + 1]):
                    drop[start[r] + period[r]:start[r] + length[r]] = True
                words = [words[i] for i in np.flatnonzero(~drop).tolist()]
            collapsed.append(b" ".join(words).decode())
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), runs),
             pa.array(collapsed, pa.string())], names=["id", "n_words", "runs", "collapsed"])


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row.

    ``runs`` lists ``(start, length, period)`` in words, by start and period:
    every stretch of 24 words and three periods or more that no neighbouring word
    prolongs.  ``collapsed`` is the text with only the first period of each run,
    its words one space apart.  Words are runs without white space; case counts.
    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Every row is treated by itself, so ids may repeat or be null.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _collapsed, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string") \
        .withColumnRenamed("id", id_col)
