"""Text quality as an additive model with pairwise interactions.

Each text is measured by a few numbers, each cut into bins.  Boosting goes
round the measures in turn, each time fitting a shallow tree to what is left
over on that one measure and adding it to the measure's lookup table; then it
does the same on the pairs of measures that still explain most.  A score is the
sum of the table entries of a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.words import pieces, shingles, text_bytes, word_hashes

#: Labelled texts that a model learns from at most, about.
SAMPLE = 30_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, SPLITS = 150, 0.1, 3

_codes = np.arange(256)
_char = np.array([chr(c) for c in _codes])
#: Shares of a text's bytes that are measured.
CLASSES = {
    "upper": np.char.isupper(_char) & (_codes < 128),
    "digit": np.char.isdigit(_char) & (_codes < 128),
    "line_end": _codes == 10,
    "blank": np.isin(_codes, [32, 9]),
    "stop": np.isin(_codes, [ord(c) for c in ".?;:"]),
    "comma": _codes == ord(","),
    "shout": _codes == ord("!"),
    "bar": np.isin(_codes, [ord(c) for c in "|<>{}[]=_\\/"]),
    "sign": np.isin(_codes, [ord(c) for c in "#$%&*@^~+"]),
    "other": _codes >= 128,
}
MEASURES = (*CLASSES, "length", "word_length", "distinct_words", "distinct_runs")


def measures(texts: pa.Array) -> np.ndarray:
    """One row of :data:`MEASURES` per text; a null or empty text measures 0 throughout."""
    data, at = text_bytes(texts)
    n = np.diff(at)
    table = np.zeros((len(texts), 256))
    for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        table[k] = np.bincount(data[a:b], minlength=256)
    shares = table @ np.stack(list(CLASSES.values()), 1) / np.maximum(n, 1)[:, None]
    words, bounds = word_hashes(texts)
    runs, run_bounds = shingles(words, bounds)

    def distinct(values, ends):
        return np.array([len(np.unique(values[a:b])) / max(b - a, 1)
                         for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())])

    return np.column_stack([shares, np.log1p(n), n / np.maximum(np.diff(bounds), 1),
                            distinct(words, bounds), distinct(runs, run_bounds)])


@dataclass
class AdditiveModel:
    """Lookup tables over bins: one per measure, and one per chosen pair of measures."""

    base: float
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of measures."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], "right"),
                           np.searchsorted(self.pair_edges[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _tree(slope: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """A tree over ordered bins: up to ``splits`` cuts, each leaf its Newton step."""
    leaves = [(0, len(slope))]
    gain = lambda g, h: g * g / (h + 1)
    g, h = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(splits):
        best = (1e-9, None, None)
        for a, b in leaves:
            if b - a > 1:
                c = np.arange(a + 1, b)
                won = gain(g[c] - g[a], h[c] - h[a]) + gain(g[b] - g[c], h[b] - h[c]) - gain(g[b] - g[a], h[b] - h[a])
                if won.max() > best[0]:
                    best = (won.max(), (a, b), int(c[won.argmax()]))
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(slope))
    for a, b in leaves:
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two measures: the cut of the first that lets cuts of the second on either side explain most."""
    best, most = np.zeros(slope.shape), 0.0
    for cut in range(1, len(slope)):
        step = np.concatenate([np.tile(_tree(slope[part].sum(0), weight[part].sum(0), 1), (n, 1)) for part, n in
                               ((slice(None, cut), cut), (slice(cut, None), len(slope) - cut))])
        won = float((slope * step - weight * step ** 2 / 2).sum())
        if won > most:
            best, most = step, won
    return best


def fit_additive(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the lookup tables on rows of measures ``x`` with labels ``y`` (0 or 1)."""
    share = (y.sum() + 1) / (len(y) + 2)
    cuts = lambda bins: [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0)
                         for c in x.T]
    edges, pair_edges = cuts(BINS), cuts(PAIR_BINS)
    binned = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, x.T)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, pair_edges,
                          [np.zeros(len(e) + 1) for e in edges], [], [])
    total = np.full(len(y), model.base)

    def left_over():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def sums(cells, n):
        slope, weight = left_over()
        return np.bincount(cells, slope, n), np.bincount(cells, weight, n)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            step = RATE * _tree(*sums(binned[j], len(table)), SPLITS)
            table += step
            total += step[binned[j]]
    width = [len(e) + 1 for e in pair_edges]

    def explained(pair):
        slope, weight = sums(coarse[pair[0]] * width[pair[1]] + coarse[pair[1]], width[pair[0]] * width[pair[1]])
        return float((slope ** 2 / (weight + 1)).sum())

    model.pairs = sorted(combinations(range(len(edges)), 2), key=explained, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((width[i], width[j])) for i, j in model.pairs]
    for _ in range(ROUNDS // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            slope, weight = (s.reshape(table.shape) for s in sums(coarse[i] * width[j] + coarse[j], table.size))
            step = RATE * _pair_tree(slope, weight)
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def text_measures(documents: DataFrame) -> DataFrame:
    """``(doc_id, measures)`` for every row."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            values = measures(batch.column(1)).ravel()
            ends = np.arange(0, len(values) + 1, len(MEASURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values)],
                                             names=["doc_id", "measures"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measured, f"doc_id {id_type}, measures array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, label_col: str = "quality") -> AdditiveModel:
    """Learn from about ``SAMPLE`` labelled rows, picked by a hash of their id.

    Rows without a label are not used; without any labelled row the model gives
    every text 0.5.
    """
    rows = measured.join(labels.select("doc_id", F.col(label_col).cast("double").alias("y"))
                         .where("y is not null").groupBy("doc_id").agg(F.max("y").alias("y")), "doc_id")
    share = min(1.0, SAMPLE / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20)).orderBy("doc_id").toPandas()
    x = np.array(sample["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_additive(x, sample["y"].to_numpy(float))


def scored(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from 0.5 on)."""
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(MEASURES))))

    return measured.withColumn("score", score("measures")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
