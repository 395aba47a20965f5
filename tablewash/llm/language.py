"""Language identification with a string kernel.

Two texts are as alike as the sets of short character runs they contain: the
kernel is the number of shared runs of one to three bytes, normalised by both
sets' sizes.  A set of landmark texts spans the kernel space (Nyström), and
kernel ridge regression, one language against the rest, learns the weights.
The kernel is linear in the sets, so landmarks and weights fold into one matrix
and a batch is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.words import text_bytes

#: Cells into which character runs are hashed.
CELLS = 1 << 15
#: Texts scored at once.
ROWS = 256
#: Labelled texts that a model learns from at most, about, shared among the languages.
SAMPLE = 3000
LANDMARKS = 300
RIDGE = 1e-2
UNDETERMINED = "und"

_lower = np.arange(256, dtype=np.uint32)
_lower[65:91] += 32


def run_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Blocks of rows of 0 and 1: which cells hold a run of one to three bytes of the text."""
    data, at = text_bytes(texts)
    for first in range(0, len(texts), ROWS):
        block = np.zeros((min(ROWS, len(texts) - first), CELLS), np.uint8)
        for row, (a, b) in enumerate(zip(at[first:first + ROWS].tolist(), at[first + 1:first + ROWS + 1].tolist())):
            for start in range(a, b, 1 << 22):  # very long texts in pieces that overlap by a run
                x = _lower[data[start:min(b, start + (1 << 22) + 2)]]
                block[row][x] = 1
                pairs = x[:-1] << np.uint32(8) | x[1:]
                block[row][(pairs * np.uint32(0x9E3779B1)) >> np.uint32(17)] = 1
                triples = pairs[:-1] << np.uint32(8) | x[2:]
                block[row][(triples * np.uint32(0x85EBCA6B)) >> np.uint32(17)] = 1
        yield block


def _normal(block: np.ndarray) -> np.ndarray:
    block = block.astype(np.float32)
    return block / np.sqrt(np.maximum(block.sum(1, keepdims=True), 1))


def fit(documents: DataFrame, text_col: str = "text", label_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learn the languages of ``label_col`` from about ``SAMPLE`` of the rows with a label.

    Rows are picked by a hash of their text, an equal number of each language
    where there are enough.  Without a labelled row the model has no languages.
    """
    labelled = documents.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")) \
        .where("text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((CELLS, 0), np.float32)
    picked = F.lit(False)
    for language, n in sizes.items():
        share = min(1.0, SAMPLE / len(languages) / n)
        picked |= (F.col("label") == language) & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) <= share * (1 << 20))

    def packed(batches):
        for batch in batches:
            for k, block in enumerate(run_sets(batch.column(0))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.packbits(row).tobytes() for row in block]),
                     batch.column(1).slice(k * ROWS, len(block))], names=["runs", "label"])

    # Copies of a picked text count once, so however often one occurs, the sample stays small.
    rows = labelled.where(picked).dropDuplicates(["text", "label"]).mapInArrow(packed, "runs binary, label string").toPandas() \
        .sort_values(["runs", "label"])
    rows = rows.sample(frac=1, random_state=1)
    unpack = lambda part: _normal(np.unpackbits(
        np.frombuffer(b"".join(part), np.uint8).reshape(len(part), -1), axis=1))
    landmarks = unpack(rows["runs"][:LANDMARKS])
    kernel = np.concatenate([unpack(rows["runs"][k:k + ROWS]) @ landmarks.T for k in range(0, len(rows), ROWS)])
    target = (rows["label"].to_numpy()[:, None] == np.array(languages, object)[None]).astype(np.float64)
    kernel = kernel.astype(np.float64)
    balance = 1 / target.sum(0).clip(1)[target.argmax(1)][:, None]
    weights = np.linalg.lstsq(kernel.T @ (kernel * balance) + RIDGE * (landmarks @ landmarks.T) / len(languages),
                              kernel.T @ (target * balance), rcond=None)[0]
    return languages, (landmarks.T @ weights).astype(np.float32)


def has_letter(text: Column) -> Column:
    """Whether the text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predicted(model: tuple[list[str], np.ndarray], text: Column) -> Column:
    """``struct(lang_pred, score)`` of each text by a fitted model.

    ``score`` lies in 0 to 1, higher for surer.  A text that is null or has no
    letter, and any text if the model has no languages, is ``und`` with score 0.
    """
    languages, weights = model

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(languages, object)
        for texts in batches:
            raw = np.concatenate([_normal(block) @ weights for block in run_sets(texts)] or [weights[:0]])
            yield pa.StructArray.from_arrays(
                [pa.array(names[raw.argmax(1)], pa.string()), pa.array(raw.max(1).clip(0, 1).astype(np.float64))],
                names=["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return unknown
    return F.when(has_letter(text), predict(text)).otherwise(unknown)
