"""Scores texts with a class-based bigram language model.

Words belong to classes found by exchange: starting from any assignment, each
word moves to the class that makes the corpus's class pairs most predictable.
The most frequent words settle first, among themselves.  Then all words of the
corpus move, one half of them in each sweep, until the class pairs predict the
corpus hardly better than before.  A word's probability is that of its class
after the previous word's class, times its share of its class.

Texts are turned into word numbers once, so a sweep looks classes up by number.
Words beyond the ``FREQUENT`` first keep their hashes and get a class like all
others; only while classes are chosen do they count as one class when they stand
beside another word.  The final counts of class pairs take in every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.words import pieces, text_bytes, word_hashes
from tablewash.tables import Scratch, stored

#: Most frequent words, whose numbers and classes every task holds; those of all others are joined.
FREQUENT = 1 << 20
#: The most frequent of these, whose classes are settled first, among themselves.
CORE = 1000
CLASSES = 32
#: Rounds of the exchange among the core.
SWEEPS = 8
#: Sweeps over all words end when they add less to the mean log probability of a token.
LEAST_GAIN = 0.01
#: Tokens counted at once.
PART = 1 << 20
#: Added to every word's count, and to one unseen word's, where words share out a probability.
UNSEEN = 0.1
_END = np.uint64(1)
#: Classes of words without one (yet) and of the end of a text.
_OTHER, _STOP = CLASSES, CLASSES + 1
_ALL = CLASSES + 2


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's words with an end after each text, and where each text ends."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END), bounds[1:] + np.arange(1, len(bounds))


def _tally(codes: np.ndarray) -> pa.RecordBatch:
    values, counts = np.unique(codes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["code", "n"])


def _previous(x: np.ndarray) -> np.ndarray:
    """What stands before each word; before the first one stands an end."""
    return np.concatenate([x[-1:], x[:-1]])


class _Words:
    """Number of each frequent word by its hash: 0 the most frequent; all others get ``len(self)``."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def __len__(self):
        return len(self.order)

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self) - 1)
        return np.where(self.sorted[at] == words, self.order[at], len(self))


def _count(documents: DataFrame, code) -> DataFrame:
    """Sum over the whole corpus how often each code occurs; ``code`` maps words to numbers."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            yield _tally(code(_sequence(batch.column(0))[0]))

    return documents.select("text").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _dense(counts: DataFrame, shape: tuple) -> np.ndarray:
    rows = counts.toPandas()
    out = np.zeros(int(np.prod(shape)))
    out[rows["code"].to_numpy(np.int64)] = rows["n"]
    return out.reshape(shape)


def _xlogx(x):
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, fixed: dict[int, int]) -> np.ndarray:
    """Class of each word from the counts of word pairs; ``fixed`` words keep theirs and share it with none."""
    n = len(pairs)
    classes = np.arange(n) % CLASSES
    for word, own in fixed.items():
        classes[word] = own
    member = np.eye(_ALL)[classes]
    joint = member.T @ pairs @ member
    for _ in range(SWEEPS):
        moved = 0
        for w in range(n):
            if w in fixed:
                continue
            old, self_pair = classes[w], pairs[w, w]
            after = np.bincount(classes, pairs[w], _ALL)
            before = np.bincount(classes, pairs[:, w], _ALL)
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] += self_pair
            after[old] -= self_pair
            before[old] -= self_pair
            row, column = _xlogx(joint + after) - _xlogx(joint), _xlogx(joint.T + before) - _xlogx(joint.T)
            both = np.diag(joint)
            gain = (row.sum(1) + column.sum(1) - np.diag(row) - np.diag(column)
                    + _xlogx(both + after + before + self_pair) - _xlogx(both))
            for margin, more in ((joint.sum(1), after.sum() + self_pair), (joint.sum(0), before.sum() + self_pair)):
                gain -= _xlogx(margin + more) - _xlogx(margin)
            new = int(gain[:CLASSES].argmax())
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += self_pair
            classes[w] = new
            moved += new != old
        if not moved:
            break
    return classes


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Numbers as one binary value per text."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.array((values.itemsize * bounds).astype(np.int32)).buffers()[1], pa.py_buffer(values.tobytes())])


def _numbered(batches: Iterator[pa.RecordBatch], words) -> Iterator[pa.RecordBatch]:
    """Every text as the numbers of its words, and the hashes of those that have none, in order."""
    number = _Words(words.value)
    for batch in pieces(batches, 0):
        sequence, ends = _sequence(batch.column(0))
        numbers, bounds = number(sequence), np.concatenate([[0], ends])
        rare = numbers == len(number)
        yield pa.RecordBatch.from_arrays([
            _binary(numbers.astype(np.int32), bounds),
            _binary(sequence[rare], np.concatenate([[0], np.cumsum(rare)])[bounds])], names=["numbers", "rare"])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all tokens of some texts, and the hashes of those without one."""
    for batch in batches:
        numbers = text_bytes(batch.column(0))[0].view(np.int32)
        if len(numbers):
            yield numbers, text_bytes(batch.column(1))[0].view(np.uint64)


def _core_pairs(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How often each of the first words stands before each other one; the last number is any other word."""
    for numbers, _ in _tokens(batches):
        numbers = np.minimum(numbers, width - 1).astype(np.int64)
        yield _tally(_previous(numbers) * width + numbers)


def _may_move(word: np.ndarray, kind: np.ndarray, turn: int) -> np.ndarray:
    """Words whose turn it is to change their class, and those without one."""
    return (kind == _OTHER) | (kind != _STOP) & ((word >> 7 & 1) == turn)


def _beside(batches: Iterator[pa.RecordBatch], words, kinds, turn: int) -> Iterator[pa.RecordBatch]:
    """How often each class stands before each word, and after it (these codes follow the others).

    Frequent words that keep their class this time are added up by class, under no word.
    """
    moving = np.append(_may_move(words.value.view(np.int64), kinds.value[:-1], turn), True)
    settled = np.zeros(2 * _ALL * _ALL, np.int64)
    for numbers, rare in _tokens(batches):
        near, seen = kinds.value[numbers], 0
        before, after = _previous(near), np.append(near[1:], near[:1])
        moves = moving[numbers]
        own = 2 * _ALL * near[~moves]
        for code in (own + before[~moves], own + _ALL + after[~moves]):
            settled += np.bincount(code, minlength=len(settled))
        numbers, before, after = numbers[moves], before[moves], after[moves]
        for at in range(0, len(numbers), PART):
            part = numbers[at:at + PART].astype(np.int64)
            without = part == len(words.value)
            own, place = np.unique(rare[seen:seen + np.count_nonzero(without)], return_inverse=True)
            seen += len(place)
            part[without] += place
            names = np.concatenate([words.value, own]).view(np.int64)
            codes, n = np.unique(np.concatenate([2 * _ALL * part + before[at:at + PART],
                                                 2 * _ALL * part + _ALL + after[at:at + PART]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names[codes // (2 * _ALL)]), pa.array((codes % (2 * _ALL)).astype(np.int32)),
                                              pa.array(n)], names=["word", "code", "n"])
    code = np.flatnonzero(settled)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(code), pa.int64()), pa.array(code.astype(np.int32)), pa.array(settled[code])],
                                     names=["word", "code", "n"])


def _before_rare(batches: Iterator[pa.RecordBatch], words) -> Iterator[pa.RecordBatch]:
    """Words without a number, each with the word before it."""
    for numbers, rare in _tokens(batches):
        without = numbers == len(words.value)
        names = np.append(words.value, np.uint64(0))[numbers]
        names[without] = rare
        yield pa.RecordBatch.from_arrays([pa.array(x[without].view(np.int64)) for x in (_previous(names), names)],
                                         names=["before", "after"])


def _best_classes(batches: Iterator[pa.RecordBatch], fit: np.ndarray, turn: int) -> Iterator[pa.RecordBatch]:
    """Give each word whose turn it is, and each without a class, the class that suits the classes beside it best."""
    for batch in batches:
        word, old, beside = batch["word"].to_numpy(), batch["class"].to_numpy(), batch["beside"]
        entries, around = beside.flatten(), np.zeros((len(word), 2 * _ALL))
        row = np.repeat(np.arange(len(word)), np.asarray(beside.value_lengths().fill_null(0)))
        around[row, entries.field(0).to_numpy()] = entries.field(1).to_numpy()
        new = np.where(_may_move(word, old, turn), (around @ fit).argmax(1), old)
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], batch["number"], pa.array(new.astype(np.int32))],
                                         names=["word", "n", "number", "class"])


def predictability(joint: np.ndarray) -> float:
    """Log probability of all classes, each after the one before it, less that of the classes alone."""
    return _xlogx(joint).sum() - _xlogx(joint.sum(0)).sum() - _xlogx(joint.sum(1)).sum() + _xlogx(joint.sum())


def _most_frequent(counts: DataFrame) -> np.ndarray:
    """The most frequent words, ``FREQUENT`` at most, in falling order."""
    level = F.floor(8 * F.log2("n"))
    least, taken = 0, 0
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += r["count"]
        if taken > FREQUENT:
            least = r["level"] + 1
            break
    top = counts.where(level >= least).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    return word[np.lexsort((word, -n))]


def _fit_classes(documents: DataFrame, counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``(word, n, number, class)`` of every word, and how often each class stands before each other one.

    Words with a number are the most frequent ones; 0 is the end of a text.
    """
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "word-classes")
    names = np.append(int(_END), _most_frequent(counts.where(F.col("word") != int(_END))))
    words = spark.sparkContext.broadcast(names.view(np.uint64))
    texts = scratch.store(documents.select("text").mapInArrow(partial(_numbered, words=words), "numbers binary, rare binary"), "texts")

    core = min(CORE, len(names))
    pairs = texts.mapInArrow(partial(_core_pairs, width=core + 1), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    kinds = np.full(len(names) + 1, _OTHER, np.int32)
    kinds[:core] = exchange(_dense(pairs, (core + 1, core + 1)), {0: _STOP, core: _OTHER})[:-1]
    numbers = spark.createDataFrame(pa.table({"word": names, "number": np.arange(len(names), dtype=np.int32), "class": kinds[:-1]}))
    classes = scratch.store(counts.join(numbers, "word", "left").select(
        "word", "n", "number", F.coalesce("class", F.lit(_OTHER)).alias("class")), "classes-0")

    tokens, reached, sweep = max(1, counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]), -np.inf, 0
    while True:
        shared = spark.sparkContext.broadcast(kinds)
        found = texts.mapInArrow(partial(_beside, words=words, kinds=shared, turn=sweep % 2), "word long, code int, n long")             .groupBy("word", "code").agg(F.sum("n").alias("times"))             .groupBy("word").agg(F.collect_list(F.struct("code", "times")).alias("beside"))  # 2 * _ALL entries at most
        beside = scratch.store(found.join(classes, "word", "full"), f"beside-{sweep}")
        near = _dense(beside.select("class", F.inline("beside")).groupBy((F.coalesce(F.col("class") * 2 * _ALL, F.lit(0)) + F.col("code")).alias("code"))
                      .agg(F.sum("times").alias("n")), (_ALL, 2 * _ALL))
        now = predictability(near[:, _ALL:]) / tokens
        if now < reached + LEAST_GAIN:
            break
        likely = near.reshape(_ALL, 2, _ALL) + 0.5
        fit = np.log(likely / likely.sum(2, keepdims=True)).reshape(_ALL, 2 * _ALL)[:CLASSES].T
        classes = scratch.store(beside.where("word is not null").mapInArrow(partial(_best_classes, fit=fit, turn=sweep % 2),
                                                  "word long, n long, number int, class int"), f"classes-{sweep + 1}")
        moved = classes.where("number is not null").select("number", "class").toArrow()
        kinds = kinds.copy()
        kinds[moved["number"].to_numpy()] = moved["class"].to_numpy()
        scratch.drop(f"beside-{sweep}")
        scratch.drop(f"classes-{sweep}")
        reached, sweep = now, sweep + 1

    joint = near[:, _ALL:].copy()
    joint[:, _OTHER] = 0
    kind = classes.select("word", "class")
    to_rare = texts.mapInArrow(partial(_before_rare, words=words), "before long, after long").groupBy("before", "after").count()         .join(kind.toDF("before", "a"), "before").join(kind.toDF("after", "b"), "after")
    joint += _dense(to_rare.groupBy((F.col("a") * _ALL + F.col("b")).alias("code")).agg(F.sum("count").alias("n")), (_ALL, _ALL))
    scratch.drop("texts")
    return classes, joint


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Per text: both models' sums over its frequent words, and its other words with what stands beside them."""
    words, counts, classes, steps, share = shared.value
    number = _Words(words)
    counted, known = np.append(np.log10(counts + UNSEEN), 0), np.append(counts > 0, False)
    classes, share = np.append(classes, -1), np.append(share, 0)
    made = TaskContext.get().partitionId() << 40
    for batch in pieces(batches, 1):
        sequence, ends = _sequence(batch.column(1))
        which = number(sequence)
        kind = classes[which]
        before, after = _previous(kind), np.append(kind[1:], kind[:1])
        firsts = np.concatenate([[0], ends[:-1]])
        other = kind < 0
        others = np.add.reduceat(other.astype(np.int64), firsts)
        following = np.append(sequence[1:], sequence[:1]).view(np.int64)[other]
        beside = pa.StructArray.from_arrays([
            pa.array(sequence[other].view(np.int64)), pa.array(before[other]), pa.array(after[other]),
            pa.array(following, mask=after[other] >= 0)], names=["word", "before", "after", "next"])
        yield pa.RecordBatch.from_arrays([
            pa.array(made + np.arange(len(batch))), batch.column(0), pa.array(ends - firsts),
            pa.array(np.add.reduceat(known[which].astype(np.int64), firsts)),
            pa.array(np.add.reduceat(counted[which], firsts)),
            pa.array(np.add.reduceat(np.where(other | (before < 0), 0, steps[before, kind]) + share[which], firsts)),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(others)]).astype(np.int32)), beside),
        ], names=["number", "doc_id", "n_tokens", "known", "base", "class_score", "others"])
        made += len(batch)


def class_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Words are runs without white space, A-Z as a-z; each text ends with one more
    token.  ``base_score`` is the text's log10 probability by word counts alone,
    ``score`` by the class model; ``n_known`` counts tokens that ``training``
    has.  A null or empty text is just its end.  With no training rows all
    tokens are unknown and both scores still are finite.
    """
    counts = stored(_count(training, lambda x: x).withColumnRenamed("code", "word"), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    numbered, pairs = _fit_classes(training, counts)
    classes = numbered.select("word", "n", "class")
    seen = (pairs.sum(0) + UNSEEN) / (pairs.sum() + UNSEEN * _ALL)
    steps = np.log10((pairs + 5 * seen) / (pairs.sum(1)[:, None] + 5))
    # A word that training lacks is as likely after any class as by word counts alone.
    steps[:, _OTHER] = np.log10(UNSEEN / (totals[0] + UNSEEN * (totals[1] + 1)))
    held = np.log10(np.maximum(pairs.sum(0), 1))

    top = numbered.where("number is not null").select("word", "n", "class").toArrow()
    words, often, kinds = top["word"].to_numpy(), top["n"].to_numpy().astype(float), top["class"].to_numpy()
    if not len(words):
        words, often, kinds = np.array([int(_END)]), np.zeros(1), np.array([_STOP])
    shared = documents.sparkSession.sparkContext.broadcast(
        (words.view(np.uint64), often, kinds, steps, np.log10(np.maximum(often, 1)) - held[kinds]))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_score, shared=shared), f"number long, doc_id {id_type}, n_tokens long, known long, base double, "
        "class_score double, others array<struct<word:long,before:long,after:long,next:long>>"), "class-scores")

    def entry(table: np.ndarray, at):
        return F.get(F.expr(f"array({','.join(f'{x!r}D' for x in table.ravel().tolist())})"), at.cast("int"))

    kind = F.coalesce("class", F.lit(_OTHER))
    rare = texts.select("number", F.inline("others")).join(classes, "word", "left").withColumn("class", kind)
    single = (F.when(F.col("before") >= 0, entry(steps, F.col("before") * _ALL + F.col("class"))).otherwise(0.0)
              + F.when(F.col("after") >= 0, entry(steps, F.col("class") * _ALL + F.col("after"))).otherwise(0.0)
              + F.when(F.col("n").isNull(), 0.0).otherwise(F.log10("n") - entry(held, F.col("class"))))
    double = rare.where("next is not null").select("number", F.col("next").alias("word"), F.col("class").alias("before")) \
        .join(classes, "word", "left").select("number", entry(steps, F.col("before") * _ALL + kind).alias("part"),
                                              F.lit(0.0).alias("log"), F.lit(0).alias("found"))
    others = (rare.select("number", single.alias("part"), F.log10(F.coalesce("n", F.lit(0)) + UNSEEN).alias("log"),
                          F.col("n").isNotNull().cast("int").alias("found")).union(double)
              .groupBy("number").agg(F.sum("part").alias("part"), F.sum("log").alias("log"), F.sum("found").alias("found")))
    return texts.drop("others").join(others, "number", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(totals[0])).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("log", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(totals[0] + UNSEEN * (totals[1] + 1)))).alias("base_score"),
        (F.col("class_score") + F.coalesce("part", F.lit(0.0))).alias("score"))
