"""Periodic runs of words, against a check of every period and place."""

import random

import numpy as np
import pyarrow as pa

from tablewash.llm import repeats
from tablewash.llm.words import word_hashes


def expected(words):
    """All runs ``(start, length, period)`` found by scanning the words once per period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def made_texts():
    """Texts with planted periods, over few and many different words."""
    r, texts = random.Random(2), []
    for k in range(150):
        words = [f"w{r.randrange(r.choice([2, 3, 50]))}" for _ in range(r.randrange(120))]
        for _ in range(r.randrange(3)):
            part = [f"v{r.randrange(4)}" for _ in range(r.randrange(1, 30))]
            at, size = r.randrange(len(words) + 1), r.randrange(3 * len(part), 5 * len(part) + 30)
            words[at:at] = (part * (size // len(part) + 1))[:size]
        texts.append(words)
    return texts


def test_runs_and_collapsed_texts_equal_a_full_scan(spark):
    texts = [" ".join(w) for w in made_texts()]
    texts += [None, "", " \t\n", "one", "a " * 5000, "A a " * 40, "x y " * 30, "a\x0bb\x0cc\r\n" * 9, texts[3], texts[3],
              " ".join(f"w{k % 700}" for k in range(20_000))]
    df = spark.createDataFrame([(k % 100, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.without_repeats(df).collect())
    want = []
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = expected(words) if k < len(texts) - 1 else [(0, 20_000, 700)]
        want.append((k % 100, len(words), runs, collapse(words, runs)))
    assert got == sorted(want)
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_common_reach_of_all_places():
    words, bounds = word_hashes(pa.array(["a b a b a b c a b a b " * 12 + "d"]))
    sequence = np.append(words, np.uint64(7))
    reach = repeats.CommonReach(sequence, np.zeros(len(sequence), np.int64))
    a, b = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j]).T
    want = [next(k for k in range(len(sequence)) if sequence[i + k] != sequence[j + k]) for i, j in zip(a, b)]
    assert reach(a, b).tolist() == want


def test_cover_holds_every_distance():
    distances = {(a - b) % repeats.CYCLE for a in repeats.COVER for b in repeats.COVER}
    assert distances == set(range(repeats.CYCLE))
