"""Near-duplicate groups by minima of hashes, against all pairs of small made-up texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tablewash.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(300)}" for _ in range(n))


def edited(text, seed, words):
    r, out = random.Random(seed), text.split()
    for k in r.sample(range(len(out)), words):
        out[k] = f"new{r.randrange(9999)}"
    return " ".join(out)


def expected(rows):
    """``(id, set size, smallest reachable id, kept)`` of every row by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    out = []
    for k, (own, _) in enumerate(rows):
        ids = [rows[i][0] for i in range(len(rows)) if group[i] == group[k] and rows[i][0] is not None]
        low = min(ids) if sets[k] and ids else own
        out.append((own, len(sets[k]), low, own == low))
    return sorted(out, key=str)


def test_groups_equal_all_pairs(spark):
    base = prose(1, 200)
    rows = [(None, prose(2, 30)), (1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "TWO  words"), (6, prose(3, 20_000)),
            (7, edited(prose(3, 20_000), 1, 300)), (None, None)]
    rows += [(100 + k, edited(base, k, k % 9)) for k in range(60)]  # similarities on both sides of the limit
    rows += [(50, base)] * 3 + [(200 + k, prose(60 + k, 40)) for k in range(10)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit(1), "keys": F.lit("x")})
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(df).collect()), key=str)
    assert got == expected(rows)
    named = df.select(F.col("doc_id").cast("string").alias("name"), F.col("text").alias("body"))
    assert minhash.near_duplicates(named, "name", "body").count() == len(rows)
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_large_groups_in_blocks(spark, monkeypatch):
    """Blocks of two sets find the same groups as one block."""
    monkeypatch.setattr(minhash, "BLOCK_SETS", 2)
    base = prose(5, 150)
    rows = [(k, edited(base, k, k % 5)) for k in range(40)]
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept)
                  for r in minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == expected(rows)


def test_signatures_estimate_similarity():
    common = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    minima = minhash.signatures(np.concatenate([common[:2000], common[1000:]]), np.array([0, 2000, 4000]))
    assert abs((minima[0] == minima[1]).mean() - 1 / 3) < 0.12
