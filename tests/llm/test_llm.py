"""Training-text operators on small made-up rows, against brute force or exact expectations."""

import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewash.llm import (class_model, decontaminate, language, mixing, pseudonyms, quality, sharding, similar, sketches,
                           token_counts)

DOCS = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(words)}" for _ in range(n))


def edited(text, seed, share):
    r = random.Random(seed)
    return " ".join(w if r.random() > share else f"new{r.randrange(9999)}" for w in text.split())


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, blanks, repeated rows and ids, upper case, one very long text, copies near and exact."""
    base, out = prose(1, 120), [(None, prose(2, 30), None), (1, None, "a"), (2, "", "a"), (3, " \n\t", "b")]
    out += [(4, "two words", "b"), (5, "TWO words", "b"), (5, "two  words", None), (6, prose(3, 20_000), "a")]
    out += [(10 + k, edited(base, k, 0.02 * (k % 4)), "hot") for k in range(30)]
    out += [(50, base, "hot")] * 3 + [(60 + k, prose(60 + k, 40), "c") for k in range(10)]
    return out


def word_sets(rows):
    sets = []
    for _, text, _ in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    return sets


def test_similar_groups_equal_brute_force(spark, rows):
    got = similar.similar_groups(spark.createDataFrame(rows, DOCS)).collect()
    sets, parent = word_sets(rows), list(range(len(rows)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for k, row in enumerate(rows):
        groups[root(k)].append(row[0])
    low = {k: min((x for x in ids if x is not None), default=None) for k, ids in groups.items()}
    want = Counter((row[0], len(sets[k]), low[root(k)]) for k, row in enumerate(rows))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert similar.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_contaminated_finds_replaced_words_and_leaves_others(spark):
    item = prose(7, 40)
    docs = [(1, prose(8, 50) + " " + item.upper() + ". " + prose(9, 5), ""), (2, edited(item, 3, 0.1), ""),
            (3, prose(10, 300), ""), (4, None, ""), (5, "", ""), (6, " ".join(item.split()[:8]), "")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(1, item), (2, None), (3, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1)}


def test_token_counts_equal_the_tokenizer(spark, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [r[1] for r in rows] + ["a<|endoftext|>b", "it's  we'll\n\n x", "héllo 日本語 ½ ١٢", "࢏ x", "é" * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    want = {k: len(tokenizer.encode(t or "", add_special_tokens=False)) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(df, path).collect()} == want


def test_language_and_quality_on_held_out_texts(spark):
    letters = {"x": "abcde", "y": "defgh"}  # two invented languages
    r = random.Random(5)
    make = lambda s: " ".join("".join(r.choice(s) for _ in range(4)) for _ in range(30))
    docs = [(k, make(letters["xy"[k % 2]]), "xy"[k % 2]) for k in range(200)] + [(900, "123 !", None), (901, None, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language.fit(df.where("doc_id < 100"))
    got = {r.doc_id: r.p.lang_pred for r in df.select("doc_id", language.predicted(model, F.col("text")).alias("p"))
           .collect()}
    assert all(got[k] == "xy"[k % 2] for k in range(100, 200)) and got[900] == got[901] == "und"

    x = np.random.default_rng(1).random((2000, 14))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # only the pair explains it
    additive = quality.fit_additive(x[:1500], y[:1500])
    assert ((additive.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9


def test_mix_meets_targets_and_shards_are_even(spark, rows):
    df = spark.createDataFrame(rows, DOCS).withColumn("size", mixing.word_count())
    mix = mixing.mixed(df).cache()
    by_source = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 2 * r["size"] for r in by_source)
    assert abs(sum(r.target for r in by_source) - 1.5 * sum(r["size"] for r in by_source)) < 1e-3
    assert mixing.taken_texts(mix).agg(F.sum(mixing.word_count())).first()[0] == sum(r.taken for r in by_source)
    shards = defaultdict(list)
    for r in sharding.sharded(df, 7).collect():
        shards[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1 and len(shards) == 7


def test_next_row_and_likeness(spark):
    docs = [(k * k, prose(k, 50 + 20 * k)) for k in range(40)] + [(None, "last")]
    df = sketches.sketch(spark.createDataFrame(docs, "doc_id long, text string"), "text", "s")
    got = {r.doc_id: r for r in sketches.with_next(df, ["text", "s"]).withColumn(
        "self", sketches.likeness(F.col("s"), F.col("s"))).collect()}
    order = [k * k for k in range(39, -1, -1)] + [None]
    texts = dict(docs)
    assert all(got[a].next_text == texts[b] for a, b in zip(order, order[1:] + order[:1]))
    assert all(r.self == 1.0 for r in got.values())


def test_sketches_tell_containment_of_short_and_long_texts(spark):
    """Against exact sets of runs: short texts inside a long one, unrelated ones, repeated lines, and joined texts."""
    long = prose(71, 6000, 4000).split()
    texts = {0: " ".join(long)} | {k: " ".join(long[40 * k:40 * k + 8 * (k % 10 + 3)]) for k in range(1, 101)}
    texts |= {200: " ".join([prose(72, 20)] * 30), 201: "again " * 500, 202: "other " * 500}
    df = sketches.sketch(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "text", "s")
    whole = df.where("doc_id = 0").select(F.col("s").alias("whole"))
    got = {r.doc_id: r for r in df.crossJoin(whole).select(
        "doc_id", "s", sketches.likeness(F.col("s"), F.col("whole")).alias("inside"),
        sketches.kept(F.concat("s", "whole")).alias("both"), "whole").collect()}
    inside = [got[k].inside for k in range(1, 101)]
    assert sum(x == 1.0 for x in inside) >= 97  # a text without a low hash cannot be told
    assert all(got[k].inside == 0.0 and len(got[k].s) > 0 for k in (200, 201, 202)) and got[201].s != got[202].s
    assert all(r.both == sorted({*r.s, *r.whole} if len(r.s) > 1 or r.s[0] < 2**30 else r.whole) for r in got.values())


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for this test; the second card number fails its check digit.
    text = "Card 4111 1111 1111 1111, not 4111111111111112, born 1987-03-05, leap 2000-02-29, 078-05-1120, " \
           "(212) 555-0147 at 10.1.2.3 or ann@example.org."
    df = spark.createDataFrame([(1, text), (2, "again 1987-03-05"), (3, None), (4, "clean 2023-13-45")],
                               "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(df, "k1").collect()}
    new = got[1].text
    shape = lambda t: re.sub(r"\d", "9", t.split(" at ")[0])
    assert got[1].n_replaced == 7 and shape(new) == shape(text) and "4111111111111112" in new
    assert not any(v in new for v in ("4111 1111", "1987-03-05", "078-05-1120", "555-0147", "10.1.2.3", "ann@"))
    assert got[2].text.split()[1] in new and "-02-29" in new
    assert got[3].text is None and got[4].text == "clean 2023-13-45"
    digits = [int(c) for c in re.search(r"Card ([\d ]+)", new)[1].replace(" ", "")][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_class_scores(spark, rows):
    df = spark.createDataFrame(rows, DOCS)
    got = class_model.class_scores(df, df.where("doc_id > 9")).collect()
    counts = Counter()
    for i, text, _ in rows:
        if i is not None and i > 9:
            counts.update([*WORD.findall(text.lower()), None])
    total = sum(counts.values())
    want = Counter()
    for i, text, _ in rows:
        tokens = [*WORD.findall((text or "").lower()), None]
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        want[(i, len(tokens), sum(t in counts for t in tokens), round(base, 4))] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert all(r.train_tokens == total and np.isfinite(r.score) for r in got)


def test_rare_words_have_classes_of_their_own(spark):
    r = random.Random(5)
    frequent = [i for i in range(33_500) for _ in range(2)]
    nouns, verbs = (r.sample(frequent, len(frequent)) + list(range(40_000, 40_400)) for _ in range(2))
    phrases = [f"the noun{a} to verb{b}" for a, b in zip(nouns, verbs)]
    training = spark.createDataFrame([(k, " ".join(phrases[k::100])) for k in range(100)], "doc_id long, text string")
    rare = range(40_000, 40_400)
    texts = [" ".join(f"the {a}{i} to {b}{i}" for i in rare) for a, b in (("noun", "verb"), ("verb", "noun"))]
    usual, swapped = (x.score for x in class_model.class_scores(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), training).orderBy("doc_id").collect())
    assert usual > swapped + 100


def test_pipeline_runs_on_odd_and_empty_tables(spark, rows, tmp_path):
    import corpus_pipeline

    for name, docs, lang in (("odd", rows, "x"), ("unlabelled", rows, None), ("empty", [], "x")):
        folder = f"{tmp_path}/{name}"
        spark.createDataFrame(docs, DOCS).withColumns({"lang": F.lit(lang).cast("string"), "key": F.lit(1), "size": F.lit(2)}) \
            .write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, prose(61, 40))], "item_id long, text string") \
            .write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert result.columns == ["doc_id", "text", "source", "lang", "key", "size", "shard", "slot"]
        ids = {r.doc_id for r in result.collect()}
        assert not ids & {1, 2, 3, 50, 61} and (not docs or 62 in ids)


def test_texts_are_exchanged_once_to_find_the_next(spark, capsys):
    rows = spark.createDataFrame([(k, f"text {k}") for k in range(20)], "doc_id long, text string")
    sketches.with_next(rows, ["text"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_words_that_keep_their_class_are_counted_by_class():
    stop, width = class_model._STOP, class_model._ALL
    names = np.array([1, 128, 2], np.uint64)  # the end of a text, a word of the second turn and one of the first
    kinds = np.array([stop, 3, 4, class_model._OTHER], np.int32)
    text = pa.RecordBatch.from_arrays([pa.array([np.array([1, 2, 0], np.int32).tobytes()]), pa.array([b""])], names=["numbers", "rare"])
    found = class_model._beside(iter([text]), SimpleNamespace(value=names), SimpleNamespace(value=kinds), turn=0)
    assert {(r["word"], r["code"]): r["n"] for batch in found for r in batch.to_pylist()} == {
        (2, 3): 1, (2, width + stop): 1,
        (None, 2 * width * 3 + stop): 1, (None, 2 * width * 3 + width + 4): 1,
        (None, 2 * width * stop + 4): 1, (None, 2 * width * stop + width + 3): 1}
