"""Tidying of texts: the same result as trimming, collapsing and nulling in turn, with one rewrite per text."""

from itertools import product

from pyspark.sql import functions as F

from tablewash.functions.text import UNUSUAL, WS_CHARS, normalize_text


def test_tidied_once_and_right(spark):
    edges = ["", "  ", *WS_CHARS]
    texts = ["".join(t) for t in product(edges, ["", "a", "a b", "a  b", "a\u3000b", "nan", "None", "N/A"], edges)]
    got = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", normalize_text("text").alias("tidy"))
    for r in got.collect():
        want = None if r.text is None else " ".join(r.text.split())
        assert r.tidy == (None if want in ("", "nan", "None") else want), repr(r.text)
    assert str(normalize_text(F.col("text"))).count("regexp_replace") == 1


def test_plain_texts_are_spared_the_search_for_white_space(spark):
    texts = [*[f"a{w}b" for w in WS_CHARS], *[f"{w}a" for w in WS_CHARS], *[f"a{w}" for w in WS_CHARS], "a  b", "a b", "é", "~!"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", normalize_text(F.col("t")).alias("tidy"))
    assert all(r.tidy == " ".join(r.t.split()) for r in df.collect())
    assert UNUSUAL in df._jdf.queryExecution().analyzed().toString()
