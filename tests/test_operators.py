"""Operators on small made-up frames, compared with brute-force versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tablewash.operators import dedup, profile


def _brute_fill(values, how):
    known = [(i, v) for i, v in enumerate(values) if v is not None]
    out = []
    for j, v in enumerate(values):
        if v is not None:
            out.append(v)
            continue
        prev = [(i, x) for i, x in known if i < j]
        nxt = [(i, x) for i, x in known if i > j]
        p = prev[-1] if prev else None
        n = nxt[0] if nxt else None
        if how == "ffill":
            out.append(p[1] if p else None)
        elif how == "bfill":
            out.append(n[1] if n else None)
        elif p and n:
            out.append(p[1] + ((n[1] - p[1]) * (j - p[0])) // (n[0] - p[0]))
        else:
            out.append((p or n)[1] if (p or n) else None)
    return out


def test_dedup_keeps_smallest_id_and_nan_equals_nan(spark):
    rows = [(3, "f", "a", float("nan")), (1, "g", "a", float("nan")), (2, "f", "b", None), (5, "f", "b", None),
            (4, "f", None, 1.0)]
    df = spark.createDataFrame(rows, "row_id bigint, file string, x string, y double")
    kept = sorted(r.row_id for r in dedup.drop_duplicates_keep_first(df, ["x", "y"], "row_id").collect())
    assert kept == [1, 2, 4]
    assert dedup.duplicate_counts(df, ["x", "y"]) == (5, 3)


def test_histogram_bins_cover_all_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 2.5, 10]] + [(None,)], "v double")
    h = profile.histogram(df, {"v": F.col("v")}, 25).collect()
    assert len(h) == 25 and sum(r["count"] for r in h) == 5 and h[-1]["count"] == 1
    one = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h1 = profile.histogram(one, {"v": F.col("v")}, 25).collect()
    assert [r["bin"] for r in h1 if r["count"]] == [12]
