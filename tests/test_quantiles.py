"""Exact quantiles by rank, against Spark's own percentile, which keeps all values in one task."""

import random

from pyspark.sql import functions as F

from tablewash.operators import quantiles

PROBS = (0.0, 0.25, 0.5, 0.9, 1.0)


def test_quantiles_equal_percentile(spark):
    r = random.Random(4)
    rows = [("many", r.gauss(0, 1e6)) for _ in range(5000)] + [("one", 7.5)] * 3000 + [("two", float(k % 2)) for k in range(9)]
    rows += [(None, r.random()) for _ in range(100)] + [("many", None), ("none", None), ("two", -0.0)]
    df = spark.createDataFrame(rows, "key string, value double")
    counts = df.where("value is not null").groupBy("key", "value").agg(F.count("*").alias("n"))
    spread = quantiles.by_rank(counts.repartition(1)).drop("block")
    for ranked in (quantiles.by_rank(counts),
                   spread.repartitionByRange(7, "key", "value").withColumn("block", F.spark_partition_id()).checkpoint()):
        got = {x.key: (x.total, x.q) for x in quantiles.exact_quantiles(ranked, PROBS).collect()}
        want = {x.key: (x.n, x.q) for x in df.where("value is not null").groupBy("key").agg(
            F.count("*").alias("n"), F.percentile("value", F.array(*map(F.lit, PROBS))).alias("q")).collect()}
        assert got == want


def test_columns_without_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "a double, b int")
    assert quantiles.column_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, [0.5]) == {"a": [None], "b": [1.5]}
    assert quantiles.column_quantiles(df.limit(0), {"a": F.col("a")}, [0.5]) == {"a": [None]}
    assert quantiles.column_quantiles(df, {}, [0.5]) == {}


def test_quantiles_that_are_values_of_the_table(spark):
    counts = spark.createDataFrame([("a", 1.0, 1), ("a", 2.0, 2), ("a", 9.0, 1), ("b", 5.0, 1)], "key string, value double, n bigint")
    found = quantiles.exact_quantiles(quantiles.by_rank(counts), (0.25, 0.5, 0.8), between=False).collect()
    assert {r.key: r.q for r in found} == {"a": [1.0, 2.0, 9.0], "b": [5.0, 5.0, 5.0]}
