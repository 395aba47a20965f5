"""Column profiles: missing values, distinct counts, descriptive statistics,
box-plot figures and histograms.

Each profile is one or two aggregate jobs over the whole table, batched over
all columns (partial aggregation happens map-side, so only one small row per
task crosses the shuffle).  The per-column results are a few rows and are
shaped into a small DataFrame on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.numbers import nan_to_null
from tablewash.operators.quantiles import column_quantiles
from tablewash.operators.value_counts import value_counts
from tablewash.schema import missing_expr, percent_1dp, present_value, string_columns, type_name

#: Rows of the quantiles used everywhere: first quartile, median, third quartile.
QUARTILES = (0.25, 0.5, 0.75)


def _count_true(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def missing_counts(df: DataFrame, columns=None) -> tuple[int, dict[str, int]]:
    """Row count and missing count per column, in one job."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [_count_true(missing_expr(df, c)).alias(f"m{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).first()
    return row["__n"], {c: (row[f"m{i}"] or 0) for i, c in enumerate(columns)}


def approx_distinct_counts(df: DataFrame, values: dict[str, Column], rsd: float = 0.01) -> dict[str, int]:
    """HyperLogLog++ distinct estimates of several value columns.

    The columns are unpivoted to ``(column, 64-bit hash)`` and grouped, so
    each group carries one sketch; many sketches in one aggregate row would
    make a buffer too wide for generated code.
    """
    names = list(values)
    if not names:
        return {}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.when(v.isNotNull(), F.xxhash64(v)).alias("h"))
        for i, v in enumerate(values.values())])).alias("p")
    est = (df.select(pairs).groupBy("p.k").agg(F.approx_count_distinct("p.h", rsd).alias("d")).collect())
    found = {r["k"]: r["d"] for r in est}
    return {c: found.get(i, 0) for i, c in enumerate(names)}


def column_summary(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: type, missing count and percentage, distinct present values.

    ``approx=True`` estimates the distinct counts with HyperLogLog++ (relative
    standard deviation ``rsd``) so that memory stays bounded on huge tables.
    """
    cols = df.columns
    if approx:
        n, missing = missing_counts(df)
        distinct = approx_distinct_counts(df, {c: present_value(df, c) for c in cols}, rsd)
    else:
        found = {r["column"]: r for r in value_counts(df).groupBy("column").agg(
            F.sum("n").alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
            F.count("value").alias("distinct")).collect()}
        n = max((r["n"] for r in found.values()), default=0)
        missing, distinct = ({c: found[c][k] if c in found else 0 for c in cols} for k in ("missing", "distinct"))
    rows = [(c, type_name(df, c), missing[c], percent_1dp(missing[c], n), distinct[c]) for c in cols]
    distinct_name = "n_distinct_est" if approx else "n_distinct"
    schema = T.StructType([
        T.StructField("column", T.StringType()), T.StructField("dtype", T.StringType()),
        T.StructField("n_missing", T.LongType()), T.StructField("missing_pct", T.DoubleType()),
        T.StructField(distinct_name, T.LongType())])
    return df.sparkSession.createDataFrame(rows, schema)


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value: count and percentage."""
    n, counts = missing_counts(df)
    rows = [(c, m, percent_1dp(m, n)) for c, m in counts.items() if m > 0]
    return df.sparkSession.createDataFrame(rows, "column string, n_missing bigint, missing_pct double")


def completeness(df: DataFrame) -> DataFrame:
    """Share of filled cells as a percentage (one row)."""
    n, counts = missing_counts(df)
    cells = n * len(df.columns)
    missing = sum(counts.values())
    pct = percent_1dp(cells - missing, max(cells, 1)) if cells else 100.0
    return df.sparkSession.createDataFrame(
        [(n, len(df.columns), missing, pct)],
        "n_rows bigint, n_columns int, missing_cells bigint, completeness_pct double")


def text_summary(df: DataFrame, max_columns: int = 10) -> DataFrame:
    """Distinct and missing counts of the first text columns, in schema order."""
    summary = {r["column"]: r for r in column_summary(df.select(*string_columns(df)[:max_columns])).collect()}
    rows = [(i, c, r["n_distinct"], r["n_missing"]) for i, (c, r) in enumerate(summary.items())]
    return df.sparkSession.createDataFrame(
        rows, "position int, column string, n_distinct bigint, n_missing bigint")


# --------------------------------------------------------------------------
# numeric statistics


def numeric_value_columns(df: DataFrame, columns) -> dict[str, Column]:
    """Numeric columns as doubles with NaN read as NULL."""
    return {c: nan_to_null(F.col(c).cast("double")) for c in columns}


def numeric_stats(df: DataFrame, values: dict[str, Column], probs=QUARTILES) -> dict[str, dict]:
    """Count, mean, sample std, min, max and exact quantiles of each value column."""
    aggs = []
    for i, v in enumerate(values.values()):
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    quantiles = column_quantiles(df, values, probs)
    return {c: {"n": row[f"n{i}"], "mean": row[f"a{i}"], "std": row[f"s{i}"] if row[f"n{i}"] > 1 else None,
                "min": row[f"lo{i}"], "max": row[f"hi{i}"], "q": quantiles[c]} for i, c in enumerate(values)}


def describe_numeric(df: DataFrame, columns) -> DataFrame:
    """count, mean, std (n-1), min, quartiles and max of numeric columns."""
    stats = numeric_stats(df, numeric_value_columns(df, columns))
    rows = [(c, s["n"], s["mean"], s["std"], s["min"], s["q"][0], s["q"][1], s["q"][2], s["max"])
            for c, s in stats.items()]
    return df.sparkSession.createDataFrame(
        rows, "column string, n bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")


def fences(q1, q3, k: float = 1.5):
    """IQR and the fences ``q1 - k*iqr`` and ``q3 + k*iqr`` (all None without values)."""
    if q1 is None or q3 is None:
        return None, None, None
    iqr = q3 - q1
    return iqr, q1 - k * iqr, q3 + k * iqr


def box_stats(df: DataFrame, values: dict[str, Column], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends and flier counts per value column (two jobs)."""
    stats = numeric_stats(df, values)
    aggs = []
    bounds = {}
    for i, (c, v) in enumerate(values.items()):
        q1, _, q3 = stats[c]["q"]
        _, lo, hi = fences(q1, q3, k)
        bounds[c] = (lo, hi)
        if lo is None:
            continue
        inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
        aggs += [F.min(F.when(inside, v)).alias(f"wl{i}"), F.max(F.when(inside, v)).alias(f"wh{i}"),
                 _count_true(v.isNotNull() & ~inside).alias(f"f{i}")]
    row = df.agg(*aggs).first() if aggs else None
    rows = []
    for i, c in enumerate(values):
        s = stats[c]
        lo, _ = bounds[c]
        if lo is None:
            rows.append((c, s["n"], None, None, None, None, None, 0))
        else:
            rows.append((c, s["n"], s["q"][0], s["q"][1], s["q"][2], row[f"wl{i}"], row[f"wh{i}"], row[f"f{i}"] or 0))
    return df.sparkSession.createDataFrame(
        rows, "column string, n bigint, q1 double, median double, q3 double, "
              "whisker_low double, whisker_high double, n_fliers bigint")


def bin_edges(lo: float, hi: float, bins: int) -> list[tuple[float, float]]:
    """Edges of equal-width bins over ``[lo, hi]``; a single value gets a unit range."""
    if lo < hi:
        w = (hi - lo) / bins
        return [(lo + b * w, lo + (b + 1) * w) for b in range(bins)]
    return [(lo - 0.5 + b / bins, lo - 0.5 + (b + 1) / bins) for b in range(bins)]


def histogram(df: DataFrame, values: dict[str, Column], bins: int = 25) -> DataFrame:
    """Counts in equal-width bins over each column's own range, empty bins included.

    A first job finds each column's range; a second numbers every value's bin
    and counts by (column, bin), so a few rows per task are exchanged.
    """
    ranges = df.agg(*[F.struct(F.min(v), F.max(v)).alias(f"r{i}") for i, v in enumerate(values.values())]).first()
    edges = {c: bin_edges(lo, hi, bins) for c, (lo, hi) in zip(values, ranges) if lo is not None}
    if not edges:
        return df.sparkSession.createDataFrame([], "column string, bin int, lo double, hi double, count bigint")

    def number(v: Column, of: list[tuple[float, float]]) -> Column:
        """The bin of a value by its width, put right by one where rounding crossed an edge."""
        lows = F.array(*[F.lit(a) for a, _ in of])
        near = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((v - of[0][0]) / (of[0][1] - of[0][0])))).cast("int")
        return F.when(v.isNull(), None).when(v < F.get(lows, near), near - 1).when(v >= F.get(lows, near + 1), near + 1).otherwise(near)

    placed = F.array(*[F.struct(F.lit(c).alias("column"), number(values[c], e).alias("bin")) for c, e in edges.items()])
    counted = df.select(F.explode(placed).alias("p")).where("p.bin is not null").groupBy("p.column", "p.bin").count()
    every = df.sparkSession.createDataFrame([(c, b, a, z) for c, e in edges.items() for b, (a, z) in enumerate(e)],
                                            "column string, bin int, lo double, hi double")
    return every.join(counted, ["column", "bin"], "left").select(
        "column", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("count")).orderBy("column", "bin")
