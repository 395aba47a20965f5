"""Finding and masking personal data.

Detection by name is schema-level (no job).  Detection by content samples
the first values of each remaining text column in row order with a top-k
per column (each task keeps its own first k, then they are merged), then
measures pattern shares on those few rows.  Masking is one projection of
native expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.masks import MASK_ORDER, mask_in_order
from tablewash.functions.sensitive import (CONTENT_PATTERNS, CONTENT_SAMPLE_SIZE, CONTENT_SHARE,
                                           name_categories)
from tablewash.schema import string_columns


def detect_by_name(columns) -> dict[str, list[str]]:
    """Categories per column name (columns without a hit are left out)."""
    out = {}
    for c in columns:
        cats = name_categories(c)
        if cats:
            out[c] = cats
    return out


def content_shares(df: DataFrame, columns, order_col: str | None = None,
                   sample_size: int | None = CONTENT_SAMPLE_SIZE) -> DataFrame:
    """Share of sampled values matching each content pattern, per column.

    With ``order_col`` and ``sample_size`` the sample is the first
    ``sample_size`` non-null values in that order; with ``sample_size=None``
    every non-null value counts.
    """
    columns = list(columns)
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column string, category string, share double, detected boolean")
    parts = []
    for c in columns:
        vals = df.where(F.col(c).isNotNull())
        if sample_size is not None:
            vals = vals.orderBy(F.col(order_col)).limit(sample_size) if order_col else vals.limit(sample_size)
        parts.append(vals.select(F.lit(c).alias("column"), F.col(c).alias("value")))
    sample = reduce(DataFrame.unionAll, parts)
    shares = sample.groupBy("column").agg(
        *[F.avg(F.col("value").rlike(p).cast("double")).alias(cat) for cat, p in CONTENT_PATTERNS.items()])
    stacked = shares.select("column", F.explode(F.array(*[
        F.struct(F.lit(cat).alias("category"), F.col(cat).alias("share")) for cat in CONTENT_PATTERNS])).alias("s"))
    return stacked.select("column", "s.category", "s.share",
                          (F.col("s.share") >= F.lit(CONTENT_SHARE)).alias("detected"))


def detect_sensitive(df: DataFrame, order_col: str | None = None,
                     sample_size: int | None = CONTENT_SAMPLE_SIZE, columns=None) -> dict[str, list[str]]:
    """Categories per text column: by name first, by content for the rest."""
    strings = [c for c in (columns or string_columns(df)) if c in set(string_columns(df))]
    by_name = detect_by_name(strings)
    rest = [c for c in strings if c not in by_name]
    found = dict(by_name)
    if rest:
        for r in content_shares(df, rest, order_col, sample_size).where("detected").collect():
            found.setdefault(r["column"], []).append(r["category"])
    return {c: sorted(set(v), key=MASK_ORDER.index) for c, v in found.items()}


def detect_counted(counts: DataFrame, text_columns) -> dict[str, list[str]]:
    """Categories per text column, like :func:`detect_sensitive`, from the counts of all its values."""
    found = detect_by_name(text_columns)
    rest = [c for c in text_columns if c not in found]
    if rest:
        share = {cat: (F.sum(F.when(F.col("value").rlike(p), F.col("n")).otherwise(0)) / F.sum("n")).alias(cat)
                 for cat, p in CONTENT_PATTERNS.items()}
        for r in counts.where(F.col("column").isin(*rest) & F.col("value").isNotNull()).groupBy("column").agg(*share.values()).collect():
            cats = [cat for cat in MASK_ORDER if cat in share and r[cat] >= CONTENT_SHARE]
            found |= {r["column"]: cats} if cats else {}
    return {c: sorted(set(v), key=MASK_ORDER.index) for c, v in found.items()}


def mask_columns(df: DataFrame, categories: dict[str, list[str]], enabled=MASK_ORDER) -> DataFrame:
    """Mask each text column by its categories, in the fixed mask order."""
    strings = set(string_columns(df))
    out = []
    for c in df.columns:
        cats = [k for k in categories.get(c, []) if k in enabled]
        out.append(mask_in_order(F.col(c), cats).alias(c) if c in strings and cats else F.col(c))
    return df.select(*out)


def masking_report_rows(text_columns, categories: dict[str, list[str]], enabled=MASK_ORDER):
    """(seq, column, category, method) for every mask applied, in column then mask order."""
    rows = []
    for c in text_columns:
        for cat in MASK_ORDER:
            if cat in categories.get(c, []) and cat in enabled:
                rows.append((len(rows) + 1, c, cat, f"{cat}_masking"))
    return rows
