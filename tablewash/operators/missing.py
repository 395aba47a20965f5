"""Missing values: sparse-column drops and fills by median, mean, zero, mode or label.

Fits are one aggregate job each and return literals; the fill itself is a
lazy ``coalesce`` in a projection.  Modes are found with a grouped count
(partial aggregation map-side) followed by a top-1 pick, never by pulling a
column's values into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.profile import missing_counts
from tablewash.operators.quantiles import column_quantiles

#: Columns with a larger share of missing values are dropped (strictly larger).
DROP_THRESHOLD = 0.6
#: Fill of a text column without any value.
UNKNOWN_LABEL = "Unknown"
#: Fill used by the "label" strategy.
MISSING_LABEL = "Missing"


def sparse_columns(df: DataFrame, threshold: float = DROP_THRESHOLD) -> DataFrame:
    """Per column: missing fraction and whether it is over the drop threshold."""
    n, counts = missing_counts(df)
    rows = []
    for c, m in counts.items():
        frac = m / n if n else 0.0
        rows.append((c, frac, frac > threshold))
    return df.sparkSession.createDataFrame(rows, "column string, missing_fraction double, dropped boolean")


def numeric_fill_values(df: DataFrame, values: dict, strategy: str = "median") -> dict:
    """Fill value per numeric column: median, mean, or 0.0 for any other strategy."""
    if strategy not in ("median", "mean"):
        return {c: 0.0 for c in values}
    if strategy == "median":
        return {c: q[0] for c, q in column_quantiles(df, values, [0.5]).items()}
    row = df.agg(*[F.avg(v).alias(f"f{i}") for i, v in enumerate(values.values())]).first()
    return {c: row[f"f{i}"] for i, c in enumerate(values)}


def most_frequent(df: DataFrame, column: str):
    """Most frequent non-null value, ties to the smallest; None without values."""
    top = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc()).limit(1).first())
    return None if top is None else top[0]


def boolean_mode(df: DataFrame, value) -> bool:
    """More frequent of true and false; false on a tie or without values."""
    row = df.agg(F.sum(F.when(value, 1).otherwise(0)).alias("t"),
                 F.sum(F.when(~value, 1).otherwise(0)).alias("f")).first()
    return bool((row["t"] or 0) > (row["f"] or 0))
