"""One table of values and how often they occur, from which a whole profile follows.

``value_counts`` turns all columns at once into ``(column, value, n)`` with a
single exchange, shrunk by partial counts first.  Distinct counts, modes,
missing values, parse rates, medians and fences are then sums over that table:
each different value is parsed once, and the rows are not read again.  Counts of
several batches add up, so they also serve as saved statistics of what has
landed so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.booleans import BOOLEAN_WORDS, boolean_key, parse_boolean
from tablewash.functions.dates import looks_like_date, parse_datetime
from tablewash.functions.numbers import parse_number
from tablewash.schema import is_float, present_value

def value_counts(df: DataFrame, columns=None) -> DataFrame:
    """``(column, value, n)`` of the given columns, values as text; a missing value (NULL or NaN) is NULL."""
    def text(c: str) -> Column:
        value = present_value(df, c)
        return (value + F.lit(0.0) if is_float(df, c) else value).cast("string")  # -0.0 is 0.0

    cells = [F.struct(F.lit(c).alias("column"), text(c).alias("value")) for c in (columns or df.columns)]
    return df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.column", "c.value").agg(F.count("*").alias("n"))


def added_up(*counts: DataFrame) -> DataFrame:
    """Value counts of several tables as those of all their rows."""
    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    return total.groupBy("column", "value").agg(F.sum("n").alias("n"))


def rows_where(condition: Column) -> Column:
    """Number of rows whose value meets the condition."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def value_statistics(counts: DataFrame, *keys: str) -> DataFrame:
    """Per key (by default the column): what decides a column's type, and its most frequent value.

    ``mode`` is the most frequent value, the smallest of equally frequent ones;
    ``spellings`` counts the different yes/no words in use.
    """
    value = F.col("value")
    flag, hint = boolean_key(value), looks_like_date(value)
    return counts.groupBy(*(keys or ["column"])).agg(
        F.sum("n").alias("n_rows"), rows_where(value.isNotNull()).alias("present"),
        rows_where(parse_number(value).isNotNull()).alias("numbers"), rows_where(hint).alias("date_like"),
        rows_where(hint & parse_datetime(value).isNotNull()).alias("dates"),
        rows_where(value.isNotNull() & ~flag.isin(*BOOLEAN_WORDS)).alias("no_flags"),
        F.size(F.collect_set(F.when(flag.isin(*BOOLEAN_WORDS), flag))).alias("spellings"),
        (rows_where(parse_boolean(value)) > rows_where(~parse_boolean(value))).alias("mostly_true"),
        F.count("value").alias("n_distinct"),
        F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("n"), "value")))["value"].alias("mode"))
