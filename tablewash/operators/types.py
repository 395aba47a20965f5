"""Type detection for text columns: number, datetime, boolean, category or text.

``fit_types`` counts the values of all text columns at once, so each different
value is parsed once, and judges every column by the sums over those counts.
The result is a small :class:`TypePlan`; ``TypePlan.apply`` is a single lazy
``select``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.booleans import parse_boolean
from tablewash.functions.dates import looks_like_date, parse_datetime
from tablewash.functions.numbers import parse_number
from tablewash.operators.profile import approx_distinct_counts
from tablewash.operators.value_counts import value_counts, value_statistics

#: Share of non-null values that must parse for a number or datetime verdict.
ACCEPT_RATE = 0.8
#: Share of non-null values that must look like dates before parsing is tried.
DATE_GATE = 0.5
#: Category limits: at most this many distinct values ...
MAX_CATEGORIES = 50
#: ... and at most this many distinct values per row.
MAX_CATEGORY_RATIO = 0.5
#: Most distinct boolean spellings a boolean column may use.
MAX_BOOLEAN_SPELLINGS = 2
#: Spark's names of numeric types (decimals carry their precision).
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _count_true(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0))


def _rate(part, whole):
    return None if not whole else part / whole


@dataclass
class ColumnVerdict:
    column: str
    original_type: str
    converted_to: str
    numeric_rate: float | None = None
    datetime_rate: float | None = None
    non_null: int = 0
    n_distinct: int | None = None


@dataclass
class TypePlan:
    """Chosen kind per column; apply converts with native expressions."""

    verdicts: dict[str, ColumnVerdict] = field(default_factory=dict)

    def kind(self, column: str) -> str:
        v = self.verdicts.get(column)
        return v.converted_to if v else "unchanged"

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            kind = self.kind(c)
            if kind == "numeric":
                out.append(parse_number(F.col(c)).alias(c))
            elif kind == "datetime":
                out.append(parse_datetime(F.col(c)).alias(c))
            elif kind == "boolean":
                out.append(parse_boolean(F.col(c)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def rows(self):
        return [(v.column, v.original_type, v.converted_to, v.numeric_rate, v.datetime_rate)
                for v in self.verdicts.values()]

    def to_dict(self) -> dict:
        return {c: vars(v) for c, v in self.verdicts.items()}

    @classmethod
    def from_dict(cls, d: dict) -> "TypePlan":
        return cls({c: ColumnVerdict(**v) for c, v in d.items()})


def is_number_type(name: str) -> bool:
    return name in NUMERIC_TYPES or name.startswith("decimal")


def is_category(n_distinct: int, n_rows: int) -> bool:
    return 0 < n_distinct <= MAX_CATEGORIES and n_distinct / max(n_rows, 1) <= MAX_CATEGORY_RATIO


def choose_types(types: dict[str, str], stats: dict, max_boolean_spellings: int = MAX_BOOLEAN_SPELLINGS) -> TypePlan:
    """A type for each column of ``types`` (name to present type) from its value statistics.

    Text columns are tested in order: number, datetime, boolean, category, text; the first hit wins.
    """
    plan = TypePlan()
    for c, original in types.items():
        if original != "string":
            kind = "already_numeric" if is_number_type(original) else f"already_{original}"
            plan.verdicts[c] = ColumnVerdict(c, original, kind)
            continue
        st = stats.get(c)
        present = st["present"] if st else 0
        verdict = plan.verdicts[c] = ColumnVerdict(c, original, "text", non_null=present)
        if not present:
            continue
        verdict.numeric_rate = _rate(st["numbers"], present)
        if verdict.numeric_rate >= ACCEPT_RATE:
            verdict.converted_to = "numeric"
            continue
        if st["date_like"] / present >= DATE_GATE:
            verdict.datetime_rate = _rate(st["dates"], present)
            if verdict.datetime_rate >= ACCEPT_RATE:
                verdict.converted_to = "datetime"
                continue
        if st["no_flags"] == 0 and st["spellings"] <= max_boolean_spellings:
            verdict.converted_to = "boolean"
            continue
        verdict.n_distinct = st["n_distinct"]
        if is_category(verdict.n_distinct, st["n_rows"]):
            verdict.converted_to = "category"
    return plan


def fit_types(df: DataFrame, columns=None, exclude=(), max_boolean_spellings: int = MAX_BOOLEAN_SPELLINGS) -> TypePlan:
    """Choose a type for each column of ``df`` but the excluded ones."""
    kinds = {c: df.schema[c].dataType.simpleString() for c in (columns or df.columns) if c not in exclude}
    strings = [c for c, kind in kinds.items() if kind == "string"]
    stats = value_statistics(value_counts(df, strings)).collect() if strings else []
    return choose_types(kinds, {r["column"]: r for r in stats}, max_boolean_spellings)


def type_report(plan: TypePlan, spark) -> DataFrame:
    return spark.createDataFrame(
        plan.rows(), "column string, original_type string, converted_to string, "
                     "numeric_rate double, datetime_rate double")


def type_report_split(report: DataFrame) -> DataFrame:
    """Mark which columns the detection retyped (category counts as retyped)."""
    kind = F.col("converted_to")
    return report.select("column", "converted_to",
                         (~(kind.startswith("already_") | (kind == "text"))).alias("changed"))


# --------------------------------------------------------------------------
# single-rule profiles


def numeric_rates(df: DataFrame, columns) -> DataFrame:
    """Per column: non-null values, those that read as numbers, rate and 80 % verdict."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"nn{i}"), F.count(parse_number(F.col(c))).alias(f"p{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        nn, p = row[f"nn{i}"], row[f"p{i}"]
        rate = _rate(p, nn)
        rows.append((c, nn, p, rate, rate is not None and rate >= ACCEPT_RATE))
    return df.sparkSession.createDataFrame(
        rows, "column string, non_null bigint, parsed bigint, rate double, accepted boolean")


def date_gate(df: DataFrame, columns) -> DataFrame:
    """Per column: non-null values, those that look like dates, share and 50 % verdict."""
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"nn{i}"), _count_true(looks_like_date(F.col(c))).alias(f"h{i}")]
    row = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        nn, h = row[f"nn{i}"], row[f"h{i}"] or 0
        share = _rate(h, nn)
        rows.append((c, nn, h, share, share is not None and share >= DATE_GATE))
    return df.sparkSession.createDataFrame(
        rows, "column string, non_null bigint, date_like bigint, share double, passes boolean")


def detect_category(df: DataFrame, columns, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, distinct non-null values (exact or estimated) and the category verdict."""
    columns = list(columns)
    if approx:
        n = df.count()
        est = approx_distinct_counts(df, {c: F.col(c) for c in columns}, rsd)
        distinct = [est[c] for c in columns]
    else:
        found = {r["column"]: r for r in value_counts(df, columns).groupBy("column").agg(
            F.sum("n").alias("n"), F.count("value").alias("d")).collect()}
        n = max((r["n"] for r in found.values()), default=0)
        distinct = [found[c]["d"] if c in found else 0 for c in columns]
    rows = [(c, n, distinct[i], is_category(distinct[i], n)) for i, c in enumerate(columns)]
    name = "n_distinct_est" if approx else "n_distinct"
    return df.sparkSession.createDataFrame(
        rows, f"column string, n_rows bigint, {name} bigint, is_category boolean")
