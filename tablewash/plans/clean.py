"""The whole cleaning chain: names, text, duplicates, types, missing values,
outliers and optional masking, with a report of every action.

``fit_cleaning`` reads the rows twice, to drop duplicates and to count the values
of all columns, and draws every verdict, fill and fence from those counts.  It
returns a :class:`CleaningPlan` (small, JSON-serialisable); ``CleaningPlan.apply``
turns any batch with the same raw columns into the cleaned table as a lazy
plan of native expressions.  Only the order-dependent date fill needs a job
of its own at apply time (see :mod:`tablewash.operators.sequence_fill`).

Deliberate choices where a literal reading of the original behaviour would
break on real data: boolean columns are filled with their mode (not a
median); personal columns are found before type detection and kept as text,
so phone and identity numbers are neither retyped nor capped; a given masking map is translated through the renaming; the
"drop rows" date strategy really drops rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.dates import parse_datetime
from tablewash.functions.names import standard_names
from tablewash.functions.numbers import nan_to_null, parse_number
from tablewash.functions.text import normalize_text
from tablewash.operators import missing, outliers, sensitive, types
from tablewash.operators.dedup import drop_duplicates_keep_first
from tablewash.operators.quantiles import by_rank, exact_quantiles
from tablewash.operators.sequence_fill import fill_in_order, in_blocks
from tablewash.operators.value_counts import rows_where, value_counts, value_statistics
from tablewash.schema import percent_1dp
from tablewash.tables import stored

STEPS = ("standardize_names", "normalize_text", "remove_duplicates", "detect_types",
         "handle_missing", "handle_outliers", "mask_sensitive")


@dataclass
class CleaningPlan:
    """Everything ``apply`` needs, as plain values."""

    raw_columns: list[str]
    names: list[str]
    text_columns: list[str]
    compare: list[str]
    order_col: str | None
    types: dict
    original_types: dict[str, str] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    fills: dict = field(default_factory=dict)
    datetime_fill: dict = field(default_factory=dict)
    outliers: dict = field(default_factory=dict)
    masking: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self), sort_keys=True, default=str)

    @classmethod
    def from_json(cls, text: str) -> "CleaningPlan":
        return cls(**json.loads(text))

    # ---------------------------------------------------------------- apply

    def _renamed(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f"`{r}`").alias(n) for r, n in zip(self.raw_columns, self.names)])

    def _text(self, df: DataFrame) -> DataFrame:
        cols = set(self.text_columns)
        return df.select(*[normalize_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])

    def prepared(self, df: DataFrame) -> DataFrame:
        """Renamed and text-normalised input (before de-duplication)."""
        return self._text(self._renamed(df))

    def deduplicated(self, prepared: DataFrame) -> DataFrame:
        if self.order_col:
            return drop_duplicates_keep_first(prepared, self.compare, self.order_col)
        return prepared.dropDuplicates(self.compare)

    def apply(self, df: DataFrame, deduplicated: bool = False, fill_times: bool = True) -> DataFrame:
        """The cleaned table of ``df`` (raw columns), without refitting.

        Without ``fill_times`` missing dates stay missing, for :meth:`with_times`
        to fill once all rows between known dates are there.
        """
        data = df if deduplicated else self.deduplicated(self.prepared(df))
        in_order = fill_times and any(how != "drop_rows" for how in self.datetime_fill.values())
        if in_order:  # before anything is converted, which would otherwise be done once more to find the ranges
            data = in_blocks(data if deduplicated else stored(data, "unique-rows"), self.order_col)
        data = types.TypePlan.from_dict(self.types).apply(data)
        data = data.drop(*[c for c in self.dropped if c in data.columns])
        out = []
        for c in data.columns:
            col = F.col(c)
            if c in self.fills:
                kind, value = self.fills[c]
                if kind == "number":
                    col = F.coalesce(nan_to_null(col.cast("double")), F.lit(value).cast("double"))
                elif kind == "boolean":
                    col = F.coalesce(col, F.lit(bool(value)))
                else:
                    col = F.coalesce(col, F.lit(value))
            out.append(col.alias(c))
        data = data.select(*out)
        plan = outliers.OutlierPlan.from_dict(self.outliers) if self.outliers else None
        if plan is not None:
            values = {c: nan_to_null(F.col(c).cast("double")) for c in plan.columns}
            if plan.method == "remove":
                data = data.where(~plan.out_of_fence(values))
            elif plan.method == "cap":
                capped = plan.cap(values)
                data = data.select(*[capped[c].alias(c) if c in plan.columns and plan.columns[c].action != "skip"
                                     else F.col(c) for c in data.columns])
        if fill_times:
            data = self.with_times(data, placed=in_order)
        if self.masking:
            data = sensitive.mask_columns(data, self.masking)
        return data

    def with_times(self, data: DataFrame, placed: bool = False) -> DataFrame:
        """Cleaned rows with their missing dates interpolated in landing order, or dropped.

        ``placed`` rows lie in that order already (see :func:`~tablewash.operators.sequence_fill.in_blocks`).
        """
        for c, how in self.datetime_fill.items():
            if how == "drop_rows":
                data = data.where(F.col(c).isNotNull())
            else:
                filled = fill_in_order(data, self.order_col, F.col(c), how, whole_rows=True, placed=placed)
                placed = False
                data = filled.select(*[F.col("value" if x == c else f"row.{x}").alias(x) for x in data.columns])
        return data


#: Kinds of values that the fills and fences tell apart, by the verdict on the column.
_KINDS = {"numeric": "number", "already_numeric": "number", "boolean": "boolean", "already_boolean": "boolean",
          "datetime": "datetime", "already_timestamp": "datetime", "already_timestamp_ntz": "datetime", "already_date": "datetime"}


def _numbers(counts: DataFrame, columns) -> DataFrame:
    """``(key, value, n)`` of the columns that hold numbers; other spellings of a number add to it."""
    return counts.where(F.col("column").isin(*columns)).select(F.col("column").alias("key"), parse_number(F.col("value")).alias("value"), "n") \
        .where("value is not null").groupBy("key", "value").agg(F.sum("n").alias("n"))


def fit_counts(plan: CleaningPlan, counts: DataFrame,
               numeric_strategy: str = "median", categorical_strategy: str = "mode",
               datetime_strategy: str = "interpolate", drop_threshold: float = 0.6,
               outlier_method: str = "cap", iqr_multiplier: float = 1.5, exclude_cols=(), untyped_cols=(),
               enable_masking: bool = False, masking_columns: dict | None = None,
               settled: CleaningPlan | None = None, expect_gaps: bool = False, progress=lambda step: None) -> dict:
    """Complete ``plan`` from value counts alone and return the report's sections.

    ``counts`` is ``(column, value, n)`` of the tidied rows without their
    duplicates; counts of several batches may be added up.  ``types_before`` are
    the columns' types by name.  ``settled_types`` keeps the types of an earlier
    plan, so that batches cleaned by either can be read as one table.
    """
    types_before = plan.original_types
    strings = [c for c, kind in types_before.items() if kind == "string"]
    stats = {r["column"]: r for r in value_statistics(counts).collect()}
    n = max((r["n_rows"] for r in stats.values()), default=0)
    personal = sensitive.detect_counted(counts, strings)
    mask_map = personal if enable_masking else {}
    if enable_masking and masking_columns:
        rename = dict(zip(plan.raw_columns, plan.names))
        mask_map = {rename.get(c, c): list(v) for c, v in masking_columns.items()}

    progress(3)
    keep_type = {*personal, *mask_map, *untyped_cols, *([plan.order_col] if plan.order_col else [])}
    chosen = types.TypePlan.from_dict(settled.types) if settled else types.choose_types(
        {c: kind for c, kind in types_before.items() if c not in keep_type}, stats)
    plan.types = chosen.to_dict()
    report = {"type_conversions": {c: {"original": v.original_type, "converted_to": v.converted_to,
                                       "numeric_rate": v.numeric_rate, "datetime_rate": v.datetime_rate}
                                   for c, v in chosen.verdicts.items()}}

    def kind(c: str) -> str:
        if c in chosen.verdicts:
            return _KINDS.get(chosen.kind(c), "text")
        original = types_before[c]
        return "number" if types.is_number_type(original) else _KINDS.get(f"already_{original}", "text")

    progress(4)
    present = {c: stats[c]["numbers" if kind(c) == "number" else "present"] if c in stats else 0 for c in types_before}
    dates = [c for c in strings if kind(c) == "datetime"]
    if dates:
        read = counts.where(F.col("column").isin(*dates)).groupBy("column").agg(
            rows_where(parse_datetime(F.col("value")).isNotNull()).alias("n"))
        present |= {r["column"]: r["n"] for r in read.collect()}
    gaps = report["missing_values"] = {c: {"missing_pct": percent_1dp(n - present[c], n), "n_missing": n - present[c]}
                                       for c in types_before if present[c] < n and c != plan.order_col}
    plan.dropped = list(settled.dropped) if settled else [c for c, entry in gaps.items() if entry["n_missing"] / n > drop_threshold]
    for c in {*plan.dropped} & {*gaps}:
        gaps[c]["action"] = f"dropped column (>{int(drop_threshold * 100)}% missing)"

    number_cols = [c for c in types_before if kind(c) == "number" and c not in {*plan.dropped, *mask_map, plan.order_col}]
    numbers = by_rank(_numbers(counts, number_cols)) if number_cols else None
    filled = [c for c in types_before if c not in {*plan.dropped, plan.order_col} and (c in gaps or expect_gaps)]
    middle = {}
    if numbers is None or not {*filled} & {*number_cols}:
        pass
    elif numeric_strategy == "median":
        middle = {r["key"]: r["q"][0] for r in exact_quantiles(numbers, [0.5]).collect()}
    elif numeric_strategy == "mean":
        middle = {r["key"]: r["m"] for r in numbers.groupBy("key").agg(
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("m")).collect()}
    else:
        middle = dict.fromkeys(number_cols, 0.0)
    plan.fills, plan.datetime_fill = {}, {}
    for c in filled:
        action = None
        if kind(c) == "number":
            if c in number_cols and middle.get(c) is not None:
                plan.fills[c] = ["number", middle[c]]
                action = f"filled with {numeric_strategy} ({middle[c]:.2f})"
        elif kind(c) == "boolean":
            mode = bool(c in stats and stats[c]["mostly_true"])
            plan.fills[c] = ["boolean", mode]
            action = f"filled with mode ({mode})"
        elif kind(c) == "datetime":
            if c in gaps or c in dates:
                plan.datetime_fill[c] = action = datetime_strategy if plan.order_col else "drop_rows"
        else:
            mode = missing.MISSING_LABEL if categorical_strategy != "mode" else stats[c]["mode"] if c in stats else None
            plan.fills[c] = ["text", missing.UNKNOWN_LABEL if mode is None else mode]
            action = f"filled with '{plan.fills[c][1]}'"
        if action and c in gaps:
            gaps[c]["action"] = action

    progress(5)
    fenced = [c for c in number_cols if c not in exclude_cols]
    found = outliers.OutlierPlan(method=outlier_method)
    if fenced:
        # Fences are those of the filled columns: each fill counts as often as it is used.
        added = [(c, float(plan.fills[c][1]), gaps[c]["n_missing"]) for c in fenced if c in plan.fills and c in gaps]
        whole = numbers.where(F.col("key").isin(*fenced))
        if added:
            whole = by_rank(whole.select("key", "value", "n").union(
                counts.sparkSession.createDataFrame(added, "key string, value double, n bigint"))
                .groupBy("key", "value").agg(F.sum("n").alias("n")))
        quartiles = {r["key"]: r["q"] for r in exact_quantiles(whole, (0.25, 0.75)).collect()}
        found = outliers.fit_counted(whole, fenced, quartiles, iqr_multiplier, outlier_method)
    plan.outliers = found.to_dict()
    report["outliers"] = {f.column: {"n_outliers": f.n_outliers,
                                     "bounds": [None if x is None else round(x, 2) for x in (f.lower, f.upper)],
                                     "action": f.action} for f in found.columns.values()}
    if enable_masking:
        progress(6)
        plan.masking = mask_map
        rows = sensitive.masking_report_rows([c for c in strings if c not in plan.dropped], mask_map)
        report["masking"] = {"masked": [{"column": c, "category": k, "method": m} for _, c, k, m in rows],
                             "total_masked": len(rows)}
    return report


def start_plan(df: DataFrame, order_col: str | None = None, compare=None) -> CleaningPlan:
    """A plan that names and tidies the columns of ``df`` and tells equal rows, without anything fitted yet."""
    names = standard_names(df.columns)
    text = [n for n, f in zip(names, df.schema.fields) if isinstance(f.dataType, T.StringType)]
    return CleaningPlan(df.columns, names, text, list(compare or [c for c in names if c != order_col]), order_col, {},
                        {n: f.dataType.simpleString() for n, f in zip(names, df.schema.fields)})


def fit_cleaning(df: DataFrame, order_col: str | None = None, compare=None, unique_rows_path: str | None = None,
                 progress_callback=None, **options) -> tuple[CleaningPlan, dict]:
    """Fit every step on ``df`` and return (plan, report).

    ``order_col`` names the landing order (kept first among duplicates, and
    the sequence for date interpolation); ``compare`` lists the columns that
    decide equality of rows (default: all but ``order_col``).  Column names
    in both refer to the standardised names.  ``untyped_cols`` keep their type;
    the other ``options`` are those of :func:`fit_counts`.  With
    ``unique_rows_path`` the de-duplicated rows are written there, for
    ``CleaningPlan.apply(..., deduplicated=True)`` to use again.
    """
    total = len(STEPS) if options.get("enable_masking") else len(STEPS) - 1

    def progress(i):
        if progress_callback:
            progress_callback(i, total, STEPS[i])

    progress(0)
    plan = start_plan(df, order_col, compare)
    report = {"column_renames": [[r, n] for r, n in zip(plan.raw_columns, plan.names) if r != n]}
    progress(1)
    prepared = plan.prepared(df)
    progress(2)
    deduped = plan.deduplicated(prepared)
    if unique_rows_path:
        deduped.write.parquet(unique_rows_path)
        deduped = df.sparkSession.read.schema(deduped.schema).parquet(unique_rows_path)
    counted = [c for c in deduped.columns if c != order_col]
    counts = stored(value_counts(deduped, counted), "value-counts")
    report |= fit_counts(plan, counts, progress=progress, **options)
    n_before = df.count()
    n_after = counts.where(F.col("column") == counted[0]).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return plan, {"duplicates_removed": n_before - n_after, "original_shape": [n_before, len(df.columns)], **report}


def clean(df: DataFrame, **kwargs) -> tuple[DataFrame, dict, CleaningPlan]:
    """Fit and apply in one call: (cleaned table, report, plan)."""
    plan, report = fit_cleaning(df, **kwargs)
    return plan.apply(df), report, plan
