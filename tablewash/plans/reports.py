"""Reports derived from a cleaning run: quality score, missing values before
and after, and a long-form dataset summary for an assistant."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from tablewash.operators import profile
from tablewash.operators.dedup import duplicate_counts


def _completeness(df: DataFrame) -> float:
    n, counts = profile.missing_counts(df)
    cells = n * len(df.columns)
    return 1.0 - sum(counts.values()) / max(cells, 1)


def quality_score(raw: DataFrame, cleaned: DataFrame, report: dict, compare=None,
                  compare_cleaned=None) -> DataFrame:
    """0-100 score of the cleaned table with the rates behind it (one row).

    50 points for filled cells, 20 for the absence of repeated rows and 30 for
    the share of raw columns the type detection retyped (categories count).
    """
    n_raw, g_raw = duplicate_counts(raw, compare or raw.columns)
    n_clean, g_clean = duplicate_counts(cleaned, compare_cleaned or cleaned.columns)
    comp_before, comp_after = _completeness(raw), _completeness(cleaned)
    dup_before = (n_raw - g_raw) / max(n_raw, 1)
    dup_after = (n_clean - g_clean) / max(n_clean, 1)
    conv = report.get("type_conversions", {})
    retyped = sum(1 for v in conv.values()
                  if not (v["converted_to"].startswith("already_") or v["converted_to"] == "text"))
    type_share = retyped / max(len(raw.columns), 1)
    score = round(50 * comp_after + 20 * (1 - dup_after) + 30 * type_share, 1)
    row = (score, comp_before, comp_after, dup_before, dup_after, type_share,
           n_raw, n_clean, n_raw - n_clean, len(raw.columns), len(cleaned.columns))
    return raw.sparkSession.createDataFrame(
        [row], "quality_score double, completeness_before double, completeness_after double, "
               "duplicate_rate_before double, duplicate_rate_after double, type_share double, "
               "rows_before bigint, rows_after bigint, rows_removed bigint, "
               "columns_before int, columns_after int")


def missing_compare(raw: DataFrame, cleaned: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Missing counts per raw column before and after, aligned through the renaming.

    Columns dropped by the cleaning count as 0 after (they are gone).
    """
    _, before = profile.missing_counts(raw)
    _, after = profile.missing_counts(cleaned)
    rows = [(c, renames.get(c, c), before[c], after.get(renames.get(c, c), 0)) for c in raw.columns]
    return raw.sparkSession.createDataFrame(
        rows, "column string, cleaned_column string, missing_before bigint, missing_after bigint")


def dataset_context(df: DataFrame, report: dict, score: DataFrame | None = None,
                    sample_order: str | None = None, max_sample_rows: int = 20) -> DataFrame:
    """Long-form summary ``(section, column, metric, value)`` of a dataset.

    Sections: shape, types, numeric statistics, text columns, quality score,
    type conversions, outliers, missing values and the first sample rows.
    Each part is a small aggregate; the result is a few hundred rows.
    """
    spark = df.sparkSession
    rows = []
    n = df.count()
    rows += [("shape", None, "rows", str(n)), ("shape", None, "columns", str(len(df.columns)))]
    rows += [("types", f.name, "dtype", f.dataType.simpleString()) for f in df.schema.fields]
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "decimal")]
    if numeric:
        for r in profile.describe_numeric(df, numeric).collect():
            for metric in ("n", "mean", "std", "min", "p25", "p50", "p75", "max"):
                rows.append(("statistics", r["column"], metric, None if r[metric] is None else str(r[metric])))
    for r in profile.text_summary(df, len(df.columns)).collect():
        rows += [("text", r["column"], "n_distinct", str(r["n_distinct"])),
                 ("text", r["column"], "n_missing", str(r["n_missing"]))]
    if score is not None:
        for k, v in score.first().asDict().items():
            rows.append(("quality", None, k, str(v)))
    for c, v in report.get("type_conversions", {}).items():
        rows.append(("conversions", c, "converted_to", v["converted_to"]))
    for c, v in report.get("outliers", {}).items():
        rows += [("outliers", c, "n_outliers", str(v["n_outliers"])), ("outliers", c, "action", v["action"])]
    for c, v in report.get("missing_values", {}).items():
        rows += [("missing", c, "missing_pct", str(v["missing_pct"])),
                 ("missing", c, "action", str(v.get("action")))]
    sample = df.orderBy(sample_order).limit(max_sample_rows) if sample_order else df.limit(max_sample_rows)
    for i, r in enumerate(sample.collect()):
        rows.append(("sample", None, f"row_{i}", json.dumps(r.asDict(), default=str, ensure_ascii=False)))
    return spark.createDataFrame(rows, "section string, column string, metric string, value string")


def report_frame(report: dict, spark) -> DataFrame:
    """The report as one JSON text per section, for writing next to the cleaned table."""
    return spark.createDataFrame([(k, json.dumps(v, default=str, ensure_ascii=False)) for k, v in report.items()],
                                 "section string, body string")
