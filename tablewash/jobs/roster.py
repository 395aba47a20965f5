"""Jobs over the landed employee roster (``staff_raw``).

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame; jobs whose purpose includes writing (masked tables,
reports) also write to a fresh folder under the session's checkpoint root,
or to ``out_dir`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions import masks
from tablewash.functions.booleans import parse_boolean
from tablewash.functions.dates import parse_datetime
from tablewash.functions.numbers import nan_to_null, parse_number
from tablewash.functions.sensitive import name_categories
from tablewash.functions.text import (CLEANING_NULL_WORDS, WS_CHARS, collapse_ws, csv_null_tokens_to_null,
                                      normalize_text, trim_ws)
from tablewash.operators import dedup, missing, outliers, profile, sensitive, types
from tablewash.operators.sequence_fill import fill_in_order
from tablewash.plans.daily_profile import add_days, profile_by_day
from tablewash.schema import (EMPLOYEE_COLUMNS, NUMERIC_EMPLOYEE_COLUMNS, STRING_EMPLOYEE_COLUMNS, present_value,
                              string_columns)
from tablewash.session import fresh_output_dir, read_table

ROSTER = "staff_raw"


def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROSTER)


def normalized_roster(df: DataFrame, columns=STRING_EMPLOYEE_COLUMNS) -> DataFrame:
    """The roster with ``normalize_text`` applied to its text employee columns."""
    cols = set(columns)
    return df.select(*[normalize_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def numeric_values(df: DataFrame) -> dict:
    return {"age": nan_to_null(F.col("age").cast("double")),
            "performance_rating": nan_to_null(F.col("performance_rating").cast("double"))}


# ---------------------------------------------------------------- text


def csv_null_tokens(spark, tables_dir):
    """Null the CSV reader's default null-like tokens in the text employee columns."""
    df = roster(spark, tables_dir)
    cols = set(STRING_EMPLOYEE_COLUMNS)
    return df.select(*[csv_null_tokens_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def normalize_text_job(spark, tables_dir):
    """Trim, collapse inner white space and null the cleaning's null words."""
    return normalized_roster(roster(spark, tables_dir))


def trim_text(spark, tables_dir):
    """Employee names without leading and trailing Unicode white space."""
    return roster(spark, tables_dir).select("row_id", trim_ws(F.col("employee_name")).alias("name"))


def collapse_spaces(spark, tables_dir):
    """Names and addresses with every white-space run replaced by one space."""
    return roster(spark, tables_dir).select(
        "row_id", collapse_ws(F.col("employee_name")).alias("name"), collapse_ws(F.col("address")).alias("address"))


def null_tokens(spark, tables_dir):
    """Per text employee column: rows, existing nulls and null words after trimming."""
    df = roster(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(STRING_EMPLOYEE_COLUMNS):
        aggs += [F.sum(F.col(c).isNull().cast("int")).alias(f"z{i}"),
                 F.sum(trim_ws(F.col(c)).isin(*CLEANING_NULL_WORDS).cast("int")).alias(f"t{i}")]
    r = df.agg(*aggs).first()
    rows = [(c, r["n"], r[f"z{i}"] or 0, r[f"t{i}"] or 0) for i, c in enumerate(STRING_EMPLOYEE_COLUMNS)]
    return spark.createDataFrame(rows, "column string, n_rows bigint, n_null bigint, n_tokens bigint")


# ---------------------------------------------------------------- profiles


def column_summary(spark, tables_dir):
    """Type, missing count and share, and exact distinct count per column."""
    return profile.column_summary(roster(spark, tables_dir))


def column_summary_approx(spark, tables_dir):
    """As column_summary, with HyperLogLog distinct estimates (bounded memory)."""
    return profile.column_summary(roster(spark, tables_dir), approx=True, rsd=0.01)


def completeness(spark, tables_dir):
    """Share of filled cells of the roster."""
    return profile.completeness(roster(spark, tables_dir))


def missing_report(spark, tables_dir):
    """Columns with missing values after text normalisation."""
    return profile.missing_report(normalized_roster(roster(spark, tables_dir)))


def drop_sparse_columns(spark, tables_dir):
    """Columns more than 60 percent missing (after text normalisation) are dropped."""
    return missing.sparse_columns(normalized_roster(roster(spark, tables_dir)))


def text_summary(spark, tables_dir):
    """Distinct and missing counts of the first ten text columns."""
    return profile.text_summary(roster(spark, tables_dir), 10)


def describe_numeric(spark, tables_dir):
    """count, mean, std, min, quartiles and max of age and rating."""
    return profile.describe_numeric(roster(spark, tables_dir), NUMERIC_EMPLOYEE_COLUMNS)


def corruption_stats(spark, tables_dir):
    """Columns, missing cells, repeated rows and distinct department spellings."""
    df = roster(spark, tables_dir)
    n, counts = profile.missing_counts(df)
    n_dept = df.agg(F.count_distinct("department")).first()[0]
    _, distinct_rows = dedup.duplicate_counts(df, df.columns)
    return spark.createDataFrame([(len(df.columns), sum(counts.values()), n - distinct_rows, n_dept)],
                                 "n_columns int, missing_cells bigint, duplicate_rows bigint, n_departments bigint")


def missing_by_source_file(spark, tables_dir):
    """Missing values per landed file and employee column (one grouped pass)."""
    df = normalized_roster(roster(spark, tables_dir))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.sum(profile.missing_expr(df, c).cast("long")).alias(c) for c in EMPLOYEE_COLUMNS]
    per_file = df.groupBy("source_file").agg(*aggs)
    stacked = per_file.select("source_file", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("n_missing")) for c in EMPLOYEE_COLUMNS])).alias("m"))
    return stacked.select("source_file", "m.column", "n_rows", "m.n_missing",
                          (F.col("m.n_missing") / F.col("n_rows")).alias("missing_fraction"))


def head_rows(spark, tables_dir, n: int = 10):
    """The first rows in landing order (a top-k, not a sort of the table)."""
    df = roster(spark, tables_dir)
    return df.orderBy("row_id").limit(n)


# ---------------------------------------------------------------- duplicates


def drop_duplicate_rows(spark, tables_dir):
    """Rows whose employee values repeat an earlier row removed, first by landing id kept."""
    return dedup.drop_duplicates_keep_first(roster(spark, tables_dir), EMPLOYEE_COLUMNS, "row_id")


def duplicate_rate(spark, tables_dir):
    """How many rows repeat an earlier row (employee values) and their share."""
    return dedup.duplicate_rate(roster(spark, tables_dir), EMPLOYEE_COLUMNS)


def drop_redelivered_rows(spark, tables_dir):
    """One copy of each row delivered more than once (all columns equal)."""
    return dedup.drop_identical_rows(roster(spark, tables_dir))


def cross_file_duplicates(spark, tables_dir):
    """Groups of equal employee values found in more than one landed file."""
    return dedup.rows_in_several_files(roster(spark, tables_dir), EMPLOYEE_COLUMNS, "row_id", "source_file")


def table_shape(spark, tables_dir):
    """Rows before and after duplicate removal, and the column count."""
    df = roster(spark, tables_dir)
    n, groups = dedup.duplicate_counts(df, EMPLOYEE_COLUMNS)
    return spark.createDataFrame([(n, groups, len(df.columns))], "rows_before bigint, rows_after bigint, columns int")


# ---------------------------------------------------------------- types


def parse_number_job(spark, tables_dir):
    """Salary text read as a number."""
    return roster(spark, tables_dir).select("row_id", F.col("salary").alias("salary_raw"),
                                            parse_number(F.col("salary")).alias("salary"))


def parse_datetime_job(spark, tables_dir):
    """Join-date text in mixed formats read as a timestamp."""
    return roster(spark, tables_dir).select("row_id", F.col("join_date").alias("join_date_raw"),
                                            parse_datetime(F.col("join_date")).alias("join_date"))


def parse_boolean_job(spark, tables_dir):
    """Activity-flag spellings read as booleans."""
    return roster(spark, tables_dir).select("row_id", F.col("is_active").alias("active_raw"),
                                            parse_boolean(F.col("is_active")).alias("active"))


def numeric_rate(spark, tables_dir):
    """Share of values per text column that read as numbers, and the 80 % verdict."""
    return types.numeric_rates(roster(spark, tables_dir), STRING_EMPLOYEE_COLUMNS)


def date_gate(spark, tables_dir):
    """Share of values per text column that look like dates, and the 50 % verdict."""
    return types.date_gate(roster(spark, tables_dir), STRING_EMPLOYEE_COLUMNS)


def detect_category(spark, tables_dir):
    """Category verdict per text column from exact distinct counts."""
    return types.detect_category(normalized_roster(roster(spark, tables_dir)), STRING_EMPLOYEE_COLUMNS)


def detect_category_approx(spark, tables_dir):
    """Category verdict per text column from estimated distinct counts."""
    return types.detect_category(normalized_roster(roster(spark, tables_dir)), STRING_EMPLOYEE_COLUMNS,
                                 approx=True, rsd=0.01)


def fit_roster_types(spark, tables_dir) -> types.TypePlan:
    df = normalized_roster(roster(spark, tables_dir))
    return types.fit_types(df.select(*EMPLOYEE_COLUMNS))


def detect_types(spark, tables_dir):
    """Chosen type per employee column: numeric, datetime, boolean, category or text."""
    return types.type_report(fit_roster_types(spark, tables_dir), spark)


def type_report_split(spark, tables_dir):
    """The type report split into retyped and unchanged columns."""
    return types.type_report_split(detect_types(spark, tables_dir))


def type_consistency(spark, tables_dir):
    """Share of all roster columns that type detection retyped."""
    split = type_report_split(spark, tables_dir)
    retyped = split.where("changed").count()
    total = len(roster(spark, tables_dir).columns)
    return spark.createDataFrame([(retyped, total, retyped / total)],
                                 "columns_retyped int, total_columns int, share double")


def apply_detected_types(spark, tables_dir, out_dir: str | None = None):
    """Convert each employee column to its detected type and write the typed table."""
    plan = fit_roster_types(spark, tables_dir)
    typed = plan.apply(normalized_roster(roster(spark, tables_dir)))
    out_dir = out_dir or fresh_output_dir(spark, "apply_detected_types")
    typed.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- missing values


def _numeric_fill(spark, tables_dir, strategy):
    df = roster(spark, tables_dir)
    values = numeric_values(df)
    fills = missing.numeric_fill_values(df, values, strategy)
    return df.select("row_id",
                     F.coalesce(values["age"], F.lit(fills["age"]).cast("double")).alias("age"),
                     F.coalesce(values["performance_rating"],
                                F.lit(fills["performance_rating"]).cast("double")).alias("rating"))


def fill_median(spark, tables_dir):
    """Missing ages and ratings filled with the column median."""
    return _numeric_fill(spark, tables_dir, "median")


def fill_mean(spark, tables_dir):
    """Missing ages and ratings filled with the column mean."""
    return _numeric_fill(spark, tables_dir, "mean")


def fill_zero(spark, tables_dir):
    """Missing ages and ratings filled with zero."""
    return _numeric_fill(spark, tables_dir, "zero")


def fill_boolean_mode(spark, tables_dir):
    """Missing activity flags filled with the more frequent flag."""
    df = roster(spark, tables_dir)
    active = parse_boolean(F.col("is_active"))
    mode = missing.boolean_mode(df, active)
    return df.select("row_id", F.coalesce(active, F.lit(mode)).alias("active"))


def fill_category_mode(spark, tables_dir):
    """Missing departments filled with the most frequent department text."""
    df = normalized_roster(roster(spark, tables_dir), ["department"])
    mode = missing.most_frequent(df, "department")
    fill = missing.UNKNOWN_LABEL if mode is None else mode
    return df.select("row_id", F.coalesce(F.col("department"), F.lit(fill)).alias("department"))


def fill_missing_label(spark, tables_dir):
    """Missing departments filled with the label 'Missing'."""
    df = normalized_roster(roster(spark, tables_dir), ["department"])
    return df.select("row_id", F.coalesce(F.col("department"), F.lit(missing.MISSING_LABEL)).alias("department"))


def drop_rows_missing_date(spark, tables_dir):
    """Rows whose join date is missing or unreadable removed; the parsed date added."""
    df = roster(spark, tables_dir).withColumn("parsed_join_date", parse_datetime(F.col("join_date")))
    return df.where(F.col("parsed_join_date").isNotNull())


def _ordered_join_dates(spark, tables_dir, how):
    df = dedup.drop_identical_rows(roster(spark, tables_dir).select("row_id", "join_date"))
    filled = fill_in_order(df, "row_id", parse_datetime(F.col("join_date")), how)
    return filled.select("row_id", F.col("value").alias("join_date"))


def interpolate_join_dates(spark, tables_dir):
    """Missing join dates interpolated linearly over landing order."""
    return _ordered_join_dates(spark, tables_dir, "interpolate")


def forward_fill(spark, tables_dir):
    """Missing join dates take the last earlier known date."""
    return _ordered_join_dates(spark, tables_dir, "ffill")


def back_fill(spark, tables_dir):
    """Missing join dates take the next later known date."""
    return _ordered_join_dates(spark, tables_dir, "bfill")


# ---------------------------------------------------------------- outliers


def fit_roster_outliers(df, quantiles="exact"):
    return outliers.fit_outliers(df, numeric_values(df), quantiles=quantiles)


def iqr_bounds(spark, tables_dir):
    """Exact quartiles and 1.5 IQR fences of age and rating."""
    df = roster(spark, tables_dir)
    return outliers.iqr_bounds_frame(fit_roster_outliers(df), spark)


def iqr_bounds_approx(spark, tables_dir):
    """Quartiles from a bounded-memory sketch (rank error at most 1/10000 of the rows)."""
    df = roster(spark, tables_dir)
    return outliers.iqr_bounds_frame(fit_roster_outliers(df, "approx"), spark)


def outlier_report(spark, tables_dir):
    """Values outside the fences per numeric column, and whether the column is capped."""
    df = roster(spark, tables_dir)
    return outliers.outlier_report_frame(fit_roster_outliers(df), spark)


def cap_outliers(spark, tables_dir):
    """Ages and ratings clipped to their fences (NaN read as NULL, no fill)."""
    df = roster(spark, tables_dir)
    plan = fit_roster_outliers(df)
    capped = plan.cap(numeric_values(df))
    return df.select("row_id", capped["age"].alias("age"), capped["performance_rating"].alias("rating"))


def remove_outlier_rows(spark, tables_dir):
    """Rows with an age or rating outside its fences removed."""
    df = roster(spark, tables_dir)
    plan = fit_roster_outliers(df)
    return df.where(~plan.out_of_fence(numeric_values(df)))


def _box_values(df):
    values = numeric_values(df)
    values["salary"] = nan_to_null(parse_number(F.col("salary")))
    return values


def box_stats(spark, tables_dir):
    """Box-plot figures of age, rating and parsed salary."""
    df = roster(spark, tables_dir)
    return profile.box_stats(df, _box_values(df))


def histogram(spark, tables_dir):
    """25 equal-width bins of age, rating and parsed salary."""
    df = roster(spark, tables_dir)
    return profile.histogram(df, _box_values(df), 25)


# ---------------------------------------------------------------- personal data


def detect_sensitive_by_content(spark, tables_dir):
    """Pattern shares in the first hundred values of text columns whose names say nothing."""
    df = roster(spark, tables_dir)
    rest = [c for c in STRING_EMPLOYEE_COLUMNS if not name_categories(c)]
    return sensitive.content_shares(df, rest, "row_id", 100)


def _mask_job(column, mask, out_name):
    def job(spark, tables_dir):
        return roster(spark, tables_dir).select("row_id", mask(F.col(column)).alias(out_name))
    return job


mask_name = _mask_job("employee_name", masks.mask_name, "name_masked")
mask_name.__doc__ = "Employee names masked to their first character."
mask_phone = _mask_job("phone", masks.mask_phone, "phone_masked")
mask_phone.__doc__ = "Phone numbers masked to the first three and last four digits."
mask_id_card = _mask_job("id_card", masks.mask_id_card, "id_card_masked")
mask_id_card.__doc__ = "Identity numbers masked to the first six and last four digits."
mask_email = _mask_job("email", masks.mask_email, "email_masked")
mask_email.__doc__ = "E-mail addresses masked to the first local character and the domain."
mask_address = _mask_job("address", masks.mask_address, "address_masked")
mask_address.__doc__ = "Addresses masked to their first three characters."


def _roster_categories(df):
    return sensitive.detect_sensitive(df, order_col="row_id", sample_size=100, columns=STRING_EMPLOYEE_COLUMNS)


def mask_sensitive(spark, tables_dir, out_dir: str | None = None):
    """Every detected personal column masked; writes the masked table and the masking report."""
    df = roster(spark, tables_dir)
    cats = _roster_categories(df)
    masked = sensitive.mask_columns(df, cats)
    report = spark.createDataFrame(sensitive.masking_report_rows(string_columns(df), cats),
                                   "seq int, column string, category string, method string")
    out_dir = out_dir or fresh_output_dir(spark, "mask_sensitive")
    masked.write.mode("overwrite").parquet(f"{out_dir}/masked")
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir}/masking_report")
    return spark.read.parquet(f"{out_dir}/masked")


def masking_report(spark, tables_dir):
    """Which columns mask_sensitive masks, under which category and method."""
    df = roster(spark, tables_dir)
    return spark.createDataFrame(sensitive.masking_report_rows(string_columns(df), _roster_categories(df)),
                                 "seq int, column string, category string, method string")



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered as views by name, stating the same
# results independently; the tests compare each job with its statement.

_EMP = ", ".join(EMPLOYEE_COLUMNS)
_WS_SQL = "||".join(f"chr({ord(ch)})" for ch in WS_CHARS)
_RATING = "case when isnan(performance_rating) then null else performance_rating end"

HEAD_ROWS_SQL = "select * from staff_raw order by row_id limit 10"

DROP_REDELIVERED_ROWS_SQL = "select distinct * from staff_raw"

DROP_DUPLICATE_ROWS_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by {_EMP} order by row_id) as rn from staff_raw)
where rn = 1"""

DUPLICATE_RATE_SQL = f"""
select count(*) as n_rows, (select count(*) from (select distinct {_EMP} from staff_raw)) as n_distinct,
       count(*) - (select count(*) from (select distinct {_EMP} from staff_raw)) as duplicates_removed,
       (count(*) - (select count(*) from (select distinct {_EMP} from staff_raw)))::double
         / greatest(count(*), 1) as duplicate_rate
from staff_raw"""

TABLE_SHAPE_SQL = f"""
select count(*) as rows_before, (select count(*) from (select distinct {_EMP} from staff_raw)) as rows_after,
       14 as columns
from staff_raw"""

CROSS_FILE_DUPLICATES_SQL = f"""
select min(row_id) as first_row_id, arg_min(source_file, row_id) as first_file, count(*) as n_rows,
       count(distinct source_file) as n_files
from staff_raw group by {_EMP} having count(distinct source_file) >= 2"""

IQR_BOUNDS_SQL = f"""
with v as (select age::double as a, {_RATING} as r from staff_raw),
q as (select quantile_cont(a, 0.25) as a1, quantile_cont(a, 0.75) as a3,
             quantile_cont(r, 0.25) as r1, quantile_cont(r, 0.75) as r3 from v)
select 'age' as "column", a1 as q1, a3 as q3, a3 - a1 as iqr, a1 - 1.5 * (a3 - a1) as lower,
       a3 + 1.5 * (a3 - a1) as upper from q
union all
select 'performance_rating', r1, r3, r3 - r1, r1 - 1.5 * (r3 - r1), r3 + 1.5 * (r3 - r1) from q"""

DESCRIBE_NUMERIC_SQL = f"""
with v as (select age::double as a, {_RATING} as r from staff_raw)
select 'age' as "column", count(a) as n, avg(a) as mean, stddev_samp(a) as std, min(a) as min,
       quantile_cont(a, 0.25) as p25, quantile_cont(a, 0.5) as p50, quantile_cont(a, 0.75) as p75, max(a) as max
from v
union all
select 'performance_rating', count(r), avg(r), stddev_samp(r), min(r), quantile_cont(r, 0.25),
       quantile_cont(r, 0.5), quantile_cont(r, 0.75), max(r) from v"""

FILL_MEDIAN_SQL = f"""
with v as (select row_id, age::double as a, {_RATING} as r from staff_raw)
select row_id, coalesce(a, (select median(a) from v)) as age, coalesce(r, (select median(r) from v)) as rating
from v"""

FILL_MEAN_SQL = f"""
with v as (select row_id, age::double as a, {_RATING} as r from staff_raw)
select row_id, coalesce(a, (select avg(a) from v)) as age, coalesce(r, (select avg(r) from v)) as rating
from v"""

FILL_ZERO_SQL = f"""
select row_id, coalesce(age::double, 0.0) as age, coalesce({_RATING}, 0.0) as rating from staff_raw"""

TRIM_TEXT_SQL = f"select row_id, trim(employee_name, {_WS_SQL}) as name from staff_raw"

PARSE_BOOLEAN_SQL = f"""
select row_id, is_active as active_raw,
       case when lower(trim(is_active, {_WS_SQL})) in ('true', 'yes', 'y', '1', 't') then true
            when lower(trim(is_active, {_WS_SQL})) in ('false', 'no', 'n', '0', 'f') then false end as active
from staff_raw"""

MASK_PHONE_SQL = """
select row_id,
       case when phone is null or phone in ('nan', 'None', '') then phone
            when length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
              then left(regexp_replace(phone, '[^0-9]', '', 'g'), 3) || '****'
                   || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4)
            else regexp_replace(phone, '[0-9]', '*', 'g') end as phone_masked
from staff_raw"""

MASK_ID_CARD_SQL = """
select row_id,
       case when id_card is null or id_card in ('nan', 'None', '') then id_card
            when length(regexp_replace(id_card, '[^0-9]', '', 'g')) >= 10
              then left(regexp_replace(id_card, '[^0-9]', '', 'g'), 6) || '********'
                   || right(regexp_replace(id_card, '[^0-9]', '', 'g'), 4)
            else regexp_replace(id_card, '[0-9]', '*', 'g') end as id_card_masked
from staff_raw"""


# ---------------------------------------------------------------- development over time


def roster_profile_over_time(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Missing and different values and medians of the whole roster at the end of each landing day.

    Each day's statistics are saved in ``state_dir``; rows that land later are
    added with :func:`tablewash.plans.daily_profile.add_days` alone.
    """
    rows = roster(spark, tables_dir)
    tidy = rows.select("loaded_at", *[normalize_text(F.col(c)).alias(c) if c in STRING_EMPLOYEE_COLUMNS else F.col(c)
                                      for c in EMPLOYEE_COLUMNS])
    numbers = {"salary": parse_number(F.col("salary")), **{c: present_value(rows, c) for c in NUMERIC_EMPLOYEE_COLUMNS}}
    path = f"{state_dir or fresh_output_dir(spark, 'roster_profile')}/days"
    add_days(tidy, path, "loaded_at", EMPLOYEE_COLUMNS, numbers)
    return profile_by_day(spark, path)
