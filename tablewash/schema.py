"""Column groups of the employee roster (``staff_raw``) and helpers on types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.numbers import nan_to_null

#: Landing columns: not part of an employee's values.
LANDING_COLUMNS = ("row_id", "source_file", "loaded_at")

#: The eleven employee columns, in table order.
EMPLOYEE_COLUMNS = ("employee_name", "salary", "join_date", "is_active", "department",
                    "phone", "email", "id_card", "address", "age", "performance_rating")

#: The nine employee columns stored as text.
STRING_EMPLOYEE_COLUMNS = EMPLOYEE_COLUMNS[:9]

#: The numeric employee columns.
NUMERIC_EMPLOYEE_COLUMNS = ("age", "performance_rating")


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def is_string(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def is_numeric(df: DataFrame, name: str) -> bool:
    t = df.schema[name].dataType
    return isinstance(t, T.NumericType) and not isinstance(t, T.BooleanType)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(df, f.name)]


def missing_expr(df: DataFrame, name: str) -> Column:
    """True when a value is missing: NULL, or NaN in a floating-point column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if is_float(df, name) else c.isNull()


def present_value(df: DataFrame, name: str) -> Column:
    """The value, with NaN read as NULL in floating-point columns."""
    return nan_to_null(F.col(name)) if is_float(df, name) else F.col(name)


def type_name(df: DataFrame, name: str) -> str:
    """Spark SQL name of a column's type, e.g. ``bigint`` or ``timestamp_ntz``."""
    return df.schema[name].dataType.simpleString()


def round_half_even(numerator: int, denominator: int, decimals: int = 1) -> float:
    """``numerator / denominator`` rounded exactly, halves to even."""
    if denominator == 0:
        return 0.0
    scale = 10 ** decimals
    q, r = divmod(numerator * scale, denominator)
    if 2 * r > denominator or (2 * r == denominator and q % 2 == 1):
        q += 1
    return q / scale


def percent_1dp(part: int, whole: int) -> float:
    """``100 * part / whole`` rounded to one decimal, exact halves to even."""
    return round_half_even(100 * part, whole, 1) if whole else 0.0
