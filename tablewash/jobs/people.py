"""Jobs that follow people through the roster: values that cannot be right, changes over time, risk of a masked copy."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewash.functions import masks
from tablewash.functions.booleans import parse_boolean
from tablewash.functions.dates import parse_datetime
from tablewash.functions.numbers import nan_to_null, parse_number
from tablewash.functions.text import csv_null_tokens_to_null, let, normalize_text
from tablewash.jobs.roster import roster
from tablewash.jobs.staff import identity_number, merge_people, mobile_number
from tablewash.schema import NUMERIC_EMPLOYEE_COLUMNS, STRING_EMPLOYEE_COLUMNS
from tablewash.session import fresh_output_dir, read_table
from tablewash.tables import stored

# ---------------------------------------------------------------- invalid values

EMAIL = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def _born_on_a_date(c: Column) -> Column:
    return F.try_to_date(F.substr(identity_number(c), F.lit(7), F.lit(8)), "yyyyMMdd").isNotNull()


#: What a present value of each column has to meet; columns that are not named take any value.
VALID = {
    "salary": lambda c: parse_number(c).isNotNull(),
    "join_date": lambda c: parse_datetime(c).isNotNull(),
    "is_active": lambda c: parse_boolean(c).isNotNull(),
    "phone": lambda c: mobile_number(c).isNotNull(),
    "email": lambda c: c.rlike(EMAIL),
    "id_card": _born_on_a_date,
    "age": lambda c: c.between(0, 149),
    "performance_rating": lambda c: c.between(1, 5),
}


def with_invalid_values(rows: DataFrame) -> DataFrame:
    """Roster rows, one per ``row_id``, with ``invalid``: a list of ``(column, value, number)`` of values that cannot be right.

    Texts are tidied first, so edge spaces do no harm and null-like words are missing.
    """
    def broken(c: str) -> Column:
        number = c in NUMERIC_EMPLOYEE_COLUMNS

        def judged(value: Column) -> Column:
            found = F.struct(F.lit(c).alias("column"), (F.lit(None).cast("string") if number else value).alias("value"),
                             (value if number else F.lit(None).cast("double")).alias("number"))
            return F.when(value.isNotNull() & ~F.coalesce(VALID[c](value), F.lit(False)), found)

        if number:
            return judged(nan_to_null(F.col(c).cast("double")))
        # The rules name a text many times; each is tidied once.
        return let(normalize_text(F.col(c)), lambda text: let(csv_null_tokens_to_null(text), judged))

    found = F.filter(F.array(*[broken(c) for c in VALID]), lambda x: x.isNotNull())
    return rows.dropDuplicates(["row_id"]).withColumn("invalid", found)


def quarantine_invalid_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every roster value that is present but cannot be right; writes the rows with and without such values apart."""
    out_dir = out_dir or fresh_output_dir(spark, "quarantine_invalid_values")
    checked = stored(with_invalid_values(roster(spark, tables_dir)), "checked-rows")
    checked.where("size(invalid) = 0").drop("invalid").write.parquet(f"{out_dir}/valid")
    checked.where("size(invalid) > 0").write.parquet(f"{out_dir}/quarantined")
    return spark.read.schema(checked.schema).parquet(f"{out_dir}/quarantined").select(
        "row_id", "source_file", F.inline("invalid"))


# ---------------------------------------------------------------- changes

WATCHED = ("salary", "department", "is_active")


def change_history(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """``(person_id, valid_from, valid_to, salary, department, is_active)``: periods in which nothing watched changed.

    A value holds until a later landing brings another one; missing and
    unreadable values change nothing.  ``labels`` (``canonical``, ``variant``)
    unify department names; an unknown name is missing.
    """
    known = labels.groupBy("variant").agg(F.min("canonical").alias("canonical"))
    values = rows.dropDuplicates(["row_id"]).withColumn("variant", normalize_text(F.col("department"))).join(known, "variant", "left")
    values = values.select("row_id", "loaded_at", parse_number(F.col("salary")).alias("salary"),
                           F.col("canonical").alias("department"), parse_boolean(F.col("is_active")).alias("is_active"))
    # A landing time of a person is one row from here on, however many rows it brought.
    landed = values.join(merge_people(rows)[1], "row_id").groupBy("person_id", "loaded_at").agg(
        *[F.expr(f"max_by({c}, row_id) filter (where {c} is not null)").alias(c) for c in WATCHED])
    in_time = Window.partitionBy("person_id").orderBy("loaded_at")
    state = landed.select("person_id", "loaded_at", F.struct(*[F.last(c, True).over(in_time).alias(c) for c in WATCHED]).alias("state"))
    changed = state.withColumn("before", F.lag("state").over(in_time)).where("not state <=> before")
    return changed.select("person_id", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_time).alias("valid_to"),
                          *[F.col(f"state.{c}").alias(c) for c in WATCHED])


def employee_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each person's salary, department and activity changed as exports landed."""
    return change_history(roster(spark, tables_dir), read_table(spark, tables_dir, "label_variants"))


# ---------------------------------------------------------------- risk of a masked copy

MASKS = {"employee_name": masks.mask_name, "phone": masks.mask_phone, "email": masks.mask_email,
         "id_card": masks.mask_id_card, "address": masks.mask_address}


def singled_out(rows: DataFrame) -> DataFrame:
    """``(masked_columns, n_persons, n_singled_out, share)`` for every choice of the masked columns.

    A person is singled out if a combination of masked values occurs with no
    other person.  Rows with a missing value among the chosen columns do not count.
    """
    subsets = [c for size in range(1, len(MASKS) + 1) for c in combinations(MASKS, size)]
    masked = rows.select("row_id", *[mask(F.col(c)).alias(c) for c, mask in MASKS.items()]).distinct() \
        .join(merge_people(rows)[1], "row_id").select("person_id", *MASKS).distinct()
    # Two hashes of 64 bits stand for the texts of a combination.
    values = [F.when(~F.greatest(*[F.col(c).isNull() for c in (*s, s[0])]), F.struct(
        F.lit(k).alias("subset"), F.xxhash64(*s).alias("a"), F.xxhash64(F.lit(1), *s).alias("b"))) for k, s in enumerate(subsets)]
    held = stored(masked.select("person_id", F.explode(F.array(*values)).alias("c")).where("c is not null")
                  .groupBy("c.subset", "c.a", "c.b", "person_id").agg(F.lit(1).alias("one")).drop("one"), "masked-combinations")
    alone = held.groupBy("subset", "a", "b").agg(F.count("*").alias("n"), F.min("person_id").alias("person_id")).where("n = 1")
    persons = lambda df, name: df.groupBy("subset", "person_id").agg(F.lit(1)).groupBy("subset").agg(F.count("*").alias(name))
    names = rows.sparkSession.createDataFrame([(k, ",".join(s)) for k, s in enumerate(subsets)], "subset int, masked_columns string")
    counted = names.join(persons(held, "n_persons"), "subset", "left").join(persons(alone, "n_singled_out"), "subset", "left") \
        .na.fill(0, ["n_persons", "n_singled_out"])
    return counted.select("masked_columns", "n_persons", "n_singled_out",
                          F.try_divide("n_singled_out", "n_persons").alias("share"))


def masked_roster_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people the masked columns of the roster still single out, alone or together."""
    return singled_out(roster(spark, tables_dir))
