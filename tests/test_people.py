"""Invalid values, change history, risk of a masked roster and the daily profile, on rows made up for the tests."""

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tablewash.functions.numbers import parse_number
from tablewash.functions.text import UNTIDY
from tablewash.jobs import people
from tablewash.plans.daily_profile import add_days, profile_by_day
from tablewash.schema import EMPLOYEE_COLUMNS, STRING_EMPLOYEE_COLUMNS

ROSTER = "row_id bigint, source_file string, " + ", ".join(f"{c} string" for c in STRING_EMPLOYEE_COLUMNS) + \
    ", age bigint, performance_rating double, loaded_at timestamp_ntz"


def roster_row(row_id, day=0, **values):
    return (row_id, "a.csv", *[values.get(c) for c in EMPLOYEE_COLUMNS], datetime(2026, 1, 1) + timedelta(days=day))


def test_invalid_values_are_found_and_set_apart(spark, tmp_path):
    good = dict(employee_name="?", salary=" $1,000 ", join_date="2020-01-02", is_active="Y", phone="+86 138-0000-0001",
                email="a.b@x.test", id_card="1101 0119900307 123x", age=149, performance_rating=5.0)
    bad = {"salary": "TBD", "join_date": "soon", "is_active": "maybe", "phone": "12800000001", "email": "a@x",
           "id_card": "110101199013071231", "age": 150, "performance_rating": 0.5}
    rows = [roster_row(1, **good), roster_row(2, **bad), roster_row(3, salary="N/A", performance_rating=float("nan")),
            roster_row(4, **good | {"email": "a b@x.test"})]
    spark.createDataFrame(rows + rows[1:2], ROSTER).write.parquet(f"{tmp_path}/staff_raw.parquet")
    got = people.quarantine_invalid_values(spark, str(tmp_path), f"{tmp_path}/out").collect()
    want = {(2, c): (None, v) if c in ("age", "performance_rating") else (v, None) for c, v in bad.items()}
    assert {(r.row_id, r.column): (r.value, r.number) for r in got} == want | {(4, "email"): ("a b@x.test", None)}
    assert len(got) == 9
    ids = lambda part: sorted(r.row_id for r in spark.read.parquet(f"{tmp_path}/out/{part}").collect())
    assert (ids("valid"), ids("quarantined")) == ([1, 3], [2, 4])


def test_periods_of_unchanged_values(spark):
    one = dict(phone="13800000001")
    rows = [roster_row(1, 0, **one, salary="$1,000", department="Eng."), roster_row(2, 0, **one, salary="oops"),
            roster_row(3, 2, **one, salary="1000", is_active="yes"), roster_row(4, 3, **one, department="unknown"),
            roster_row(6, 5, **one, salary="(2)"), roster_row(5, 5, **one, salary="3", department=" Audit "),
            roster_row(7, 1, employee_name="alone")]
    labels = spark.createDataFrame([("Engineering", "Eng."), ("Audit", "Audit")], "canonical string, variant string")
    got = people.change_history(spark.createDataFrame(rows + rows[:3], ROSTER), labels).collect()
    day = lambda k: None if k is None else datetime(2026, 1, 1) + timedelta(days=k)
    assert sorted(map(tuple, got)) == [
        (1, day(0), day(2), 1000.0, "Engineering", None), (1, day(2), day(5), 1000.0, "Engineering", True),
        (1, day(5), None, -2.0, "Audit", True), (7, day(1), None, None, None, None)]


def test_masked_rows_that_single_people_out(spark):
    """Against a count over all people and combinations."""
    r, rows = random.Random(4), []
    for k in range(60):
        person = r.randrange(25)
        rows.append(roster_row(k, phone=f"138000000{person:02d}", employee_name=r.choice(["Ann", "Abe", "Bo", None]),
                               address=r.choice(["12 Long Road", "12 Lane", None]), email=r.choice(["a@x.test", "b@x.test", None])))
    df = spark.createDataFrame(rows, ROSTER)
    masked = df.select("row_id", *[mask(F.col(c)).alias(c) for c, mask in people.MASKS.items()]).collect()
    person = {x[0]: x[2 + EMPLOYEE_COLUMNS.index("phone")] for x in rows}
    got = {x.masked_columns: (x.n_persons, x.n_singled_out, x.share) for x in people.singled_out(df.union(df)).collect()}
    assert len(got) == 31
    for size in range(1, 6):
        for chosen in combinations(people.MASKS, size):
            held = {}
            for x in masked:
                values = tuple(x[c] for c in chosen)
                if None not in values:
                    held.setdefault(values, set()).add(person[x.row_id])
            everyone = set().union(*held.values()) if held else set()
            alone = {p for owners in held.values() if len(owners) == 1 for p in owners}
            assert got[",".join(chosen)] == (len(everyone), len(alone), len(alone) / len(everyone) if everyone else None)


def test_profile_grows_day_by_day(spark, tmp_path):
    r, path = random.Random(8), f"{tmp_path}/days"
    rows = [(datetime(2026, 1, 1 + r.randrange(4), 12), f"${r.randrange(3000)}", r.choice([1.5, float("nan"), None])) for _ in range(4000)]
    rows += [(datetime(2026, 1, 9), "TBD", None)]
    schema, numbers = "at timestamp_ntz, pay string, rating double", {"pay": parse_number(F.col("pay")), "rating": F.nanvl("rating", F.lit(None))}
    for part in (rows[:1500], rows[1500:]):  # days come in two parts
        add_days(spark.createDataFrame(part, schema), path, "at", ["pay", "rating"], numbers)
    got = {(x.day, x.column): x for x in profile_by_day(spark, path).collect()}
    assert len(got) == 10
    for day in (1, 2, 3, 4, 9):
        seen = [x for x in rows if x[0].day <= day]
        pay, rating = got[date(2026, 1, day), "pay"], got[date(2026, 1, day), "rating"]
        values = sorted(int(x[1][1:]) for x in seen if x[1] != "TBD")
        assert pay.n_rows == rating.n_rows == len(seen) and pay.n_missing == 0
        assert rating.n_missing == sum(x[2] != 1.5 for x in seen) and rating.n_distinct == 1 and rating.median == 1.5
        assert abs(pay.n_distinct / len({x[1] for x in seen}) - 1) < 0.05
        assert abs(sum(v <= pay.median for v in values) / len(values) - 0.5) < 0.02
        assert abs(pay.median - statistics.median(values)) < 100


def test_each_text_is_tidied_once_for_its_rule(spark):
    texts = [c for c in people.VALID if c in STRING_EMPLOYEE_COLUMNS]
    row = spark.createDataFrame([], ", ".join(f"{c} string" for c in texts) + ", row_id long, age long, performance_rating double")
    plan = people.with_invalid_values(row)._jdf.queryExecution().analyzed().toString()
    assert plan.count(UNTIDY[-9:]) == len(texts)
