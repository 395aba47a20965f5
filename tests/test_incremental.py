"""Cleaning in batches, stopped and started again, against one run over all rows."""

import datetime as dt
import os
import random

import pytest
from tablewash.plans.clean import fit_cleaning
from tablewash.plans.incremental import IncrementalCleaning
from tablewash.streaming import landing

SCHEMA = "id long, pay string, since string, team string"


def made_rows():
    """Rows with repeats and gaps all over; landing order is not the order of ids."""
    r = random.Random(6)
    rows = []
    for k in range(300):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=r.randrange(900))
        rows.append((k, None if k % 11 == 0 else f"${r.randrange(20, 40)},000", None if k % 3 else str(day), r.choice(["a", "b", None])))
    rows += [(300 + k, *r.choice(rows)[1:]) for k in range(60)]
    r.shuffle(rows)
    return rows


def test_any_split_gives_the_rows_and_dates_of_one_run(spark, tmp_path):
    rows = made_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    plan, _ = fit_cleaning(df, order_col="id")
    whole = {r.id: (r.since, r.team) for r in plan.apply(df).collect()}
    state = IncrementalCleaning(spark, f"{tmp_path}/state", "id", ["pay", "since", "team"])
    state.start(df)
    for batch, start in enumerate(range(0, len(rows), 100)):
        part = spark.createDataFrame(rows[start:start + 100], SCHEMA)
        state.add(part, batch, batch // 2)
        state.add(part, batch, batch // 2)  # handed in twice, as after a stop
    got = state.result()
    assert {r.id: (r.since, r.team) for r in got.collect()} == whole and got.count() == len(whole)
    assert dict(got.dtypes) == {"id": "bigint", "pay": "double", "since": "timestamp_ntz", "team": "string"}


def test_refit_reads_saved_counts_only(spark, tmp_path):
    """The second plan is that of one fit over all rows but for settled types, though the rows are no longer read."""
    rows = made_rows()
    state = IncrementalCleaning(spark, f"{tmp_path}/state", "id", ["pay", "since", "team"])
    state.start(spark.createDataFrame(rows[:50], SCHEMA))
    for batch in range(2):
        state.add(spark.createDataFrame(rows[180 * batch:180 * (batch + 1)], SCHEMA), batch)
    refitted, (whole, _) = state.plan(1, 2), fit_cleaning(spark.createDataFrame(rows, SCHEMA), order_col="id", expect_gaps=True)
    assert refitted.fills == whole.fills and refitted.outliers == whole.outliers


def test_batch_writes_its_rows_once_and_cleaned(spark, tmp_path):
    """Value counts are not written with every batch but once, when a new plan needs them."""
    rows = made_rows()
    state = IncrementalCleaning(spark, f"{tmp_path}/state", "id", ["pay", "since", "team"])
    state.start(spark.createDataFrame(rows[:50], SCHEMA))
    for batch in range(3):
        state.add(spark.createDataFrame(rows[120 * batch:120 * (batch + 1)], SCHEMA), batch, batch // 2)
    assert all(sorted(os.listdir(folder)) == ["cleaned", "landed"] for folder in state.batches().values())
    assert len(os.listdir(f"{tmp_path}/state/counts")) == 1
