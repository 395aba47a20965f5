"""The cleaning chain, per-file cleaning and source collection on small made-up tables."""

import csv
import glob
import json

from pyspark.sql import functions as F
from tablewash.plans.clean import fit_cleaning

# Made-up staff rows; the identity numbers are invented.
STAFF = [(k, f"${1000 + k},000", f"2020-01-{k:02d}", f"59609519831228{k:03d}X", "a" if k % 3 else "b") for k in range(1, 21)]


def test_chain_cleans_a_table_as_worked_out_by_hand(spark, tmp_path):
    rows = STAFF + [(21, *STAFF[4][1:]), (22, None, None, None, "a"), (23, "$9,000,000", "2020-01-24", None, None)]
    df = spark.createDataFrame(rows, "row_id long, Salary string, `Join Date` string, `ID Card` string, team string")
    path = f"{tmp_path}/unique"
    plan, report = fit_cleaning(df, order_col="row_id", unique_rows_path=path)
    again = {r.row_id: r for r in plan.apply(df).collect()}
    got = {r.row_id: r for r in plan.apply(spark.read.parquet(path), deduplicated=True).collect()}
    assert got == again and set(got) == {*range(1, 21), 22, 23} and report["duplicates_removed"] == 1
    assert got[3].id_card == "59609519831228003X" and got[3].salary == 1003000.0
    assert got[22].salary == 1011000.0 and str(got[22].join_date) == "2020-01-22 00:00:00"
    # 22 values with the filled one: quartiles 1006250 and 1015750, so the upper fence is 1030000.
    assert got[23].salary == 1030000.0 and got[23].team == "a"
