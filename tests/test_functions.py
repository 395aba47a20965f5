"""Column functions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from tablewash.functions import booleans, dates, masks, numbers, text


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_number(spark):
    values = ["52000", "52,000", "$52,000.00", "(20,000)", "€48,500", "£61000", "61000%", "  7 000 ",
              "TBD", "inf", "nan", "1O,000", "1d", "0x1p3", None, "-(5)", ".5", "1e3", ""]
    got = _eval(spark, values, numbers.parse_number)
    assert got == [52000.0, 52000.0, 52000.0, -20000.0, 48500.0, 61000.0, 61000.0, 7000.0,
                   None, None, None, None, None, None, None, None, 0.5, 1000.0, None]


def test_parse_datetime(spark):
    values = ["2021-01-15", "2021/1/5", "2021.01.05", "20210115", "01/20/2021", "20/01/2021",
              "13/13/2021", "March 5, 2022", "Mar 5 2022", "5 Mar 2022", "05-Mar-2022", "5 march 2022",
              "2021-01-15 10:30", "2021-01-15T10:30:15", "2021-02-30", "not a date", "Sept 5 2022",
              "  2021-01-15  ", None, "00/00/0000"]
    got = _eval(spark, values, dates.parse_datetime)
    d = dt.datetime
    assert got == [d(2021, 1, 15), d(2021, 1, 5), d(2021, 1, 5), d(2021, 1, 15), d(2021, 1, 20),
                   d(2021, 1, 20), None, d(2022, 3, 5), d(2022, 3, 5), d(2022, 3, 5), d(2022, 3, 5),
                   d(2022, 3, 5), d(2021, 1, 15, 10, 30), d(2021, 1, 15, 10, 30, 15), None, None, None,
                   d(2021, 1, 15), None, None]


def test_date_hint(spark):
    got = _eval(spark, ["2021-01-05", "20210105", "Marketing", "maybe", "hello", "12-1-1"], dates.looks_like_date)
    assert got == [True, True, True, True, False, True]


def test_parse_boolean(spark):
    got = _eval(spark, ["Yes", " yes ", "Y", "TRUE", "1", "t", "No", "f", "0", "active", "", None],
                booleans.parse_boolean)
    assert got == [True, True, True, True, True, True, False, False, False, None, None, None]


def test_text_normalisation(spark):
    raw = ["　 Ann\t Lee  ", "nan", " None ", "N/A", "   ", None, "a  b"]
    assert _eval(spark, raw, text.trim_ws) == ["Ann\t Lee", "nan", "None", "N/A", "", None, "a  b"]
    assert _eval(spark, raw, text.normalize_text) == ["Ann Lee", None, None, "N/A", None, None, "a b"]
    assert _eval(spark, raw, text.collapse_ws) == [" Ann Lee ", "nan", " None ", "N/A", " ", None, "a b"]
    once = _eval(spark, raw, text.normalize_text)
    assert _eval(spark, once, text.normalize_text) == once


def test_masks(spark):
    # made-up personal values for the test
    assert _eval(spark, ["张三丰", "Alexander", "A", " Bob ", None, "nan", ""], masks.mask_name) == \
        ["张**", "A****", "A", "B**", None, "nan", ""]
    assert _eval(spark, ["13812345678", "+86 13812345678", "12-34", None, "None"], masks.mask_phone) == \
        ["138****5678", "861****5678", "**-**", None, "None"]
    assert _eval(spark, ["11010119900101123X", "12345"], masks.mask_id_card) == \
        ["110101********1123", "*****"]
    assert _eval(spark, ["zhang@company.com", "z@x.org", "no-at-sign", "  Ab@c.d "], masks.mask_email) == \
        ["z****@company.com", "*@x.org", "no-at-sign", "A****@c.d"]
    assert _eval(spark, ["北京市朝阳区建国路88号", "abc", "1234 Long Road Street Name"], masks.mask_address) == \
        ["北京市*********", "abc", "123**********"]


def test_dates_outside_the_accepted_forms_are_null(spark):
    from tablewash.functions.dates import parse_datetime

    texts = ["March 5 2022", "5-March-2022", "2022-03-05 10:30:60", "0000-01-01", "2022-02-30"]
    good = ["March 5, 2022", "Mar 5 2022", "5 March 2022", "5-Mar-2022", "May 5 2022", "13/05/2022", "20220305 7:05"]
    df = spark.createDataFrame([(t,) for t in texts + good], "t string").select("t", parse_datetime("t").alias("d"))
    assert {r.t for r in df.where("d is null").collect()} == set(texts)
