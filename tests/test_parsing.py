import datetime as dt

from pyspark.sql import functions as F

from reviewlake.functions import (
    blank_to_null, half_up_mean, half_up_ratio_mean, parse_review_date, parse_whole_number,
    rounded_ratio_units, yes_flag,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_numbers_trim_sign_and_truncate(spark):
    values = ["5", " 5", "3 ", "+3", "-1", "4.0", "4.7", "07", "1,204", "x", "five", "", None,
              "99999999999"]
    got = _one(spark, values, lambda c: parse_whole_number(c, "int"))
    assert got == [5, 5, 3, 3, -1, 4, 4, 7, None, None, None, None, None, None]


def test_dates_accept_year_month_day_prefixes(spark):
    values = ["2015-08-31", " 2015-8-3 ", "2015-08", "2014", "2015/08/31", "31-12-2014", "123456",
              "2015-02-30", "junk", None]
    got = _one(spark, values, parse_review_date)
    assert got == [dt.date(2015, 8, 31), dt.date(2015, 8, 3), dt.date(2015, 8, 1), dt.date(2014, 1, 1),
                   None, None, None, None, None, None]


def test_flags_true_only_for_exact_y(spark):
    got = _one(spark, ["Y", "y", " Y", "Y ", "N", "N/A", None], yes_flag)
    assert got == [True, False, False, False, False, False, False]


def test_blank_fields_become_null(spark):
    assert _one(spark, ["a", "", "   ", None, " a "], blank_to_null) == ["a", None, None, None, " a "]


def test_half_up_mean_is_exact(spark):
    df = spark.createDataFrame([(803, 200), (805, 200), (13, 3), (0, 0), (4025, 1000)], "s long, n long")
    got = [r[0] for r in df.select(half_up_mean("s", "n")).collect()]
    # 803/200 = 4.015 rounds up; 4.025 rounds up; binary floating point would round these down.
    assert got == [4.02, 4.03, 4.33, None, 4.03]


def test_ratio_units_and_mean(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (5, 2)], "h long, t long")
    got = [r[0] for r in df.select(rounded_ratio_units("h", "t", 10_000)).collect()]
    assert got == [713, 3333, 25000]
    means = spark.createDataFrame([(6250, 1), (12500, 2)], "u long, n long")
    assert [r[0] for r in means.select(half_up_ratio_mean("u", "n", 10_000, 2)).collect()] == [0.63, 0.63]
