"""Scalar parsing, casting and value rules, on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sanitas.functions.parsing import (cast_exact, parse_date_lenient, parse_utc_timestamp, to_long_lenient,
                                       utc_wall_clock)
from sanitas.functions.predicates import fails, within
from sanitas.functions.values import cap_to_bounds, row_mean


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strict_timestamp_parse_keeps_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _one_col(spark, ["2011-03-28 15:00:44 UTC", None])
        got = [r[0] for r in df.select(parse_utc_timestamp("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2011, 3, 28, 15, 0, 44), None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["unknown", "2011-02-30 00:00:00 UTC", "2011-03-28", "2011-03-28 15:00:44 CET"])
def test_strict_timestamp_parse_fails_on_junk(spark, text, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            _one_col(spark, [text]).select(parse_utc_timestamp("v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_lenient_date_parse(spark):
    cases = {"1900-04-15": dt.date(1900, 4, 15), "  1908-05-24T00:00:00Z\t": dt.date(1908, 5, 24),
             "1908-05-24T00:00:00": dt.date(1908, 5, 24), "1751-01-01": dt.date(1751, 1, 1),
             "1677-09-22": dt.date(1677, 9, 22), "1677-09-21": None, "2262-04-11": dt.date(2262, 4, 11),
             "2262-04-12": None, "2928-03-26": None, "0190-01-01": None, "1901-02-30": None, "19??": None,
             "[ca. 1900]": None, "n.d.": None, "NA": None, "unknown": None, "": None, None: None}
    df = spark.createDataFrame(list(cases.items()), "v string, want date")
    got = df.select("want", parse_date_lenient("v").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got)


def test_lenient_integer_cast(spark):
    cases = {"12": 12, " 12 ": 12, "12.0": 12, "12.000": 12, "+7": 7, "-3": -3, "12.5": None,
             "ps_1234": None, "": None, None: None, "9223372036854775807": 9223372036854775807,
             "9223372036854775808": None, "1e3": None}
    df = spark.createDataFrame(list(cases.items()), "v string, want long")
    assert all(r[0] == r[1] for r in df.select("want", to_long_lenient("v")).collect())


def test_exact_cast_fails_on_lossy_value(spark):
    ok = spark.createDataFrame([(1.0,), (None,)], "v double").select(cast_exact("v", "bigint", "double"))
    assert [r[0] for r in ok.collect()] == [1, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([(1.5,)], "v double").select(cast_exact("v", "bigint", "double")).collect()


def test_zoned_time_as_utc_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.sql("SELECT TIMESTAMP '2017-01-01 09:00:00' AS t")  # 00:00 UTC
        got = df.select(utc_wall_clock("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2017, 1, 1, 0, 0)


def test_two_valued_logic_and_bounds(spark):
    df = spark.createDataFrame([(1.0, 0.0, 2.0), (None, 0.0, 2.0), (float("nan"), 0.0, 2.0), (1.0, None, 2.0),
                                (4.0, 5.0, 3.0), (2.0, 0.0, 2.0)], "p double, lo double, hi double")
    got = [r[0] for r in df.select(within("p", "lo", "hi")).collect()]
    assert got == [True, False, False, False, False, True]
    assert [r[0] for r in df.select(fails(F.col("p") < F.col("hi"))).collect()] == [False, True, True, False,
                                                                                    True, True]


def test_cap_upper_bound_wins_on_inverted_bounds(spark):
    df = spark.createDataFrame([(2.0,), (3.0,), (4.0,), (6.0,)], "p double")
    got = [r[0] for r in df.select(cap_to_bounds("p", F.lit(5.0), F.lit(3.0))).collect()]
    assert got == [5.0, 5.0, 3.0, 3.0]


def test_row_mean_skips_missing(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, None), (None, None), (float("nan"), 4.0)], "a double, b double")
    assert [r[0] for r in df.select(row_mean("a", "b")).collect()] == [2.0, 1.0, None, 4.0]
