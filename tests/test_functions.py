"""Scalar expressions for loose field input.

The dirty values below (padded text, junk numbers, broken dates, remarks) are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from geoledger.functions.recovery import recovery_mm, recovery_pct
from geoledger.functions.text import (
    clean_text,
    loose_number,
    parse_iso_utc,
    shortest_decimal,
    utc_instant,
    utc_wall_clock,
)


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_text_trims_unicode_space_and_bom(spark):
    df = one_col(spark, ["  a b\t", "﻿x ", "   ", "", None])
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["a b", "x", None, None, None]


def test_loose_number_accepts_decimal_literals_only(spark):
    values = ["1.5", " 2 ", "-3e2", ".5", "1.", "", "  ", "true", "0x10", "NaN", "Infinity", "1d", "abc", None]
    got = [r[0] for r in one_col(spark, values).select(loose_number("v")).collect()]
    assert got == [1.5, 2.0, -300.0, 0.5, 1.0, None, None, None, None, None, None, None, None, None]


def test_shortest_decimal(spark):
    df = spark.sql("SELECT CAST(x AS DECIMAL(5,2)) v FROM VALUES (1.5), (10), (0), (0.05), (100.1) t(x)")
    assert [r[0] for r in df.select(shortest_decimal("v")).collect()] == ["1.5", "10", "0", "0.05", "100.1"]


def test_parse_iso_utc(spark):
    values = ["2024-01-08T23:55:34.030Z", "2024-01-08T23:55:34+02:00", "2024-01-08", "2024-02-30",
              "garbage", None]
    got = [r[0] for r in one_col(spark, values).select(parse_iso_utc("v")).collect()]
    assert got == [dt.datetime(2024, 1, 8, 23, 55, 34, 30000), dt.datetime(2024, 1, 8, 21, 55, 34),
                   dt.datetime(2024, 1, 8), None, None, None]


def test_utc_round_trip_is_exact(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.123456' w UNION ALL "
                   "SELECT TIMESTAMP_NTZ'1969-12-31 23:59:59.5'")
    rows = df.select("w", utc_wall_clock(utc_instant("w")).alias("b"),
                     F.unix_micros(utc_instant("w")).alias("m")).collect()
    assert all(r.w == r.b for r in rows)
    assert rows[0].m == 1710037800123456


def test_sample_recovery(spark):
    values = ["Sample recovery: 300 mm (67%)", "sample RECOVERY:452mm", "Sample  recovery: 225 mm (66.7%)",
              "Sample recovery: 500mm (111%)", "no recovery noted", None]
    df = one_col(spark, values).select(recovery_mm(F.col("v")).alias("mm"), recovery_pct(F.col("v")).alias("pct"))
    assert [(r.mm, r.pct) for r in df.collect()] == [
        (300.0, 67), (452.0, 100), (225.0, 50), (500.0, 111), (None, None), (None, None)]
