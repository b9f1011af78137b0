"""Column expressions: exact rounding, strict zone-free parsing, floored day counts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketstar.functions import (
    money_mean,
    money_share_pct,
    month_label,
    month_start,
    parse_timestamp,
    percent,
    rounded_ratio,
    whole_days_between,
)


def test_rounding_is_half_away_from_zero_and_exact(spark):
    df = spark.createDataFrame(
        [(1, 8), (-1, 8), (2, 3), (5, 0), (None, 2), (1005, 1000), (-1005, 1000), (7, -2)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [0.13, -0.13, 0.67, None, None, 1.01, -1.01, -3.5]


def test_money_mean_on_a_rounding_boundary(spark):
    df = spark.createDataFrame([(Decimal("610.02"), 4), (Decimal("1.005"), 1)], "total decimal(18,3), n long")
    assert [r[0] for r in df.select(money_mean(F.col("total"), F.col("n"))).collect()][0] == 152.51


def test_percent_and_share(spark):
    df = spark.createDataFrame([(1, 3, Decimal("142.99"), Decimal("725.00"))],
                               "a long, b long, f decimal(18,2), p decimal(18,2)")
    row = df.select(percent(F.col("a"), F.col("b")), money_share_pct(F.col("f"), F.col("p"))).first()
    assert tuple(row) == (33.33, 19.72)


def test_parse_accepts_only_the_exact_layout(spark):
    texts = ["2021-01-05 10:00:00", "2022-02-30 10:00:00", "2022-1-5 10:00:00", "not-a-date", "", " 2022-01-05 10:00:00",
             "2022-01-05 10:00:00.5", "05/01/2022 10:00", "2022-01-05 24:00:00", "2022-01-05 10:00:60", "NULL",
             "2024-02-29 23:59:59", None, "2021-01-05 10:00:00\n", "2021-01-05 10:00:00\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 1, 5, 10), None, None, None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_parse_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2018-11-04 00:30:00",)], "t string")
        assert df.select(parse_timestamp(F.col("t"))).first()[0] == dt.datetime(2018, 11, 4, 0, 30)
        assert df.select(month_start(parse_timestamp(F.col("t")))).first()[0] == dt.datetime(2018, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_days_are_floored(spark):
    pairs = [("2021-03-20 12:00:00", "2021-03-20 11:00:00"), ("2021-02-01 23:00:00", "2021-02-02 01:00:00"),
             ("2021-01-05 10:00:00", "2021-01-13 09:59:59"), ("2021-01-05 10:00:00", "2021-01-13 10:00:00"),
             ("2021-01-05 10:00:00", None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(
        whole_days_between(parse_timestamp(F.col("a")), parse_timestamp(F.col("b")))).collect()]
    assert got == [-1, 0, 7, 8, None]


def test_month_helpers(spark):
    df = spark.createDataFrame([("2021-12-31 23:59:59",), (None,)], "t string")
    rows = df.select(month_start(parse_timestamp(F.col("t"))), month_label(parse_timestamp(F.col("t")))).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2021, 12, 1), "2021-12"), (None, None)]
