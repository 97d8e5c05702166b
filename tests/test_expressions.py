"""Shared expressions: exact half-up rates, Sunday weeks, first-match labels."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from shoplens.functions.expressions import first_match, rate, sunday_week, week_sunday


def _half_up(n, d, places):
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_rate_rounds_half_up_exactly(spark):
    pairs = [(n, d) for d in range(1, 90) for n in range(0, 3 * d, 7)] + [(57, 800), (1, 8), (5, 16), (0, 0), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", rate("n", "d").alias("r"), rate("n", "d", 1).alias("r1"))
    for n, d, r, r1 in df.collect():
        if d == 0:
            assert r is None and r1 is None
        else:
            assert r == _half_up(n, d, 4), (n, d, r)
            assert r1 == _half_up(n, d, 1), (n, d, r1)


def test_rate_on_money(spark):
    df = spark.createDataFrame([(Decimal("100.01"), 3), (Decimal("0.05"), 2), (None, 4)], "m decimal(22,2), d long")
    got = [r[0] for r in df.select(rate("m", "d")).collect()]
    assert got == [_half_up(Decimal("100.01"), 3, 4), _half_up(Decimal("0.05"), 2, 4), None]


def test_sunday_weeks_match_calendar(spark):
    start = date(2011, 1, 1)
    days = [start + timedelta(days=i) for i in range(6 * 366)]
    df = spark.createDataFrame([(datetime(d.year, d.month, d.day, 13, 5),) for d in days], "t timestamp_ntz")
    got = df.select(F.to_date("t"), sunday_week("t"), week_sunday("t")).collect()
    for day, week, sunday in got:
        assert week == int(day.strftime("%U"))
        assert sunday == day - timedelta(days=(day.weekday() + 1) % 7)
        assert sunday.weekday() == 6


def test_first_match_takes_first_true_rule(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "a int, b string")
    label = first_match([("one", F.col("a") == 1), ("has_b", F.col("b").isNotNull()), ("three", F.col("a") == 3)], "other")
    no_default = first_match([("x", F.col("b") == "x")])
    got = [tuple(r) for r in df.select(label, no_default).orderBy("a").collect()]
    assert got == [("one", None), ("has_b", "x"), ("has_b", None)]
