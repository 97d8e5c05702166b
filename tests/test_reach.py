"""Approximate reach reports stay within 5% of the exact distinct counts on every group."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans.reach import approx_daily_unique_visitors, approx_page_session_reach
from shoplens.sources.tables import load_shop
from tests.conftest import tables_dir


def _within(approx, exact, tolerance=0.05):
    return abs(approx - exact) <= tolerance * exact


def test_page_reach_close_to_exact(spark):
    folder = tables_dir("sf0.01")
    got = {r[0]: r[1] for r in approx_page_session_reach(spark, folder).collect()}
    pv = load_shop(spark, folder).pageviews
    exact = {r[0]: r[1] for r in pv.groupBy("pageview_url").agg(F.count_distinct("website_session_id")).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[u], exact[u]) for u in exact)


def test_daily_visitors_close_to_exact(spark):
    folder = tables_dir("odd")
    got = {(r[0], r[1]): (r[2], r[3]) for r in approx_daily_unique_visitors(spark, folder).collect()}
    s = load_shop(spark, folder).sessions
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in s.groupBy(F.to_date("created_at"), "device_type")
        .agg(F.count("*"), F.count_distinct("user_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, (sessions, visitors) in exact.items():
        assert got[key][0] == sessions
        assert _within(got[key][1], visitors)


def test_weekly_reach_rolls_up_daily_sketches(spark):
    from shoplens.functions.expressions import week_sunday
    from shoplens.plans.reach import weekly_visitor_reach

    folder = tables_dir("odd")
    got = {(r[0], r[1]): (r[2], r[3]) for r in weekly_visitor_reach(spark, folder).collect()}
    s = load_shop(spark, folder).sessions
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in s.groupBy(week_sunday("created_at"), "device_type")
        .agg(F.count("*"), F.count_distinct("user_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, (sessions, visitors) in exact.items():
        assert got[key][0] == sessions
        assert _within(got[key][1], visitors)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_monthly_reach_rolls_up_daily_sketches(spark, name):
    from shoplens.plans.reach import monthly_visitor_reach

    folder = tables_dir(name)
    got = {(r[0], r[1]): (r[2], r[3]) for r in monthly_visitor_reach(spark, folder).collect()}
    s = load_shop(spark, folder).sessions
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in s.groupBy(F.trunc(F.to_date("created_at"), "month"), "device_type")
        .agg(F.count("*"), F.count_distinct("user_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, (sessions, visitors) in exact.items():
        assert got[key][0] == sessions
        assert _within(got[key][1], visitors)


def test_stored_sketches_roll_up_to_the_same_figures(spark):
    import tempfile

    from shoplens.plans.reach import monthly_visitor_reach, rolled_up_reach, store_visitor_sketches

    folder = tables_dir("sf0.01")
    stored = store_visitor_sketches(spark, folder, tempfile.mkdtemp(prefix="sketches-") + "/daily")
    from_disk = rolled_up_reach(stored, F.trunc("date", "month")).withColumnRenamed("period_start", "month_start")
    from collections import Counter

    assert Counter(map(tuple, from_disk.collect())) == Counter(map(tuple, monthly_visitor_reach(spark, folder).collect()))

