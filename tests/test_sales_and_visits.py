"""Next hits, attribution, conversion effects, page figures and quarantined orders on small made-up logs."""

import random
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.clicks import with_next
from shoplens.plans import attribution, clickflow, pages, reconcile
from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import load_shop
from tests.conftest import tables_dir

START = datetime(2014, 1, 1)


@pytest.mark.parametrize("width", [1, 7, 1 << 16])
def test_next_hit_across_ranges(spark, width):
    draw = random.Random(width)
    rows = [(i, draw.choice([1, 1, 1, 2, 3, i]), draw.choice(["/a", "/b", None])) for i in range(300)]
    found = with_next(spark.createDataFrame([*rows, *rows[:40]], "website_pageview_id long, website_session_id long, pageview_url string"), ["pageview_url"], width)
    visits = defaultdict(list)
    for hit, visit, url in rows:
        visits[visit].append((hit, url))
    expected = {hit: (url, after[1], after[0] is None) for v in visits.values() for (hit, url), after in zip(v, [*v[1:], (None, None)])}
    assert {r.website_pageview_id: (r.pageview_url, r.next_pageview_url, r.is_last) for r in found.collect()} == expected
    assert found.count() == len(rows)


def test_one_visit_fills_no_window(spark):
    """A visit with many hits is spread by range: no task's window sees more than a range of it."""
    hits = spark.range(4000).select(F.col("id").alias("website_pageview_id"), F.lit(1).alias("website_session_id"), F.lit("/home").alias("pageview_url"))
    plan = with_next(hits, ["pageview_url"], 100)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("range" in line for line in windows)


def test_attribution_of_a_busy_visitor(spark):
    """Visits over several months, at equal times, after the last order and without a channel."""
    draw = random.Random(5)
    traffic = [("gsearch", "nonbrand", None), ("bsearch", "brand", None), (None, None, None), (None, None, "https://www.gsearch.com"), ("partner", "pilot", None)]
    names = ["gsearch_nonbrand", "overall_brand", "direct_type_in", "organic_search", None]
    visits = [(i, START + timedelta(days=draw.randrange(120)), draw.choice([7, 7, 7, 8]), draw.randrange(5)) for i in range(200)]
    orders = [(i, START + timedelta(days=draw.randrange(-3, 130)), draw.choice([7, 8, 9]), Decimal(draw.randrange(100, 999)) / 100) for i in range(60)]
    sessions = spark.createDataFrame([(i, at, user, *traffic[kind]) for i, at, user, kind in visits], "website_session_id long, created_at timestamp_ntz, user_id long, utm_source string, utm_campaign string, http_referer string")
    bought = spark.createDataFrame(orders, "order_id long, created_at timestamp_ntz, user_id long, price_usd decimal(12,2)")
    found = {r.order_id: (r["first"].channel_group, r["last"].channel_group, {t.channel_group: t.n for t in r.touches}) for r in attribution.order_touches(sessions, bought).collect()}
    expected = {}
    for order, at, user, _ in orders:
        seen = sorted((t, i, names[kind]) for i, t, who, kind in visits if who == user and t <= at)
        if seen:
            expected[order] = (seen[0][2], seen[-1][2], {n: sum(s[2] == n for s in seen) for n in {s[2] for s in seen}})
    assert found == expected != {}


def newton(rows, features):
    """Coefficients that minimise the penalised loss, from single sessions, by Newton's method."""
    columns = sorted({(f, r[f]) for r in rows for f in features}, key=str)
    x = np.array([[1.0, *(r[f] == v for f, v in columns)] for r in rows])
    y, b, penalty = np.array([r["won"] for r in rows]), np.zeros(len(columns) + 1), np.full(len(columns) + 1, 2e-4)
    penalty[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), x.T @ (p - y) / len(y) + penalty * b)
    return {c: np.exp(v) for c, v in zip(columns, b[1:])}


def test_conversion_effects_are_at_the_minimum(spark):
    folder = tables_dir("odd")
    t = load_shop(spark, folder)
    won = t.orders.select("website_session_id").distinct().withColumn("won", F.lit(1))
    rows = [r.asDict() for r in t.sessions.join(won, "website_session_id", "left").fillna(0, ["won"]).collect()]
    expected = newton(rows, attribution.FEATURES)
    found = attribution.conversion_drivers(spark, folder).collect()
    assert {(r.feature, r.value) for r in found} == {(f, None if v is None else str(v)) for f, v in expected}
    for (feature, value), odds in expected.items():
        r = next(r for r in found if (r.feature, r.value) == (feature, None if value is None else str(value)))
        own = [s["won"] for s in rows if s[feature] == value]
        assert (r.sessions, r.conversions) == (len(own), sum(own)) and r.odds_ratio == pytest.approx(odds, rel=0.01)


def test_conversion_effects_need_both_outcomes(spark):
    schema = "device_type string, utm_source string, utm_campaign string, is_repeat_session int, sessions long, conversions long"
    assert attribution._effects(spark, spark.createDataFrame([], schema)).count() == 0
    assert attribution._effects(spark, spark.createDataFrame([("d", None, "", 0, 5, 5)], schema)).count() == 0
    single = attribution._effects(spark, spark.createDataFrame([("d", None, "", 0, 5, 2)], schema)).collect()
    assert {(r.feature, r.value, r.odds_ratio) for r in single} == {("device_type", "d", 1.0), ("utm_source", None, 1.0), ("utm_campaign", "", 1.0), ("is_repeat_session", "0", 1.0)}


def test_page_figures_add_up_to_the_bounce_report(spark, sf001):
    facts = clickflow.store_page_facts(spark, sf001, tempfile.mkdtemp(prefix="shoplens-facts-") + "/facts")
    found = {r.page: (r.entries, r.bounces, r.bounce_rate) for r in clickflow.landing_figures(facts, "2012-03-01", "2015-04-01").collect()}
    t = load_shop(spark, sf001)
    landed = pages.landings(t.pageviews, t.sessions).groupBy("landing_page").agg(F.count("*").alias("n"), F.count_if(F.col("pages_viewed") == 1).alias("b")).collect()
    assert {k: v[:2] for k, v in found.items()} == {r.landing_page: (r.n, r.b) for r in landed}
    by_device = clickflow.landing_figures(facts, "2014-01-01", "2014-02-01", ["device_type"])
    days = facts.where((F.col("date") >= date(2014, 1, 1)) & (F.col("date") < date(2014, 2, 1)))
    assert by_device.agg(F.sum("entries")).first()[0] == days.agg(F.sum("entries")).first()[0] > 0


def test_quarantined_orders(spark):
    """One made-up order for every check, a clean one and one without items."""
    folder, money = tempfile.mkdtemp(prefix="shoplens-sales-"), Decimal
    order = lambda i, n=1, price="10.00", cogs="4.00", product=1: (i, START, i, i, product, n, money(price), money(cogs))
    item = lambda i, order_id, product=1, primary=1: (i, START, order_id, product, primary, money("10.00"), money("4.00"))
    refund = lambda i, item_id, amount: (i, START, item_id, 0, money(amount))
    tables = {
        "shop_orders": [order(1), order(2, n=2), order(3, price="9.99"), order(4, cogs="5.00"), order(5, product=2), order(6), order(7, price="0.00", cogs="0.00", n=0)],
        "order_items": [*(item(i, i) for i in range(1, 7)), item(99, 99)],
        "order_item_refunds": [refund(1, 6, "6.00"), refund(2, 6, "5.00"), refund(3, 1, "10.00"), refund(3, 1, "10.00"), refund(4, 99, "50.00")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SHOP_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    found = reconcile.check_sales(spark, folder, f"{folder}/quarantine").collect()
    assert {r.check_name: (r.violations, r.revenue) for r in found} == {
        "item_count": (1, money("10.00")),
        "price_total": (1, money("9.99")),
        "cogs_total": (1, money("10.00")),
        "primary_item": (2, money("10.00")),
        "over_refunded": (1, money("10.00")),
    }
    kept = spark.read.parquet(f"{folder}/quarantine").collect()
    assert sorted((r.order_id, r.check_name) for r in kept) == [(2, "item_count"), (3, "price_total"), (4, "cogs_total"), (5, "primary_item"), (6, "over_refunded"), (7, "primary_item")]
