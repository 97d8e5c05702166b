"""Clean hits, paths, page times, landing pages and forecasts on small made-up logs."""

import re
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from shoplens.plans import experiments, forecast, journeys
from shoplens.sources.schemas import SHOP_SCHEMAS
from tests.conftest import tables_dir

START = datetime(2014, 1, 1)


def shop(spark, sessions=(), hits=(), orders=()) -> str:
    """A folder of made-up tables: ``(id, day, source)``, ``(id, visit, seconds, url)`` and ``(id, visit, price)``."""
    folder = tempfile.mkdtemp(prefix="shoplens-shop-")
    at = lambda seconds: None if seconds is None else START + timedelta(seconds=seconds)
    tables = {
        "website_sessions": [dict(website_session_id=i, created_at=at(day * 86400), user_id=i, is_repeat_session=0, utm_source=source) for i, day, source in sessions],
        "website_pageviews": [dict(website_pageview_id=i, created_at=at(s), website_session_id=v, pageview_url=url) for i, v, s, url in hits],
        "shop_orders": [dict(order_id=i, created_at=START, website_session_id=v, user_id=v, primary_product_id=1, items_purchased=1, price_usd=Decimal(price), cogs_usd=Decimal(1)) for i, v, price in orders],
    }
    for name, rows in tables.items():
        schema = SHOP_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


DAY = 86400
HITS = [
    (1, 1, 0, "/home"), (2, 1, 10, "/a?q=1"), (2, 1, 10, "/a?q=1"), (3, 1, 14, " /HOME"), (4, 1, None, "/b"), (5, 1, 90, "/home"),
    (6, 2, 0, "/home"), (7, 2, DAY, "/a"),  # exactly a day is still a person
    (8, 3, 0, "/home"), (9, 3, None, "/home"), (10, 3, DAY + 1, "/cart"),  # a program
    (11, 4, None, "/a?q=2"), (12, 5, 50, "/home"), (13, 5, 40, "/a"),
]


def test_automated_visits_leave_the_log(spark):
    folder = shop(spark, hits=HITS)
    target = tempfile.mkdtemp(prefix="shoplens-human-")
    for _ in range(2):  # a rerun replaces both tables
        human = journeys.store_human_pageviews(spark, folder, target)
        assert sorted(r.website_pageview_id for r in human.collect()) == [1, 2, 3, 4, 5, 6, 7, 11, 12, 13]
        assert [tuple(r) for r in spark.read.parquet(f"{target}/automated_visits").collect()] == [(3, 3)]


def test_page_times(spark):
    found = {r.page: tuple(r)[1:] for r in journeys.page_view_times(spark, shop(spark, hits=HITS)).collect()}
    assert found == {"/home": (2, 10, DAY), "/a": (1, 4, 4)}


def test_page_times_judge_visits_without_moving_each_hit(spark):
    """Copies, missing URLs, hits without a visit and a visit over several ranges of ids count as ever."""
    hits = [*HITS, (14, None, 0, "/home"), (15, None, 5, None), (16, 6, 0, None), (17, 6, 7, "/a"), (17, 6, 7, "/a"), (1 << 17, 6, 9, "/b")]
    report = journeys.page_view_times(spark, shop(spark, hits=hits))
    folds = re.findall(r"HashAggregate\(keys=\[website_session_id#\d+L, website_pageview_id#\d+L\]", report._jdf.queryExecution().executedPlan().toString())
    assert not folds
    found = {r.page: tuple(r)[1:] for r in report.collect()}
    assert found == {"/home": (3, 10, DAY), "/a": (2, 2, 4), None: (1, 7, 7)}


def test_paths_name_each_page_once(spark):
    folder = shop(spark, hits=HITS, orders=[(1, 2, "5.00"), (2, 2, "6.00"), (3, 99, "7.00")])
    found = {r.path: tuple(r)[1:] for r in journeys.visit_paths(spark, folder).collect()}
    assert found == {
        "/home > /a > /b": (3, 1, 0, None),
        "/home > /a": (2, 2, 2, Decimal("11.00")),
        "/home > /cart": (2, 1, 0, None),
        "/a": (1, 1, 0, None),
    }


def test_landing_pages_meet_on_like_traffic(spark):
    """Day 0: two of /x, one of them buys, and one of /y, which buys. Day 1 has no /y, and another source is another group."""
    sessions = [(1, 0, None), (2, 0, None), (3, 0, None), (4, 1, None), (5, 0, "gsearch")]
    hits = [(i, i, 0, url) for i, url in enumerate(["/x", "/x", "/y", "/x", "/y"], 1)]
    found = [tuple(r) for r in experiments.compare_landing_pages(spark, shop(spark, sessions, hits, [(1, 1, "5"), (2, 3, "5"), (3, 3, "5")])).collect()]
    # The difference is 1 - 1/2 with weight 2/3, and its variance is 2*1*2*1 / (9*2).
    assert found == [("/x", "/y", 2, 1, 0.5, round((1 / 3) / (4 / 18) ** 0.5, 6))]


def minimum(days):
    """Expected sessions at the minimum of the penalised Poisson loss, by Newton's method."""
    past = [d for d in days if d.sessions is not None]
    row = lambda d: [1.0, d.day / 365, *(d.date.weekday() == i for i in range(7)), *(d.date.month == i for i in range(1, 13))]
    x, y = np.array([row(d) for d in past], float), np.array([d.sessions for d in past], float)
    penalty, b = np.full(x.shape[1], 2e-4), np.zeros(x.shape[1])
    penalty[0], b[0] = 0, np.log(y.mean())
    for _ in range(100):
        mu = np.exp(x @ b)
        b -= np.linalg.solve((x.T * mu) @ x / y.sum() + np.diag(penalty), x.T @ (mu - y) / y.sum() + penalty * b)
    return np.exp(np.array([row(d) for d in days], float) @ b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_at_the_minimum(spark, folder):
    sessions = spark.read.parquet(f"{tables_dir(folder)}/website_sessions.parquet")
    days = forecast.expected(forecast.calendar(sessions)).orderBy("date").collect()
    assert [d.expected_sessions for d in days] == pytest.approx(list(minimum(days)), rel=0.005)
    past = [d for d in days if d.sessions is not None]
    assert len(days) - len(past) == 91 and sum(d.sessions for d in past) == sessions.count()
    assert sum(d.expected_sessions for d in past) == pytest.approx(sessions.count(), rel=1e-4)


@pytest.mark.parametrize("dates", [[], [3], [3, 3, 5], [0, 40]])
def test_forecast_of_few_days(spark, dates):
    sessions = spark.createDataFrame([(START + timedelta(days=d),) for d in dates], "created_at timestamp_ntz")
    days = forecast.expected(forecast.calendar(sessions, 10)).orderBy("date").collect()
    assert len(days) == (max(dates) - min(dates) + 11 if dates else 0)
    if dates:
        assert days[0].date == date(2014, 1, 1) + timedelta(days=min(dates))
        assert [d.expected_sessions for d in days] == pytest.approx(list(minimum(days)), rel=0.01)
