"""Hand-made visits with known answers for the rules that silently change results.

The six visits below are made up for the test. Hit id is visit * 100 + position; hits take their
visit's time.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators.facts import attach_orders
from shoplens.operators.pages import bounces, hits_of, landings, step_flags
from shoplens.operators.paths import anchor_bounds, next_page, with_followed
from shoplens.operators.visitors import first_return_gaps, repeat_pairs
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS

G, B, X = "https://www.gsearch.com", "https://www.bsearch.com", "https://www.example.com"
FUZZY, LOVE, THANKS = "/the-original-mr-fuzzy", "/the-forever-love-bear", "/thank-you-for-your-order"
VISITS = [
    (1, datetime(2012, 12, 29, 23, 59), 1, 0, "gsearch", "nonbrand", "desktop", G,
     ["/home", "/products", FUZZY, "/cart", "/shipping", "/billing", THANKS]),
    (2, datetime(2012, 12, 30, 0, 1), 1, 1, None, None, "mobile", None, ["/home"]),
    (3, datetime(2012, 12, 31, 10, 0), 2, 0, "bsearch", "nonbrand", "desktop", B,
     ["/lander-1", "/products", LOVE, "/products", FUZZY, "/cart", "/cart", "/shipping", "/billing-2", THANKS]),
    (4, datetime(2013, 1, 1, 0, 0), 3, 0, "gsearch", "brand", "mobile", G, ["/home", "/products"]),
    (5, datetime(2013, 1, 1, 0, 0, 1), 1, 1, None, None, "desktop", G, []),
    (6, datetime(2013, 1, 6, 9, 0), 4, 0, None, None, "desktop", X, ["/cart"]),
]


@pytest.fixture(scope="module")
def shop(spark):
    sessions = spark.createDataFrame([v[:4] + (v[4], v[5], v[6], v[7]) for v in VISITS], WEBSITE_SESSIONS)
    hits = [(v[0] * 100 + i + 1, v[1], v[0], url) for v in VISITS for i, url in enumerate(v[8])]
    pageviews = spark.createDataFrame(hits, WEBSITE_PAGEVIEWS)
    orders = spark.createDataFrame(
        [
            (1, VISITS[0][1], 1, 1, 1, 1, Decimal("50.00"), Decimal("20.00")),
            (2, VISITS[2][1], 3, 2, 2, 2, Decimal("110.00"), Decimal("45.00")),
        ],
        SHOP_ORDERS,
    )
    return sessions, pageviews, orders


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_landing_and_bounce(shop):
    sessions, pageviews, _ = shop
    landed = landings(pageviews, sessions)
    assert rows(landed, "website_session_id", "landing_page", "pages_viewed") == [
        (1, "/home", 7), (2, "/home", 1), (3, "/lander-1", 10), (4, "/home", 2), (6, "/cart", 1)
    ]


def test_a_visit_bounced_if_all_its_hits_are_copies_of_one(shop):
    sessions, pageviews, _ = shop
    twice = pageviews.unionByName(pageviews)
    landed = landings(twice, sessions)
    assert rows(landed, "website_session_id", "bounced") == [(1, False), (2, True), (3, False), (4, False), (6, True)]
    assert rows(bounces(twice, sessions), "website_session_id", "bounced") == rows(landed, "website_session_id", "bounced")


def test_landing_uses_eligible_hits_but_bounce_counts_all(shop):
    _, pageviews, _ = shop
    landed = landings(pageviews, eligible=F.col("website_pageview_id") >= 302)
    got = dict((r[0], (r[1], r[2])) for r in rows(landed, "website_session_id", "landing_page", "pages_viewed"))
    assert got[3] == ("/products", 10)
    assert got[4] == ("/home", 2)
    assert 1 not in got and 2 not in got


def test_funnel_is_unordered_and_exact(shop):
    sessions, pageviews, _ = shop
    steps = {"billing": "/billing", "thankyou": THANKS, "shipping": "/shipping"}
    flags = hits_of(pageviews, sessions).groupBy("website_session_id").agg(*step_flags(steps))
    got = dict((r[0], r[1:]) for r in rows(flags, "website_session_id", "billing", "thankyou", "shipping"))
    assert got[3] == (0, 1, 1)
    assert got[1] == (1, 1, 1)
    assert got[6] == (0, 0, 0)


def test_next_page_after_lowest_anchor(shop):
    _, pageviews, _ = shop
    anchors = anchor_bounds(pageviews.where(F.col("pageview_url") == "/products"))
    got = rows(next_page(anchors, pageviews, []), "website_session_id", "next_url")
    assert got == [(1, FUZZY), (3, LOVE), (4, None)]


def test_followed_and_steps_after_anchor(shop):
    _, pageviews, _ = shop
    anchors = anchor_bounds(pageviews.where(F.col("pageview_url") == "/cart"))
    got = rows(with_followed(anchors, pageviews, {"shipping": "/shipping"}), "website_session_id", "followed", "shipping_after")
    assert got == [(1, 1, 1), (3, 1, 1), (6, 0, 0)]


def test_orders_attach_without_filling_revenue(shop):
    sessions, _, orders = shop
    facts = attach_orders(sessions, orders)
    got = dict((r[0], r[1:]) for r in rows(facts, "website_session_id", "n_orders", "revenue"))
    assert got[1] == (1, Decimal("50.00"))
    assert got[5] == (0, None)


def test_repeat_pairs_and_gap_across_midnight(shop):
    sessions, _, _ = shop
    pairs = rows(repeat_pairs(sessions), "new_session_id", "repeat_session_id")
    assert pairs == sorted([(1, 2), (1, 5), (3, None), (4, None), (6, None)], key=lambda r: (r[0], r[1] or 0))
    gaps = rows(first_return_gaps(sessions), "new_session_id", "days_first_to_second_session")
    assert gaps == [(1, 1)]
