"""Reports over a few made-up visits and orders whose results are worked out by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from shoplens.plans import funnels
from shoplens.sources import schemas
from shoplens.sources.tables import SchemaMismatch, check_part_files
from shoplens.streaming.daily_traffic import stream_daily_traffic
from shoplens.streaming.pageviews import stream_pageviews_dedup

DAY = datetime(2012, 9, 3, 12)
SESSIONS = [
    (1, DAY, 1, 0, "gsearch", "nonbrand", "desktop", "https://www.gsearch.com"),
    (2, DAY, 2, 0, "\tGSearch ", "nonbrand", "mobile", "https://www.gsearch.com"),
    (3, DAY, 3, 0, "gsearch", "brand", "mobile", "https://www.gsearch.com"),
    (4, DAY, 4, 0, "bsearch", "nonbrand", None, "https://www.bsearch.com"),
    (5, DAY, 5, 0, None, None, "desktop", "https://www.gsearch.com"),
    (6, DAY, 6, 0, None, None, "desktop", None),
    (7, datetime(2013, 2, 1), 7, 0, "gsearch", "nonbrand", "desktop", None),
]
MONEY = (Decimal("50.00"), Decimal("20.00"))
ORDERS = [(1, DAY, 1, 1, 1, 1, *MONEY), (2, DAY, 1, 1, 2, 1, *MONEY), (3, DAY, 3, 3, 1, 1, *MONEY), (4, datetime(2013, 2, 1), 7, 7, 1, 1, *MONEY)]
HITS = [(1, DAY, 1, "/home"), (1, DAY, 1, "/home"), (2, DAY, 1, "/products")]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    rows = {"website_sessions": SESSIONS, "shop_orders": ORDERS, "website_pageviews": HITS, "order_items": [], "order_item_refunds": [], "products": []}
    for name, values in rows.items():
        spark.createDataFrame(values, getattr(schemas, name.upper())).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_empty_cohort_counts_zero(spark):
    steps = {"cart": "/cart"}
    none = spark.createDataFrame([], "website_session_id long, cart int")
    assert rows(funnels._counts(none, steps)) == [(0, 0)]


def test_streams_read_tables_stored_as_folders(spark, shop):
    assert stream_pageviews_dedup(spark, shop).count() == 2
    days = {str(r.date): (r.sessions, r.orders) for r in stream_daily_traffic(spark, shop).collect()}
    assert days == {"2012-09-03": (6, 3), "2013-02-01": (1, 1)}


def test_orders_delivered_before_any_session_count_later(spark, shop, tmp_path):
    from shoplens.streaming.daily_traffic import read_daily, run_daily_traffic

    early, late, root = str(tmp_path / "none"), f"{shop}/website_sessions.parquet", str(tmp_path / "out")
    spark.createDataFrame([], schemas.WEBSITE_SESSIONS).write.parquet(f"{early}/a")
    run_daily_traffic(spark, f"{early}/*", f"{shop}/shop_orders.parquet", root)
    spark.read.parquet(late).write.parquet(f"{early}/b")
    run_daily_traffic(spark, f"{early}/*", f"{shop}/shop_orders.parquet", root)
    assert sum(r.orders for r in read_daily(spark, root).collect()) == 4


@pytest.mark.parametrize("change", ["cast(product_id as long) product_id", "product_id, 1 as colour"])
def test_load_refuses_a_part_file_that_differs(spark, tmp_path, change):
    good = spark.createDataFrame([(1, DAY, "bear")], schemas.PRODUCTS)
    good.write.parquet(f"{tmp_path}/products.parquet")
    check_part_files(spark, str(tmp_path), "products")
    good.selectExpr(*change.split(", "), "created_at", "product_name").write.mode("append").parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(SchemaMismatch):
        check_part_files(spark, str(tmp_path), "products")
