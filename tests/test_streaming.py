"""Streaming jobs: exact final tables, and restarts that neither lose nor repeat rows."""

import tempfile

from pyspark.sql import functions as F

from shoplens.sources.tables import read_table
from shoplens.streaming.daily_traffic import STREAM_DAILY_TRAFFIC_SQL, read_daily, run_daily_traffic
from shoplens.streaming.open_carts import STREAM_OPEN_CARTS_SQL, read_open_carts, read_states, run_open_carts
from shoplens.streaming.pageviews import STREAM_PAGEVIEWS_DEDUP_SQL, run_pageview_dedup
from tests.compare import assert_same_rows
from tests.conftest import duck_for, tables_dir


def scratch():
    return tempfile.mkdtemp(prefix="shoplens-stream-")


def _deliver(df, folder, parts):
    """Write ``df`` as several files into ``folder`` (one delivery per call), late rows mixed in."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_pageview_stream_restart(spark):
    src = tables_dir("odd")
    hits = read_table(spark, src, "website_pageviews")
    landing, out = scratch(), scratch()
    cut = F.col("website_pageview_id") % 3 == 0
    _deliver(hits.where(~cut), f"{landing}/a", 3)
    run_pageview_dedup(spark, f"{landing}/*", f"{out}/table", f"{out}/_checkpoint", max_files_per_trigger=1)
    # A second delivery repeats every earlier hit once more and adds the rest: copies arrive far apart.
    _deliver(hits, f"{landing}/b", 2)
    run_pageview_dedup(spark, f"{landing}/*", f"{out}/table", f"{out}/_checkpoint", max_files_per_trigger=1)
    table = spark.read.parquet(f"{out}/table")
    assert_same_rows(table, duck_for(src), STREAM_PAGEVIEWS_DEDUP_SQL)


def test_daily_traffic_stream_restart(spark):
    src = tables_dir("odd")
    sessions = read_table(spark, src, "website_sessions")
    orders = read_table(spark, src, "shop_orders")
    landing, root = scratch(), scratch()
    late = F.col("website_session_id") % 4 == 0
    _deliver(sessions.where(~late), f"{landing}/sessions/a", 2)
    _deliver(orders, f"{landing}/orders/a", 2)
    run_daily_traffic(spark, f"{landing}/sessions/*", f"{landing}/orders/*", root, max_files_per_trigger=1)
    # Late sessions arrive after their orders, and every order is delivered a second time.
    _deliver(sessions.where(late), f"{landing}/sessions/b", 2)
    _deliver(orders, f"{landing}/orders/b", 1)
    run_daily_traffic(spark, f"{landing}/sessions/*", f"{landing}/orders/*", root, max_files_per_trigger=1)
    assert_same_rows(read_daily(spark, root), duck_for(src), STREAM_DAILY_TRAFFIC_SQL)


def test_daily_traffic_orders_sit_under_their_session_month(spark):
    src = tables_dir("odd")
    sessions = read_table(spark, src, "website_sessions")
    orders = read_table(spark, src, "shop_orders")
    landing, root = scratch(), scratch()
    late = F.col("website_session_id") % 4 == 0
    _deliver(sessions.where(~late), f"{landing}/sessions/a", 2)
    _deliver(orders, f"{landing}/orders/a", 2)
    run_daily_traffic(spark, f"{landing}/sessions/*", f"{landing}/orders/*", root)
    _deliver(sessions.where(late), f"{landing}/sessions/b", 1)
    run_daily_traffic(spark, f"{landing}/sessions/*", f"{landing}/orders/*", root)
    stored_orders = spark.read.parquet(f"{root}/orders")
    stored_sessions = spark.read.parquet(f"{root}/sessions").select("website_session_id", F.col("month").alias("session_month"))
    placed = stored_orders.join(stored_sessions, "website_session_id", "left")
    # Orders whose session had arrived sit under its month; the others wait under "pending".
    assert placed.where((F.col("month") != "pending") & ~F.col("month").eqNullSafe(F.col("session_month"))).count() == 0
    assert stored_orders.groupBy("order_id").count().where("count > 1").count() == 0
    pending = placed.where(F.col("month") == "pending")
    assert pending.count() > 0
    assert pending.where(F.col("website_session_id") % 4 != 0).where(F.col("session_month").isNotNull()).count() == 0


def test_open_carts_restart(spark):
    src = tables_dir("odd")
    hits = read_table(spark, src, "website_pageviews")
    landing, root = scratch(), scratch()
    # Thank-you hits of some visits come before their cart hits, and those of others only in the second delivery.
    last = F.lower(F.trim("pageview_url")) == "/thank-you-for-your-order"
    late = F.when(last, F.col("website_session_id") % 2 == 0).otherwise(F.col("website_session_id") % 2 == 1)
    _deliver(hits.where(~late), f"{landing}/a", 3)
    run_open_carts(spark, f"{landing}/*", root, files_a_batch=1, merge_every=2)
    _deliver(hits, f"{landing}/b", 2)
    run_open_carts(spark, f"{landing}/*", root, files_a_batch=1, merge_every=2)
    assert_same_rows(read_open_carts(spark, root), duck_for(src), STREAM_OPEN_CARTS_SQL)
    run_open_carts(spark, f"{landing}/*", root)  # nothing new has arrived
    assert_same_rows(read_open_carts(spark, root), duck_for(src), STREAM_OPEN_CARTS_SQL)


def test_open_carts_merge_again_after_a_stop(spark):
    """The merged table of a batch that stopped before it was committed is written anew from the same states."""
    root, schema = scratch(), "website_session_id long, first_cart_at timestamp_ntz, in_cart boolean, step int"
    for n, rows in enumerate([[(1, None, True, 1)], [(1, None, False, 4), (2, None, True, 3)], [(3, None, False, 2)]]):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/batch={n}")
    for _ in range(2):
        read_states(spark, root, 1).write.mode("overwrite").parquet(f"{root}/merged=1")
        assert sorted(r.website_session_id for r in read_states(spark, root).collect()) == [1, 2, 3]
        assert [(r.website_session_id, r.last_step) for r in read_open_carts(spark, root).collect()] == [(2, "billing")]
