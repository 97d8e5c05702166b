"""Invariants between reports: first-match segments add up, wide and long forms agree, bounces never
exceed sessions, and results do not depend on the number of shuffle partitions."""

from pyspark.sql import functions as F

from shoplens.plans import pages, paths, visitors
from shoplens.sources.tables import load_shop
from tests.compare import canon_rows
from tests.conftest import tables_dir

ODD = tables_dir("odd")


def total(df, column):
    return df.agg(F.sum(column)).collect()[0][0]


def test_bounces_never_exceed_sessions(spark):
    for row in pages.bounce_rate_by_landing(spark, ODD).collect():
        assert 0 <= row["bounced_sessions"] <= row["sessions"]
    entry = pages.top_entry_pages(spark, ODD)
    visits = load_shop(spark, ODD).pageviews.select("website_session_id").distinct().count()
    assert total(entry, "sessions_hitting_this_lander") == visits


def test_next_page_counts_are_consistent(spark):
    for row in paths.next_page_pre_post(spark, ODD).collect():
        assert row["to_mrfuzzy"] + row["to_lovebear"] <= row["w_next_pg"] <= row["sessions"]


def test_histogram_counts_every_window_user(spark):
    hist = visitors.repeat_session_histogram(spark, ODD)
    window = load_shop(spark, ODD).sessions.where(
        (F.col("created_at") >= F.lit("2014-01-01").cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit("2014-11-01").cast("timestamp_ntz"))
    )
    assert total(hist, "users") == window.select("user_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark):
    reports = [paths.session_next_page, visitors.new_repeat_session_pairs, pages.session_bounce_detail]
    before = {r.__name__: canon_rows(r(spark, ODD).collect()) for r in reports}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for r in reports:
            assert canon_rows(r(spark, ODD).collect()) == before[r.__name__]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
