"""Cleaning load, key checks, the session fact table merge and the report-writing jobs."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.plans import experiments, funnels, jobs, pages, paths, visitors
from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import SchemaMismatch, load_shop, read_table, table_path
from tests.compare import assert_same_rows, canon_rows
from tests.conftest import duck_for, tables_dir


def scratch():
    return tempfile.mkdtemp(prefix="shoplens-test-")


def test_clean_tables_counts_and_content(spark):
    src = tables_dir("odd")
    out = scratch()
    counts = {r[0]: (r[1], r[2]) for r in jobs.clean_tables(spark, src, out).collect()}
    duck = duck_for(src)
    assert set(counts) == set(SHOP_SCHEMAS)
    for name in SHOP_SCHEMAS:
        rows_in = duck.execute(f"SELECT COUNT(*) FROM {name}").fetchone()[0]
        assert counts[name][0] == rows_in
        written = spark.read.parquet(table_path(out, name))
        assert written.schema.simpleString() == SHOP_SCHEMAS[name].simpleString()
    pv_clean = duck.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT website_pageview_id, created_at, website_session_id, "
        "lower(trim(pageview_url)) FROM website_pageviews)"
    ).fetchone()[0]
    assert counts["website_pageviews"][1] == pv_clean
    messy = spark.read.parquet(table_path(out, "website_sessions")).where(
        F.col("utm_source") != F.lower(F.trim("utm_source"))
    )
    assert messy.count() == 0
    again = {r[0]: (r[1], r[2]) for r in jobs.clean_tables(spark, src, out).collect()}
    assert again == counts


def test_wrong_type_fails(spark):
    bad = scratch()
    good = read_table(spark, tables_dir("sf0.001"), "products")
    good.withColumn("product_id", F.col("product_id").cast("string")).write.parquet(table_path(bad, "products"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "products", recheck=True)


def test_missing_column_fails(spark):
    bad = scratch()
    good = read_table(spark, tables_dir("sf0.001"), "products")
    good.drop("product_name").write.parquet(table_path(bad, "products"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "products", recheck=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_keys_matches_sql(spark, folder):
    result = jobs.check_keys(spark, tables_dir(folder))
    assert result.count() == 17
    assert_same_rows(result, duck_for(tables_dir(folder)), jobs.CHECK_KEYS_SQL)


def test_check_keys_sees_repeats_and_orphans(spark):
    folder = tables_dir("odd")
    found = {(r[0], r[1]): r[2] for r in jobs.check_keys(spark, folder).collect()}
    assert found[("website_pageviews", "repeated_key")] == 0
    assert found[("website_sessions", "null_key")] == 0
    # The table description says a few visits that own hits or orders have no session row.
    assert found[("website_pageviews", "orphan:website_session_id")] > 0


def _subset(spark, src, dst, cutoff):
    """Copy of the tables with only sessions before ``cutoff`` and their orders, as an earlier delivery."""
    s = read_table(spark, src, "website_sessions")
    early = s.where(F.col("created_at") < F.lit(cutoff).cast("timestamp_ntz"))
    early.write.parquet(table_path(dst, "website_sessions"))
    o = read_table(spark, src, "shop_orders")
    o.join(early.select("website_session_id"), "website_session_id", "left_semi").write.parquet(table_path(dst, "shop_orders"))


def test_session_facts_merge_converges(spark):
    src = tables_dir("odd")
    early = scratch()
    _subset(spark, src, early, "2013-06-01")
    target = os.path.join(scratch(), "session_facts")
    first = jobs.merge_session_facts(spark, early, target)
    assert_same_rows(first, _duck_subset(early), jobs.SESSION_FACTS_SQL)
    merged = jobs.merge_session_facts(spark, src, target)
    want = canon_rows(jobs.session_fact_rows(spark, src).collect())
    assert canon_rows(merged.collect()) == want
    again = jobs.merge_session_facts(spark, src, target)
    assert canon_rows(again.collect()) == want


def test_session_facts_write_each_bucket_in_one_piece(spark):
    """However many tasks the visits were read in: each of them would have to sort its rows for all buckets."""
    src, target = scratch(), os.path.join(scratch(), "session_facts")
    for name in ("website_sessions", "shop_orders"):
        read_table(spark, tables_dir("sf0.001"), name).repartition(4).write.parquet(table_path(src, name))
    jobs.merge_session_facts(spark, src, target, buckets=3)
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(target) for f in files) == 3


def _duck_subset(folder):
    import duckdb

    con = duckdb.connect()
    for name in ("website_sessions", "shop_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}/*.parquet')")
    return con


def test_session_facts_matches_sql(spark):
    folder = tables_dir("odd")
    assert_same_rows(jobs.session_fact_rows(spark, folder), duck_for(folder), jobs.SESSION_FACTS_SQL)


def test_report_job_writes_every_report(spark):
    folder = tables_dir("sf0.01")
    out = scratch()
    counts = {r[0]: r[1] for r in jobs.write_reports(spark, folder, jobs.USERS, out).collect()}
    assert set(counts) == {f.__name__ for f in jobs.USERS}
    assert counts["new_repeat_session_pairs"] == visitors.new_repeat_session_pairs(spark, folder).count()
    rerun = {r[0]: r[1] for r in jobs.write_reports(spark, folder, jobs.USERS, out).collect()}
    assert rerun == counts


@pytest.mark.parametrize(
    "step, reports",
    [
        (pages.january_2014_landings, [pages.session_landing_pages, pages.bounced_sessions, pages.session_bounce_detail, pages.bounce_rate_by_landing]),
        (experiments.landing_test_outcome, [experiments.landing_test_conversion, experiments.landing_test_lift]),
        (funnels.lander_counts, [funnels.funnel_counts_by_lander, funnels.funnel_rates_by_lander]),
        (funnels.product_anchor_hits, [paths.pages_after_anchor, funnels.product_funnel_flags]),
        (funnels.product_flags, [funnels.product_funnel_flags, funnels.product_funnel_counts, funnels.product_funnel_rates]),
        (paths.next_after_products, [paths.session_next_page, paths.next_page_pre_post]),
        (paths.cart_outcomes, [paths.cart_session_outcomes, paths.cart_pre_post]),
    ],
)
def test_reports_read_a_persisted_step(spark, step, reports):
    folder = tables_dir("sf0.001")
    kept = step(load_shop(spark, folder)).persist()
    try:
        for report in reports:
            assert "InMemoryTableScan" in report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        kept.unpersist()


def test_shared_steps_change_no_report_and_are_released(spark):
    folder, report = tables_dir("sf0.01"), pages.bounce_rate_by_landing
    out = scratch()
    jobs.write_reports(spark, folder, [report], out, [pages.january_2014_landings])
    assert "InMemoryTableScan" not in report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(spark.read.parquet(f"{out}/{report.__name__}"), duck_for(folder), pages.BOUNCE_RATE_BY_LANDING_SQL)


def test_product_job_writes_what_each_report_gives_on_odd_rows(spark, monkeypatch):
    """Repeated hits, unknown times, missing URLs and visits without an id give the same tables as each report alone."""
    folder, out = scratch(), scratch()
    at = lambda month, day: datetime(2013 if month < 6 else 2012, month, day)
    hits = [
        (1, at(2, 1), 1, "/products"), (2, at(2, 1), 1, " /The-Original-Mr-Fuzzy"), (2, at(2, 1), 1, " /The-Original-Mr-Fuzzy"), (3, None, 1, "/cart"),
        (4, at(2, 2), 2, "/products"), (5, at(2, 2), 2, None), (6, at(2, 3), 3, "/the-forever-love-bear"), (7, None, 4, "/products"),
        (8, at(9, 1), 5, "/cart"), (8, at(9, 1), 5, "/cart"), (9, at(9, 30), 5, "/cart"), (10, at(9, 30), 6, "/cart"), (11, at(9, 30), 6, "/shipping"),
        (12, at(2, 4), None, "/products"), (13, at(2, 4), None, "/the-original-mr-fuzzy"), (14, at(9, 2), None, "/cart"),
    ]
    for name, schema in SHOP_SCHEMAS.items():
        spark.createDataFrame(hits if name == "website_pageviews" else [], schema).write.parquet(table_path(folder, name))

    monkeypatch.setattr(jobs, "job_dir", lambda *_: out)
    counts = {r.report: r.row_count for r in jobs.product_reports(spark, folder).collect()}
    assert list(counts) == [report.__name__ for report in jobs.PRODUCTS]
    for report in jobs.PRODUCTS:
        alone = canon_rows(report(spark, folder).collect())
        assert canon_rows(spark.read.parquet(f"{out}/{report.__name__}").collect()) == alone, report.__name__
        assert counts[report.__name__] == sum(alone.values())
