"""How visitors move through the site, and daily page figures that other reports can add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import rate
from shoplens.operators.clicks import with_next
from shoplens.operators.facts import attach_orders
from shoplens.operators.pages import HIT, SESSION, URL
from shoplens.operators.sales import money_sum
from shoplens.plans import sqltext as q
from shoplens.sources.storage import job_dir
from shoplens.sources.tables import ShopTables, load_shop


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page leads to each next page, or to the end of the visit (NULL)."""
    linked = with_next(load_shop(spark, tables_dir).pageviews, [URL])
    pairs = linked.groupBy(F.col(URL).alias("page"), F.col(f"next_{URL}").alias("next_page")).agg(F.count("*").alias("hits"))
    totals = pairs.groupBy("page").agg(F.sum("hits").alias("page_hits"))
    return pairs.join(totals, "page").select("page", "next_page", "hits", rate("hits", "page_hits").alias("share"))


PAGE_TRANSITIONS_SQL = f"""
WITH {q.PAGEVIEWS},
n AS (SELECT pageview_url AS page, lead(pageview_url) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS next_page FROM p),
c AS (SELECT page, next_page, COUNT(*) AS hits FROM n GROUP BY ALL)
SELECT page, next_page, hits, {q.rate("hits", "SUM(hits) OVER (PARTITION BY page)")} AS share FROM c
"""

#: What a figure of the page table can be added up by.
SEGMENT = ["date", "page", "utm_source", "utm_campaign", "device_type"]


def page_fact_rows(t: ShopTables) -> DataFrame:
    """Visits, entries, bounces and sales per date of the visit, page and segment.

    Hits are first folded to one row per visit and page, inside the scan tasks where a visit is long. A visit entered
    on the page with its lowest hit id, and bounced if that is its highest id as well.
    """
    visited = t.pageviews.groupBy(SESSION, F.col(URL).alias("page")).agg(F.min(HIT).alias("first"), F.max(HIT).alias("last"))
    ends = visited.groupBy(SESSION).agg(F.min("first").alias("entry"), F.max("last").alias("exit"))
    sessions = attach_orders(t.sessions, t.orders).withColumn("date", F.to_date("created_at")).join(ends, SESSION)
    rows = visited.join(sessions, SESSION)
    entered = F.col("first") == F.col("entry")
    return rows.groupBy(*SEGMENT).agg(
        F.count("*").alias("sessions"),
        F.sum("n_orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
        F.count_if(entered).alias("entries"),
        F.count_if(entered & (F.col("entry") == F.col("exit"))).alias("bounces"),
        F.sum(F.when(entered, F.col("n_orders")).otherwise(0)).alias("entry_orders"),
        money_sum(F.when(entered, F.col("revenue"))).alias("entry_revenue"),
    )


def store_page_facts(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the page table to ``target``, replacing an earlier one, and return it. Files hold ranges of dates, so
    readers of a few days skip most of them."""
    page_fact_rows(load_shop(spark, tables_dir)).repartitionByRange("date", "page").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def page_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily page table of ``tables_dir`` in the shared job folder and return it."""
    return store_page_facts(spark, tables_dir, f"{job_dir(spark, 'page_facts', tables_dir)}/page_facts")


def landing_figures(facts: DataFrame, start: str, end: str, by: list[str] | None = None) -> DataFrame:
    """Entries, bounce rate and conversion of landing pages from ``start`` up to, not including, ``end``, added up from
    the page table by page or any of its other segment columns."""
    days = facts.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
    sums = days.groupBy(*(by or ["page"])).agg(*(F.sum(c).alias(c) for c in ("entries", "bounces", "entry_orders", "entry_revenue")))
    rates = {"bounce_rate": "bounces", "conversion_rate": "entry_orders", "revenue_per_entry": "entry_revenue"}
    return sums.where("entries > 0").select("*", *(rate(c, "entries").alias(name) for name, c in rates.items()))


PAGE_FACTS_SQL = f"""
WITH {q.SESSIONS}, {q.PAGEVIEWS}, {q.ORDERS}, {q.SESSION_ORDERS},
v AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS entry, COUNT(*) AS n FROM p GROUP BY 1),
u AS (SELECT DISTINCT website_session_id, pageview_url FROM p)
SELECT CAST(s.created_at AS DATE) AS date, u.pageview_url AS page, utm_source, utm_campaign, device_type, COUNT(*) AS sessions,
  COALESCE(SUM(n_orders), 0) AS orders, SUM(revenue) AS revenue, COUNT(*) FILTER (entry = pageview_url) AS entries,
  COUNT(*) FILTER (entry = pageview_url AND n = 1) AS bounces, COALESCE(SUM(n_orders) FILTER (entry = pageview_url), 0) AS entry_orders,
  SUM(revenue) FILTER (entry = pageview_url) AS entry_revenue
FROM s JOIN u USING (website_session_id) JOIN v USING (website_session_id) LEFT JOIN so USING (website_session_id) GROUP BY ALL
"""
