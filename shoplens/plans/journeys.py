"""What people do on the site once automated visits are left out: clean hits, whole paths and time on each page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import clean_text
from shoplens.operators.clicks import with_next
from shoplens.operators.facts import order_facts
from shoplens.operators.pages import HIT, SESSION, URL
from shoplens.operators.sales import money_sum
from shoplens.plans import sqltext as q
from shoplens.sources.storage import job_dir
from shoplens.sources.tables import load_shop

#: A visit whose first and last hit lie further apart than this was made by a program.
LONGEST_VISIT = "INTERVAL 24 HOURS"


def page_of(url) -> Column:
    """The page of a URL: what comes before its first question mark."""
    return clean_text(F.substring_index(url, "?", 1))


def automated_visits(pageviews: DataFrame, counted: bool = True) -> DataFrame:
    """Visits that lasted longer than ``LONGEST_VISIT``, if ``counted`` with ``hits``, their number of distinct hits.

    For that number, copies are folded by visit and hit first, which spreads a visit without an end over all tasks.
    Copies don't change how long a visit lasted, so without it each scan task sends one row per visit.
    """
    unique = pageviews.groupBy(SESSION, HIT).agg(F.min("created_at").alias("created_at")) if counted else pageviews
    spans = unique.groupBy(SESSION).agg(F.count("*").alias("hits"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    automated = spans.where(F.col("last") > F.col("first") + F.expr(LONGEST_VISIT))
    return automated.select(SESSION, "hits") if counted else automated.select(SESSION)


def store_human_pageviews(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write ``<target>/automated_visits`` and, without their hits, ``<target>/website_pageviews.parquet``; return the latter.

    Earlier tables are replaced. Copies of a hit are kept once. Files hold ranges of hit ids, so readers of one
    period skip most of them.
    """
    pageviews = load_shop(spark, tables_dir).pageviews
    automated_visits(pageviews).write.mode("overwrite").parquet(f"{target}/automated_visits")
    automated = spark.read.parquet(f"{target}/automated_visits")
    human = pageviews.join(automated, SESSION, "left_anti").select(HIT, "created_at", SESSION, URL)
    human.repartitionByRange(HIT).dropDuplicates([HIT]).write.mode("overwrite").parquet(f"{target}/website_pageviews.parquet")
    return spark.read.parquet(f"{target}/website_pageviews.parquet")


def human_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the page-hit log without automated visits in the shared job folder and return it."""
    return store_human_pageviews(spark, tables_dir, job_dir(spark, "human_pageviews", tables_dir))


_HUMAN = f"""{q.PAGEVIEWS},
h AS (SELECT * FROM p WHERE website_session_id NOT IN (
  SELECT website_session_id FROM p GROUP BY 1 HAVING MAX(created_at) > MIN(created_at) + INTERVAL 24 HOURS))"""

HUMAN_PAGEVIEWS_SQL = f"""
WITH {_HUMAN}
SELECT website_pageview_id, created_at, website_session_id, pageview_url FROM h
"""


def page_view_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long people stay on each page before they click on: timed hits, median and 90th percentile in seconds.

    A visit's last hit has no time, and neither has one next to an unknown or earlier time. Times are counted by page and
    second. A visit of a person ends within a day, so a page has at most 86,401 counts to add up.

    Automated visits leave after the hits are timed: only hits with a time move for that join, with their page and seconds.
    """
    pageviews = load_shop(spark, tables_dir).pageviews
    linked = with_next(pageviews.withColumn("page", page_of(URL)), ["created_at"], kept=("page",))
    seconds = F.timestamp_diff("SECOND", "created_at", "next_created_at").alias("seconds")
    timed = linked.where("next_created_at >= created_at").select(SESSION, "page", seconds)
    human = timed.join(automated_visits(pageviews, counted=False), SESSION, "left_anti")
    counts = human.groupBy("page", "seconds").agg(F.count("*").alias("n"))
    page = Window.partitionBy("page")
    ranked = counts.select("*", F.sum("n").over(page.orderBy("seconds")).alias("up_to"), F.sum("n").over(page).alias("all"))
    least = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("seconds")))
    return ranked.groupBy("page").agg(F.sum("n").alias("timed_hits"), least(50).alias("median_seconds"), least(90).alias("p90_seconds"))


PAGE_VIEW_TIMES_SQL = f"""
WITH {_HUMAN},
n AS (SELECT trim(split_part(pageview_url, '?', 1)) AS page, created_at,
        lead(created_at) OVER (PARTITION BY website_session_id ORDER BY website_pageview_id) AS left_at FROM h),
t AS (SELECT page, epoch_us(left_at - created_at) // 1000000 AS seconds FROM n WHERE left_at >= created_at),
c AS (SELECT page, seconds, cume_dist() OVER (PARTITION BY page ORDER BY seconds) AS share FROM t)
SELECT page, COUNT(*) AS timed_hits, MIN(seconds) FILTER (share >= 0.5) AS median_seconds,
  MIN(seconds) FILTER (share >= 0.9) AS p90_seconds
FROM c GROUP BY 1
"""


def visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole click paths with the visits, orders and revenue of each. A path names each page once, where it first came.

    Hits are folded to one row per visit and page before a visit's pages are gathered, so a visit takes as much room as
    the site has pages, however long it is.
    """
    t = load_shop(spark, tables_dir)
    visited = t.pageviews.groupBy(SESSION, page_of(URL).alias("page")).agg(F.min(HIT).alias("first"))
    steps = F.array_sort(F.collect_list(F.struct("first", "page")))
    paths = visited.groupBy(SESSION).agg(steps.alias("steps"))
    named = paths.select(SESSION, F.array_join("steps.page", " > ").alias("path"), F.size("steps").alias("pages"))
    return named.join(order_facts(t.orders), SESSION, "left").groupBy("path", "pages").agg(
        F.count("*").alias("visits"), F.coalesce(F.sum("n_orders"), F.lit(0)).alias("orders"), money_sum("revenue").alias("revenue")
    )


VISIT_PATHS_SQL = f"""
WITH {q.PAGEVIEWS}, {q.ORDERS}, {q.SESSION_ORDERS},
u AS (SELECT website_session_id, trim(split_part(pageview_url, '?', 1)) AS page, MIN(website_pageview_id) AS first_id FROM p GROUP BY ALL),
v AS (SELECT website_session_id, string_agg(page, ' > ' ORDER BY first_id) AS path, CAST(COUNT(*) AS INTEGER) AS pages FROM u GROUP BY 1)
SELECT path, pages, COUNT(*) AS visits, COALESCE(SUM(n_orders), 0) AS orders, SUM(revenue) AS revenue
FROM v LEFT JOIN so USING (website_session_id) GROUP BY ALL
"""
