"""Top pages, entry pages, landing pages and bounce reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import before, between_closed, rate
from shoplens.operators.pages import (
    HIT,
    SESSION,
    URL,
    URL_TAGS,
    bounce_summary,
    bounces,
    entry_tags,
    first_eligible_hits,
    landings,
    with_url,
)
from shoplens.plans import sqltext as q
from shoplens.sources.tables import ShopTables, load_shop


def january_2014_landings(t: ShopTables) -> DataFrame:
    """First hit id, landing page and ``bounced`` of each January 2014 session with hits."""
    cohort = t.sessions.where(between_closed("created_at", "2014-01-01", "2014-02-01"))
    return landings(t.pageviews, cohort).select(SESSION, "min_pageview_id", "landing_page", "bounced")


_JANUARY_2014_LANDINGS = f"""{q.SESSIONS}, {q.PAGEVIEWS},
c AS (SELECT website_session_id FROM s
      WHERE created_at >= {q.ts('2014-01-01')} AND created_at <= {q.ts('2014-02-01')}),
f AS (SELECT p.website_session_id, MIN(p.website_pageview_id) AS min_pageview_id,
             COUNT(DISTINCT p.website_pageview_id) AS pages_viewed
      FROM p JOIN c ON c.website_session_id = p.website_session_id GROUP BY 1),
l AS (SELECT f.*, p.pageview_url AS landing_page FROM f JOIN p ON p.website_pageview_id = f.min_pageview_id)"""


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hits per URL before 2012-06-09, most viewed first."""
    pv = load_shop(spark, tables_dir).pageviews
    return (
        pv.where(before("created_at", "2012-06-09"))
        .groupBy(URL)
        .agg(F.count_distinct(HIT).alias("pvs"))
        .orderBy(F.desc("pvs"))
    )


TOP_PAGES_SQL = f"""
WITH {q.PAGEVIEWS}
SELECT pageview_url, COUNT(DISTINCT website_pageview_id) AS pvs FROM p
WHERE created_at < {q.ts('2012-06-09')} GROUP BY 1 ORDER BY 2 DESC
"""


def page_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each page first appeared: its earliest time and its lowest hit id with a known time, taken independently."""
    known = F.when(F.col("created_at").isNotNull(), F.col(HIT))
    hits = load_shop(spark, tables_dir).pageviews
    return hits.groupBy(URL).agg(F.min("created_at").alias("first_created_at"), F.min(known).alias("first_pageview_id"))


PAGE_FIRST_SEEN_SQL = f"""
WITH {q.PAGEVIEWS}
SELECT pageview_url, MIN(created_at) AS first_created_at, MIN(website_pageview_id) FILTER (created_at IS NOT NULL) AS first_pageview_id
FROM p GROUP BY 1
"""


def page_session_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sessions that viewed each URL, over all hits."""
    pv = load_shop(spark, tables_dir).pageviews
    return pv.groupBy(URL).agg(F.count_distinct(SESSION).alias("sessions"))


PAGE_SESSION_REACH_SQL = f"""
WITH {q.PAGEVIEWS}
SELECT pageview_url, COUNT(DISTINCT website_session_id) AS sessions FROM p GROUP BY 1
"""


def session_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hit id and its URL for each January 2014 session with hits."""
    return january_2014_landings(load_shop(spark, tables_dir)).select(SESSION, "min_pageview_id", "landing_page")


SESSION_LANDING_PAGES_SQL = f"""
WITH {_JANUARY_2014_LANDINGS}
SELECT website_session_id, min_pageview_id, landing_page FROM l
"""


def top_entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions entering on each page (URL of the lowest hit id), over all hits.

    Visits are counted per pair of URL tags (a hash aggregate over the whole log); the few tags are then named.
    """
    pv = load_shop(spark, tables_dir).pageviews
    counts = entry_tags(pv).groupBy(*URL_TAGS).agg(F.count("*").alias("sessions_hitting_this_lander"))
    return with_url(counts, "landing_page", pv).select("landing_page", "sessions_hitting_this_lander")


TOP_ENTRY_PAGES_SQL = f"""
WITH {q.PAGEVIEWS},
f AS (SELECT website_session_id, MIN(website_pageview_id) AS first_id FROM p GROUP BY 1)
SELECT p.pageview_url AS landing_page, COUNT(DISTINCT f.website_session_id) AS sessions_hitting_this_lander
FROM f JOIN p ON p.website_pageview_id = f.first_id GROUP BY 1
"""


def bounced_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January 2014 sessions that viewed exactly one distinct hit, with their landing page."""
    landed = january_2014_landings(load_shop(spark, tables_dir))
    return landed.where("bounced").select(SESSION, "landing_page", F.lit(1).cast("long").alias("count_of_pages_viewed"))


BOUNCED_SESSIONS_SQL = f"""
WITH {_JANUARY_2014_LANDINGS}
SELECT website_session_id, landing_page, pages_viewed AS count_of_pages_viewed FROM l WHERE pages_viewed = 1
"""


def session_bounce_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every January 2014 landed session, with its id repeated when it bounced."""
    landed = january_2014_landings(load_shop(spark, tables_dir))
    return landed.select(
        "landing_page",
        SESSION,
        F.when(F.col("bounced"), F.col(SESSION)).alias("bounced_website_session_id"),
    )


SESSION_BOUNCE_DETAIL_SQL = f"""
WITH {_JANUARY_2014_LANDINGS}
SELECT landing_page, website_session_id,
       CASE WHEN pages_viewed = 1 THEN website_session_id END AS bounced_website_session_id
FROM l
"""


def bounce_rate_by_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, bounces and bounce rate per landing page, January 2014."""
    landed = january_2014_landings(load_shop(spark, tables_dir))
    return bounce_summary(landed).withColumn("bounce_rate", rate("bounced_sessions", "sessions"))


BOUNCE_RATE_BY_LANDING_SQL = f"""
WITH {_JANUARY_2014_LANDINGS}
SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE pages_viewed = 1) AS bounced_sessions,
       {q.rate('COUNT(*) FILTER (WHERE pages_viewed = 1)', 'COUNT(*)')} AS bounce_rate
FROM l GROUP BY 1
"""


def home_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rate of sessions whose first hit before 2012-06-14 was /home (bounce counts all hits).

    Landings are found among the hits before the cut-off (a filter that reaches the scan); only the
    /home visits' hits are then counted over the whole log, instead of summarising every visit.
    """
    pv = load_shop(spark, tables_dir).pageviews
    home = first_eligible_hits(pv, before("created_at", "2012-06-14")).where(F.col("landing_page") == "/home")
    landed = home.join(bounces(pv, home), SESSION)
    return bounce_summary(landed).withColumn("bounced_rate", rate("bounced_sessions", "sessions"))


HOME_BOUNCE_RATE_SQL = f"""
WITH {q.PAGEVIEWS},
e AS (SELECT website_session_id, MIN(website_pageview_id) AS first_id FROM p
      WHERE created_at < {q.ts('2012-06-14')} GROUP BY 1),
n AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pages FROM p GROUP BY 1),
l AS (SELECT e.website_session_id, p.pageview_url AS landing_page, n.pages
      FROM e JOIN p ON p.website_pageview_id = e.first_id JOIN n ON n.website_session_id = e.website_session_id)
SELECT landing_page, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE pages = 1) AS bounced_sessions,
       {q.rate('COUNT(*) FILTER (WHERE pages = 1)', 'COUNT(*)')} AS bounced_rate
FROM l WHERE landing_page = '/home' GROUP BY 1
"""
