"""Page-hit operators: session landings, bounces and per-session hit summaries.

The hit log is the largest table, and one visit (a monitor or crawler) may own a large share of it. These
operators therefore never window or collect hits by session: per-session facts are aggregates with
map-side partial aggregation, so a hot visit is reduced inside every scan task before any shuffle, and
visits are matched to a cohort after that, with one row each. Where the cohort is small enough to broadcast,
the optimizer moves the match below the aggregate by itself, so that only the cohort's hits are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION = "website_session_id"
HIT = "website_pageview_id"
URL = "pageview_url"


URL_TAGS = ["url_tag", "second_url_tag"]


def url_tags() -> list[Column]:
    """Two 64-bit hashes of the URL with different seeds, which together tell any number of URLs apart.
    "URL at the lowest hit id" aggregates carry these tags instead of the text: a fixed-width aggregation
    buffer keeps them hash aggregates, where a string buffer would force a sort of every input row; the
    text is put back afterwards from the URL dictionary. Worth it when the aggregate spans the whole log;
    on date-filtered or cohort inputs the sort is small and the extra dictionary join costs more than it
    saves."""
    return [F.xxhash64(F.col(URL)), F.xxhash64(F.lit("second"), F.col(URL))]


def entry_tags(hits: DataFrame) -> DataFrame:
    """Per visit: the URL tags of its lowest hit id."""
    return hits.groupBy(SESSION).agg(*[F.min_by(tag, HIT).alias(name) for name, tag in zip(URL_TAGS, url_tags())])


def with_url(df: DataFrame, out: str, hits: DataFrame) -> DataFrame:
    """``df`` with its URL tags replaced by the URL text as ``out``, looked up among the URLs of ``hits``
    (adaptive execution broadcasts this dictionary where its measured size allows)."""
    tags = [tag.alias(name) for name, tag in zip(URL_TAGS, url_tags())]
    names = hits.select(URL).distinct().select(*tags, F.col(URL).alias(out))
    return df.join(names, URL_TAGS, "left").select(*[c for c in df.columns if c not in URL_TAGS], out)


def unique_hits(pageviews: DataFrame) -> DataFrame:
    """Hits with redelivered copies (equal hit id, identical rows) kept once."""
    return pageviews.dropDuplicates([HIT])


def hits_of(pageviews: DataFrame, sessions: DataFrame | None) -> DataFrame:
    """The rows of the given visits (every row when ``sessions`` is None), of hits or of anything else with a visit."""
    if sessions is None:
        return pageviews
    return pageviews.join(sessions.select(SESSION), SESSION, "left_semi")


def landings(pageviews: DataFrame, sessions: DataFrame | None = None, eligible: Column | None = None) -> DataFrame:
    """One row per visit with an eligible hit: ``min_pageview_id`` (its lowest eligible hit id),
    ``landing_page`` (that hit's URL), ``bounced`` (whether it has one distinct hit) and ``pages_viewed``
    (distinct hit ids), the last two over *all* its hits.

    ``eligible`` restricts which hits may be the landing hit (time or id cut-offs); the others are never
    restricted, so a visit that went on after the cut-off did not bounce. All but the page count need no
    look at copies: one hash aggregate over the log leaves one row per visit in every scan task. The page
    count has to move every hit, so it is joined on, and the optimizer leaves it out where it is not read.
    """
    order = F.col(HIT) if eligible is None else F.when(eligible, F.col(HIT))
    tags = [F.min_by(tag, order).alias(name) for name, tag in zip(URL_TAGS, url_tags())]
    out = pageviews.groupBy(SESSION).agg(F.min(order).alias("min_pageview_id"), *tags, has_one_hit().alias("bounced"))
    landed = hits_of(out, sessions)
    if eligible is not None:
        landed = landed.where(F.col("min_pageview_id").isNotNull())
    return with_url(landed, "landing_page", pageviews).join(pages_viewed(pageviews, sessions), SESSION, "left")


def has_one_hit() -> Column:
    """Aggregate: whether the hits of the group are one hit, or copies of it."""
    return F.min(HIT) == F.max(HIT)


def first_eligible_hits(pageviews: DataFrame, eligible: Column) -> DataFrame:
    """Per visit with an eligible hit: ``min_pageview_id`` and its URL as ``landing_page``.

    Only eligible hits are read, so a time cut-off reaches the scan. Copies of a hit are identical rows,
    so the lowest id and its URL need no de-duplication.
    """
    return pageviews.where(eligible).groupBy(SESSION).agg(
        F.min(HIT).alias("min_pageview_id"), F.min_by(URL, HIT).alias("landing_page")
    )


def pages_viewed(pageviews: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """Per visit of ``visits`` (every visit when None): ``pages_viewed``, the distinct hit ids over all its hits at any time.

    Copies are folded by (visit, hit id), which spreads a long visit over many tasks, and counted before the
    visits are picked out.
    """
    counted = pageviews.select(SESSION, HIT).distinct().groupBy(SESSION).agg(F.count("*").alias("pages_viewed"))
    return hits_of(counted, visits)


def bounces(pageviews: DataFrame, visits: DataFrame) -> DataFrame:
    """Per visit of ``visits``: ``bounced``, whether it has one distinct hit at any time."""
    return hits_of(pageviews.groupBy(SESSION).agg(has_one_hit().alias("bounced")), visits)


def first_hit_id(pageviews: DataFrame, url: str, with_time: bool = False) -> Column:
    """Scalar subquery: the lowest hit id on ``url`` (optionally only hits with a known time)."""
    hits = pageviews.where(F.col(URL) == url)
    if with_time:
        hits = hits.where(F.col("created_at").isNotNull())
    return hits.agg(F.min(HIT)).scalar()


def bounce_summary(landed: DataFrame, by: str = "landing_page") -> DataFrame:
    """Sessions, bounced sessions (exactly one distinct hit) per landing page."""
    return landed.groupBy(by).agg(
        F.count("*").alias("sessions"),
        F.count_if("bounced").alias("bounced_sessions"),
    )


def step_flags(steps: dict[str, str], suffix: str = "") -> list[Column]:
    """Aggregates: 1 if any hit of the group has the step's exact URL, else 0 (order does not matter)."""
    return [
        F.coalesce(F.max(F.when(F.col(URL) == url, 1)), F.lit(0)).alias(f"{name}{suffix}")
        for name, url in steps.items()
    ]
