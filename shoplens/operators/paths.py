"""Click-path operators: what happened after an anchor hit (a product page, /products, /cart).

"Later" means a larger hit id in the same visit, at any time. Instead of a window over each visit (which
would put a hot visit's whole history in one task), every question is reduced to per-visit aggregates:

- "did anything follow the anchor"  ->  lowest anchor id < the visit's highest hit id
- "was step X reached after it"     ->  lowest anchor id < the visit's highest hit id on X
- "which page came next"            ->  equi-join on the visit with ``hit id > anchor id`` and ``min_by``;
                                        the anchor side has one row per (visit, group), and the
                                        hits are dealt out by hit id before they are grouped, so
                                        adaptive execution can split a hot visit's hits across tasks
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.pages import HIT, SESSION, URL


def anchor_bounds(anchor_hits: DataFrame, by: list[str | Column] | None = None) -> DataFrame:
    """Per visit (and ``by`` groups): ``anchor_id`` (lowest anchor hit id) and ``last_anchor_id``."""
    keys = [SESSION, *(by or [])]
    return anchor_hits.groupBy(*keys).agg(F.min(HIT).alias("anchor_id"), F.max(HIT).alias("last_anchor_id"))


def visit_hit_summary(pageviews: DataFrame, step_urls: dict[str, str] | None = None) -> DataFrame:
    """Per visit: ``last_hit_id`` over all its hits, plus ``<name>_last_id`` per step URL. Map-side partial
    aggregation shrinks a hot visit before the shuffle."""
    aggs = [F.max(HIT).alias("last_hit_id")]
    aggs += [F.max(F.when(F.col(URL) == url, F.col(HIT))).alias(f"{name}_last_id") for name, url in (step_urls or {}).items()]
    return pageviews.groupBy(SESSION).agg(*aggs)


def _after_anchor(column: str) -> Column:
    return F.when(F.col(column) > F.col("anchor_id"), 1).otherwise(0)


def with_followed(anchors: DataFrame, pageviews: DataFrame, step_urls: dict[str, str] | None = None) -> DataFrame:
    """Anchors (from ``anchor_bounds``) with ``followed`` (1 if any later hit) and ``<name>_after`` flags
    (1 if the visit hit the step's URL after its lowest anchor).

    Visits are summarised before they meet the anchors, so the join has one row per visit on that side.
    """
    summary = visit_hit_summary(pageviews, step_urls)
    joined = anchors.join(summary, SESSION, "left")
    return joined.select(
        *anchors.columns,
        _after_anchor("last_hit_id").alias("followed"),
        *[_after_anchor(f"{name}_last_id").alias(f"{name}_after") for name in (step_urls or {})],
    )


def next_page(anchors: DataFrame, pageviews: DataFrame, by: list[str]) -> DataFrame:
    """Anchors with ``next_url``: URL of the visit's smallest hit id above ``anchor_id`` (NULL if none).

    The inner join restricts hits to anchored visits by itself. Later hits are then dealt out by hit id: grouped where
    they were joined, all hits of a visit would have to stay in one task, and adaptive execution could not split it.
    """
    keys = [SESSION, *by, "anchor_id"]
    anchored = anchors.select(*keys)
    later = pageviews.select(SESSION, HIT, URL).join(anchored, SESSION).where(F.col(HIT) > F.col("anchor_id"))
    nxt = later.repartition(HIT).groupBy(*keys).agg(F.min_by(URL, HIT).alias("next_url"))
    return anchored.join(nxt, keys, "left")
