"""Judge web captures by the URL lists that held when they were fetched, in DataFrame operations only.

A list is a log of dated entries: a host name (with all hosts below it) or a whole URL is added or removed. The
log becomes intervals in which an entry is active, and an as-of join looks up each capture's URL, host and
parent domains at its fetch time. Equal URLs fetched at the same time are judged once.

A #fragment names a place within a page, so it is left out of entries and captures alike. If an entry is added
and removed on the same date, it counts as added. Entries without a pattern or date are ignored.
Captures without a URL or a fetch time match nothing and are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import free_name
from shoplens.llm.staging import staged

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def _page(url) -> F.Column:
    return F.regexp_replace(F.lower(url), "#.*$", "")


def intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``since`` and ``until`` (exclusive, null: still active) from ``pattern``, ``listed`` (false:
    removed) and ``day``."""
    dated = entries.where("pattern is not null and day is not null").select(_page(F.rtrim("pattern")).alias("pattern"), "day", F.coalesce("listed", F.lit(True)).alias("listed")).where("pattern != ''")
    by_day = dated.groupBy("pattern", "day").agg(F.max("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("pattern").orderBy("day"))
    return by_day.withColumn("until", following).where("listed").select("pattern", F.col("day").alias("since"), "until")


def lookups(url) -> F.Column:
    """What an entry can name to match ``url``: the URL itself, its host, and every parent domain."""
    labels = F.split(F.regexp_extract(F.lower(url), HOST, 1), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    return F.array_distinct(F.array_append(domains, _page(url)))


def judged(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched") -> DataFrame:
    """``captures`` with ``matched``: the patterns active for each at its fetch time, sorted; empty if allowed.

    All other columns of ``captures`` pass through, whatever they are called; an earlier ``matched`` is replaced. Very many
    captures ask for a common parent domain. The intervals are written first, so that Spark can split such a domain's join.
    """
    captures = captures.drop("matched")
    asked = captures.select(F.col(url).alias("asked_url"), F.col(fetched).alias("asked_at")).dropna().distinct()
    asked = asked.withColumn("pattern", F.explode(lookups(F.col("asked_url"))))
    active = (F.col("asked_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("asked_at") < F.col("until")))
    hits = asked.join(staged(intervals(entries), "list-intervals"), "pattern").where(active)
    hits = hits.groupBy("asked_url", "asked_at").agg(F.array_sort(F.collect_set("pattern")).alias("found"))
    key, at, found = (free_name(captures, c) for c in hits.columns)
    joined = captures.join(hits.toDF(key, at, found), (F.col(url) == F.col(key)) & (F.col(fetched) == F.col(at)), "left")
    return joined.select(*captures.columns, F.coalesce(found, F.array().cast("array<string>")).alias("matched"))
