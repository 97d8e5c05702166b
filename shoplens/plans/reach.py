"""Approximate reach reports for dashboards over the full hit and visit logs.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): each task keeps one bounded
sketch per group and only sketches are shuffled and merged, so the cost does not grow with the number of
distinct sessions or visitors, unlike an exact COUNT(DISTINCT) that must shuffle every distinct
(group, id) pair. The sketches keep small groups exact (list and set modes) and large ones within about
0.8% relative standard error at ``LG_CONFIG_K = 14``; they are also mergeable, so stored daily sketches
can be rolled up to weeks or months with ``hll_union_agg`` without rereading the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import week_sunday
from shoplens.operators.pages import SESSION, URL
from shoplens.sources.tables import load_shop

LG_CONFIG_K = 14


def distinct_estimate(column: str):
    """Aggregate: estimated number of distinct non-NULL values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, LG_CONFIG_K))


def approx_page_session_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per normalised URL, over every hit."""
    pv = load_shop(spark, tables_dir).pageviews
    return pv.groupBy(URL).agg(distinct_estimate(SESSION).alias("sessions"))


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact daily sessions and estimated distinct visitors per device (NULL device is a group)."""
    s = load_shop(spark, tables_dir).sessions
    return s.groupBy(F.to_date("created_at").alias("date"), "device_type").agg(
        F.count("*").alias("sessions"), distinct_estimate("user_id").alias("visitors")
    )


def daily_visitor_sketches(sessions: DataFrame) -> DataFrame:
    """Per date and device: exact sessions and a mergeable HLL sketch of the visitors (binary column).

    Stored once, these rows let any longer period's reach be computed by merging sketches.
    """
    return sessions.groupBy(F.to_date("created_at").alias("date"), "device_type").agg(
        F.count("*").alias("sessions"), F.hll_sketch_agg("user_id", LG_CONFIG_K).alias("visitor_sketch")
    )


def rolled_up_reach(daily: DataFrame, period) -> DataFrame:
    """Sessions and estimated distinct visitors per ``period`` (a column over ``date``) and device,
    merged from ``daily_visitor_sketches`` rows: a visitor seen on several days of a period counts once."""
    merged = daily.groupBy(period.alias("period_start"), "device_type").agg(
        F.sum("sessions").alias("sessions"), F.hll_union_agg("visitor_sketch").alias("visitor_sketch")
    )
    return merged.select("period_start", "device_type", "sessions", F.hll_sketch_estimate("visitor_sketch").alias("visitors"))


def weekly_visitor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Sunday to Saturday) sessions and estimated distinct visitors per device, rolled up from
    daily sketches: the weekly figure merges seven small sketches per device instead of re-counting ids,
    and a visitor seen on several days of the week counts once."""
    daily = daily_visitor_sketches(load_shop(spark, tables_dir).sessions)
    return rolled_up_reach(daily, week_sunday("date")).withColumnRenamed("period_start", "week_start")


def monthly_visitor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sessions and estimated distinct visitors per device, merged from the same daily sketches
    as the weekly figures (a visitor seen on several days of the month counts once)."""
    daily = daily_visitor_sketches(load_shop(spark, tables_dir).sessions)
    return rolled_up_reach(daily, F.trunc("date", "month")).withColumnRenamed("period_start", "month_start")


def store_visitor_sketches(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the daily visitor sketches of ``tables_dir`` to ``target`` (replacing it) and return the
    stored table; ``rolled_up_reach`` over it gives any period's reach without rereading the visits."""
    daily_visitor_sketches(load_shop(spark, tables_dir).sessions).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
