"""Calendar features, weekly volume and the hour-by-weekday traffic profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import between_open, half_open, monday_weekday, rate, sunday_week
from shoplens.operators.facts import SESSION, attach_orders
from shoplens.plans import sqltext as q
from shoplens.sources.tables import load_shop

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def session_calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, Monday-first weekday, quarter, month, date and Sunday-start week of every session."""
    s = load_shop(spark, tables_dir).sessions
    wkday = monday_weekday("created_at")
    return s.select(
        SESSION,
        "created_at",
        F.hour("created_at").alias("hr"),
        wkday.alias("wkday"),
        F.when(wkday == 0, F.lit("Monday")).otherwise(F.lit("other day")).alias("clean_weekday"),
        F.quarter("created_at").alias("qtr"),
        F.month("created_at").alias("mo"),
        F.to_date("created_at").alias("date"),
        sunday_week("created_at").alias("wk"),
    )


SESSION_CALENDAR_PARTS_SQL = f"""
SELECT website_session_id, created_at, hour(created_at) AS hr, isodow(created_at) - 1 AS wkday,
  CASE WHEN isodow(created_at) = 1 THEN 'Monday' ELSE 'other day' END AS clean_weekday,
  quarter(created_at) AS qtr, month(created_at) AS mo, CAST(created_at AS DATE) AS date,
  {q.sunday_week('created_at')} AS wk
FROM website_sessions
"""


def weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sessions and orders in 2012 (Sunday weeks split at New Year)."""
    t = load_shop(spark, tables_dir)
    cohort = t.sessions.where(half_open("created_at", "2012-01-01", "2013-01-01"))
    return (
        attach_orders(cohort, t.orders)
        .groupBy(F.year("created_at").alias("yr"), sunday_week("created_at").alias("week"))
        .agg(
            F.min(F.to_date("created_at")).alias("week_start_date"),
            F.count("*").alias("sessions"),
            F.sum("n_orders").alias("orders"),
        )
    )


WEEKLY_VOLUME_SQL = f"""
WITH {q.ORDERS}
SELECT year(s.created_at) AS yr, {q.sunday_week('s.created_at')} AS week, MIN(CAST(s.created_at AS DATE)) AS week_start_date,
  COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
FROM website_sessions s LEFT JOIN o ON o.website_session_id = s.website_session_id
WHERE s.created_at >= {q.ts('2012-01-01')} AND s.created_at < {q.ts('2013-01-01')}
GROUP BY 1, 2
"""


def hour_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sessions per (date, hour) for each hour and weekday, 2012-09-15 < t < 2012-11-15, one decimal.

    Hours without any session on a date give no count, so they do not pull the mean towards zero.
    """
    s = load_shop(spark, tables_dir).sessions.where(between_open("created_at", "2012-09-15", "2012-11-15"))
    per_hour = s.groupBy(
        F.to_date("created_at").alias("date"), monday_weekday("created_at").alias("wd"), F.hour("created_at").alias("hr")
    ).agg(F.count("*").alias("n"))
    aggs = []
    for day, name in enumerate(WEEKDAY_COLUMNS):
        n = F.when(F.col("wd") == day, F.col("n"))
        aggs += [F.sum(n).alias(f"{name}_sum"), F.count(n).alias(f"{name}_cnt")]
    sums = per_hour.groupBy("hr").agg(*aggs)
    return sums.select("hr", *[rate(f"{d}_sum", f"{d}_cnt", places=1).alias(d) for d in WEEKDAY_COLUMNS])


HOUR_WEEKDAY_PROFILE_SQL = f"""
WITH c AS (SELECT CAST(created_at AS DATE) AS d, isodow(created_at) - 1 AS wd, hour(created_at) AS hr,
             COUNT(*) AS n FROM website_sessions
           WHERE created_at > {q.ts('2012-09-15')} AND created_at < {q.ts('2012-11-15')} GROUP BY 1, 2, 3)
SELECT hr, {', '.join(f"{q.rate(f'SUM(CASE WHEN wd = {i} THEN n END)', f'COUNT(CASE WHEN wd = {i} THEN n END)', 1)} AS {d}" for i, d in enumerate(WEEKDAY_COLUMNS))}
FROM c GROUP BY 1
"""
