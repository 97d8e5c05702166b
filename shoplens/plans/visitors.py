"""Repeat visitors in 2014 before November: repeat-session histogram, new-to-repeat session pairs and
time to the second visit (see ``operators.visitors`` for the skew-safe matching)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import half_open, rate
from shoplens.operators.facts import attach_orders
from shoplens.operators.sales import money_sum
from shoplens.operators.visitors import first_return_gaps, repeat_pairs
from shoplens.plans import sqltext as q
from shoplens.sources.tables import ShopTables, load_shop


def _window(t: ShopTables) -> DataFrame:
    return t.sessions.where(half_open("created_at", "2014-01-01", "2014-11-01"))


def repeat_session_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by their number of repeat sessions in 2014 before November."""
    per_user = _window(load_shop(spark, tables_dir)).groupBy("user_id").agg(
        F.sum("is_repeat_session").cast("long").alias("repeat_sessions")
    )
    return per_user.groupBy("repeat_sessions").agg(F.count("*").alias("users"))


REPEAT_SESSION_HISTOGRAM_SQL = f"""
WITH u AS (SELECT user_id, SUM(is_repeat_session) AS repeat_sessions FROM website_sessions
           WHERE created_at >= {q.ts('2014-01-01')} AND created_at < {q.ts('2014-11-01')} GROUP BY 1)
SELECT repeat_sessions, COUNT(DISTINCT user_id) AS users FROM u GROUP BY 1
"""

_PAIRS = f"""w AS (SELECT * FROM website_sessions WHERE created_at >= {q.ts('2014-01-01')} AND created_at < {q.ts('2014-11-01')}),
pr AS (SELECT n.user_id, n.website_session_id AS new_session_id, n.created_at AS new_session_created_at,
         r.website_session_id AS repeat_session_id, r.created_at AS repeat_session_created_at
       FROM w n LEFT JOIN w r ON r.user_id = n.user_id AND r.is_repeat_session = 1
         AND r.website_session_id > n.website_session_id
       WHERE n.is_repeat_session = 0),
gap AS (SELECT user_id, new_session_id,
          date_diff('day', CAST(MIN(new_session_created_at) AS DATE), CAST(MIN(repeat_session_created_at) AS DATE)) AS days
        FROM pr WHERE repeat_session_id IS NOT NULL GROUP BY 1, 2)"""


def new_repeat_session_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new 2014 session (before November) with each later repeat session of its user (NULL if none)."""
    return repeat_pairs(_window(load_shop(spark, tables_dir)))


NEW_REPEAT_SESSION_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT * FROM pr
"""


def _gaps(t: ShopTables) -> DataFrame:
    return first_return_gaps(_window(t)).select("user_id", "days_first_to_second_session")


def days_to_second_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days from each new 2014 session to its user's earliest later repeat (users who return only)."""
    return _gaps(load_shop(spark, tables_dir))


DAYS_TO_SECOND_SESSION_SQL = f"""
WITH {_PAIRS}
SELECT user_id, CAST(days AS INTEGER) AS days_first_to_second_session FROM gap
"""


def days_to_second_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean (4 decimals), shortest and longest gap from first to second session; one row."""
    gaps = _gaps(load_shop(spark, tables_dir))
    d = F.col("days_first_to_second_session")
    sums = gaps.agg(F.sum(d).alias("total"), F.count(d).alias("n"), F.min(d).alias("lo"), F.max(d).alias("hi"))
    return sums.select(
        rate("total", "n").alias("avg_days_first_to_second"),
        F.col("lo").alias("min_days_first_to_second"),
        F.col("hi").alias("max_days_first_to_second"),
    )


DAYS_TO_SECOND_SUMMARY_SQL = f"""
WITH {_PAIRS}
SELECT {q.rate('SUM(days)', 'COUNT(days)')} AS avg_days_first_to_second,
  CAST(MIN(days) AS INTEGER) AS min_days_first_to_second, CAST(MAX(days) AS INTEGER) AS max_days_first_to_second
FROM gap
"""


def new_vs_repeat_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, orders, conversion, revenue and revenue per session of new against repeat sessions,
    2014 before November: whether returning visitors are worth more than first visits.

    Orders are reduced to one row per session of the window before they meet the sessions, so the
    final aggregate has two groups fed by map-side partial aggregation.
    """
    t = load_shop(spark, tables_dir)
    facts = attach_orders(_window(t).select("website_session_id", "is_repeat_session"), t.orders)
    totals = facts.groupBy("is_repeat_session").agg(
        F.count("*").alias("sessions"), F.sum("n_orders").alias("orders"), money_sum("revenue").alias("revenue")
    )
    return totals.select(
        "is_repeat_session",
        "sessions",
        "orders",
        rate("orders", "sessions").alias("conv_rate"),
        "revenue",
        rate("revenue", "sessions").alias("revenue_per_session"),
    )


NEW_VS_REPEAT_PERFORMANCE_SQL = f"""
WITH {q.ORDERS},
w AS (SELECT * FROM website_sessions WHERE created_at >= {q.ts('2014-01-01')} AND created_at < {q.ts('2014-11-01')})
SELECT w.is_repeat_session, COUNT(DISTINCT w.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT w.website_session_id)')} AS conv_rate,
  CAST(SUM(o.price_usd) AS DECIMAL(22,2)) AS revenue,
  {q.rate('SUM(o.price_usd)', 'COUNT(DISTINCT w.website_session_id)')} AS revenue_per_session
FROM w LEFT JOIN o ON o.website_session_id = w.website_session_id
GROUP BY 1
"""

