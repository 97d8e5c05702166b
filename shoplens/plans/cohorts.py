"""New visitors followed over the months after their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import rate
from shoplens.operators.facts import attach_orders
from shoplens.operators.sales import money_sum
from shoplens.plans import sqltext as q
from shoplens.sources.tables import ShopTables, load_shop


def visitor_months(t: ShopTables) -> DataFrame:
    """One row per visitor and month with a visit: ``cohort_month`` (that of the first visit), orders and revenue.

    Visits are folded to months before a visitor's months meet, so a visitor has as many rows there as it has months.
    """
    visits = attach_orders(t.sessions, t.orders)
    months = visits.groupBy("user_id", F.to_date(F.trunc("created_at", "month")).alias("month")).agg(
        F.sum("n_orders").alias("orders"), money_sum("revenue").alias("revenue")
    )
    return months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new visitors come back in later months, and what they order then."""
    months_since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = visitor_months(load_shop(spark, tables_dir)).groupBy("cohort_month", months_since).agg(
        F.count("*").alias("visitors"), F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue")
    )
    # Every visitor of a cohort has a visit in its first month.
    sizes = cells.where("months_since = 0").select("cohort_month", F.col("visitors").alias("cohort_visitors"))
    joined = cells.join(sizes, "cohort_month")
    retained = rate("visitors", "cohort_visitors").alias("retention_rate")
    return joined.select("cohort_month", "months_since", "cohort_visitors", "visitors", retained, "orders", "revenue")


VISITOR_RETENTION_SQL = f"""
WITH {q.SESSIONS}, {q.ORDERS}, {q.SESSION_ORDERS},
f AS (SELECT user_id, date_trunc('month', MIN(created_at)) AS cohort FROM s GROUP BY 1),
z AS (SELECT cohort, COUNT(*) AS cohort_visitors FROM f GROUP BY 1),
g AS (SELECT cohort, cohort_visitors, date_diff('month', cohort, created_at) AS months_since, COUNT(DISTINCT user_id) AS visitors,
        COALESCE(SUM(n_orders), 0) AS orders, SUM(revenue) AS revenue
      FROM s JOIN f USING (user_id) JOIN z USING (cohort) LEFT JOIN so USING (website_session_id) GROUP BY 1, 2, 3)
SELECT CAST(cohort AS DATE) AS cohort_month, months_since, cohort_visitors, visitors, {q.rate("visitors", "cohort_visitors")} AS retention_rate,
  orders, revenue
FROM g
"""
