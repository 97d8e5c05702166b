"""The customer table: what each buyer ordered, returned and earned the shop, and which traffic brought them first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sales import margin, money_sum
from shoplens.plans import sqltext as q
from shoplens.sources.storage import job_dir
from shoplens.sources.tables import ShopTables, load_shop

FIRST_VISIT = {"utm_source": "first_source", "utm_campaign": "first_campaign", "device_type": "first_device"}


def customer_rows(t: ShopTables) -> DataFrame:
    """One row per buyer. Refunds are summed by order, and visits by visitor, before they meet the orders."""
    refunds = t.without_copies("order_item_refunds", t.refunds).groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    returned = t.items.select("order_item_id", "order_id").join(refunds, "order_item_id").groupBy("order_id").agg(F.sum("refunded").alias("refunded"))
    buyers = t.orders.join(returned, "order_id", "left").groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count("*").alias("orders"),
        F.sum("items_purchased").alias("items"),
        money_sum("price_usd").alias("revenue"),
        money_sum(margin()).alias("margin"),
        F.coalesce(money_sum("refunded"), F.lit(0)).cast("decimal(22,2)").alias("refund_amount"),
    )
    # Ids are unique, so the smallest struct is the earliest visit, and its other fields never decide.
    visit = F.min(F.struct("created_at", "website_session_id", *FIRST_VISIT)).alias("visit")
    visits = t.sessions.groupBy("user_id").agg(F.count("*").alias("visits"), visit)
    return buyers.join(visits, "user_id", "left").select(
        *buyers.columns[:-1],
        "refund_amount",
        (F.col("margin") - F.col("refund_amount")).cast("decimal(22,2)").alias("net_margin"),
        F.coalesce("visits", F.lit(0)).alias("visits"),
        *(F.col("visit")[c].alias(name) for c, name in FIRST_VISIT.items()),
    )


def store_customers(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Write the customer table to ``target``, replacing an earlier one, and return it."""
    customer_rows(load_shop(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def customer_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the customer table of ``tables_dir`` in the shared job folder and return it."""
    return store_customers(spark, tables_dir, f"{job_dir(spark, 'customer_facts', tables_dir)}/customers")


CUSTOMER_FACTS_SQL = f"""
WITH {q.SESSIONS}, {q.ORDERS}, {q.ITEMS}, {q.REFUNDS},
b AS (SELECT user_id, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at, COUNT(*) AS orders,
        SUM(items_purchased) AS items, SUM(price_usd) AS revenue, SUM(price_usd - cogs_usd) AS margin FROM o GROUP BY 1),
back AS (SELECT o.user_id, SUM(refund_amount_usd) AS amount FROM r JOIN i USING (order_item_id) JOIN o ON o.order_id = i.order_id GROUP BY 1),
v AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, website_session_id) AS nth,
        count(*) OVER (PARTITION BY user_id) AS visits FROM s)
SELECT b.*, COALESCE(amount, 0) AS refund_amount, margin - COALESCE(amount, 0) AS net_margin, COALESCE(visits, 0) AS visits,
  utm_source AS first_source, utm_campaign AS first_campaign, device_type AS first_device
FROM b LEFT JOIN back ON back.user_id = b.user_id LEFT JOIN v ON v.user_id = b.user_id AND nth = 1
"""
