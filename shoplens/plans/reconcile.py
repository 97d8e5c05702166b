"""Check order totals against the items sold and refunded before revenue is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.sales import money_sum, refunded_items
from shoplens.plans import sqltext as q
from shoplens.sources.storage import job_dir
from shoplens.sources.tables import ShopTables, load_shop

#: Check name -> condition under which an order fails it, over the order and the sums of its items.
CHECKS = {
    "item_count": "items_purchased != n_items",
    "price_total": "price_usd != items_price",
    "cogs_total": "cogs_usd != items_cogs",
    "primary_item": "n_primary != 1 or primary_item != primary_product_id",
    "over_refunded": "n_over_refunded > 0",
}


def failed_orders(t: ShopTables) -> DataFrame:
    """One row per order and check that it fails: the order's columns and ``check_name``."""
    primary = F.col("is_primary_item") == 1
    items = refunded_items(t).groupBy("order_id").agg(
        F.count("*").alias("n_items"),
        F.sum("price_usd").alias("items_price"),
        F.sum("cogs_usd").alias("items_cogs"),
        F.count_if(primary).alias("n_primary"),
        F.max(F.when(primary, F.col("product_id"))).alias("primary_item"),
        F.count_if(F.col("refund_amount") > F.col("price_usd")).alias("n_over_refunded"),
    )
    sums = [c for c in items.columns if c not in ("order_id", "primary_item")]
    checked = t.orders.join(items, "order_id", "left").fillna(0, sums)
    failed = F.array_compact(F.array(*(F.when(F.expr(rule), F.lit(name)) for name, rule in CHECKS.items())))
    return checked.select(*t.orders.columns, F.explode(failed).alias("check_name"))


def check_sales(spark: SparkSession, tables_dir: str, quarantine: str) -> DataFrame:
    """Write the failing orders to ``quarantine``, replacing earlier ones, and return each check's violations."""
    failed_orders(load_shop(spark, tables_dir)).write.mode("overwrite").parquet(quarantine)
    found = spark.read.parquet(quarantine).groupBy("check_name").agg(F.count("*").alias("violations"), money_sum("price_usd").alias("revenue"))
    every = spark.createDataFrame([(name,) for name in CHECKS], "check_name string")
    return every.join(found, "check_name", "left").fillna(0, ["violations"])


def reconcile_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every sales check, clean ones included; failing orders go to the shared job folder."""
    return check_sales(spark, tables_dir, f"{job_dir(spark, 'reconcile_sales', tables_dir)}/quarantine")


RECONCILE_SALES_SQL = f"""
WITH {q.ORDERS}, {q.ITEMS}, {q.REFUNDS},
c AS (
  SELECT o.order_id, o.price_usd, [
    CASE WHEN items_purchased <> (SELECT COUNT(*) FROM i WHERE i.order_id = o.order_id) THEN 'item_count' END,
    CASE WHEN price_usd <> (SELECT COALESCE(SUM(i.price_usd), 0) FROM i WHERE i.order_id = o.order_id) THEN 'price_total' END,
    CASE WHEN cogs_usd <> (SELECT COALESCE(SUM(i.cogs_usd), 0) FROM i WHERE i.order_id = o.order_id) THEN 'cogs_total' END,
    CASE WHEN [primary_product_id] IS DISTINCT FROM
      (SELECT list(i.product_id) FROM i WHERE i.order_id = o.order_id AND is_primary_item = 1) THEN 'primary_item' END,
    CASE WHEN EXISTS (SELECT 1 FROM i WHERE i.order_id = o.order_id AND i.price_usd <
      (SELECT SUM(refund_amount_usd) FROM r WHERE r.order_item_id = i.order_item_id)) THEN 'over_refunded' END] AS failed
  FROM o)
SELECT check_name, COUNT(order_id) AS violations, SUM(price_usd) AS revenue
FROM (VALUES ('item_count'), ('price_total'), ('cogs_total'), ('primary_item'), ('over_refunded')) v(check_name)
LEFT JOIN c ON list_contains(failed, check_name) GROUP BY 1
"""
