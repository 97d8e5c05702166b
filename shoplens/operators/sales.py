"""Order and item helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def margin(price: str = "price_usd", cost: str = "cogs_usd"):
    return F.col(price) - F.col(cost)


def money_sum(expr):
    """Sum of money values as ``decimal(22,2)``: wide enough for any shop total, and the same type
    whether the summed values are prices, margins or per-session totals."""
    return F.sum(expr).cast("decimal(22,2)")


def refunded_items(t) -> DataFrame:
    """Every item sold with ``n_refunds`` and ``refund_amount`` (0 without refunds), whenever they were paid.

    Refunds are summed by item before they meet the items, so an item stays one row. Redelivered refunds count once.
    """
    refunds = t.without_copies("order_item_refunds", t.refunds).groupBy("order_item_id")
    summed = refunds.agg(F.count("*").alias("n_refunds"), money_sum("refund_amount_usd").alias("refund_amount"))
    return t.items.join(summed, "order_item_id", "left").fillna(0, ["n_refunds", "refund_amount"])
