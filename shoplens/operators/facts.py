"""Session facts: each visit with the orders it placed.

Orders are reduced to session grain before they meet the sessions, so every session report joins one
row per session on each side: no fan-out, no skew from a busy visitor, and no COUNT(DISTINCT) expansion
in the report aggregates that follow. Order ids are unique in the order table, so a plain count of
order rows per session is its number of distinct orders and needs no de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION = "website_session_id"


def order_facts(orders: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per session with orders: n_orders, revenue, cogs, items, plus ``extra`` aggregates
    over that session's orders. Partial aggregation runs before the shuffle by session."""
    aggs = [
        F.count("order_id").alias("n_orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum("cogs_usd").alias("cogs"),
        F.sum("items_purchased").cast("long").alias("items"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return orders.groupBy(SESSION).agg(*aggs)


def attach_orders(sessions: DataFrame, orders: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Sessions (any cohort) with their order facts; n_orders and extra counts are 0 without orders,
    revenue, cogs and items stay NULL. Orders whose session is not in ``sessions`` drop out.

    Orders are grouped by session before the join, so the cohort is computed and joined once.
    """
    facts = order_facts(orders, extra)
    joined = sessions.join(facts, SESSION, "left")
    zero = ["n_orders", *(extra or {}).keys()]
    return joined.select(
        *[c for c in joined.columns if c not in zero],
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero],
    )


def primary_product_orders(product_id: int) -> Column:
    """Aggregate counting a session's orders whose primary product is ``product_id``."""
    return F.count_if(F.col("primary_product_id") == product_id)
