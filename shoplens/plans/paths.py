"""Click paths: pages after product pages, next page after /products, product-page and cart outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import between_closed, between_open, rate, split_period
from shoplens.operators.facts import attach_orders
from shoplens.operators.pages import HIT, SESSION, URL, hits_of
from shoplens.operators.paths import anchor_bounds, next_page, with_followed
from shoplens.plans import sqltext as q
from shoplens.plans.funnels import PRODUCT_ANCHORS, product_anchor_hits
from shoplens.sources.tables import ShopTables, load_shop

MRFUZZY, LOVEBEAR = "/the-original-mr-fuzzy", "/the-forever-love-bear"


def pages_after_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct URLs hit after an early-2013 product page, plus NULL if some product hit ended its visit."""
    t = load_shop(spark, tables_dir)
    anchors = anchor_bounds(product_anchor_hits(t))
    per_url = hits_of(t.pageviews.groupBy(SESSION, URL).agg(F.max(HIT).alias("last_id")), anchors)
    with_anchor = per_url.join(anchors, SESSION)
    urls = with_anchor.where(F.col("last_id") > F.col("anchor_id")).select(URL).distinct()
    visit_last = with_anchor.groupBy(SESSION).agg(
        F.max("last_id").alias("last_hit_id"), F.max("last_anchor_id").alias("last_anchor_id")
    )
    dead_end = (
        visit_last.where(F.col("last_anchor_id") >= F.col("last_hit_id"))
        .select(F.lit(None).cast("string").alias(URL))
        .distinct()
    )
    return urls.unionByName(dead_end)


PAGES_AFTER_ANCHOR_SQL = f"""
WITH {q.PAGEVIEWS},
a AS (SELECT website_session_id, website_pageview_id AS anchor_id FROM p
      WHERE pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
        AND created_at > {q.ts('2013-01-06')} AND created_at < {q.ts('2013-04-10')})
SELECT DISTINCT p.pageview_url FROM a
LEFT JOIN p ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id
"""


def product_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rate among sessions viewing each product page, February 2013 (orders whenever placed)."""
    t = load_shop(spark, tables_dir)
    hits = t.pageviews.where(F.col(URL).isin(MRFUZZY, LOVEBEAR) & between_closed("created_at", "2013-02-01", "2013-03-01"))
    viewers = hits.select(SESSION, URL).distinct()
    return (
        attach_orders(viewers, t.orders)
        .groupBy(URL)
        .agg(F.count("*").alias("sessions"), F.sum("n_orders").alias("orders"))
        .withColumn("viewed_product_to_order_rate", rate("orders", "sessions"))
    )


PRODUCT_PAGE_CONVERSION_SQL = f"""
WITH {q.PAGEVIEWS}, {q.ORDERS},
v AS (SELECT DISTINCT website_session_id, pageview_url FROM p
      WHERE pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
        AND created_at >= {q.ts('2013-02-01')} AND created_at <= {q.ts('2013-03-01')})
SELECT pageview_url, COUNT(DISTINCT v.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT v.website_session_id)')} AS viewed_product_to_order_rate
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id GROUP BY 1
"""


def next_after_products(t: ShopTables) -> DataFrame:
    """Per session and period around the 2013-01-06 launch that saw /products: ``next_url``, the page right after it."""
    hits = t.pageviews.where((F.col(URL) == "/products") & between_open("created_at", "2012-10-06", "2013-04-06"))
    anchors = anchor_bounds(hits.withColumn("time_period", split_period("created_at", "2013-01-06")), ["time_period"])
    return next_page(anchors, t.pageviews, ["time_period"])


def session_next_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page visited right after /products per session and period around the 2013-01-06 launch."""
    nxt = next_after_products(load_shop(spark, tables_dir))
    return nxt.select("time_period", SESSION, F.col("next_url").alias("next_page_view_url"))


_NEXT = f"""{q.PAGEVIEWS},
a AS (SELECT website_session_id,
        CASE WHEN created_at < {q.ts('2013-01-06')} THEN 'A.Pre' ELSE 'B.Post' END AS time_period,
        MIN(website_pageview_id) AS anchor_id FROM p
      WHERE pageview_url = '/products' AND created_at > {q.ts('2012-10-06')} AND created_at < {q.ts('2013-04-06')}
      GROUP BY 1, 2),
nx AS (SELECT a.time_period, a.website_session_id, MIN(p.website_pageview_id) AS next_id FROM a
       LEFT JOIN p ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id
       GROUP BY 1, 2),
np AS (SELECT nx.time_period, nx.website_session_id, p.pageview_url AS next_page_view_url FROM nx
       LEFT JOIN p ON p.website_pageview_id = nx.next_id)"""

SESSION_NEXT_PAGE_SQL = f"""
WITH {_NEXT}
SELECT * FROM np
"""


def next_page_pre_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of /products sessions clicking on, and to which product, before and after 2013-01-06."""
    nxt = next_after_products(load_shop(spark, tables_dir))
    nu = F.col("next_url")
    counts = nxt.groupBy("time_period").agg(
        F.count("*").alias("sessions"),
        F.count(nu).alias("w_next_pg"),
        F.count_if(nu == MRFUZZY).alias("to_mrfuzzy"),
        F.count_if(nu == LOVEBEAR).alias("to_lovebear"),
    )
    return counts.select(
        "time_period",
        "sessions",
        "w_next_pg",
        rate("w_next_pg", "sessions").alias("pct_w_next_pg"),
        "to_mrfuzzy",
        rate("to_mrfuzzy", "sessions").alias("pct_to_mrfuzzy"),
        "to_lovebear",
        rate("to_lovebear", "sessions").alias("pct_to_lovebear"),
    )


NEXT_PAGE_PRE_POST_SQL = f"""
WITH {_NEXT},
c AS (SELECT time_period, COUNT(*) AS sessions, COUNT(next_page_view_url) AS w_next_pg,
        COUNT(*) FILTER (WHERE next_page_view_url = '/the-original-mr-fuzzy') AS to_mrfuzzy,
        COUNT(*) FILTER (WHERE next_page_view_url = '/the-forever-love-bear') AS to_lovebear
      FROM np GROUP BY 1)
SELECT time_period, sessions, w_next_pg, {q.rate('w_next_pg', 'sessions')} AS pct_w_next_pg,
  to_mrfuzzy, {q.rate('to_mrfuzzy', 'sessions')} AS pct_to_mrfuzzy,
  to_lovebear, {q.rate('to_lovebear', 'sessions')} AS pct_to_lovebear
FROM c
"""


def monthly_products_clickthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly click-through and order rate of /products, by month of the /products hit."""
    t = load_shop(spark, tables_dir)
    hits = t.pageviews.where(F.col(URL) == "/products")
    hits = hits.withColumn("yr", F.year("created_at")).withColumn("mo", F.month("created_at"))
    anchors = with_followed(anchor_bounds(hits, ["yr", "mo"]), t.pageviews)
    return (
        attach_orders(anchors, t.orders)
        .groupBy("yr", "mo")
        .agg(
            F.count("*").alias("sessions_to_product_page"),
            F.sum("followed").cast("long").alias("clicked_to_next_page"),
            F.sum("n_orders").alias("orders"),
        )
        .select(
            "yr",
            "mo",
            "sessions_to_product_page",
            "clicked_to_next_page",
            rate("clicked_to_next_page", "sessions_to_product_page").alias("clickthrough_rt"),
            "orders",
            rate("orders", "sessions_to_product_page").alias("products_to_order_rt"),
        )
    )


MONTHLY_PRODUCTS_CLICKTHROUGH_SQL = f"""
WITH {q.PAGEVIEWS}, {q.ORDERS},
a AS (SELECT year(created_at) AS yr, month(created_at) AS mo, website_session_id, website_pageview_id
      FROM p WHERE pageview_url = '/products'),
k AS (SELECT a.yr, a.mo, a.website_session_id,
        MAX(CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.website_session_id = a.website_session_id
                              AND p.website_pageview_id > a.website_pageview_id) THEN 1 ELSE 0 END) AS clicked
      FROM a GROUP BY 1, 2, 3)
SELECT k.yr, k.mo, COUNT(DISTINCT k.website_session_id) AS sessions_to_product_page,
  COUNT(DISTINCT CASE WHEN clicked = 1 THEN k.website_session_id END) AS clicked_to_next_page,
  {q.rate('COUNT(DISTINCT CASE WHEN clicked = 1 THEN k.website_session_id END)', 'COUNT(DISTINCT k.website_session_id)')}
    AS clickthrough_rt,
  COUNT(DISTINCT o.order_id) AS orders,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT k.website_session_id)')} AS products_to_order_rt
FROM k LEFT JOIN o ON o.website_session_id = k.website_session_id
GROUP BY 1, 2
"""


def cart_outcomes(t: ShopTables) -> DataFrame:
    """Per cart session and period around 2012-09-25: whether it clicked on, and its orders, items and revenue."""
    hits = t.pageviews.where((F.col(URL) == "/cart") & between_closed("created_at", "2012-08-25", "2012-10-25"))
    anchors = anchor_bounds(hits.withColumn("time_period", split_period("created_at", "2012-09-25")), ["time_period"])
    followed = with_followed(anchors, t.pageviews)
    return attach_orders(followed, t.orders).select(
        "time_period",
        F.col(SESSION).alias("cart_session_id"),
        F.col("followed").alias("click_to_another_page"),
        F.col("n_orders").alias("placed_order"),
        F.col("items").alias("items_purchased"),
        F.col("revenue").alias("price_usd"),
    )


def cart_session_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cart session and period (Aug-Oct 2012): clicked on from the cart, orders, items and revenue."""
    return cart_outcomes(load_shop(spark, tables_dir))


_CART = f"""{q.PAGEVIEWS}, {q.ORDERS},
a AS (SELECT website_session_id, website_pageview_id,
        CASE WHEN created_at < {q.ts('2012-09-25')} THEN 'A.Pre' ELSE 'B.Post' END AS time_period
      FROM p WHERE pageview_url = '/cart' AND created_at >= {q.ts('2012-08-25')} AND created_at <= {q.ts('2012-10-25')}),
k AS (SELECT time_period, website_session_id,
        MAX(CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.website_session_id = a.website_session_id
                              AND p.website_pageview_id > a.website_pageview_id) THEN 1 ELSE 0 END) AS click
      FROM a GROUP BY 1, 2),
co AS (SELECT k.time_period, k.website_session_id AS cart_session_id, k.click AS click_to_another_page,
         COUNT(DISTINCT o.order_id) AS placed_order, SUM(o.items_purchased) AS items_purchased,
         SUM(o.price_usd) AS price_usd
       FROM k LEFT JOIN o ON o.website_session_id = k.website_session_id GROUP BY 1, 2, 3)"""

CART_SESSION_OUTCOMES_SQL = f"""
WITH {_CART}
SELECT * FROM co
"""


def cart_pre_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart click-through, orders, products per order and revenue before and after 2012-09-25."""
    outcomes = cart_outcomes(load_shop(spark, tables_dir))
    sums = outcomes.groupBy("time_period").agg(
        F.count("*").alias("sessions"),
        F.sum("click_to_another_page").cast("long").alias("clickthroughs"),
        F.sum("placed_order").alias("order_placed"),
        F.sum("items_purchased").alias("products_purchased"),
        F.sum("price_usd").alias("revenue"),
    )
    return sums.select(
        "time_period",
        "sessions",
        "clickthroughs",
        rate("clickthroughs", "sessions").alias("cart_ctr"),
        "order_placed",
        "products_purchased",
        rate("products_purchased", "order_placed").alias("products_per_order"),
        rate("revenue", "order_placed").alias("aov"),
        rate("revenue", "sessions").alias("rev_per_cart_session"),
    )


CART_PRE_POST_SQL = f"""
WITH {_CART}
SELECT time_period, COUNT(*) AS sessions, SUM(click_to_another_page) AS clickthroughs,
  {q.rate('SUM(click_to_another_page)', 'COUNT(*)')} AS cart_ctr,
  SUM(placed_order) AS order_placed, SUM(items_purchased) AS products_purchased,
  {q.rate('SUM(items_purchased)', 'SUM(placed_order)')} AS products_per_order,
  {q.rate('SUM(price_usd)', 'SUM(placed_order)')} AS aov,
  {q.rate('SUM(price_usd)', 'COUNT(*)')} AS rev_per_cart_session
FROM co GROUP BY 1
"""
