"""Conversion funnels: the full six-step funnel, a three-step funnel, funnels per landing segment and
funnels after each product page.

A step counts as reached when its exact URL occurs anywhere in the visit (``/billing`` is not
``/billing-2``), so funnels are unordered and a later step may exceed an earlier one; product funnels
only require the step to follow the product page. Flags are per-visit aggregates over the visit's hits,
joined one-to-one to the cohort, so visits without hits stay in the denominator with all flags 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import between_closed, between_open, first_match, flag, rate
from shoplens.operators.pages import SESSION, URL, hits_of, step_flags
from shoplens.operators.paths import anchor_bounds, with_followed
from shoplens.plans import sqltext as q
from shoplens.sources.tables import ShopTables, load_shop

# The checkout funnel: step name -> exact URL, in funnel order.
FUNNEL_STEPS = {
    "products": "/products",
    "mrfuzzy": "/the-original-mr-fuzzy",
    "cart": "/cart",
    "shipping": "/shipping",
    "billing": "/billing",
    "thankyou": "/thank-you-for-your-order",
}
# Names of the funnel's click rates: rate i is to_<step i> / to_<step i-1>, the first over all sessions.
RATE_NAMES = ["lander", "products", "mrfuzzy", "cart", "shipping", "billing"]

# Product funnel: anchor URL -> product label; steps that must follow the product page.
PRODUCT_ANCHORS = {"/the-original-mr-fuzzy": "mrfuzzy", "/the-forever-love-bear": "lovebear"}
PRODUCT_STEPS = {"cart": "/cart", "shipping": "/shipping", "billing": "/billing-2", "thankyou": "/thank-you-for-your-order"}

MINI_STEPS = {"products": "/products", "mrfuzzy": "/the-original-mr-fuzzy", "cart": "/cart"}
MINI_PAGES = ("/lander-2", "/products", "/the-original-mr-fuzzy", "/cart")


def _paid_nonbrand_google():
    return (F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")


def _august_cohort(t: ShopTables) -> DataFrame:
    return t.sessions.where(between_closed("created_at", "2012-08-05", "2012-09-05") & _paid_nonbrand_google())


def _session_flags(t: ShopTables, cohort: DataFrame, steps: dict[str, str]) -> DataFrame:
    """One row per cohort visit with ``<step>`` 0/1 columns (visits without hits: all 0)."""
    reached = t.pageviews.where(F.col(URL).isin(*steps.values())).groupBy(SESSION).agg(*step_flags(steps))
    joined = cohort.select(SESSION).join(reached, SESSION, "left")
    return joined.select(SESSION, *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in steps])


def _counts(flags: DataFrame, steps, by: list | None = None) -> DataFrame:
    aggs = [F.count("*").alias("sessions")] + [F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(f"to_{s}") for s in steps]
    return flags.groupBy(*(by or [])).agg(*aggs)


def _step_rates(counts: DataFrame, steps, names, keep: list) -> DataFrame:
    denominators = ["sessions"] + [f"to_{s}" for s in steps][:-1]
    return counts.select(
        *keep, *[rate(f"to_{s}", d).alias(n) for s, d, n in zip(steps, denominators, names)]
    )


_FLAG_SQL = ", ".join(
    f"COALESCE(MAX(CASE WHEN p.pageview_url = '{u}' THEN 1 END), 0) AS {n}" for n, u in FUNNEL_STEPS.items()
)
_AUGUST = f"""{q.SESSIONS}, {q.PAGEVIEWS},
c AS (SELECT website_session_id FROM s WHERE created_at >= {q.ts('2012-08-05')} AND created_at <= {q.ts('2012-09-05')}
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
fl AS (SELECT c.website_session_id, {_FLAG_SQL}
       FROM c LEFT JOIN p ON p.website_session_id = c.website_session_id GROUP BY 1),
cn AS (SELECT COUNT(*) AS sessions, {', '.join(f'SUM({n}) AS to_{n}' for n in FUNNEL_STEPS)} FROM fl)"""


def funnel_pageview_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct hit of the August 2012 gsearch nonbrand sessions, flagged by funnel step."""
    t = load_shop(spark, tables_dir)
    cohort = _august_cohort(t).select(SESSION)
    hits = t.without_copies("website_pageviews", hits_of(t.pageviews, cohort)).select(SESSION, URL, F.col("created_at").alias("pageview_created_at"))
    rows = cohort.join(hits, SESSION, "left")
    return rows.select(
        SESSION, URL, "pageview_created_at", *[flag(F.col(URL) == u).alias(f"{n}_page") for n, u in FUNNEL_STEPS.items()]
    )


FUNNEL_PAGEVIEW_FLAGS_SQL = f"""
WITH {_AUGUST}
SELECT c.website_session_id, p.pageview_url, p.created_at AS pageview_created_at,
  {', '.join(f"CASE WHEN p.pageview_url = '{u}' THEN 1 ELSE 0 END AS {n}_page" for n, u in FUNNEL_STEPS.items())}
FROM c LEFT JOIN p ON p.website_session_id = c.website_session_id
"""


def funnel_session_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel steps each August 2012 gsearch nonbrand session reached (any order)."""
    t = load_shop(spark, tables_dir)
    flags = _session_flags(t, _august_cohort(t), FUNNEL_STEPS)
    names = {"products": "product"}
    return flags.select(SESSION, *[F.col(s).alias(f"{names.get(s, s)}_made_it") for s in FUNNEL_STEPS])


FUNNEL_SESSION_FLAGS_SQL = f"""
WITH {_AUGUST}
SELECT website_session_id, products AS product_made_it, mrfuzzy AS mrfuzzy_made_it, cart AS cart_made_it,
  shipping AS shipping_made_it, billing AS billing_made_it, thankyou AS thankyou_made_it FROM fl
"""


def _august_counts(t: ShopTables) -> DataFrame:
    return _counts(_session_flags(t, _august_cohort(t), FUNNEL_STEPS), FUNNEL_STEPS)


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each funnel step, August 2012 gsearch nonbrand; one row."""
    return _august_counts(load_shop(spark, tables_dir))


FUNNEL_COUNTS_SQL = f"""
WITH {_AUGUST}
SELECT * FROM cn
"""


def funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-to-step click rates of the August 2012 gsearch nonbrand funnel; one row."""
    counts = _august_counts(load_shop(spark, tables_dir))
    return _step_rates(counts, list(FUNNEL_STEPS), [f"{n}_click_rt" for n in RATE_NAMES], ["sessions"])


def _rates_sql(steps, names, table, keep):
    dens = ["sessions"] + [f"to_{s}" for s in steps][:-1]
    cols = ", ".join(f"{q.rate(f'to_{s}', d)} AS {n}" for s, d, n in zip(steps, dens, names))
    return f"SELECT {keep}{cols} FROM {table}"


FUNNEL_RATES_SQL = f"""
WITH {_AUGUST}
{_rates_sql(list(FUNNEL_STEPS), [f'{n}_click_rt' for n in RATE_NAMES], 'cn', 'sessions, ')}
"""


def _mini_counts(t: ShopTables) -> DataFrame:
    cohort = t.sessions.where(between_closed("created_at", "2014-01-01", "2014-02-01"))
    flags = t.pageviews.where(F.col(URL).isin(*MINI_PAGES)).groupBy(SESSION).agg(*step_flags(MINI_STEPS))
    return _counts(hits_of(flags, cohort), MINI_STEPS)


def mini_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-step funnel counts, January 2014 sessions with a lander or funnel-page hit; one row."""
    return _mini_counts(load_shop(spark, tables_dir))


_MINI = f"""{q.SESSIONS}, {q.PAGEVIEWS},
m AS (SELECT p.website_session_id,
        MAX(CASE WHEN p.pageview_url = '/products' THEN 1 ELSE 0 END) AS products,
        MAX(CASE WHEN p.pageview_url = '/the-original-mr-fuzzy' THEN 1 ELSE 0 END) AS mrfuzzy,
        MAX(CASE WHEN p.pageview_url = '/cart' THEN 1 ELSE 0 END) AS cart
      FROM s JOIN p ON p.website_session_id = s.website_session_id
      WHERE s.created_at >= {q.ts('2014-01-01')} AND s.created_at <= {q.ts('2014-02-01')}
        AND p.pageview_url IN ('/lander-2', '/products', '/the-original-mr-fuzzy', '/cart')
      GROUP BY 1),
mc AS (SELECT COUNT(*) AS sessions, SUM(products) AS to_products, SUM(mrfuzzy) AS to_mrfuzzy,
         SUM(cart) AS to_cart FROM m)"""

MINI_FUNNEL_COUNTS_SQL = f"""
WITH {_MINI}
SELECT * FROM mc
"""


def mini_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rates of the January 2014 three-step funnel; one row."""
    counts = _mini_counts(load_shop(spark, tables_dir))
    names = ["lander_clickthrough_rate", "products_clickthrough_rate", "mr_fuzzy_clickthrough_rate"]
    return _step_rates(counts, list(MINI_STEPS), names, ["sessions"])


MINI_FUNNEL_RATES_SQL = f"""
WITH {_MINI}
{_rates_sql(list(MINI_STEPS), ['lander_clickthrough_rate', 'products_clickthrough_rate', 'mr_fuzzy_clickthrough_rate'], 'mc', 'sessions, ')}
"""


def _lander_flags(t: ShopTables, steps: dict[str, str]) -> DataFrame:
    """Visits of the landing-page test with their landing ``segment`` and the ``steps`` they reached."""
    cohort = t.sessions.where(between_open("created_at", "2012-06-19", "2012-07-28") & _paid_nonbrand_google())
    flags = _session_flags(t, cohort, {"saw_home": "/home", "saw_lander": "/lander-1", **steps})
    segment = first_match(
        [("saw_homepage", F.col("saw_home") == 1), ("saw_custom_lander", F.col("saw_lander") == 1)], "other"
    )
    return flags.withColumn("segment", segment)


def lander_counts(t: ShopTables) -> DataFrame:
    """Funnel step counts per landing segment."""
    return _counts(_lander_flags(t, FUNNEL_STEPS), FUNNEL_STEPS, ["segment"])


def funnel_counts_by_lander(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel step counts per landing segment in the /home against /lander-1 test period."""
    return lander_counts(load_shop(spark, tables_dir))


_LANDER = f"""{q.SESSIONS}, {q.PAGEVIEWS},
c AS (SELECT website_session_id FROM s WHERE created_at > {q.ts('2012-06-19')} AND created_at < {q.ts('2012-07-28')}
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
fl AS (SELECT c.website_session_id, COALESCE(MAX(CASE WHEN p.pageview_url = '/home' THEN 1 END), 0) AS home,
         COALESCE(MAX(CASE WHEN p.pageview_url = '/lander-1' THEN 1 END), 0) AS lander, {_FLAG_SQL}
       FROM c LEFT JOIN p ON p.website_session_id = c.website_session_id GROUP BY 1),
lc AS (SELECT CASE WHEN home = 1 THEN 'saw_homepage' WHEN lander = 1 THEN 'saw_custom_lander' ELSE 'other' END
         AS segment, COUNT(*) AS sessions, {', '.join(f'SUM({n}) AS to_{n}' for n in FUNNEL_STEPS)}
       FROM fl GROUP BY 1)"""

FUNNEL_COUNTS_BY_LANDER_SQL = f"""
WITH {_LANDER}
SELECT * FROM lc
"""


def lander_reach_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions of each landing segment saw /home and /lander-1 in the landing-page test period."""
    pages = {"homepage": "/home", "lander": "/lander-1"}
    return _counts(_lander_flags(load_shop(spark, tables_dir), pages), pages, ["segment"])


LANDER_REACH_BY_SEGMENT_SQL = f"""
WITH {_LANDER}
SELECT CASE WHEN home = 1 THEN 'saw_homepage' WHEN lander = 1 THEN 'saw_custom_lander' ELSE 'other' END AS segment,
  COUNT(*) AS sessions, SUM(home) AS to_homepage, SUM(lander) AS to_lander FROM fl GROUP BY 1
"""


def funnel_rates_by_lander(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel click rates per landing segment in the /home against /lander-1 test period."""
    counts = lander_counts(load_shop(spark, tables_dir))
    return _step_rates(counts, list(FUNNEL_STEPS), [f"{n}_click_rt" for n in RATE_NAMES], ["segment"])


FUNNEL_RATES_BY_LANDER_SQL = f"""
WITH {_LANDER}
{_rates_sql(list(FUNNEL_STEPS), [f'{n}_click_rt' for n in RATE_NAMES], 'lc', 'segment, ')}
"""


# ----------------------------------------------------------------------------------------------------
# Funnels after a product page


def product_anchor_hits(t: ShopTables) -> DataFrame:
    """Product-page hits of early 2013 (2013-01-06 < t < 2013-04-10) with their ``product_seen`` label."""
    label = first_match([(name, F.col(URL) == url) for url, name in PRODUCT_ANCHORS.items()])
    hits = t.pageviews.where(F.col(URL).isin(*PRODUCT_ANCHORS) & between_open("created_at", "2013-01-06", "2013-04-10"))
    return hits.withColumn("product_seen", label)


def product_flags(t: ShopTables) -> DataFrame:
    """Per session and product page seen in early 2013: the steps that followed."""
    anchors = anchor_bounds(product_anchor_hits(t), ["product_seen"])
    return with_followed(anchors, t.pageviews, PRODUCT_STEPS)


def product_funnel_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps reached after each product page, per session and product, early 2013."""
    flags = product_flags(load_shop(spark, tables_dir))
    return flags.select(SESSION, "product_seen", *[F.col(f"{s}_after").alias(f"{s}_made_it") for s in PRODUCT_STEPS])


_PRODUCT = f"""{q.PAGEVIEWS},
a AS (SELECT website_session_id, CASE pageview_url WHEN '/the-original-mr-fuzzy' THEN 'mrfuzzy' ELSE 'lovebear' END
        AS product_seen, website_pageview_id AS anchor_id FROM p
      WHERE pageview_url IN ('/the-original-mr-fuzzy', '/the-forever-love-bear')
        AND created_at > {q.ts('2013-01-06')} AND created_at < {q.ts('2013-04-10')}),
pf AS (SELECT a.website_session_id, a.product_seen,
  {', '.join(f"COALESCE(MAX(CASE WHEN p.pageview_url = '{u}' THEN 1 END), 0) AS {n}_made_it" for n, u in PRODUCT_STEPS.items())}
  FROM a LEFT JOIN p ON p.website_session_id = a.website_session_id AND p.website_pageview_id > a.anchor_id
  GROUP BY 1, 2),
pc AS (SELECT product_seen, COUNT(*) AS sessions, {', '.join(f'SUM({n}_made_it) AS to_{n}' for n in PRODUCT_STEPS)}
       FROM pf GROUP BY 1)"""

PRODUCT_FUNNEL_FLAGS_SQL = f"""
WITH {_PRODUCT}
SELECT * FROM pf
"""


def _product_counts(t: ShopTables) -> DataFrame:
    flags = product_flags(t)
    return flags.groupBy("product_seen").agg(
        F.count("*").alias("sessions"), *[F.sum(f"{s}_after").cast("long").alias(f"to_{s}") for s in PRODUCT_STEPS]
    )


def product_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel counts after each product page, early 2013."""
    return _product_counts(load_shop(spark, tables_dir))


PRODUCT_FUNNEL_COUNTS_SQL = f"""
WITH {_PRODUCT}
SELECT * FROM pc
"""


def product_funnel_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step click rates after each product page, early 2013."""
    counts = _product_counts(load_shop(spark, tables_dir))
    names = ["product_page_click_rt", "cart_click_rt", "shipping_click_rt", "billing_click_rt"]
    return _step_rates(counts, list(PRODUCT_STEPS), names, ["product_seen"])


PRODUCT_FUNNEL_RATES_SQL = f"""
WITH {_PRODUCT}
{_rates_sql(list(PRODUCT_STEPS), ['product_page_click_rt', 'cart_click_rt', 'shipping_click_rt', 'billing_click_rt'], 'pc', 'product_seen, ')}
"""
