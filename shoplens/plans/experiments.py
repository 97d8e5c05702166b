"""A/B tests: the /home against /lander-1 landing test and the /billing against /billing-2 test.

Test start points (the first hit id of the new page) and the control's retirement are computed inside the
plan as one-row scalar subqueries, never pasted in by hand, so the reports follow the data they run on.
Lift figures use the rounded per-arm rates and exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import before, between_closed, between_open, rate, two_proportion_z, two_sided_normal_p
from shoplens.operators.facts import SESSION, attach_orders
from shoplens.operators.pages import HIT, URL, URL_TAGS, bounce_summary, entry_tags, first_hit_id, landings, with_url
from shoplens.plans import sqltext as q
from shoplens.sources.tables import ShopTables, load_shop

CONTROL_LANDER, VARIANT_LANDER = "/home", "/lander-1"
CONTROL_BILLING, VARIANT_BILLING = "/billing", "/billing-2"


def _paid_nonbrand_google() -> Column:
    return (F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")


def _exact(value: Column) -> Column:
    """A four-decimal rate as an exact decimal, so differences and products are not binary-rounded."""
    return value.cast("decimal(20,4)")


# ----------------------------------------------------------------------------------------------------
# Landing-page test


def variant_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest time and lowest id of /lander-1 hits with a known time (independent minima); one row."""
    pv = load_shop(spark, tables_dir).pageviews
    hits = pv.where((F.col(URL) == VARIANT_LANDER) & F.col("created_at").isNotNull())
    return hits.agg(F.min("created_at").alias("first_created_at"), F.min(HIT).alias("first_pageview_id"))


VARIANT_FIRST_SEEN_SQL = f"""
WITH {q.PAGEVIEWS}
SELECT MIN(created_at) AS first_created_at, MIN(website_pageview_id) AS first_pageview_id
FROM p WHERE pageview_url = '/lander-1' AND created_at IS NOT NULL
"""


def _landing_test_arms(t: ShopTables) -> DataFrame:
    """Test sessions with their arm: landing page among the hits from the variant's first hit on."""
    cohort = t.sessions.where(before("created_at", "2012-07-28") & _paid_nonbrand_google())
    start = first_hit_id(t.pageviews, VARIANT_LANDER)
    landed = landings(t.pageviews, cohort, eligible=F.col(HIT) >= start)
    return landed.where(F.col("landing_page").isin(CONTROL_LANDER, VARIANT_LANDER))


_LANDING_TEST_ARMS = f"""{q.SESSIONS}, {q.PAGEVIEWS},
fs AS (SELECT MIN(website_pageview_id) AS start_id FROM p WHERE pageview_url = '/lander-1'),
c AS (SELECT website_session_id FROM s WHERE created_at < {q.ts('2012-07-28')}
      AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'),
e AS (SELECT p.website_session_id, MIN(p.website_pageview_id) AS first_id
      FROM p JOIN c ON c.website_session_id = p.website_session_id, fs
      WHERE p.website_pageview_id >= fs.start_id GROUP BY 1),
n AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS pages FROM p GROUP BY 1),
arms AS (SELECT e.website_session_id, p.pageview_url AS landing_page, n.pages
         FROM e JOIN p ON p.website_pageview_id = e.first_id JOIN n ON n.website_session_id = e.website_session_id
         WHERE p.pageview_url IN ('/home', '/lander-1'))"""


def landing_test_bounce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rate of /home against /lander-1 among gsearch nonbrand test sessions."""
    arms = _landing_test_arms(load_shop(spark, tables_dir))
    return (
        bounce_summary(arms)
        .withColumnRenamed("sessions", "total_sessions")
        .withColumn("bounce_rate", rate("bounced_sessions", "total_sessions"))
    )


LANDING_TEST_BOUNCE_SQL = f"""
WITH {_LANDING_TEST_ARMS}
SELECT landing_page, COUNT(*) AS total_sessions, COUNT(*) FILTER (WHERE pages = 1) AS bounced_sessions,
  {q.rate('COUNT(*) FILTER (WHERE pages = 1)', 'COUNT(*)')} AS bounce_rate
FROM arms GROUP BY 1
"""


def landing_test_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing-test session with its arm and each distinct order (NULL when none)."""
    t = load_shop(spark, tables_dir)
    arms = _landing_test_arms(t).select(SESSION, "landing_page")
    orders = t.orders.select(SESSION, "order_id")
    return arms.join(orders, SESSION, "left")


LANDING_TEST_SESSIONS_SQL = f"""
WITH {_LANDING_TEST_ARMS}, {q.ORDERS}
SELECT DISTINCT arms.website_session_id, arms.landing_page, o.order_id
FROM arms LEFT JOIN o ON o.website_session_id = arms.website_session_id
"""


def landing_test_outcome(t: ShopTables) -> DataFrame:
    """Sessions, orders and conversion rate per landing-test arm."""
    arms = attach_orders(_landing_test_arms(t).select(SESSION, "landing_page"), t.orders)
    return (
        arms.groupBy("landing_page")
        .agg(F.count("*").alias("sessions"), F.sum("n_orders").alias("orders"))
        .withColumn("conv_rate", rate("orders", "sessions"))
    )


def landing_test_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, orders and conversion rate per landing-test arm."""
    return landing_test_outcome(load_shop(spark, tables_dir))


LANDING_TEST_CONVERSION_SQL = f"""
WITH {_LANDING_TEST_ARMS}, {q.ORDERS}
SELECT landing_page, COUNT(DISTINCT arms.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT arms.website_session_id)')} AS conv_rate
FROM arms LEFT JOIN o ON o.website_session_id = arms.website_session_id GROUP BY 1
"""


def _review_cohort(t: ShopTables) -> DataFrame:
    return t.sessions.where(before("created_at", "2012-11-27") & _paid_nonbrand_google())


def _last_control_session(t: ShopTables) -> DataFrame:
    home_sessions = t.pageviews.where(F.col(URL) == CONTROL_LANDER).select(SESSION).distinct()
    seen = _review_cohort(t).join(home_sessions, SESSION, "left_semi")
    return seen.agg(F.max(SESSION).alias("last_control_session_id"))


def last_control_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest gsearch nonbrand session before 2012-11-27 with a /home hit anywhere; one row."""
    return _last_control_session(load_shop(spark, tables_dir))


_LAST_CONTROL = f"""k AS (SELECT MAX(s.website_session_id) AS last_control_session_id FROM s
      WHERE s.created_at < {q.ts('2012-11-27')} AND s.utm_source = 'gsearch' AND s.utm_campaign = 'nonbrand'
        AND EXISTS (SELECT 1 FROM p WHERE p.website_session_id = s.website_session_id AND p.pageview_url = '/home'))"""

LAST_CONTROL_SESSION_SQL = f"""
WITH {q.SESSIONS}, {q.PAGEVIEWS}, {_LAST_CONTROL}
SELECT last_control_session_id FROM k
"""


def _sessions_since_test(t: ShopTables) -> DataFrame:
    last = _last_control_session(t).scalar()
    return _review_cohort(t).agg(F.count_if(F.col(SESSION) > last).alias("sessions_since_test"))


def sessions_since_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """gsearch nonbrand sessions before 2012-11-27 after the last control session; one row."""
    return _sessions_since_test(load_shop(spark, tables_dir))


_SINCE_TEST = f"""{_LAST_CONTROL},
st AS (SELECT COUNT(*) FILTER (WHERE s.website_session_id > k.last_control_session_id) AS sessions_since_test
       FROM s, k WHERE s.created_at < {q.ts('2012-11-27')} AND s.utm_source = 'gsearch'
       AND s.utm_campaign = 'nonbrand')"""

SESSIONS_SINCE_TEST_SQL = f"""
WITH {q.SESSIONS}, {q.PAGEVIEWS}, {_SINCE_TEST}
SELECT sessions_since_test FROM st
"""


def landing_test_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion lift of /lander-1 over /home times later gsearch nonbrand traffic; one row."""
    t = load_shop(spark, tables_dir)
    conv = landing_test_outcome(t)
    rates = conv.agg(
        F.max(F.when(F.col("landing_page") == CONTROL_LANDER, F.col("conv_rate"))).alias("control_rate"),
        F.max(F.when(F.col("landing_page") == VARIANT_LANDER, F.col("conv_rate"))).alias("variant_rate"),
    )
    since = _sessions_since_test(t).scalar()
    lift = _exact(F.col("variant_rate")) - _exact(F.col("control_rate"))
    return rates.select(
        "control_rate",
        "variant_rate",
        lift.cast("double").alias("lift"),
        since.alias("sessions_since_test"),
        (lift * since).cast("double").alias("incremental_orders"),
    )


LANDING_TEST_LIFT_SQL = f"""
WITH {_LANDING_TEST_ARMS}, {q.ORDERS}, {_SINCE_TEST},
conv AS (SELECT landing_page,
           {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT arms.website_session_id)')} AS conv_rate
         FROM arms LEFT JOIN o ON o.website_session_id = arms.website_session_id GROUP BY 1),
r AS (SELECT (SELECT conv_rate FROM conv WHERE landing_page = '/home') AS control_rate,
             (SELECT conv_rate FROM conv WHERE landing_page = '/lander-1') AS variant_rate)
SELECT control_rate, variant_rate,
  CAST(CAST(variant_rate AS DECIMAL(20,4)) - CAST(control_rate AS DECIMAL(20,4)) AS DOUBLE) AS lift,
  st.sessions_since_test,
  CAST((CAST(variant_rate AS DECIMAL(20,4)) - CAST(control_rate AS DECIMAL(20,4))) * st.sessions_since_test
       AS DOUBLE) AS incremental_orders
FROM r, st
"""


# ----------------------------------------------------------------------------------------------------
# Billing-page test


def _billing_test_hits(t: ShopTables) -> DataFrame:
    """Distinct billing hits from the new version's first hit on, before 2012-11-10."""
    pv = t.pageviews
    start = first_hit_id(pv, VARIANT_BILLING)
    hits = pv.where(
        F.col(URL).isin(CONTROL_BILLING, VARIANT_BILLING) & (F.col(HIT) >= start) & before("created_at", "2012-11-10")
    )
    return t.without_copies("website_pageviews", hits).select(HIT, SESSION, F.col(URL).alias("billing_version_seen"))


_BILLING_TEST_HITS = f"""{q.PAGEVIEWS}, {q.ORDERS},
fb AS (SELECT MIN(website_pageview_id) AS start_id FROM p WHERE pageview_url = '/billing-2'),
bh AS (SELECT p.website_pageview_id, p.website_session_id, p.pageview_url AS billing_version_seen FROM p, fb
       WHERE p.pageview_url IN ('/billing', '/billing-2') AND p.website_pageview_id >= fb.start_id
         AND p.created_at < {q.ts('2012-11-10')})"""


def billing_test_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each billing-test hit with its version and each distinct order of its session (NULL when none)."""
    t = load_shop(spark, tables_dir)
    orders = t.orders.select(SESSION, "order_id")
    return _billing_test_hits(t).join(orders, SESSION, "left").select(SESSION, "billing_version_seen", "order_id")


BILLING_TEST_SESSIONS_SQL = f"""
WITH {_BILLING_TEST_HITS}
SELECT bh.website_session_id, bh.billing_version_seen, o.order_id
FROM bh LEFT JOIN (SELECT DISTINCT website_session_id, order_id FROM o) o
  ON o.website_session_id = bh.website_session_id
"""


def billing_test_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sessions reaching each billing version that placed an order."""
    t = load_shop(spark, tables_dir)
    seen = _billing_test_hits(t).select(SESSION, "billing_version_seen").distinct()
    return (
        attach_orders(seen, t.orders)
        .groupBy("billing_version_seen")
        .agg(F.count("*").alias("sessions"), F.sum("n_orders").alias("orders"))
        .withColumn("billing_to_order_rt", rate("orders", "sessions"))
    )


BILLING_TEST_CONVERSION_SQL = f"""
WITH {_BILLING_TEST_HITS}
SELECT billing_version_seen, COUNT(DISTINCT bh.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders,
  {q.rate('COUNT(DISTINCT o.order_id)', 'COUNT(DISTINCT bh.website_session_id)')} AS billing_to_order_rt
FROM bh LEFT JOIN o ON o.website_session_id = bh.website_session_id GROUP BY 1
"""


def _billing_test_revenue(t: ShopTables) -> DataFrame:
    hits = t.pageviews.where(
        F.col(URL).isin(CONTROL_BILLING, VARIANT_BILLING) & between_open("created_at", "2012-09-10", "2012-11-10")
    )
    seen = hits.select(SESSION, F.col(URL).alias("billing_version_seen")).distinct()
    return (
        attach_orders(seen, t.orders)
        .groupBy("billing_version_seen")
        .agg(F.count("*").alias("sessions"), F.sum(F.coalesce("revenue", F.lit(0))).alias("revenue"))
        .select("billing_version_seen", "sessions", rate("revenue", "sessions").alias("revenue_per_billing_page_seen"))
    )


def billing_test_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per session that saw each billing version, 2012-09-10 < t < 2012-11-10."""
    return _billing_test_revenue(load_shop(spark, tables_dir))


_BILLING_REVENUE = f"""{q.PAGEVIEWS}, {q.ORDERS},
seen AS (SELECT DISTINCT website_session_id, pageview_url AS billing_version_seen FROM p
         WHERE pageview_url IN ('/billing', '/billing-2')
           AND created_at > {q.ts('2012-09-10')} AND created_at < {q.ts('2012-11-10')}),
rev AS (SELECT seen.website_session_id, seen.billing_version_seen, COALESCE(SUM(o.price_usd), 0) AS revenue
        FROM seen LEFT JOIN o ON o.website_session_id = seen.website_session_id GROUP BY 1, 2),
br AS (SELECT billing_version_seen, COUNT(*) AS sessions,
         {q.rate('SUM(revenue)', 'COUNT(*)')} AS revenue_per_billing_page_seen FROM rev GROUP BY 1)"""

BILLING_TEST_REVENUE_SQL = f"""
WITH {_BILLING_REVENUE}
SELECT * FROM br
"""


def _billing_recent_volume(t: ShopTables) -> DataFrame:
    hits = t.pageviews.where(
        F.col(URL).isin(CONTROL_BILLING, VARIANT_BILLING) & between_closed("created_at", "2012-10-27", "2012-11-27")
    )
    return hits.agg(F.count_distinct(HIT).alias("billing_sessions_past_month"))


def billing_recent_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct billing hits (not sessions) from 2012-10-27 to 2012-11-27 inclusive; one row."""
    return _billing_recent_volume(load_shop(spark, tables_dir))


BILLING_RECENT_VOLUME_SQL = f"""
WITH {q.PAGEVIEWS}
SELECT COUNT(DISTINCT website_pageview_id) AS billing_sessions_past_month FROM p
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at >= {q.ts('2012-10-27')} AND created_at <= {q.ts('2012-11-27')}
"""


def billing_test_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue lift of /billing-2 over /billing per billing session times recent billing volume; one row."""
    t = load_shop(spark, tables_dir)
    rev = _billing_test_revenue(t)
    version = F.col("billing_version_seen")
    revenue = F.col("revenue_per_billing_page_seen")
    figures = rev.agg(
        F.max(F.when(version == CONTROL_BILLING, revenue)).alias("control_revenue"),
        F.max(F.when(version == VARIANT_BILLING, revenue)).alias("variant_revenue"),
    )
    volume = _billing_recent_volume(t).scalar()
    lift = _exact(F.col("variant_revenue")) - _exact(F.col("control_revenue"))
    return figures.select(
        "control_revenue",
        "variant_revenue",
        lift.cast("double").alias("lift"),
        volume.alias("billing_sessions_past_month"),
        (lift * volume).cast("double").alias("test_value"),
    )


BILLING_TEST_LIFT_SQL = f"""
WITH {_BILLING_REVENUE},
vol AS (SELECT COUNT(DISTINCT website_pageview_id) AS n FROM p WHERE pageview_url IN ('/billing', '/billing-2')
          AND created_at >= {q.ts('2012-10-27')} AND created_at <= {q.ts('2012-11-27')}),
f AS (SELECT (SELECT revenue_per_billing_page_seen FROM br WHERE billing_version_seen = '/billing') AS c,
             (SELECT revenue_per_billing_page_seen FROM br WHERE billing_version_seen = '/billing-2') AS v)
SELECT c AS control_revenue, v AS variant_revenue,
  CAST(CAST(v AS DECIMAL(20,4)) - CAST(c AS DECIMAL(20,4)) AS DOUBLE) AS lift,
  vol.n AS billing_sessions_past_month,
  CAST((CAST(v AS DECIMAL(20,4)) - CAST(c AS DECIMAL(20,4))) * vol.n AS DOUBLE) AS test_value
FROM f, vol
"""


# ----------------------------------------------------------------------------------------------------
# Significance of both tests


def _arm_outcomes(test: str, arms: DataFrame, arm: str, control: str, variant: str, orders: DataFrame) -> DataFrame:
    """One row for ``test``: sessions and converted sessions (at least one order) of its two arms."""
    per_arm = attach_orders(arms.select(SESSION, F.col(arm).alias("arm")), orders).groupBy("arm").agg(
        F.count("*").alias("sessions"), F.count_if(F.col("n_orders") > 0).alias("converted")
    )

    def of(name: str, value: str, column: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("arm") == value, F.col(column))), F.lit(0)).alias(f"{name}_{column}")

    return per_arm.agg(
        of("control", control, "sessions"),
        of("control", control, "converted"),
        of("variant", variant, "sessions"),
        of("variant", variant, "converted"),
    ).select(F.lit(test).alias("test"), F.lit(control).alias("control"), F.lit(variant).alias("variant"), "*")


def ab_test_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-proportion z test of session conversion for the landing test (/home against
    /lander-1, same arms as ``landing_test_conversion``) and the billing test (/billing against
    /billing-2, sessions as in ``billing_test_conversion``); one row per test.

    A session converts when it placed at least one order. ``z_score`` is positive when the variant
    converts better; ``p_value`` is two-sided. The lift reports give the size of an effect, this one
    says whether the tests saw enough traffic to tell it from chance.
    """
    t = load_shop(spark, tables_dir)
    landing = _arm_outcomes(
        "landing", _landing_test_arms(t), "landing_page", CONTROL_LANDER, VARIANT_LANDER, t.orders
    )
    billing_seen = _billing_test_hits(t).select(SESSION, "billing_version_seen").distinct()
    billing = _arm_outcomes(
        "billing", billing_seen, "billing_version_seen", CONTROL_BILLING, VARIANT_BILLING, t.orders
    )
    z = two_proportion_z("control_converted", "control_sessions", "variant_converted", "variant_sessions")
    both = landing.unionByName(billing)
    return both.select(
        "*",
        (F.col("control_converted") / F.col("control_sessions")).alias("control_rate"),
        (F.col("variant_converted") / F.col("variant_sessions")).alias("variant_rate"),
        z.alias("z_score"),
    ).withColumn("p_value", two_sided_normal_p("z_score"))


# DuckDB statement of the sessions and converted sessions per test and arm that the significance report
# starts from (the scores themselves need erfc, which DuckDB lacks; tests compute them from these counts).
AB_TEST_ARM_COUNTS = f"""
WITH {_LANDING_TEST_ARMS}, {q.ORDERS}, {_BILLING_TEST_HITS.removeprefix(f"{q.PAGEVIEWS}, {q.ORDERS},").strip()},
la AS (SELECT 'landing' AS test, landing_page AS arm, arms.website_session_id,
              MAX(CASE WHEN o.order_id IS NOT NULL THEN 1 ELSE 0 END) AS conv
       FROM arms LEFT JOIN o ON o.website_session_id = arms.website_session_id GROUP BY 1, 2, 3),
ba AS (SELECT 'billing' AS test, billing_version_seen AS arm, bh.website_session_id,
              MAX(CASE WHEN o.order_id IS NOT NULL THEN 1 ELSE 0 END) AS conv
       FROM bh LEFT JOIN o ON o.website_session_id = bh.website_session_id GROUP BY 1, 2, 3)
SELECT test, arm, COUNT(*) AS sessions, SUM(conv) AS converted
FROM (SELECT * FROM la UNION ALL SELECT * FROM ba) GROUP BY 1, 2
"""


# ----------------------------------------------------------------------------------------------------
# Any two landing pages on like traffic


def compare_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion lift of every landing page over every other, on sessions that agree in date, source, campaign and device.

    Sessions are first counted by such a group and landing page, and only these counts are paired. Each group's difference
    weighs as much as its smaller side can tell, and the z score is that of a stratified test of proportions.
    """
    t = load_shop(spark, tables_dir)
    group = ["date", "utm_source", "utm_campaign", "device_type"]
    landed = attach_orders(t.sessions, t.orders).join(entry_tags(t.pageviews), SESSION).withColumn("date", F.to_date("created_at"))
    cells = landed.groupBy(*group, *URL_TAGS).agg(F.count("*").alias("n"), F.count_if(F.col("n_orders") > 0).alias("won"))
    cells = with_url(cells, "page", t.pageviews)
    first, second = (cells.select(*(F.col(c).alias(f"{c}_{side}") for c in cells.columns)) for side in "ab")
    alike = [F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b")) for c in group]
    pairs = first.join(second, [*alike, F.col("page_a") < F.col("page_b")])
    a, b, won_a, won_b = (F.col(c).cast("double") for c in ("n_a", "n_b", "won_a", "won_b"))
    n, won = a + b, won_a + won_b
    sums = pairs.groupBy("page_a", "page_b").agg(
        F.sum("n_a").alias("sessions_a"),
        F.sum("n_b").alias("sessions_b"),
        F.sum(a * b / n).alias("weight"),
        F.sum((a * won_b - b * won_a) / n).alias("gain"),
        F.sum(a * b * won * (n - won) / (n * n * (n - 1))).alias("variance"),
    )
    z = F.when(F.col("variance") > 0, F.col("gain") / F.sqrt("variance"))
    return sums.select("page_a", "page_b", "sessions_a", "sessions_b", F.round(F.col("gain") / F.col("weight"), 6).alias("lift"), F.round(z, 6).alias("z_score"))


COMPARE_LANDING_PAGES_SQL = f"""
WITH {q.SESSIONS}, {q.PAGEVIEWS}, {q.ORDERS},
l AS (SELECT website_session_id, arg_min(pageview_url, website_pageview_id) AS page FROM p GROUP BY 1),
g AS (SELECT [CAST(CAST(created_at AS DATE) AS VARCHAR), utm_source, utm_campaign, device_type] AS alike, page, COUNT(*) AS n,
        COUNT(*) FILTER (website_session_id IN (SELECT website_session_id FROM o)) AS won
      FROM s JOIN l USING (website_session_id) GROUP BY ALL),
d AS (SELECT x.page AS page_a, y.page AS page_b, x.n AS a, y.n AS b, a + b AS n, x.won + y.won AS m,
        y.won / y.n - x.won / x.n AS d, a * b / (a + b) AS w
      FROM g x JOIN g y ON x.alike IS NOT DISTINCT FROM y.alike AND x.page < y.page)
SELECT page_a, page_b, SUM(a) AS sessions_a, SUM(b) AS sessions_b, round(SUM(w * d) / SUM(w), 6) AS lift,
  round(SUM(w * d) / sqrt(nullif(SUM(a * b * m * (n - m) / (n * n * (n - 1))), 0)), 6) AS z_score
FROM d GROUP BY ALL
"""
