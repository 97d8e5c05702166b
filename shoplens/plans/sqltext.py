"""Building blocks for the DuckDB statements that state each report's result independently.

The statements read the raw tables under their own names and normalise text themselves, so they also
check the Spark side's cleaning.
"""


def clean(column: str) -> str:
    return f"lower(trim({column}))"


SESSIONS = (
    "s AS (SELECT website_session_id, created_at, user_id, is_repeat_session, "
    "lower(trim(utm_source)) AS utm_source, lower(trim(utm_campaign)) AS utm_campaign, "
    "lower(trim(device_type)) AS device_type, lower(trim(http_referer)) AS http_referer "
    "FROM website_sessions)"
)
PAGEVIEWS = (
    "p AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id, "
    "lower(trim(pageview_url)) AS pageview_url FROM website_pageviews)"
)
ORDERS = "o AS (SELECT DISTINCT * FROM shop_orders)"
ITEMS = "i AS (SELECT DISTINCT * FROM order_items)"
REFUNDS = "r AS (SELECT DISTINCT * FROM order_item_refunds)"


def rate(n: str, d: str, places: int = 4) -> str:
    """n/d rounded half up to ``places`` decimals as DOUBLE, NULL when d is 0 (exact integer arithmetic)."""
    scale = 10**places
    num = f"CAST(({n}) * 100 AS HUGEINT)"
    den = f"CAST(({d}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST((2 * {num} * {scale} + {den}) // (2 * {den}) AS DOUBLE) / {scale} END"
    )


def ts(day: str) -> str:
    return f"TIMESTAMP '{day} 00:00:00'"


def sunday_week(column: str) -> str:
    return f"CAST(strftime({column}, '%U') AS INTEGER)"


def week_sunday(column: str) -> str:
    return f"(CAST({column} AS DATE) - CAST(dayofweek({column}) AS INTEGER))"


# Distinct orders per session with totals; sessions are the driving table of every session report.
SESSION_ORDERS = (
    "so AS (SELECT website_session_id, COUNT(DISTINCT order_id) AS n_orders, SUM(price_usd) AS revenue, "
    "SUM(items_purchased) AS items FROM o GROUP BY website_session_id)"
)
