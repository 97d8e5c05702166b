"""Declared schemas of the six raw shop tables.

Timestamps are local shop time without zone (``timestamp_ntz``); money is ``decimal(12,2)``.
Every reader checks the files against these declarations before any work starts.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WEBSITE_SESSIONS = _schema(
    ("website_session_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_id", LongType()),
    ("is_repeat_session", IntegerType()),
    ("utm_source", StringType()),
    ("utm_campaign", StringType()),
    ("device_type", StringType()),
    ("http_referer", StringType()),
)

WEBSITE_PAGEVIEWS = _schema(
    ("website_pageview_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("pageview_url", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("user_id", LongType()),
    ("primary_product_id", IntegerType()),
    ("items_purchased", IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_id", LongType()),
    ("product_id", IntegerType()),
    ("is_primary_item", IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEM_REFUNDS = _schema(
    ("order_item_refund_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("refund_amount_usd", MONEY),
)

PRODUCTS = _schema(
    ("product_id", IntegerType()),
    ("created_at", TimestampNTZType()),
    ("product_name", StringType()),
)

SHOP_SCHEMAS = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "products": PRODUCTS,
}

# Attribution and URL columns that the logging systems deliver with stray case and white space.
TEXT_COLUMNS = {
    "website_sessions": ("utm_source", "utm_campaign", "device_type", "http_referer"),
    "website_pageviews": ("pageview_url",),
}
