"""Batch jobs: cleaning load, key checks, the session fact table and the report-writing jobs.

Every job is idempotent. Tables are written with overwrite semantics (whole tables, or only the changed
partitions for the session fact table), so a rerun after a stop at any point converges on the same
output, and executor loss only re-runs tasks inside Spark's own commit protocol.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.facts import SESSION, attach_orders
from shoplens.plans import experiments, funnels, pages, paths, products, reach, seasonality, traffic, visitors
from shoplens.sources.schemas import SHOP_SCHEMAS, TEXT_COLUMNS
from shoplens.sources.storage import job_dir, table_exists
from shoplens.sources.tables import ShopTables, check_part_files, load_shop, mark_cleaned, normalise, read_table, table_path

# Tables whose promised unique first column rules out exact repeats; the others may hold redelivered rows.
REPEATABLE_TABLES = ("website_pageviews", "order_item_refunds")


# ----------------------------------------------------------------------------------------------------
# Cleaning load


def clean_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Read the six raw tables strictly, normalise text, keep exact repeats once, write ``<out_dir>/<name>.parquet``.

    The written tables carry a cleaned mark in their Parquet schema, so reports reading ``out_dir`` skip
    normalisation and de-duplication and push text predicates into the scan.

    Returns (table_name, rows_in, rows_out). Row counts come from Parquet metadata of the input and of the
    written files, so they cost no extra pass over the data.
    """
    counts = []
    for name in SHOP_SCHEMAS:
        check_part_files(spark, tables_dir, name)
        raw = read_table(spark, tables_dir, name, recheck=True)
        cleaned = normalise(name, raw)
        if name in REPEATABLE_TABLES:
            cleaned = cleaned.distinct()
        target = table_path(out_dir, name)
        mark_cleaned(cleaned).write.mode("overwrite").parquet(target)
        counts.append((name, raw.count(), spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def load_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning load of ``tables_dir`` into the shared job folder."""
    return clean_tables(spark, tables_dir, job_dir(spark, "clean", tables_dir))


def _load_shop_tables_sql() -> str:
    parts = []
    for name, schema in SHOP_SCHEMAS.items():
        text = set(TEXT_COLUMNS.get(name, ()))
        cols = ", ".join(f"lower(trim({f.name}))" if f.name in text else f.name for f in schema.fields)
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows_in, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {name}) d) AS rows_out"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_SHOP_TABLES_SQL = _load_shop_tables_sql()


# ----------------------------------------------------------------------------------------------------
# Key checks

# Referencing table, column -> referenced table (its first column is the key).
REFERENCES = [
    ("website_pageviews", "website_session_id", "website_sessions"),
    ("shop_orders", "website_session_id", "website_sessions"),
    ("order_items", "order_id", "shop_orders"),
    ("order_item_refunds", "order_item_id", "order_items"),
    ("order_items", "product_id", "products"),
]


def _key(name: str) -> str:
    return SHOP_SCHEMAS[name].fields[0].name


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every key and reference check (17 rows, 0 when clean).

    Per table: ``null_key`` (distinct rows with a NULL key) and ``repeated_key`` (key values held by two or
    more different rows). Per reference: ``orphan:<column>`` (distinct rows whose non-NULL value has no
    key in the referenced table). All checks run as one plan; identical distinct-row subplans are shared.
    """
    frames = {name: read_table(spark, tables_dir, name) for name in SHOP_SCHEMAS}
    distinct_rows = {name: df.distinct() for name, df in frames.items()}
    checks = []
    for name, rows in distinct_rows.items():
        per_key = rows.groupBy(_key(name)).agg(F.count("*").alias("n"))
        keyed = F.col(_key(name)).isNotNull()
        checks.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_key"),
                F.count_if(keyed & (F.col("n") >= 2)).alias("repeated_key"),
            ).select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(
                        F.struct(F.lit("null_key").alias("check_name"), F.col("null_key").alias("violations")),
                        F.struct(F.lit("repeated_key").alias("check_name"), F.col("repeated_key").alias("violations")),
                    )
                ).alias("c"),
            ).select("table_name", "c.check_name", "c.violations")
        )
    for name, column, target in REFERENCES:
        keys = frames[target].select(F.col(_key(target)).alias(column)).where(F.col(column).isNotNull()).distinct()
        orphans = distinct_rows[name].where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        checks.append(
            orphans.agg(F.count("*").alias("violations")).select(
                F.lit(name).alias("table_name"), F.lit(f"orphan:{column}").alias("check_name"), "violations"
            )
        )
    out = checks[0]
    for frame in checks[1:]:
        out = out.unionByName(frame)
    return out


def _check_keys_sql() -> str:
    parts = []
    for name in SHOP_SCHEMAS:
        key = _key(name)
        parts.append(
            f"SELECT '{name}' AS table_name, 'null_key' AS check_name, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) d WHERE {key} IS NULL) AS violations"
        )
        parts.append(
            f"SELECT '{name}', 'repeated_key', (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) d "
            f"WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) k)"
        )
    for name, column, target in REFERENCES:
        parts.append(
            f"SELECT '{name}', 'orphan:{column}', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) d "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_key(target)} FROM {target} "
            f"WHERE {_key(target)} IS NOT NULL))"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_KEYS_SQL = _check_keys_sql()


# ----------------------------------------------------------------------------------------------------
# Session fact table

FACT_BUCKETS = 64


def session_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session with n_orders (0 if none) and revenue, cogs, items (NULL if none)."""
    t = load_shop(spark, tables_dir)
    facts = attach_orders(t.sessions, t.orders)
    return facts.select(
        SESSION,
        "created_at",
        "user_id",
        "is_repeat_session",
        "utm_source",
        "utm_campaign",
        "device_type",
        "http_referer",
        "n_orders",
        "revenue",
        "cogs",
        "items",
    )


SESSION_FACTS_SQL = """
WITH s AS (SELECT website_session_id, created_at, user_id, is_repeat_session, lower(trim(utm_source)) AS utm_source,
             lower(trim(utm_campaign)) AS utm_campaign, lower(trim(device_type)) AS device_type,
             lower(trim(http_referer)) AS http_referer FROM website_sessions),
o AS (SELECT DISTINCT * FROM shop_orders)
SELECT s.website_session_id, s.created_at, s.user_id, s.is_repeat_session, s.utm_source, s.utm_campaign, s.device_type,
  s.http_referer, COUNT(DISTINCT o.order_id) AS n_orders, SUM(o.price_usd) AS revenue, SUM(o.cogs_usd) AS cogs,
  SUM(o.items_purchased) AS items
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY ALL
"""


def _write_buckets(rows: DataFrame, target: str) -> None:
    """Replace the buckets of ``rows`` at ``target``.

    A writing task sorts its rows by bucket. Rows are rebalanced first, so that a task gets a part of bounded size
    instead of all that its share of the visits unpacks to.
    """
    rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)


def merge_session_facts(spark: SparkSession, tables_dir: str, target: str, buckets: int = FACT_BUCKETS) -> DataFrame:
    """Write or merge the session fact table at ``target`` and return its content.

    The table is partitioned into ``buckets`` hash buckets of the session id. On a rerun, fresh facts are
    compared with the stored rows by session id (a full outer join); only buckets holding a new, late or
    changed session are rewritten, with dynamic partition overwrite. The list of changed buckets has at
    most ``buckets`` entries, so it is the only thing collected to the driver.
    """
    fresh = session_fact_rows(spark, tables_dir).withColumn("bucket", F.pmod(F.xxhash64(SESSION), F.lit(buckets)))
    writer_conf = "spark.sql.sources.partitionOverwriteMode"
    if not table_exists(spark, target):
        _write_buckets(fresh, target)
    else:
        stored = spark.read.parquet(target)
        cols = [c for c in fresh.columns if c not in (SESSION, "bucket")]
        a, b = fresh.alias("a"), stored.alias("b")
        same = F.lit(True)
        for c in cols:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        diff = a.join(b, F.col(f"a.{SESSION}") == F.col(f"b.{SESSION}"), "full_outer").where(
            F.col(f"a.{SESSION}").isNull() | F.col(f"b.{SESSION}").isNull() | ~same
        )
        changed = [r[0] for r in diff.select(F.coalesce(F.col("a.bucket"), F.col("b.bucket"))).distinct().collect()]
        if changed:
            previous = spark.conf.get(writer_conf)
            spark.conf.set(writer_conf, "dynamic")
            try:
                _write_buckets(fresh.where(F.col("bucket").isin(changed)), target)
            finally:
                spark.conf.set(writer_conf, previous)
    return spark.read.parquet(target).drop("bucket")


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the session fact table of ``tables_dir`` current in the shared job folder and return it."""
    return merge_session_facts(spark, tables_dir, f"{job_dir(spark, 'session_facts', tables_dir)}/session_facts")


def visitor_sketch_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily visitor sketch table of ``tables_dir`` in the shared job folder and return it, so
    weekly, monthly or any other period's reach can be merged from it without rereading the visits."""
    return reach.store_visitor_sketches(spark, tables_dir, f"{job_dir(spark, 'visitor_sketches', tables_dir)}/daily")


# ----------------------------------------------------------------------------------------------------
# Report-writing jobs

Report = Callable[[SparkSession, str], DataFrame]
Step = Callable[[ShopTables], DataFrame]

MID_COURSE = [
    traffic.monthly_source_trend,
    traffic.monthly_campaign_split,
    traffic.monthly_device_split,
    traffic.monthly_channel_sessions,
    traffic.monthly_conversion_rate,
    experiments.landing_test_conversion,
    experiments.landing_test_lift,
    funnels.funnel_counts_by_lander,
    funnels.funnel_rates_by_lander,
    experiments.billing_test_revenue,
    experiments.billing_test_lift,
]
FINAL_PROJECT = [
    traffic.quarterly_volume,
    traffic.quarterly_efficiency,
    traffic.quarterly_channel_orders,
    traffic.quarterly_channel_conversion,
    products.monthly_product_margin,
    paths.monthly_products_clickthrough,
    products.cross_sell_matrix,
]
TRAFFIC_SOURCES = [
    traffic.weekly_device_sessions,
    traffic.weekly_source_sessions,
    traffic.source_mobile_share,
    traffic.device_source_conversion,
    traffic.weekly_source_device_ratio,
    traffic.referrer_segments,
    traffic.session_channel_labels,
]
SEASONALITY = [seasonality.session_calendar_parts, seasonality.weekly_volume, seasonality.hour_weekday_profile]
LANDING_PAGES = [
    pages.top_pages,
    pages.page_session_reach,
    pages.top_entry_pages,
    pages.session_landing_pages,
    pages.bounced_sessions,
    pages.session_bounce_detail,
    pages.bounce_rate_by_landing,
    pages.home_bounce_rate,
    experiments.variant_first_seen,
    experiments.landing_test_bounce,
]
FUNNELS = [
    funnels.funnel_pageview_flags,
    funnels.funnel_session_flags,
    funnels.funnel_counts,
    funnels.funnel_rates,
    funnels.mini_funnel_counts,
    funnels.mini_funnel_rates,
    experiments.billing_test_sessions,
    experiments.billing_test_conversion,
]
PRODUCTS = [
    products.sales_by_primary_product,
    products.monthly_sales,
    products.monthly_product_launch,
    paths.product_page_conversion,
    paths.session_next_page,
    paths.next_page_pre_post,
    paths.pages_after_anchor,
    funnels.product_funnel_flags,
    funnels.product_funnel_counts,
    funnels.product_funnel_rates,
    paths.cart_session_outcomes,
    paths.cart_pre_post,
    products.launch_pre_post,
    products.cross_sell_pairs,
    products.cross_sell_matrix,
    products.item_refund_detail,
    products.monthly_refund_rates,
]
USERS = [
    visitors.repeat_session_histogram,
    visitors.new_repeat_session_pairs,
    visitors.days_to_second_session,
    visitors.days_to_second_summary,
]


def report_counts_sql(reports: list[Report]) -> str:
    """DuckDB statement of a report job's result: each report's row count from its own statement."""
    import sys

    parts = []
    for report in reports:
        sql = getattr(sys.modules[report.__module__], f"{report.__name__.upper()}_SQL")
        parts.append(f"SELECT '{report.__name__}' AS report, (SELECT COUNT(*) FROM ({sql}) x) AS row_count")
    return "\nUNION ALL\n".join(parts)


def write_reports(spark: SparkSession, tables_dir: str, reports: list[Report], out_dir: str, shared: Sequence[Step] = ()) -> DataFrame:
    """Write each report to ``<out_dir>/<report name>`` (replacing earlier output); return (report, row_count).

    ``shared`` steps are persisted while the reports are written: Spark reads a persisted result wherever a report's
    plan contains the same step, so the log is folded once for all of them. They grow with the log and are kept on
    disk, which leaves the memory to the reports.
    """
    counts = []
    tables = load_shop(spark, tables_dir)
    kept = [step(tables).persist(StorageLevel.DISK_ONLY) for step in shared]
    try:
        for report in reports:
            target = f"{out_dir}/{report.__name__}"
            report(spark, tables_dir).write.mode("overwrite").parquet(target)
            counts.append((report.__name__, spark.read.parquet(target).count()))
    finally:
        for frame in kept:
            frame.unpersist()
    return spark.createDataFrame(counts, "report string, row_count bigint")


def mid_course_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-course review: monthly trends, landing test, funnels by lander and billing test (11 tables)."""
    shared = [experiments.landing_test_outcome, funnels.lander_counts]
    return write_reports(spark, tables_dir, MID_COURSE, job_dir(spark, "mid_course_reports", tables_dir), shared)


def final_project_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board report: quarterly growth and channels, product margins, click-through, cross-sell (7 tables)."""
    return write_reports(spark, tables_dir, FINAL_PROJECT, job_dir(spark, "final_project_reports", tables_dir))


def traffic_source_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid optimisation and direct-traffic reports (7 tables)."""
    return write_reports(spark, tables_dir, TRAFFIC_SOURCES, job_dir(spark, "traffic_source_reports", tables_dir))


def seasonality_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, weekly volume and the hour-by-weekday profile (3 tables)."""
    return write_reports(spark, tables_dir, SEASONALITY, job_dir(spark, "seasonality_reports", tables_dir))


def landing_page_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and entry pages, landing and bounce reports, the /lander-1 bounce test (10 tables)."""
    shared = [pages.january_2014_landings]
    return write_reports(spark, tables_dir, LANDING_PAGES, job_dir(spark, "landing_page_reports", tables_dir), shared)


def funnel_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full and three-step funnels and the billing-page test (8 tables)."""
    return write_reports(spark, tables_dir, FUNNELS, job_dir(spark, "funnel_reports", tables_dir))


def product_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales, launches, product-page paths and funnels, cross-selling and refunds (17 tables)."""
    shared = [funnels.product_anchor_hits, funnels.product_flags, paths.next_after_products, paths.cart_outcomes]
    return write_reports(spark, tables_dir, PRODUCTS, job_dir(spark, "product_reports", tables_dir), shared)


def user_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat-visitor histogram, new-to-repeat pairs and time to the second session (4 tables)."""
    return write_reports(spark, tables_dir, USERS, job_dir(spark, "user_reports", tables_dir))


SEASONALITY_REPORTS_SQL = report_counts_sql(SEASONALITY)
LANDING_PAGE_REPORTS_SQL = report_counts_sql(LANDING_PAGES)
FUNNEL_REPORTS_SQL = report_counts_sql(FUNNELS)
USER_REPORTS_SQL = report_counts_sql(USERS)
