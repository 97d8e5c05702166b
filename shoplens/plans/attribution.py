"""What brought the sales: channels of the visits before each order, and each traffic feature's own effect."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.channels import quarter_of_year_groups
from shoplens.functions.expressions import first_match
from shoplens.operators.facts import attach_orders
from shoplens.operators.sales import money_sum
from shoplens.plans import sqltext as q
from shoplens.sources.tables import load_shop

TOUCH = "struct(created_at, website_session_id, channel_group)"


def order_touches(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id``, ``ordered_at``, ``price_usd`` and the visits up to each order of the same visitor: ``first`` and
    ``last`` (with their ``channel_group``) and ``touches``, their number by channel.

    Visits and orders are put in one sequence by visitor, and each order reads the running counts at its place, so no
    order is paired with the visits before it. Sequences are cut at months, and a month starts from the sums of the
    visitor's earlier months: a visitor with very many visits is spread over as many tasks as it has months.
    """
    channel = first_match(quarter_of_year_groups()).alias("channel_group")
    visits = sessions.select("user_id", "created_at", "website_session_id", channel).withColumn("visit", F.expr(TOUCH))
    bought = orders.select("user_id", "created_at", "order_id", "price_usd")
    events = visits.unionByName(bought, allowMissingColumns=True).withColumn("month", F.trunc("created_at", "month"))

    labels = [*(label for label, _ in quarter_of_year_groups()), None]
    counts = {f"n{i}": F.count_if(F.col("visit").isNotNull() & F.col("channel_group").eqNullSafe(F.lit(label))) for i, label in enumerate(labels)}
    summed = {"first": F.min("visit"), "last": F.max("visit"), **counts}
    # At the order's own time a visit still counts as before it, which a range frame includes.
    so_far = Window.partitionBy("user_id", "month").orderBy("created_at").rangeBetween(Window.unboundedPreceding, 0)
    placed = events.select("user_id", "month", "order_id", F.col("created_at").alias("ordered_at"), "price_usd", *(a.over(so_far).alias(c) for c, a in summed.items()))
    months = events.groupBy("user_id", "month").agg(*(a.alias(c) for c, a in summed.items()))
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    merged = {"first": F.min("first"), "last": F.max("last"), **{c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in counts}}
    months = months.select("user_id", "month", *((a if c in counts else a.over(earlier)).alias(f"{c}_before") for c, a in merged.items()))

    found = placed.where("order_id is not null").join(months, ["user_id", "month"])
    touches = [F.struct(F.lit(label).cast("string").alias("channel_group"), (F.col(f"n{i}") + F.col(f"n{i}_before")).alias("n")) for i, label in enumerate(labels)]
    return found.select(
        "order_id",
        "ordered_at",
        "price_usd",
        F.least("first", "first_before").alias("first"),
        F.greatest("last", "last_before").alias("last"),
        F.filter(F.array(*touches), lambda t: t.n > 0).alias("touches"),
    ).where(F.size("touches") > 0)


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue credited to the channels of all visits that led to each order: to the first visit's, to the
    last visit's, and in equal parts to all. Orders without an earlier visit are left out."""
    t = load_shop(spark, tables_dir)
    touched = order_touches(t.sessions, t.orders)
    total = F.aggregate("touches", F.lit(0).cast("long"), lambda n, touch: n + touch.n).alias("total")
    shares = touched.select("*", total, F.explode("touches").alias("touch"))
    credited = lambda end: F.when(F.col(end).channel_group.eqNullSafe(F.col("touch.channel_group")), F.col("price_usd")).otherwise(0)
    return shares.groupBy(F.year("ordered_at").alias("yr"), F.month("ordered_at").alias("mo"), F.col("touch.channel_group").alias("channel_group")).agg(
        F.count("*").alias("orders"),
        money_sum(credited("first")).alias("first_touch_revenue"),
        money_sum(credited("last")).alias("last_touch_revenue"),
        F.sum(F.col("price_usd").cast("double") * F.col("touch.n") / F.col("total")).alias("linear_revenue"),
    )


CHANNEL_ATTRIBUTION_SQL = f"""
WITH {q.SESSIONS}, {q.ORDERS},
touch AS (
  SELECT o.order_id, o.created_at, o.price_usd,
    CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
      WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
      WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
      WHEN utm_campaign = 'brand' THEN 'overall_brand'
      WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in' END AS channel_group,
    row_number() OVER (PARTITION BY o.order_id ORDER BY s.created_at, s.website_session_id) AS nth,
    count(*) OVER (PARTITION BY o.order_id) AS n
  FROM o JOIN s ON s.user_id = o.user_id AND s.created_at <= o.created_at)
SELECT CAST(year(created_at) AS INTEGER) AS yr, CAST(month(created_at) AS INTEGER) AS mo, channel_group, COUNT(DISTINCT order_id) AS orders,
  COALESCE(SUM(price_usd) FILTER (nth = 1), 0) AS first_touch_revenue,
  COALESCE(SUM(price_usd) FILTER (nth = n), 0) AS last_touch_revenue,
  SUM(CAST(price_usd AS DOUBLE) / n) AS linear_revenue
FROM touch GROUP BY ALL
"""


FEATURES = ("device_type", "utm_source", "utm_campaign", "is_repeat_session")
#: Weight of the squared coefficients against the mean log-likelihood of a session.
PENALTY = 1e-4
#: Name of a missing value in the model. Names of others begin with an equals sign.
MISSING = "?"


def conversion_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each traffic feature's own effect on conversion, as odds ratios of a penalised logistic model.

    Sessions that agree in all features are one row of the model with a weight, so fitting takes as long for any number
    of sessions. Every value has an indicator, a missing one included. There is no result if no session or every
    session converted, as no model separates those.
    """
    t = load_shop(spark, tables_dir)
    sessions = attach_orders(t.sessions, t.orders)
    cells = sessions.groupBy(*FEATURES).agg(F.count("*").alias("sessions"), F.count_if(F.col("n_orders") > 0).alias("conversions")).persist()
    try:
        return _effects(spark, cells)
    finally:
        cells.unpersist()


def _effects(spark: SparkSession, cells: DataFrame) -> DataFrame:
    schema = "feature string, value string, sessions long, conversions long, odds_ratio double"
    total = cells.agg(F.sum("sessions").alias("all"), F.sum("conversions").alias("won")).first()
    if not total["all"] or total.won in (0, total["all"]):
        return spark.createDataFrame([], schema)
    named = cells.select("*", *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(MISSING)).alias(f"{c}_name") for c in FEATURES))
    indexed = StringIndexer(inputCols=[f"{c}_name" for c in FEATURES], outputCols=[f"{c}_index" for c in FEATURES]).fit(named)
    # A feature with a single value has an effect of 0 at the minimum, and no indicator.
    varied = [(c, names) for c, names in zip(FEATURES, indexed.labelsArray) if len(names) > 1]
    effects = {(c, names[0]): 0.0 for c, names in zip(FEATURES, indexed.labelsArray) if len(names) == 1}
    if varied:
        coded = indexed.transform(named)
        hot = OneHotEncoder(inputCols=[f"{c}_index" for c, _ in varied], outputCols=[f"{c}_hot" for c, _ in varied], dropLast=False)
        coded = VectorAssembler(inputCols=hot.getOutputCols(), outputCol="features").transform(hot.fit(coded).transform(coded))
        outcomes = F.array(F.struct(F.lit(1.0).alias("label"), F.col("conversions").alias("n")), F.struct(F.lit(0.0).alias("label"), (F.col("sessions") - F.col("conversions")).alias("n")))
        rows = coded.select("features", F.explode(outcomes).alias("outcome")).select("features", "outcome.label", F.col("outcome.n").cast("double").alias("n"))
        # The library halves the penalty.
        fit = LogisticRegression(weightCol="n", regParam=2 * PENALTY, standardization=False, maxIter=1000, tol=1e-12)
        found = iter(fit.fit(rows.where("n > 0")).coefficients)
        effects |= {(c, name): float(next(found)) for c, names in varied for name in names}
    odds = spark.createDataFrame([(c, name, math.exp(b)) for (c, name), b in effects.items()], "feature string, name string, odds_ratio double")
    sums = [F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions")]
    by_value = (named.groupBy(F.lit(c).alias("feature"), F.col(f"{c}_name").alias("name")).agg(*sums) for c in FEATURES)
    counts = reduce(DataFrame.unionByName, by_value).collect()  # one row a value, as many as there are coefficients
    counts = spark.createDataFrame(counts, "feature string, name string, sessions long, conversions long")
    value = F.when(F.col("name") != MISSING, F.substring("name", 2, 1 << 30)).alias("value")
    return counts.join(odds, ["feature", "name"]).select("feature", value, "sessions", "conversions", "odds_ratio")
