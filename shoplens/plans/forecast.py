"""Daily sessions to expect from growth, weekday and season, for past days and the coming weeks."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import load_shop

#: Days to forecast after the last one with sessions.
AHEAD = 91
#: Weight of the squared coefficients against the mean loss of a session.
PENALTY = 1e-4


def calendar(sessions: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """``date``, ``day`` (from 0) and ``sessions`` of every date from the first to the last, 0 if it had none, and
    NULL for ``ahead`` dates after it."""
    counts = sessions.groupBy(F.to_date("created_at").alias("date")).agg(F.count("*").alias("n"))
    ends = counts.agg(F.min("date").alias("start"), F.max("date").alias("end")).where("start is not null")
    days = ends.select("start", "end", F.explode(F.sequence("start", F.date_add("end", ahead))).alias("date"))
    known = F.when(F.col("date") <= F.col("end"), F.coalesce("n", F.lit(0)))
    return days.join(counts, "date", "left").select("date", F.date_diff("date", "start").alias("day"), known.cast("long").alias("sessions"))


def features() -> dict[str, Column]:
    """What a day's sessions depend on, by name."""
    weekdays = {f"weekday {i}": F.weekday("date") == i for i in range(7)}
    months = {f"month {i}": F.month("date") == i for i in range(1, 13)}
    return {"trend": F.col("day") / 365, **{name: is_it.cast("double") for name, is_it in (weekdays | months).items()}}


def expected(days: DataFrame) -> DataFrame:
    """``days`` with ``expected_sessions``, from a Poisson model of the past days with a penalty on its coefficients.

    The table has one row per day, so fitting takes as long for any number of sessions. A feature that is the same on all
    past days, such as a month that has not come yet, has no effect at the minimum and is left out.
    """
    past = days.where("sessions is not null")
    spread = past.agg(F.count("*").alias("days"), F.sum("sessions").alias("total"), *((F.max(c) - F.min(c)).alias(name) for name, c in features().items())).first()
    if not spread.days:
        return days.withColumn("expected_sessions", F.lit(None).cast("double"))
    used = [c for name, c in features().items() if spread[name]]
    if not used:
        return days.withColumn("expected_sessions", F.lit(spread.total / spread.days))
    # The library halves the penalty.
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="sessions", regParam=2 * PENALTY, maxIter=100, tol=1e-10)
    fit = model.fit(past.select("sessions", array_to_vector(F.array(*used)).alias("features")))
    score = sum((c * float(b) for c, b in zip(used, fit.coefficients)), F.lit(fit.intercept))
    return days.withColumn("expected_sessions", F.exp(score))


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every past day beside what growth, weekday and month let expect, and a forecast for 13 weeks."""
    return expected(calendar(load_shop(spark, tables_dir).sessions)).select("date", "sessions", "expected_sessions")
