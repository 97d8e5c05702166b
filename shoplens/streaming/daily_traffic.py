"""Streaming daily traffic kept current as sessions and orders arrive, late ones included.

Sessions and orders arrive as two file streams that are unioned into one query. Each micro-batch is
applied with ``foreachBatch``:

1. new sessions are appended to a keyed session table partitioned by the month of the session; the
   replay guard (an anti-join on the session id) reads only the batch's months, since a redelivered
   session falls in the same month;
2. new orders are appended to a keyed order table partitioned by the month of *their session*, or under
   ``pending`` while that session has not arrived; the guard reads only those months and ``pending``;
3. the months touched by the batch (its sessions' months and its orders' session months) are recomputed
   from those month partitions of both tables plus the pending orders, and replace only those month
   partitions of the daily table (dynamic partition overwrite).

So a batch reads the months it touches, never the whole history. An order that arrives before its
session waits under ``pending`` and is counted once the session arrives (that recompute covers the
session's month); an order whose session never arrives is never counted. Replaying any batch
recomputes the same months from the same stored rows, so the daily table is exactly-once without a
streaming aggregation state. Orders whose sessions arrive later stay under ``pending``; that partition
holds only such orders, so it stays small as long as sessions are delivered no later than their orders
in the common case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_SESSIONS
from shoplens.sources.storage import job_dir, stream_source, table_exists

MONTH = "month"


def _month(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


PENDING = "pending"


def _in_months(months: list) -> F.Column:
    """Membership in ``months``; a NULL month (a session without a time) matches NULL."""
    known = [m for m in months if m is not None]
    cond = F.col(MONTH).isin(known) if known else F.lit(False)
    return cond | F.col(MONTH).isNull() if None in months else cond


def _months_of(rows: DataFrame) -> list:
    """Distinct months of ``rows``: at most one per calendar month, so safe to bring to the driver."""
    return [r[0] for r in rows.select(MONTH).distinct().collect()]


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, months: list) -> None:
    """Append ``rows`` whose ``key`` is not yet stored in the given month partitions of ``path``."""
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).where(_in_months(months)).select(key), key, "left_anti")
    rows.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(path)


def _overwrite_partitions(spark: SparkSession, df: DataFrame, path: str) -> None:
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(path)
    finally:
        spark.conf.set(key, previous)


def daily_rows(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per session date: sessions, distinct orders of those sessions and their revenue (NULL if none)."""
    joined = sessions.join(orders.select("website_session_id", "order_id", "price_usd"), "website_session_id", "left")
    return joined.groupBy(MONTH, F.to_date("created_at").alias("date")).agg(
        F.count_distinct("website_session_id").alias("sessions"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
    )


class DailyTrafficBatch:
    """The ``foreachBatch`` function of the daily traffic stream, writing under ``root``."""

    def __init__(self, root: str):
        self.sessions_path = f"{root}/sessions"
        self.orders_path = f"{root}/orders"
        self.daily_path = f"{root}/daily"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            sessions = (
                batch.where(F.col("kind") == "session")
                .select("website_session_id", "created_at")
                .dropDuplicates(["website_session_id"])
                .withColumn(MONTH, _month("created_at"))
            )
            session_months = _months_of(sessions)
            if session_months:
                _append_new(spark, sessions, self.sessions_path, "website_session_id", session_months)
            if table_exists(spark, self.sessions_path):
                stored_sessions = spark.read.parquet(self.sessions_path).select("website_session_id", MONTH)
            else:  # every order waits under PENDING until its session arrives
                stored_sessions = sessions.select("website_session_id", MONTH)
            arrived = (
                batch.where(F.col("kind") == "order")
                .select("order_id", "website_session_id", "price_usd")
                .dropDuplicates(["order_id"])
            )
            # An inner join lets the batch's few orders be the broadcast side while the stored session ids
            # stream past them; a left join would keep the orders as the preserved side and shuffle every
            # stored id instead. Orders left unmatched wait under PENDING.
            matched = arrived.join(stored_sessions, "website_session_id")
            waiting = arrived.join(matched.select("order_id"), "order_id", "left_anti").withColumn(MONTH, F.lit(PENDING))
            orders = matched.unionByName(waiting).persist()
            try:
                order_months = _months_of(orders)
                if order_months:
                    _append_new(spark, orders, self.orders_path, "order_id", [*order_months, PENDING])
            finally:
                orders.unpersist()
            months = list(dict.fromkeys(m for m in [*session_months, *order_months] if m != PENDING))
            if not months:
                return
            scope = spark.read.parquet(self.sessions_path).where(_in_months(months))
            if table_exists(spark, self.orders_path):
                stored_orders = spark.read.parquet(self.orders_path).where(_in_months([*months, PENDING]))
            else:
                stored_orders = spark.createDataFrame([], "website_session_id bigint, order_id bigint, price_usd decimal(12,2)")
            _overwrite_partitions(spark, daily_rows(scope, stored_orders), self.daily_path)
        finally:
            batch.unpersist()


def _events(spark: SparkSession, sessions_dir: str, orders_dir: str, sessions_glob=None, orders_glob=None, max_files=None):
    def reader(schema, glob):
        r = spark.readStream.schema(schema)
        if glob:
            r = r.option("pathGlobFilter", glob)
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r

    sessions = reader(WEBSITE_SESSIONS, sessions_glob).parquet(sessions_dir).select(
        F.lit("session").alias("kind"),
        "website_session_id",
        "created_at",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("decimal(12,2)").alias("price_usd"),
    )
    orders = reader(SHOP_ORDERS, orders_glob).parquet(orders_dir).select(
        F.lit("order").alias("kind"),
        "website_session_id",
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "order_id",
        "price_usd",
    )
    return sessions.unionByName(orders)


def run_daily_traffic(
    spark: SparkSession,
    sessions_dir: str,
    orders_dir: str,
    root: str,
    sessions_glob: str | None = None,
    orders_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every session and order file available into the daily table under ``root`` and stop."""
    events = _events(spark, sessions_dir, orders_dir, sessions_glob, orders_glob, max_files_per_trigger)
    query = (
        events.writeStream.foreachBatch(DailyTrafficBatch(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/daily").select("date", "sessions", "orders", "revenue")


def stream_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's session and order files into the live daily table; return the table."""
    root = job_dir(spark, "stream_daily_traffic", tables_dir)
    sessions_dir, sessions_glob = stream_source(spark, tables_dir, "website_sessions")
    orders_dir, orders_glob = stream_source(spark, tables_dir, "shop_orders")
    run_daily_traffic(spark, sessions_dir, orders_dir, root, sessions_glob, orders_glob)
    return read_daily(spark, root)


STREAM_DAILY_TRAFFIC_SQL = """
WITH o AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders)
SELECT CAST(s.created_at AS DATE) AS date, COUNT(DISTINCT s.website_session_id) AS sessions,
  COUNT(DISTINCT o.order_id) AS orders, SUM(o.price_usd) AS revenue
FROM website_sessions s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1
"""
