"""Streaming list of abandoned carts: visits that reached the cart and haven't bought, kept current as hits arrive.

What matters of a visit is a small state: when it first hit the cart, its furthest step, and whether it bought. Two
states of a visit merge by the earliest time, the furthest step and "bought in either", so hits may arrive late, in any
order and more than once. Each micro-batch writes the states of its own hits to a folder named after the batch. A batch
that runs again after a stop replaces its folder, and what others wrote is never touched.

The list merges all folders. Every ``MERGE_EVERY`` batches the merged states are written as one table, from which later
reads start. A visit that bought keeps its state, so no late hit brings it back; visits that never came near the cart
have none. Folders before the last merged table are no longer read, and may be expired.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.pages import SESSION, URL
from shoplens.sources.schemas import WEBSITE_PAGEVIEWS
from shoplens.sources.storage import job_dir, stream_source
from shoplens.sources.tables import normalise

#: Pages on the way from the cart to the order, by step. The last step ends the wait.
STEPS = {"/cart": 1, "/shipping": 2, "/billing": 3, "/billing-2": 3, "/thank-you-for-your-order": 4}
STEP_NAMES = ("cart", "shipping", "billing")
BOUGHT = 4
#: New files that one batch reads at most, and batches between two merged tables.
FILES_A_BATCH, MERGE_EVERY = 1000, 50
STATE = f"{SESSION} long, first_cart_at timestamp_ntz, in_cart boolean, step int"


def states_of(hits: DataFrame) -> DataFrame:
    """State of each visit that the (normalised) ``hits`` touch."""
    step = F.col("step")
    steps = hits.select(SESSION, "created_at", F.expr(" ".join(["CASE", URL, *(f"WHEN '{url}' THEN {n}" for url, n in STEPS.items()), "END"])).alias("step"))
    on_cart = F.coalesce(step == STEPS["/cart"], F.lit(False))
    return steps.where(step.isNotNull()).select(SESSION, F.when(on_cart, F.col("created_at")).alias("first_cart_at"), on_cart.alias("in_cart"), "step").transform(merged)


def merged(states: DataFrame) -> DataFrame:
    """One state per visit."""
    return states.groupBy(SESSION).agg(F.min("first_cart_at").alias("first_cart_at"), F.bool_or("in_cart").alias("in_cart"), F.max("step").alias("step"))


def _folders(spark: SparkSession, root: str, kind: str) -> dict[int, str]:
    """Complete tables of one kind under ``root`` by the number of their batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{kind}=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    paths = [f.getPath().getParent().toString() for f in found]
    return {int(re.search(r"=(\d+)$", p)[1]): p for p in paths}


def read_states(spark: SparkSession, root: str, upto: float = float("inf")) -> DataFrame:
    """Merged states of all batches, or of those up to and with one. A merged table of that one isn't read, so that a
    batch can run again."""
    start = max((n for n in _folders(spark, root, "merged") if n < upto), default=-1)
    paths = [p for n, p in _folders(spark, root, "batch").items() if start < n <= upto]
    paths += [f"{root}/merged={start}"] if start >= 0 else []
    return merged(spark.read.schema(STATE).parquet(*paths)) if paths else spark.createDataFrame([], STATE)


def read_open_carts(spark: SparkSession, root: str) -> DataFrame:
    """The list as of the last complete batch."""
    name = F.element_at(F.array(*map(F.lit, STEP_NAMES)), F.col("step")).alias("last_step")
    return read_states(spark, root).where(F.col("in_cart") & (F.col("step") < BOUGHT)).select(SESSION, "first_cart_at", name)


def run_open_carts(spark: SparkSession, source_dir: str, root: str, file_glob: str | None = None, files_a_batch: int = FILES_A_BATCH, merge_every: int = MERGE_EVERY) -> None:
    """Process every hit file that has arrived in ``source_dir`` and stop. A later run goes on where this one ended."""

    def apply(batch: DataFrame, number: int) -> None:
        states_of(normalise("website_pageviews", batch)).write.mode("overwrite").parquet(f"{root}/batch={number}")
        if number % merge_every == merge_every - 1:
            read_states(batch.sparkSession, root, number).write.mode("overwrite").parquet(f"{root}/merged={number}")

    reader = spark.readStream.schema(WEBSITE_PAGEVIEWS).option("maxFilesPerTrigger", files_a_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir).writeStream.foreachBatch(apply)
    stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def stream_open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's page hits into the list of open carts of the shared job folder, and return it."""
    root = job_dir(spark, "stream_open_carts", tables_dir)
    source, file_glob = stream_source(spark, tables_dir, "website_pageviews")
    run_open_carts(spark, source, root, file_glob)
    return read_open_carts(spark, root)


STREAM_OPEN_CARTS_SQL = """
WITH p AS (SELECT website_session_id, created_at, lower(trim(pageview_url)) AS url FROM website_pageviews)
SELECT website_session_id, MIN(created_at) FILTER (url = '/cart') AS first_cart_at,
  CASE WHEN bool_or(url IN ('/billing', '/billing-2')) THEN 'billing' WHEN bool_or(url = '/shipping') THEN 'shipping' ELSE 'cart' END AS last_step
FROM p GROUP BY 1 HAVING bool_or(url = '/cart') AND NOT bool_or(url = '/thank-you-for-your-order')
"""
