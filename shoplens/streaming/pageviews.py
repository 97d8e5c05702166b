"""Streaming ingest of page hits into a clean, duplicate-free table.

The file source reads new files in arrival order; URLs are normalised; a streaming ``dropDuplicates`` on
the hit id keeps every id in the state store, so a redelivered hit is dropped however late its copy
arrives (no watermark may evict ids here). The Parquet file sink commits each micro-batch once through
its metadata log, and the checkpoint holds source offsets and dedup state, so a stop and restart at any
point neither loses nor repeats rows. The state store uses RocksDB so the id set can outgrow memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import WEBSITE_PAGEVIEWS
from shoplens.sources.storage import job_dir, stream_source
from shoplens.sources.tables import normalise

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query first starts on its checkpoint)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_pageview_dedup(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every hit file available in ``source_dir`` into ``target`` and stop (restartable)."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(WEBSITE_PAGEVIEWS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = normalise("website_pageviews", reader.parquet(source_dir)).dropDuplicates(["website_pageview_id"])
    query = (
        hits.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_pageviews_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the folder's page-hit file into the clean hit table of the shared job folder; return the table."""
    root = job_dir(spark, "stream_pageviews_dedup", tables_dir)
    target = f"{root}/website_pageviews"
    source, file_glob = stream_source(spark, tables_dir, "website_pageviews")
    run_pageview_dedup(spark, source, target, f"{root}/_checkpoint", file_glob=file_glob)
    return spark.read.schema(WEBSITE_PAGEVIEWS).parquet(target)


STREAM_PAGEVIEWS_DEDUP_SQL = """
SELECT DISTINCT website_pageview_id, created_at, website_session_id, lower(trim(pageview_url)) AS pageview_url
FROM website_pageviews
"""
