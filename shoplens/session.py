"""SparkSession settings suited to the shop reports.

Adaptive execution re-plans joins and shuffle sizes from runtime statistics: it turns a join into a
broadcast only when the measured side is below ``autoBroadcastJoinThreshold``, coalesces small shuffle
partitions, and splits a skewed shuffle partition (one busy visit or visitor) into several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, total_cores: int, shuffle_share: float = 0.25, partition_mb: int = 256) -> dict:
    """Shuffle and scan sizing for reports over ``input_bytes`` of stored Parquet on ``total_cores`` cores.

    The widest shuffles move the projected hit log (visit id, hit id, URL, time), estimated as
    ``shuffle_share`` of the stored input. Shuffle partitions are set so that each holds about
    ``partition_mb`` before adaptive execution coalesces small ones (it can merge partitions but not
    split them outside skew joins, so the starting number must be large enough for the biggest stage),
    rounded up to whole waves of the cluster's cores. Scan splits grow from 128 MB to 512 MB on large
    inputs so a 100 TB read is a few hundred thousand tasks, not a million.
    """
    shuffle_bytes = input_bytes * shuffle_share
    waves = max(2, math.ceil(shuffle_bytes / (partition_mb * MB) / total_cores))
    split_mb = 512 if input_bytes >= (1 << 40) else 128
    return {
        "spark.sql.shuffle.partitions": str(waves * total_cores),
        "spark.sql.files.maxPartitionBytes": f"{split_mb}MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb // 2}MB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{partition_mb}MB",
    }


def build_session(app_name: str = "shoplens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF`` plus ``conf`` overrides (for example
    ``scale_conf(...)`` for the cluster and data size at hand)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Stored size of everything under ``path`` (a file-system metadata call, no Spark job)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def fit_to_input(spark: SparkSession, tables_dir: str) -> dict:
    """Apply ``scale_conf`` for the size of ``tables_dir`` and the session's cores; returns the settings."""
    conf = scale_conf(folder_bytes(spark, tables_dir), spark.sparkContext.defaultParallelism)
    for key, value in conf.items():
        spark.conf.set(key, value)
    return conf
