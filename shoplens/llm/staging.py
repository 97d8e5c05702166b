"""Intermediate tables in the cluster's shared folder.

A staged table is written once and read by every later step, so a lost executor costs only a reread, and a
task that runs twice still leaves one committed file. Each call writes a folder of its own under
``<spark.checkpoint.dir>/shoplens/llm``; expire old ones there as for any checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.storage import shared_root


def staging_path(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/shoplens/llm/{name}-{uuid.uuid4().hex}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and return the written table."""
    path = staging_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")
