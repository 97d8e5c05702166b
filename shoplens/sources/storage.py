"""Where jobs write their tables.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir`` (the same storage
used to cut lineage), in a sub-folder per job and input folder, unless the caller passes an explicit
output folder. On a cluster the setting must point at shared storage; only a local-mode session without
the setting falls back to a fresh private scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder so jobs can write their tables")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable output folder of ``job`` for the input folder ``tables_dir`` under the shared root."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/shoplens/{job}/{digest}"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stream_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file filter with which a file stream reads ``table``, a single file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{tables_dir}/{table}.parquet", None
    return tables_dir, f"{table}.parquet"
