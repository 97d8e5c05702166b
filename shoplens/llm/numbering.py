"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(frame: DataFrame, group: str, order: list[str], out: str, cells: int) -> DataFrame:
    """``frame`` with a column ``out`` that counts 0, 1, 2, ... within each value of ``group``.

    Each group is cut into ``cells`` by a hash of the ``order`` columns; rows are ranked inside their cell
    and moved on by the rows of the cells before it, so no task sorts a whole group. ``group`` is not null.
    """
    frame = frame.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    sizes = frame.groupBy(group, "_cell").count()
    before = F.sum("count").over(Window.partitionBy(group).orderBy("_cell")) - F.col("count")
    offsets = sizes.select(group, "_cell", before.alias("_before"))
    ranked = frame.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1)
    return ranked.join(offsets, [group, "_cell"]).withColumn(out, F.col("_before") + F.col("_rank")).drop("_cell", "_before", "_rank")
