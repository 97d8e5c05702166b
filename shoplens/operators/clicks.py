"""The hit that follows each hit of a visit, for the whole log.

A monitor's visit can own a tenth of all hits, so no task may see a whole visit. Visits are cut into ranges of hit ids.
A window finds the next hit inside each range, and only the last hit of a range looks further: it is followed by the
first hit of the visit's next range. One row a range remains for that, whatever the length of the visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.pages import HIT, SESSION

#: Hit ids in a range, which bounds the hits of one visit that meet in one task.
RANGE = 1 << 16


def with_next(hits: DataFrame, columns: list[str], width: int = RANGE, kept: tuple[str, ...] = ()) -> DataFrame:
    """``hits`` (visit, hit id, ``columns`` and ``kept``), copies once, with ``next_<column>`` of the visit's next higher hit id.

    The next values are NULL for a visit's last hit, and ``is_last`` tells those from NULLs in the log. Those of ``kept``
    columns are not looked up.
    """
    placed = hits.select(SESSION, HIT, *columns, *kept, F.floor(F.col(HIT) / width).alias("range"))
    unique = placed.repartition(SESSION, "range").dropDuplicates([SESSION, "range", HIT])
    inside = Window.partitionBy(SESSION, "range").orderBy(HIT)
    whole = F.struct(*columns)
    linked = unique.withColumn("next", F.lead(whole).over(inside)).withColumn("opening", F.first(whole).over(inside))
    ends = linked.where("next is null").withColumn("next", F.lead("opening").over(Window.partitionBy(SESSION).orderBy("range")))
    every = linked.where("next is not null").unionByName(ends)
    found = [F.col("next")[c].alias(f"next_{c}") for c in columns]
    return every.select(SESSION, HIT, *columns, *kept, *found, F.isnull("next").alias("is_last"))
