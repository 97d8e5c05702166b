"""Longest-processing-time sharding: shards of nearly equal bytes that keep copies of a text together.

Documents with equal texts form a group. Groups go, largest first, to the shard that holds least so far.
The heap that decides this sees a bounded list: every group over a thousandth of a shard's fair share (there
can be at most 1000 a shard), and the many smaller groups gathered by hash into cells. A group larger than a
fair share fills one shard beyond it, as it must stay together.

Null texts count as empty and stay together with empty ones. Repeated rows each get a slot of their own.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.numbering import numbered
from shoplens.llm.staging import documents, staged

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Groups over 1 / GRAIN of a shard's share are placed one by one; smaller ones share cells.
GRAIN = 1000
CELLS = 256
SLOT_ROWS = 20_000


def place(sizes: list[tuple], shards: int) -> list[int]:
    """Shard of each ``(size, key)``: the largest first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i][0], sizes[i][1])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[i][0], shard))
        chosen[i] = shard
    return chosen


def sharded(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` of each document."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("k1"),
            F.xxhash64(F.lit("group"), text).alias("k2"),
        ),
        "shard-rows",
    )
    groups = rows.groupBy("k1", "k2").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    groups = staged(groups, "shard-groups")
    totals = groups.agg(F.sum("bytes"), F.sum("n")).first()
    total, count = totals[0] or 0, totals[1] or 0

    large = F.col("bytes") * (shards * GRAIN) > total
    cell = F.pmod(F.xxhash64("k1", "k2"), F.lit(shards * CELLS))
    alone = [(r.bytes, (r.k1, r.k2)) for r in groups.where(large).collect()]  # at most shards * GRAIN
    cells = [(r.bytes, (r.cell,)) for r in groups.where(~large).groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes")).collect()]
    chosen = place(alone + cells, shards)
    of_group = spark.createDataFrame([(*key, s) for (_, key), s in zip(alone, chosen)], "k1 long, k2 long, own_shard int")
    of_cell = spark.createDataFrame([(*key, s) for (_, key), s in zip(cells, chosen[len(alone) :])], "cell long, cell_shard int")

    dealt = (
        rows.withColumn("cell", cell)
        .join(F.broadcast(of_group), ["k1", "k2"], "left")
        .join(F.broadcast(of_cell), "cell", "left")
        .withColumn("shard", F.coalesce("own_shard", "cell_shard"))
        .select("doc_id", "size", "text_crc32", "shard", "k1")
    )
    return numbered(dealt, "shard", ["doc_id", "k1"], "slot", count // (shards * SLOT_ROWS) + 1).drop("k1")


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharded(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
