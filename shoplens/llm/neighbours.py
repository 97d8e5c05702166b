"""Approximate nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order. Each block of the index keeps an inverted file per
pivot, which lists the vectors that have the pivot near and at which place. A query walks the files of its own
near pivots, which gives the footrule distance between the two orders, and the vectors with the smallest
distance are ranked by their exact inner product with the query.

Equal vectors are searched once: a class keeps the smallest ids, as many as an answer can hold, so no copy that
could be in an answer is missed. Vectors of unequal length get one more coordinate that makes them equal, so
that near pivots stand for large inner products. Vectors that are null, zero, of another dimension than most,
or that hold a null or non-finite component take no part, and neither do rows without an id. Repeated rows count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged

#: Pivots, and how many of them represent a vector. A query reads NEAR * NEAR / PIVOTS entries for each vector.
PIVOTS, NEAR = 512, 64
#: Share of a block that is ranked exactly, and the least number of vectors.
RERANKED, LEAST = 0.1, 400
#: Vectors in a block of the index, and queries that visit it at once.
BLOCK, QUERIES = 8192, 4096


def _classes(rows: DataFrame, keep: int) -> DataFrame:
    """Distinct vectors with the ``keep`` smallest ids of each."""
    # A rank under a bound is cut in every task before rows are exchanged. Repeated rows share theirs.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return rows.withColumn("place", place).where(F.col("place") <= keep).groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    v = F.col(column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & v.isNotNull()).where(finite & F.exists(v, lambda x: x != 0))
    return rows.select(F.col(id_column).alias("id"), F.transform(v, lambda x: x.cast("double")).alias("vector"))


def near_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each row's nearest pivots, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :NEAR]


def search(block: np.ndarray, queries: np.ndarray, pivots: np.ndarray, longest: float, k: int):
    """``(query, row, score)`` arrays: the ``k`` best rows of ``block`` found for each query."""
    lifted = np.column_stack([block, np.sqrt(np.maximum(longest**2 - (block**2).sum(1), 0))])
    orders = near_pivots(lifted, pivots)
    near = orders.shape[1]
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    rows, at = by_pivot // near, (by_pivot % near).astype(np.int32)

    ranked = min(len(block), max(LEAST, int(len(block) * RERANKED)))
    found = []
    for i, order in enumerate(near_pivots(np.column_stack([queries, np.zeros(len(queries))]), pivots)):
        distance = np.full(len(block), near * near, np.int32)
        for place, pivot in enumerate(order):
            own = slice(starts[pivot], starts[pivot + 1])
            distance[rows[own]] -= near - np.abs(at[own] - place)
        best = np.argpartition(distance, ranked - 1)[:ranked]
        scores = (block[best] * queries[i]).sum(1)
        top = np.argsort(-scores, kind="stable")[:k]
        # Rows that tie with the last one may hold smaller ids.
        top = np.flatnonzero(scores >= scores[top[-1]])
        found.append((np.full(len(top), i), best[top], scores[top]))
    return [np.concatenate(c) for c in zip(*found)]


def nearest(vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to every row for which ``is_query`` holds, itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    """
    rows = usable(vectors, id_column, column)
    usual = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not usual:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = usual.width
    rows = rows.where(F.size("vector") == width)
    classes = staged(_classes(rows, k + 1).withColumn("class", F.xxhash64("vector")), "vector-classes")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sample = classes.orderBy("class").limit(PIVOTS).select("vector").collect()
    count, longest = classes.agg(F.count("*"), F.max(length)).first()
    pivots = np.array([r.vector for r in sample])
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(1), 0))])

    asked = rows.where(is_query(F.col("id"))).select(F.col("id").alias("query_id"), "vector").distinct()
    asked = staged(asked, "vector-queries")
    distinct = asked.select("vector").distinct()
    blocks, groups = count // BLOCK + 1, asked.count() // QUERIES + 1
    part = lambda n: F.pmod(F.xxhash64(F.lit("part"), "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = classes.select(part(blocks).alias("block"), every(groups).alias("group"), "vector", "ids")
    queries = distinct.select(every(blocks).alias("block"), part(groups).alias("group"), "vector")

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(len(t), width)
        if not len(left) or not len(right):
            return pa.table({"vector": pa.array([], pa.list_(pa.float64())), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        query, row, score = search(matrix(left), matrix(right), pivots, longest, k + 1)
        return pa.table({"vector": right.column("vector").take(pa.array(query)), "ids": left.column("ids").take(pa.array(row)), "score": score})

    pairs = index.groupBy("block", "group").cogroup(queries.groupBy("block", "group"))
    found = staged(pairs.applyInArrow(visit, "vector array<double>, ids array<long>, score double"), "vector-found")
    answers = asked.join(found, "vector").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), lambda i: i % 20 == 0)
