"""Draw the documents that look most like a target text collection, with chance in proportion to likeness.

A text's features are its runs of one or more words, counted in a fixed number of hashed buckets. A bucket's gain is
the logarithm of how much more frequent it is in the target than in the corpus, and a document's weight the mean gain of
its features. Weight plus Gumbel noise, highest first, is a weighted draw without replacement. The noise derives from
the document's id and a seed, so reruns agree.

The draw needs exact ranks, by parallel sorting with regular sampling: each task writes its documents as a sorted run,
rows at regular places of the runs give the splitters, segments between splitters are exchanged and merged, and the
counts of the segments before give each its first rank. Only segments within the draw are exchanged. Splitters hold
the score and the id, so equal scores don't crowd one segment.

Null and empty texts have no features and weight 0. Texts with too few words are never drawn. Repeated rows take ranks
of their own. An absent id counts as an empty one in the noise and comes last among equal scores.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import documents, staged
from shoplens.llm.words import bounded, split_words, sums, translated

BUCKETS = 10_000
#: Longest run of words that is a feature, fewest words of a drawn text, and percent of those texts that are drawn.
LONGEST_RUN, MIN_WORDS, PERCENT, SEED = 1, 20, 10, 2024

#: One of so many sorted rows is a sample, and so many samples span a segment. The stride grows once there would be more
#: than ``MOST_SAMPLES``, which bounds what the driver holds.
STRIDE, PER_SEGMENT, MOST_SAMPLES = 4096, 16, 1 << 18

_LAST_ID = np.iinfo(np.int64).max
#: Letters, lower-cased, and digits stay; bytes of other scripts too. All else separates words.
_WORDS = np.arange(256, dtype=np.uint8)
_WORDS[65:91] += 32
_WORDS[[b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)]] = 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()
_FLIP, _BYTE, _EIGHT = np.uint32(0xFFFFFFFF), np.uint32(0xFF), np.uint32(8)


def crc32_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums_before: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte slice, carried on from ``sums_before``."""
    crc = sums_before ^ _FLIP
    live, at, stop = np.arange(len(starts)), starts, ends
    for _ in range(64):
        more = at < stop
        live, at, stop = live[more], at[more], stop[more]
        if not len(live):
            break
        crc[live] = _CRC[(crc[live] ^ data[at]) & _BYTE] ^ (crc[live] >> _EIGHT)
        at = at + 1
    crc ^= _FLIP
    for i, a, b in zip(live, at, stop):  # what is left of very long words
        crc[i] = zlib.crc32(data[a:b].tobytes(), int(crc[i]))
    return crc


def features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, owners, words)``: the bucket and text of each feature, and the number of words by text."""
    t = split_words(translated(texts, _WORDS))
    owner, buckets, owners = t.owner(), [], []
    first = np.arange(len(t.starts))
    crc = np.zeros(len(first), np.uint32)
    for n in range(longest):
        if n:  # runs that go on by a space and the next word
            go_on = t.inside(n + 1)[first]
            first, crc = first[go_on], crc[go_on]
            crc = crc32_slices(np.array([32], np.uint8), np.zeros_like(first), np.ones_like(first), crc)
        crc = crc32_slices(t.data, t.starts[first + n], t.ends[first + n], crc)
        buckets.append(crc % np.uint32(BUCKETS))
        owners.append(owner[first])
    return np.concatenate(buckets), np.concatenate(owners), t.counts


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket. Every task sends one row a bucket."""

    def count(batches):
        found = np.zeros(BUCKETS, np.int64)
        for batch in bounded(batches, "text"):
            found += np.bincount(features(batch.column("text"), longest)[0], minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the corpus, floored."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())])


def noise(seed: int, doc_id) -> int:
    """Gumbel noise in thousandths, floored; the same for the same seed and id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` of each document, and whether it is ``long_enough`` to be drawn."""
    names = ["doc_id", "n_features", "weight", "score", "long_enough"]

    def score(batches):
        for batch in bounded(batches, "text"):
            buckets, owners, words = features(batch.column("text"), longest)
            n = np.bincount(owners, minlength=len(words))
            order = np.argsort(owners, kind="stable") if longest > 1 else slice(None)
            total = sums(gain[buckets[order]], np.append(0, np.cumsum(n)))
            weight = total // np.maximum(n, 1)
            ids = batch.column("doc_id")
            total = weight + np.array([noise(seed, i) for i in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), pa.array(weight), pa.array(total), pa.array(words >= min_words)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, "doc_id long, n_features long, weight long, score long, long_enough boolean")


def segment_of(splitters: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """How many splitters (rows of negated score and id, sorted) come before each row."""
    low, high = (np.searchsorted(splitters[:, 0], -score, side) for side in ("left", "right"))
    while (low < high).any():  # rows whose score equals a splitter's go by id
        middle = np.minimum((low + high) // 2, len(splitters) - 1)
        after = (low < high) & (splitters[middle, 1] < doc_id)
        low, high = np.where(after, middle + 1, low), np.where(after | (low >= high), high, middle)
    return low


def ranked(scores: DataFrame, percent: int = PERCENT, stride: int = STRIDE) -> DataFrame:
    """``scores`` with the ``rank`` (1, 2, ...) of those drawn: the highest ``percent`` of the texts long enough."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    runs = staged(scores.sortWithinPartitions(F.desc("long_enough"), *order), "importance-runs")
    total = runs.where("long_enough").count()
    drawn = percent * total // 100
    stride = max(stride, -(-total // MOST_SAMPLES))

    place = F.col("_metadata.row_index") + F.pmod(F.xxhash64("_metadata.file_path"), F.lit(stride))
    regular = runs.where(F.col("long_enough") & (place % stride == 0))
    samples = regular.select(-F.col("score"), F.coalesce("doc_id", F.lit(int(_LAST_ID)))).collect()  # about MOST_SAMPLES at most
    splitters = np.array(sorted(map(tuple, samples))[PER_SEGMENT - 1 :: PER_SEGMENT], np.int64).reshape(-1, 2)

    def place_rows(before):
        def work(batches):
            for batch in batches:
                score, ids = batch.column("score").to_numpy(), batch.column("doc_id").fill_null(int(_LAST_ID)).to_numpy()
                segment = segment_of(splitters, score, ids)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment), pa.array(before[segment])], [*batch.schema.names, "segment", "before"])

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
        return runs.where("long_enough").mapInArrow(work, f"{kinds}, segment long, before long")

    counts = np.zeros(len(splitters) + 1, np.int64)
    for segment, n in place_rows(counts).groupBy("segment").count().collect():  # one row a segment
        counts[segment] = n
    placed = place_rows(np.cumsum(counts) - counts)
    inside = F.col("before") < drawn
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    first = placed.where(inside).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(~inside).unionByName(runs.where("not long_enough"), allowMissingColumns=True).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).select(*scores.columns, "rank")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Scores of ``docs`` and the ranks of those drawn for their likeness to ``target`` (both have a ``text``)."""
    gain = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    return ranked(scored(docs, gain, longest, min_words, seed), percent)


def importance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like the benchmark texts, with every document's weight and score."""
    found = resampled(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
