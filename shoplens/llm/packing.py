"""Pack tokenised documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut into full pieces; only its first piece may be shorter. Which lengths
share a sequence depends only on how many pieces of each length there are, at most as many numbers as a
sequence has tokens. The plan is made on those: the longest pieces are filled up exactly by a single length,
a sum of two or a sum of three that is still available, as many times as the counts allow; what can't be
filled exactly is placed by best fit. Each piece then finds its place by its number among equal lengths. The
task that writes a piece numbers it, and moves on by the pieces of earlier tasks, so token ids are not sorted.

Null texts are empty, and an empty text is its end token alone. Repeated rows are pieces of their own.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.staging import documents, staged
from shoplens.llm.words import bounded

SEQUENCE = 1024
END_ID = 2

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def encoder(path: str):
    """The byte-level BPE vocabulary in the rank file ``path``."""
    import tiktoken  # loaded where texts are encoded

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _cut(ranks: str | None, length: int):
    """Task that turns texts into the pieces of ``tokenized``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches):
        encode = encoder(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_to_numpy
        for batch in bounded(batches, "text"):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode((text or b"").decode("utf-8", "replace"), allowed_special="all"), END_ID).astype("<u4")
                first = len(ids) % length or length
                starts = [0, *range(first, len(ids), length)]
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    data = ids[a:b].tobytes()
                    rows.append((doc, i, a, b - a, zlib.crc32(data), data))
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return cut


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"))


def tokenized(docs: DataFrame, ranks: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Pieces of ``docs``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and the ``ids``
    themselves (little-endian 32-bit).

    ``ranks`` is the vocabulary's rank file on every executor; default: the one in ``TOKENIZER_DIR``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _texts(docs).mapInArrow(_cut(ranks, length), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def fillers(gap: int, left: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Available lengths that sum exactly to ``gap``: one, else two, else three; larger ones first."""
    if left[gap]:
        yield (gap,)
    small = np.flatnonzero(left[:gap])[::-1]
    yield from ((int(a), int(gap - a)) for a in small[left[gap - small] > 0] if 2 * a >= gap)
    for a in small:
        rest = gap - int(a)
        if 3 * a < gap:
            return
        second = small[(small <= a) & (small < rest) & (2 * small >= rest)]
        yield from ((int(a), int(b), rest - int(b)) for b in second[left[rest - second] > 0])


def plan(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: which piece lengths share a sequence, and in how many sequences."""
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    made = [((length,), int(left[length]))]
    left[length] = 0
    rest: dict[int, int] = {}
    for size in range(length - 1, 0, -1):
        while left[size]:
            for fill in fillers(length - size, left):
                group = (size, *fill)
                times = min(int(left[s]) // group.count(s) for s in group)
                if times:
                    np.subtract.at(left, list(group), times)
                    made.append((group, times))
                    break
            else:
                rest[size], left[size] = int(left[size]), 0
    open_groups: list[tuple[int, tuple[int, ...], int]] = []  # gap, lengths, times
    for size, n in rest.items():  # longest first
        while n:
            fits = [g for g in open_groups if g[0] >= size]
            if fits:
                best = min(fits)
                open_groups.remove(best)
                gap, group, times = best
                used = min(n, times)
                open_groups.append((gap - size, (*group, size), used))
                if times > used:
                    open_groups.append((gap, group, times - used))
            else:
                each = min(n, length // size)
                used = each * (n // each)
                open_groups.append((length - each * size, (size,) * each, n // each))
            n -= used
    return [(group, times) for group, times in made + [(g, t) for _, g, t in open_groups] if times]


def places(made: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Columns length, first number, first sequence and offset of each run of equal pieces, in order."""
    used: dict[int, int] = {}
    runs, sequence = [], 0
    for group, times in made:
        offset = 0
        for size in group:
            runs.append((size, used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


def _numbered(rows: DataFrame, pieces: T.StructType, length: int, made: Callable = iter) -> DataFrame:
    """Pieces, written, with the ``_task`` that wrote each and its ``_nth`` place among equal lengths there.

    ``made`` turns batches of ``rows`` into batches of ``pieces``.
    """
    names = [*pieces.names, "_task", "_nth"]

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in made(batches):
            sizes = batch.column("length").to_numpy()
            order = np.argsort(sizes, kind="stable")
            ranked, nth = sizes[order], np.empty(len(sizes), np.int64)
            nth[order] = seen[ranked] + np.arange(len(sizes)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(sizes, minlength=length + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), task)), pa.array(nth)], names)

    schema = T.StructType([*pieces.fields, *(T.StructField(c, T.LongType()) for c in names[-2:])])
    return staged(rows.mapInArrow(number, schema), "pack-pieces")


def packed(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``start``, ``length`` and others) with ``sequence_id`` and ``offset``."""
    return _placed(_numbered(pieces, pieces.schema, length), pieces.schema, length)


def packed_texts(docs: DataFrame, ranks: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """The rows of ``packed(tokenized(docs))``. The Python process that makes the pieces also numbers them: two in a
    row would each stay in the executor's memory for the jobs that follow."""
    pieces = tokenized(docs, ranks, length).schema
    return _placed(_numbered(_texts(docs), pieces, length, _cut(ranks, length)), pieces, length)


def _placed(written: DataFrame, pieces: T.StructType, length: int) -> DataFrame:
    """Numbered ``pieces`` with their places."""
    sizes = staged(written.groupBy("length", "_task").count(), "pack-sizes")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``length`` rows
    runs, firsts, sequences, offsets = places(plan(counts, length))
    keys = runs << 48 | firsts
    names = [*pieces.names, "sequence_id", "offset"]

    def place(batches):
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
            run = np.searchsorted(keys, size << 48 | number, "right") - 1
            found = [pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names[:-2]] + found, names)

    before = F.sum("count").over(Window.partitionBy("length").orderBy("_task")) - F.col("count")
    ranked = written.join(sizes.select("length", "_task", before.alias("_before")), ["length", "_task"])
    schema = T.StructType([*pieces.fields, *(T.StructField(c, T.LongType()) for c in names[-2:])])
    return ranked.select(*pieces.names, (F.col("_before") + F.col("_nth")).alias("_number")).mapInArrow(place, schema)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document, and the checksum of the ids placed there."""
    rows = packed_texts(documents(spark, tables_dir))
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
