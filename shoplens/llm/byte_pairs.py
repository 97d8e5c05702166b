"""Encode texts with a byte-level BPE vocabulary, and decode the ids.

A text is split into words by the vocabulary's pattern. A word starts as its bytes, and the neighbours that make the
token of lowest rank are merged until no two make one. The distinct words of a few megabytes of text are folded
together, one merge of every unfinished word a round, and then put in the places of their texts. Equal words are found
by 64-bit hashes.

Null texts are empty and have no ids. Bytes that no valid text has are replaced before encoding.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.columns import free_name
from shoplens.llm.staging import documents
from shoplens.llm.words import STEP_BYTES, bounded, hash_slices, offsets_of

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Kinds of characters in the vocabulary's pattern. A word is a run of one kind, after a space or not, or one of the
#: endings after an apostrophe. Of white space before a word, the last character stands alone or is the word's space.
LETTER, DIGIT, SPACE, SIGN = range(4)
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Longer words are folded one by one.
SHORT = 48
_NONE = np.int32(1 << 30)


@functools.cache
def character_kinds() -> np.ndarray:
    """Kind of every code point, as ``tiktoken`` sees it."""
    import tiktoken  # loaded where texts are encoded

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        encoding = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        found = bytes(encoding.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def word_starts(data: bytes, texts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of valid UTF-8 ``data`` begin; ``texts`` are the places where its texts begin."""
    raw = np.frombuffer(data, np.uint8)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    codes = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    kind, first = kinds[codes], np.zeros(len(at) + 1, bool)
    first[np.searchsorted(at, texts)] = True
    new = first.copy()
    new[-1] = True
    new[1:-1] |= kind[1:] != kind[:-1]
    run = np.flatnonzero(new)
    begin, end = run[:-1], run[1:]
    begins = new[:-1].copy()

    more = ~first[end] & (end < len(at))  # a run follows in the same text
    last = end[more & (kind[begin] == SPACE)] - 1
    begins[last] = True
    begins[last[codes[last] == 32] + 1] = False

    sign = more & (codes[begin] == 39) & (end - begin == 1) & begins[begin]
    sign[:-1] &= kind[begin[1:]] == LETTER
    quote, stop = begin[sign], end[1:][sign[:-1]]
    letters = np.append(codes, [0, 0])
    size = np.zeros(len(quote), np.int64)
    for ending in ENDINGS:
        same = (size == 0) & (quote + len(ending) < stop)
        for i, letter in enumerate(ending):
            same &= letters[quote + 1 + i] == ord(letter)
        size[same] = len(ending)
    quote, stop, size = quote[size > 0], stop[size > 0], size[size > 0]
    begins[quote + 1] = False
    begins[(quote + 1 + size)[quote + 1 + size < stop]] = True
    return at[begins]


@dataclass
class Vocabulary:
    """Tokens by rank, and the token that each pair of tokens makes: sorted keys of both ranks, and its rank."""

    ranks: dict[bytes, int]
    pairs: np.ndarray
    made: np.ndarray

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.made[at], _NONE)


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the rank file ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    cuts = ((ranks.get(t[:i]), ranks.get(t[i:]), r) for t, r in ranks.items() for i in range(1, len(t)))
    pairs = np.array(sorted((a << 32 | b, r) for a, b, r in cuts if a is not None and b is not None), np.int64)
    return Vocabulary(ranks, pairs[:, 0].copy(), pairs[:, 1].astype(np.int32))


def fold_one(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word of any length; the merges wait in a heap."""
    if word in ranks:
        return [ranks[word]]
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    waiting = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(waiting)
    while waiting:
        _, i, pair = heapq.heappop(waiting)
        j = after[i]
        if parts[i] is None or j == len(word) or parts[i] + parts[j] != pair:
            continue  # one of the two has been merged since
        parts[i], parts[j], after[i] = pair, None, after[j]
        if after[i] < len(word):
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < len(word) and (pair := parts[a] + parts[b]) in ranks:
                heapq.heappush(waiting, (ranks[pair], a, pair))
    return [ranks[p] for p in parts if p is not None]


def fold(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, counts)``: the token ids of all words of ``data``, and how many each word has."""
    size = ends - starts
    long = np.flatnonzero(size > SHORT)
    size = np.where(size > SHORT, 0, size)
    word = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    single = np.array([known.ranks[bytes([b])] for b in range(256)], np.int32)
    ids = single[data[starts[word] + place]]
    done = []

    def rank(at: np.ndarray) -> np.ndarray:
        """Of the part at each place and the next one of its word."""
        after = np.minimum(at + 1, len(ids) - 1)
        return np.where((after > at) & (word[after] == word[at]), known.merged(ids[at], ids[after]), _NONE)

    ranks = rank(np.arange(len(ids)))
    while len(ids):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        parts = np.diff(np.append(first, len(word)))
        least = np.repeat(np.minimum.reduceat(ranks, first), parts)
        ready = least == _NONE
        if ready.any():
            done.append((word[ready], place[ready], ids[ready]))
            word, place, ids, ranks, least = (x[~ready] for x in (word, place, ids, ranks, least))
        at = np.flatnonzero(ranks == least)
        at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]  # the first one of each word
        ids[at] = ranks[at]
        left = np.ones(len(ids), bool)
        left[at + 1] = False
        word, place, ids, ranks = (x[left] for x in (word, place, ids, ranks))
        at = at - np.arange(len(at))
        ranks[at] = rank(at)
        at = at[at > 0] - 1
        ranks[at] = rank(at)
    for i in long:
        found = fold_one(data[starts[i] : ends[i]].tobytes(), known.ranks)
        done.append((np.full(len(found), i), np.arange(len(found)), np.array(found, np.int32)))
    if not done:
        return np.zeros(0, np.int32), size
    word, place, ids = map(np.concatenate, zip(*done))
    return ids[np.lexsort((place, word))], np.bincount(word, minlength=len(size))


def encode(texts: pa.Array, known: Vocabulary, kinds: np.ndarray) -> pa.ListArray:
    """Token ids of a binary array of texts."""
    texts = texts.fill_null(b"")
    try:
        pc.cast(texts, pa.large_string() if pa.types.is_large_binary(texts.type) else pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace").encode() for t in texts.to_pylist()], pa.binary())
    offsets = offsets_of(texts)
    data = b"".join(texts.to_pylist())
    offsets, raw = offsets - offsets[0], np.frombuffer(data, np.uint8)
    starts = word_starts(data, offsets[:-1][np.diff(offsets) > 0], kinds) if data else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, first, which = np.unique(hash_slices(raw, starts, ends), return_index=True, return_inverse=True)
    ids, counts = fold(raw, starts[first], ends[first], known)
    sizes = counts[which]
    until = np.append(0, np.cumsum(sizes))
    from_word = (np.cumsum(counts) - counts)[which]
    found = ids[np.repeat(from_word - until[:-1], sizes) + np.arange(until[-1])]
    return pa.ListArray.from_arrays(pa.array(until[np.searchsorted(starts, offsets)], pa.int32()), pa.array(found))


def _path(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(docs: DataFrame, out: str = "ids", folder: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``out``.

    ``folder`` holds the vocabulary on every executor; default: the one in ``TOKENIZER_DIR``.
    """
    raw, names = free_name(docs, "raw_text"), [*docs.columns, out]

    def work(batches):
        known, kinds = vocabulary(_path(folder)), character_kinds()
        for batch in bounded(batches, raw, 4 * STEP_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], encode(batch.column(raw), known, kinds)], names)

    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])
    return docs.withColumn(raw, F.col("text").cast("binary")).mapInArrow(work, schema)


def decoded(rows: DataFrame, ids: str = "ids", out: str = "decoded", folder: str | None = None) -> DataFrame:
    """``rows`` with the bytes that the array column ``ids`` stands for in the binary column ``out``."""
    names = [*rows.columns, out]

    def work(batches):
        tokens = pa.array(vocabulary(_path(folder)).ranks, pa.binary())  # in the order of their ids
        for batch in batches:
            lists = batch.column(ids)
            pieces = pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(pieces, b"")], names)

    return rows.mapInArrow(work, T.StructType([*rows.schema.fields, T.StructField(out, T.BinaryType())]))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every text's token ids, and checksum of what they decode to."""
    rows = decoded(encoded(documents(spark, tables_dir).select("doc_id", "text")).drop("text"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
