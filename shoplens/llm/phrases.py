"""Phrases whose words occur together much more often than chance, by language.

Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends. The words of all pieces form a weighted
de Bruijn graph: its edges are the longest grams, up to five words from each word on, aggregated over the corpus, and
edges that follow each other share the words between. A shorter phrase is a node, and its count is what flows through
it: the edges that begin with it, and the grams that are shorter because a piece ended there. So only longest grams are
counted in the texts. The root, a phrase of no words, gets the number of all words.

A first pass finds the word pairs that are frequent enough to lie in a phrase. A gram stops before a rare pair as it
does at the end of a piece, which leaves few of the grams that occur once. The pairs travel as fingerprints and come
back as a bit map of fixed size; a false match there costs time only, as grams are counted by their text.

Where all flow through a node takes one way, the path is unary and compacted into the longer phrase, so fragments of a
phrase aren't reported. A phrase is scored where it falls apart most easily.

Null languages count as ``und``, null texts are empty, and repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.passages import deal, pack_sorted, unpack_sorted
from shoplens.llm.staging import documents, staged
from shoplens.llm.words import STEP_BYTES, Texts, bounded, combine, hash_slices, mix, split_words, translated, window_hashes

LONGEST = 5
#: Fewest occurrences of a phrase, and phrases that are reported of a language.
LEAST, TOP = 100, 2000
UNKNOWN = "und"
#: Bytes of text whose pairs meet in one group, and pairs that a task gathers before it sends them.
GROUP_BYTES, GATHERED = 64 << 20, 1 << 23
#: The map of frequent pairs has 2 to the power of so many bits (16 MB), in cells of 4 kB.
MAP_BITS, CELL = 27, 4096

_BREAK = 10
_WORDS = np.arange(256, dtype=np.uint8)
_WORDS[65:91] += 32
_WORDS[9] = 32
_WORDS[[*b".,;:!?", 10, 11, 12, 13]] = _BREAK


def pieces_of(batch: pa.RecordBatch) -> tuple[Texts, np.ndarray, np.ndarray]:
    """``(texts, words, langs)``: the words of the batch, their hashes, and the hash of each one's language."""
    t = split_words(translated(batch.column("text"), _WORDS))
    names = pc.dictionary_encode(batch.column("lang").cast(pa.binary()))
    known = names.dictionary.to_pylist()
    ends = np.cumsum([len(n) for n in known])
    langs = hash_slices(np.frombuffer(b"".join(known), np.uint8), np.append(0, ends[:-1]), ends)[names.indices.to_numpy()]
    return t, hash_slices(t.data, t.starts, t.ends), np.repeat(langs, t.counts)


def paired(t: Texts) -> np.ndarray:
    """Whether the next word follows each in the same piece."""
    piece = np.searchsorted(np.flatnonzero(t.data == _BREAK), t.starts)
    return t.inside(2) & (piece == np.append(piece[1:], -1))


def send_pairs(groups: int, least: int):
    """Task that sends its word pairs, each ``least`` times at most, to the groups of their fingerprints."""

    def message(pairs: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(pairs), return_counts=True)
        group, prints = deal(np.repeat(values, np.minimum(times, least)), groups)
        present, start = np.unique(group, return_index=True)
        ends = np.append(start[1:], len(group))
        rows = [pack_sorted(prints[a:b]) for a, b in zip(start, ends)]
        return pa.RecordBatch.from_arrays([pa.array(present), pa.array(ends - start), pa.array(rows, pa.binary())], ["group", "n", "prints"])

    def work(batches):
        held: list[np.ndarray] = []
        for batch in bounded(batches, "text", 4 * STEP_BYTES):
            t, words, langs = pieces_of(batch)
            held.append(combine(window_hashes(words, 2), langs)[paired(t)])
            if sum(map(len, held)) > GATHERED:
                yield message(held)
                held = []
        if held:
            yield message(held)

    return work


def _bits(group: np.ndarray | int, prints: np.ndarray) -> np.ndarray:
    """Places of pairs in the map."""
    return (mix(np.asarray(group, np.uint64) << np.uint64(32) | prints) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def frequent_pairs(texts: DataFrame, groups: int, least: int) -> np.ndarray:
    """Bit map of the word pairs that occur ``least`` times or more. A few rarer pairs share their bits."""

    def often(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        prints, times = np.unique(np.concatenate([unpack_sorted(r["prints"], r["n"]) for r in table.to_pylist()]), return_counts=True)
        return pa.table({"bit": _bits(key[0].as_py(), prints[times >= least])})

    found = texts.mapInArrow(send_pairs(groups, least), "group long, n long, prints binary").groupBy("group").applyInArrow(often, "bit long")
    cells = found.groupBy(F.shiftright("bit", 15).alias("cell")).agg(F.bitmap_construct_agg(F.col("bit") % (8 * CELL)).alias("bits"))
    seen = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for cell, bits in cells.collect():  # the size of the map at most
        seen[cell * CELL : (cell + 1) * CELL] = np.frombuffer(bits, np.uint8)
    return seen


GRAMS = "lang string, phrase string, words int, n long"


def longest_grams(seen: np.ndarray, groups: int):
    """Task that counts the longest gram from each of its words on."""

    def work(batches):
        for batch in bounded(batches, "text", 4 * STEP_BYTES):
            t, words, langs = pieces_of(batch)
            bits = _bits(*deal(combine(window_hashes(words, 2), langs), groups))
            goes_on = np.append(paired(t) & (seen[bits >> 3] >> (bits & 7) & 1 > 0), np.zeros(LONGEST, bool))
            size, going = np.ones(len(words), np.int32), np.ones(len(words), bool)
            for ahead in range(LONGEST - 1):
                going = going & goes_on[ahead : ahead + len(words)]
                size += going

            ends = np.cumsum(t.ends - t.starts, dtype=np.int32)
            letters = t.data[(t.data != 32) & (t.data != _BREAK)]
            spelled = pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(letters)])
            owner = t.owner()
            for k in range(1, LONGEST + 1):
                at = np.flatnonzero(size == k)
                _, first, times = np.unique(combine(window_hashes(words, k)[at], langs[at]), return_index=True, return_counts=True)
                at = at[first]
                phrase = pc.binary_join_element_wise(*(spelled.take(pa.array(at + i)) for i in range(k)), " ")
                lang = batch.column("lang").take(pa.array(owner[at]))
                yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(size[at]), pa.array(times)], ["lang", "phrase", "words", "n"])

    return work


def _part(words: F.Column) -> F.Column:
    """The first words of a phrase, or the last ones where the number is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def flows(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times or more."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    grams = texts.mapInArrow(longest_grams(frequent_pairs(texts, groups, least), groups), GRAMS)
    edges = grams.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    nodes = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), "words")).alias("words"))
    nodes = nodes.select("lang", _part(F.col("words")).alias("phrase"), "words", "n")
    return nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``counts`` (as ``flows`` makes them), with score and rank."""
    size = F.col("words")
    candidates = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    longer = candidates.where("words > 2").select("lang", "a", F.explode(F.array(_part(size - 1), _part(1 - size))).alias("phrase"))
    compacted = longer.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    whole = candidates.join(compacted, ["lang", "phrase"], "left").where("most is null or most < a").drop("most")

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("left_part", _part(F.col("k"))).withColumn("right_part", _part(F.col("k") - size))
    for part, n in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = cuts.withColumn("top", 1000 * wide("a") * wide("n")).withColumn("bottom", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language that hold together best."""
    return collocations(staged(flows(documents(spark, tables_dir)), "phrase-flows"))
