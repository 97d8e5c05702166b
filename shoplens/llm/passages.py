"""Remove passages that occur elsewhere, in the same document or in another.

Every run of 35 words that also starts anywhere else is a repeat, and all words it covers go. Fixed-block
anchors find the places to look at: a document is cut into blocks of 18 words, one of which lies wholly inside
any run of 35, and the rolling 18-word windows of all documents probe these blocks. Only around blocks
that occur again are the 35-word runs themselves compared, which extends the hits to the full repeats.

Both steps move hashes, not texts. The probes are sorted fingerprints of four bytes before compression; a
false match there costs time only, as the second step compares 64-bit hashes of whole runs within groups made
by another hash. What repeats inside one task is answered there and sent once, so a passage in a third of all
documents does not crowd one group.

Repeated rows repeat all their runs. Texts that are null or have fewer than 35 words lose nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import documents, staged
from shoplens.llm.words import STEP_BYTES, bounded, covered, hash_slices, split_words, window_hashes

RUN, BLOCK = 35, 18
#: Bytes of text whose fingerprints meet in one group.
GROUP_BYTES = 24 << 20
_LOW = np.uint64(32)


def deal(values: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and 32-bit fingerprint within the group of each hash; both keep the order of the hashes."""
    n = np.uint64(groups)
    high, low = values >> _LOW, values & np.uint64(0xFFFFFFFF)
    return ((high * n + (low * n >> _LOW)) >> _LOW).astype(np.int64), (values * n >> _LOW).astype("<u4")


def pack_sorted(prints: np.ndarray) -> bytes:
    """Sorted fingerprints as compressed differences, one plane per byte."""
    steps = np.diff(prints, prepend=prints[:0].dtype.type(0)).astype("<u4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) if len(prints) else b""


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, "<u4")
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype="<u4")


PROBES = "group long, n int, prints binary, known boolean, asked binary, keys binary, places binary"


def probes(groups: int):
    """Task that sends all rolling windows, and asks about the fixed blocks, by group of fingerprints."""

    def work(batches):
        for batch in bounded(batches, "text", 4 * STEP_BYTES):
            t = split_words(batch.column("text"))
            keys = batch.column("k1").to_numpy()
            windows = window_hashes(hash_slices(t.data, t.starts, t.ends), BLOCK)
            owner = t.owner()
            at = np.flatnonzero(t.inside(BLOCK))
            if not len(at):
                continue
            values, times = np.unique(windows[at], return_counts=True)
            place = at - t.firsts[owner[at]]
            blocks = place % BLOCK == 0
            at, place = at[blocks], place[blocks]
            here = times[np.searchsorted(values, windows[at])] > 1
            rows = [(int(keys[0]) % groups, 0, b"", True, b"", keys[owner[at[here]]].tobytes(), place[here].astype("<i4").tobytes())]

            group, prints = deal(np.repeat(values, np.minimum(times, 2)), groups)
            at, place = at[~here], place[~here]
            order = np.argsort(windows[at], kind="stable")
            at, place = at[order], place[order]
            of_ask, asked = deal(windows[at], groups)
            present = np.unique(group)
            cuts, ask_cuts = (np.column_stack([np.searchsorted(g, present), np.searchsorted(g, present, "right")]) for g in (group, of_ask))
            for g, (a, b), (c, d) in zip(present, cuts, ask_cuts):
                rows.append((int(g), int(b - a), pack_sorted(prints[a:b]), False, asked[c:d].tobytes(), keys[owner[at[c:d]]].tobytes(), place[c:d].astype("<i4").tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(_PROBE_NAMES, r)) for r in rows], _PROBE_SCHEMA)

    return work


_PROBE_NAMES = [f.split()[0] for f in PROBES.split(", ")]
_PROBE_SCHEMA = pa.schema(list(zip(_PROBE_NAMES, [pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()])))


def found_blocks(table: pa.Table) -> pa.Table:
    """Blocks of one group that occur at least twice among its windows."""
    rows = table.to_pylist()
    seen = np.sort(np.concatenate([unpack_sorted(r["prints"], r["n"]) for r in rows]))
    keys, places = [], []
    for r in rows:
        asked = np.frombuffer(r["asked"], "<u4")
        hit = np.searchsorted(seen, asked, "right") - np.searchsorted(seen, asked) > 1
        hit = slice(None) if r["known"] else hit
        keys.append(np.frombuffer(r["keys"], np.int64)[hit])
        places.append(np.frombuffer(r["places"], "<i4")[hit])
    return pa.table({"k1": np.concatenate(keys), "place": np.concatenate(places)})


RUNS = "group long, k1 long, k2 long, start int, hashes binary, known boolean, times int"
_RUN_NAMES = [f.split()[0] for f in RUNS.split(", ")]
_RUN_SCHEMA = pa.schema(list(zip(_RUN_NAMES, [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int32()])))
#: Most runs that one row holds, a bit each in the answer.
BITS = 48


def neighbourhoods(groups: int):
    """Task that sends the 35-word runs around repeated blocks.

    Runs that begin one after another and have the smallest 18-word hash in common travel as one row. Equal
    runs have the same smallest hash, so they meet in one group.
    """

    def work(batches):
        for batch in bounded(batches, "text", 4 * STEP_BYTES):
            t = split_words(batch.column("text"))
            words, owner = hash_slices(t.data, t.starts, t.ends), t.owner()
            blocks = batch.column("places")
            first = np.repeat(t.firsts[:-1], np.diff(np.asarray(blocks.offsets)))
            near = np.zeros(len(words) + 1, bool)
            hits = first + blocks.flatten().to_numpy()
            for back in range(BLOCK):
                near[np.maximum(hits - back, first)] = True
            at = np.flatnonzero(near[:-1] & t.inside(RUN))
            if not len(at):
                continue
            least = _sliding_least(window_hashes(words, BLOCK), RUN - BLOCK + 1)[at]
            hashes = window_hashes(words, RUN)[at].astype("<u8")
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(owner[at]) > 0) | (least[1:] != least[:-1])
            number = np.arange(len(at))
            new |= (number - np.maximum.accumulate(np.where(new, number, 0))) % BITS == 0
            cuts = np.append(np.flatnonzero(new), len(at))
            k1, k2 = (batch.column(c).to_numpy()[owner[at[cuts[:-1]]]] for c in ("k1", "k2"))
            start = at[cuts[:-1]] - t.firsts[owner[at[cuts[:-1]]]]
            group = (least[cuts[:-1]] % np.uint64(groups)).astype(np.int64)
            data = hashes.tobytes()
            parts = [data[8 * a : 8 * b] for a, b in zip(cuts[:-1], cuts[1:])]
            times: dict[bytes, int] = {}
            for p in parts:
                times[p] = times.get(p, 0) + 1
            rows = {n: [] for n in _RUN_NAMES}
            for row in zip(group.tolist(), k1.tolist(), k2.tolist(), start.tolist(), parts):
                n = times[row[4]]
                if n > 1:  # every run of this row repeats here; the first one tells the others
                    times[row[4]] = -1
                sent = (*row, n != 1, 1 if n == 1 else 2 if n > 1 else 0)
                if n < 0:
                    sent = (row[1] % groups, *sent[1:])
                for name, value in zip(_RUN_NAMES, sent):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows, _RUN_SCHEMA)

    return work


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    ahead = lambda v, by: np.concatenate([v[by:], np.full(min(by, len(v)), np.iinfo(np.uint64).max, np.uint64)])
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values, ahead(values, size)), size * 2
    return np.minimum(values, ahead(values, width - size))


def found_runs(table: pa.Table) -> pa.Table:
    """Answer for each row of a group: a bit for each run, set if the run occurs again."""
    parts, times, known = table.column("hashes").to_pylist(), table.column("times").to_numpy(), table.column("known").to_numpy()
    counts = np.array([len(p) // 8 for p in parts])
    hashes = np.frombuffer(b"".join(parts), "<u8")
    _, which = np.unique(hashes, return_inverse=True)
    again = (np.bincount(which, np.repeat(times, counts))[which] > 1) | np.repeat(known, counts)
    firsts = np.cumsum(counts) - counts
    bit = np.arange(len(hashes)) - np.repeat(firsts, counts)
    answers = np.add.reduceat(again.astype(np.int64) << bit, firsts)
    keep = answers != 0
    return pa.table({c: table.column(c).to_numpy()[keep] for c in ("k1", "k2", "start")} | {"bits": answers[keep]})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of each document."""
    text = F.col("text").cast("binary")
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64(F.lit("second"), "doc_id", "text").alias("k2"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1

    sent = keyed.select("k1", "text").mapInArrow(probes(groups), PROBES)
    blocks = sent.groupBy("group").applyInArrow(found_blocks, "k1 long, place int")
    blocks = staged(blocks.groupBy("k1").agg(F.collect_list("place").alias("places")), "passage-blocks")

    # Both joins below read the same exchange of the texts.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keyed.repartition(parts, "k1")
    around = placed.join(blocks.hint("shuffle_hash"), "k1").mapInArrow(neighbourhoods(groups), RUNS)
    runs = around.groupBy("group").applyInArrow(found_runs, "k1 long, k2 long, start int, bits long")
    runs = runs.groupBy("k1").agg(F.collect_list(F.struct("k2", "start", "bits")).alias("runs"))
    return placed.join(runs.hint("shuffle_hash"), "k1", "left").mapInArrow(_cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept binary")


def _cut(batches):
    for batch in bounded(batches, "text"):
        t = split_words(batch.column("text"))
        gone = np.zeros(len(t.starts), bool)
        for i, (k2, runs) in enumerate(zip(batch.column("k2").to_pylist(), batch.column("runs").to_pylist())):
            own = [(r["start"], r["bits"]) for r in runs or () if r["k2"] == k2]
            if own:
                start, bits = np.array(own).T
                row, bit = np.nonzero(bits[:, None] >> np.arange(BITS) & 1)
                gone[t.firsts[i] : t.firsts[i + 1]] = covered(np.unique(start[row] + bit), RUN, int(t.counts[i]))
        kept = []
        for a, b in zip(t.firsts[:-1], t.firsts[1:]):
            left = np.flatnonzero(~gone[a:b]) + a
            kept.append(b" ".join([t.data[s:e].tobytes() for s, e in zip(t.starts[left], t.ends[left])]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[t.firsts])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(t.counts), pa.array(removed), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses, and the checksum of what is left."""
    found = without_repeats(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
