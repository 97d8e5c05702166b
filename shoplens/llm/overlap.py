"""Link documents whose five-word shingles overlap, and group what is linked.

A document is the set of its distinct shingles, lower-cased. Two are linked when they share at least 75% of the
shingles that either has. Equal sets are one class from the start.

A shingle is shared if two classes have it. Partners share so much that some of it lies among the first third of
their shingles in any common order, so only this third of every text is exchanged at first. The few classes that
share enough of it exchange all their shingles, and those of which three quarters are shared remain. Their shared
shingles are put in one order, common ones last, and the first ones, which any two partners must have in common,
say which classes have to be compared: each shingle's list of classes gathers at its smallest member. A class that
overlaps this member enough is linked. The others search the whole gathering for their T-occurrence threshold: short
inverted lists are merged and counted, and the longest ones are only probed for the candidates that the merge leaves
(DivideSkip).

Shingles travel as sorted 48-bit fingerprints. What is shared within a task is answered there, and gatherings
are searched in blocks, so that neither a common line nor a large group of near copies fills one task. Texts
without words, null ones included, have no shingles and no links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.columns import annotated, free_name
from shoplens.llm.components import components
from shoplens.llm.staging import documents, staged
from shoplens.llm.words import STEP_BYTES, Texts, bounded, combine, hash_slices, mix, split_words, sums, window_hashes

SHINGLE = 5
PERCENT = 75
#: Bytes of text whose shingles meet in one group, and classes that one search indexes.
GROUP_BYTES = 12 << 20
BLOCK = 2048
#: Length of the list of most common shingles. Any list gives the same links; a longer one saves comparisons.
COMMON = 1 << 16
#: Marks for the texts that exchange all their shingles, in blocks of bits. Two texts on one mark cost work, not links.
MARKS, MARK_BLOCK = 1 << 25, 1 << 20
_LOW, _SHORT = np.uint64(32), np.uint64(16)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, owners, classes)``: distinct shingles by text, and a hash of each text's whole set."""
    t = split_words(texts)
    t = Texts(_LOWER[t.data], t.offsets, t.starts, t.ends, t.firsts)
    words, owner = hash_slices(t.data, t.starts, t.ends), t.owner()
    whole = t.inside(SHINGLE)
    hashes, owners = window_hashes(words, SHINGLE)[whole], owner[whole]
    short = np.flatnonzero((t.counts > 0) & (t.counts < SHINGLE))
    few = [np.concatenate([words[t.firsts[i] : t.firsts[i + 1]], np.zeros(SHINGLE - t.counts[i], np.uint64)]) for i in short]
    if few:
        hashes = np.concatenate([hashes, [window_hashes(f, SHINGLE)[0] for f in few]])
        owners = np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
    ends = np.searchsorted(owners, np.arange(len(texts) + 1))
    return hashes, owners, combine(total[ends[1:]] - total[ends[:-1]], np.diff(ends).astype(np.uint64)).view(np.int64)


SETS = T.StructType([T.StructField("class", T.LongType()), T.StructField("n_shingles", T.LongType())])


def _sets(texts: pa.Array):
    _, owners, classes = shingles(texts)
    return [classes, np.bincount(owners, minlength=len(texts))]


def _planes(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), "zstd", asbytes=True)


def _unplaned(data: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data, size * n, "zstd"), np.uint8).reshape(size, n).T).view(kind).ravel()


SENT = pa.schema([("group", pa.int64()), ("n", pa.int64()), ("known", pa.bool_()), ("prints", pa.binary()), ("owners", pa.binary()), ("classes", pa.binary()), ("sizes", pa.binary())])


def least_common(n):
    """Shingles that a set of ``n`` shares with any partner, whatever the partner's size."""
    return -(-PERCENT * n // 100)


def least_early(n):
    """How many of the first ``early(n)`` shingles of a set of ``n`` are shared if it has a partner."""
    return np.maximum(1, least_common(n) // 8)


def early(n):
    """How many shingles of a set of ``n`` are looked at first.

    Let two partners share s shingles. The k-th of these in order has s - k behind it, so it is among the first
    n - s + k of either set, and s is at least ``least_common`` of the larger one.
    """
    return n - least_common(n) + least_early(n)


def _send(groups: int, marks: np.ndarray | None):
    """Task that sends the early shingles of its classes, or all those of marked texts, to the groups of their fingerprints."""
    many, early_only = np.uint64(groups), marks is None

    def marked(batches):
        for batch in batches:
            at = batch.column("mark").to_numpy()
            yield batch if early_only else batch.filter(pa.array((marks[at >> 3] >> (at & 7) & 1).astype(bool)))

    def work(batches):
        for batch in bounded(marked(batches), "text", 4 * STEP_BYTES):
            hashes, owners, classes = shingles(batch.column("text"))
            if not len(hashes):
                continue
            sizes = np.bincount(owners, minlength=len(classes)).astype("<i4")
            first = np.zeros(len(classes), bool)
            first[np.unique(classes, return_index=True)[1]] = True  # equal sets count once
            chosen = first[owners]
            if early_only:
                chosen &= np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners] < early(sizes)[owners]
            hashes, owners = hashes[chosen], owners[chosen]
            if early_only:
                hashes = mix(hashes)  # early ones are small, and groups are ranges
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], owners[order]
            group = (((hashes >> _LOW) * many + ((hashes & np.uint64(0xFFFFFFFF)) * many >> _LOW)) >> _LOW).astype(np.int64)
            prints = hashes * many >> _SHORT
            new = np.append(True, (prints[1:] != prints[:-1]) | (group[1:] != group[:-1]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            shared = ~new | np.append(~new[1:], False)
            # Of what is shared here, two classes tell the other tasks; for the rest the answer is known.
            told = np.arange(len(new)) - start < 2
            rows = []
            for known, chosen in ((False, told), (True, shared & ~told)):
                g, p, o = group[chosen], prints[chosen], owners[chosen]
                cuts = np.append(np.flatnonzero(np.append(True, g[1:] != g[:-1])), len(g)) if len(g) else [0]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    docs, place = np.unique(o[a:b], return_inverse=True)
                    ids = p[a:b] if not known else _ids(p[a:b], int(g[a]))
                    steps = np.diff(ids, prepend=np.uint64(0))
                    to = int(g[a]) if not known else (int(g[a]) + int(classes[docs[0]])) % groups
                    rows.append((to, int(b - a), known, _planes(steps), _planes(place.astype("<u4")), classes[docs].tobytes(), sizes[docs].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SENT)], schema=SENT)

    return work


SHARED = "to long, ids binary, classes binary, sizes binary, counts binary"


def _ids(prints: np.ndarray, group: int) -> np.ndarray:
    """Identity of a shingle across groups."""
    return combine(prints, np.full(len(prints), group, np.uint64))


def _shared(key: tuple[pa.Scalar, ...], table: pa.Table, groups: int) -> pa.Table:
    """The shared shingles among those of one group, by the group that gathers their classes."""
    group, ids, classes, sizes, known = key[0].as_py(), [], [], [], []
    for r in table.to_pylist():
        place = _unplaned(r["owners"], r["n"], "<u4")
        ids.append(np.cumsum(_unplaned(r["prints"], r["n"], "<u8"), dtype=np.uint64))
        classes.append(np.frombuffer(r["classes"], np.int64)[place])
        sizes.append(np.frombuffer(r["sizes"], "<i4")[place])
        known.append(np.full(r["n"], r["known"]))
    ids, classes, sizes, known = map(np.concatenate, (ids, classes, sizes, known))
    ids[~known] = _ids(ids[~known], group)
    order = np.lexsort((classes, ids))
    ids, classes, sizes, known = (x[order] for x in (ids, classes, sizes, known))
    same = (ids[1:] == ids[:-1]) & (classes[1:] == classes[:-1])
    keep = np.append(True, ~same)
    known = known | np.append(same & known[1:], False)
    ids, classes, sizes, known = (x[keep] for x in (ids, classes, sizes, known))
    same = ids[1:] == ids[:-1]
    hit = known | np.append(False, same) | np.append(same, False)
    ids, classes, sizes = ids[hit], classes[hit], sizes[hit]
    to = classes % groups
    order = np.lexsort((classes, to))
    ids, classes, sizes, to = (x[order] for x in (ids, classes, sizes, to))
    first = np.flatnonzero(np.append(True, classes[1:] != classes[:-1])) if len(ids) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(ids))).astype("<i4")
    # A class is named once for all its shingles.
    columns = {"ids": (ids, to), "classes": (classes[first], to[first]), "sizes": (sizes[first], to[first]), "counts": (counts, to[first])}
    goals = np.unique(to)
    cut = lambda values, own: [values[a:b].tobytes() for a, b in zip(np.searchsorted(own, goals), np.searchsorted(own, goals, "right"))]
    return pa.table({"to": pa.array(goals, pa.int64())} | {name: pa.array(cut(*c), pa.binary()) for name, c in columns.items()})


def _with_early_partners(table: pa.Table) -> pa.Table:
    """Classes of which enough early shingles are shared."""
    joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    classes, first, place = np.unique(joined("classes", np.int64), return_index=True, return_inverse=True)
    shared = np.bincount(place, joined("counts", "<i4"), len(classes))
    return pa.table({"class": classes[shared >= least_early(joined("sizes", "<i4")[first])]})


def _sets_with_partners(table: pa.Table) -> pa.Table:
    """Classes of which enough shingles are shared, with those shingles in order."""
    joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    ids, counts = joined("ids", np.int64), joined("counts", "<i4")
    classes, sizes = np.repeat(joined("classes", np.int64), counts), np.repeat(joined("sizes", "<i4"), counts)
    order = np.lexsort((ids, classes))
    ids, classes, sizes = ids[order], classes[order], sizes[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (classes[1:] != classes[:-1]))
    ids, classes, sizes = ids[new], classes[new], sizes[new].astype(np.int64)
    first = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    counts = np.diff(np.append(first, len(ids)))
    kept = 100 * counts >= PERCENT * sizes[first]
    ids = ids[np.repeat(kept, counts)]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[kept])), pa.int32()), pa.array(ids))
    return pa.table({"class": classes[first[kept]], "n": sizes[first[kept]], "ids": lists})


def enough(common, n, m):
    """Whether sets of ``n`` and ``m`` with ``common`` shingles are linked."""
    return 100 * common >= PERCENT * (n + m - common)


def search(index: list[np.ndarray], sizes: np.ndarray, query: np.ndarray, n: int, lists: dict | None = None) -> np.ndarray:
    """Rows of ``index`` linked to the set ``query`` of size ``n`` (its shared shingles are enough)."""
    rows, starts, keys = lists or inverted(index)
    at = np.searchsorted(keys, query)
    at = at[(at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] == query)] if len(keys) else at[:0]
    least = least_common(n)
    if len(at) < least:
        return np.zeros(0, np.int64)
    lengths = starts[at + 1] - starts[at]
    at = at[np.argsort(lengths, kind="stable")]
    # The more lists are left to probing, the fewer are merged, but the more candidates remain.
    long = min(least - 1, int(least / (1 + np.log2(1 + lengths.max()) / 4)))
    merged, probed = at[: len(at) - long], at[len(at) - long :]
    found, times = np.unique(np.concatenate([rows[starts[a] : starts[a + 1]] for a in merged]), return_counts=True)
    found, times = found[times >= least - long], times[times >= least - long]
    for a in probed:
        own = rows[starts[a] : starts[a + 1]]
        place = np.minimum(np.searchsorted(own, found), len(own) - 1)
        times = times + (own[place] == found)
    return found[enough(times, n, sizes[found])]


def inverted(index: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverted lists of all shingles: rows, list starts and the sorted shingles."""
    values = np.concatenate(index)
    rows = np.repeat(np.arange(len(index)), [len(i) for i in index])
    order = np.argsort(values, kind="stable")
    keys, starts = np.unique(values[order], return_index=True)
    return rows[order], np.append(starts, len(values)), keys


def _forest(members: pa.Table, others: pa.Table) -> pa.Table:
    """Links that connect the same classes as all links of ``others`` (the queries) with ``members`` do, without closing circles."""
    arrays = lambda t: [x.values.to_numpy() for x in t.column("ids")]
    index, sizes, names = arrays(members), members.column("n").to_numpy(), members.column("class").to_numpy()
    root, lists, links = np.arange(len(names)), inverted(index), []
    for ids, n, name in zip(arrays(others), others.column("n").to_pylist(), others.column("class").to_pylist()):
        joined = np.unique(root[search(index, sizes, np.sort(ids), n, lists)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
        links += [(name, int(names[j])) for j in joined]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _search_part(table: pa.Table) -> pa.Table:
    """Links within one part of a gathering. ``open`` marks those from the head to a class that it does not link."""
    names, heads, sizes = (table.column(c).to_numpy() for c in ("class", "head", "n"))
    lists, at = table.column("ids").combine_chunks(), int(np.flatnonzero(names == heads)[0])
    ids, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    common = sums(np.isin(ids, ids[ends[at] : ends[at + 1]]), ends)
    linked = enough(common, sizes, sizes[at]) | (names == heads)
    asking = table.filter(pa.array(~linked))
    found = _forest(table, asking) if len(asking) else pa.table({"a": names[:0], "b": names[:0]})
    a = np.concatenate([heads, found.column("a").to_numpy()])
    b = np.concatenate([names, found.column("b").to_numpy()])
    return pa.table({"a": a, "b": b, "open": np.append(~linked, np.zeros(len(found), bool))})


def _search_other(left: pa.Table, right: pa.Table) -> pa.Table:
    return _forest(left, right) if len(left) and len(right) else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})


def _first_shingles(common: np.ndarray):
    """Task that lists those shared shingles of each class of which any partner has one, ``common`` ones last.

    Unshared shingles come first in the order; these are the shared ones among the first n - least + 1.
    """

    def work(batches):
        for batch in batches:
            lists, sizes = batch.column("ids"), batch.column("n").to_numpy()
            ids, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            owners = np.repeat(np.arange(len(counts)), counts)
            ids = ids[np.lexsort((ids, np.isin(ids, common), owners))]
            first = np.arange(len(ids)) - (np.cumsum(counts) - counts)[owners] <= (counts - least_common(sizes))[owners]
            yield pa.RecordBatch.from_arrays([batch.column("class").take(pa.array(owners[first])), pa.array(ids[first])], ["class", "id"])

    return work


def _exchanged(docs: DataFrame, size: int, marks: np.ndarray | None) -> DataFrame:
    """Shared shingles among all those of marked texts, or among the early ones of all texts; ``size`` is the bytes of text they stand for."""
    groups = size // GROUP_BYTES + 1
    texts = docs.select(F.col("text").cast("binary").alias("text"), _mark(F.xxhash64("text")))
    sent = texts.mapInArrow(_send(groups, marks), "group long, n long, known boolean, prints binary, owners binary, classes binary, sizes binary")

    def shared_of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _shared(key, table, groups)

    return sent.groupBy("group").applyInArrow(shared_of, SHARED)


def _mark(text_hash: Column) -> Column:
    return F.pmod(text_hash, F.lit(MARKS)).cast("long").alias("mark")


def _mark_block(table: pa.Table) -> pa.Table:
    at, bits = table.column("mark").to_numpy(), np.zeros(MARK_BLOCK, bool)
    bits[at % MARK_BLOCK] = True
    return pa.table({"block": at[:1] // MARK_BLOCK, "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def _marks(text_hashes: DataFrame) -> np.ndarray:
    """Bits of the marks of all ``text_hash``: few megabytes, however many there are."""
    marks = text_hashes.select(_mark(F.col("text_hash"))).distinct().groupBy(F.floor(F.col("mark") / MARK_BLOCK))
    out = np.zeros((MARKS // MARK_BLOCK, MARK_BLOCK // 8), np.uint8)
    for r in marks.applyInArrow(_mark_block, "block long, bits binary").collect():
        out[r.block] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def _common(sets: DataFrame) -> np.ndarray:
    """The shingles that most sets have, at most ``COMMON``."""
    times = sets.select(F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("times"))
    times = staged(times.where("times > 2"), "overlap-times")
    # Counts in steps of about a tenth keep the list of steps short.
    step = F.floor(F.log("times") * 10)
    least, total = None, 0
    for r in times.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += r["count"]
        if total > COMMON:
            break
        least = r.step
    return np.array([r.id for r in times.where(step >= least).select("id").collect()] if least is not None else [], np.int64)


def links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``(a, b)`` classes that overlap enough, such that all that are linked are connected.

    ``members`` has the ``class``, ``text_hash`` and ``n_bytes`` of every document.
    """
    size = members.agg(F.sum("n_bytes")).first()[0] or 0
    likely = _exchanged(docs, size // 3, None).drop("ids").groupBy("to").applyInArrow(_with_early_partners, "class long")
    texts = members.groupBy("class").agg(F.min("text_hash").alias("text_hash"), F.sum("n_bytes").alias("n_bytes"))
    texts = staged(texts.join(likely, "class").select("text_hash", "n_bytes"), "overlap-likely")
    marks = _marks(texts)
    by_chance = int(size * np.bitwise_count(marks).sum() / MARKS)
    shared = _exchanged(docs, (texts.agg(F.sum("n_bytes")).first()[0] or 0) + by_chance, marks)
    sets = staged(shared.groupBy("to").applyInArrow(_sets_with_partners, "class long, n long, ids array<long>"), "overlap-sets")
    first = sets.mapInArrow(_first_shingles(_common(sets)), "class long, id long")
    heads = first.groupBy("id").agg(F.min("class").alias("head"), F.max("class").alias("last")).where("head < last")
    near = staged(first.join(heads, "id").select("head", "class").where("class != head").distinct(), "overlap-near")

    # A gathering is cut into parts, each with its head, and what the head links does not have to search.
    parts = staged(near.groupBy("head").agg((F.count("*") / BLOCK).cast("int").alias("last")), "overlap-parts")
    part = lambda last: F.pmod(F.xxhash64("class"), F.col(last) + 1).cast("int")
    every = lambda last: F.explode(F.sequence(F.lit(0), F.col(last)))
    placed = near.join(parts, "head").select("head", part("last").alias("part"), "class")
    placed = placed.unionByName(parts.select("head", every("last").alias("part"), F.col("head").alias("class")))
    # Places are written first: their size is known then, and sets only move for the join where places are many.
    within = staged(placed, "overlap-placed").join(sets, "class").groupBy("head", "part").applyInArrow(_search_part, "a long, b long, open boolean")
    within = staged(within, "overlap-within")

    # Those left open search the other parts too, where there are any.
    open_ones = within.where("open").select(F.col("a").alias("head"), F.col("b").alias("class")).join(parts.where("last > 0"), "head")
    open_ones = staged(open_ones, "overlap-open")
    asks = open_ones.groupBy("head").agg((F.count("*") / BLOCK).cast("int").alias("asks"), F.first("last").alias("last"))
    index = near.join(asks, "head").select("head", part("last").alias("part"), every("asks").alias("ask"), "class")
    index = staged(index, "overlap-index").join(sets, "class")
    asked = open_ones.join(asks.select("head", "asks"), "head")
    asked = asked.select("head", part("last").alias("own"), every("last").alias("part"), part("asks").alias("ask"), "class")
    asked = staged(asked.where("part != own").drop("own"), "overlap-asked").join(sets, "class")
    asked = asked.toDF(*asked.columns)  # columns of its own, apart from those of the index
    keys = ["head", "part", "ask"]
    across = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search_other, "a long, b long")
    return within.where("not open and a != b").select("a", "b").unionByName(across)


def grouped(docs: DataFrame, out: str) -> DataFrame:
    """Rows ``doc_id`` and struct ``out`` of ``n_shingles``, ``component`` and ``text_hash``. Components are equal for
    documents that are linked, directly or through others, and null for a document without shingles."""
    members = annotated(docs.select("doc_id", "text"), out, SETS, _sets).select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("n_bytes"), f"{out}.*")
    members = staged(members, "overlap-members")
    roots = components(links(docs, members))
    joined = members.join(roots, members["class"] == roots["node"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "class"))
    return joined.select("doc_id", F.struct("n_shingles", component.alias("component"), "text_hash").alias(out))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, and of repeated ids one text.

    A document without an id stands for its group only if no other has one. Documents without shingles all stay.
    Ids and hashes of the texts say which rows stay, so only repeated rows of a chosen text are moved and compared.
    """
    out = free_name(docs, "sets")
    found = grouped(docs, out).select("doc_id", f"{out}.*").where("component is not null")
    rows = found.groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "copies")).alias("first")
    chosen = staged(rows.groupBy("component").agg(first).select("first.*"), "overlap-chosen")

    key, copies = free_name(docs, "text_hash"), free_name(docs, "copies")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    names = chosen.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"), F.col("copies").alias(copies))
    same = keyed["doc_id"].eqNullSafe(names["kept_id"]) & (keyed[key] == names["kept_hash"])
    wordless = ~F.coalesce(keyed["text"].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    single = keyed.join(names, same, "left").where((F.col(copies) == 1) | wordless)
    repeated = keyed.join(names.where(F.col(copies) > 1), same, "left_semi").dropDuplicates(["doc_id", key])
    return single.select(*[keyed[c] for c in docs.columns]).unionByName(repeated.select(*docs.columns))


def overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles and component of every document; a component is named by its smallest document id."""
    found = staged(grouped(documents(spark, tables_dir), "sets").select("doc_id", "sets.*"), "overlap-components")
    names = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(names, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
