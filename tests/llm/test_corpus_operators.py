"""Corpus operators against plain Python versions, on small made-up texts with nulls, ties, repeated rows and odd sizes."""

import itertools
import os
import random
import re
import zlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

import corpus_pipeline
from shoplens.llm import mixing, neighbours, overlap, packing, passages, personal, quality, shards, url_lists, warc
from shoplens.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def made_texts():
    draw = random.Random(5)
    vocabulary = [f"{a}{b}é" if a == "q" else a + b for a in "bcdfgq" for b in ("a", "eo", "i", "ou")]
    passage = " ".join(draw.choices(vocabulary, k=60))
    base = draw.choices(vocabulary, k=90)
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "x " * 300, passage, "Start " + passage + " end"]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randint(1, 400))) for _ in range(12)]
    texts += [passage + "\n" + " ".join(draw.choices(vocabulary, k=50)) for _ in range(4)]
    for i in range(6):  # near copies: one word differs
        texts.append(" ".join([*base[: 10 * i], "changed", *base[10 * i + 1 :]]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" + str(i % 3) if i % 5 else None, len(t or ""), "clash") for i, t in enumerate(made_texts())]
    rows += [rows[7], (None, "no id here", None, None, None, None)]  # a repeated row, and one of nulls
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall(text or "")


def test_passages(docs, empty):
    rows = docs.collect()
    runs = Counter(tuple(w[i : i + 35]) for w in (words(r.text) for r in rows) for i in range(len(w) - 34))
    expected = []
    for r in rows:
        w, gone = words(r.text), set()
        for i in range(len(w) - 34):
            if runs[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        expected.append((str(r.doc_id), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = [(str(r.doc_id), r.n_words, r.n_removed, r.kept.decode()) for r in passages.without_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert passages.without_repeats(empty).count() == 0


def test_overlap(docs, empty):
    rows = {r.doc_id: words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) for r in docs.collect()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in rows.items()}
    group = {k: k for k in sets}
    for a, b in itertools.combinations([k for k in sets if sets[k]], 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: r.sets for r in overlap.grouped(docs, "sets").collect()}
    assert {k: s.n_shingles for k, s in found.items()} == {k: len(s) for k, s in sets.items()}
    named = [k for k in sets if sets[k]]
    assert all((found[a].component == found[b].component) == (group[a] == group[b]) for a, b in itertools.combinations(named, 2))
    kept = overlap.one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({group[k] for k in named}) + sum(not s for s in sets.values())
    assert overlap.grouped(empty, "sets").count() == 0


def test_near_copies_without_id(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text + " more"), (4, text), (3, text + " again"), (None, "only one here has no id at all")]
    kept = overlap.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 2 and {tuple(r) for r in kept} == set(rows[2:])


def test_common_passage_brings_no_texts_together(spark, monkeypatch):
    # Made-up pairs of near copies; every text ends with the same passage.
    passage = " ".join(f"common{i}" for i in range(40))
    texts = [" ".join(f"w{pair}x{i}" for i in range(100)) + more + passage for pair in range(30) for more in (" ", " more ")]
    written = {}

    def staged(frame, name):
        written[name] = overlap_staged(frame, name)
        return written[name]

    overlap_staged = overlap.staged
    monkeypatch.setattr(overlap, "staged", staged)
    found = overlap.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "sets").collect()
    component = {r.doc_id: r.sets.component for r in found}
    assert len(set(component.values())) == 30 and all(component[i] == component[i + 1] for i in range(0, 60, 2))
    assert written["overlap-placed"].count() == 60


def test_partners_share_early_shingles():
    for n in range(1, 250):
        for m in range(1, n + 1):
            common = next((s for s in range(m * 3 // 4, m + 1) if overlap.enough(s, n, m)), None)
            if common:  # in the worst case all that is not shared comes first
                shared = overlap.least_early(n)
                assert shared >= overlap.least_early(m)
                assert n - common + shared <= overlap.early(n) <= n and m - common + shared <= overlap.early(m) <= m


def test_search_probes_long_lists():
    draw = np.random.default_rng(3)
    base = np.sort(draw.choice(10_000, 60, False))
    index = [np.unique(np.concatenate([np.delete(base, draw.choice(60, n % 25, False)), draw.choice(10_000, n % 7)])) for n in range(80)]
    sizes = np.array([len(i) for i in index])
    for query in index:
        expected = [i for i, other in enumerate(index) if overlap.enough(len(np.intersect1d(query, other)), len(query), len(other))]
        assert overlap.search(index, sizes, query, len(query)).tolist() == expected


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(129, 200), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 100 for i in [*range(101, 130), 200]}


def test_quality(docs, empty):
    found = {r.doc_id: r.quality for r in quality.measured(docs, "quality").collect()}
    for r in docs.collect():
        w = words(r.text)
        times = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if times[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        q = found[r.doc_id]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert quality.keep_good(empty).count() == 0


def test_personal_data(spark, empty):
    # Made-up addresses, numbers and credentials.
    text = 'Write to a.b@mail.example.com or +1 202 555 0143. From 10.0.0.1, card 4111 1111 1111 1111, token = "0123456789abcdef0123456789abcdef01234567" 300.1.1.1'
    found = [(text[s:e], personal.KINDS[k]) for s, k, e in personal.rule_spans(text)]
    assert found == [("a.b@mail.example.com", "email"), ("+1 202 555 0143", "phone"), ("10.0.0.1", "ip"), ("4111 1111 1111 1111", "card")]
    rows = spark.createDataFrame([(1, text, 9), (2, None, None), (3, "é 7", 3), (1, text, 9)], "doc_id long, text string, n_chars long")
    clean = {r.doc_id: r for r in personal.redacted(rows).collect()}
    assert clean[1].text == 'Write to [EMAIL] or [PHONE]. From [IP], card [CARD], token = "[SECRET]" 300.1.1.1'
    assert clean[1].n_chars == len(clean[1].text) and clean[2].text is None and clean[3].text == "é 7"
    assert personal.redacted(empty).count() == 0


def test_neighbours(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 16)) * draw.uniform(0.5, 2, size=(900, 1))
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (None, [1.0] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, k=20).collect()
    hits = 0
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        hits += len({r.vec_id for r in own} & set(order))
    assert hits >= 0.9 * 45 * 20 and len(found) == 45 * 20


def test_neighbours_keep_the_usual_dimension(spark):
    usual = [(i, [1.0 + i % 3, 2.0, 3.0]) for i in range(60)]
    cut_short = [(100 + i, [1.0 + i, 2.0]) for i in range(40)]  # made-up damage
    found = neighbours.nearest(spark.createDataFrame(usual + cut_short, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, k=5).collect()
    assert Counter(r.query_id for r in found) == {0: 5, 20: 5, 40: 5} and all(r.vec_id % 3 == 2 for r in found)


def test_archive_round_trip(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nb\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.example/ü x", tricky), (2, None, "same"), (3, "http://c.example", "same"), (4, "u", None), (5, "u", ""), (6, "u", "end\r\n"), (None, "u", "same")]
    openings = {7: "WARC/1.1\r\n", 8: "WARC/1.1\r\nb", 9: "\r\nWARC/1.1\r\n" + tricky, 10: "WARC/1.1\r\n\0cut\0"}
    pages += [(i, "u", text) for i, text in openings.items()]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"))
    found = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "w"), payloads=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {3: ("revisit", 2), 5: ("revisit", 4)}
    assert {i: bytes(r.payload).decode() for i, r in found.items() if r.record_type == "response"} == {1: tricky, 2: "same", 4: "", 6: "end\r\n", None: "same", **openings}


def test_mixing(docs, empty):
    out = mixing.with_copies(docs, mixing.plan(docs), "mix").collect()
    total = sum(len(words(r.text)) for r in docs.collect())
    assert all(r.mix.size == len(words(r.text)) and 0 <= r.mix.copies <= 2 for r in out)
    targets = {r.source: r.mix.target for r in out}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r.mix for r in out if r.source == source]
        assert abs(sum(m.size * m.copies for m in own) - target) <= max(m.size for m in own)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(empty).count() == 0


@pytest.mark.parametrize("preference", [None, "wish"])
def test_mixing_prefers(spark, preference):
    """Targets hold, and preferred documents are taken more often: longer ones, or those of a column."""
    draw = random.Random(8)
    rows = [(i, " ".join(["word"] * draw.choice([4, 100])), "s", draw.choice([0.2, 3.0])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, wish double")
    out = mixing.with_copies(docs, mixing.plan(docs, share=0.4, preference=preference), "mix", preference=preference).collect()
    assert sum(r.mix.size * r.mix.copies for r in out) == pytest.approx(0.4 * out[0].mix.source_size, abs=100)
    liked = lambda r: r.wish > 1 if preference else r.mix.size > 50
    shares = [np.mean([r.mix.copies for r in out if liked(r) == side]) for side in (True, False)]
    assert shares[0] > 2 * shares[1] > 0


def test_mixing_sorts_no_source_that_is_taken_whole(spark):
    rows = [(i, "a b c", "abc"[i % 3]) for i in range(300)] + [(i, "d e", "aa") for i in range(300, 310)]
    made = {r.source: r for r in mixing.plan(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 9, 1, 1)).collect()}
    assert made["aa"].target == 2 * made["aa"].source_size and made["aa"].whole == 2 and made["aa"].cut_bin is None
    assert made["a"].cut_bin is not None


def test_packing(docs, empty):
    pieces = packing.tokenized(docs, length=64).persist()
    rows = packing.packed(pieces, length=64).collect()
    assert len(rows) == pieces.count() and all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows)
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.1 * sum(r.length for r in rows) / 64 + 1
    assert packing.packed(packing.tokenized(empty)).count() == 0


def test_sequences_hold_the_tokens_of_the_texts(spark, docs):
    rows = corpus_pipeline.sequences(spark, docs, "").collect()
    encoding = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = Counter()
    for _, pieces in itertools.groupby(sorted((r for r in rows if r.doc_id not in (None, 7)), key=lambda r: (r.doc_id, r.piece)), key=lambda r: r.doc_id):
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids[-1] == packing.END_ID
        texts[encoding.decode(ids[:-1])] += 1
    assert texts == Counter(r.text or "" for r in docs.collect() if r.doc_id not in (None, 7))


def test_one_python_process_makes_and_numbers_pieces(spark, docs, monkeypatch):
    plans = []
    write = packing.staged
    monkeypatch.setattr(packing, "staged", lambda frame, name: plans.append(frame._jdf.queryExecution().executedPlan().toString()) or write(frame, name))
    rows = corpus_pipeline.sequences(spark, docs, "")
    plans.append(rows._jdf.queryExecution().executedPlan().toString())
    assert [p.count("MapInArrow") for p in plans] == [1, 0, 1]
    assert sorted(map(str, rows.drop("sequence_id", "offset").collect())) == sorted(map(str, packing.tokenized(docs).collect()))


def test_packing_plan_uses_every_piece():
    draw = random.Random(2)
    for _ in range(30):
        counts = {draw.randint(1, 64): draw.randint(1, 50) for _ in range(draw.randint(0, 30))}
        used: Counter = Counter()
        for group, times in packing.plan(counts, 64):
            assert sum(group) <= 64
            used.update({s: times * group.count(s) for s in set(group)})
        assert used == Counter(counts)


def test_shards(docs, empty):
    rows = shards.sharded(docs, shards=4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({r.text_crc32 for r in rows}) == len({(r.text_crc32, r.shard) for r in rows})
    assert shards.sharded(empty).count() == 0
    assert shards.place([(5, 0), (4, 1), (3, 2), (3, 3)], 2) == [0, 1, 1, 0]


def test_url_lists(spark):
    log = [("example.com", True, date(2024, 1, 5)), ("Example.com", False, date(2024, 2, 1)), ("http://b.org/x", None, date(2024, 1, 1)), (None, True, None)]
    asked = [("http://www.example.com/a", date(2024, 1, 5)), ("http://example.com/", date(2024, 2, 1)), ("http://notexample.com", date(2024, 1, 9)), ("http://b.org/x#y", date(2024, 3, 1)), (None, None), ("http://b.org/x", None)]
    captures = spark.createDataFrame([(i, *a) for i, a in enumerate([*asked, asked[0]])], "pattern int, url string, fetched date")
    found = url_lists.judged(captures, spark.createDataFrame(log, "pattern string, listed boolean, day date"))
    assert {r.pattern: r.matched for r in found.collect()} == {0: ["example.com"], 1: [], 2: [], 3: ["http://b.org/x"], 4: [], 5: [], 6: ["example.com"]}


def test_listed_url_with_fragment(spark):
    log = [("http://b.org/x#Part", True, date(2024, 1, 1)), ("#part", True, date(2024, 1, 1))]
    asked = ["http://b.org/x#Part", "http://b.org/x", "http://b.org/x#other", "http://b.org/y#Part", "no host"]
    captures = spark.createDataFrame([(u, date(2024, 3, 1)) for u in asked], "url string, fetched date")
    found = url_lists.judged(captures, spark.createDataFrame(log, "pattern string, listed boolean, day date"))
    assert {r.url: r.matched for r in found.collect()} == {u: ["http://b.org/x"] * (i < 3) for i, u in enumerate(asked)}


def test_url_lists_keep_clashing_columns(spark):
    """Columns that are called like those the lookup makes, and tables without rows."""
    schema, listed = "URL string, fetched date, found int, asked_url int, asked_at int, since int, matched int", "pattern string, listed boolean, day date"
    captures = spark.createDataFrame([("http://a.org/", date(2024, 1, 2), 1, 2, 3, 4, 5)] * 2, schema)
    log = spark.createDataFrame([("org", True, date(2024, 1, 1))], listed)
    found = url_lists.judged(captures, log)
    assert found.columns == ["URL", "fetched", "found", "asked_url", "asked_at", "since", "matched"]
    assert [tuple(r)[2:] for r in found.collect()] == [(1, 2, 3, 4, ["org"])] * 2
    assert [r.matched for r in url_lists.judged(captures, log.limit(0)).collect()] == [[], []]
    assert url_lists.judged(captures.limit(0), log).count() == 0


def test_url_lists_equal_brute_force(spark):
    """Every capture against every entry of a random log, in which entries come and go."""
    draw = np.random.default_rng(11)
    hosts = ["a.org", "x.a.org", "b.com", "c.b.com", "d.c.b.com", "com"]
    names = [*hosts, *(f"http://{h}/{p}" for h in hosts[:4] for p in ("", "p?q=1"))]
    log = sorted({(str(draw.choice(names)), int(draw.integers(0, 40))): bool(draw.integers(0, 2)) for _ in range(60)}.items())
    day = lambda n: date(2024, 1, 1) + timedelta(days=int(n))
    asked = [(i, f"http://{draw.choice(hosts[:5])}/{draw.choice(['', 'p?q=1', 'z'])}", int(draw.integers(0, 45))) for i in range(150)]
    found = url_lists.judged(
        spark.createDataFrame([(i, u, day(n)) for i, u, n in asked], "i int, url string, fetched date"),
        spark.createDataFrame([(p, on, day(n)) for (p, n), on in log], "pattern string, listed boolean, day date"),
    )
    expected = {}
    for i, url, at in asked:
        state = {p: on for (p, n), on in log if n <= at}  # the log is in order of days for each pattern
        host = url.split("/")[2]
        expected[i] = sorted(p for p, on in state.items() if on and (p == url or host == p or host.endswith("." + p)))
    assert {r.i: r.matched for r in found.collect()} == expected and any(expected.values())


def test_repeated_vectors_count_once(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=4).round(3).tolist()) for i in range(60)]
    search = lambda r: sorted(tuple(x) for x in neighbours.nearest(spark.createDataFrame(r, "vec_id long, embedding array<double>"), lambda i: i % 20 == 0, 5).collect())
    assert search(rows * 3) == search(rows) and len(search(rows)) == 15
    assert search([(0, None)]) == []


def test_archive_of_a_common_page(spark, tmp_path):
    """Copies of one page among others, a null page, an empty one and a long text."""
    texts = ["same"] * 50 + [None, "", "y" * 3_000_000, "other"]
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/archive")
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    first = {t or "": i for i, t in reversed(list(enumerate(texts)))}
    assert found == {i: ("response", None) if first[t or ""] == i else ("revisit", first[t or ""]) for i, t in enumerate(texts)}
    warc.write_archive(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_archive(spark, f"{tmp_path}/none").count() == 0
