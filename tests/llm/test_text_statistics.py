"""Phrases, byte-pair codes and importance draws against plain Python versions, on small made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from shoplens.llm import byte_pairs, importance, phrases

SCHEMA = "doc_id long, text string, lang string, ids string, words string"


def made_rows():
    draw = random.Random(11)
    common = ["the", "The", "old", "bridge", "é", "über", "New", "york", "a", "a"]
    texts = [None, "", " \t\n", "one", "a a a a a a a a", "x" * 70_000, "don't  stop me\r\nnow!! 12345 你好 \U0001f600 ", "a,b;c\x0bd\x00e"]
    for _ in range(60):
        words = draw.choices(common, k=draw.randint(1, 120))
        for _ in range(draw.randint(0, 4)):
            words.insert(draw.randrange(len(words) + 1), "new York city hall")
        texts.append("".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words))
    rows = [(i, t, (None, "en", "und", "fr")[i % 4], "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[20], (None, texts[21], "en", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows, least, top):
    out = []
    for lang in {r[2] or "und" for r in rows}:
        counts = Counter()
        for piece in (p for r in rows if (r[2] or "und") == lang for p in re.split(r"[.,;:!?\x0A-\x0D]", lowered(r[1]))):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(v for k, v in counts.items() if len(k) == 1)
        candidates = {k: v for k, v in counts.items() if len(k) > 1 and v >= least}
        found = []
        for phrase, a in candidates.items():
            inside = lambda p: any(p[i : i + len(phrase)] == phrase for i in range(len(p) - len(phrase) + 1))
            if any(len(p) > len(phrase) and v >= a and inside(p) for p, v in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(5, 2000), (40, 7)])
def test_collocations(docs, least, top):
    rows = made_rows()
    found = phrases.collocations(phrases.flows(docs, least), top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, top) != []


def test_phrases_of_no_texts(empty):
    assert phrases.collocations(phrases.flows(empty)).count() == 0


def test_scores_past_64_bits(spark):
    huge = 6 * 10**12
    rows = [("en", "", 0, 10 * huge), ("en", "a", 1, huge), ("en", "b", 1, huge - 1), ("en", "a b", 2, huge - 7)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert found.score == 1000 * (huge - 7) * 10 * huge // (huge * (huge - 1))


@pytest.fixture(scope="module")
def encoding():
    """The vocabulary in the library that defines its ids."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_pairs.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)).ranks
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_token_ids(docs, empty, encoding):
    rows = byte_pairs.decoded(byte_pairs.encoded(docs, "codes"), "codes").collect()
    assert len(rows) == len(made_rows()) and {r.ids for r in rows} == {"clash", None}
    for r in rows:
        assert r.codes == encoding.encode_ordinary(r.text or "") and r.decoded.decode() == (r.text or "")
    assert byte_pairs.decoded(byte_pairs.encoded(empty, "codes"), "codes").count() == 0


def ids_of(texts):
    known = byte_pairs.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    return byte_pairs.encode(pa.array(texts, pa.binary()), known, byte_pairs.character_kinds()).to_pylist()


def test_every_character(encoding):
    """Alone and between letters, digits, spaces and signs."""
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}-{c}{c}" for c in characters[at : at + 5000]) for at in range(0, len(characters), 5000)]
    assert ids_of([t.encode() for t in texts]) == [encoding.encode_ordinary(t) for t in texts]


def test_mixed_endings_and_spaces(encoding):
    draw = random.Random(4)
    parts = ["'", "'s", "'t", "re", "ve", "'ll", "d", "m", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "!", "\u3000", "你", "\U0001f600", "the "]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(5000)] + ["x" * 3000, "ab" * 400, " " * 100]
    assert ids_of([t.encode() for t in texts]) == [encoding.encode_ordinary(t) for t in texts]
    assert ids_of([b"a\xffb", b"\xe4\xbd"]) == [encoding.encode_ordinary(t) for t in ("a\ufffdb", "\ufffd")]


def plain_scores(rows, target, longest):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return [zlib.crc32(r.encode()) % 10000 for r in runs], len(words)

    s, t = (Counter(b for text in texts for b in buckets(text)[0]) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = []
    for r in rows:
        found, n = buckets(r[1])
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if r[0] is None else r[0]}".encode()).hexdigest()[:8], 16)
        out.append((r[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n >= 20))
    return out


@pytest.mark.parametrize("longest", [1, 3])
def test_importance(spark, docs, empty, longest):
    target = [None, "the old bridge in New York", "city hall, é"]
    of_target = spark.createDataFrame([(t,) for t in target], "text string")
    expected = plain_scores(made_rows(), target, longest)
    found = importance.resampled(docs, of_target, percent=30, longest=longest).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(expected, key=key)
    able = sorted((r for r in expected if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = sorted((r.rank, r.doc_id) for r in found if r.rank)
    assert drawn == [(i + 1, r[0]) for i, r in enumerate(able[: 30 * len(able) // 100])] != []
    assert importance.resampled(empty, of_target).count() == 0 == importance.resampled(docs, empty).where("score is null").count()


def test_ranks_across_segments(spark):
    """Many equal scores, and ids in no order, over far more segments than usual."""
    draw = random.Random(3)
    rows = [(draw.randrange(10**6), 1, 0, draw.choice([5, 5, 5, 6, 7, -3]), i % 9 > 0) for i in range(5000)] + [(None, 1, 0, 5, True)] * 3
    scores = spark.createDataFrame(rows, "doc_id long, n_features long, weight long, score long, long_enough boolean").repartition(5)
    found = importance.ranked(scores, percent=80, stride=7).collect()
    able = sorted((-s, i is None, i or 0) for i, _, _, s, long_enough in rows if long_enough)
    ranked = sorted((r.rank, -r.score, r.doc_id is None, r.doc_id or 0) for r in found if r.rank)
    assert len(found) == len(rows) and ranked == [(i + 1, *r) for i, r in enumerate(able[: 80 * len(able) // 100])]


def test_checksums_of_word_slices():
    data = np.frombuffer(b"ab" + b"xyz" * 100 + b"c", np.uint8)
    starts, ends = np.array([0, 2, 5, 302, 3]), np.array([2, 302, 5, 303, 80])
    found = importance.crc32_slices(data, starts, ends, np.zeros(5, np.uint32))
    assert found.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
