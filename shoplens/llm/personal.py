"""Find personal data by rules and by a classifier trained without hand-made labels.

Four kinds have exact rules (``email``, ``ip``, ``card``, ``phone``); their spans always count. Other strings
are only candidates: phone numbers without a country code (``local_phone``) and credentials (``secret``).
Labelers vote on each candidate: a regular expression for its shape, a gazetteer of words that name such
data, and its context in the text. Expectation maximisation over the counts of all vote patterns of the corpus estimates how
reliable each labeler is, and its posteriors train a naive Bayes classifier on votes and features
of the span. The classifier decides which candidates are spans.

The corpus is summed up in one count per combination of votes and features, of which there is a fixed number.
Spans count code points, end exclusive. Null, empty and blank texts have none.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.columns import annotated, free_name
from shoplens.llm.staging import documents

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("local_phone", "secret")
KINDS = RULE_KINDS + LEARNED_KINDS

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![0-9.+-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]{0,64}[0-9])[A-Za-z0-9_+/=-]{20,}+")

#: Words that name a credential or a phone number, in the languages of web text that is common here.
GAZETTEER = {
    "secret": {"token", "key", "apikey", "api_key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential"},
    "local_phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "cell", "telefon", "téléphone", "teléfono"},
}
_WORD = re.compile(r"\w+")
_MIXED_PHONE = re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|([0-9]{3})([ .-])[0-9]{3}\2[0-9]{4}")
_HEX = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ghp_|sk-|xox[a-z]-)[\w-]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part ends at the sign and reaches back to the last character that can't be in one.
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the spans that exact rules find; kind is an index of ``KINDS``."""
    found = [(s, 0, e) for s, e in _emails(text)]
    small = lambda part: int(part.lstrip("0")[:4] or 0) < 256
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def candidates(text: str, taken: list[tuple[int, int, int]]):
    """``(start, kind, end, features)`` of learned kinds outside ``taken``; features are small integers, votes first.

    A vote is 1 for, 0 against, 2 for no opinion.
    """
    for kind, pattern in ((4, _LOCAL_PHONE), (5, _SECRET)):
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(s < end and start < e for s, _, e in taken):
                continue
            before, value = text[max(0, start - 40) : start], m[0]
            words = {w.lower() for w in _WORD.findall(before)[-3:]}
            shape = (_MIXED_PHONE if kind == 4 else _HEX).fullmatch(value) is not None
            named = 1 if words & GAZETTEER[KINDS[kind]] else 2
            assigned = before.rstrip()[-1:] in ('"', "'", "=", ":")
            context = 1 if assigned else (0 if before[-1:] in ("/", "-", "_", "&", "?") else 2)
            varied = len(set(value)) >= 6
            digits = sum(c.isdigit() for c in value) * 4 // len(value)
            yield start, kind, end, (int(shape), named, context, int(varied), min(digits, 3), min(len(value) // 16, 3))


def _texts(array: pa.Array):
    """``(index, text)`` of the texts that can hold personal data: those with a digit or an at sign."""
    for i, raw in enumerate(array):
        if (data := raw.as_buffer()) is not None and _ANY.search(data):
            yield i, bytes(data).decode("utf-8", "replace")


_ANY = re.compile(rb"[0-9@]")

#: Labelers come first among the features.
LABELERS = 4
Model = dict[int, tuple[float, list[dict[int, float]]]]


def pattern_counts(docs: DataFrame) -> dict[tuple, int]:
    """Number of candidates in the corpus by kind and features."""

    def count(batches):
        seen: dict[tuple, int] = defaultdict(int)
        for batch in batches:
            for _, text in _texts(batch.column(0)):
                for _, kind, _, features in candidates(text, rule_spans(text)):
                    seen[kind, *features] += 1
        yield pa.RecordBatch.from_arrays([pa.array([list(k) for k in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["key", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "key array<int>, n long")
    return {tuple(r.key): r.n for r in found.groupBy("key").agg(F.sum("n").alias("n")).collect()}


def fit(counts: dict[tuple, int], rounds: int = 50) -> Model:
    """By kind: log odds of a span and, for each feature, log odds by value.

    Expectation maximisation runs on the votes alone. The classifier is then fitted on all features, with the
    posteriors as weights. Half a pseudo-count each way keeps values seen rarely from deciding.
    """
    model = {}
    for kind in {k[0] for k in counts}:
        rows = [(k[1:], n) for k, n in sorted(counts.items()) if k[0] == kind]
        features, n = np.array([f for f, _ in rows]), np.array([c for _, c in rows], float)
        votes = features[:, :LABELERS]
        belief = np.clip((1 + (votes == 1).sum(1)) / (2 + (votes != 2).sum(1)), 0.05, 0.95)
        for _ in range(rounds):
            belief = _odds(votes, *_tables(votes, n, belief))
        model[kind] = _tables(features, n, belief)
    return model


def _tables(features: np.ndarray, n: np.ndarray, belief: np.ndarray) -> tuple[float, list[dict[int, float]]]:
    yes, no = n * belief, n * (1 - belief)
    prior = float(np.log((yes.sum() + 1) / (no.sum() + 1)))
    rate = lambda w, hit: (w[hit].sum() + 0.5) / (w.sum() + 1.5)
    return prior, [{int(v): float(np.log(rate(yes, c == v) / rate(no, c == v))) for v in np.unique(c)} for c in features.T]


def _odds(features: np.ndarray, prior: float, tables: list[dict[int, float]]) -> np.ndarray:
    score = prior + sum(np.array([t[int(v)] for v in c]) for c, t in zip(features.T, tables))
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def is_span(model: Model, kind: int, features: tuple) -> bool:
    if kind not in model:
        return False
    prior, tables = model[kind]
    return prior + sum(t.get(v, 0.0) for v, t in zip(features, tables)) > 0


def spans(text: str, model: Model) -> list[tuple[int, int, int]]:
    """All spans of a text as ``(start, kind, end)``, in order."""
    found = rule_spans(text)
    return sorted(found + [(s, k, e) for s, k, e, f in candidates(text, found) if is_span(model, k, f)])


SPANS = T.StructType([T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.StringType()), T.StructField("end", T.IntegerType())])))])


def with_spans(docs: DataFrame, model: Model, out: str) -> DataFrame:
    """``docs`` with struct ``out`` whose field ``spans`` lists start, kind and end of all personal data."""

    def find(texts: pa.Array):
        rows: list[list] = [[] for _ in range(len(texts))]
        for i, text in _texts(texts):
            rows[i] = [{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans(text, model)]
        return [pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])))]

    return annotated(docs, out, SPANS, find)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets; ``n_chars`` follows where it exists."""
    model, out = fit(pattern_counts(docs)), free_name(docs, "redacted")

    def mask(texts: pa.Array):
        made = texts.to_pylist()
        for i, text in _texts(texts):
            parts, done = [], 0
            for start, kind, end in spans(text, model):
                if end > done:
                    parts += [text[done:start], f"[{KINDS[kind].upper()}]"] if start >= done else []
                    done = end
            if done:
                made[i] = "".join([*parts, text[done:]]).encode()
        return [pa.array(made, pa.binary())]

    masked = annotated(docs, out, T.StructType([T.StructField("text", T.BinaryType())]), mask)
    text = F.col(out)["text"].cast("string")
    fresh = {"text": text, "n_chars": F.when(F.col("n_chars").isNotNull(), F.length(text)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": text}
    return masked.select(*[fresh[c].alias(c) if c in fresh else c for c in docs.columns])


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of every document; ``base_sha256`` covers those of the exact rules."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = with_spans(docs, fit(pattern_counts(docs)), "found").select("doc_id", F.col("found.spans").alias("all"))
    line = lambda rows: F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("all", lambda s: s.kind.isin(*RULE_KINDS))
    count = lambda kind: F.size(F.filter("all", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(line(base), 256).alias("base_sha256"), line(F.col("all")).alias("spans"), *counts[4:])
