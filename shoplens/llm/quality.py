"""Quality rules whose cut-offs follow the corpus.

Every text is measured (symbols, repeated lines, repeated eight-word passages, word length). Two base rules
are fixed: texts under 20 words and texts of which more than 30% of the words lie in repeated passages fail.
The other rules have no fixed cut-offs. A mergeable quantile sketch per language and source describes what is
usual there, and a text fails when a measure lies far outside the middle half of its group. Groups with few
texts use the merged sketch of their language, and rare languages that of the whole corpus.

Null, empty and blank texts have no words, so they fail. Null languages and sources are groups like others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.columns import annotated, free_name
from shoplens.llm.staging import documents, staged
from shoplens.llm.words import combine, covered, hash_slices, mix, split_words, sums, window_hashes

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: Rule name: (measure, least spread that the group is taken to have, whether low values fail too).
RULES = {
    "symbols": ("n_symbols / n_words", 0.03, False),
    "duplicate_lines": ("n_dup_lines / n_lines", 0.15, False),
    "word_length": ("word_chars / n_words", 0.75, True),
}
#: A value fails this many spreads (quartile distances) outside the quartiles.
FENCE = 4.0
#: A group needs so many texts for thresholds of its own.
MIN_GROUP = 200

MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def measures(texts) -> list[np.ndarray]:
    """The fields of ``MEASURES`` for a binary array of texts."""
    t = split_words(texts)
    total = len(texts)
    owner = t.owner()
    letters = (t.data & 0xC0) != 0x80
    spaces = (t.data == 0x20) | ((t.data >= 0x09) & (t.data <= 0x0D))
    n_lines, n_dup_lines = _repeated_lines(t, total)

    words = hash_slices(t.data, t.starts, t.ends)
    at = np.flatnonzero(t.inside(REPEAT_WORDS))
    windows = combine(window_hashes(words, REPEAT_WORDS)[at], mix(owner[at].astype(np.uint64)))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = covered(at[times[which] > 1], REPEAT_WORDS, len(words))
    return [
        t.counts,
        sums(letters & ~spaces, t.offsets),
        sums(_IS_SYMBOL[t.data], t.offsets),
        n_lines,
        n_dup_lines,
        np.bincount(owner[repeated], minlength=total),
    ]


def _repeated_lines(t, total: int) -> tuple[np.ndarray, np.ndarray]:
    """By text: lines that hold a word, and those of them equal to an earlier one."""
    breaks = np.flatnonzero(t.data == 0x0A)
    starts = np.sort(np.concatenate([t.offsets[:-1], breaks + 1]))
    owner = np.repeat(np.arange(total), np.diff(np.searchsorted(breaks, t.offsets)) + 1)
    ends = np.minimum(np.append(breaks, len(t.data))[np.searchsorted(breaks, starts)], t.offsets[1:][owner])
    used = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends, owner = starts[used], ends[used], owner[used]
    lines = combine(hash_slices(t.data, starts, ends), mix(owner.astype(np.uint64)))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(owner, minlength=total)
    return n_lines, n_lines - np.bincount(owner[first], minlength=total)


def measured(docs: DataFrame, out: str) -> DataFrame:
    """``docs`` with its measures in the struct column ``out``."""
    return annotated(docs, out, MEASURES, measures)


def _ratios(out: str) -> dict:
    expr = lambda text: F.expr(" / ".join(f"`{out}`.{part.strip()}" for part in text.split("/")))
    return {rule: F.when(F.col(out).n_words > 0, expr(text)) for rule, (text, _, _) in RULES.items()}


def thresholds(docs: DataFrame, out: str) -> DataFrame:
    """One row per language and source of measured ``docs``: lowest and highest accepted value by rule.

    Sketches are merged upwards, so the texts are read once whatever the number of levels.
    """
    ratios = _ratios(out)
    sketches = docs.select("lang", "source", *(r.alias(k) for k, r in ratios.items()))
    groups = staged(
        sketches.groupBy("lang", "source").agg(
            F.count(next(iter(ratios))).alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in ratios)
        ),
        "quality-sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in ratios)]
    by_lang = groups.groupBy("lang").agg(*merged).alias("l")
    overall = groups.agg(*merged)

    def fences(frame: DataFrame) -> list:
        made = []
        for rule, (_, least, both) in RULES.items():
            low, high = (F.when(frame.n > 0, F.kll_sketch_get_quantile_double(frame[rule], F.lit(q))) for q in (0.25, 0.75))
            reach = FENCE * F.greatest(high - low, F.lit(least))
            made.append(F.struct((low - reach if both else F.lit(float("-inf"))).alias("low"), (high + reach).alias("high")).alias(rule))
        return made

    whole = overall.select(F.struct(*fences(overall)).alias("whole"))
    lang = by_lang.select(F.col("lang").alias("of_lang"), F.when(F.col("n") >= MIN_GROUP, F.struct(*fences(by_lang))).alias("by_lang"))
    own = groups.select("lang", "source", F.when(F.col("n") >= MIN_GROUP, F.struct(*fences(groups))).alias("own"))
    joined = own.join(lang, own.lang.eqNullSafe(lang.of_lang), "left").join(F.broadcast(whole))  # one row
    return joined.select("lang", "source", F.coalesce("own", "by_lang", "whole").alias("fence"))


def judged(docs: DataFrame, out: str, limits: DataFrame) -> DataFrame:
    """Measured ``docs`` with ``base_failed``, ``failed`` (the rule names) and ``kept`` added to struct ``out``."""
    m = F.col(out)
    base = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    key_lang, key_source, fence = (free_name(docs, n) for n in ("limit_lang", "limit_source", "limit_fence"))
    limits = limits.toDF(key_lang, key_source, fence)
    joined = docs.join(
        limits, docs["lang"].eqNullSafe(limits[key_lang]) & docs["source"].eqNullSafe(limits[key_source]), "left"
    )
    outside = [
        F.when((ratio < F.col(fence)[rule]["low"]) | (ratio > F.col(fence)[rule]["high"]), F.lit(rule))
        for rule, ratio in _ratios(out).items()
    ]
    failed = F.array_compact(F.array(*outside))
    verdict = F.struct(f"{out}.*", base.alias("base_failed"), failed.alias("failed"), (~base & (F.size(failed) == 0)).alias("kept"))
    return joined.select(*docs.columns[:-1], verdict.alias(out))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``text``, ``lang``, ``source``) that pass every rule, columns unchanged."""
    out = free_name(docs, "quality")
    keyed = docs.select("lang", "source", "text")
    limits = staged(thresholds(measured(keyed, out), out), "quality-limits")
    return judged(measured(docs, out), out, limits).where(F.col(out).kept).select(*docs.columns)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "lang", "source", "text")
    rows = staged(measured(docs, "quality").drop("text"), "quality-measures")
    limits = staged(thresholds(rows, "quality"), "quality-limits")
    return judged(rows, "quality", limits).select("doc_id", "quality.*", "lang", "source")
