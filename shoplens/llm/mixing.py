"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

A source's target is a number of words. Each of its documents gets the whole copies that the target holds of
the source, and a fixed-size sample gets one more: documents are ordered by random odds divided by their
inclusion odds and taken in that order until the target's words are reached. Inclusion odds follow a preference, by
default the square root of a document's words: longer texts hold more context, and very short ones are taken less
often. The random odds derive from the document itself and a seed, so reruns agree.

The cut between taken and untaken documents comes from sums over bins of the order, and only the bin that
holds the cut is sorted; no task sees a whole source. A source that takes whole copies only has no cut. Documents without words are never taken. Sources are
compared by code point, null last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import free_name
from shoplens.llm.staging import documents, staged

WEIGHTS = (5, 2, 1)
#: Words of the whole mix, as a share of all words, and the most copies that a source can have.
SHARE, MOST_COPIES = 1.5, 2
BINS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _size() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _preference(column: str | None, size: F.Column) -> F.Column:
    """How much more often a document is taken than others of its source, in whole numbers."""
    return F.greatest(F.floor(F.lit(1000) * F.col(column)) if column else F.floor(F.sqrt(size)), F.lit(1)).cast("long")


def _chance(seed: int) -> F.Column:
    """A random number between 0 and 1 that derives from the document."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)


def _order(included, even, preference, chance):
    """Position of a document in its source's order, from 0 to 1: its random odds divided by its inclusion odds.

    ``included`` is the share of its source's words that the sample takes, and ``even`` scales preferences such that
    documents taken by them add up to this share. Inclusion odds count relative to those of the source, which spreads
    every source over the bins.
    """
    bounded = lambda share: F.greatest(F.least(share, F.lit(1 - 1e-9)), F.lit(1e-12))
    usual, wanted = bounded(included), bounded(included * even * preference)
    ratio = chance / (1 - chance) * (usual / (1 - usual)) * ((1 - wanted) / wanted)
    return ratio / (1 + ratio)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source_size`` and ``target`` by source; weights repeat in the order of the sources.

    A target stops at ``most`` times its source's size; what is above goes to the others by weight. That is
    one common level of words a weight: sources are ordered by the level at which they fill up, and the
    first level that leaves the next source unfilled is the one. One row a source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    everything, before = Window.partitionBy(), Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left_words = F.least(F.lit(share), F.lit(most)) * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left_words / left_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(most * F.col("source_size").cast("double"), F.coalesce(level, F.col("full_at")) * F.col("weight"))
    return rows.select(*sizes.columns, target.alias("target"))


def plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES, seed: int = 17, preference: str | None = None) -> DataFrame:
    """One row per source: size, target, whole copies, share of one more copy, and where its order is cut."""
    wished = [F.col(preference).alias("wish")] if preference else []
    sized = docs.select("source", _size().alias("size"), _chance(seed).alias("chance"), *wished)
    sized = sized.select("source", "size", "chance", _preference("wish" if preference else None, F.col("size")).alias("preference"))
    # Texts are read once; what follows needs numbers only.
    sized = staged(sized, "mix-documents")
    columns = ["source", "size", _order(F.col("included"), F.col("even"), F.col("preference"), F.col("chance")).alias("at")]
    preferred = F.sum(F.col("size") * F.col("preference"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), (F.sum("size") / F.greatest(preferred, F.lit(1))).alias("even"))
    targets = source_targets(staged(sizes, "mix-sizes"), weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(copies + 1e-9)).withColumn("included", F.greatest(copies - F.col("whole"), F.lit(0.0)))
    targets = staged(targets.withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    rows = staged(_with_source(sized, targets).select(*columns), "mix-order").withColumn("bin", F.floor(F.col("at") * BINS))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    # The last document taken may pass the target by half its words, so less than half a word takes none.
    cut = _with_source(bins.withColumn("upto", upto), targets.where("wanted >= 0.5")).where(F.col("upto") >= F.col("wanted"))
    cut = cut.groupBy("source").agg(F.min_by(F.struct("bin", (F.col("upto") - F.col("words")).alias("before"), "wanted"), "bin").alias("cut"))
    cut = staged(cut.select("source", F.col("cut.bin").alias("cut_bin"), "cut.before", "cut.wanted"), "mix-bins")
    inside = _with_source(rows, cut).where(F.col("bin") == F.col("cut_bin"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("at")) - F.col("size") / 2
    last = inside.withColumn("reached", reached).where(F.col("reached") <= F.col("wanted")).groupBy("source").agg(F.max("at").alias("cut_at"))
    return staged(_with_source(_with_source(targets, cut.drop("before", "wanted"), "left"), last, "left").drop("wanted"), "mix-plan")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null matches null; ``right`` has one row a source."""
    key = free_name(left, "right_source")
    right = right.select(F.col("source").alias(key), *[c for c in right.columns if c != "source" and c not in left.columns])
    return left.join(right, left["source"].eqNullSafe(right[key]), how).drop(key)


def with_copies(docs: DataFrame, made: DataFrame, out: str, seed: int = 17, preference: str | None = None) -> DataFrame:
    """``docs`` with struct ``out``: its size, its source's size and target, and the copies that the mix takes."""
    key, row = free_name(docs, "mix_source"), free_name(docs, "mix_plan")
    made = made.select(F.col("source").alias(key), F.struct(*[c for c in made.columns if c != "source"]).alias(row))
    p = F.col(row)

    def info(size: F.Column) -> F.Column:
        at = _order(p.included, p.even, _preference(preference, size), _chance(seed))
        cell = F.floor(at * BINS)
        more = (cell < p.cut_bin) | ((cell == p.cut_bin) & (at <= F.coalesce(p.cut_at, F.lit(-1.0))))
        copies = F.when(size > 0, p.whole + F.coalesce(more, F.lit(False)).cast("long")).otherwise(0)
        return F.struct(size.alias("size"), p.source_size.alias("source_size"), p.target.alias("target"), copies.alias("copies"))

    # As the argument of a function, the words are counted once and not wherever the number is used.
    found = F.get(F.transform(F.array(_size()), info), F.lit(0)).alias(out)
    return docs.join(made, docs["source"].eqNullSafe(made[key]), "left").select(*docs.columns, found)


def mixed(docs: DataFrame, seed: int = 17, preference: str | None = None, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged."""
    out = free_name(docs, "mix")
    taken = with_copies(docs, plan(docs, seed=seed, preference=preference, **options), out, seed, preference).where(F.col(out).copies > 0)
    return taken.withColumn(out, F.explode(F.array_repeat(F.lit(1), F.col(out).copies.cast("int")))).drop(out)


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    m = F.col("mix")
    return with_copies(docs, plan(docs), "mix").select("doc_id", m.size.alias("size"), m.source_size.alias("source_size"), m.target.alias("target"), (m.size * m.copies).alias("taken"))
