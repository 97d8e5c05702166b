"""Repeat-visit operators.

A new visit's repeats are the same visitor's repeat visits with a larger session id. They are matched
with an inner equi-join on the visitor plus the id inequality, which adaptive execution can split when
one visitor is very busy; new visits without a repeat are added back from a per-visitor aggregate rather
than through an outer join whose preserved side could not be split. The earliest later repeat of each
new visit is found without listing those pairs at all (``earliest_later_repeat``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ["user_id", "new_session_id", "new_session_created_at", "repeat_session_id", "repeat_session_created_at"]


def split_new_repeat(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    new = sessions.where(F.col("is_repeat_session") == 0).select(
        "user_id", F.col("website_session_id").alias("new_session_id"), F.col("created_at").alias("new_session_created_at")
    )
    repeats = sessions.where(F.col("is_repeat_session") == 1).select(
        "user_id",
        F.col("website_session_id").alias("repeat_session_id"),
        F.col("created_at").alias("repeat_session_created_at"),
    )
    return new, repeats


def matched_pairs(sessions: DataFrame) -> DataFrame:
    """Each new visit with each later repeat visit of its visitor (inner)."""
    new, repeats = split_new_repeat(sessions)
    return new.join(repeats, "user_id").where(F.col("repeat_session_id") > F.col("new_session_id")).select(*PAIR_COLUMNS)


def repeat_pairs(sessions: DataFrame) -> DataFrame:
    """Each new visit with each later repeat visit; a new visit without one gives a row with NULL repeat."""
    new, repeats = split_new_repeat(sessions)
    last_repeat = repeats.groupBy("user_id").agg(F.max("repeat_session_id").alias("last_repeat_id"))
    lonely = (
        new.join(last_repeat, "user_id", "left")
        .where(F.col("last_repeat_id").isNull() | (F.col("last_repeat_id") < F.col("new_session_id")))
        .select(
            "user_id",
            "new_session_id",
            "new_session_created_at",
            F.lit(None).cast("long").alias("repeat_session_id"),
            F.lit(None).cast("timestamp_ntz").alias("repeat_session_created_at"),
        )
    )
    return matched_pairs(sessions).unionByName(lonely)


def _levels(bits: int) -> Column:
    """Array 0 .. L-1 of the block levels for 2**bits-way blocks, L being the first level whose parent
    shift reaches 64 bits: that top level has one parent for every 64-bit id (negative ones included)."""
    return F.sequence(F.lit(0), F.lit(-(-64 // bits) - 1))


def _blocks(column: str, bits: int) -> list[Column]:
    """``parent`` and ``child`` block numbers of an id at the row's ``level`` (arithmetic bit shifts,
    which keep id order). A shift of 64 or more would wrap around, so the top parent is the constant 0."""
    return [
        F.expr(f"CASE WHEN {bits} * (level + 1) >= 64 THEN 0L ELSE `{column}` >> ({bits} * (level + 1)) END").alias(
            "parent"
        ),
        F.expr(f"`{column}` >> ({bits} * level)").alias("child"),
    ]


def _blocked_minima(new: DataFrame, repeats: DataFrame, bits: int) -> DataFrame:
    """``user_id``, ``new_session_id``, ``second_at`` by the block levels of ``earliest_later_repeat``.

    Every row is repeated once per level, so all levels share one aggregate, one join and one final
    aggregate instead of a join per level.
    """
    levels = _levels(bits)
    at = new.select("user_id", "new_session_id", F.explode(levels).alias("level")).select(
        "user_id", "new_session_id", "level", *_blocks("new_session_id", bits)
    )
    minima = (
        repeats.select("user_id", "repeat_session_id", "repeat_session_created_at", F.explode(levels).alias("level"))
        .select("user_id", "level", *_blocks("repeat_session_id", bits), "repeat_session_created_at")
        .groupBy("user_id", "level", "parent", F.col("child").alias("repeat_child"))
        .agg(F.min("repeat_session_created_at").alias("second_at"))
    )
    keys = at.select("user_id", "level", "parent", "child").distinct()
    right = (
        keys.join(minima, ["user_id", "level", "parent"])
        .where(F.col("repeat_child") > F.col("child"))
        .groupBy("user_id", "level", "parent", "child")
        .agg(F.min("second_at").alias("second_at"))
    )
    found = at.join(right, ["user_id", "level", "parent", "child"])
    return found.groupBy("user_id", "new_session_id").agg(F.min("second_at").alias("second_at"))


def earliest_later_repeat(sessions: DataFrame, bits: int = 6) -> DataFrame:
    """Per new visit with a later repeat visit of its visitor: ``user_id``, ``new_session_id``,
    ``new_session_created_at`` (earliest, if the visit is repeated) and ``second_at``, the earliest time
    among the visitor's repeat visits with a larger id.

    Visitors with at most ``2**bits`` visits pair each new visit with their later repeats directly (at
    most that many rows per new visit). Busier visitors are never paired that way: their ids are cut
    into blocks of ``2**(bits*k)`` ids, k = 0, 1, ...; at level k a new visit meets only the per-block
    minima of the sibling blocks to its right inside its parent block (fewer than ``2**bits`` rows).
    Each later repeat lies in exactly one such sibling block at exactly one level, so the minimum over
    the levels is exact, and the rows per new visit stay bounded however many visits one visitor has.
    Only busy visitors' rows are repeated per level, and nothing is read before planning.
    """
    new, repeats = split_new_repeat(sessions)
    new = new.groupBy("user_id", "new_session_id").agg(F.min("new_session_created_at").alias("new_session_created_at"))
    busy = (
        sessions.groupBy("user_id").agg(F.count("*").alias("visits")).where(F.col("visits") > (1 << bits)).select("user_id")
    )
    quiet_pairs = new.join(busy, "user_id", "left_anti").join(repeats.join(busy, "user_id", "left_anti"), "user_id")
    direct = (
        quiet_pairs.where(F.col("repeat_session_id") > F.col("new_session_id"))
        .groupBy("user_id", "new_session_id")
        .agg(F.min("repeat_session_created_at").alias("second_at"))
    )
    blocked = _blocked_minima(new.join(busy, "user_id", "left_semi"), repeats.join(busy, "user_id", "left_semi"), bits)
    return new.join(direct.unionByName(blocked), ["user_id", "new_session_id"])


def first_return_gaps(sessions: DataFrame) -> DataFrame:
    """Per new visit with a repeat: user_id, new_session_id and calendar days to its earliest repeat."""
    first = earliest_later_repeat(sessions)
    return first.select(
        "user_id",
        "new_session_id",
        F.datediff(F.to_date("second_at"), F.to_date("new_session_created_at")).alias("days_first_to_second_session"),
    )
