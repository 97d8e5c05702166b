"""Column expressions with the shop reports' exact semantics.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation and can be
pushed down or folded by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the two halves of a before/after comparison, sorted in time order.
BEFORE, AFTER = "A.Pre", "B.Post"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trimmed, lower-case text; NULL stays NULL."""
    return F.lower(F.trim(col(c), F.lit(" \t\n\r\f\v")))


def at(day: str) -> Column:
    """Midnight of a calendar day as a ``timestamp_ntz`` literal (folded at planning time)."""
    return F.lit(day).cast("timestamp_ntz")


def after(c, day: str) -> Column:
    return col(c) > at(day)


def before(c, day: str) -> Column:
    return col(c) < at(day)


def between_open(c, start: str, end: str) -> Column:
    """start < c < end, both bounds exclusive."""
    return (col(c) > at(start)) & (col(c) < at(end))


def between_closed(c, start: str, end: str) -> Column:
    """start <= c <= end; the end bound is its first instant only."""
    return (col(c) >= at(start)) & (col(c) <= at(end))


def half_open(c, start: str, end: str) -> Column:
    """start <= c < end."""
    return (col(c) >= at(start)) & (col(c) < at(end))


def rate(n, d, places: int = 4) -> Column:
    """n / d rounded half up to ``places`` decimals, as a double; NULL when d is 0 or NULL.

    Works for counts and for money with at most two decimals. The quotient is rounded in exact
    decimal integer arithmetic, so no binary or intermediate decimal rounding can move a tie.
    Expects n >= 0. Column names are compiled into one SQL expression (a single call into the JVM).
    """
    scale = 10**places
    if isinstance(n, str) and isinstance(d, str):
        num, den = f"CAST(`{n}` * 100 AS DECIMAL(38,0))", f"CAST(`{d}` * 100 AS DECIMAL(38,0))"
        top, bottom = f"({num} * {2 * scale} + {den})", f"({den} * 2)"
        return F.expr(
            f"CASE WHEN {den} != 0 THEN CAST(({top} - {top} % {bottom}) / {bottom} AS BIGINT) / {scale}D END"
        )
    num = (col(n) * 100).cast("decimal(38,0)")
    den = (col(d) * 100).cast("decimal(38,0)")
    top = num * (2 * scale) + den
    bottom = den * 2
    steps = ((top - top % bottom) / bottom).cast("long")
    return F.when(den != 0, steps / F.lit(scale))


def sunday_week(ts) -> Column:
    """Week of the year 0-53 with weeks starting on Sunday; days before the year's first Sunday are week 0."""
    return ((F.dayofyear(col(ts)) + 7 - F.dayofweek(col(ts))) / 7).cast("int")


def week_sunday(ts) -> Column:
    """The Sunday that starts the (Sunday to Saturday) week of ``ts``; keeps weeks whole across New Year."""
    return F.date_sub(F.to_date(col(ts)), F.dayofweek(col(ts)) - 1)


def monday_weekday(ts) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(ts))


def split_period(ts, split_day: str, before_label: str = BEFORE, after_label: str = AFTER) -> Column:
    """``before_label`` for times before the split day's midnight, else ``after_label``."""
    return F.when(col(ts) < at(split_day), F.lit(before_label)).otherwise(F.lit(after_label))


def flag(pred: Column) -> Column:
    """0/1 integer flag; a NULL predicate gives 0."""
    return F.when(pred, 1).otherwise(0)


def first_match(rules, default=None) -> Column:
    """Label of the first (label, predicate) rule that holds, else ``default`` (NULL if None)."""
    expr = None
    for label, pred in rules:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# Coefficients of the Abramowitz and Stegun approximation 7.1.26 of erf(x) for x >= 0 (absolute error
# below 1.5e-7): erfc(x) ~ (a1 t + a2 t^2 + a3 t^3 + a4 t^4 + a5 t^5) exp(-x^2), t = 1 / (1 + p x).
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def two_sided_normal_p(z) -> Column:
    """Two-sided p value of a standard normal score: P(|Z| >= |z|) = erfc(|z| / sqrt(2)); NULL stays NULL."""
    x = F.abs(col(z)) / F.lit(2.0**0.5)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERF_P) * x)
    poly = F.lit(0.0)
    for a in reversed(ERF_A):
        poly = (poly + F.lit(a)) * t
    return poly * F.exp(-x * x)


def two_proportion_z(x1, n1, x2, n2) -> Column:
    """Pooled two-proportion z score of x2/n2 against x1/n1; NULL when either group is empty or the
    pooled rate is 0 or 1 (no variance)."""
    p1, p2 = col(x1) / col(n1), col(x2) / col(n2)
    pooled = (col(x1) + col(x2)) / (col(n1) + col(n2))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / col(n1) + F.lit(1.0) / col(n2)))
    return F.when((col(n1) > 0) & (col(n2) > 0) & (se > 0), (p2 - p1) / se)
