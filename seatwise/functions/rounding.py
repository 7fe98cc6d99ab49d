"""Rounding and division as the report defines them.

``rnd(x, d)`` scales the double by 10^d, rounds to the nearest integer with
ties to even (``rint``) and scales back.  Each step of the report consumes the
previous step's rounded value and thresholds test rounded values, so this
exact form is part of the result; Spark's ``round`` (half up on the decimal
expansion) and ``bround`` differ from it on some fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x, digits: int) -> Column:
    """rint(x * 10^digits) / 10^digits on doubles; null stays null."""
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(num, den, digits: int | None = None) -> Column:
    """num / den as doubles, null when den is zero or either side is null."""
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return q if digits is None else rnd(q, digits)


def exact_sum_8(x) -> Column:
    """Exact sum of values rounded to 8 places: summed as integer units.

    Float sums depend on the order rows are added, which depends on
    partitioning; summing integers of 1e-8 makes equal losses tie exactly.
    Null terms are skipped and an all-null sum is 0.
    """
    units = F.rint(_col(x) * F.lit(1e8)).cast("long")
    return F.coalesce(F.sum(units), F.lit(0)).cast("double") / F.lit(1e8)
