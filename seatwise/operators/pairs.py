"""Per (cinema, film) aggregation: the first-pass profile and the sums that
feed the second-pass metrics.

Both passes aggregate the same cleaned rows, so they are computed in one
grouped aggregation: the first pass counts every row of the pair, the second
pass sums only rows that a keep condition retains.  Spark runs the
aggregation partially on each partition before the shuffle, so a hot cinema
or film adds only one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from seatwise.functions.rounding import ratio
from seatwise.operators.cleaning import is_empty_session
from seatwise.schema import MONEY_SUM

PAIR = ["cinema", "film"]


def money_sum(col) -> Column:
    """Exact decimal sum of non-null money, 0 when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _kept_aggs(name: str, keep: Column) -> list[Column]:
    return [
        F.count_if(keep).alias(f"{name}__session_count"),
        F.coalesce(F.sum(F.when(keep, F.col("seats"))), F.lit(0)).cast("long").alias(f"{name}__seats"),
        F.coalesce(F.sum(F.when(keep, F.col("admissions"))), F.lit(0)).cast("long").alias(f"{name}__admissions"),
        money_sum(F.when(keep, F.col("revenue"))).alias(f"{name}__revenue"),
    ]


def pair_sums(clean: DataFrame, scope=(), keeps: dict[str, Column] | None = None) -> DataFrame:
    """One row per (scope, cinema, film) of rows with a cinema.

    ``session_count``, ``seats``, ``admissions`` and ``revenue`` cover every
    row (the first pass).  For each named keep condition the same four sums
    are added over the kept rows only, as ``<name>__<measure>``.
    """
    keeps = {"retained": ~is_empty_session()} if keeps is None else keeps
    aggs = [
        F.count(F.lit(1)).alias("session_count"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("admissions").cast("long").alias("admissions"),
        money_sum("revenue").alias("revenue"),
    ]
    for name, keep in keeps.items():
        aggs.extend(_kept_aggs(name, keep))
    return clean.where(F.col("cinema").isNotNull()).groupBy(*scope, *PAIR).agg(*aggs)


def kept_pairs(sums: DataFrame, name: str = "retained", scope=(), sparse_max=2) -> DataFrame:
    """Second-pass pair sums: pairs that are not sparse and keep a row.

    ``sparse_max`` is a number or a column (a threshold per scope).
    """
    limit = sparse_max if isinstance(sparse_max, Column) else F.lit(sparse_max)
    return (sums
            .where((F.col("session_count") > limit) & (F.col(f"{name}__session_count") > 0))
            .select(*scope, *PAIR,
                    *[F.col(f"{name}__{m}").alias(m) for m in ("session_count", "seats", "admissions", "revenue")]))


def with_cinema_totals(pairs: DataFrame, scope=()) -> DataFrame:
    """Add the cinema's totals to each of its pairs.

    A window over the pair table (one partition per cinema, holding one row
    per film) replaces the aggregate-and-join-back of a two-table design.
    """
    w = Window.partitionBy(*scope, "cinema")
    return pairs.withColumns({
        "cinema_sessions": F.sum("session_count").over(w),
        "cinema_seats": F.sum("seats").over(w),
        "cinema_admissions": F.sum("admissions").over(w),
        "cinema_revenue": F.sum("revenue").over(w).cast(MONEY_SUM),
    })


def with_shares(df: DataFrame, occupancy_digits: int) -> DataFrame:
    return df.withColumns({
        "seat_share": ratio("seats", "cinema_seats", 6),
        "admission_share": ratio("admissions", "cinema_admissions", 6),
        "revenue_share": ratio("revenue", "cinema_revenue", 6),
        "occupancy": ratio("admissions", "seats", occupancy_digits),
    }).withColumn("benefit_index", ratio("revenue_share", "seat_share", 6))


def pair_profile(sums: DataFrame, scope=()) -> DataFrame:
    """First-pass profile: every pair of the cleaned rows with its shares."""
    cols = ["session_count", "seats", "admissions", "revenue",
            "cinema_sessions", "cinema_seats", "cinema_admissions", "cinema_revenue",
            "seat_share", "admission_share", "revenue_share", "occupancy", "benefit_index"]
    return (with_cinema_totals(sums.select(*scope, *PAIR, "session_count", "seats", "admissions", "revenue"), scope)
            .transform(lambda d: with_shares(d, 4))
            .select(*scope, *PAIR, *cols))


def is_sparse(sparse_max: int = 2) -> Column:
    return F.col("session_count") <= sparse_max


def is_cold(min_occupancy: float = 0.25, max_seat_share: float = 0.08, min_benefit: float = 2.3) -> Column:
    """Niche film selling unusually well, tested on the rounded profile values.

    A ratio with a zero denominator counts as infinite: its ``>=`` test passes
    exactly when the numerator is positive.
    """
    occupancy_ok = (F.col("occupancy") >= min_occupancy) | (
        (F.col("seats") == 0) & (F.col("admissions") > 0))
    share_ok = F.coalesce(F.col("seat_share") <= max_seat_share, F.lit(False))
    benefit_ok = (F.col("benefit_index") >= min_benefit) | (
        (F.col("seat_share") == 0) & (F.col("revenue_share") > 0))
    return F.coalesce(occupancy_ok, F.lit(False)) & share_ok & F.coalesce(benefit_ok, F.lit(False))


def sparse_pairs(profile: DataFrame, sparse_max: int = 2, scope=()) -> DataFrame:
    """Pairs with one or two sessions over the whole range."""
    return profile.where(is_sparse(sparse_max)).select(*scope, *PAIR, "session_count")


def cold_pairs(profile: DataFrame, scope=(), **thresholds) -> DataFrame:
    """Candidates for block bookings; nothing is removed here."""
    return profile.where(is_cold(**thresholds)).select(
        *scope, *PAIR, "session_count", "occupancy", "seat_share", "revenue_share", "benefit_index")


def pair_flags(profile: DataFrame, sparse_max: int = 2, scope=(), **cold_limits) -> DataFrame:
    """(cinema, film) with its sparse and cold flags, fixed before exclusions."""
    return profile.select(*scope, *PAIR, is_sparse(sparse_max).alias("is_sparse"), is_cold(**cold_limits).alias("is_cold"))
