"""Each film's share of a cinema's admissions in a week that has not begun.

What a film draws everywhere says more about next week than its last week in one
cinema, and a film that opens in mid-week has fewer days.  A pair's share is
therefore estimated from its own admissions since the film's release, drawn to the
film's share over all cinemas that show it, and weighted by its days on release.
How strongly to draw, and what to expect of a film without a past, is learnt from
the weeks before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.operators.metrics import film_metrics
from seatwise.operators.pairs import PAIR, kept_pairs, pair_sums
from seatwise.operators.ranking import materialize

# Admissions that a film's share over all cinemas counts for, beside a pair's own.
MARKET_WEIGHTS = (100.0, 1_000.0, 10_000.0, 100_000.0)
# A film without a past, as a multiple of the median film.
OPENINGS = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0)
BACKTEST_WEEKS = 2


def _evidence(daily: DataFrame, listed: DataFrame, releases: DataFrame, week: dt.date) -> DataFrame:
    """What is known before ``week`` about the ``listed`` pairs of that week.

    ``own`` and ``base`` are the admissions of the pair and of its cinema since the
    film's release, ``market`` is the film's share over all cinemas, ``typical`` the
    median film's, and ``open`` the part of the week that the film is on release.
    """
    past = daily.where(F.col("file_date") < F.lit(week))
    # One entry a day for each cinema.
    days = (past.groupBy("cinema", "file_date").agg(F.sum("admissions").alias("admissions"))
            .groupBy("cinema").agg(F.collect_list(F.struct("file_date", "admissions")).alias("_days")))
    films = (past.groupBy(*PAIR).agg(F.collect_list(F.struct("file_date", "admissions")).alias("_own")))
    since = lambda entries: F.aggregate(
        F.filter(entries, lambda e: F.col("released").isNull() | (e["file_date"] >= F.col("released"))),
        F.lit(0.0), lambda total, e: total + e["admissions"])
    pairs = (listed.join(releases, "film", "left").join(days, "cinema", "left").join(films, PAIR, "left")
             .withColumn("own", F.greatest(F.coalesce(since("_own"), F.lit(0.0)), F.lit(0.0)))
             .withColumn("base", F.greatest(F.coalesce(since("_days"), F.lit(0.0)), F.col("own")))
             .withColumn("open", F.least(F.lit(7), F.greatest(F.lit(1), F.coalesce(
                 F.date_diff(F.lit(week + dt.timedelta(days=7)), "released"), F.lit(7)))) / F.lit(7.0))
             .drop("_days", "_own", "released"))
    market = (pairs.where("own > 0").groupBy("film")
              .agg((F.sum("own") / F.sum("base")).alias("market")))
    typical = market.agg(F.coalesce(F.percentile_approx("market", 0.5), F.lit(1.0)).alias("typical"))
    return pairs.join(market, "film", "left").join(F.broadcast(typical), F.lit(True))  # one row


def _predict(pairs: DataFrame, *scope: str) -> DataFrame:
    """Add ``predicted`` from the evidence and the columns ``weight`` and ``opening``."""
    cinema = Window.partitionBy(*scope, "cinema")
    market = F.coalesce(F.col("market"), F.col("typical") * F.col("opening"))
    return (pairs.withColumn("_x", (F.col("own") + F.col("weight") * market) / (F.col("base") + F.col("weight")) * F.col("open"))
            .withColumn("predicted", F.coalesce(F.try_divide(F.col("_x"), F.sum("_x").over(cinema)),
                                                F.lit(1.0) / F.count(F.lit(1)).over(cinema)))
            .drop("_x"))


def forecast_shares(clean: DataFrame, releases: DataFrame, week: dt.date) -> DataFrame:
    """``actual`` and ``predicted`` share of each film shown in the week from Monday ``week``.

    Which films a cinema shows that week is taken from ``clean``; beyond that only
    sessions of files dated before the week are used.  Predictions of a cinema sum
    to 1; without any past, they only depend on the days on release.
    """
    released = releases.where("film is not null").groupBy("film").agg(F.min("release_date").alias("released"))
    daily = materialize(clean.where("cinema is not null").groupBy(*PAIR, "file_date")
                        .agg(F.sum("admissions").alias("admissions")))
    weekly = clean.withColumn("week_start", F.date_trunc("week", "file_date").cast("date"))
    first = week - dt.timedelta(days=7 * BACKTEST_WEEKS)
    metrics = film_metrics(kept_pairs(pair_sums(weekly.where(F.col("week_start").between(first, week)), ("week_start",)),
                                      scope=("week_start",)), ("week_start",))
    shares = materialize(metrics.where("admission_share is not null")
                         .select("week_start", *PAIR, F.col("admission_share").alias("actual")))

    def known(start: dt.date) -> DataFrame:
        return _evidence(daily, shares.where(F.col("week_start") == F.lit(start)), released, start)

    past = known(first)
    for n in range(1, BACKTEST_WEEKS):
        past = past.unionByName(known(first + dt.timedelta(days=7 * n)))
    choices = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(o).alias("opening")) for w in MARKET_WEIGHTS for o in OPENINGS])
    tried = _predict(past.select("*", F.inline(choices)), "week_start", "weight", "opening")
    # One row for each choice; without earlier weeks the middle ones stand.
    best = (tried.groupBy("weight", "opening").agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("error"))
            .orderBy("error", "weight", "opening").first())
    weight, opening = (best["weight"], best["opening"]) if best else (MARKET_WEIGHTS[2], OPENINGS[2])
    return (_predict(known(week).withColumns({"weight": F.lit(weight), "opening": F.lit(opening)}))
            .select(*PAIR, "actual", "predicted"))
