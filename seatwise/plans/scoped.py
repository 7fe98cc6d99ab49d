"""Rankings computed separately per scope: per day, week, part of the week,
rolling window, half of the span, sparse threshold or exclusion scenario.

Each scope is an independent report: sparse pairs, cinema totals, score
bounds and ranks are all per scope.  Instead of rerunning the report once per
scope, the scope becomes one more grouping key, so every scope is computed
in the same few stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from seatwise.operators.metrics import film_metrics
from seatwise.operators.pairs import PAIR, kept_pairs, pair_sums
from seatwise.operators.ranking import cinema_losses, cinema_ranking, materialize, rank_losses
from seatwise.plans.report import SPARSE_MAX, ReportInputs, scenario_metrics


def ranking_from_sums(sums: DataFrame, scope, sparse_max=SPARSE_MAX, name: str = "retained") -> DataFrame:
    return cinema_ranking(film_metrics(kept_pairs(sums, name, scope, sparse_max), scope), scope)


def ranking_by(clean: DataFrame, scope_col: str, scope_expr) -> DataFrame:
    """Rank separately within each value of ``scope_expr``."""
    return ranking_from_sums(pair_sums(clean.withColumn(scope_col, scope_expr), (scope_col,)), (scope_col,))


def daily_ranking(clean: DataFrame) -> DataFrame:
    return ranking_by(clean, "file_date", F.col("file_date"))


def weekly_ranking(clean: DataFrame) -> DataFrame:
    """Monday-to-Sunday weeks of business days; week_start is the Monday."""
    return ranking_by(clean, "week_start", F.date_trunc("week", "file_date").cast("date"))


def weekpart_ranking(clean: DataFrame) -> DataFrame:
    """Saturday and Sunday business days against the other days."""
    part = F.when(F.dayofweek("file_date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return ranking_by(clean, "week_part", part)


def rolling_ranking(clean: DataFrame, first_end: dt.date, last_end: dt.date, days: int = 7) -> DataFrame:
    """Ranking over each window of ``days`` business days ending D.

    Rows are summed per (day, cinema, film) first; each daily partial is
    then added to the windows that contain its day, and the windows are
    ranked independently.  All sums are additive, so this is exact.
    The partials are dealt out by cinema before that, and all sums up to the
    losses are taken where they then lie, so the copies per window never move.
    """
    in_reach = F.col("file_date").between(F.lit(first_end - dt.timedelta(days=days - 1)), F.lit(last_end))
    daily = pair_sums(clean.where(in_reach), ("file_date",)).repartition("cinema")
    ends = F.sequence(F.greatest("file_date", F.lit(first_end)), F.least(F.date_add("file_date", days - 1),
                                                                         F.lit(last_end)))
    measures = [c for c in daily.columns if c not in ("file_date", *PAIR)]
    windows = (daily.select(F.explode(ends).alias("window_end"), *PAIR, *measures)
               .groupBy("window_end", *PAIR)
               .agg(*[F.sum(c).alias(c) for c in measures]))
    windows = windows.select("window_end", *PAIR, *[
        F.col(c).cast("decimal(28,2)").alias(c) if c.endswith("revenue") else F.col(c).cast("long").alias(c)
        for c in measures])
    return ranking_from_sums(windows, ("window_end",))


def halves_ranking(clean: DataFrame, split_day: dt.date) -> DataFrame:
    half = F.when(F.col("file_date") <= F.lit(split_day), F.lit("first")).otherwise(F.lit("second"))
    return ranking_by(clean, "half", half)


def ranking_change(clean: DataFrame, split_day: dt.date) -> DataFrame:
    ranked = halves_ranking(clean, split_day)
    pick = lambda h, c: F.max(F.when(F.col("half") == h, F.col(c)))
    return (ranked.groupBy("cinema").agg(
        pick("first", "efficiency_rank").alias("rank_first"),
        pick("second", "efficiency_rank").alias("rank_second"),
        pick("first", "score").alias("score_first"),
        pick("second", "score").alias("score_second"))
        .withColumn("rank_change", F.col("rank_first") - F.col("rank_second")))


def threshold_sweep(report: ReportInputs, thresholds=(0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Ranking for each sparse-pair threshold, from one set of pair sums."""
    sums = report.sums.withColumn("threshold", F.explode(F.array(*[F.lit(t).cast("long") for t in thresholds])))
    metrics = film_metrics(kept_pairs(sums, "retained", ("threshold",), F.col("threshold")), ("threshold",))
    losses = materialize(cinema_losses(metrics, ("threshold",), F.count(F.lit(1)).alias("pairs_kept")))
    return rank_losses(losses, ("threshold",), ("pairs_kept",))


def exclusion_sensitivity(report: ReportInputs, halls: DataFrame, releases: DataFrame) -> DataFrame:
    """Rank under the default report and under each optional exclusion alone."""
    names = ("default", "halls", "midnight", "private")
    ranked = cinema_ranking(scenario_metrics(report, halls, releases, names), ("scenario",))
    ranks = ranked.groupBy("cinema").agg(*[
        F.max(F.when(F.col("scenario") == n, F.col("efficiency_rank"))).alias(f"rank_{n}") for n in names])
    shifts = [F.abs(F.col("rank_default") - F.col(f"rank_{n}")) for n in names[1:]]
    return ranks.withColumn("max_shift", F.greatest(*shifts).cast("long"))


def hall_ranking(clean: DataFrame) -> DataFrame:
    """Rank halls over all cinemas, each hall judged by its own films and totals."""
    place = F.to_json(F.array("cinema", "hall"))
    halls = clean.where("cinema is not null and hall is not null").withColumn("cinema", place)
    counts = F.count(F.lit(1)).alias("films"), F.sum("session_count").cast("long").alias("sessions")
    losses = materialize(cinema_losses(ReportInputs(halls).metrics, (), *counts))
    ranked = rank_losses(losses, (), ("films", "sessions"))
    names = F.from_json("cinema", "array<string>")
    return ranked.select(names[0].alias("cinema"), names[1].alias("hall"), "films", "sessions",
                         "efficiency_loss", "benefit_loss", "efficiency_rank", "score")
