"""Rankings compared with each other: without one day, under other settings,
evening by evening as files land, and a planning rule tested on past weeks.

All of them work on sums per (cinema, film).  Sums can be added and taken back,
so many rankings follow from one read of the sessions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.functions.rounding import exact_sum_8, ratio, rnd
from seatwise.operators.cleaning import clean_sessions
from seatwise.operators.joins import sized_side
from seatwise.operators.metrics import film_metrics
from seatwise.operators.pairs import PAIR, pair_sums
from seatwise.operators.ranking import cinema_ranking, materialize
from seatwise.plans.report import ReportInputs, scenario_metrics
from seatwise.plans.scoped import ranking_from_sums
from seatwise.sources.landed import in_date_range, typed_sessions, with_file_date

ROWS_PER_TASK = 50_000  # landed rows whose sums one task repeats for every evening


def _measures(sums: DataFrame, *keys: str) -> list[str]:
    return [c for c in sums.columns if c not in (*keys, *PAIR)]


def ranking_stability(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Each cinema's rank, and its best and worst rank if one of ``days`` is left out.

    ``days`` has one row per ``file_date``.  The sessions are read once and
    summed per day; a ranking without a day starts from the sums over all days
    less those of that day.
    """
    whole = dt.date(1900, 1, 1)  # stands for leaving out no day
    daily = pair_sums(clean, ("file_date",))
    measures = _measures(daily, "file_date")
    types = {c: daily.schema[c].dataType for c in measures}
    of_day = F.map_from_entries(F.collect_list(F.struct("file_date", F.struct(*measures))))
    pairs = daily.groupBy(*PAIR).agg(*[F.sum(c).alias(c) for c in measures], of_day.alias("of_day"))
    left_out = days.agg(F.array_union(F.array(F.lit(whole)), F.collect_set("file_date")).alias("days"))
    reduced = pairs.crossJoin(F.broadcast(left_out)).withColumn("left_out", F.explode("days"))  # one row of days
    own = F.try_element_at("of_day", "left_out")
    reduced = reduced.select("left_out", *PAIR, *[(F.col(c) - F.coalesce(own[c], F.lit(0))).cast(types[c]).alias(c) for c in measures])
    ranks = ranking_from_sums(reduced, ("left_out",))
    full, rank = F.col("left_out") == F.lit(whole), F.col("efficiency_rank")
    return (ranks.groupBy("cinema").agg(
        F.max(F.when(full, rank)).alias("efficiency_rank"), F.count(F.when(~full, rank)).alias("times_ranked"),
        F.min(F.when(~full, rank)).alias("best_rank"), F.max(F.when(~full, rank)).alias("worst_rank"))
        .where(F.col("efficiency_rank").isNotNull()))


def settings_comparison(report: ReportInputs, with_more_tags: ReportInputs, halls: DataFrame, releases: DataFrame) -> DataFrame:
    """The ranking under three alternative settings, and what each cinema gains over the default.

    * ``formats``: the titles of ``with_more_tags``
    * ``listed``: listed halls and midnight premieres left out
    * ``wide_private``: presumed block bookings left out, by the cold-pair
      limits and the high-occupancy limit of ``report``

    ``report`` serves the last two and the default in one pass over its rows.
    """
    names = {"default": "default", "listed": "listed", "private": "wide_private"}
    metrics = scenario_metrics(report, halls, releases, names).replace(names, subset="scenario")
    formats = with_more_tags.metrics.withColumn("scenario", F.lit("formats")).select(metrics.columns)
    ranked = materialize(cinema_ranking(metrics.unionByName(formats), ("scenario",)))
    default = ranked.where("scenario = 'default'").select("cinema", F.col("efficiency_rank").alias("default_rank"))
    return (ranked.where("scenario <> 'default'").join(default, "cinema", "left")
            .select(F.col("scenario").alias("setting"), "cinema", "efficiency_loss", "benefit_loss", "efficiency_rank", "score",
                    (F.col("default_rank") - F.col("efficiency_rank")).alias("rank_gain")))


def previous_week_backtest(clean: DataFrame) -> DataFrame:
    """Would seats in proportion to last week's admissions have matched demand better?

    For each cinema and week, over the films that it showed in both weeks and
    that sold tickets in the first: the loss of the actual seats and that of
    the rule.
    """
    weekly = pair_sums(clean.withColumn("week_start", F.date_trunc("week", "file_date").cast("date")), ("week_start",))
    # Sparse pairs are decided per week, as in the weekly ranking.
    films = weekly.where("session_count > 2 and retained__session_count > 0").select(
        "week_start", *PAIR, F.col("retained__seats").alias("seats"), F.col("retained__admissions").alias("admissions"))
    weeks = Window.partitionBy(*PAIR).orderBy("week_start")
    both = (films.withColumns({"last_week": F.lag("week_start").over(weeks), "last": F.lag("admissions").over(weeks)})
            .where((F.col("last_week") == F.date_sub("week_start", 7)) & (F.col("last") > 0)))
    own = Window.partitionBy("week_start", "cinema")
    share = lambda column: ratio(column, F.sum(column).over(own), 6)
    shares = both.select("week_start", "cinema", "admissions", share("admissions").alias("a"), share("seats").alias("actual"), share("last").alias("rule"))

    def loss(part: str):
        error = ratio("a", part, 6) - 1
        return exact_sum_8(rnd(rnd(error * error, 6) * F.col(part), 8))

    return (shares.groupBy("week_start", "cinema").agg(
        F.count(F.lit(1)).alias("films"), F.sum("admissions").alias("sold"), loss("actual").alias("actual_loss"), loss("rule").alias("rule_loss"))
        .where("films >= 2 and sold > 0").drop("sold").withColumn("rule_better", F.col("rule_loss") < F.col("actual_loss")))


def ranking_as_landed(raw: DataFrame, start, end) -> DataFrame:
    """The ranking at the end of each day on which files landed.

    A delivery counts from the evening of its landing until the file is
    delivered again.  The sessions are summed once per such span, and each
    evening adds up the spans that it lies in.
    """
    deliveries = raw.groupBy("file_name", "landed_at").agg(F.to_date("landed_at").alias("landed_on"))
    evenings = [r[0] for r in raw.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]  # one per calendar day
    of_file = Window.partitionBy("file_name").orderBy("landed_on")
    last = deliveries.groupBy("file_name", "landed_on").agg(F.max("landed_at").alias("landed_at"))
    spans = last.withColumn("next_on", F.lead("landed_on").over(of_file))
    spans = in_date_range(with_file_date(spans), start, end)
    clean = clean_sessions(typed_sessions(raw.join(sized_side(spans), ["file_name", "landed_at"])).join(
        sized_side(spans.select("file_name", "landed_at", "landed_on", "next_on")), ["file_name", "landed_at"]))
    sums = pair_sums(clean, ("landed_on", "next_on"))
    measures = _measures(sums, "landed_on", "next_on")
    types = {c: sums.schema[c].dataType for c in measures}
    days = F.array(*[F.lit(d) for d in evenings]).cast("array<date>")
    within = F.filter(days, lambda d: (d >= F.col("landed_on")) & (F.col("next_on").isNull() | (d < F.col("next_on"))))
    # A cinema's sums meet before they are repeated per evening; all later steps per cinema then need no further shuffle.
    sums = sums.repartition(raw.count() // ROWS_PER_TASK + 1, "cinema")
    standing = (sums.select(F.explode(within).alias("evening"), *PAIR, *measures).groupBy("evening", *PAIR)
                .agg(*[F.sum(c).cast(types[c]).alias(c) for c in measures]).withColumnRenamed("evening", "landed_on"))
    ranked = ranking_from_sums(standing, ("landed_on",))
    of_cinema = Window.partitionBy("cinema").orderBy("landed_on")
    before = F.try_element_at(days, (F.array_position(days, F.col("landed_on")) - 1).cast("int"))
    before = F.when(F.array_position(days, F.col("landed_on")) > 1, before)
    gain = F.when(F.lag("landed_on").over(of_cinema) == before, F.lag("efficiency_rank").over(of_cinema) - F.col("efficiency_rank"))
    return ranked.select("landed_on", "cinema", "efficiency_loss", "benefit_loss", "efficiency_rank", "score", gain.alias("rank_gain"))
