"""Descriptive profiles of cleaned and retained sessions and of the metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.functions.rounding import ratio
from seatwise.functions.times import business_day_start
from seatwise.operators.cleaning import occupancy_band
from seatwise.operators.exclusions import listed_halls
from seatwise.operators.joins import sized_side
from seatwise.operators.pairs import money_sum
from seatwise.operators.ranking import materialize, rank_and_score


def _measures():
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("admissions").cast("long").alias("admissions"),
        money_sum("revenue").alias("revenue"),
    ]


def with_grand_totals(df: DataFrame, **sums) -> DataFrame:
    """Attach whole-table sums of ``df`` to each of its rows.

    The totals are one row; it is joined on a constant key, so the plan is
    a broadcast hash join of a single row rather than a cartesian product.
    """
    totals = df.agg(*[F.sum(c).alias(name) for name, c in sums.items()]).withColumn("_k", F.lit(0))
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(totals), "_k").drop("_k")


def hourly_profile(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(F.hour("start_ts").alias("start_hour")).agg(*_measures())
            .withColumn("occupancy", ratio("admissions", "seats", 4)))


def cinema_daily_box_office(clean: DataFrame, scope=()) -> DataFrame:
    return clean.where(F.col("cinema").isNotNull()).groupBy(*scope, "cinema", "session_date").agg(*_measures())


def hall_occupancy(clean: DataFrame, halls: DataFrame) -> DataFrame:
    per_hall = (clean.where(F.col("cinema").isNotNull() & F.col("hall").isNotNull())
                .groupBy("cinema", "hall").agg(*_measures()[:3])
                .withColumn("occupancy", ratio("admissions", "seats", 4)))
    marked = listed_halls(halls).withColumn("listed", F.lit(True))
    return (per_hall.join(sized_side(marked), ["cinema", "hall"], "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))


def film_daily_trend(clean: DataFrame) -> DataFrame:
    """Per (film, date); the day's seat total comes from a window over the
    small per-(film, date) table."""
    per_day = clean.groupBy("film", "session_date").agg(*_measures())
    day = Window.partitionBy("session_date")
    return per_day.withColumn("seat_share", ratio("seats", F.sum("seats").over(day), 6))


def new_release_first_week(clean: DataFrame, releases: DataFrame, start, end) -> DataFrame:
    """Opening week (release date + 6 days) of films released in the range.

    Sessions are first reduced to (film, date, cinema) groups; each listed
    release is expanded to its seven dates, so the join is an equi-join.
    """
    listed = (releases.where(F.col("release_date").between(F.lit(start), F.lit(end)) & F.col("film").isNotNull())
              .select("film", "release_date").distinct())
    days = listed.select("film", "release_date",
                         F.explode(F.sequence("release_date", F.date_add("release_date", 6))).alias("session_date"))
    per_cinema = clean.groupBy("film", "session_date", "cinema").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("admissions").alias("_admissions"),
        F.sum("revenue").alias("_revenue"))
    week = (per_cinema.join(sized_side(days), ["film", "session_date"])
            .groupBy("film", "release_date").agg(
                F.sum("_sessions").cast("long").alias("sessions"),
                F.countDistinct("cinema").alias("cinemas"),
                F.sum("_admissions").cast("long").alias("admissions"),
                money_sum("_revenue").alias("revenue")))
    return (listed.join(week, ["film", "release_date"], "left")
            .select("film", "release_date",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sessions", "cinemas", "admissions")],
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def format_mix(clean_with_raw: DataFrame) -> DataFrame:
    from seatwise.functions.titles import format_tag
    return (clean_with_raw.groupBy("film", format_tag("film_raw").alias("format_tag"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("admissions").cast("long").alias("admissions"),
                 F.sum("seats").alias("_seats"))
            .withColumn("occupancy", ratio("admissions", "_seats", 4)).drop("_seats"))


def cinema_day_coverage(clean: DataFrame, start, end) -> DataFrame:
    """Every cinema x every business day of the range, including idle days.

    Each cinema row generates its own days (no calendar join); the per-day
    sums are then left-joined on (cinema, day).
    """
    per_day = (clean.where(F.col("cinema").isNotNull())
               .groupBy("cinema", F.col("file_date").alias("day")).agg(*_measures()))
    cinemas = clean.where(F.col("cinema").isNotNull()).select("cinema").distinct()
    grid = cinemas.select("cinema", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    return (grid.join(per_day, ["cinema", "day"], "left")
            .select("cinema", "day",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("sessions", "seats", "admissions")],
                    F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def zero_capacity_sessions(clean: DataFrame) -> DataFrame:
    return (clean.where(F.col("seats") == 0)
            .select("cinema", "hall", "film", "start_ts", "file_name", "admissions", "revenue",
                    F.when(F.col("admissions") == 0, F.lit("dropped"))
                     .when(F.col("admissions") > 0, F.lit("high_band"))
                     .otherwise(F.lit("low_band")).alias("outcome")))


def occupancy_band_counts(clean: DataFrame, high_occupancy: float = 0.7) -> DataFrame:
    band = occupancy_band(high_occupancy)
    return (clean.where(F.col("cinema").isNotNull()).groupBy("cinema").agg(
        F.count_if(band == "low").alias("low_rows"),
        F.count_if(band == "high").alias("high_rows"),
        F.count_if(band.isNull()).alias("no_band_rows")))


def release_list_check(releases: DataFrame, clean: DataFrame, day_start_hour: int = 6) -> DataFrame:
    listed = releases.groupBy("film", "release_date").agg(F.count(F.lit(1)).alias("listed_rows"))
    listed = listed.withColumn("dates_for_film", F.count("release_date").over(Window.partitionBy("film")))
    screened = clean.select("film").distinct().withColumn("screened", F.lit(True))
    midnight = (clean.where(F.col("start_ts") < business_day_start("session_date", day_start_hour))
                .groupBy("film", F.col("session_date").alias("release_date"))
                .agg(F.count(F.lit(1)).alias("midnight_rows")))
    return (listed.join(screened, "film", "left").join(midnight, ["film", "release_date"], "left")
            .select("film", "release_date", "listed_rows", F.col("dates_for_film").cast("long"),
                    F.coalesce("screened", F.lit(False)).alias("screened"),
                    F.coalesce("midnight_rows", F.lit(0)).cast("long").alias("midnight_rows")))


def hall_list_check(halls: DataFrame, retained: DataFrame) -> DataFrame:
    listed = halls.groupBy("cinema", "hall").agg(F.count(F.lit(1)).alias("listed_rows"))
    used = (retained.where(F.col("cinema").isNotNull() & F.col("hall").isNotNull())
            .groupBy("cinema", "hall").agg(F.count(F.lit(1)).alias("retained_rows")))
    return (listed.join(used, ["cinema", "hall"], "left")
            .withColumn("retained_rows", F.coalesce("retained_rows", F.lit(0)).cast("long"))
            .withColumn("matched", F.col("retained_rows") > 0))


# From the second-pass metrics -----------------------------------------------

def session_share(metrics: DataFrame) -> DataFrame:
    return metrics.select("cinema", "film", "session_count", "cinema_sessions",
                          ratio("session_count", "cinema_sessions", 6).alias("session_share"), "seat_share")


def cinema_totals(metrics: DataFrame) -> DataFrame:
    """Per-cinema totals; each metrics row is one retained film of the cinema."""
    return (metrics.groupBy("cinema").agg(
        F.sum("session_count").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("films"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("admissions").cast("long").alias("admissions"),
        money_sum("revenue").alias("revenue"))
        .withColumn("occupancy", ratio("admissions", "seats", 6)))


def average_ticket_price(metrics: DataFrame) -> DataFrame:
    return (metrics.select("cinema", "film", "admissions",
                           ratio("revenue", "admissions").alias("avg_price"),
                           ratio("cinema_revenue", "cinema_admissions").alias("cinema_avg_price"))
            .withColumn("price_index", ratio("avg_price", "cinema_avg_price")))


def top_revenue_pairs(metrics: DataFrame, top: int = 100) -> DataFrame:
    """Pairs ranked by revenue, descending; ties at the boundary all stay.

    The ``top``-th revenue is found first, so only pairs at or above it are ranked.
    """
    metrics = materialize(metrics.select("cinema", "film", "revenue", "admissions", "seat_share"))
    least = metrics.where("revenue is not null").select("revenue").orderBy(F.desc("revenue")).limit(top).agg(F.min("revenue")).first()[0]
    metrics = metrics.where(F.col("revenue") >= F.lit(least))
    ranked = rank_and_score(metrics.withColumn("_neg", -F.col("revenue")), "_neg", (),
                            "revenue_rank", "_score")
    return (ranked.where(F.col("revenue_rank") <= top)
            .select("cinema", "film", "revenue", "admissions", "seat_share", "revenue_rank"))


def worst_film_per_cinema(metrics: DataFrame) -> DataFrame:
    worst = F.max("efficiency_weighted_error").over(Window.partitionBy("cinema"))
    return (metrics.withColumn("_worst", worst)
            .where((F.col("efficiency_weighted_error") == F.col("_worst")) & (F.col("_worst") > 0))
            .select("cinema", "film", "efficiency_index", "seat_share", "admission_share",
                    "efficiency_weighted_error",
                    F.when(F.col("efficiency_index") < 1, F.lit("over_seated"))
                     .otherwise(F.lit("under_seated")).alias("direction")))


def film_rank_within_cinema(metrics: DataFrame) -> DataFrame:
    """Each film's place in its cinema by efficiency index, most under-seated
    first, with what to do: give it seats (index above 1), take seats away
    (below 1) or leave it (exactly 1).  Films with no index are left out.

    The window holds one cinema's films, a small bounded set per task.
    """
    rated = metrics.where(F.col("efficiency_index").isNotNull())
    in_cinema = Window.partitionBy("cinema")
    idx = F.col("efficiency_index")
    return rated.select(
        "cinema", "film", "efficiency_index", "seat_share", "admission_share",
        F.rank().over(in_cinema.orderBy(idx.desc())).cast("long").alias("film_rank"),
        F.count(F.lit(1)).over(in_cinema).cast("long").alias("films_in_cinema"),
        F.when(idx > 1, F.lit("give_seats")).when(idx < 1, F.lit("take_seats")).otherwise(F.lit("balanced"))
        .alias("direction"),
    )


def proportional_seat_targets(metrics: DataFrame) -> DataFrame:
    target = F.col("cinema_seats").cast("double") * F.col("admission_share")
    return (metrics.where(F.col("admission_share").isNotNull())
            .select("cinema", "film", "seats", target.alias("target_seats"))
            .withColumn("seat_gap", F.col("target_seats") - F.col("seats")))


def market_film_efficiency(metrics: DataFrame) -> DataFrame:
    """Market-wide shares per film, summed from the per-(cinema, film) metrics."""
    per_film = metrics.groupBy("film").agg(
        F.sum("session_count").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("cinemas"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("admissions").cast("long").alias("admissions"),
        money_sum("revenue").alias("revenue"))
    return (with_grand_totals(per_film, _all_seats=F.col("seats"), _all_admissions=F.col("admissions"))
            .withColumn("seat_share", ratio("seats", "_all_seats", 6))
            .withColumn("admission_share", ratio("admissions", "_all_admissions", 6))
            .withColumn("efficiency_index", ratio("admission_share", "seat_share", 6))
            .drop("_all_seats", "_all_admissions"))


def pair_session_histogram(profile: DataFrame) -> DataFrame:
    """Distribution of first-pass sessions per pair (a small table by count)."""
    hist = profile.groupBy("session_count").agg(F.count(F.lit(1)).alias("pairs"))
    upto = Window.orderBy("session_count").rowsBetween(Window.unboundedPreceding, 0)
    return (with_grand_totals(hist, _all=F.col("pairs"))
            .withColumn("sessions", F.col("session_count") * F.col("pairs"))
            .withColumn("cumulative_pairs", F.sum("pairs").over(upto).cast("long"))
            .withColumn("cumulative_share", ratio("cumulative_pairs", "_all"))
            .select("session_count", "pairs", "sessions", "cumulative_pairs", "cumulative_share"))


def dropped_cinemas(profile: DataFrame, ranking: DataFrame, sparse_max: int = 2) -> DataFrame:
    per_cinema = profile.groupBy("cinema").agg(
        F.sum("session_count").cast("long").alias("clean_rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("session_count") > sparse_max).alias("_kept_pairs"))
    return (per_cinema.join(ranking.select("cinema"), "cinema", "left_anti")
            .select("cinema", "clean_rows", "pairs",
                    F.when(F.col("_kept_pairs") == 0, F.lit("all_sparse")).otherwise(F.lit("all_empty"))
                    .alias("reason")))


def benefit_ranking(ranking: DataFrame) -> DataFrame:
    return rank_and_score(ranking.select("cinema", "benefit_loss"), "benefit_loss", (),
                          "benefit_rank", "benefit_score").select("cinema", "benefit_loss", "benefit_rank",
                                                                  "benefit_score")

