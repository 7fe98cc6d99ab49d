"""Approximate aggregates for very large ranges (mergeable sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seatwise.operators.profiles import with_grand_totals


def distinct_films_per_cinema(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct films per cinema.

    A sketch takes about 13 kB.  The films are dealt out by cinema first, so that
    a task holds the sketches of its own cinemas, not one of every cinema.  Each
    film goes there once, however many sessions a cinema has.
    """
    films = clean.where(F.col("cinema").isNotNull()).select("cinema", "film").distinct()
    return (films.repartition("cinema").groupBy("cinema")
            .agg(F.approx_count_distinct("film", rsd).cast("long").alias("films_estimate")))


def heavy_hitter_films(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Films holding at least ``min_share`` of all sessions.

    Counting per film is a grouped aggregation that Spark combines map-side,
    so each task ships one partial count per film it saw; the shares are
    therefore exact at the cost of one small shuffle.
    """
    per_film = clean.groupBy("film").agg(F.count(F.lit(1)).alias("_n"))
    return (with_grand_totals(per_film, _all=F.col("_n"))
            .withColumn("share_estimate", F.col("_n").cast("double") / F.col("_all"))
            .where(F.col("share_estimate") >= min_share)
            .select("film", "share_estimate"))


def occupancy_quantiles(retained: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of session occupancy per cinema."""
    return (retained.where(F.col("cinema").isNotNull() & F.col("session_occupancy").isNotNull())
            .groupBy("cinema").agg(
                F.count(F.lit(1)).alias("sessions"),
                F.percentile_approx("session_occupancy", [0.5, 0.9], accuracy).alias("_q"))
            .select("cinema", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
