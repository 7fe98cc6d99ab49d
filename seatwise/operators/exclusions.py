"""Exclusions applied to cleaned sessions before the second pass.

Sparse pairs are told by a count over the cleaned rows.  Each other exclusion is
an anti join against a key list; the lists (cold pairs, listed halls, film
releases) are fixed before any exclusion runs, so the exclusions commute.  Key
lists are size-checked before they are broadcast; a list too large to ship is
joined by shuffling on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.functions.times import business_day_start
from seatwise.operators.cleaning import DAY_START_HOUR, is_empty_session, occupancy_band, session_occupancy
from seatwise.operators.joins import anti_join, sized_side
from seatwise.operators.pairs import PAIR


def with_session_occupancy(df: DataFrame) -> DataFrame:
    return df.withColumn("session_occupancy", session_occupancy())


def drop_empty_sessions(df: DataFrame) -> DataFrame:
    """Drop sessions with no seats and no admissions (no occupancy band)."""
    return df.where(~is_empty_session())


def drop_sparse_pairs(df: DataFrame, sparse_max=2) -> DataFrame:
    """Drop every row of a (cinema, film) with at most ``sparse_max`` rows; rows without a cinema stay.

    The pairs grow with the rows, and most are sparse.  So no list of them is
    made: the rows are counted where those of a pair meet, and move only once.
    """
    return (df.withColumn("_pair_rows", F.count(F.lit(1)).over(Window.partitionBy(*PAIR)))
            .where(F.col("cinema").isNull() | (F.col("_pair_rows") > sparse_max)).drop("_pair_rows"))


def listed_halls(halls: DataFrame) -> DataFrame:
    """Distinct (cinema, hall) entries with both parts present."""
    return halls.where(F.col("cinema").isNotNull() & F.col("hall").isNotNull()).select("cinema", "hall").distinct()


def listed_releases(releases: DataFrame) -> DataFrame:
    """Distinct (film, release_date) entries, renamed for conditional joins."""
    return (releases.where(F.col("film").isNotNull() & F.col("release_date").isNotNull())
            .select(F.col("film").alias("_release_film"), F.col("release_date").alias("_release_date"))
            .distinct())


def exclude_halls(df: DataFrame, halls: DataFrame) -> DataFrame:
    """Drop sessions in a listed (cinema, hall); only the pair matters."""
    return anti_join(df, listed_halls(halls), ["cinema", "hall"])


def _midnight_match(day_start_hour: int):
    return ((F.col("film") == F.col("_release_film"))
            & (F.col("session_date") == F.col("_release_date"))
            & (F.col("start_ts") < business_day_start("session_date", day_start_hour)))


def exclude_midnight_premieres(df: DataFrame, releases: DataFrame,
                               day_start_hour: int = DAY_START_HOUR) -> DataFrame:
    """Drop a film's sessions from 00:00:00 to 05:59:59 of a listed release date."""
    return df.join(sized_side(listed_releases(releases)), _midnight_match(day_start_hour), "left_anti")


def with_occupancy_band(df: DataFrame, high_occupancy: float = 0.7) -> DataFrame:
    return df.withColumn("occupancy_band", occupancy_band(high_occupancy))


def exclude_private_bookings(df: DataFrame, cold: DataFrame) -> DataFrame:
    """Drop high-band sessions of cold pairs, presumed block bookings.

    ``df`` carries ``occupancy_band``; low-band sessions of the pair stay.
    """
    keys = cold.select(F.col("cinema").alias("_cold_cinema"), F.col("film").alias("_cold_film")).distinct()
    match = ((F.col("cinema") == F.col("_cold_cinema")) & (F.col("film") == F.col("_cold_film"))
             & (F.col("occupancy_band") == "high"))
    return df.join(sized_side(keys), match, "left_anti")


def flag_rows(rows: DataFrame, flags: DataFrame, halls: DataFrame | None = None,
              releases: DataFrame | None = None, day_start_hour: int = DAY_START_HOUR,
              high_occupancy: float = 0.7) -> DataFrame:
    """Attach every exclusion's verdict to each row instead of removing it.

    Adds ``is_sparse``, ``is_cold`` (pair flags), ``occupancy_band``,
    ``hall_listed`` and ``release_date`` (the matched listed release of a
    midnight premiere, else null).  Used where several exclusion scenarios
    are evaluated in one pass over the rows.
    """
    out = (rows.join(sized_side(flags.select(*PAIR, "is_sparse", "is_cold")), PAIR, "left")
           .withColumn("is_sparse", F.coalesce("is_sparse", F.lit(False)))
           .withColumn("is_cold", F.coalesce("is_cold", F.lit(False)))
           .transform(lambda d: with_occupancy_band(d, high_occupancy)))
    if halls is not None:
        marked = listed_halls(halls).withColumn("hall_listed", F.lit(True))
        out = (out.join(sized_side(marked), ["cinema", "hall"], "left")
               .withColumn("hall_listed", F.coalesce("hall_listed", F.lit(False))))
    if releases is not None:
        out = (out.join(sized_side(listed_releases(releases)), _midnight_match(day_start_hour), "left")
               .drop("_release_film")
               .withColumnRenamed("_release_date", "release_date"))
    return out
