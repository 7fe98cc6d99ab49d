"""Small daily summaries per cinema that answer any range of days.

A summary holds exact sums and two sketches, one of the distinct films and one
of the sessions' occupancy. Both merge, so a range of days needs its summaries
alone, however many sessions they stand for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from seatwise.functions.rounding import ratio

FILM_SKETCH_BITS = 13  # about 1% standard error, exact for few films
OCCUPANCY_SKETCH_SIZE = 800  # about 0.4% of the sessions in rank, exact for few sessions


def daily_summaries(clean: DataFrame) -> DataFrame:
    """One row per cinema and file date; sessions without a cinema are left out."""
    occupancy = F.when(F.col("seats") > 0, ratio("admissions", "seats", 4))
    return (clean.where(F.col("cinema").isNotNull()).groupBy("file_date", "cinema").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("admissions").alias("admissions"),
        F.hll_sketch_agg(F.xxhash64("film"), FILM_SKETCH_BITS).alias("films"),
        F.count(occupancy).alias("seated_sessions"),
        F.kll_sketch_agg_double(occupancy, OCCUPANCY_SKETCH_SIZE).alias("occupancies")))


def write_daily_summaries(clean: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Write the summaries of the days from ``first`` to ``last``, and leave those of other days as they are.

    ``clean`` holds all cleaned sessions of these days. Each day also gets a row
    without a cinema, so that a day whose sessions are all gone is replaced too.
    """
    summaries = daily_summaries(clean.where(F.col("file_date").between(F.lit(first), F.lit(last))))
    days = clean.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("file_date"))
    (summaries.unionByName(days, allowMissingColumns=True).repartition("file_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(path))


def whole_weeks(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every range of one or more weeks, Monday to Sunday, from ``first`` to ``last``."""
    day = dt.timedelta(days=1)
    mondays = [first + i * day for i in range((last - first).days - 5) if (first + i * day).weekday() == 0]
    return [(start, monday + 6 * day) for start in mondays for monday in mondays if monday >= start]


def summarize_ranges(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Sessions, admissions, films and occupancy per range (first and last day) and cinema.

    The quantiles are null for cinemas whose sessions all have no seats.
    """
    spans = F.array(*(F.struct(F.lit(first).alias("range_start"), F.lit(last).alias("range_end")) for first, last in ranges))
    within = F.filter(spans, lambda span: F.col("file_date").between(span["range_start"], span["range_end"]))
    merged = (summaries.where(F.col("cinema").isNotNull()).withColumn("span", F.explode(within))
              .groupBy("span.range_start", "span.range_end", "cinema").agg(
                  F.sum("sessions").alias("sessions"), F.sum("admissions").alias("admissions"),
                  F.hll_sketch_estimate(F.hll_union_agg("films")).alias("films_estimate"),
                  F.sum("seated_sessions").alias("seated_sessions"), F.kll_merge_agg_double("occupancies").alias("occupancies")))
    quantile = lambda at: F.when(F.col("seated_sessions") > 0, F.kll_sketch_get_quantile_double("occupancies", F.lit(at)))
    return merged.select("range_start", "range_end", "cinema", "sessions", "admissions", "films_estimate", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
