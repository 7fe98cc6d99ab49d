"""Sold-out sessions that a swap of halls would have helped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def missed_hall_swaps(clean: DataFrame) -> DataFrame:
    """Sold-out sessions with a partner to swap halls with.

    A partner runs in the same cinema and clock hour, has more seats, and sold
    no more tickets than the sold-out session has seats.  No two sessions are
    ever paired: each is put in line by its admissions as an offer, and by its
    seats as a request.  The largest offer so far is then the best partner.
    """
    offer = F.struct(F.col("admissions").alias("at"), F.lit(0).alias("asks"))
    request = F.when((F.col("seats") > 0) & (F.col("admissions") >= F.col("seats")), F.struct(F.col("seats").alias("at"), F.lit(1).alias("asks")))
    line = (clean.where(F.col("cinema").isNotNull())
            .select("cinema", "hall", "film", "start_ts", "seats", "admissions", F.explode(F.array_compact(F.array(offer, request))).alias("place")))
    so_far = (Window.partitionBy("cinema", F.date_trunc("hour", "start_ts")).orderBy("place.at", "place.asks")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.max(F.when(F.col("place.asks") == 0, F.col("seats"))).over(so_far)
    return (line.withColumn("best_seats", best).where((F.col("place.asks") == 1) & (F.col("best_seats") > F.col("seats")))
            .select("cinema", "hall", "film", "start_ts", "seats", "admissions", "best_seats", (F.col("best_seats") - F.col("seats")).alias("extra_seats")))
