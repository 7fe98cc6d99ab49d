"""Second-pass metrics per (cinema, film): shares, indices, errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seatwise.functions.rounding import ratio, rnd
from seatwise.operators.pairs import PAIR, with_cinema_totals, with_shares
from seatwise.schema import FILM_METRICS_COLUMNS


def _sq_error(index: str):
    return rnd((F.col(index) - F.lit(1.0)) * (F.col(index) - F.lit(1.0)), 6)


def film_metrics(pairs: DataFrame, scope=()) -> DataFrame:
    """Metrics of retained pairs; each step consumes the previous rounded value.

    ``pairs`` holds (scope, cinema, film, session_count, seats, admissions,
    revenue) summed over the retained rows of each pair.
    """
    df = (with_cinema_totals(pairs.select(*scope, *PAIR, "session_count", "seats", "admissions", "revenue"), scope)
          .transform(lambda d: with_shares(d, 6))
          .withColumn("efficiency_index", ratio("admission_share", "seat_share", 6))
          .withColumn("benefit_sq_error", _sq_error("benefit_index"))
          .withColumn("efficiency_sq_error", _sq_error("efficiency_index"))
          .withColumn("benefit_weighted_error", rnd(F.col("benefit_sq_error") * F.col("seat_share"), 8))
          .withColumn("efficiency_weighted_error", rnd(F.col("efficiency_sq_error") * F.col("seat_share"), 8)))
    return df.select(*scope, *FILM_METRICS_COLUMNS)
