"""Each film's draw, apart from the cinemas and hours it was given."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from seatwise.operators.joins import sized_side
from seatwise.operators.ranking import materialize

KINDS = ("cinema", "film", "hour")


def _expected(cells: DataFrame, factors: dict[str, DataFrame], kind: str) -> DataFrame:
    """Seats times ``factors``, summed up per ``kind``."""
    for other, known in factors.items():
        cells = cells.join(known.select(other, f"{other}_factor"), other)
    seats = reduce(Column.__mul__, (F.col(f"{other}_factor") for other in factors), F.col("seats").cast("double"))
    return cells.groupBy(kind).agg(F.sum(seats).alias("expected"))


def _fit_factors(cells: DataFrame) -> dict[str, DataFrame]:
    """Set the factors in turn until each one's expected admissions meet its actual ones.

    Works on sums per cinema, film and hour. The actual admissions show that the
    totals can be met together, so the factors converge. They come to the cells,
    which stay where they are. Returns one table per kind, with its totals.
    """
    factors = {kind: sized_side(cells.groupBy(kind).agg(*(F.sum(c).alias(c) for c in ("sessions", "seats", "admissions"))).withColumn(f"{kind}_factor", F.lit(1.0)))
               for kind in KINDS}
    while True:
        for kind in KINDS:
            expected = _expected(cells, {other: factors[other] for other in KINDS if other != kind}, kind)
            factor = F.coalesce(F.try_divide(F.col("admissions").cast("double"), F.col("expected")), F.lit(0.0))
            factors[kind] = sized_side(factors[kind].join(expected, kind).withColumn(f"{kind}_factor", factor).drop("expected"))
        totals = reduce(DataFrame.union, (_expected(cells, factors, kind).join(factors[kind], kind).select("admissions", "expected") for kind in KINDS))
        if totals.where(F.abs(F.col("admissions") - F.col("expected")) > F.greatest(F.lit(0.25), F.col("admissions") * 0.0005)).isEmpty():
            return factors


def film_draw_index(retained: DataFrame) -> DataFrame:
    """Factors of cinemas, films and start hours, whose product with the seats gives the expected admissions.

    The factors of cinemas and those of hours have mean 1, weighted by seats. So
    a film's factor is its occupancy in an average cinema at an average hour.
    Sessions without a cinema, without seats or with negative admissions are left
    out.
    """
    sessions = retained.where("cinema is not null and seats > 0 and admissions >= 0").withColumn("hour", F.hour("start_ts"))
    cells = materialize(sessions.groupBy(*KINDS).agg(F.count(F.lit(1)).alias("sessions"), F.sum("seats").alias("seats"), F.sum("admissions").alias("admissions")))
    factors = _fit_factors(cells)
    mean = lambda kind: factors[kind].agg(F.try_divide(F.sum(F.col(f"{kind}_factor") * F.col("seats")), F.sum("seats"))).first()[0] or 1.0
    cinema, hour = mean("cinema"), mean("hour")
    scales = {"cinema": 1 / cinema, "film": cinema * hour, "hour": 1 / hour}
    return reduce(DataFrame.union, (
        factors[kind].select(F.lit(kind).alias("kind"), F.col(kind).cast("string").alias("name"), "sessions", "admissions",
                             (F.col(f"{kind}_factor") * F.lit(scales[kind])).alias("factor"))
        for kind in KINDS))
