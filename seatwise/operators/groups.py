"""Cinemas compared by their owners and cities, from the cinemas list.

The list may repeat a cinema and give it several chains or cities.  It then
counts once, and in full, in each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.functions.rounding import ratio, rnd
from seatwise.operators.pairs import money_sum
from seatwise.operators.ranking import cinema_losses, materialize, rank_losses


def _members(cinemas: DataFrame, group: str) -> DataFrame:
    return cinemas.where(F.col("cinema").isNotNull() & F.col(group).isNotNull()).select(group, "cinema").distinct()


def chain_ranking(metrics: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Rank chains by the losses of their cinemas, weighted by seats."""
    losses = cinema_losses(metrics, (), F.max("cinema_seats").alias("seats"))
    seats = F.sum("seats")

    def mean(loss: str):
        # Whole units of 1e-8, so that the order of the rows doesn't matter.
        total = F.sum(F.rint(F.col(loss) * 1e8).cast("decimal(20,0)") * F.col("seats").cast("decimal(18,0)"))
        return F.when(seats == 0, 0.0).otherwise(rnd(total.cast("double") / seats / 1e8, 8)).alias(loss)

    chains = (losses.join(_members(cinemas, "chain"), "cinema").groupBy("chain")
              .agg(F.count(F.lit(1)).alias("ranked_cinemas"), seats.cast("long").alias("seats"), mean("efficiency_loss"), mean("benefit_loss")))
    ranked = rank_losses(materialize(chains.withColumnRenamed("chain", "cinema")), (), ("ranked_cinemas", "seats"))
    return ranked.select(F.col("cinema").alias("chain"), "ranked_cinemas", "seats", "efficiency_loss", "benefit_loss", "efficiency_rank", "score")


def city_market_share(metrics: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Each cinema's shares of its city's seats, admissions and revenue."""
    totals = metrics.groupBy("cinema").agg(F.sum("seats").alias("seats"), F.sum("admissions").alias("admissions"), money_sum("revenue").alias("revenue"))
    city = Window.partitionBy("city")
    share = lambda column: ratio(column, F.sum(column).over(city), 6)
    return (totals.join(_members(cinemas, "city"), "cinema")
            .withColumns({"seat_share": share("seats"), "admission_share": share("admissions"), "revenue_share": share("revenue"),
                          "revenue_rank": F.rank().over(city.orderBy(F.desc("revenue"))).cast("long")})
            .select("city", "cinema", "seats", "admissions", "revenue", "seat_share", "admission_share", "revenue_share",
                    ratio("admission_share", "seat_share", 6).alias("draw_index"), "revenue_rank"))
