"""Loss per cinema, rank and 0-to-10 score.

The rank is 1 + the number of cinemas (in the same scope) with a strictly
smaller loss, so ties share the lowest rank and leave gaps.  Ordering a scope in
one window would put it all into one task, so the rank is computed in parallel:

1. distinct loss values are counted (heavy ties collapse map-side);
2. approximate quantiles of those values cut each scope into buckets;
3. per-bucket counts give each bucket's offset (a table of at most
   scopes x buckets rows, shipped to every task);
4. inside a bucket a running count over the sorted values adds the rest.

All of it is exact; the quantiles only decide how work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from seatwise.functions.rounding import exact_sum_8, rnd
from seatwise.operators.joins import BROADCAST_MAX_ROWS
from seatwise.session import ensure_checkpoint_dir

RANK_BUCKETS = 256


def cinema_losses(metrics: DataFrame, scope=(), *extra) -> DataFrame:
    """Sum the weighted errors of each cinema's films exactly at 8 places.

    ``extra`` names further aggregates to compute in the same pass.
    """
    return metrics.groupBy(*scope, "cinema").agg(
        exact_sum_8("efficiency_weighted_error").alias("efficiency_loss"),
        exact_sum_8("benefit_weighted_error").alias("benefit_loss"),
        *extra,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _score(value: str, lo, hi) -> Column:
    return rnd(F.abs(F.try_divide(F.col(value) - lo, hi - lo) * F.lit(10.0) - F.lit(10.0)), 3)


def rank_and_score(df: DataFrame, value: str, scope=(), rank_col: str = "rank",
                   score_col: str = "score", buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``rank_col`` and ``score_col`` for ``value`` within each scope.

    score = R(|(v - lo) / (hi - lo) * 10 - 10|, 3): 10 for the smallest
    value, 0 for the largest, null when all values of the scope are equal.
    """
    key = list(scope)
    if not key:
        df = df.withColumn("_scope", F.lit(0))
        key = ["_scope"]
    values = (df.where(F.col(value).isNotNull())
                .groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n")))
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = materialize(values.groupBy(*key).agg(
        F.percentile_approx(value, probabilities, 10000).alias("_cuts"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    ))
    scopes = bounds.count()
    bounds_side = F.broadcast(bounds) if scopes <= BROADCAST_MAX_ROWS else bounds
    bucketed = (values.join(bounds_side, key)
                .withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value))))
                .drop("_cuts"))
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*key, "_bucket").agg(F.sum("_n").alias("_bn"))
               .withColumn("_offset", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
               .drop("_bn"))
    # At most scopes x buckets rows.
    offsets_side = F.broadcast(offsets) if scopes * buckets <= BROADCAST_MAX_ROWS else offsets
    smaller = Window.partitionBy(*key, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(offsets_side, key + ["_bucket"])
              .withColumn(rank_col, (F.lit(1) + F.col("_offset")
                                     + F.coalesce(F.sum("_n").over(smaller), F.lit(0))).cast("long"))
              .withColumn(score_col, _score(value, F.col("_lo"), F.col("_hi")))
              .select(*key, value, rank_col, score_col))
    out = df.join(ranked, key + [value], "left")
    return out.drop("_scope") if scope == () or not list(scope) else out


def cinema_ranking(metrics: DataFrame, scope=()) -> DataFrame:
    """One row per cinema of the metrics: losses, efficiency rank, score.

    The per-cinema loss table (one row per cinema) is materialized first so
    the ranking steps read it instead of recomputing the report.
    """
    return rank_losses(materialize(cinema_losses(metrics, scope)), scope)


def rank_losses(losses: DataFrame, scope=(), extra=()) -> DataFrame:
    """Rank materialized per-cinema losses; ``extra`` columns are passed through."""
    ranked = rank_and_score(losses, "efficiency_loss", scope, "efficiency_rank", "score")
    return ranked.select(*scope, "cinema", "efficiency_loss", "benefit_loss", "efficiency_rank", "score", *extra)


def loss_bounds(ranking: DataFrame) -> DataFrame:
    """Smallest and largest efficiency loss and the number of ranked cinemas."""
    return ranking.agg(
        F.min("efficiency_loss").alias("min_loss"),
        F.max("efficiency_loss").alias("max_loss"),
        F.count(F.lit(1)).alias("cinemas"),
    )


