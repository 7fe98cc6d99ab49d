"""Audit tables: stage counts, exclusion audit, dropped cinemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seatwise.functions.times import in_business_day, parse_start
from seatwise.functions.titles import FORMAT_TAGS, normalize_title
from seatwise.operators.cleaning import DAY_START_HOUR, OPEN_STATUSES, is_empty_session
from seatwise.operators.joins import sized_side
from seatwise.operators.pairs import PAIR
from seatwise.sources.landed import current_files

STAGES = ("landed", "current", "in_business_day", "cleaned", "non_empty", "retained")


def stage_counts(raw: DataFrame, start, end, day_start_hour: int = DAY_START_HOUR,
                 open_statuses=OPEN_STATUSES, sparse_max: int = 2, format_tags=FORMAT_TAGS, sums: DataFrame | None = None) -> DataFrame:
    """Rows remaining and removed at each stage, from one pass over the rows.

    Each landed row is tagged with the stages it reaches and counted per
    (cinema, normalized film) in one grouped aggregation, partial per task,
    so a hot pair adds one partial row per task.  The per-pair counts also
    decide sparseness, and a second aggregation over that small table gives
    the totals.  Rows without a cinema are never sparse, as in the report.
    If the report's ``sums`` per pair are at hand, they decide sparseness, and
    the rows are only counted.
    """
    latest = current_files(raw, start, end).withColumn("_current", F.lit(True))
    rows = raw.join(sized_side(latest), ["file_name", "landed_at"], "left")
    current = F.coalesce("_current", F.lit(False))
    rows = rows.select(
        "cinema", "film", "seats", "admissions", "status",
        current.alias("_is_current"),
        F.when(current, parse_start("start_time")).alias("start_ts"),
        "file_date",
    )
    in_day = F.col("_is_current") & F.coalesce(in_business_day("start_ts", "file_date", day_start_hour), F.lit(False))
    cleaned = in_day & F.coalesce(F.col("status").isin(*open_statuses), F.lit(False))
    rows = rows.select(
        "cinema", "seats", "admissions", "_is_current",
        in_day.alias("_in_day"), cleaned.alias("_cleaned"),
        F.when(cleaned, F.when(F.col("film").isNull(), F.raise_error(F.lit("open in-window session without a film title")))
               .otherwise(normalize_title("film", format_tags))).cast("string").alias("film"),
    )
    non_empty = F.col("_cleaned") & ~is_empty_session()
    counts = [
        F.count(F.lit(1)).alias("landed"),
        F.count_if("_is_current").alias("current"),
        F.count_if("_in_day").alias("in_business_day"),
        F.count_if("_cleaned").alias("cleaned"),
        F.count_if(non_empty).alias("non_empty"),
    ]
    if sums is None:
        kept = F.col("cinema").isNull() | (F.col("cleaned") > sparse_max)
        totals = rows.groupBy(*PAIR).agg(*counts).agg(
            *[F.coalesce(F.sum(stage), F.lit(0)).alias(stage) for stage in STAGES[:-1]],
            F.coalesce(F.sum(F.when(kept, F.col("non_empty"))), F.lit(0)).alias("retained"),
        )
    else:
        sparse = sums.where(F.col("session_count") <= sparse_max).agg(F.coalesce(F.sum("retained__session_count"), F.lit(0)).alias("_sparse"))
        totals = rows.agg(*counts).crossJoin(F.broadcast(sparse)).withColumn("retained", F.col("non_empty") - F.col("_sparse"))
    parts = []
    for i, stage in enumerate(STAGES):
        removed = F.lit(None).cast("long") if i == 0 else F.col(STAGES[i - 1]) - F.col(stage)
        parts.append(F.struct(F.lit(i + 1).cast("long").alias("step"), F.lit(stage).alias("stage"),
                              F.col(stage).cast("long").alias("rows"), removed.cast("long").alias("removed")))
    return totals.select(F.explode(F.array(*parts)).alias("s")).select("s.*")


def exclusion_audit(flagged: DataFrame) -> DataFrame:
    """Keys each exclusion removed, applied alone to non-empty cleaned rows.

    ``flagged`` comes from :func:`seatwise.operators.exclusions.flag_rows`.
    Every row is expanded into the audit keys that remove it (usually none),
    then one grouped count covers all four exclusions.
    """
    base = flagged.where(~is_empty_session())
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("date")

    def key(name, cinema, film, hall, release_date, when):
        return F.when(when, F.struct(F.lit(name).alias("exclusion"), cinema.alias("cinema"), film.alias("film"),
                                     hall.alias("hall"), release_date.alias("release_date")))

    keys = F.array(
        key("sparse", F.col("cinema"), F.col("film"), null_s, null_d, F.col("is_sparse")),
        key("hall", F.col("cinema"), null_s, F.col("hall"), null_d, F.col("hall_listed")),
        key("midnight", null_s, F.col("film"), null_s, F.col("release_date"), F.col("release_date").isNotNull()),
        key("private", F.col("cinema"), F.col("film"), null_s, null_d,
            F.col("is_cold") & (F.col("occupancy_band") == "high")),
    )
    return (base.select(F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k"))
            .groupBy("k.exclusion", "k.cinema", "k.film", "k.hall", "k.release_date")
            .agg(F.count(F.lit(1)).alias("removed_rows")))
