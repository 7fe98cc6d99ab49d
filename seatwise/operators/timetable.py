"""Which film each existing screening slot should show so that seats follow admissions.

A film's target is its share of the cinema's admissions, in seats.  The slots of
each film are lined up, and those that end within its target keep it.  All other
slots of the cinema are lined up again, beside what the films still lack, also end
to end: a slot gets the film that lies where it begins.  Slots cover their stretch
of the line up to one slot at either end, so every film comes within the seats of
the cinema's largest slot of its target.

Lines follow a hash of the slots.  That spreads a film's slots over days and halls,
and cuts the slots of a cinema into parts of which only the sums meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from seatwise.operators.joins import sized_side
from seatwise.operators.pairs import PAIR
from seatwise.operators.ranking import materialize

PARTS = 1024  # parts of a line; each is summed up in a task of its own

SLOT = ["hall", "start_ts", "seats", "admissions", "film"]


def _with_end(slots: DataFrame) -> DataFrame:
    """Add where each slot ends on the line of its cinema, as ``_end``."""
    before = Window.partitionBy("cinema").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slots.groupBy("cinema", "_part").agg(F.sum("seats").alias("_sum"))
              .select("cinema", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("cinema", "_part").orderBy("_hash", *SLOT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (slots.join(starts, ["cinema", "_part"])
            .withColumn("_end", F.col("_start") + F.sum("seats").over(inside)).drop("_start"))


def _times(a: str, b: str):
    """Exact product of two counts."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def demand_timetable(retained: DataFrame) -> DataFrame:
    """Every slot of a cinema with its film and its ``planned_film``; repeats stay.

    A cinema keeps all its films if it has no admissions, or if a slot has
    negative seats or admissions.  Rows without a cinema are left out.
    """
    pair = Window.partitionBy(*PAIR)
    line = pair.orderBy("_part", "_hash", *SLOT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = materialize(retained.where(F.col("cinema").isNotNull()).select("cinema", *SLOT)
                        .withColumn("_hash", F.xxhash64("cinema", *SLOT))
                        .withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
                        .withColumns({"_end": F.sum("seats").over(line), "_admissions": F.sum("admissions").over(pair)}))
    cinemas = slots.groupBy("cinema").agg(F.sum("seats").alias("_all_seats"), F.sum("admissions").alias("_scale"),
                                          F.min(F.least("seats", "admissions")).alias("_least"))
    # Lengths are in seats times the cinema's admissions, which keeps targets whole.
    slots = (slots.join(sized_side(cinemas), "cinema")
             .withColumn("_target", _times("_all_seats", "_admissions"))
             .withColumn("_fixed", (F.col("_least") < 0) | (F.col("_scale") == 0))
             .withColumn("_keeps", F.coalesce(F.col("_fixed") | (_times("_end", "_scale") <= F.col("_target")), F.lit(False)))
             .drop("_end", "_all_seats", "_admissions", "_least", "_fixed"))

    films = Window.partitionBy("cinema").orderBy("film").rowsBetween(Window.unboundedPreceding, -1)
    lacks = (slots.groupBy(*PAIR, "_scale", "_target").agg(F.sum(F.when(F.col("_keeps"), F.col("seats")).otherwise(F.lit(0))).alias("_kept"))
             .withColumn("_lack", F.col("_target") - _times("_kept", "_scale")).where(F.col("_lack") > 0)
             .withColumn("_from", F.coalesce(F.sum("_lack").over(films), F.lit(0)))
             # One entry for each film that the cinema shows.
             .groupBy("cinema").agg(F.sort_array(F.collect_list(F.struct("_from", "film"))).alias("_lacks")))
    # Only slots that get another film are lined up again; the others stay where they are.
    placed = (_with_end(slots.where(~F.col("_keeps"))).withColumn("_begin", F.col("_end") - F.col("seats"))
              .withColumn("_begin", _times("_begin", "_scale")).join(lacks, "cinema", "left"))
    here = F.try_element_at(F.filter("_lacks", lambda lack: lack["_from"] <= F.col("_begin")), F.lit(-1))["film"]
    columns = ["cinema", "hall", "start_ts", "seats", "film"]
    return (slots.where("_keeps").select(*columns, F.col("film").alias("planned_film"))
            .unionByName(placed.select(*columns, here.alias("planned_film"))))
