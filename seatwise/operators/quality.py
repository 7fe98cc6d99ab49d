"""Data-quality checks on landed and current rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from seatwise.functions.rounding import ratio
from seatwise.functions.times import (STRICT_START_TIME, business_day_end, business_day_start, feed_of,
                                      file_date_of, in_business_day)
from seatwise.functions.titles import normalize_title, trim_blank
from seatwise.operators.joins import semi_join, sized_side
from seatwise.schema import MONEY_SUM, SESSION_COLUMNS


def rules(start_text: str | None = "start_time") -> dict[str, Column]:
    """Data rules of a current session row; True means the row breaks it."""
    checks = {
        "null_cinema": F.col("cinema").isNull(),
        "null_film": F.col("film").isNull(),
        "null_status": F.col("status").isNull(),
        "null_revenue": F.col("revenue").isNull(),
        "negative_revenue": F.coalesce(F.col("revenue") < 0, F.lit(False)),
        "zero_seats": F.col("seats") == 0,
        "over_capacity": (F.col("admissions") > F.col("seats")) & (F.col("seats") > 0),
        "outside_business_day": ~in_business_day("start_ts", "file_date"),
    }
    if start_text:
        checks["unpadded_start_time"] = ~F.col(start_text).rlike(STRICT_START_TIME)
    return checks


QUARANTINE_RULES = ("null_cinema", "null_revenue", "negative_revenue", "over_capacity", "outside_business_day")


def validate(current: DataFrame) -> DataFrame:
    """One row per rule with the rows breaking it and their share of all rows."""
    checks = rules()
    totals = current.agg(F.count(F.lit(1)).alias("_all"),
                         *[F.count_if(c).alias(n) for n, c in checks.items()])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("rows"))
                                  for n in checks]))
    return (totals.select("_all", stacked.alias("r"))
            .select("r.rule", "r.rows", ratio("r.rows", "_all").alias("share")))


def quarantine(current: DataFrame) -> DataFrame:
    """Rows breaking a quarantine rule, with the sorted names of the rules."""
    checks = rules(None)
    names = F.array_sort(F.filter(F.array(*[F.when(checks[n], F.lit(n)) for n in QUARANTINE_RULES]),
                                  lambda x: x.isNotNull()))
    return (current.withColumn("reasons", names)
            .where(F.size("reasons") > 0)
            .select(*SESSION_COLUMNS, "reasons"))


def duplicate_rows(current: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null), with copies.

    Hashes that occur once rule out most rows, so that only the others are
    compared in full.
    """
    hashed = current.withColumn("_hash", F.xxhash64(*SESSION_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select("_hash")
    return (semi_join(hashed, repeated, "_hash").groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def business_day_rejects(current: DataFrame, day_start_hour: int = 6) -> DataFrame:
    lo = business_day_start("file_date", day_start_hour)
    hi = business_day_end("file_date", day_start_hour)
    return (current.groupBy("file_name", "file_date").agg(
        F.count_if(F.col("start_ts") < lo).alias("early_rows"),
        F.count_if(F.col("start_ts") >= hi).alias("late_rows"),
        F.count_if((F.col("start_ts") >= lo) & (F.col("start_ts") < hi)).alias("kept_rows"))
        .where((F.col("early_rows") + F.col("late_rows")) > 0))


def hours_between(start, end) -> Column:
    """(end - start) in hours as a double, for naive timestamps."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(3600.0)


def deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery (file_name, landed_at) with its rows and revenue."""
    return raw.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def hours_late(day_start_hour: int = 6) -> Column:
    due = business_day_end("file_date", day_start_hour)
    return hours_between(due, F.col("landed_at"))


def delivery_manifest(raw: DataFrame, day_start_hour: int = 6) -> DataFrame:
    """Every delivery of every file: number, size, lateness, superseded flag.

    The delivery table has one row per delivery, so the per-file windows
    run over a small table, not over the landed rows.
    """
    by_file = Window.partitionBy("file_name")
    return (deliveries(raw)
            .withColumn("file_date", file_date_of("file_name"))
            .withColumn("delivery_no", F.row_number().over(by_file.orderBy("landed_at")).cast("long"))
            .withColumn("hours_late", hours_late(day_start_hour))
            .withColumn("superseded", F.col("landed_at") < F.max("landed_at").over(by_file))
            .select("file_name", "landed_at", "file_date", "delivery_no", "rows", "revenue", "hours_late",
                    "superseded"))


def redelivery_diff(raw: DataFrame) -> DataFrame:
    """Latest delivery of each re-delivered file against the one before it."""
    by_file = Window.partitionBy("file_name").orderBy(F.desc("landed_at"))
    pick = (raw.select("file_name", "landed_at").distinct()
            .withColumn("_age", F.row_number().over(by_file))
            .withColumn("_deliveries", F.count(F.lit(1)).over(Window.partitionBy("file_name")))
            .where((F.col("_deliveries") >= 2) & (F.col("_age") <= 2))
            .select("file_name", "landed_at", (F.col("_age") == 1).alias("_latest")))
    rows = raw.join(sized_side(pick), ["file_name", "landed_at"])
    counts = rows.groupBy("file_name").agg(
        F.max(F.when(~F.col("_latest"), F.col("landed_at"))).alias("previous_landed_at"),
        F.max(F.when(F.col("_latest"), F.col("landed_at"))).alias("latest_landed_at"),
        F.count_if(~F.col("_latest")).alias("rows_previous"),
        F.count_if(F.col("_latest")).alias("rows_latest"))
    codes = (rows.where(F.col("session_code").isNotNull())
             .groupBy("file_name", "session_code").agg(
                 F.max(F.when(~F.col("_latest"), F.lit(True))).alias("_in_p"),
                 F.max(F.when(F.col("_latest"), F.lit(True))).alias("_in_l"),
                 F.first(F.when(~F.col("_latest"), F.struct("admissions", "revenue")), ignorenulls=True).alias("_p"),
                 F.first(F.when(F.col("_latest"), F.struct("admissions", "revenue")), ignorenulls=True).alias("_l"))
             .groupBy("file_name").agg(
                 F.count_if(F.col("_in_p").isNotNull() & F.col("_in_l").isNull()).alias("codes_dropped"),
                 F.count_if(F.col("_in_l").isNotNull() & F.col("_in_p").isNull()).alias("codes_added"),
                 F.count_if(F.col("_in_p").isNotNull() & F.col("_in_l").isNotNull()
                            & ~(F.col("_p.admissions").eqNullSafe(F.col("_l.admissions"))
                                & F.col("_p.revenue").eqNullSafe(F.col("_l.revenue")))).alias("codes_changed")))
    return (counts.join(codes, "file_name", "left")
            .select("file_name", "previous_landed_at", "latest_landed_at", "rows_previous", "rows_latest",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("codes_dropped", "codes_added", "codes_changed")]))


def missing_file_days(raw: DataFrame, start, end) -> DataFrame:
    """(feed, day) pairs of the range for which the feed delivered no file.

    Each feed's days are generated from the feed row itself (no join with a
    calendar), then the delivered (feed, day) pairs are removed.
    """
    files = (raw.select("file_name").distinct()
             .select(feed_of("file_name").alias("feed"), file_date_of("file_name").alias("file_date"))
             .where(F.col("file_date").between(F.lit(start), F.lit(end))))
    feeds = files.select("feed").distinct()
    days = feeds.select("feed", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("file_date"))
    return days.join(files.distinct(), ["feed", "file_date"], "left_anti")


def cinema_name_variants(current: DataFrame) -> DataFrame:
    """Cinema names equal after trimming white space at either end."""
    names = (current.where(F.col("cinema").isNotNull())
             .groupBy("cinema").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("trimmed", trim_blank("cinema")))
    return (names.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("trimmed")))
            .where(F.col("variants") >= 2)
            .select("cinema", "trimmed", "rows", F.col("variants").cast("long")))


def hall_capacity_changes(clean: DataFrame) -> DataFrame:
    """Halls whose seat count differs between sessions."""
    per_capacity = (clean.where(F.col("cinema").isNotNull() & F.col("hall").isNotNull() & (F.col("seats") > 0))
                    .groupBy("cinema", "hall", "seats").agg(F.count(F.lit(1)).alias("_n")))
    return (per_capacity.groupBy("cinema", "hall").agg(
        F.sum("_n").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("capacities"),
        F.min("seats").alias("min_seats"),
        F.max("seats").alias("max_seats"),
        F.max(F.struct("_n", "seats"))["seats"].alias("modal_seats"))
        .where(F.col("capacities") >= 2))


PRINTED_OCCUPANCY = r"^(\d+(\.\d+)?)%\z"


def occupancy_text_mismatch(current: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Rows whose printed occupancy differs from admissions over seats."""
    printed = F.when(F.col("occupancy_text").rlike(PRINTED_OCCUPANCY),
                     F.regexp_extract("occupancy_text", PRINTED_OCCUPANCY, 1).cast("double") / F.lit(100.0))
    return (current.withColumn("printed", printed)
            .withColumn("computed", ratio("admissions", "seats"))
            .where(F.abs(F.col("printed") - F.col("computed")) > tolerance)
            .select("file_name", "session_code", "cinema", "occupancy_text", "admissions", "seats",
                    "printed", "computed"))


def title_map(current: DataFrame) -> DataFrame:
    """Each raw title with its normalized form and number of rows."""
    return (current.where(F.col("film").isNotNull())
            .groupBy(F.col("film").alias("film_raw")).agg(F.count(F.lit(1)).alias("rows"))
            .select("film_raw", normalize_title("film_raw").alias("film"), "rows"))
