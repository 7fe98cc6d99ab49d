"""Cleaning of current sessions into the report's fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from seatwise.functions.rounding import ratio
from seatwise.functions.times import in_business_day
from seatwise.functions.titles import FORMAT_TAGS, normalize_title

OPEN_STATUSES = ("开启",)  # status text of an open session, matched exactly
DAY_START_HOUR = 6


def filter_business_day(df: DataFrame, day_start_hour: int = DAY_START_HOUR) -> DataFrame:
    """Keep rows starting inside their own file's business day."""
    return df.where(in_business_day("start_ts", "file_date", day_start_hour))


def filter_open(df: DataFrame, open_statuses=OPEN_STATUSES) -> DataFrame:
    """Keep rows whose status equals an open status exactly (null is dropped)."""
    return df.where(F.col("status").isin(*open_statuses))


def require_complete(df: DataFrame, counts: Column) -> DataFrame:
    """Fail the job on a session that ``counts`` but has no film title, admissions or seats.

    The check is a filter, so it holds even where nothing uses the columns.  It
    asks ``counts`` itself: Spark may join it to earlier filters in one
    condition, which it goes on evaluating where an earlier part is null.
    """
    needed = {"film": "a film title", "admissions": "admissions", "seats": "seats"}
    missing = F.coalesce(*[F.when(F.col(column).isNull(), F.lit(f"open in-window session without {what}")) for column, what in needed.items()])
    complete = F.when(missing.isNotNull() & counts, F.raise_error(missing).cast("boolean")).otherwise(F.lit(True))
    return df.where(complete)


def with_normalized_titles(df: DataFrame, format_tags=FORMAT_TAGS) -> DataFrame:
    """Replace film by its title without format tags and white space."""
    return df.withColumn("film", normalize_title("film", format_tags))


def with_session_date(df: DataFrame) -> DataFrame:
    """Calendar date of the start (a 01:00 session of day D is dated D+1)."""
    return df.withColumn("session_date", F.col("start_ts").cast("date"))


def clean_sessions(current: DataFrame, day_start_hour: int = DAY_START_HOUR,
                   open_statuses=OPEN_STATUSES, format_tags=FORMAT_TAGS) -> DataFrame:
    """Business-day window, open status, complete rows, normalized title, calendar date."""
    counts = in_business_day("start_ts", "file_date", day_start_hour) & F.col("status").isin(*open_statuses)
    return (current
            .transform(lambda d: filter_business_day(d, day_start_hour))
            .transform(lambda d: filter_open(d, open_statuses))
            .transform(lambda d: require_complete(d, counts))
            .transform(lambda d: with_normalized_titles(d, format_tags))
            .transform(with_session_date))


def is_empty_session() -> Column:
    """A session offering no seats and selling nothing (0/0 occupancy)."""
    return (F.col("seats") == 0) & (F.col("admissions") == 0)


def session_occupancy() -> Column:
    """Admissions over seats, 4 places; null when seats = 0."""
    return ratio("admissions", "seats", 4)


def occupancy_band(high_occupancy: float = 0.7) -> Column:
    """'high', 'low' or null for a session.

    The rounded occupancy is compared; with no seats, sold tickets count as
    an infinitely full session (high) and an empty session has no band.
    """
    occ = session_occupancy()
    return (F.when(occ >= high_occupancy, F.lit("high"))
             .when(occ < high_occupancy, F.lit("low"))
             .when((F.col("seats") == 0) & (F.col("admissions") > 0), F.lit("high"))
             .when((F.col("seats") == 0) & (F.col("admissions") < 0), F.lit("low")))
