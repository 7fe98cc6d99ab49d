"""Business days, start times and date labels.

A business day D runs from D 06:00:00 up to, not including, D+1 06:00:00.
All times are naive local times (``timestamp_ntz``), so no session time zone
affects the result.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Start times are year-month-day hour:minute:second; single-digit fields are
# accepted ("2025-6-3 9:05:00").
START_TIME_FORMAT = "y-M-d H:m:s"
STRICT_START_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

FILE_DATE_PATTERN = r"SessionRevenue_(\d{8})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed_width_start(c: Column) -> Column:
    """Text shaped 'dddd-dd-dd dd:dd:dd' by its separators and first digit."""
    return c.like("____-__-__ __:__:__") & c.between("0", ":")


def parse_start(col) -> Column:
    """Text start time to timestamp_ntz; malformed text fails the job.

    The usual zero-padded form goes through Spark's built-in cast, which
    reads it the same way as the pattern but far faster; any other form
    (single-digit fields) is parsed with the pattern.
    """
    c = _col(col)
    return F.when(_fixed_width_start(c), c.cast("timestamp_ntz")).otherwise(
        F.to_timestamp_ntz(c, F.lit(START_TIME_FORMAT)))


def business_day_start(day, day_start_hour: int = 6) -> Column:
    """Timestamp at which business day ``day`` begins."""
    return _col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(day_start_hour))


def business_day_end(day, day_start_hour: int = 6) -> Column:
    """Exclusive end of business day ``day``."""
    return business_day_start(day, day_start_hour) + F.make_dt_interval(F.lit(1))


def business_day_of(ts, day_start_hour: int = 6) -> Column:
    """The business day a start time belongs to: its date once shifted back
    by ``day_start_hour`` hours."""
    return (_col(ts) - F.make_dt_interval(F.lit(0), F.lit(day_start_hour))).cast("date")


def in_business_day(ts, day, day_start_hour: int = 6) -> Column:
    """True when ``ts`` lies in business day ``day``.

    Written as one comparison of dates, so each row evaluates the start time
    and the day once rather than once per bound.
    """
    return business_day_of(ts, day_start_hour) == _col(day)


def file_date_of(file_name) -> Column:
    """Business day written in the file name as eight digits after 'SessionRevenue_'."""
    digits = F.regexp_extract(_col(file_name), FILE_DATE_PATTERN, 1)
    return F.to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def feed_of(file_name) -> Column:
    """Landing feed folder: the part of the file name before '/'."""
    return F.substring_index(_col(file_name), "/", 1)


def range_label(start: str, end: str) -> str:
    """'MM.DD-MM.DD' label of a report range, used in output names."""
    return f"{start[5:7]}.{start[8:10]}-{end[5:7]}.{end[8:10]}"
