"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from seatwise.functions.rounding import rnd, ratio, exact_sum_8
from seatwise.functions.titles import normalize_title, format_tag, trim_blank, FORMAT_TAGS, WHITE_SPACE
from seatwise.functions.times import parse_start, business_day_start, business_day_end, file_date_of, range_label

__all__ = [
    "rnd", "ratio", "exact_sum_8", "normalize_title", "format_tag", "trim_blank",
    "FORMAT_TAGS", "WHITE_SPACE", "parse_start", "business_day_start",
    "business_day_end", "file_date_of", "range_label",
]
