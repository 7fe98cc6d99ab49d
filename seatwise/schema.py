"""Column names and fixed schemas of the inputs and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed screening rows as stored in the screenings table.
SCREENINGS = T.StructType([
    T.StructField("cinema", T.StringType()),
    T.StructField("hall", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("admissions", T.LongType()),
    T.StructField("seats", T.LongType()),
    T.StructField("occupancy_text", T.StringType()),
    T.StructField("session_code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# Typed session rows after ingestion (start_time parsed, file_date added).
SESSION_COLUMNS = [
    "cinema", "hall", "film", "start_ts", "status", "revenue", "admissions",
    "seats", "occupancy_text", "session_code", "file_name", "landed_at",
    "file_date",
]

CLEAN_COLUMNS = SESSION_COLUMNS + ["session_date"]
RETAINED_COLUMNS = CLEAN_COLUMNS + ["session_occupancy"]

PAIR_PROFILE_COLUMNS = [
    "cinema", "film", "session_count", "seats", "admissions", "revenue",
    "cinema_sessions", "cinema_seats", "cinema_admissions", "cinema_revenue",
    "seat_share", "admission_share", "revenue_share", "occupancy",
    "benefit_index",
]

FILM_METRICS_COLUMNS = [
    "cinema", "film", "session_count", "seats", "admissions", "revenue",
    "cinema_sessions", "cinema_seats", "cinema_admissions", "cinema_revenue",
    "occupancy", "seat_share", "admission_share", "revenue_share",
    "benefit_index", "benefit_sq_error", "benefit_weighted_error",
    "efficiency_index", "efficiency_sq_error", "efficiency_weighted_error",
]

RANKING_COLUMNS = [
    "cinema", "efficiency_loss", "benefit_loss", "efficiency_rank", "score",
]

FILM_RELEASES = T.StructType([
    T.StructField("film", T.StringType()),
    T.StructField("release_date", T.DateType()),
])

EXCLUDED_HALLS = T.StructType([
    T.StructField("cinema", T.StringType()),
    T.StructField("hall", T.StringType()),
])

CINEMAS = T.StructType([
    T.StructField("cinema", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("city", T.StringType()),
])

# Headers of the daily CSV export, in the export's usual column order.
CSV_HEADERS = {
    "cinema": "影院",
    "hall": "影厅",
    "film": "影片",
    "start_time": "场次时间",
    "status": "场次状态",
    "revenue": "票房",
    "admissions": "人数",
    "seats": "总座位数",
    "occupancy_text": "上座率",
    "session_code": "场次编码",
}

# Money sums keep two decimals and room for very large totals.
MONEY_SUM = T.DecimalType(28, 2)
