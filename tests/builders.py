"""Small screening tables built by the tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import decimal

from seatwise import schema

LANDED = dt.datetime(2025, 6, 10, 9, 0, 0)


def row(cinema="A", film="X", start="2025-06-02 14:00:00", seats=100, admissions=50, revenue="1000.00",
        status="开启", hall="H1", day="20250602", feed="feed000", landed=LANDED, code=None,
        occupancy_text=None):
    return (cinema, hall, film, start, status, None if revenue is None else decimal.Decimal(revenue), admissions,
            seats, occupancy_text, code, f"{feed}/SessionRevenue_{day}.csv", landed)


def screenings(spark, rows):
    return spark.createDataFrame(rows, schema.SCREENINGS)


def expand(spec, start="2025-06-02 14:00:00"):
    """Rows from (cinema, film, sessions, seats, admissions, revenue) lines."""
    out = []
    for cinema, film, n, seats, admissions, revenue in spec:
        out.extend(row(cinema, film, start, seats, admissions, f"{revenue}.00") for _ in range(n))
    return out
