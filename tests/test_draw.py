"""The factors of cinemas, films and hours must reproduce the admissions they stand for."""

import pytest

from seatwise.operators.draw import film_draw_index
from seatwise.plans import jobs
from tests.builders import row, screenings


def check(retained, found):
    rows = retained.where("cinema is not null and seats > 0 and admissions >= 0").selectExpr(
        "cinema", "film", "cast(hour(start_ts) as string) as hour", "seats", "admissions").toPandas()
    factors = {(r.kind, r["name"]): r for r in found.collect()}
    kinds = ("cinema", "film", "hour")
    rows["expected"] = rows.seats
    for kind in kinds:
        rows[f"{kind}_factor"] = [factors[kind, name].factor for name in rows[kind]]
        rows["expected"] = rows.expected * rows[f"{kind}_factor"]
    assert len(factors) == sum(rows[kind].nunique() for kind in kinds)
    for kind in kinds:
        for name, part in rows.groupby(kind):
            r = factors[kind, name]
            assert (r.sessions, r.admissions) == (len(part), part.admissions.sum()) and r.factor >= 0
            assert abs(part.expected.sum() - r.admissions) <= max(0.5, 0.001 * r.admissions)
    if rows.admissions.sum():
        assert all(abs((rows[f"{kind}_factor"] * rows.seats).sum() / rows.seats.sum() - 1) < 0.001 for kind in ("cinema", "hour"))
    return {key: r.factor for key, r in factors.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_totals_are_met(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    check(jobs.retained_screenings(spark, tables), jobs.film_draw_index(spark, tables))


def test_known_factors(spark):
    # Film Y draws half of what X draws, but has the better cinema and hour more often.
    start = {14: "2025-06-02 14:00:00", 20: "2025-06-02 20:00:00"}
    occupancy = lambda c, f, h: {"A": 2, "B": 1}[c] * {"X": 2, "Y": 1}[f] * {14: 1, 20: 2}[h]
    rows = [row(c, f, start[h], seats=100, admissions=10 * occupancy(c, f, h)) for c in "AB" for f in "XY" for h in start
            for _ in range(3 if (c, f, h) == ("A", "Y", 20) else 1)]
    df = screenings(spark, rows).selectExpr("*", "cast(start_time as timestamp_ntz) as start_ts")
    factors = check(df, film_draw_index(df))
    assert factors["film", "X"] == pytest.approx(2 * factors["film", "Y"], rel=0.01)
    assert factors["cinema", "A"] == pytest.approx(2 * factors["cinema", "B"], rel=0.01)


def test_odd_rows(spark):
    rows = [row("A", "X", admissions=0), row("B", "X", admissions=40), row("A", "Z", admissions=0), row(None, "X"), row("A", "X", seats=0), row("B", "W", admissions=-1)]
    df = screenings(spark, rows).selectExpr("*", "cast(start_time as timestamp_ntz) as start_ts")
    factors = check(df, film_draw_index(df))
    assert factors["cinema", "A"] == factors["film", "Z"] == 0 and ("film", "W") not in factors
    none = df.where("admissions = 0")
    assert set(check(none, film_draw_index(none)).values()) == {0}
    assert film_draw_index(df.limit(0)).count() == 0
