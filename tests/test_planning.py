"""Planned films must bring seats near admissions; forecasts must beat a repeat of last week."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.operators.demand import forecast_shares
from seatwise.operators.timetable import demand_timetable
from seatwise.plans import jobs
from tests.builders import row, screenings


def check_timetable(retained, plan):
    slots = retained.where("cinema is not null").select("cinema", "hall", "start_ts", "seats", "film", "admissions").toPandas()
    plan = plan.toPandas()
    columns = ["cinema", "hall", "start_ts", "seats", "film"]
    as_rows = lambda df: sorted(map(str, df[columns].astype(object).where(df[columns].notna(), None).itertuples(index=False, name=None)))
    assert as_rows(slots) == as_rows(plan) and plan.planned_film.notna().all()
    planned = plan.groupby(["cinema", "planned_film"]).seats.sum()
    assert set(planned.index) <= set(slots.groupby(["cinema", "film"]).size().index)
    for cinema, rows in slots.groupby("cinema"):
        if rows.admissions.sum() == 0 or rows[["seats", "admissions"]].min().min() < 0:
            mine = plan[plan.cinema == cinema]
            assert (mine.film == mine.planned_film).all()
            continue
        for film, admissions in rows.groupby("film").admissions.sum().items():
            target = rows.seats.sum() * admissions / rows.admissions.sum()
            assert abs(planned.get((cinema, film), 0) - target) <= rows.seats.max() + 1e-6


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_seats_follow_admissions(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    check_timetable(jobs.retained_screenings(spark, tables), jobs.demand_timetable(spark, tables))


def test_stated_timetable(spark):
    # X sells three quarters of the tickets in half of the seats: one of Y's two slots goes to X.
    rows = [row("A", "X", admissions=75, hall=h) for h in ("1", "2")] + [row("A", "Y", admissions=25, hall=h) for h in ("3", "4")]
    df = screenings(spark, rows).selectExpr("*", "cast(start_time as timestamp_ntz) as start_ts")
    planned = demand_timetable(df).groupBy("planned_film").count().collect()
    assert {r.planned_film: r["count"] for r in planned} == {"X": 3, "Y": 1}


def test_odd_slots(spark):
    rows = [row("A", "X", seats=0, admissions=5), row("A", "Y", seats=300, admissions=1), row("A", "Y", seats=20, admissions=0, hall=None),
            row("B", "X", admissions=0), row("B", "Y", admissions=0), row("C", "X", admissions=-1), row("C", "Y", admissions=90), row(None, "X"),
            row("D", "X", seats=0, admissions=1), row("D", "Y", seats=0, admissions=3)] + [row("E", f, admissions=a) for f, a in (("X", 9), ("Y", 0), ("Z", 1)) for _ in range(4)]
    df = screenings(spark, rows).selectExpr("*", "cast(start_time as timestamp_ntz) as start_ts")
    check_timetable(df, demand_timetable(df))
    assert demand_timetable(df.limit(0)).count() == 0


def errors(clean, found, week):
    """Mean absolute error of the forecast and of a repeat of the week before."""
    last = (clean.where(F.col("file_date").between(week - dt.timedelta(days=7), week - dt.timedelta(days=1)))
            .groupBy("cinema", "film").agg(F.sum("admissions").alias("last")).toPandas())
    rows = found.toPandas().merge(last, on=["cinema", "film"], how="left").fillna({"last": 0})
    assert rows.notna().all().all() and (rows.predicted >= 0).all() and not rows.duplicated(["cinema", "film"]).any()
    by = rows.groupby("cinema")
    assert (by.predicted.sum() - 1).abs().max() < 1e-6
    total = by["last"].transform("sum")
    repeat = (rows["last"] / total.where(total > 0)).fillna(1 / by["last"].transform("size"))
    return (rows.predicted - rows.actual).abs().mean(), (repeat - rows.actual).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_a_repeat(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    forecast, repeat = errors(jobs.clean_screenings(spark, tables), jobs.next_week_demand_forecast(spark, tables), dt.date(2025, 6, 23))
    assert forecast <= 0.9 * repeat


def test_forecast_without_a_past(spark):
    # Y opens on the last day of the week, so it has one day against the seven of X.
    week = dt.date(2025, 6, 23)
    rows = [row("A", f, admissions=50, day="20250623") for f in "XXXYYY"]
    clean = screenings(spark, rows).withColumn("file_date", F.lit(week))
    releases = spark.createDataFrame([("Y", dt.date(2025, 6, 29)), (None, None)], "film string, release_date date")
    assert {r.film: round(r.predicted, 6) for r in forecast_shares(clean, releases, week).collect()} == {"X": 0.875, "Y": 0.125}
    assert forecast_shares(clean.limit(0), releases, week).count() == 0
