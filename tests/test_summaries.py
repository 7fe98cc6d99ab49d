"""Daily summaries against exact answers from the sessions themselves."""

import datetime as dt

import pytest

from seatwise.operators import summaries
from seatwise.operators.tags import unlisted_format_tags
from seatwise.plans import jobs
from seatwise.plans.report import ReportInputs
from tests.builders import row, screenings

MONDAY, SUNDAY = dt.date(2025, 6, 2), dt.date(2025, 6, 8)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_ranges_follow_from_summaries(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    clean = jobs.clean_screenings(spark, tables).where("cinema is not null").select("file_date", "cinema", "film", "seats", "admissions").toPandas()
    ranges = summaries.whole_weeks(jobs.START, jobs.END)
    assert len(ranges) == 10
    got = {(r.range_start, r.range_end, r.cinema): r for r in jobs.date_range_summaries(spark, tables).collect()}
    seen = 0
    for first, last in ranges:
        for cinema, rows in clean[(clean.file_date >= first) & (clean.file_date <= last)].groupby("cinema"):
            r, seen = got[first, last, cinema], seen + 1
            films, seated = rows.film.nunique(), rows[rows.seats > 0]
            assert (r.sessions, r.admissions) == (len(rows), rows.admissions.sum()) and abs(r.films_estimate - films) <= 0.05 * films
            occupancy = (seated.admissions / seated.seats * 10000).round() / 10000
            for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
                if not len(occupancy):
                    assert value is None
                    continue
                below, upto, allowed = (occupancy < value).sum(), (occupancy <= value).sum(), max(1, 0.01 * len(occupancy))
                assert below < upto and below + 1 - allowed <= share * len(occupancy) <= upto + allowed
    assert seen == len(got)


def test_redelivered_day_changes_its_own_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "summaries")

    def answer(rows, first, last):
        clean = ReportInputs.from_raw(screenings(spark, rows), first, last).clean
        summaries.write_daily_summaries(clean, path, first, last)
        found = summaries.summarize_ranges(spark.read.parquet(path), [(MONDAY, SUNDAY)])
        return {r.cinema: tuple(r)[3:] for r in found.collect()}

    third = dict(start="2025-06-03 14:00:00", day="20250603")
    rows = [row("A", "X"), row("A", "Y", admissions=20), row("B", "X", seats=0), row("A", "X", admissions=90, **third), row(None, "X")]
    assert answer(rows, MONDAY, SUNDAY) == {"A": (3, 160, 2, 0.5, 0.9), "B": (1, 50, 1, None, None)}
    again = dt.date(2025, 6, 3)
    assert answer([row("A", "Z", admissions=10, **third), row("C", "Z", **third)], again, again) == {
        "A": (3, 80, 3, 0.2, 0.5), "B": (1, 50, 1, None, None), "C": (1, 50, 1, 0.5, 0.5)}
    assert answer([row("A", "Z", status="x", **third)], again, again) == {"A": (2, 70, 2, 0.2, 0.5), "B": (1, 50, 1, None, None)}


def test_unlisted_tags(spark):
    # Two sessions of a split-off film are lost only where the main film runs too.
    rows = [row("A", "X")] * 3 + [row("A", "X（激光）")] * 2 + [row("B", "X（激光）")] * 2 + [row("C", "X（激光）")] * 3
    rows += [row(None, "X（激光）"), row("A", "Y(上)"), row("A", "X(a)"), row("B", "X(a)(b)"), row("A", "X()")]
    clean = ReportInputs.from_raw(screenings(spark, rows), MONDAY, SUNDAY).clean
    assert sorted(tuple(r) for r in unlisted_format_tags(clean).collect()) == [
        ("(a)", 1, 1, 1, 1), ("(b)", 1, 1, 1, 0), ("（激光）", 1, 8, 4, 2)]
