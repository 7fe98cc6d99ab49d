"""Edge cases of cleaning, exclusions and ranking on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.operators import exclusions as ex
from seatwise.operators.ranking import rank_and_score
from seatwise.plans import jobs
from seatwise.plans.report import ReportInputs
from seatwise.sources import landed
from tests.builders import row, screenings

START, END = "2025-06-02", "2025-06-29"


def report(spark, rows):
    return ReportInputs.from_raw(screenings(spark, rows), START, END)


@pytest.mark.parametrize("start, kept, session_date", [
    ("2025-06-02 05:59:59", False, None),
    ("2025-06-02 06:00:00", True, dt.date(2025, 6, 2)),
    ("2025-6-2 6:00:00", True, dt.date(2025, 6, 2)),
    ("2025-06-03 05:59:59", True, dt.date(2025, 6, 3)),
    ("2025-06-03 06:00:00", False, None),
])
def test_business_day_window(spark, start, kept, session_date):
    clean = report(spark, [row(start=start)]).clean.collect()
    assert bool(clean) == kept
    if kept:
        assert clean[0].session_date == session_date


def test_status_exact_and_nulls(spark):
    rows = [row(status="开启"), row(status="开启 "), row(status=None), row(status="关闭")]
    assert report(spark, rows).clean.count() == 1


def test_latest_delivery_replaces_file(spark):
    early, late = dt.datetime(2025, 6, 3, 9), dt.datetime(2025, 6, 5, 9)
    rows = [row(admissions=10, landed=early), row(admissions=10, landed=early),
            row(admissions=20, landed=late), row(day="20250603", start="2025-06-03 12:00:00", landed=early),
            row(day="20250701", start="2025-07-01 12:00:00")]
    current = landed.current_sessions(screenings(spark, rows), START, END).collect()
    assert sorted((r.file_date, r.admissions) for r in current) == [
        (dt.date(2025, 6, 2), 20), (dt.date(2025, 6, 3), 50)]


def test_pairs_with_one_two_three_sessions(spark):
    rows = [row(film="P")] + [row(film="Q")] * 2 + [row(film="R")] * 3
    r = report(spark, rows)
    assert sorted(x.film for x in r.sparse.collect()) == ["P", "Q"]
    assert {x.film for x in r.retained.collect()} == {"R"}


def test_formats_group_under_one_title(spark):
    rows = [row(film="远山（数字）"), row(film="远山（IMAX）"), row(film="远 山")]
    r = report(spark, rows)
    assert r.sparse.count() == 0
    assert [x.film for x in r.retained.collect()] == ["远山"] * 3


def test_empty_session_counts_in_first_pass_only(spark):
    rows = [row(), row(), row(seats=0, admissions=0)]
    r = report(spark, rows)
    assert r.sparse.count() == 0
    assert r.metrics.first().session_count == 2


def test_cold_bounds_inclusive(spark):
    # Seat share 0.08, occupancy 0.25, benefit index 2.3 exactly.
    rows = ([row(film="N", seats=8, admissions=2, revenue="23.00")] * 3
            + [row(film="M", seats=92, admissions=23, revenue="102.00")] * 3)
    r = report(spark, rows)
    prof = {x.film: x for x in r.profile.collect()}
    assert (prof["N"].seat_share, prof["N"].occupancy) == (0.08, 0.25)
    assert prof["N"].benefit_index == 2.3
    assert [x.film for x in r.cold.collect()] == ["N"]


def test_null_cinema_kept_in_detail_not_in_pairs(spark):
    rows = [row(cinema=None)] * 2 + [row()] * 3
    r = report(spark, rows)
    assert r.retained.where(F.col("cinema").isNull()).count() == 2
    assert r.profile.where(F.col("cinema").isNull()).count() == 0


def test_exclusion_lists(spark):
    retained = report(spark, [row(cinema="A", hall="H1"), row(cinema="A", hall="H2"), row(cinema="B", hall="H1"),
                              row(cinema="A", hall=None)] * 3).retained
    halls = spark.createDataFrame([("A", "H1"), ("A", "H1"), ("A", None)], "cinema string, hall string")
    kept = ex.exclude_halls(retained, halls)
    assert sorted((r.cinema, r.hall or "") for r in kept.collect()) == sorted(
        [("A", "H2"), ("B", "H1"), ("A", "")] * 3)
    empty = spark.createDataFrame([], "cinema string, hall string")
    assert ex.exclude_halls(retained, empty).count() == retained.count()


def test_midnight_premieres(spark):
    starts = ["2025-06-03 00:00:00", "2025-06-03 05:59:59", "2025-06-03 06:00:00", "2025-06-04 01:00:00"]
    days = ["20250602", "20250602", "20250603", "20250603"]
    rows = [row(start=s, day=d) for s, d in zip(starts, days)]
    retained = report(spark, rows).retained
    releases = spark.createDataFrame([("X", dt.date(2025, 6, 3)), ("X", dt.date(2025, 6, 3))],
                                     "film string, release_date date")
    kept = sorted(str(r.start_ts) for r in ex.exclude_midnight_premieres(retained, releases).collect())
    assert kept == ["2025-06-03 06:00:00", "2025-06-04 01:00:00"]


def test_private_bookings_drop_only_high_band(spark):
    # A cold pair with sessions at 0.9 and 0.3 occupancy loses only the 0.9 one.
    rows = ([row(film="N", seats=10, admissions=9, revenue="900.00"),
             row(film="N", seats=10, admissions=3, revenue="300.00"),
             row(film="N", seats=10, admissions=3, revenue="300.00")]
            + [row(film="M", seats=200, admissions=20, revenue="200.00")] * 5)
    r = report(spark, rows)
    assert [x.film for x in r.cold.collect()] == ["N"]
    kept = ex.exclude_private_bookings(r.retained.transform(ex.with_occupancy_band), r.cold)
    assert sorted(x.admissions for x in kept.where("film = 'N'").collect()) == [3, 3]


def test_all_equal_losses_rank_one_with_null_score(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.5), ("c", 0.5)], "cinema string, loss double")
    got = rank_and_score(df, "loss").collect()
    assert {(r.rank, r.score) for r in got} == {(1, None)}


@pytest.mark.parametrize("scope", [(), ("day",)])
def test_rank_does_not_depend_on_the_buckets(spark, scope):
    import random
    rng = random.Random(7)
    rows = [(f"d{i % 3}", f"c{i}", None if i % 17 == 0 else float(rng.choice([0.0, 0.25, 0.5, rng.random()])))
            for i in range(400)]
    df = spark.createDataFrame(rows, "day string, cinema string, loss double")
    def ranks(buckets):
        out = rank_and_score(df, "loss", scope, buckets=buckets)
        return sorted((r.day, r.cinema, r["rank"], r.score) for r in out.select("day", "cinema", "rank", "score")
                      .collect()) if scope else sorted((r.cinema, r["rank"], r.score) for r in out.collect())
    assert ranks(256) == ranks(8) == ranks(2)


def test_no_file_in_range_gives_empty_typed_tables(spark):
    r = report(spark, [row(day="20250701", start="2025-07-01 12:00:00")])
    assert r.metrics.count() == 0 and r.ranking().count() == 0
    assert r.ranking().columns == ["cinema", "efficiency_loss", "benefit_loss", "efficiency_rank", "score"]


def test_null_film_on_open_row_fails(spark):
    with pytest.raises(Exception):
        report(spark, [row(film=None)]).clean.collect()
    assert report(spark, [row(film=None, status="关闭")]).clean.count() == 0


def test_landed_files_are_seen_by_the_next_query(spark, tmp_path):
    path = str(tmp_path / "screenings.parquet")
    screenings(spark, [row()] * 3).write.parquet(path)
    assert jobs.clean_screenings(spark, str(tmp_path)).count() == 3
    screenings(spark, [row(day="20250603", start="2025-06-03 12:00:00")] * 5).write.mode("append").parquet(path)
    assert jobs.clean_screenings(spark, str(tmp_path)).count() == 8


def test_a_full_ingest_keeps_nothing_of_an_earlier_one(spark, tmp_path):
    both = [row(), row(day="20250603", start="2025-06-03 12:00:00")]
    for name, rows in (("two", both), ("one", both[:1])):
        screenings(spark, rows).write.parquet(str(tmp_path / name / "screenings.parquet"))
        assert jobs.ingest_daily_files(spark, str(tmp_path / name)).count() == len(rows)
