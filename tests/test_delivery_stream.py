"""The ranking after each delivery, on made-up screenings."""

import datetime as dt

from seatwise.plans.report import ReportInputs
from seatwise.streaming import deliveries
from seatwise.streaming.deliveries import DeliveryTables
from tests.builders import row, screenings

START, END = "2025-06-02", "2025-06-29"


def delivery(day, hour, *sessions):
    """All rows of one delivery: (cinema, film, sessions, admissions)."""
    landed = dt.datetime(2025, 6, 10, hour)
    return [row(cinema, film, f"2025-06-0{day} 14:00:00", 100, admissions, day=f"2025060{day}", landed=landed)
            for cinema, film, times, admissions in sessions for _ in range(times)]


DELIVERIES = [
    delivery(2, 1, ("A", "X", 3, 50), ("A", "Y", 3, 20), ("B", "X", 4, 10)),
    delivery(2, 3, ("A", "X", 3, 20), ("A", "Y", 3, 20)),   # replaces the first one, without B
    delivery(3, 2, ("B", "Y", 4, 90), ("C", "Z", 2, 30)),
    delivery(3, 1, ("C", "Z", 9, 30)),                      # an older version that lands late changes nothing
    delivery(4, 5, ("C", "Z", 1, 30), ("C", "W", 3, 80)),
]


def ranking_of(spark, deliveries):
    return sorted(ReportInputs.from_raw(screenings(spark, sum(deliveries, [])), START, END).ranking().collect())


def test_ranking_follows_each_landed_delivery(spark, tmp_path):
    landing, tables = str(tmp_path / "landing"), DeliveryTables(spark, str(tmp_path / "tables"), START, END, outputs=("pair_sums", "ranking"))
    tables.create()
    assert tables.ranking_table().collect() == []
    for number, rows in enumerate(DELIVERIES[:3], 1):
        screenings(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        tables.run(landing, str(tmp_path / "checkpoint"))
        assert sorted(tables.ranking_table().collect()) == ranking_of(spark, DELIVERIES[:number])


def test_a_batch_that_is_run_again_changes_nothing(spark, tmp_path):
    tables = DeliveryTables(spark, str(tmp_path), START, END, outputs=("pair_sums", "ranking"))
    tables.create()
    for number in (0, 1, 1, 2, 3, 4, 4):
        tables.apply(screenings(spark, DELIVERIES[number]), number)
    assert sorted(tables.ranking_table().collect()) == ranking_of(spark, DELIVERIES)


def test_the_sessions_of_a_delivery_are_written_together(spark, tmp_path):
    tables = DeliveryTables(spark, str(tmp_path), START, END, outputs=("clean",))
    tables.create()
    tables.apply(screenings(spark, DELIVERIES[0]).repartition(5))
    assert tables.clean_table().count() == 10
    assert len(list(tmp_path.glob("clean/delivery=[0-9a-f]*/*.parquet"))) == 1


def test_file_dates_and_keys_come_from_the_deliveries(spark, tmp_path, monkeypatch):
    seen, typed = [], deliveries.typed_sessions
    monkeypatch.setattr(deliveries, "typed_sessions", lambda raw, **kw: seen.append(set(raw.columns)) or typed(raw, **kw))
    tables = DeliveryTables(spark, str(tmp_path), START, END, outputs=("box_office",))
    tables.create()
    seen.clear()
    tables.apply(screenings(spark, DELIVERIES[0]))
    assert any({"file_date", "delivery"} <= columns for columns in seen)
    assert sorted((r.cinema, r.sessions) for r in tables.box_office_table().collect()) == [("A", 6), ("B", 4)]
