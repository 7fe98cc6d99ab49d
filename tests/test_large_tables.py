"""What moves between tasks must not outgrow the rows of the tables."""

import re

from seatwise.operators import approx, audit, draw, quality, timetable
from seatwise.plans import jobs, scoped
from seatwise.plans.jobs import END, START
from seatwise.plans.report import ReportInputs
from seatwise.sources.landed import current_sessions
from tests.builders import expand, row, screenings
from tests.plans import plan_text

SPEC = [("A", "X", 3, 100, 50, 900), ("A", "Y", 2, 100, 50, 900), (None, "Y", 1, 100, 50, 900)]


def _report(spark):
    return ReportInputs.from_raw(screenings(spark, expand(SPEC)), START, END)


def _moved(df) -> list[str]:
    """The columns that each shuffle of ``df`` moves."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def test_sparse_pairs_are_dropped_without_a_list_of_them(spark):
    retained = _report(spark).retained
    assert "LeftAnti" not in plan_text(retained)
    assert len(_moved(retained)) == 1
    assert sorted((r.cinema or "", r.film) for r in retained.collect()) == [("", "Y")] + [("A", "X")] * 3


def test_copies_per_window_do_not_move(spark, monkeypatch):
    monkeypatch.setattr(scoped, "ranking_from_sums", lambda sums, scope: sums)
    windows = scoped.rolling_ranking(_report(spark).clean, START, END)
    assert windows.where("cinema = 'A' and film = 'X' and session_count = 3").count() == 7
    assert not [columns for columns in _moved(windows) if "window_end" in columns]


def test_sketches_do_not_move(spark):
    films = approx.distinct_films_per_cinema(_report(spark).clean)
    assert [tuple(r) for r in films.collect()] == [("A", 2)]
    assert not [columns for columns in _moved(films) if "MS[" in columns]


def test_only_repeated_rows_are_compared_in_full(spark):
    rows = [row(code="S1"), row(code="S1"), row(code="S2"), row(cinema=None), row(cinema=None), row(cinema=None)]
    repeated = quality.duplicate_rows(current_sessions(screenings(spark, rows), START, END))
    assert sorted((r.cinema or "", r.copies) for r in repeated.collect()) == [("", 3), ("A", 2)]
    assert "LeftSemi" in plan_text(repeated)


def test_factors_come_to_the_cells(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(draw, "materialize", lambda df: kept.append(df.columns) or df.localCheckpoint())
    assert draw.film_draw_index(_report(spark).retained).count() == 3
    assert len([columns for columns in kept if set(draw.KINDS) <= set(columns)]) == 1


def test_slots_are_lined_up_where_their_pair_is(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(timetable, "materialize", lambda df: kept.extend(_moved(df)) or df.localCheckpoint())
    assert timetable.demand_timetable(_report(spark).retained).count() == 3
    assert len([columns for columns in kept if "seats" in columns]) == 1


def test_metrics_after_exclusions_read_the_written_sessions(spark, tmp_path, monkeypatch):
    moved, metrics = [], jobs.metrics_from_rows
    monkeypatch.setattr(jobs, "metrics_from_rows", lambda rows: moved.extend(_moved(rows)) or metrics(rows))
    paths = jobs.run_report(spark, screenings(spark, expand(SPEC)), str(tmp_path), private_bookings=True)
    assert moved == [] and [r.cinema for r in spark.read.parquet(paths["cinema_ranking"]).collect()] == ["A"]


def test_stage_counts_of_a_report_move_no_sessions(spark):
    raw = screenings(spark, expand([*SPEC, ("B", "Z", 1, 0, 0, 0), ("A", "X", 1, 0, 0, 0)]))
    report = ReportInputs.from_raw(raw, START, END)
    counts = audit.stage_counts(raw, START, END, sums=report.sums)
    assert sorted(counts.collect()) == sorted(audit.stage_counts(raw, START, END).collect())
    report.keep_sums()
    assert not [c for c in _moved(audit.stage_counts(raw, START, END, sums=report.sums)) if "film" in c]
