"""A whole report small enough to check by hand."""

import pytest

from seatwise.plans.report import ReportInputs
from tests.builders import expand, screenings

# cinema, film, sessions, seats, admissions, revenue per session
GOLDEN = [
    ("A", "X", 3, 100, 60, 3000),   # too few seats
    ("A", "Y", 3, 100, 20, 600),    # too many seats
    ("A", "Z", 2, 20, 20, 2000),    # sparse and cold
    ("B", "X", 3, 100, 50, 2000),   # exactly proportional
    ("B", "Y", 3, 50, 25, 1000),
    ("C", "X", 3, 100, 10, 300),    # one film only
    ("D", "X", 3, 100, 60, 2400),   # mild mismatch
    ("D", "Y", 3, 100, 40, 1600),
    ("E", "X", 3, 100, 0, 0),       # no demand
    ("F", "X", 1, 100, 50, 2000),   # leaves the ranking
]


@pytest.fixture(scope="module")
def golden(spark):
    return ReportInputs.from_raw(screenings(spark, expand(GOLDEN)), "2025-06-02", "2025-06-29")


def test_counts_and_pairs(golden):
    assert golden.clean.count() == 27
    assert golden.retained.count() == 24
    assert sorted((r.cinema, r.film) for r in golden.sparse.collect()) == [("A", "Z"), ("F", "X")]
    cold = golden.cold.collect()
    assert [(r.cinema, r.film) for r in cold] == [("A", "Z")]
    assert (cold[0].occupancy, cold[0].seat_share, cold[0].revenue_share, cold[0].benefit_index) == (
        1.0, 0.0625, 0.27027, 4.32432)


def test_film_metrics(golden):
    cols = ["seat_share", "admission_share", "revenue_share", "benefit_index", "benefit_weighted_error",
            "efficiency_index", "efficiency_weighted_error"]
    got = {(r.cinema, r.film): tuple(r[c] for c in cols) for r in golden.metrics.collect()}
    assert got == {
        ("A", "X"): (0.5, 0.75, 0.833333, 1.666666, 0.222222, 1.5, 0.125),
        ("A", "Y"): (0.5, 0.25, 0.166667, 0.333334, 0.222222, 0.5, 0.125),
        ("B", "X"): (0.666667, 0.666667, 0.666667, 1.0, 0.0, 1.0, 0.0),
        ("B", "Y"): (0.333333, 0.333333, 0.333333, 1.0, 0.0, 1.0, 0.0),
        ("C", "X"): (1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 0.0),
        ("D", "X"): (0.5, 0.6, 0.6, 1.2, 0.02, 1.2, 0.02),
        ("D", "Y"): (0.5, 0.4, 0.4, 0.8, 0.02, 0.8, 0.02),
        ("E", "X"): (1.0, None, None, None, None, None, None),
    }


def test_ranking(golden):
    got = sorted((r.cinema, r.efficiency_loss, r.benefit_loss, r.efficiency_rank, r.score)
                 for r in golden.ranking().collect())
    assert got == [
        ("A", 0.25, 0.444444, 5, 0.0),
        ("B", 0.0, 0.0, 1, 10.0),
        ("C", 0.0, 0.0, 1, 10.0),
        ("D", 0.04, 0.04, 4, 8.4),
        ("E", 0.0, 0.0, 1, 10.0),
    ]
