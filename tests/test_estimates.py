"""Queries whose rows no SQL statement fixes: approximate sketches against
exact brute-force counts, and the learned models against held-out data."""

import os

import pytest
from pyspark.sql import functions as F

from seatwise.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return jobs.report(spark, folder)


def test_distinct_films_estimate_is_close(spark, folder, inputs):
    est = {r.cinema: r.films_estimate for r in jobs.approx_distinct_films_per_cinema(spark, folder).collect()}
    exact = {r.cinema: r.n for r in inputs.clean.where("cinema IS NOT NULL").groupBy("cinema")
             .agg(F.countDistinct("film").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - exact[c]) <= max(1, 0.05 * exact[c]) for c in exact)


def test_heavy_hitters_match_exact_shares(spark, folder, inputs):
    got = {r.film: r.share_estimate for r in jobs.approx_heavy_hitter_films(spark, folder).collect()}
    total = inputs.clean.count()
    exact = {r.film: r.n / total for r in inputs.clean.groupBy("film").agg(F.count(F.lit(1)).alias("n")).collect()
             if r.n / total >= 0.01}
    assert got.keys() == exact.keys()
    assert all(abs(got[f] - exact[f]) < 1e-12 for f in exact)


def test_occupancy_quantiles_within_rank_error(spark, folder, inputs):
    got = {r.cinema: r for r in jobs.approx_occupancy_quantiles(spark, folder).collect()}
    occ = inputs.retained.where("cinema IS NOT NULL AND session_occupancy IS NOT NULL")
    values = {}
    for r in occ.select("cinema", "session_occupancy").collect():
        values.setdefault(r.cinema, []).append(r.session_occupancy)
    assert got.keys() == values.keys()
    for cinema, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cinema].sessions == n
        for q, est in ((0.5, got[cinema].p50), (0.9, got[cinema].p90)):
            # The estimate is a sample value whose rank is within 1/accuracy of q*n.
            lo, hi = vals[max(0, int(q * n) - 2)], vals[min(n - 1, int(q * n) + 1)]
            assert lo <= est <= hi
