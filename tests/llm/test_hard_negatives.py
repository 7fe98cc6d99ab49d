"""Hard negatives against a plain ranking of all scores, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatwise.llm import hard_negatives
from seatwise.llm.hard_negatives import Packed

COLUMNS = "vec_id long, label int, embedding array<float>, vector string"


def plain(rows, is_anchor):
    whole = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
             if i is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, label, own in whole:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, vector)), i, other) for i, other, vector in whole if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors, candidates", [(4096, 16384), (7, 20)])
def test_equals_a_plain_ranking(spark, monkeypatch, anchors, candidates):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    rng = random.Random(6)
    rows = [(i, rng.choice([0, 0, 1, 2]), [rng.choice([-0.5, 0.0, 0.25, 0.3, 1.0]) for _ in range(6)], "x") for i in range(160)]
    rows += [(200, None, [1.0] * 6, "x"), (205, 1, None, "x"), (210, 1, [1.0, None], "x"), (215, 1, [float("nan")] * 6, "x"), (None, 1, [1.0] * 6, "x"),
             (220, 1, [], "x"), (225, 2, [1.0, 0.5], "x"), (230, 9, [1.0] * 6, "x"), (235, 1, [0.0] * 6, "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, lambda i: i % 5 == 0)


def test_blocks_meet_however_many_tasks_there_are(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 20)
    rng = random.Random(9)
    rows = [(i, i % 3, [rng.uniform(-1, 1) for _ in range(6)], "x") for i in range(160)]
    rows = [(i, label, np.float32(vector).tolist(), text) for i, label, vector, text in rows]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in found) == plain(rows, lambda i: i % 5 == 0)


def test_scores_near_the_limit_of_64_bits(spark):
    rng = random.Random(8)
    rows = [(i, i % 3, [rng.choice([1.0, 1.5, 2.0]) * 2.0 ** 21 for _ in range(6)], "x") for i in range(40)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 5 == 0)
    expected = plain(rows, lambda i: i % 5 == 0)
    assert max(row[4] for row in expected) > 2 ** 60 and sorted(tuple(r) for r in found.collect()) == expected


def test_no_rows(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 5 == 0).collect() == []


@pytest.mark.parametrize("limit, fields", [(3, 5), (300, 2), (1 << 20, 1), (1 << 28, 1)])
def test_packed_scores_are_exact(limit, fields):
    rng = np.random.default_rng(1)
    anchors, vectors = (rng.integers(-limit, limit + 1, (n, 7)).astype(float) for n in (5, 11))
    packed = Packed(vectors, limit)
    exact = anchors.astype(int).astype(object) @ vectors.T.astype(int).astype(object)
    assert packed.fields >= fields and (packed.scores(anchors) == exact).all()
