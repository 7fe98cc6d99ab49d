import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatwise.functions.rounding import exact_sum_8, ratio, rnd
from seatwise.functions.times import file_date_of, parse_start, range_label
from seatwise.functions.titles import format_tag, normalize_title, trim_blank
from seatwise.operators.cleaning import occupancy_band


@pytest.mark.parametrize("raw, expected", [
    ("远山（数字IMAX3D）", "远山"),
    ("远 山（IMAX 3D）", "远山"),
    ("（数字）远山（中国巨幕立体）", "远山"),
    ("远　山", "远山"),
    ("远山(IMAX)", "远山(IMAX)"),
    ("远山（4D）", "远山（4D）"),
    ("远山（数字 3D）", "远山（数字3D）"),
    ("\t远山 \u0085 （IMAX）\x1c ", "远山"),
])
def test_normalize_title(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "t string").select(normalize_title("t")).first()[0]
    assert got == expected


def test_format_tag_prefers_leftmost_then_longest(spark):
    rows = [("远山（数字IMAX3D）",), ("（IMAX）远山（数字）",), ("远山",), ("远山（IMAX 3D）",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(format_tag("t")).collect()]
    assert got == ["（数字IMAX3D）", "（IMAX）", "none", "（IMAX 3D）"]


def test_trim_blank(spark):
    rows = [(" 影城 ",), ("　影城",), ("影 城",), ("   ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(trim_blank("t")).collect()]
    assert got == ["影城", "影城", "影 城", ""]


@pytest.mark.parametrize("num, den, digits, expected", [
    (1, 32, 4, 0.0312),      # Spark's round gives 0.0313
    (17, 800, 4, 0.0213),    # bround gives 0.0212
    (17499, 25000, 4, 0.7),
    (1, 3, 6, 0.333333),
    (5, 0, 4, None),
    (0, 0, 4, None),
])
def test_ratio_rounds_half_even_on_scaled_double(spark, num, den, digits, expected):
    got = spark.createDataFrame([(num, den)], "a long, b long").select(ratio("a", "b", digits)).first()[0]
    assert got == expected


def test_rnd_matches_numpy_round(spark):
    import numpy as np
    values = [i / 7919 for i in range(0, 7919, 13)] + [0.5, 1.5, 2.5, 0.125, 0.375]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rnd("x", 3)).collect()]
    assert got == [float(np.round(v, 3)) for v in values]


def test_exact_sum_is_order_free(spark):
    vals = [0.1, 0.2, 0.3, 1e-8, 0.12345678, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    a = df.repartition(1).agg(exact_sum_8("x")).first()[0]
    b = df.repartition(5).agg(exact_sum_8("x")).first()[0]
    assert a == b == 0.72345679


@pytest.mark.parametrize("text, expected", [
    ("2025-06-02 06:00:00", dt.datetime(2025, 6, 2, 6)),
    ("2025-6-3 9:05:00", dt.datetime(2025, 6, 3, 9, 5)),
])
def test_parse_start_accepts_unpadded(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_start("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text", ["2025-06-02T06:00:00", "2025/06/02 06:00:00", "2025-06-31 06:00:00"])
def test_parse_start_fails_on_other_forms(spark, text):
    # Made-up malformed start times: the fast path must not accept what the pattern rejects.
    df = spark.createDataFrame([(text,)], "s string").select(parse_start("s").alias("t"))
    try:
        got = df.first()[0]
    except Exception:
        return
    assert got is None


def test_file_date_and_labels(spark):
    df = spark.createDataFrame([("feed001/SessionRevenue_20250603.csv",), ("junk.csv",)], "f string")
    assert [r[0] for r in df.select(file_date_of("f")).collect()] == [dt.date(2025, 6, 3), None]
    assert range_label("2025-06-02", "2025-06-29") == "06.02-06.29"


@pytest.mark.parametrize("admissions, seats, band", [
    (1, 32, "low"), (69, 100, "low"), (70, 100, "high"), (17499, 25000, "high"),
    (5, 0, "high"), (0, 0, None),
])
def test_occupancy_band(spark, admissions, seats, band):
    df = spark.createDataFrame([(admissions, seats)], "admissions long, seats long")
    assert df.select(occupancy_band()).first()[0] == band


def test_expressions_are_jvm_side(spark):
    from tests.plans import plan_text
    df = spark.createDataFrame([("远山（数字）", 1, 3)], "t string, a long, b long")
    plan = plan_text(df.select(normalize_title("t"), ratio("a", "b", 6), F.col("a")))
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))
