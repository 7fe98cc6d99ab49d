"""Reading daily CSV files; the files are made up here."""

import os

import pytest
from pyspark.errors import PySparkException

from seatwise.plans import jobs

HEADER = ["影院", "影厅", "影片", "场次时间", "场次状态", "票房", "人数", "总座位数"]


def write(root, feed, day, header, *rows):
    os.makedirs(f"{root}/{feed}", exist_ok=True)
    with open(f"{root}/{feed}/SessionRevenue_{day}.csv", "w", encoding="utf-8") as file:
        file.write("".join(",".join(row) + "\n" for row in (header, *rows)))


def session(admissions="40", seats="100", film="X", start="2025-06-02 14:00:00", status="开启"):
    return ["A", "H1", film, start, status, "1000.00", admissions, seats]


@pytest.mark.parametrize("bad, reason", [({"admissions": ""}, "without admissions"), ({"seats": "--"}, "without seats"), ({"film": ""}, "without a film title")])
def test_missing_values_stop_the_report(spark, tmp_path, bad, reason):
    write(tmp_path / "in", "f", "20250602", HEADER, *[session() for _ in range(3)], session(**bad))
    with pytest.raises(PySparkException, match=reason):
        jobs.run_csv_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_rows_that_do_not_count_may_lack_values(spark, tmp_path):
    write(tmp_path / "in", "f", "20250602", HEADER, *[session() for _ in range(3)], session(seats="--", status="关闭"))
    paths = jobs.run_csv_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [r.cinema for r in spark.read.parquet(paths["cinema_ranking"]).collect()] == ["A"]


def test_untitled_sessions_without_a_status_do_not_stop_the_report(spark, tmp_path):
    write(tmp_path / "in", "f", "20250602", HEADER, *[session() for _ in range(3)], session(film="", status=""), session(seats="", start="2025-06-02 04:00:00"))
    paths = jobs.run_csv_report(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert spark.read.parquet(paths["retained_sessions"]).count() == 3
