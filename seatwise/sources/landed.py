"""Landed screening exports and the typed current-session table.

A delivery is all rows sharing ``file_name`` and ``landed_at``.  A later
delivery of a file replaces the whole earlier one, so only rows of the latest
delivery of each file are current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from seatwise import schema
from seatwise.functions.times import file_date_of, parse_start
from seatwise.operators.joins import semi_join, sized_side
from seatwise.session import ensure_checkpoint_dir


def read_screenings(spark: SparkSession, path: str) -> DataFrame:
    """Landed screening rows (one Parquet dataset)."""
    return spark.read.schema(schema.SCREENINGS).parquet(path)


def typed_sessions(raw: DataFrame, keep_start_text: bool = False, keep=()) -> DataFrame:
    """Landed rows with the start time parsed and the file's business day.

    A ``file_date`` column already on ``raw`` (joined from the per-file
    delivery table) is used as it is; otherwise it is read from the name.
    ``keep`` names further columns to pass through.
    """
    extra = [*(["start_time"] if keep_start_text else []), *keep]
    file_date = F.col("file_date") if "file_date" in raw.columns else file_date_of("file_name")
    return raw.select(
        "cinema", "hall", "film",
        parse_start("start_time").alias("start_ts"),
        "status", "revenue", "admissions", "seats", "occupancy_text",
        "session_code", "file_name", "landed_at",
        file_date.alias("file_date"),
        *extra,
    )


def in_date_range(df: DataFrame, start, end, column: str = "file_date") -> DataFrame:
    """Rows whose file is dated in [start, end]; a missing day is no error."""
    return df.where(F.col(column).between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """(file_name, landed_at) of the latest delivery of each file."""
    return raw.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def current_rows(raw: DataFrame) -> DataFrame:
    """Rows of the latest delivery of their file; repeats stay.

    The delivery table has one row per file, so it is checked for size and
    broadcast: the large side is filtered in place without a shuffle.
    """
    return semi_join(raw, latest_deliveries(raw), ["file_name", "landed_at"])


def current_files(raw: DataFrame, start, end) -> DataFrame:
    """Latest delivery of each file dated in [start, end], with its date.

    One row per file: the file date is parsed here once per file rather
    than once per landed row.
    """
    return in_date_range(with_file_date(latest_deliveries(raw)), start, end)


def with_file_date(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's file date, as an aggregate of its one row.

    A filter on a plain expression of ``file_name`` would follow that column
    through later joins, and Spark would parse the name of every landed row.
    """
    return deliveries.groupBy(*deliveries.columns).agg(F.max(file_date_of("file_name")).alias("file_date"))


def current_sessions(raw: DataFrame, start, end, keep_start_text: bool = False) -> DataFrame:
    """Typed current rows of files dated in [start, end].

    The per-file table is checked for size and broadcast, so the rows are
    matched to their file's latest delivery without shuffling them.  Its
    (file_name, landed_at) keys are unique, so the inner join keeps every
    current row exactly once, repeats included.
    """
    files = sized_side(current_files(raw, start, end))
    rows = raw.join(files, ["file_name", "landed_at"], "inner")
    return typed_sessions(rows, keep_start_text)


SESSION_TABLE = T.StructType([
    T.StructField("cinema", T.StringType()),
    T.StructField("hall", T.StringType()),
    T.StructField("film", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("admissions", T.LongType()),
    T.StructField("seats", T.LongType()),
    T.StructField("occupancy_text", T.StringType()),
    T.StructField("session_code", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("file_name", T.StringType()),
])


def write_sessions(df: DataFrame, path: str, whole: bool = False) -> None:
    """Write the session table partitioned by file_date, then file_name.

    By default only the (day, file) partitions present in ``df`` are replaced:
    rerunning after a stop rewrites them and never appends a second copy, and a
    re-delivered file replaces only itself.  With ``whole``, ``df`` becomes the
    whole table, so days and files that it lacks go.  Rows are dealt out by
    partition first, so that each gets few files however many tasks there are.
    """
    (df.hint("rebalance", "file_date", "file_name").write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy("file_date", "file_name")
       .parquet(path))


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SESSION_TABLE).parquet(path).select(*schema.SESSION_COLUMNS)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(SESSION_TABLE).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def upsert_deliveries(spark: SparkSession, batch: DataFrame, path: str, start, end) -> None:
    """Merge a batch of landed rows into the session table at ``path``.

    For each file in the batch, the rows of its latest delivery replace all
    rows the table holds for that file, unless the table already holds a
    later delivery.  Files absent from the batch are untouched, and applying
    the same batch again changes nothing.  The decision table (one row per
    file) is checkpointed first, so the write does not read the partitions
    it replaces.
    """
    incoming = current_sessions(batch, start, end)
    files = latest_deliveries(incoming.select("file_name", "landed_at"))
    if table_exists(spark, path):
        held = (read_sessions(spark, path).groupBy("file_name")
                .agg(F.max("landed_at").alias("_held_at")))
        files = (files.join(held, "file_name", "left")
                 .where(F.col("_held_at").isNull() | (F.col("_held_at") <= F.col("landed_at")))
                 .drop("_held_at"))
    ensure_checkpoint_dir(spark)
    files = files.checkpoint(eager=True)
    write_sessions(semi_join(incoming, files, ["file_name", "landed_at"]), path)


def _as_date(value):
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
