"""The film release list and the excluded-hall list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatwise import schema


def _read(spark: SparkSession, path: str, struct, fmt: str) -> DataFrame:
    reader = spark.read.schema(struct)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)


def load_film_releases(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """(film, release_date); titles are clean and never normalized."""
    return _read(spark, path, schema.FILM_RELEASES, fmt)


def load_excluded_halls(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """(cinema, hall) pairs to leave out of the report."""
    return _read(spark, path, schema.EXCLUDED_HALLS, fmt)


def load_cinemas(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """(cinema, chain, city); a cinema may have several rows."""
    return _read(spark, path, schema.CINEMAS, fmt)
