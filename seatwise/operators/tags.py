"""Format tags that the title rule doesn't know."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A last bracketed text without further brackets in it.
LAST_BRACKETS = r"(?s)(（[^（）()]+）|\([^（）()]+\))\z"


def unlisted_format_tags(clean: DataFrame, sparse_max: int = 2) -> DataFrame:
    """Bracketed endings that split a film from its main film, with the sessions this costs.

    A film is split off if the title without its ending is screened too. Its
    sessions in a cinema are lost if they are too few to be kept, but would be
    enough together with those of the main film. Sessions without a cinema count
    as sessions alone.
    """
    pairs = clean.groupBy("cinema", "film").agg(F.count(F.lit(1)).alias("n"))
    titles = pairs.select("film").distinct()
    tag = F.regexp_extract("film", LAST_BRACKETS, 1)
    ending = (titles.select("film", tag.alias("tag")).where("tag <> ''")
              .withColumn("main", F.expr("left(film, length(film) - length(tag))")))
    split = ending.join(titles.select(F.col("film").alias("main")), "main", "left_semi").select("film", "tag", "main")
    main = pairs.select("cinema", F.col("film").alias("main"), F.col("n").alias("main_n"))
    sparse = F.col("cinema").isNotNull() & (F.col("n") <= sparse_max)
    lost = sparse & (F.col("n") + F.coalesce("main_n", F.lit(0)) > sparse_max)
    total = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    return (pairs.join(split, "film").join(main, ["cinema", "main"], "left").groupBy("tag").agg(
        F.count_distinct("film").alias("films"), F.sum("n").alias("sessions"),
        total(sparse).alias("sparse_sessions"), total(lost).alias("lost_sessions")))
