"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New texts are
compared with it by a sort-merge anti-join, and only unseen digests are
appended, so indexing a new delivery never rewrites or reshuffles what is
already there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.llm.common import ascii_lower, id_bitmap, materialize, rows_by_id
from seatwise.session import fresh_folder

BUCKET_TEXTS = 1 << 22


def text_digest(text):
    """SHA-256 (binary) of a text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


class DigestIndex:
    """Digests seen so far, each with the document that was kept for it.

    Open the same ``path`` again, in this session or a later one, to go on
    with an index. ``buckets`` must stay the same for a path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks.

        ``digests`` has ``digest`` and ``doc_id``. Of several documents with
        one digest, the largest ``doc_id`` is kept; a digest already in the
        index keeps its document. A job that is run again adds nothing twice.
        """
        new = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        unseen = new.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        # Dealt out like the buckets, so that each task writes one file.
        materialize(unseen, "digests").repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index ``docs`` and say for each one whether it stays.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id, group_size (rows of ``docs`` with that
    text), kept and text_sha256. Texts are equal when identical after
    lower-casing A-Z; a null text equals an empty one. Texts that the index
    had before are not kept. Rows that repeat a whole document share its
    verdict. A null doc_id stays only where no equal text has an id.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    index.add(digests)
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    # Written first, so that both sides of the join are dealt out anew and Spark can split a text with very many copies.
    groups = materialize(sizes.join(index.table().hint("merge"), "digest"), "digest-groups")
    return (digests.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def new_index(spark: SparkSession, texts: int = 0) -> DigestIndex:
    """An empty index in the shared work folder, with buckets for about ``texts`` texts."""
    return DigestIndex(spark, fresh_folder(spark, "digest-index"), max(64, texts // BUCKET_TEXTS))


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` without texts that the index or a larger ``doc_id`` already has.

    Keeps the columns of ``docs``, whatever their names. Rows that repeat a
    whole document are reduced to one. A row without a doc_id stays only where
    no equal text has one. Only rows whose id belongs to a repeated text are
    shuffled; all others pass as they are.
    """
    verdicts = materialize(deduplicate(docs, index), "verdicts")
    repeated = id_bitmap(verdicts.where("not kept or group_size > 1").select("doc_id"))
    kept = rows_by_id(verdicts.where("kept"), repeated, True).select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest"))
    rows = rows_by_id(docs, repeated, True).select(F.struct("*").alias("row"), "doc_id", text_digest(F.col("text")).alias("digest"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    chosen = rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")
    return rows_by_id(docs, repeated, False).union(chosen)
