"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
of its tables, in the columns that its docstring states.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.llm import exact_dedup, jaccard_join, line_dedup, mixing, packing, quality, secrets, simhash, top_k, toxicity


def byte_tokenizer(spark: SparkSession, folder: str | None = None) -> packing.Tokenizer:
    """The byte-level tokenizer of 50,257 ids in ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.Tokenizer(spark, f"{path}.tiktoken", f"{path}.json", {"<|endoftext|>": 50256})


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_dedup.deduplicate(docs, exact_dedup.new_index(spark, docs.count()))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a three-word Jaccard similarity of 0.9 or more."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return jaccard_join.jaccard_components(docs, width=3, percent=90)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of each document so that the sources are mixed 1 : 2 : 3, repeating."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    mixed = mixing.mix_sources(docs, F.array("source"))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in training sequences of 2048 ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packing.pack(docs, byte_tokenizer(spark))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores; a quarter of the documents, chosen by doc_id, is held out from learning."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{table}.parquet") for table in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("matches", lambda match: match["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(secrets.KINDS)]
    return found.select("doc_id", *counts, F.sha2(secrets.described("matches"), 256).alias("base_sha256"), secrets.described("spans").alias("spans"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality scores, and whether it is good enough to keep."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{table}.parquet") for table in ("documents", "labels"))
    return quality.score_quality(docs, quality.train(docs, labels)).withColumn("accepted", F.col("score") >= 0.5)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, up to two edits."""
    return line_dedup.repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document, and groups of those that differ in at most three bits."""
    return simhash.simhash_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
