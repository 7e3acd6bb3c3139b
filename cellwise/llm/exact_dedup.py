"""Exact duplicates: which documents hold the same text, and which one of them stays.

Texts are equal when they are identical after lower-casing A-Z. Copies are combined in three
steps, each of which compares whole texts: Spark's partial aggregation drops copies within a
task, groups of (digest, salt, text) merge what the tasks hold, and the few winners of the
salts meet by digest. A text with millions of copies therefore never gathers in one task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwise.llm.common import read_documents, stage_table

#: Groups that the copies of one text are dealt over before they meet.
SALTS = 16


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z lower-cased, null as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is many times faster than translate(), and equals it where all is ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """One row per distinct text: digest, keep_id, group_size and ``clash``.

    ``clash`` is null unless different texts share the digest; then it holds the text itself,
    so that a digest alone decides only where the full comparison has shown that it may.
    """
    salted = docs.select("doc_id", normalised(F.col("text")).alias("body")).select(
        "doc_id", "body", digest(F.col("body")).alias("digest"),
        F.pmod(F.hash("doc_id"), F.lit(SALTS)).alias("salt"))
    merged = (salted.groupBy("digest", "salt", "body")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    winners = (merged.repartition("digest").groupBy("digest", "body")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    texts = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    return winners.select("digest", "keep_id", "group_size",
                          F.when(texts > 1, F.col("body")).alias("clash"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """(doc_id, digest, keep_id, group_size, kept) for every row of ``docs``.

    Of equal texts, the row with the largest doc_id stays. A null text counts as empty. Null
    ids lose to any other; where all ids of a text are null, keep_id is null and no row is
    marked as kept but those null ones. Repeated rows of the id that stays are all marked;
    ``drop_copies`` keeps one of them. Other columns of ``docs`` are ignored.
    """
    groups = stage_table(text_groups(docs, digest), "text_groups")
    body = normalised(F.col("text"))
    rows = docs.select("doc_id", digest(body).alias("digest"))
    found = rows.join(groups.where("clash is null").drop("clash"), "digest")
    clashes = groups.where("clash is not null")
    if not clashes.isEmpty():
        found = found.unionByName(
            docs.select("doc_id", digest(body).alias("digest"), body.alias("clash"))
            .join(clashes, ["digest", "clash"]).drop("clash"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest doc_id."""
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))  # a null id stays only where all are null
    kept = find_copies(docs).where("kept").select(F.col("digest").alias("_digest"), key.alias("_key"))
    return (docs.withColumns({"_digest": sha256_digest(normalised(F.col("text"))), "_key": key})
            .join(kept.distinct(), ["_digest", "_key"], "left_semi")
            .dropDuplicates(["_digest", "_key"]).drop("_digest", "_key"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document the copy that stays, the number of copies, and the text's SHA-256."""
    return find_copies(read_documents(spark, base_dir, "doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
