"""Exact deduplication that stays balanced when one text fills much of the corpus.

Rows are combined in three steps.  Each task first merges the copies it has
read (Spark's map-side aggregation).  The partial groups then meet by digest
and salt, so a very common text is spread over ``salts`` tasks.  Finally the
winners of all salts are combined.  Every step groups by the whole text as well
as by its digest, so two texts only count as copies when they are identical.

A null text counts as empty.  Empty texts are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.tables import read_table

SALTS = 16


def _combine(rows: DataFrame, first: list[Column], again: list[Column], salts: int) -> DataFrame:
    """Merge ``rows`` (_digest, _text, ...) by salted groups, then merge the salts' winners."""
    salted = rows.withColumn("_salt", F.spark_partition_id() % F.lit(salts))
    return salted.groupBy("_digest", "_salt", "_text").agg(*first).groupBy("_digest", "_text").agg(*again)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """One row per document: which document stays for its text, and how many rows share the text.

    Returns ``id_col``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.sha2(text, 256).alias("_digest"))
    groups = _combine(
        keyed,
        [F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")],
        [F.max("_keep").alias("keep_id"), F.sum("_n").alias("group_size")],
        salts,
    )
    # Only texts with copies need the way back to their rows.  A second hash keeps
    # texts apart that share a digest, and the salt splits a very common text.
    shared = groups.where("group_size > 1").select(
        "_digest",
        F.xxhash64("_text").alias("_check"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"),
        "keep_id",
        "group_size",
    )
    rows = keyed.select(
        "_id", "_digest", F.xxhash64("_text").alias("_check"), F.pmod(F.xxhash64("_id"), F.lit(salts)).cast("int").alias("_salt")
    )
    keep = F.coalesce("keep_id", "_id")
    return rows.join(shared, ["_digest", "_check", "_salt"], "left").select(
        F.col("_id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (keep == F.col("_id")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` with one row for each distinct text: the one with the largest id.

    All columns are returned as they were.  Of rows that repeat id and text, one stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.sha2(text, 256).alias("_digest"),
        text.alias("_text"),
        F.struct(*[F.col(f"`{c}`") for c in others], F.col(text_col).isNull().alias("_was_null")).alias("_row"),
    )
    best = F.max_by("_row", F.col("_row")[id_col]).alias("_row")
    winners = _combine(rows, [best], [best], salts)
    back = F.when(~F.col("_row._was_null"), F.col("_text")).alias(text_col)
    return winners.select(*[back if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return copy_groups(read_table(spark, base_dir, "documents"))
