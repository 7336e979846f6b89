"""Tags and categories: index pages, tag cloud, co-occurrence, related posts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.dates import date_prefix
from pressroom.functions.text import fold_tag, fold_term, trim_ws
from pressroom.operators.ranking import join_spread, rank_within, top_k
from pressroom.sources import SiteTables


def listed_terms(published: DataFrame, field: str, fold: Callable[[Column], Column], *keep: str | Column) -> DataFrame:
    """One row per file and distinct non-empty folded ``term`` of list ``field``, with the ``keep`` columns."""
    terms = F.array_distinct(F.transform(field, fold))
    return published.select("file_id", F.explode(terms).alias("term"), *keep).where(F.col("term") != "")


def tag_pages(published: DataFrame) -> DataFrame:
    return listed_terms(published, "tags", fold_tag, "path").select(F.col("term").alias("tag"), "file_id", "path")


def tag_cloud(published: DataFrame) -> DataFrame:
    written = published.select("file_id", F.explode("tags").alias("t")).select(
        "file_id", trim_ws("t").alias("written"), fold_tag("t").alias("tag")
    )
    return (
        written.where(F.col("tag") != "")
        .groupBy("tag")
        .agg(F.count_distinct("file_id").alias("n_files"), F.count_distinct("written").alias("n_variants"))
    )


def category_pages(published: DataFrame) -> DataFrame:
    rows = listed_terms(published, "categories", fold_term, date_prefix("date").alias("post_date")).withColumnRenamed(
        "term", "category"
    )
    ranked = rank_within(rows, ["category"], [F.col("post_date").desc_nulls_last(), F.col("file_id").asc()])
    return ranked.select("category", "file_id", "post_date", F.col("rank").cast("int"))


def cooccurrence(published: DataFrame, min_files: int = 2) -> DataFrame:
    """Pairs of tags used together on at least ``min_files`` files, with lift.

    Pairs are formed inside each file's own (small) tag list, then counted.
    """
    per_file = published.select(
        "file_id",
        F.array_sort(F.array_distinct(F.filter(F.transform("tags", fold_term), lambda x: x != ""))).alias("ts"),
    ).where(F.size("ts") > 0)
    # N is one number; it is computed first and enters the plan as a literal.
    n_total = per_file.count()
    singles = per_file.select(F.explode("ts").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_file.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ts",
                    lambda a, i: F.transform(
                        F.slice("ts", i + 2, F.greatest(F.size("ts") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    ).groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(F.count(F.lit(1)).alias("n_both"))
    pairs = pairs.where(F.col("n_both") >= min_files)
    a = singles.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b"))
    return (
        pairs.join(a, "tag_a")
        .join(b, "tag_b")
        .withColumn("N", F.lit(n_total))
        .select(
            "tag_a",
            "tag_b",
            "n_both",
            ((F.col("n_both") * F.col("N")).cast("double") / (F.col("n_a") * F.col("n_b")).cast("double")).alias("lift"),
        )
    )


def _subsets(items: Column) -> Column:
    """All non-empty subsets of an array, each in the array's order."""
    start = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(items, start, lambda acc, x: F.concat(acc, F.transform(acc, lambda s: F.concat(s, F.array(x)))))
    return F.filter(grown, lambda s: F.size(s) > 0)


def related_by_tags(published: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` other posts by number of shared folded tags, ties by file_id.

    Posts are never paired through a common tag.  For every set of tags that some
    post carries, only its ``k + 1`` smallest file ids are kept.  That is enough: a
    post outside the list of the tags it shares with another is behind ``k`` posts
    that share at least as many.  Rows double with each further tag on a post.
    """
    tags = F.array_sort(F.array_distinct(F.filter(F.transform("tags", fold_term), lambda t: t != "")))
    carried = published.where(F.col("dir") == "_posts").select("file_id", F.explode(_subsets(tags)).alias("shared_tags"))
    heads = (
        top_k(carried, ["shared_tags"], [F.col("file_id").asc()], k + 1, salt_col=F.col("file_id"))
        .groupBy("shared_tags")
        .agg(F.collect_list("file_id").alias("heads"))
    )
    shared = (
        join_spread(carried, heads, ["shared_tags"])
        .select("file_id", F.size("shared_tags").alias("n"), F.explode("heads").alias("related_id"))
        .where(F.col("file_id") != F.col("related_id"))
        .groupBy("file_id", "related_id")
        .agg(F.max("n").alias("shared"))
    )
    return top_k(
        shared, ["file_id"], [F.col("shared").desc(), F.col("related_id").asc()], k, salt_col=F.col("related_id")
    ).select("file_id", "related_id", "shared", "rank")


def tag_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_pages(SiteTables(spark, base_dir).published)


def tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_cloud(SiteTables(spark, base_dir).published)


def category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_pages(SiteTables(spark, base_dir).published)


def tag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence(SiteTables(spark, base_dir).published)


def related_posts_by_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return related_by_tags(SiteTables(spark, base_dir).published)
