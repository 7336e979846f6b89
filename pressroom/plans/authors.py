"""Author list jobs: cleaned roster, author pages, unknown authors, activity.

Front matter ``author`` values match an author ``handle`` when both,
trimmed and lower-cased, are equal.  A few house handles write a large
share of all files, so every job aggregates files per author value first
and only then joins the (one row per value) result with the author list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.dates import date_prefix
from pressroom.functions.text import collapse_ws, trim_ws
from pressroom.sources import SiteTables


def handle_key(c) -> F.Column:
    return F.lower(trim_ws(c))


def clean_email(c) -> F.Column:
    e = trim_ws(c)
    pat = r"^(.*)@([^@]*)$"
    return F.when(e.rlike(pat), F.concat(F.regexp_extract(e, pat, 1), F.lit("@"), F.lower(F.regexp_extract(e, pat, 2)))).otherwise(e)


def roster(authors: DataFrame) -> DataFrame:
    """One row per author_id: later joined_at wins (nulls lose), then the greater handle."""
    best = authors.groupBy("author_id").agg(
        F.max(F.struct("joined_at", "handle", "display_name", "email")).alias("w"),
        F.count(F.lit(1)).alias("n_listed"),
    )
    return best.select(
        "author_id",
        F.col("w.handle").alias("handle"),
        collapse_ws(F.col("w.display_name")).alias("display_name"),
        clean_email(F.col("w.email")).alias("email"),
        F.col("w.joined_at").alias("joined_at"),
        "n_listed",
    )


def pages_per_author(authors: DataFrame, published: DataFrame) -> DataFrame:
    listed = authors.groupBy(handle_key("handle").alias("handle")).agg(
        F.min(F.struct("author_id", "display_name")).alias("a")
    )
    per_value = (
        published.where(F.col("author").isNotNull())
        .select(handle_key("author").alias("handle"), date_prefix("date").alias("d"))
        .groupBy("handle")
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    )
    return listed.join(per_value, "handle", "left").select(
        "handle",
        F.col("a.author_id").alias("author_id"),
        collapse_ws(F.col("a.display_name")).alias("display_name"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        "first_date",
        "last_date",
    )


def unmatched_authors(authors: DataFrame, parsed: DataFrame) -> DataFrame:
    used = (
        parsed.where((F.col("status") == "ok") & F.col("author").isNotNull() & (trim_ws("author") != ""))
        .groupBy("author")
        .agg(F.count_distinct("file_id").alias("n_files"))
    )
    handles = authors.select(handle_key("handle").alias("k")).distinct()
    return used.join(handles, handle_key(used["author"]) == handles["k"], "left_anti")


def monthly_activity(published: DataFrame) -> DataFrame:
    d = date_prefix("date")
    per_month = (
        published.select(F.lower(trim_ws("author")).alias("author"), F.trunc(d, "month").alias("month"))
        .where(F.col("author").isNotNull() & (F.col("author") != "") & F.col("month").isNotNull())
        .groupBy("author", "month")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    running = Window.partitionBy("author").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("running", F.sum("n_files").over(running).cast("bigint"))


def author_roster_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster(SiteTables(spark, base_dir).authors)


def author_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return pages_per_author(t.authors, t.published)


def unknown_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return unmatched_authors(t.authors, t.parsed)


def author_activity_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_activity(SiteTables(spark, base_dir).published)
