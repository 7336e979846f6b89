"""Blog post listings: monthly archive, home page pagination and the feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.functions.dates import date_prefix, post_time, utc_text
from pressroom.functions.markdown import escape_markup
from pressroom.functions.paths import last_segment
from pressroom.functions.text import trim_ws
from pressroom.operators.ranking import rank_within
from pressroom.plans import config
from pressroom.session import run_folder, stored
from pressroom.sources import SiteTables

POSTS_DIR = "_posts"
FEED_SIZE = 20
DEFAULT_PERMALINK = "/:categories/:year/:month/:day/:title/"


def posts_of(published: DataFrame) -> DataFrame:
    return published.where(F.col("dir") == POSTS_DIR)


def post_date(c_date="date", c_path="path") -> Column:
    """The date field's leading YYYY-MM-DD, else the file name's."""
    return F.coalesce(date_prefix(c_date), date_prefix(last_segment(c_path)))


def monthly_archive(published: DataFrame) -> DataFrame:
    dated = posts_of(published).select("file_id", post_date().alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.min(F.struct("d", "file_id")).file_id.alias("first_file_id")
    )


def paginate(published: DataFrame, page_size: int) -> DataFrame:
    """Posts newest first with their page; positions are computed without
    moving all posts into one task (range partitioning plus offsets)."""
    dated = posts_of(published).select("file_id", post_date().alias("d")).where(F.col("d").isNotNull())
    ranked = rank_within(dated, [], [F.col("d").desc(), F.col("file_id").desc()], name="position")
    return ranked.select(
        "file_id",
        "position",
        F.ceil(F.col("position") / F.lit(page_size)).cast("int").alias("page"),
        (((F.col("position") - 1) % page_size) == 0).alias("is_first_on_page"),
    )


def fill_pattern(pattern: Column, tokens: dict[str, Column]) -> Column:
    """Put each token's value in its place in a permalink pattern; null counts as empty."""
    for token, value in tokens.items():
        pattern = F.replace(pattern, F.lit(token), F.coalesce(value, F.lit("")))
    return pattern


def file_slug() -> Column:
    """The file name without its extension and leading date."""
    stem = F.regexp_replace(last_segment("path"), r"\.[^.]*$", "")
    return F.regexp_replace(stem, r"^\d{4}-\d{2}-\d{2}-", "")


def post_path(pattern: str | None) -> Column:
    """URL path of a post by the site's permalink ``pattern``."""
    day = post_date()
    return fill_pattern(
        F.lit(pattern or DEFAULT_PERMALINK),
        {
            ":categories": F.array_join(F.array_distinct(F.transform("categories", F.lower)), "/"),
            ":year": F.date_format(day, "yyyy"),
            ":month": F.date_format(day, "MM"),
            ":day": F.date_format(day, "dd"),
            ":title": file_slug(),
        },
    )


def feed(published: DataFrame, size: int = FEED_SIZE, fields: Sequence[str] = ("title", "author")) -> DataFrame:
    """The newest ``size`` posts.  ``orderBy().limit()`` plans as a map-side top-k."""
    timed = posts_of(published).select("file_id", *fields, post_time("date").alias("post_time"))
    latest = timed.where(F.col("post_time").isNotNull()).orderBy(F.col("post_time").desc(), F.col("file_id").desc()).limit(size)
    order = Window.orderBy(F.col("post_time").desc(), F.col("file_id").desc())
    return latest.withColumn("rank", F.row_number().over(order).cast("int"))


def feed_entries(published: DataFrame, permalink: str | None, site_url: str, site_title: str) -> DataFrame:
    """The feed's posts with their address and Atom entry."""
    latest = feed(published, fields=("title", "author", "permalink", "categories", "date", "path"))
    path = F.when(F.col("permalink") != "", F.col("permalink")).otherwise(post_path(permalink))
    author = trim_ws("author")
    addressed = latest.withColumn("url", F.concat(F.lit(site_url), F.regexp_replace(path, "/{2,}", "/")))
    url = escape_markup(F.col("url"))
    entry = F.concat(
        F.lit("<entry><title>"), escape_markup(F.coalesce("title", F.lit(""))),
        F.lit('</title><link href="'), url,
        F.lit('"/><id>'), url,
        F.lit("</id><updated>"), _atom_time("post_time"),
        F.lit("</updated><author><name>"), escape_markup(F.when(author != "", author).otherwise(F.lit(site_title))),
        F.lit("</name></author></entry>"),
    )
    return addressed.select("file_id", "rank", "url", entry.alias("entry"), "post_time")


def _atom_time(instant: str | Column) -> Column:
    return F.concat(F.replace(F.substring(utc_text(instant), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z"))


def write_feed(entries: DataFrame, folder: str, site_url: str, site_title: str) -> None:
    """Write one Atom document to ``folder``, entries in rank order.

    Characters that XML forbids are left out.  A feed without posts gets the time 1970-01-01.
    """
    newest = F.coalesce(F.max("post_time"), F.timestamp_seconds(F.lit(0)))
    head = F.concat(
        F.lit('<?xml version="1.0" encoding="utf-8"?>\n<feed xmlns="http://www.w3.org/2005/Atom"><title>'),
        escape_markup(F.lit(site_title)), F.lit("</title><id>"), escape_markup(F.lit(f"{site_url}/")),
        F.lit("</id><updated>"), _atom_time(newest), F.lit("</updated>"),
    )
    # The feed has at most a few dozen entries, so one aggregated row holds the document.
    inner = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "entry"))), lambda e: e["entry"]), "\n")
    document = F.concat_ws("\n", head, inner, F.lit("</feed>"))
    valid = F.regexp_replace(document, r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]", "")
    entries.agg(valid.alias("value")).write.text(folder)


def post_archive_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_archive(SiteTables(spark, base_dir).published)


def paginate_home(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    size = config.int_setting(config.base_values(t.site_settings), "paginate", 10)
    return paginate(t.published, size)


def feed_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed(SiteTables(spark, base_dir).published)


def feed_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the Atom document of the newest posts and return its entries."""
    t = SiteTables(spark, base_dir)
    prod = {r["key"]: r["value"] for r in config.resolve(t.site_settings, ("prod",)).collect()}
    site = ((prod.get("url") or "").strip(), prod.get("title") or "")
    entries = stored(feed_entries(t.published, config.base_values(t.site_settings).get("permalink"), *site), "feed-entries")
    write_feed(entries, run_folder(spark, "feed"), *site)
    return entries.drop("post_time")
