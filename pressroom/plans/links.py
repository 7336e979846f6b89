"""Link checks: broken internal links, outbound hosts, orphans, permalinks,
redirects and the set of files an incremental rebuild must redo."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.paths import strip_extension
from pressroom.functions.text import drop_query_fragment, internal_folder, is_internal_target, trim_ws
from pressroom.operators.current import current_files
from pressroom.operators.links import internal_folder_links, link_rows
from pressroom.sources import SiteTables

DEFAULT_SINCE = dt.datetime(2026, 7, 20, tzinfo=dt.timezone.utc)


def broken_links(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Internal links that resolve to no asset, folder or page.

    Occurrences are counted per (file, target) first; the anti-join then
    runs against the distinct set of resolvable names.
    """
    internal = (
        link_rows(current)
        .where(is_internal_target(F.col("target")))
        .groupBy("file_id", "target")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("name", internal_folder(F.col("target")))
    )
    names = (
        assets.select(F.col("path").alias("name"))
        .unionByName(current.select(F.col("dir").alias("name")))
        .unionByName(current.select(strip_extension("path").alias("name")))
        .distinct()
    )
    return internal.join(names, "name", "left_anti").select("file_id", "target", "n")


def outbound_hosts(current: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("target", r"^https?://([^/?#:]*)", 1))
    return (
        link_rows(current)
        .where(F.col("target").rlike(r"^https?://"))
        .select("file_id", host.alias("host"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("file_id").alias("n_files"))
    )


def orphans(parsed: DataFrame) -> DataFrame:
    """Published non-post pages whose folder no other file links to.

    Links are summarised per folder (number of distinct linking files and
    the smallest of them) so a heavily linked folder costs one row.
    """
    linkers = internal_folder_links(parsed).groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_linkers"), F.min("file_id").alias("a_linker")
    )
    pages = parsed.where(
        (F.col("status") == "ok") & ~F.col("draft") & (F.col("dir") != "_posts") & ~F.col("dir").startswith("_posts/")
    ).select("file_id", "path", "dir")
    j = pages.join(linkers, pages["dir"] == linkers["folder"], "left")
    linked_by_other = (F.col("n_linkers") > 1) | ((F.col("n_linkers") == 1) & (F.col("a_linker") != F.col("file_id")))
    return j.where(~F.coalesce(linked_by_other, F.lit(False))).select("file_id", "path", "dir")


def clashing_permalinks(parsed: DataFrame) -> DataFrame:
    p = trim_ws("permalink")
    norm = F.when(p.endswith("/"), p).otherwise(F.concat(p, F.lit("/")))
    claims = parsed.where((F.col("status") == "ok") & F.col("permalink").isNotNull() & (p != "")).select(
        norm.alias("permalink"), "file_id", "path"
    )
    counts = claims.groupBy("permalink").agg(F.count_distinct("file_id").alias("n_claims")).where(F.col("n_claims") >= 2)
    return claims.join(counts, "permalink").select("permalink", "file_id", "path", "n_claims")


def redirects(parsed: DataFrame) -> DataFrame:
    pairs = (
        parsed.where(F.col("status") == "ok")
        .select(F.explode("redirect_from").alias("from_path"), "file_id")
        .distinct()
    )
    counts = pairs.groupBy("from_path").agg(F.count(F.lit(1)).alias("n_targets"))
    return pairs.join(counts, "from_path").select("from_path", "file_id", "n_targets")


def rebuild_set(source_files: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Files changed by scans since ``since`` and current files linking to their folders."""
    cutoff = F.timestamp_seconds(F.lit(int(since.timestamp())))
    before = current_files(source_files.where(F.col("scanned_at") < cutoff)).select(
        "file_id", F.col("raw_text").alias("b_text"), F.col("path").alias("b_path")
    )
    after = current_files(source_files)
    changed = (
        after.join(before, "file_id", "left")
        .where(F.col("b_text").isNull() | (F.col("b_text") != F.col("raw_text")) | (F.col("b_path") != F.col("path")))
        .select("file_id", "dir")
    )
    changed_dirs = changed.select(F.col("dir").alias("folder")).distinct()
    linking = (
        link_rows(after)
        .select("file_id", F.regexp_replace(drop_query_fragment(F.col("target")), r"^/+|/+$", "").alias("folder"))
        .join(changed_dirs, "folder", "left_semi")
        .select("file_id")
        .distinct()
        .join(changed.select("file_id"), "file_id", "left_anti")
    )
    return changed.select("file_id", F.lit("changed").alias("reason")).unionByName(
        linking.select("file_id", F.lit("links_to_changed").alias("reason"))
    )


def broken_internal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return broken_links(t.current, t.asset_files)


def external_link_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return outbound_hosts(SiteTables(spark, base_dir).current)


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphans(SiteTables(spark, base_dir).parsed)


def permalink_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clashing_permalinks(SiteTables(spark, base_dir).parsed)


def redirect_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return redirects(SiteTables(spark, base_dir).parsed)


def incremental_rebuild_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return rebuild_set(SiteTables(spark, base_dir).source_files)
