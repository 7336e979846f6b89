"""What to upload and delete so that the published site matches the latest scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.current import current_files
from pressroom.operators.front_matter import parse_front_matter
from pressroom.plans import config
from pressroom.plans.content import quarantine_reasons
from pressroom.plans.layouts import resolved
from pressroom.plans.links import DEFAULT_SINCE
from pressroom.plans.site import outputs, rendered
from pressroom.session import stored
from pressroom.sources import SiteTables


def digests(rows: DataFrame) -> DataFrame:
    """Parsed current files of a scan table with a digest for ``body``, and the ``reasons`` to leave them out."""
    parsed = parse_front_matter(current_files(rows)).withColumn("reasons", quarantine_reasons())
    return parsed.withColumn("body", F.sha2("body", 256)).drop("raw_text", "fm_lines")


def with_bodies(found: DataFrame, rows: DataFrame) -> DataFrame:
    """Outputs with the Markdown of their files in ``rows`` in place of its digest."""
    wanted = found.where("kind = 'page'").select(F.col("source_id").alias("file_id"))
    parsed = parse_front_matter(current_files(rows.join(wanted, "file_id", "left_semi")))
    bodies = parsed.select(F.lit("page").alias("kind"), F.col("file_id").alias("source_id"), "body")
    return found.join(bodies, ["kind", "source_id"], "left").withColumn("text", F.coalesce("body", "text")).drop("body")


def build_differences(before: DataFrame, after: DataFrame, earlier: DataFrame, later: DataFrame, layouts: DataFrame) -> DataFrame:
    """The paths whose content differs between two builds, with the later content.

    ``before`` and ``after`` come from :func:`pressroom.plans.site.outputs` over the
    :func:`digests` of the scans ``earlier`` and ``later``.  Only what went into the outputs
    is compared at first; where that differs, texts are read and pages rendered.
    """
    inputs = F.sha2(F.to_json(F.struct("kind", "source_id", "layout", "title", "author", "text")), 256)
    same = before.select("url", inputs.alias("inputs")).join(after.select("url", inputs.alias("inputs")), ["url", "inputs"])
    same = stored(same.select("url"), "unchanged-outputs")
    old, new = (
        rendered(with_bodies(stored(build.join(same, "url", "left_anti"), "changed-outputs"), rows), layouts)
        for build, rows in ((before, earlier), (after, later))
    )
    old = old.select("url", F.struct(F.sha2("html", 256).alias("html")).alias("old"))
    pairs = old.join(new.select("url", "html", "bytes", F.struct(F.sha2("html", 256).alias("html")).alias("new")), "url", "full")
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "delete").otherwise("replace")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("url").alias("path"), action.alias("action"), F.col("bytes").alias("n_bytes"), "html"
    )


def deploy_changes(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Build the site from the scans before ``since`` and from all scans, and return what differs.

    The new content of added and replaced files is stored beside the actions; assets have
    none, since they are copied from the source tree.
    """
    t = SiteTables(spark, base_dir)
    values = config.base_values(t.site_settings)
    earlier = t.source_files.where(F.col("scanned_at") < F.timestamp_seconds(F.lit(int(since.timestamp()))))

    def build(rows: DataFrame) -> DataFrame:
        files = stored(digests(rows), "file-digests")
        return stored(outputs(files, t.authors, t.asset_files, values, files.where(F.size("reasons") > 0)), "outputs")

    before, after = build(earlier), build(t.source_files)
    found = build_differences(before, after, earlier, t.source_files, resolved(t.layouts, t.site_settings))
    return stored(found, "deployment").drop("html")
