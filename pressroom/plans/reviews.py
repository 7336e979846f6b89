"""Page versions to review because something they link to changed while they were live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.paths import folder_of, strip_extension
from pressroom.functions.text import internal_folder, is_internal_target, link_targets
from pressroom.operators.intervals import join_points
from pressroom.plans.source_tree import version_history
from pressroom.session import stored
from pressroom.sources import SiteTables


def linked_changes(history: DataFrame, asset_files: DataFrame) -> DataFrame:
    """Each page version with the changes of its link targets while it was live.

    ``history`` comes from :func:`pressroom.plans.source_tree.version_history`.  A target means
    the content files of a folder, a content file without its extension, or a static file.
    A page's own changes don't count.  Changes are counted per name and moment before they
    meet the links, so a folder with many edited files costs a link one row per moment.
    """
    targets = (
        history.select("file_id", "version", "valid_from", "valid_to", F.explode(F.array_distinct(link_targets("raw_text"))).alias("link"))
        .where(is_internal_target(F.col("link")))
        .select("file_id", "version", "valid_from", "valid_to", internal_folder(F.col("link")).alias("target"))
        .distinct()
    )
    names = F.array_distinct(F.array(folder_of("path"), strip_extension("path")))
    edits = (
        history.where("version > 1").select("file_id", F.col("valid_from").alias("changed_at"), F.explode(names).alias("target")).distinct()
    )
    content = edits.groupBy("target", "changed_at").agg(F.count(F.lit(1)).alias("n_files")).withColumn("kind", F.lit("content"))
    assets = (
        asset_files.where("modified_at is not null")
        .groupBy(F.col("path").alias("target"), F.col("modified_at").alias("changed_at"))
        .agg(F.count_distinct("asset_id").alias("n_files"))
        .withColumn("kind", F.lit("asset"))
    )
    linked = content.unionByName(assets).join(targets.select("target").distinct(), "target", "left_semi")
    # Most targets never change, and a version's time is cut into many blocks for each one that is left.
    targets = targets.join(linked.select("target").distinct(), "target", "left_semi")
    # While a version is live, its file can change only at the moment the version starts.
    own = edits.select("file_id", "target", F.col("changed_at").alias("valid_from"), F.lit(1).alias("own"))
    found = join_points(targets.join(own, ["file_id", "target", "valid_from"], "left"), linked, ["target"], "valid_from", "valid_to", "changed_at")
    is_own = (F.col("kind") == "content") & (F.col("changed_at") == F.col("valid_from"))
    others = F.col("n_files") - F.when(is_own, F.coalesce("own", F.lit(0))).otherwise(0)
    return found.select("file_id", "version", "target", "kind", "changed_at", others.alias("n_changed")).where("n_changed > 0")


def pages_at_linked_change(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return linked_changes(stored(version_history(t.source_files), "file-history"), t.asset_files)
