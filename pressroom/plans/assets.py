"""Static asset jobs: manifest, storage reports, duplicates, image checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.paths import extension, folder_of
from pressroom.operators.links import link_rows
from pressroom.operators.ranking import top_k
from pressroom.plans import config
from pressroom.session import stored
from pressroom.sources import SiteTables

# Media types inferred from a (lower-cased) file extension.
EXTENSION_MEDIA_TYPES = {
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "svg": "image/svg+xml",
    "webp": "image/webp",
    "css": "text/css",
    "js": "application/javascript",
    "pdf": "application/pdf",
    "woff2": "font/woff2",
}

MAX_PAGE_WIDTH = 1920
HEAVY_BYTES = 1_000_000

# Plain SQL statements of four asset reports over a view named asset_files (DuckDB
# dialect).  They state the results the DataFrame plans below must give.

DUPLICATE_ASSETS_SQL = """
WITH g AS (
    SELECT content_hash, byte_size, count(DISTINCT asset_id) AS group_size, min(asset_id) AS keeper
    FROM asset_files
    GROUP BY content_hash, byte_size
    HAVING count(DISTINCT asset_id) >= 2
)
SELECT a.content_hash, a.asset_id, a.path, g.group_size::BIGINT AS group_size, g.keeper,
       (CASE WHEN a.asset_id = g.keeper THEN 0 ELSE a.byte_size END)::BIGINT AS wasted_bytes
FROM asset_files a JOIN g ON a.content_hash = g.content_hash AND a.byte_size = g.byte_size
"""

ASSET_USAGE_BY_TYPE_SQL = """
SELECT media_type, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       count(*)::BIGINT AS n_assets, sum(byte_size)::BIGINT AS total_bytes,
       (count(*) FILTER (WHERE byte_size = 0))::BIGINT AS n_empty, max(byte_size)::BIGINT AS max_bytes
FROM asset_files
GROUP BY 1, 2
"""

LARGEST_ASSETS_PER_FOLDER_SQL = """
SELECT folder, asset_id, byte_size, rank
FROM (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, asset_id, byte_size,
           (row_number() OVER (PARTITION BY regexp_extract(path, '^(.*)/[^/]*$', 1)
                               ORDER BY byte_size DESC NULLS LAST, asset_id))::INTEGER AS rank
    FROM asset_files
)
WHERE rank <= 3
"""

IMAGE_AUDIT_SQL = """
WITH r AS (
    SELECT asset_id, width, height, byte_size, width::BIGINT * height::BIGINT AS pixels
    FROM asset_files
    WHERE media_type LIKE 'image/%' AND media_type <> 'image/svg+xml'
)
SELECT asset_id, 'no_dimensions' AS problem, pixels FROM r WHERE width IS NULL OR height IS NULL
UNION ALL
SELECT asset_id, 'oversized', pixels FROM r WHERE width > 1920
UNION ALL
SELECT asset_id, 'heavy', pixels FROM r WHERE byte_size > 1000000
"""


def manifest(assets: DataFrame, exclude: list[str]) -> DataFrame:
    """Assets the build publishes: not under any configured exclude folder."""
    excluded = F.lit(False)
    for e in exclude:
        excluded = excluded | (F.col("path") == e) | F.col("path").startswith(e + "/")
    return assets.where(~excluded).select(
        "asset_id", "path", "media_type", "byte_size", F.coalesce(F.col("media_type").startswith("image/"), F.lit(False)).alias("is_image")
    )


def usage_by_type(assets: DataFrame) -> DataFrame:
    return (
        assets.withColumn("folder", folder_of("path"))
        .groupBy("media_type", "folder")
        .agg(
            F.count(F.lit(1)).alias("n_assets"),
            F.sum("byte_size").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("byte_size") == 0).alias("n_empty"),
            F.max("byte_size").alias("max_bytes"),
        )
    )


def duplicates(assets: DataFrame) -> DataFrame:
    """Assets sharing content (hash and size) with another asset.

    Group sizes come from an aggregation (partial on the map side) joined
    back on the content key, so a very common content (say, empty files)
    never has to sit in one task as a window partition would.
    """
    key = ["content_hash", "byte_size"]
    groups = (
        assets.groupBy(*key)
        .agg(F.count_distinct("asset_id").alias("group_size"), F.min("asset_id").alias("keeper"))
        .where(F.col("group_size") >= 2)
    )
    return assets.join(groups, key).select(
        "content_hash",
        "asset_id",
        "path",
        "group_size",
        "keeper",
        F.when(F.col("asset_id") == F.col("keeper"), F.lit(0).cast("bigint")).otherwise(F.col("byte_size")).alias("wasted_bytes"),
    )


def image_problems(assets: DataFrame) -> DataFrame:
    raster = F.col("media_type").startswith("image/") & (F.col("media_type") != "image/svg+xml")
    problems = F.array_compact(
        F.array(
            F.when(F.col("width").isNull() | F.col("height").isNull(), F.lit("no_dimensions")),
            F.when(F.col("width") > MAX_PAGE_WIDTH, F.lit("oversized")),
            F.when(F.col("byte_size") > HEAVY_BYTES, F.lit("heavy")),
        )
    )
    return assets.where(raster).select(
        "asset_id",
        F.explode(problems).alias("problem"),
        (F.col("width").cast("bigint") * F.col("height").cast("bigint")).alias("pixels"),
    )


def media_types(assets: DataFrame) -> DataFrame:
    ext = F.lower(extension("path"))
    mapping = F.create_map(*[F.lit(x) for kv in EXTENSION_MEDIA_TYPES.items() for x in kv])
    inferred = F.when(ext.isNotNull(), F.try_element_at(mapping, ext))
    return assets.select(
        "asset_id",
        ext.alias("ext"),
        inferred.alias("inferred"),
        F.coalesce(inferred == F.col("media_type"), inferred.isNull() & F.col("media_type").isNull()).alias("agrees"),
    )


def largest_per_folder(assets: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k(
        assets.select(folder_of("path").alias("folder"), "asset_id", "byte_size"),
        ["folder"],
        [F.col("byte_size").desc_nulls_last(), F.col("asset_id").asc()],
        k,
        salt_col=F.col("asset_id"),
    )
    return ranked.select("folder", "asset_id", "byte_size", "rank")


def unused(assets: DataFrame, current: DataFrame) -> DataFrame:
    """Assets whose path no current content file links to."""
    targets = (
        link_rows(current)
        .select(F.regexp_replace(F.regexp_replace("target", r"[?#].*$", ""), r"^/", "").alias("path"))
        .distinct()
    )
    return assets.join(targets, "path", "left_anti").select("asset_id", "path", "byte_size")


# ---- jobs ----------------------------------------------------------------------------


def asset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the manifest as a table of its own and return the stored table."""
    t = SiteTables(spark, base_dir)
    exclude = config.list_setting(config.base_values(t.site_settings), "exclude")
    return stored(manifest(t.asset_files, exclude), "asset_manifest")


def asset_usage_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_by_type(SiteTables(spark, base_dir).asset_files)


def duplicate_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicates(SiteTables(spark, base_dir).asset_files)


def image_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return image_problems(SiteTables(spark, base_dir).asset_files)


def media_type_from_extension(spark: SparkSession, base_dir: str) -> DataFrame:
    return media_types(SiteTables(spark, base_dir).asset_files)


def largest_assets_per_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    return largest_per_folder(SiteTables(spark, base_dir).asset_files)


def unused_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return unused(t.asset_files, t.current)
