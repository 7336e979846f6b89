"""Declared schemas and readers for the site's input tables.

Reading with a declared schema (instead of inferring it) keeps every job's
plan stable when new scan files land and lets the Parquet scan prune to the
columns a job uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SITE_SETTINGS = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

AUTHORS = T.StructType(
    [
        T.StructField("author_id", T.LongType()),
        T.StructField("handle", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("joined_at", T.TimestampType()),
    ]
)

SOURCE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("dir", T.StringType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("scanned_at", T.TimestampType()),
    ]
)

ASSET_FILES = T.StructType(
    [
        T.StructField("asset_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LAYOUTS = T.StructType(
    [
        T.StructField("layout_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent", T.StringType()),
        T.StructField("template", T.StringType()),
    ]
)

ARCHIVE_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("author_handle", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "site_settings": SITE_SETTINGS,
    "authors": AUTHORS,
    "source_files": SOURCE_FILES,
    "asset_files": ASSET_FILES,
    "layouts": LAYOUTS,
    "archive_posts": ARCHIVE_POSTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class SiteTables:
    """The input tables of one site build, plus the derived views most jobs share.

    Derived views (current files, parsed front matter) are plain lazy
    DataFrames: Catalyst prunes them to the columns each job reads, and
    identical sub-plans inside one job are computed once through exchange
    reuse.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    @cached_property
    def site_settings(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "site_settings")

    @cached_property
    def authors(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "authors")

    @cached_property
    def source_files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "source_files")

    @cached_property
    def asset_files(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "asset_files")

    @cached_property
    def layouts(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "layouts")

    @cached_property
    def current(self) -> DataFrame:
        from pressroom.operators.current import current_files

        return current_files(self.source_files)

    @cached_property
    def parsed(self) -> DataFrame:
        from pressroom.operators.front_matter import parse_front_matter

        return parse_front_matter(self.current)

    @cached_property
    def published(self) -> DataFrame:
        from pressroom.operators.front_matter import published

        return published(self.parsed)
