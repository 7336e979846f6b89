"""Scan ingestion and scan-quality reports.

``source_files`` is the raw output of scans of the source tree.  The build
works from the *current-files table*: one row per file id, its latest
version.  ``ingest`` derives that table, ``merge_scan`` upserts a later
scan into it, and the reports describe how scans repeat and misreport
files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.paths import extension
from pressroom.functions.text import BOM, utf8_length
from pressroom.operators.current import (
    CURRENT_FILES_SQL,
    SOURCE_COLUMNS,
    current_files,
    current_with_versions,
    latest_per_file,
    row_fingerprint,
)
from pressroom.operators.versioned import VersionedTable
from pressroom.session import lasting_folder
from pressroom.sources import SiteTables
from pressroom.sources.tables import table_path

MERGE_CUTOFF = dt.datetime(2026, 7, 15, tzinfo=dt.timezone.utc)
CURRENT_COLUMNS = SOURCE_COLUMNS


def ingest(source_files: DataFrame) -> DataFrame:
    """The current-files table with ``n_versions`` (distinct scan rows per file)."""
    return current_with_versions(source_files).select(*SOURCE_COLUMNS, "n_versions")


# Plain SQL statements of two scan reports over a view named source_files (DuckDB dialect).

SCAN_DUPLICATES_REPORT_SQL = """
WITH n AS (SELECT file_id, count(*) AS n_rows FROM source_files GROUP BY file_id HAVING count(*) > 1),
     d AS (SELECT file_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM source_files) GROUP BY file_id),
     t AS (SELECT file_id, count(*) AS n_texts FROM (SELECT DISTINCT file_id, raw_text FROM source_files) GROUP BY file_id)
SELECT n.file_id, n.n_rows::BIGINT AS n_rows, d.n_distinct::BIGINT AS n_distinct, t.n_texts::BIGINT AS n_texts
FROM n JOIN d USING (file_id) JOIN t USING (file_id)
"""

SIZE_MISMATCH_REPORT_SQL = f"""
WITH cur AS ({CURRENT_FILES_SQL})
SELECT file_id, byte_size AS reported, strlen(raw_text)::BIGINT AS actual, (byte_size - strlen(raw_text))::BIGINT AS diff
FROM cur
WHERE byte_size IS NULL OR byte_size <> strlen(raw_text)
"""


ENCODING_REPORT_SQL = rf"""
WITH cur AS ({CURRENT_FILES_SQL}),
     e AS (SELECT dir, raw_text, regexp_extract(path, '([^/]*)$', 1) AS seg FROM cur)
SELECT dir, count(*)::BIGINT AS n_files,
       (count(*) FILTER (WHERE starts_with(raw_text, chr(65279))))::BIGINT AS n_bom,
       (count(*) FILTER (WHERE contains(raw_text, chr(13) || chr(10))))::BIGINT AS n_crlf,
       (count(*) FILTER (WHERE contains(seg, '.')
                           AND regexp_matches(regexp_extract(seg, '\.([^.]*)$', 1), '\p{{Lu}}')))::BIGINT AS n_upper_ext,
       (count(*) FILTER (WHERE regexp_matches(
            CASE WHEN starts_with(raw_text, chr(65279)) THEN substr(raw_text, 2) ELSE raw_text END,
            '[^\x00-\x7F]')))::BIGINT AS n_non_ascii
FROM e
GROUP BY dir
"""


def duplicate_report(source_files: DataFrame) -> DataFrame:
    cols = SOURCE_COLUMNS
    return (
        source_files.select("file_id", row_fingerprint(cols).alias("fp"), F.xxhash64("raw_text").alias("th"), "raw_text")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("fp").alias("n_distinct"),
            # raw_text is never null in a scan; null would still count as its own value here.
            F.count_distinct(F.struct(F.col("th"), F.col("raw_text").isNull().alias("null"))).alias("n_texts"),
        )
        .where(F.col("n_rows") > 1)
    )


def size_mismatches(current: DataFrame) -> DataFrame:
    actual = utf8_length("raw_text")
    return current.where(F.col("byte_size").isNull() | (F.col("byte_size") != actual)).select(
        "file_id", F.col("byte_size").alias("reported"), actual.alias("actual"), (F.col("byte_size") - actual).alias("diff")
    )


def encoding(current: DataFrame) -> DataFrame:
    ext = extension("path")
    no_bom = F.regexp_replace("raw_text", "^" + BOM, "")
    return current.groupBy("dir").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("raw_text").startswith(BOM)).alias("n_bom"),
        F.count_if(F.col("raw_text").contains("\r\n")).alias("n_crlf"),
        F.count_if(F.coalesce(ext.rlike(r"\p{Lu}"), F.lit(False))).alias("n_upper_ext"),
        F.count_if(no_bom.rlike(r"[^\x00-\x7F]")).alias("n_non_ascii"),
    )


def merge_scan(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (scan rows) into ``base`` (a current-files table).

    The result keeps one row per file id: the update's latest row when it has
    one, else the base row; ``action`` says what happened.  Applying the same
    updates again yields the same rows.
    """
    latest = latest_per_file(updates.select(*SOURCE_COLUMNS))
    b = base.select(*SOURCE_COLUMNS).select(
        "file_id", *[F.col(c).alias(f"b_{c}") for c in SOURCE_COLUMNS if c != "file_id"]
    )
    j = b.join(latest, "file_id", "full")
    in_update = F.col("scanned_at").isNotNull()
    in_base = F.col("b_scanned_at").isNotNull()
    action = (
        F.when(~in_base, "insert")
        .when(~in_update, "keep")
        .when((F.col("raw_text") != F.col("b_raw_text")) | (F.col("path") != F.col("b_path")), "update")
        .otherwise("same")
    )
    pick = {c: F.when(in_update, F.col(c)).otherwise(F.col(f"b_{c}")).alias(c) for c in SOURCE_COLUMNS if c != "file_id"}
    return j.select("file_id", *pick.values(), action.alias("action"))


def merge_into(table: VersionedTable, updates: DataFrame, note: str = "") -> DataFrame:
    """Merge scan rows into a stored current-files table and commit a new version."""
    base = table.read()
    if base is None:
        base = updates.sparkSession.createDataFrame([], updates.select(*SOURCE_COLUMNS).schema)
    merged = merge_scan(base, updates)
    table.commit(merged, note)
    return table.read()


def split_at(source_files: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    c = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    return source_files.where(F.col("scanned_at") < c), source_files.where(F.col("scanned_at") >= c)


def merge_base(earlier: DataFrame) -> DataFrame:
    """The base table for a merge: latest scan per file, ties to the greater text."""
    return latest_per_file(earlier.select(*SOURCE_COLUMNS), preference=["scanned_at", "raw_text", "modified_at", "path", "dir", "byte_size"])


# ---- jobs ----------------------------------------------------------------------------


def ingest_source_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive the current-files table, commit it and return it; every run over an input writes the same table."""
    table = VersionedTable(spark, lasting_folder(spark, "current_files", table_path(base_dir, "source_files")))
    current = ingest(SiteTables(spark, base_dir).source_files)
    table.commit(current.repartition("file_id").sortWithinPartitions("file_id"), "scan")
    return table.read()


def scan_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_report(SiteTables(spark, base_dir).source_files)


def size_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return size_mismatches(SiteTables(spark, base_dir).current)


def encoding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoding(SiteTables(spark, base_dir).current)


def merge_scan_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the scans before the cutoff as the current-files table, then merge
    the later scans into it as a new committed version.

    Every run over an input uses the same table and starts from the earlier scans, so
    a rerun, also after a stop between the two steps, ends with the same rows.
    """
    earlier, later = split_at(SiteTables(spark, base_dir).source_files, MERGE_CUTOFF)
    table = VersionedTable(spark, lasting_folder(spark, "current_files_merge", table_path(base_dir, "source_files")))
    table.commit(merge_base(earlier), "base")
    merged = merge_into(table, later, "scans since cutoff")
    return merged.select("file_id", "path", "raw_text", "scanned_at", "action")
