"""Current version of each scanned file.

A scan of the source tree emits one row per file it reads; re-scans repeat
files unchanged or with edits, and rows can land out of order.  The current
version of a file is its row with the latest ``scanned_at``; ties go to the
later ``modified_at`` (nulls last), then to the greater ``raw_text``.

The pick is a ``max`` over a struct ordered the same way.  Unlike a
row_number window it aggregates partially on the map side, so a file id that
is repeated millions of times (a hot key) collapses to one row per input
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_COLUMNS = ["file_id", "path", "dir", "raw_text", "byte_size", "modified_at", "scanned_at"]

# Order of preference: latest scan, later modification (nulls lose), greater text;
# the remaining columns only make the pick deterministic between equal rows.
_PREFERENCE = ["scanned_at", "modified_at", "raw_text", "path", "dir", "byte_size"]

# The same rule as plain SQL over a view named source_files (DuckDB dialect); reports
# that read current files state their results on top of it.
CURRENT_FILES_SQL = """
SELECT * FROM source_files
QUALIFY row_number() OVER (
    PARTITION BY file_id
    ORDER BY scanned_at DESC, modified_at DESC NULLS LAST, raw_text DESC, path DESC, dir DESC, byte_size DESC NULLS LAST
) = 1
"""


def _latest(columns: list[str], preference: list[str]) -> Column:
    order = [c for c in preference if c in columns] + [c for c in columns if c not in preference]
    return F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")


def latest_per_file(df: DataFrame, key: str = "file_id", preference: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the preferred row by scan time, modification time, text.

    ``preference`` overrides the order of the columns that decide.
    """
    columns = [c for c in df.columns if c != key]
    latest = _latest(columns, preference or _PREFERENCE)
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def current_files(source_files: DataFrame) -> DataFrame:
    """Current version of every file in a scan table (one row per file_id)."""
    return latest_per_file(source_files.select(*SOURCE_COLUMNS))


def row_fingerprint(columns: list[str]) -> Column:
    """96-bit fingerprint of a whole row (two independent hashes); equal rows
    get equal fingerprints, so counting distinct fingerprints counts distinct
    rows without shuffling the row text again."""
    cols = [F.col(c) for c in columns]
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def current_with_versions(source_files: DataFrame) -> DataFrame:
    """Current files plus ``n_versions``, the number of distinct scan rows of each file.

    The version count is a separate aggregation over row fingerprints (8-12
    bytes a row) joined back on ``file_id``; both sides are already hash
    partitioned by ``file_id``, so the join adds no further exchange.
    """
    src = source_files.select(*SOURCE_COLUMNS)
    versions = (
        src.select("file_id", row_fingerprint(SOURCE_COLUMNS).alias("fp"))
        .groupBy("file_id")
        .agg(F.count_distinct("fp").alias("n_versions"))
    )
    return current_files(src).join(versions, "file_id")
