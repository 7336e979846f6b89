"""Jobs that write content files: repairs, the history of versions and changes, and imported posts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.dates import utc_text
from pressroom.functions.text import BOM, is_blank, trim_ws
from pressroom.operators.current import latest_per_file
from pressroom.operators.front_matter import CLOSED_BLOCK, FIELD_LINE
from pressroom.operators.line_changes import changes
from pressroom.operators.ranking import number_within, rank_within, stored_in_order, text_partitions
from pressroom.session import stored
from pressroom.sources import SiteTables
from pressroom.sources.tables import read_table

# ---- repairs -------------------------------------------------------------------------

_DAY_FIRST_LINE = r'(?U)^(date:[ \t]\s*)("?)([0-9]{2})/([0-9]{2})/([0-9]{4})\2(\s*)$'


def _without_tabs(line: Column) -> Column:
    return F.regexp_replace(line, r"^\t+", "")


def _with_closing_quote(line: Column) -> Column:
    value = trim_ws(F.regexp_extract(line, FIELD_LINE, 2))
    is_open = value.startswith('"') & ~value.endswith('"')
    return F.when(is_open, F.regexp_replace(line, r"(?U)(?<=\S)\s*\z", '"$0')).otherwise(line)


def _with_iso_date(line: Column) -> Column:
    day = F.concat_ws("-", *[F.regexp_extract(line, _DAY_FIRST_LINE, group) for group in (5, 4, 3)])
    is_day = F.try_to_date(day, "yyyy-MM-dd").isNotNull()
    return F.when(is_day, F.regexp_replace(line, _DAY_FIRST_LINE, "$1$2$5-$4-$3$2$6")).otherwise(line)


def repairs(current: DataFrame) -> DataFrame:
    """Files that a repair changes, with the names of the repairs and the new text.

    Leading byte-order marks and carriage returns before line ends go from the whole
    text.  In closed front matter, tabs that start a line go, open quotes are closed
    and DD/MM/YYYY dates are rewritten.  Repaired text needs no further repair.
    """
    steps = {"tab": _without_tabs, "quote": _with_closing_quote, "date": _with_iso_date}
    files = (
        current.select("file_id", "path", "raw_text")
        .withColumn("bom", F.regexp_replace("raw_text", f"^{BOM}+", ""))
        .withColumn("line_ends", F.regexp_replace("bom", "\r+\n", "\n"))
        .withColumn("first_line", F.regexp_extract("line_ends", CLOSED_BLOCK, 1))
        .withColumn("fields", F.split(F.regexp_extract("line_ends", CLOSED_BLOCK, 2), "\n", -1))
    )
    before = "fields"
    for name, repair in steps.items():
        files = files.withColumn(name, F.transform(before, repair))
        before = name
    rest = F.substring(
        F.col("line_ends"), F.length("first_line") + F.length(F.array_join("fields", "\n")) + 1, F.length("line_ends")
    )
    chain = ["raw_text", "bom", "line_ends"], ["fields", *steps]
    changed = [F.when(F.col(old) != F.col(new), F.lit(new)) for names in chain for old, new in zip(names, names[1:])]
    return files.select(
        "file_id",
        "path",
        F.array_compact(F.array(*changed)).alias("fixes"),
        F.concat("first_line", F.array_join(before, "\n"), rest).alias("new_text"),
    ).where(F.size("fixes") > 0)


# ---- history -------------------------------------------------------------------------


def version_history(source_files: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every version of each file with the time from which and until which it was valid.

    ``files`` holds the ``file_id`` of the files wanted, if not all.

    A version starts where text or path differ from the scan before.  Scans are
    numbered per file in range partitions and compared with their predecessor by
    number, so a file with very many scans is spread over many tasks.  Versions are
    found without the texts, which join them at the end.  Wherever texts are moved,
    partitions have a fixed size, so a task's memory doesn't grow with the table.
    """
    content = F.sha2(F.to_json(F.struct("path", "raw_text")), 256)
    scans = source_files.select("file_id", F.xxhash64("scanned_at").alias("moment"), "scanned_at", "modified_at", "raw_text", "path")
    partitions = text_partitions(scans, "raw_text")
    # Partitioned like this, equal rows are together already, and the scans wanted are found without moving texts again.
    spread = scans.repartition(partitions, "file_id", "moment")
    if files is not None:
        wanted = scans.select("file_id", "moment").join(files, "file_id", "left_semi").repartition(partitions, "file_id", "moment").distinct()
        spread = spread.join(wanted, ["file_id", "moment"], "left_semi")
    scans = spread.distinct().drop("moment")
    order = [F.col("scanned_at"), F.col("modified_at").asc_nulls_first(), F.col("raw_text"), F.col("path")]
    rows = stored_in_order(scans.withColumn("content", content), ["file_id"], order, partitions).withColumn("scan", F.col("_row"))
    scans = number_within(rows.select("_row", "scan", "file_id", "scanned_at", "content"), ["file_id"], name="position")
    previous = scans.select(
        "file_id", (F.col("position") + 1).alias("position"), F.col("content").alias("old"), F.col("scanned_at").alias("old_time")
    )
    starts = F.col("old").isNull() | (F.col("old") != F.col("content"))
    # Rows that start a version or bring a new scan time; a version's scans are its share of them.
    steps = (
        scans.join(previous, ["file_id", "position"], "left")
        .select("file_id", "position", "scan", "scanned_at", starts.alias("starts"), (F.col("scanned_at") != F.col("old_time")).alias("new_time"))
        .where("starts or new_time")
    )
    steps = rank_within(steps, ["file_id"], [F.col("position")], name="step")
    versions = rank_within(steps.where("starts"), ["file_id"], [F.col("step")], name="version")
    following = versions.select(
        "file_id", (F.col("version") - 1).alias("version"), F.col("scanned_at").alias("valid_to"), F.col("step").alias("next_step")
    )
    # What follows each file's last version.
    ends = steps.groupBy("file_id").agg(
        F.count_if("starts").alias("version"), F.lit(None).cast("timestamp").alias("valid_to"), (F.max("step") + 1).alias("next_step")
    )
    return (
        versions.join(following.unionByName(ends), ["file_id", "version"])
        .repartition(partitions, "scan")
        .hint("shuffle_hash")
        .join(rows.select("scan", "path", "raw_text").repartition(partitions, "scan"), "scan")
        .select(
            "file_id",
            F.col("version").cast("int").alias("version"),
            "path",
            "raw_text",
            F.col("scanned_at").alias("valid_from"),
            "valid_to",
            (F.col("next_step") - F.col("step")).alias("n_scans"),
        )
    )


_CHANGES = pa.list_(pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("added", pa.list_(pa.string()))]))


def line_changes(history: DataFrame) -> DataFrame:
    """What each version changed in the lines of the version before it, with the fewest lines possible.

    ``history`` comes from :func:`version_history`.  First versions give no row.  Only files
    with several versions send their texts to the comparison, in partitions of a fixed size.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([changes(old.as_py(), new.as_py()) for old, new in zip(batch["old"], batch["new"])], _CHANGES)
            yield pa.RecordBatch.from_arrays([batch["file_id"], batch["version"], found], names=["file_id", "version", "changes"])

    partitions = text_partitions(history.where("version > 1 or valid_to is not null"), "raw_text")
    later = history.where("version > 1").select("file_id", "version", F.col("raw_text").alias("new"))
    earlier = history.where("valid_to is not null").select("file_id", (F.col("version") + 1).alias("version"), F.col("raw_text").alias("old"))
    later, earlier = [texts.repartition(partitions, "file_id", "version") for texts in (later, earlier)]
    compared = later.join(earlier, ["file_id", "version"]).select("file_id", "version", "old", "new").mapInArrow(
        compare, "file_id long, version int, changes array<struct<at: int, removed: int, added: array<string>>>"
    )
    total = lambda size: F.aggregate("changes", F.lit(0).cast("long"), lambda sum_, change: sum_ + size(change))
    return compared.select(
        "file_id", "version", total(lambda c: c["removed"]).alias("n_removed"), total(lambda c: F.size(c["added"])).alias("n_added"), "changes"
    )


# ---- imported posts ------------------------------------------------------------------

# Characters that JSON leaves as they are and YAML reads as line ends or refuses.
_YAML_ESCAPED = [*range(0x7F, 0xA0), 0x2028, 0x2029, 0xFFFE, 0xFFFF]


def yaml_text(value: Column) -> Column:
    """A text as a double-quoted YAML scalar: a JSON string with a few more escapes."""
    quoted = F.to_json(F.array(value))
    quoted = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    for code in _YAML_ESCAPED:
        quoted = F.replace(quoted, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return quoted


def latest_posts(archive: DataFrame) -> DataFrame:
    """The latest state of each post; ties go to the greater body."""
    return latest_per_file(archive, key="post_id", preference=["updated_at", "body"])


def post_problems(posts: DataFrame) -> DataFrame:
    """Posts that cannot become files, one row per reason."""
    reasons = F.array(
        F.when(F.col("posted_at").isNull(), F.lit("no_date")), F.when(F.col("slug").isNull() | is_blank("slug"), F.lit("no_slug"))
    )
    return posts.select("*", F.explode(F.array_compact(reasons)).alias("reason"))


def posts_as_files(posts: DataFrame) -> DataFrame:
    """Content files of the posts that have a date and a slug.

    Posts that would share a path get their id in the file name, all but the smallest id.
    """

    def field(name: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{name}: "), yaml_text(value)))

    def items(name: str, values: Column) -> Column:
        listed = F.array_join(F.transform(values, yaml_text), ", ")
        return F.when(F.size(values) > 0, F.concat(F.lit(f"{name}: ["), listed, F.lit("]")))

    category = trim_ws("category")
    tags = F.array_distinct(F.filter(F.transform("tags", trim_ws), lambda tag: tag != ""))
    is_published = F.coalesce(F.lower(trim_ws("status")) == "published", F.lit(False))
    front_matter = F.concat_ws(
        "\n",
        F.lit("---"),
        field("title", trim_ws("title")),
        F.concat(F.lit("date: "), F.replace(utc_text("posted_at"), F.lit(" "), F.lit("T")), F.lit("Z")),
        field("author", trim_ws("author_handle")),
        items("categories", F.filter(F.array(category), lambda c: c != "")),
        items("tags", tags),
        F.when(~is_published, F.lit("published: false")),
        F.lit("---\n"),
    )
    named = posts.where(F.col("posted_at").isNotNull() & ~is_blank("slug")).select(
        "post_id",
        F.concat(F.lit("_posts/"), F.substring(utc_text("posted_at"), 1, 10), F.lit("-"), F.lower(trim_ws("slug"))).alias("name"),
        F.concat(front_matter, F.coalesce("body", F.lit(""))).alias("raw_text"),
    )
    first = named.groupBy("name").agg(F.min("post_id").alias("first_id"))
    own_name = F.when(F.col("post_id") == F.col("first_id"), F.col("name")).otherwise(F.concat_ws("-", "name", "post_id"))
    return named.join(first, "name").select("post_id", F.concat(own_name, F.lit(".md")).alias("path"), "raw_text")


# ---- jobs ----------------------------------------------------------------------------


def repair_source_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the repaired files in a table of their own; the scanned files stay as they are."""
    return stored(repairs(SiteTables(spark, base_dir).current), "repaired-files")


def file_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the history of all content files and return it."""
    return stored(version_history(SiteTables(spark, base_dir).source_files), "file-history")


def file_change_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the changes between the versions of all content files and return them."""
    history = stored(version_history(SiteTables(spark, base_dir).source_files), "file-history")
    return stored(line_changes(history), "file-changes")


def import_archive_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the archive's posts as content files, and those without a date or slug in a quarantine table."""
    posts = stored(latest_posts(read_table(spark, base_dir, "archive_posts")), "archive-latest")
    stored(post_problems(posts), "archive-quarantine")
    return stored(posts_as_files(posts), "archive-files")
