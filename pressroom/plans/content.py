"""Per-file content jobs: front matter, body statistics, outlines and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions import dates
from pressroom.functions.markdown import FENCED_BLOCK
from pressroom.functions.paths import top_folder
from pressroom.functions.text import WORD_PATTERN, crlf_to_lf, is_blank, trim_ws, utf8_length, word_count, words
from pressroom.operators.current import CURRENT_FILES_SQL
from pressroom.operators.front_matter import FRONT_MATTER_COLUMNS
from pressroom.operators.ranking import rank_within
from pressroom.plans import config
from pressroom.session import stored
from pressroom.sources import SiteTables

WORDS_PER_MINUTE = 200
UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 8, 1, tzinfo=UTC)
STALE_AFTER_DAYS = 3 * 365

_FENCE_LINE = r"(?md)^```"
_HEADING = r"(?md)^#{1,6} [^\n]*"


def _ts(value: dt.datetime) -> F.Column:
    """A UTC instant as a timestamp literal, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


# ---- front matter ---------------------------------------------------------------------


def front_matter_table(parsed: DataFrame) -> DataFrame:
    return parsed.select(*FRONT_MATTER_COLUMNS)


def date_formats(parsed: DataFrame) -> DataFrame:
    v = F.col("date")
    parsed_at = (
        F.when(v.rlike(dates.DATE_ONLY), dates.date_only_instant(v))
        .when(v.rlike(dates.DATETIME_OFFSET), dates.offset_instant(v))
        .when(v.rlike(dates.DAY_FIRST), dates.day_first_instant(v))
    )
    return parsed.select("file_id", dates.date_format_class(v).alias("fmt"), parsed_at.alias("parsed"))


QUARANTINE_REASONS = (
    "unclosed_front_matter",
    "tab_indent",
    "unterminated_quote",
    "bad_date",
    "missing_title",
    "empty_body",
    "size_mismatch",
)


def quarantine_reasons() -> Column:
    """Why a build cannot trust a parsed file; empty for good files."""
    ok = F.col("status") == "ok"
    return F.array_compact(
        F.array(
            F.when(F.col("status") == "unclosed", F.lit("unclosed_front_matter")),
            F.when(ok & F.col("has_tab_line"), F.lit("tab_indent")),
            F.when(ok & F.col("has_open_quote"), F.lit("unterminated_quote")),
            F.when(ok & F.col("date").isNotNull() & ~F.col("date").rlike(dates.ACCEPTED), F.lit("bad_date")),
            F.when(ok & (F.col("title").isNull() | is_blank("title")), F.lit("missing_title")),
            F.when(is_blank("body"), F.lit("empty_body")),
            F.when(
                F.col("byte_size").isNull() | (F.col("byte_size") != utf8_length("raw_text")), F.lit("size_mismatch")
            ),
        )
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Files a build cannot trust, one row per (file, reason)."""
    return parsed.select("file_id", "path", F.explode(quarantine_reasons()).alias("reason"))


def publishable(parsed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Published files that are not quarantined: what a build renders."""
    from pressroom.operators.front_matter import published

    return published(parsed).join(quarantined.select("file_id").distinct(), "file_id", "left_anti")


def with_defaults(parsed: DataFrame, defaults: list[tuple[int, str | None, str, str | None]]) -> DataFrame:
    """Fill layout and author from scoped config defaults where a file lacks them.

    Among scopes whose path is empty, equals the file's folder or is a parent
    of it, the longest path wins; ties go to the later default.
    """
    dir_ = F.col("dir")
    out = {}
    for field in ("layout", "author"):
        candidates = [(i, p or "", v) for i, p, f, v in defaults if f == field]
        candidates.sort(key=lambda c: (len(c[1]), c[0]), reverse=True)
        chosen = F.lit(None).cast("string")
        for _, path, value in reversed(candidates):
            applies = F.lit(True) if path == "" else (dir_ == path) | dir_.startswith(path + "/")
            chosen = F.when(applies, F.lit(value)).otherwise(chosen)
        own = F.col(field)
        has_own = own.isNotNull() & (own != "")
        out[field] = F.when(has_own, own).otherwise(chosen)
        out[f"{field}_source"] = F.when(has_own, F.lit("file")).when(chosen.isNotNull(), F.lit("default"))
    return parsed.select(
        "file_id", out["layout"].alias("layout"), out["layout_source"].alias("layout_source"),
        out["author"].alias("author"), out["author_source"].alias("author_source"),
    )


# ---- body statistics -----------------------------------------------------------------


def reading_time(parsed: DataFrame) -> DataFrame:
    n = word_count("body")
    return parsed.select(
        "file_id",
        n.alias("n_words"),
        F.length("body").cast("bigint").alias("n_chars"),
        F.ceil(n / F.lit(WORDS_PER_MINUTE)).cast("int").alias("reading_minutes"),
    )


def excerpt_of(parsed: DataFrame, separator: str | None) -> DataFrame:
    body = crlf_to_lf("body")
    has_sep = F.lit(False) if not separator else F.instr(body, separator) > 0
    cut = F.when(F.instr(body, "\n\n") > 0, F.substring_index(body, "\n\n", 1)).otherwise(body)
    if separator:
        cut = F.when(has_sep, F.substring_index(body, separator, 1)).otherwise(cut)
    return parsed.select("file_id", trim_ws(cut).alias("excerpt"), has_sep.alias("has_separator"))


def headings(parsed: DataFrame) -> DataFrame:
    """Heading outline: ATX headings outside fenced code, in body order."""
    outside_code = F.regexp_replace("body", FENCED_BLOCK, "")
    lines = F.regexp_extract_all(outside_code, F.lit(_HEADING), 0)
    return (
        parsed.select("file_id", F.posexplode(lines).alias("pos", "line"))
        .select(
            "file_id",
            (F.col("pos") + 1).cast("int").alias("seq"),
            F.length(F.regexp_extract("line", r"^(#+)", 1)).cast("int").alias("level"),
            trim_ws(F.regexp_replace(F.regexp_replace("line", r"^#+ ", ""), r"\r+$", "")).alias("heading"),
        )
    )


def code_blocks(parsed: DataFrame) -> DataFrame:
    fences = F.regexp_count("body", F.lit(_FENCE_LINE))
    return (
        parsed.select("dir", fences.alias("n"))
        .groupBy("dir")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum(F.floor(F.col("n") / 2)).cast("bigint").alias("n_blocks"),
            F.count_if(F.col("n") % 2 == 1).alias("n_unclosed"),
        )
    )


def length_percentiles(parsed: DataFrame, pcts: tuple[int, ...] = (50, 90, 99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of body word counts per top folder (sketch based, map-side partial)."""
    agg = (
        parsed.select(top_folder("dir").alias("top_dir"), word_count("body").alias("n"))
        .groupBy("top_dir")
        .agg(F.percentile_approx("n", [p / 100 for p in pcts], accuracy).alias("q"))
    )
    return agg.select(
        "top_dir",
        F.posexplode("q").alias("i", "words"),
    ).select("top_dir", F.element_at(F.array(*[F.lit(p) for p in pcts]), F.col("i") + 1).alias("pct"), F.col("words").cast("bigint"))


def distinct_words(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per top folder with HyperLogLog++ (relative sd ``rsd``)."""
    return (
        parsed.select(top_folder("dir").alias("top_dir"), F.explode_outer(words("body")).alias("w"))
        .groupBy("top_dir")
        .agg(F.approx_count_distinct("w", rsd).cast("bigint").alias("n_words_distinct"))
    )


def inverted_index(published: DataFrame) -> DataFrame:
    """(word, file) postings with term frequency over title and body.

    A file's words are sorted, so equal ones stand together and are counted within the
    file's row.  A task therefore holds the words of one file, not of all its files.
    """
    listed = published.select("file_id", words(F.coalesce("title", F.lit(""))).alias("in_title"), words("body").alias("in_body"))
    listed = listed.select("file_id", "in_title", F.sort_array(F.concat("in_title", "in_body")).alias("w")).where(F.size("w") > 0)
    w, starts = F.col("w"), F.col("starts")
    begins = lambda at: (at == 0) | (F.get(w, at) != F.get(w, at - 1))
    runs = listed.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size(w) - 1), begins))

    def posting(start: Column, place: Column) -> Column:
        word, end = F.get(w, start), F.coalesce(F.get(starts, place + 1), F.size(w))
        return F.struct(word.alias("word"), (end - start).cast("long").alias("tf"), F.array_contains("in_title", word).alias("in_title"))

    return runs.select("file_id", F.explode(F.transform(starts, posting)).alias("x")).select("x.word", "file_id", "x.tf", "x.in_title")


# ---- files and folders ---------------------------------------------------------------


# Plain SQL statement of the folder rollup over a view named source_files (DuckDB dialect).
FOLDER_TREE_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_FILES_SQL}),
     p AS (
         SELECT string_split(dir, '/') AS parts, strlen(raw_text) AS b,
                unnest(generate_series(1, len(string_split(dir, '/')))) AS i
         FROM cur
     )
SELECT array_to_string(parts[1:i], '/') AS folder, (CASE WHEN parts[1:i] = [''] THEN 0 ELSE i END)::INTEGER AS depth,
       count(*)::BIGINT AS n_files,
       sum(b)::BIGINT AS total_bytes, (count(*) FILTER (WHERE i = len(parts)))::BIGINT AS n_direct
FROM p
GROUP BY 1, 2
"""


def folder_rollup(current: DataFrame) -> DataFrame:
    """Files and bytes in and below each folder.  Files in the site's root count under the
    folder ``''`` of depth 0, which holds those files only."""
    parts = F.split("dir", "/")
    prefixes = F.transform(
        parts, lambda _, i: F.struct(F.array_join(F.slice(parts, 1, i + 1), "/").alias("folder"), (i + 1).alias("depth"))
    )
    return (
        current.select(F.size(parts).alias("own"), utf8_length("raw_text").alias("b"), F.explode(prefixes).alias("p"))
        .groupBy(F.col("p.folder").alias("folder"))
        .agg(
            F.first(F.when(F.col("p.folder") == "", 0).otherwise(F.col("p.depth"))).cast("int").alias("depth"),
            F.count(F.lit(1)).alias("n_files"),
            F.sum("b").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("p.depth") == F.col("own")).alias("n_direct"),
        )
    )


# Plain SQL statement of the stale-content report at the default as-of time (DuckDB dialect).
STALE_CONTENT_SQL = f"""
WITH cur AS ({CURRENT_FILES_SQL})
SELECT file_id, dir,
       floor(({int(DEFAULT_AS_OF.timestamp())} - epoch(modified_at)) / 86400)::INTEGER AS age_days,
       (row_number() OVER (PARTITION BY dir ORDER BY modified_at, file_id))::INTEGER AS rank
FROM cur
WHERE epoch(modified_at) < {int(DEFAULT_AS_OF.timestamp()) - STALE_AFTER_DAYS * 86400}
"""


def stale(current: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    cutoff = as_of - dt.timedelta(days=STALE_AFTER_DAYS)
    age = F.floor((F.lit(int(as_of.timestamp())) - F.unix_micros("modified_at") / 1_000_000) / 86400)
    rows = current.where(F.col("modified_at") < _ts(cutoff)).select(
        "file_id", "dir", "modified_at", age.cast("int").alias("age_days")
    )
    ranked = rank_within(rows, ["dir"], [F.col("modified_at").asc(), F.col("file_id").asc()])
    return ranked.select("file_id", "dir", "age_days", F.col("rank").cast("int"))


def hidden_in_production(parsed: DataFrame, build_time: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    future = dates.post_time("date") > _ts(build_time)
    reasons = F.array_compact(
        F.array(
            F.when(F.lower("draft_value") == "true", F.lit("draft")),
            F.when(F.lower("published_value") == "false", F.lit("unpublished")),
            F.when(F.coalesce(future, F.lit(False)), F.lit("future")),
            F.when(F.col("dir").startswith("_drafts"), F.lit("drafts_folder")),
        )
    )
    return parsed.select("file_id", "path", F.explode(reasons).alias("reason"))


# ---- jobs ----------------------------------------------------------------------------


def parse_front_matter(spark: SparkSession, base_dir: str) -> DataFrame:
    return front_matter_table(SiteTables(spark, base_dir).parsed)


def date_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_formats(SiteTables(spark, base_dir).parsed)


def quarantine_bad_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the quarantined files with their reasons as a table of its own and return it."""
    return stored(quarantine(SiteTables(spark, base_dir).parsed), "quarantine")


def apply_front_matter_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return with_defaults(t.parsed, config.scoped_defaults(config.base_values(t.site_settings)))


def word_counts_reading_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return reading_time(SiteTables(spark, base_dir).parsed)


def excerpts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return excerpt_of(t.parsed, config.base_values(t.site_settings).get("excerpt_separator"))


def heading_outline(spark: SparkSession, base_dir: str) -> DataFrame:
    return headings(SiteTables(spark, base_dir).parsed)


def code_block_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return code_blocks(SiteTables(spark, base_dir).parsed)


def body_length_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return length_percentiles(SiteTables(spark, base_dir).parsed)


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_words(SiteTables(spark, base_dir).parsed)


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return inverted_index(SiteTables(spark, base_dir).published)


def folder_tree_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return folder_rollup(SiteTables(spark, base_dir).current)


def stale_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale(SiteTables(spark, base_dir).current)


def drafts_and_future(spark: SparkSession, base_dir: str) -> DataFrame:
    return hidden_in_production(SiteTables(spark, base_dir).parsed)
