"""Split content files into YAML front matter fields and a Markdown body.

Rules (they follow what a static-site build accepts):

* One leading byte-order mark is ignored.
* Front matter is the lines between a first line ``---`` and the next
  ``---`` line; carriage returns before a line end are ignored.
* ``status`` is ``ok`` (closed front matter), ``none`` (first line is not
  ``---``) or ``unclosed`` (no closing line).
* A field is a top-level ``name: value`` line; the value is trimmed and one
  pair of enclosing double quotes is removed.
* A list field is an inline ``[a, b]`` value or the ``  - x`` lines under an
  empty field; items are trimmed and keep their order.
* ``draft`` is true when ``draft`` is ``true`` or ``published`` is ``false``
  (case ignored).
* The body is the text after the closing line; without usable front matter
  it is the whole text (without the byte-order mark).

All of it is built-in expressions evaluated per row, so parsing needs no
shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import is_blank, strip_bom, trim_ws

# Closed front matter block at the start of the text, closing line included.
# Group 1 is the first line, group 2 the lines between.
CLOSED_BLOCK = r"(?s)\A(---\r*\n)(.*?)(?<=\n)---\r*(?:\n|\z)"
_FIRST_LINE = r"\A---\r*(?:\n|\z)"
# A top-level field line: group 1 the name, group 2 the raw value.
FIELD_LINE = r"^([A-Za-z_][A-Za-z0-9_.-]*):(?:[ \t](.*))?$"
# A block-list item line: group 1 the raw item.
_ITEM = r"^[ \t]*-(?:[ \t]+(.*))?$"

LIST_FIELDS = ("tags", "categories", "redirect_from")

_ENTRY = "struct<k:string,v:string,item:boolean,iv:string,line:string>"


def unquote(v: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return F.when(
        (F.length(v) >= 2) & v.startswith('"') & v.endswith('"'),
        F.substring(v, F.lit(2), F.length(v) - 2),
    ).otherwise(v)


def _field_value(entries: Column, name: str) -> Column:
    """Value of the last ``name:`` line (YAML keeps the last of repeated keys)."""
    hit = F.filter(entries, lambda e: e["k"] == name)
    return F.try_element_at(hit, F.lit(-1))["v"]


def _block_items(entries: Column) -> Column:
    """(field, item) pairs of block lists: item lines right under an empty field."""
    init = F.struct(
        F.lit(None).cast("string").alias("owner"),
        F.array().cast("array<struct<k:string,item:string>>").alias("items"),
    )

    def step(acc, e):
        owner = (
            F.when(e["k"].isNotNull() & (e["v"] == ""), e["k"])
            .when(e["k"].isNotNull(), F.lit(None).cast("string"))
            .when(e["item"], acc["owner"])
            .when(is_blank(e["line"]), acc["owner"])
            .otherwise(F.lit(None).cast("string"))
        )
        items = F.when(
            e["item"] & acc["owner"].isNotNull() & e["k"].isNull(),
            F.concat(acc["items"], F.array(F.struct(acc["owner"].alias("k"), trim_ws(e["iv"]).alias("item")))),
        ).otherwise(acc["items"])
        return F.struct(owner.alias("owner"), items.alias("items"))

    return F.aggregate(entries, init, step)["items"]


def _list_value(raw: Column, block: Column, name: str) -> Column:
    """Items of list field ``name`` given its raw value column and the block-list pairs."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    from_block = F.transform(F.filter(block, lambda x: x["k"] == name), lambda x: x["item"])
    return (
        F.when(raw.isNull(), F.array().cast("array<string>"))
        .when(raw.startswith("[") & raw.endswith("]") & is_blank(inner), F.array().cast("array<string>"))
        .when(raw.startswith("[") & raw.endswith("]"), F.transform(F.split(inner, ","), lambda x: trim_ws(x)))
        .when(raw == "", from_block)
        .otherwise(F.array(raw))
    )


def parse_front_matter(current: DataFrame) -> DataFrame:
    """Add front matter columns to a table of current files.

    Input needs ``raw_text``; all its columns are kept.  Added columns:
    ``status``, ``fm_lines`` (front matter lines without CR), the scalar
    fields ``title date layout author permalink`` (null when absent or
    status is not ok), raw ``draft_value`` and ``published_value``, the
    flag ``draft``, the lists ``tags categories redirect_from`` and
    ``body``.
    """
    text = strip_bom(F.col("raw_text"))
    step1 = current.withColumn("_text", text).withColumn("_block", F.regexp_extract("_text", CLOSED_BLOCK, 0))
    step2 = step1.withColumns(
        {
            "status": F.when(F.col("_block") != "", "ok").when(F.col("_text").rlike(_FIRST_LINE), "unclosed").otherwise("none"),
            "body": F.when(
                F.col("_block") != "", F.substring(F.col("_text"), F.length("_block") + 1, F.lit(1 << 30))
            ).otherwise(F.col("_text")),
            "fm_lines": F.when(
                F.col("_block") != "",
                F.transform(
                    F.slice(
                        F.split(F.regexp_replace("_block", r"\n\z", ""), "\n"),
                        F.lit(2),
                        F.size(F.split(F.regexp_replace("_block", r"\n\z", ""), "\n")) - 2,
                    ),
                    lambda l: F.regexp_replace(l, r"\r+\z", ""),
                ),
            ).otherwise(F.array().cast("array<string>")),
        }
    ).drop("_block", "_text")
    entries = F.transform(
        "fm_lines",
        lambda l: F.struct(
            F.when(l.rlike(FIELD_LINE), F.regexp_extract(l, FIELD_LINE, 1)).alias("k"),
            F.when(l.rlike(FIELD_LINE), unquote(trim_ws(F.regexp_extract(l, FIELD_LINE, 2)))).alias("v"),
            (l.rlike(_ITEM) & ~l.rlike(FIELD_LINE)).alias("item"),
            F.regexp_extract(l, _ITEM, 1).alias("iv"),
            l.alias("line"),
            F.when(l.rlike(FIELD_LINE), trim_ws(F.regexp_extract(l, FIELD_LINE, 2))).alias("raw"),
        ),
    )
    step3 = step2.withColumn("_entries", entries)
    step4 = step3.withColumn("_block_items", _block_items(F.col("_entries")))
    e, b = F.col("_entries"), F.col("_block_items")
    step5 = step4.withColumns(
        {
            "title": _field_value(e, "title"),
            "date": _field_value(e, "date"),
            "layout": _field_value(e, "layout"),
            "author": _field_value(e, "author"),
            "permalink": _field_value(e, "permalink"),
            "draft_value": _field_value(e, "draft"),
            "published_value": _field_value(e, "published"),
            "_tags_raw": _field_value(e, "tags"),
            "_categories_raw": _field_value(e, "categories"),
        }
    )
    out = step5.withColumns(
        {
            "draft": F.coalesce(
                (F.lower("draft_value") == "true") | (F.lower("published_value") == "false"), F.lit(False)
            ),
            "tags": _list_value(F.col("_tags_raw"), b, "tags"),
            "categories": _list_value(F.col("_categories_raw"), b, "categories"),
            "redirect_from": F.transform(F.filter(b, lambda x: x["k"] == "redirect_from"), lambda x: x["item"]),
            "has_tab_line": F.exists("fm_lines", lambda l: l.startswith("\t")),
            "has_open_quote": F.exists(
                e, lambda x: x["k"].isNotNull() & x["raw"].startswith('"') & ((F.length(x["raw"]) == 1) | ~x["raw"].endswith('"'))
            ),
        }
    )
    return out.drop("_entries", "_block_items", "_tags_raw", "_categories_raw")


def published(parsed: DataFrame) -> DataFrame:
    """Files a production build publishes: closed front matter and not a draft."""
    return parsed.where((F.col("status") == "ok") & ~F.col("draft"))


FRONT_MATTER_COLUMNS = [
    "file_id", "path", "status", "title", "layout", "author", "permalink", "draft", "tags", "categories", "body",
]
