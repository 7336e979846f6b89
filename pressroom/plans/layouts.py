"""Page templates: each layout set into the layouts that wrap it, ready to be filled with pages.

A template has placeholders.  ``{{ content }}`` stands for what the layout wraps,
``{{ site.KEY }}`` for a site setting, and ``{{ page.title }}``, ``{{ page.url }}`` and
``{{ page.author }}`` for the page.  Filled-in text is never searched for placeholders, and
all of it but the content is escaped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.markdown import escape_markup
from pressroom.functions.text import fold_term, trim_ws
from pressroom.plans import config
from pressroom.session import checkpointed
from pressroom.sources import SiteTables

CONTENT = "{{ content }}"
PLACEHOLDER = r"\{\{ (content|(?:page|site)\.[^{}]+) \}\}"


def by_name(layouts: DataFrame) -> DataFrame:
    """The layout that each folded name means: the one with the smallest id."""
    first = layouts.groupBy(fold_term("name").alias("folded")).agg(F.min_by(F.struct(*layouts.columns), "layout_id").alias("l"))
    return first.select("folded", "l.*")


def nested(layouts: DataFrame) -> DataFrame:
    """Each layout's template set into its parents' templates, one level of all layouts at a time.

    Returns ``layout_id``, ``name``, ``chain`` (names from the layout outwards), ``problem``
    (why the chain ends early, else null) and ``template``.  A chain ends at a blank
    parent, at one that names no layout (``unknown_parent``) and at one that is in the
    chain already (``cycle``).
    """
    layouts = layouts.select("layout_id", "name", "parent", "template")
    parents = by_name(layouts).select(
        F.col("folded").alias("outer"), F.col("layout_id").alias("p_id"), F.col("name").alias("p_name"), F.col("parent").alias("p_parent"), F.col("template").alias("p_template")
    )
    outer = lambda parent: F.when(trim_ws(parent) != "", fold_term(parent))
    state = checkpointed(
        layouts.select(
            "layout_id", "name", F.array("name").alias("chain"), F.array("layout_id").alias("ids"), F.lit(None).cast("string").alias("problem"), "template",
            outer("parent").alias("outer"),
        )
    )
    finished = [state.where("outer is null")]
    while (going := state.where("outer is not null")).limit(1).count():
        is_known = F.col("p_id").isNotNull()
        is_new = is_known & ~F.array_contains("ids", F.col("p_id"))
        state = checkpointed(
            going.join(parents, "outer", "left").select(
                "layout_id",
                "name",
                F.when(is_new, F.array_append("chain", F.col("p_name"))).otherwise(F.col("chain")).alias("chain"),
                F.when(is_new, F.array_append("ids", F.col("p_id"))).otherwise(F.col("ids")).alias("ids"),
                F.when(~is_known, "unknown_parent").when(~is_new, "cycle").alias("problem"),
                F.when(is_new, F.replace("p_template", F.lit(CONTENT), F.col("template"))).otherwise(F.col("template")).alias("template"),
                F.when(is_new, outer("p_parent")).alias("outer"),
            )
        )
        finished.append(state.where("outer is null"))
    whole = finished[0]
    for level in finished[1:]:
        whole = whole.unionByName(level)
    return whole.select("layout_id", "name", "chain", "problem", "template")


def with_pieces(templates: DataFrame, settings: Mapping[str, str | None]) -> DataFrame:
    """Add ``pieces``: the template cut after each placeholder for the content or the page.

    A piece has the ``text`` up to its placeholder and the placeholder's ``name``, null at the
    end.  Site settings are filled in; missing ones give an empty text.
    """
    known = [F.lit(x) for key, value in settings.items() if key is not None and value is not None for x in (key, value)]
    values = F.create_map(*known) if known else F.create_map().cast("map<string,string>")

    def piece(text: Column, name: Column) -> Column:
        is_site = name.startswith("site.")
        value = escape_markup(trim_ws(F.try_element_at(values, F.substring(name, 6, 1 << 30))))
        return F.struct(
            F.when(is_site, F.concat(text, F.coalesce(value, F.lit("")))).otherwise(text).alias("text"), F.when(~is_site, name).alias("name")
        )

    names = F.regexp_extract_all("template", F.lit(PLACEHOLDER), F.lit(1))
    return templates.withColumn("pieces", F.zip_with(F.split("template", PLACEHOLDER, -1), names, piece))


def joined(pieces: Column, fill) -> Column:
    """The text of a template's pieces with ``fill(name)`` in place of each placeholder."""
    return F.array_join(F.transform(pieces, lambda p: F.concat(p["text"], F.when(p["name"].isNull(), "").otherwise(fill(p["name"])))), "")


def filled(pieces: Column, content: Column, title: Column, url: Column, author: Column) -> Column:
    """A whole page.  Null values, and page fields that templates don't know, give an empty text."""

    def value(name: Column) -> Column:
        field = F.when(name == "page.title", title).when(name == "page.url", url).when(name == "page.author", author)
        return F.coalesce(F.when(name == "content", content).otherwise(escape_markup(field)), F.lit(""))

    return joined(pieces, value)


def resolved(layouts: DataFrame, site_settings: DataFrame) -> DataFrame:
    """All layouts nested, with the settings of the production site filled in."""
    prod = {r["key"]: r["value"] for r in config.resolve(site_settings, ("prod",)).collect()}
    return with_pieces(nested(layouts), prod)


def layout_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full page template for each layout; placeholders for the content and the page are left."""
    t = SiteTables(spark, base_dir)
    template = joined(F.col("pieces"), lambda name: F.concat(F.lit("{{ "), name, F.lit(" }}")))
    return resolved(t.layouts, t.site_settings).select("layout_id", "name", "chain", "problem", template.alias("template"))
