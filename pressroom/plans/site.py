"""Site assembly: collections, output URLs, sitemap, build summary and rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.markdown import escape_markup, markdown_html
from pressroom.functions.paths import last_segment
from pressroom.functions.text import collapse_ws, fold_term, trim_ws
from pressroom.operators.front_matter import published as published_of
from pressroom.operators.ranking import join_spread
from pressroom.plans import config
from pressroom.plans.assets import manifest
from pressroom.plans.authors import handle_key
from pressroom.plans.content import publishable, quarantine, with_defaults
from pressroom.plans.layouts import by_name, filled, resolved
from pressroom.plans.posts import file_slug, fill_pattern, paginate, post_path
from pressroom.session import stored
from pressroom.sources import SiteTables

POSTS = "posts"
PAGES = "pages"
HIDDEN = "hidden"


def membership(current: DataFrame, collections: dict[str, bool]) -> DataFrame:
    """Collection of each current file and whether that collection is rendered."""
    d = F.col("dir")
    name = F.when(d == "_posts", F.lit(POSTS)).when(d.startswith("_"), F.lit(HIDDEN)).otherwise(F.lit(PAGES))
    output = F.when(d == "_posts", F.lit(True)).when(d.startswith("_"), F.lit(False)).otherwise(F.lit(True))
    for coll in sorted(collections, reverse=True):
        inside = (d == f"_{coll}") | d.startswith(f"_{coll}/")
        name = F.when(inside, F.lit(coll)).otherwise(name)
        output = F.when(inside, F.lit(collections[coll])).otherwise(output)
    return current.select("file_id", name.alias("collection"), output.alias("output"))


def summary(source_files: DataFrame, parsed: DataFrame, assets: DataFrame) -> DataFrame:
    """One-row summary of a build's input, as a single aggregation over the
    three inputs stacked together (no join between them)."""
    stacked = (
        source_files.select(F.lit("scan").alias("kind"))
        .unionByName(parsed.select(F.lit("file").alias("kind"), "status", "draft", "dir"), allowMissingColumns=True)
        .unionByName(assets.select(F.lit("asset").alias("kind"), "asset_id", "byte_size"), allowMissingColumns=True)
    )
    is_file = F.col("kind") == "file"
    pub = is_file & (F.col("status") == "ok") & ~F.col("draft")
    return stacked.agg(
        F.count_if(F.col("kind") == "scan").alias("n_scan_rows"),
        F.count_if(is_file).alias("n_current"),
        F.count_if(pub).alias("n_published"),
        F.count_if(pub & (F.col("dir") == "_posts")).alias("n_posts"),
        F.count_if(is_file & (F.col("status") == "none")).alias("n_no_front_matter"),
        F.count_if(is_file & (F.col("status") == "unclosed")).alias("n_unclosed"),
        F.count_distinct("asset_id").alias("n_assets"),
        F.sum("byte_size").cast("bigint").alias("asset_bytes"),
    )


def output_urls(published: DataFrame, values: dict[str, str | None]) -> DataFrame:
    """Output URL of every rendered published file.

    Priority: the file's own permalink; its collection's permalink pattern;
    the site permalink pattern for posts; the source path (``.html``) for
    pages.  Files of hidden folders and of collections that are not
    rendered get no URL.
    """
    colls = config.collections(values)
    members = membership(published, colls)
    stem = F.regexp_replace(last_segment("path"), r"\.[^.]*$", "")
    slug = file_slug()
    post_url = post_path(values.get("permalink"))
    page_path = F.regexp_replace(F.col("path"), r"\.[^./]*$", "")
    page_url = F.when(stem == "index", F.concat(F.lit("/"), F.col("dir"), F.lit("/"))).otherwise(
        F.concat(F.lit("/"), page_path, F.lit(".html"))
    )
    coll_url = F.lit(None).cast("string")
    for coll in colls:
        pattern = values.get(f"collections.{coll}.permalink")
        if not pattern:
            continue
        rel = F.regexp_replace(page_path, "^_" + coll + "/", "")
        coll_url = F.when(
            F.col("collection") == coll,
            fill_pattern(F.lit(pattern), {":path": rel, ":name": stem, ":collection": F.lit(coll), ":title": slug}),
        ).otherwise(coll_url)
    own = trim_ws("permalink")
    has_own = own.isNotNull() & (own != "")
    url = (
        F.when(has_own, F.when(own.startswith("/"), own).otherwise(F.concat(F.lit("/"), own)))
        .when(coll_url.isNotNull(), coll_url)
        .when(F.col("collection") == POSTS, post_url)
        .otherwise(page_url)
    )
    source = (
        F.when(has_own, F.lit("permalink"))
        .when(coll_url.isNotNull(), F.lit("collection"))
        .when(F.col("collection") == POSTS, F.lit("post_pattern"))
        .otherwise(F.lit("page_path"))
    )
    return (
        published.join(members, "file_id")
        .where(F.col("output"))
        .select("file_id", "path", "collection", F.regexp_replace(url, "/{2,}", "/").alias("url"), source.alias("url_source"))
    )


def served_files(urls: DataFrame) -> DataFrame:
    """The file behind each URL: of several with the same URL, the one with the smallest id."""
    return urls.groupBy("url").agg(F.min("file_id").alias("file_id"))


def sitemap(urls: DataFrame, current: DataFrame, site_url: str) -> DataFrame:
    """One entry per URL, with the last change of the file behind it."""
    return served_files(urls).join(current.select("file_id", "modified_at", "scanned_at"), "file_id").select(
        F.concat(F.lit(site_url.rstrip("/")), F.col("url")).alias("loc"),
        "file_id",
        F.coalesce("modified_at", "scanned_at").alias("lastmod"),
    )


def author_names(authors: DataFrame) -> DataFrame:
    """Display name of each author handle; the smallest author id decides shared handles."""
    listed = authors.groupBy(handle_key("handle").alias("handle")).agg(F.min(F.struct("author_id", "display_name")).alias("a"))
    return listed.select("handle", collapse_ws(F.col("a.display_name")).alias("author_name"))


def in_layout(pages: DataFrame, layouts: DataFrame, content: Column, title: Column, url: Column, author: Column) -> DataFrame:
    """``pages`` with their ``html``: ``content`` within the layout that the column ``layout`` names.

    Names match trimmed and in any case.  A page whose layout doesn't exist is its content alone.
    """
    templates = by_name(layouts.select("layout_id", "name", "pieces")).select("folded", "pieces")
    # The content is worked out before the join, so once for each page.
    ready = pages.withColumns({"folded": fold_term("layout"), "content": content})
    placed = join_spread(ready, templates, ["folded"], "left")
    html = filled(F.col("pieces"), F.col("content"), title, url, author)
    return placed.withColumn("html", F.when(F.col("pieces").isNull(), F.col("content")).otherwise(html))


def outputs(
    parsed: DataFrame, authors: DataFrame, asset_files: DataFrame, values: dict[str, str | None], quarantined: DataFrame | None = None
) -> DataFrame:
    """What a site build puts at each URL, not yet rendered: pages, paginator pages and copied assets.

    ``text`` is a page's Markdown or a paginator page's list.  ``quarantined`` has the files
    that must not be rendered, if they are known already.
    Each URL has one output.  Of several files with the same URL the smallest file id is
    rendered; a file comes before a paginator page, and both before an asset.
    """
    good = publishable(parsed, quarantine(parsed) if quarantined is None else quarantined)
    urls = served_files(output_urls(good, values))
    effective = with_defaults(parsed, config.scoped_defaults(values)).select(
        "file_id", "layout", F.col("author").alias("page_author")
    )
    texts = good.select("file_id", "title", "body").join(urls, "file_id").join(effective, "file_id")
    named = join_spread(texts.withColumn("handle", handle_key("page_author")), author_names(authors), ["handle"], "left")
    pages = named.select(
        "url",
        F.lit("page").alias("kind"),
        F.col("file_id").alias("source_id"),
        "layout",
        "title",
        F.coalesce("author_name", "page_author").alias("author"),
        F.col("body").alias("text"),
    )
    listing = (
        paginate(good, config.int_setting(values, "paginate", 10))
        .join(urls, "file_id")
        .join(good.select("file_id", "title"), "file_id")
        .groupBy("page")
        .agg(F.array_sort(F.collect_list(F.struct("position", "url", "title"))).alias("items"))
    )
    items = F.transform(
        "items",
        lambda i: F.concat(
            F.lit('<li><a href="'), escape_markup(i["url"]), F.lit('">'), escape_markup(F.coalesce(i["title"], i["url"])), F.lit("</a></li>")
        ),
    )
    page_path = F.replace(F.lit(values.get("paginate_path") or "/page:num/"), F.lit(":num"), F.col("page").cast("string"))
    paginators = listing.select(
        F.when(F.col("page") == 1, F.lit("/")).otherwise(page_path).alias("url"),
        F.lit("paginator").alias("kind"),
        F.col("page").cast("bigint").alias("source_id"),
        F.lit("home").alias("layout"),
        F.concat(F.lit("<ul>\n"), F.array_join(items, "\n"), F.lit("\n</ul>")).alias("text"),
    ).join(urls, "url", "left_anti")
    assets = manifest(asset_files, config.list_setting(values, "exclude")).select(
        F.concat(F.lit("/"), F.col("path")).alias("url"),
        F.lit("asset").alias("kind"),
        F.col("asset_id").alias("source_id"),
        F.col("byte_size").alias("bytes"),
    )
    assets = assets.join(urls.select("url").unionByName(paginators.select("url")), "url", "left_anti")
    return pages.unionByName(paginators, allowMissingColumns=True).unionByName(assets, allowMissingColumns=True)


def rendered(found: DataFrame, layouts: DataFrame) -> DataFrame:
    """:func:`outputs` with their HTML.  ``layouts`` come from :func:`pressroom.plans.layouts.resolved`."""
    columns = ["url", "kind", "source_id", "layout", "html"]
    content = F.when(F.col("kind") == "page", markdown_html(F.col("text"))).otherwise(F.col("text"))
    pages = in_layout(found.where("kind != 'asset'"), layouts, content, F.col("title"), F.col("url"), F.col("author")).select(*columns)
    assets = found.where("kind = 'asset'").withColumn("html", F.lit(None).cast("string")).select(*columns, "bytes")
    return pages.withColumn("bytes", F.octet_length("html").cast("bigint")).unionByName(assets)


def render(parsed: DataFrame, authors: DataFrame, asset_files: DataFrame, values: dict[str, str | None], layouts: DataFrame) -> DataFrame:
    """Every output of a site build: rendered pages, paginator pages and copied assets."""
    return rendered(outputs(parsed, authors, asset_files, values), layouts)


# ---- jobs ----------------------------------------------------------------------------


def collection_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return membership(t.current, config.collections(config.base_values(t.site_settings)))


def build_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return summary(t.source_files, t.parsed, t.asset_files)


def page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    return output_urls(published_of(t.parsed), config.base_values(t.site_settings))


def sitemap_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    t = SiteTables(spark, base_dir)
    values = config.base_values(t.site_settings)
    prod = {r["key"]: r["value"] for r in config.resolve(t.site_settings, ("prod",)).collect()}
    site_url = (prod.get("url") or "").strip() + (prod.get("baseurl") or "").strip()
    rendered_files = publishable(t.parsed, quarantine(t.parsed))
    return sitemap(output_urls(rendered_files, values), t.current, site_url)


def render_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the whole build output as one table and return it."""
    t = SiteTables(spark, base_dir)
    parsed = stored(t.parsed, "parsed-files")
    layouts = resolved(t.layouts, t.site_settings)
    return stored(render(parsed, t.authors, t.asset_files, config.base_values(t.site_settings), layouts), "site")
