"""Main text of web pages, found by comparing the pages of each site.

The pages of a host mostly come from a few templates.  Their common wrapper is a regular
expression without alternatives over tags and texts, and is inferred page by page.  The
wrapper so far and the next page are aligned from the start.  Where texts differ, the wrapper
gets a text slot, which remembers the texts that all pages have in it.  Where tags differ, parts that follow each other again and again become a
repeated group, and parts that one side lacks an optional one.

A wrapper shows which element holds the article on this host, and which texts in it belong to
the template because they never change.  The article is what remains on each page.

Wrappers of parts of a host's pages are merged like pages.  So a host with very many pages is
spread over many tasks, each of which holds one wrapper at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.markup import REGIONS, TEXT, Part, article_texts, parse
from pressroom.llm.tables import read_table
from pressroom.operators.ranking import join_spread

SALTS = 256
# Longest sequence of parts that is recognised as a group when it repeats.
GROUP = 4
# Text that all pages have is taken for the template's from this many pages on.
TEMPLATE_PAGES = 3


def merge(a: Part, b: Part, one_page: bool = False) -> Part:
    """The part that stands for both ``a`` and ``b``, which have the same label."""
    text = a.text and (a.text | b.text if one_page else a.text & b.text)
    varies = a.varies or b.varies or not one_page and a.text != b.text
    pages = a.pages if one_page else a.pages + b.pages
    parts = align(a.parts, b.parts, one_page)
    return Part(a.label, parts, text, a.chars + b.chars, a.linked + b.linked, pages, a.repeated or b.repeated, a.optional or b.optional, varies)


def _labels(parts: list[Part]) -> list[str]:
    return [part.label for part in parts]


def fold(parts: list[Part]) -> list[Part]:
    """Replace parts that repeat, alone or as a group, by one repeated part."""
    for size in range(1, GROUP + 1):
        folded, at, labels = [], 0, _labels(parts)
        while at < len(parts):
            unit, end = parts[at : at + size], at + size
            while labels[end : end + size] == labels[at : at + size]:
                unit = [merge(a, b, one_page=True) for a, b in zip(unit, parts[end : end + size])]
                end += size
            if end == at + size:
                folded.append(parts[at])
                at += 1
            else:
                folded.append(unit[0]._replace(repeated=True) if size == 1 else _group(unit)._replace(repeated=True))
                at = end
        parts = folded
    return parts


def _group(parts: list[Part]) -> Part:
    return Part(f"({' '.join(_labels(parts))})", parts, pages=max(part.pages for part in parts))


def _grouped(parts: list[Part], like: list[Part]) -> list[Part]:
    """Put parts in groups as ``like`` has them, where they occur once only."""
    for group in {part.label: part for part in like if part.label.startswith("(")}.values():
        inner, size = _labels(group.parts), len(group.parts)
        labels, at, out = _labels(parts), 0, []
        while at < len(parts):
            fits = labels[at : at + size] == inner
            out.append(_group(parts[at : at + size]) if fits else parts[at])
            at += size if fits else 1
        parts = out
    return parts


def _next(labels: list[str]) -> dict[str, list[int]]:
    places: dict[str, list[int]] = {}
    for at in range(len(labels) - 1, -1, -1):
        places.setdefault(labels[at], []).append(at)
    return places


def align(a: list[Part], b: list[Part], one_page: bool = False) -> list[Part]:
    """Align two sequences; on a mismatch, skip to the nearest place where they meet again."""
    if _labels(a) == _labels(b):
        return [merge(x, y, one_page) for x, y in zip(a, b)]
    a, b = _grouped(a, b), _grouped(b, a)
    ahead = _next(_labels(a)), _next(_labels(b))
    aligned, i, j = [], 0, 0

    def skip(places: dict[str, list[int]], label: str, start: int) -> float:
        while (where := places.get(label)) and where[-1] < start:
            where.pop()
        return where[-1] - start if where else float("inf")

    while i < len(a) and j < len(b):
        if a[i].label == b[j].label:
            aligned.append(merge(a[i], b[j], one_page))
            i, j = i + 1, j + 1
        elif skip(ahead[0], b[j].label, i) < skip(ahead[1], a[i].label, j):
            aligned.append(a[i]._replace(optional=True))
            i += 1
        else:
            aligned.append(b[j]._replace(optional=True))
            j += 1
    return aligned + [part._replace(optional=True) for part in [*a[i:], *b[j:]]]


def page_wrapper(part: Part) -> Part:
    """The wrapper of a single page: repeats are folded, and texts are replaced by their hashes."""
    if part.label == TEXT:
        return part._replace(text=frozenset([(xxhash.xxh64_intdigest(part.text), len(part.text))]))
    return part._replace(parts=fold([page_wrapper(inner) for inner in part.parts]))


def infer(wrappers: Iterable[Part]) -> Part:
    """The common wrapper of pages or of other wrappers."""
    common = None
    for wrapper in wrappers:
        common = wrapper if common is None else merge(common, wrapper)
        common = common._replace(parts=fold(common.parts))
    return common


def article_place(wrapper: Part) -> tuple[int, list[int]]:
    """Which region holds the article (an index of REGIONS, or their number for the whole page), and the template's texts in it."""
    found = list(article_texts(wrapper))
    plain = [f.part.chars - f.part.linked for f in found]
    held = [sum(n for f, n in zip(found, plain) if f.regions >> region & 1) for region in range(len(REGIONS))]
    exists = [any(f.regions >> region & 1 for f in found) for region in range(len(REGIONS))]
    region = next((r for r in range(len(REGIONS)) if exists[r] and 2 * held[r] >= sum(plain)), len(REGIONS))
    inside = [f for f in found if region == len(REGIONS) or f.regions >> region & 1]
    at_least = max(TEMPLATE_PAGES, wrapper.pages / 2)
    fixed = [(f.way, *text) for f in inside if not f.is_heading and f.part.pages >= at_least for text in f.part.text]
    # Pages that share most of their text are copies of each other.
    if not any(f.part.varies for f in inside) or 2 * wrapper.pages * sum(length for *_, length in fixed) > sum(f.part.chars for f in inside):
        return region, []
    return region, sorted(way ^ text for way, text, _ in fixed)


def article(page: Part, region: int, template: set[int]) -> str:
    """The article's blocks, one on each line."""
    found = list(article_texts(page))
    # A page without the host's usual region has its article in the next one that it has.
    region = next((r for r in range(region, len(REGIONS)) if any(f.regions >> r & 1 for f in found)), len(REGIONS))
    if region < len(REGIONS):
        found = [f for f in found if f.regions >> region & 1]
    else:
        found = [f for f in found if 2 * f.part.linked <= f.part.chars]
    if template:
        found = [f for f in found if f.way ^ xxhash.xxh64_intdigest(f.part.text) not in template]
    return "\n".join(f.part.text for f in found)


def _inferred(wrappers: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One wrapper for each value of ``keys``, which must start with the host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for key, group in groupby(rows, key=lambda row: row[: len(keys)]):
            common = infer(pickle.loads(row[-1]) for row in group)
            yield pa.RecordBatch.from_pydict({**{k: [v] for k, v in zip(keys, key)}, "wrapper": [pickle.dumps(common)]})

    schema = ", ".join(["host string", *(f"{k} long" for k in keys[1:]), "wrapper binary"])
    return wrappers.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, "wrapper").mapInArrow(run, schema)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host (``host``, ``wrapper``) from its pages (``host``, ``page_id``, ``html``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [pickle.dumps(page_wrapper(parse(html.as_py()))) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], batch["page_id"], pa.array(wrappers, pa.binary())], names=["host", "page_id", "wrapper"])

    single = pages.select("host", "page_id", "html").mapInArrow(read, "host string, page_id long, wrapper binary")
    salted = single.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    return _inferred(_inferred(salted, ["host", "salt"], "page_id"), ["host"], "salt")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of each page as ``text``, with its length ``n_chars``, the id and the address.

    Blocks such as headings and paragraphs stand on lines of their own.  A page without an
    article, or without html, has an empty text.  Pages whose address names no host are taken
    by themselves.  Every row gives one row, repeated ones too; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
        F.when(host == "", F.concat(F.lit("#"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))).otherwise(host).alias("host"),
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [article_place(pickle.loads(wrapper)) for wrapper in batch["wrapper"]]
            yield pd.DataFrame({"host": batch["host"], "region": [r for r, _ in places], "template": [[str(k) for k in t] for _, t in places]})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            templates = [{int(key) for key in keys} for keys in batch["template"].to_pylist()]
            texts = [article(parse(html.as_py()), region, template) for html, region, template in zip(batch["html"], batch["region"].to_pylist(), templates)]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    places = host_wrappers(rows).mapInPandas(place, "host string, region int, template array<string>")
    found = join_spread(rows, places, ["host"]).select("page_id", "url", "html", "region", "template").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    return found.select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The articles of all pages."""
    return main_texts(read_table(spark, base_dir, "pages"))
