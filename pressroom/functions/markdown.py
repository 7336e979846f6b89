"""Markdown to HTML with built-in expressions, for the constructs that content files use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import crlf_to_lf, trim_ws

# A fenced code block: an opening ``` line up to the next ``` line, or to the end when unclosed.
FENCED_BLOCK = r"(?md)^```[^\n]*(?:\n(?s:.*?)^```[^\n]*|(?s:.*)\z)"
# What emphasis and escapes leave alone within a line: code, images and links.
_CODE, _LINK = r"`[^`\n]+`", r"!?\[([^\]]*)\]\(([^)\s]*)\)"
_BLANK_LINES = r"\n(?:[ \t]*\n)+"


def escape_markup(c: Column) -> Column:
    """Text for an XML or HTML document: & < > and double quotes become entities."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        c = F.replace(c, F.lit(char), F.lit(entity))
    return c


def _between(text: Column, pattern: str, inside, outside) -> Column:
    """``text`` with ``inside`` applied to each match of ``pattern`` and ``outside`` to the rest."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.split(text, pattern, -1), matches, lambda rest, match: F.concat(outside(rest), F.coalesce(inside(match), F.lit("")))
    )
    return F.array_join(pairs, "")


def _code_block(block: Column) -> Column:
    code = F.regexp_replace(F.regexp_replace(block, r"\A```[^\n]*\n?", ""), r"(?m)^```[^\n]*\z", "")
    return F.concat(F.lit("\n<pre><code>"), escape_markup(code), F.lit("</code></pre>\n"))


def _emphasis(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<![\p{L}\p{N}_])_([^_\n]+)_(?![\p{L}\p{N}_])", "<em>$1</em>")


def _code_or_link(match: Column) -> Column:
    label, address = F.regexp_extract(match, _LINK, 1), escape_markup(F.regexp_extract(match, _LINK, 2))
    code = F.concat(F.lit("<code>"), escape_markup(F.substring(match, F.lit(2), F.length(match) - 2)), F.lit("</code>"))
    image = F.concat(F.lit('<img alt="'), escape_markup(label), F.lit('" src="'), address, F.lit('">'))
    link = F.concat(F.lit('<a href="'), address, F.lit('">'), _emphasis(label), F.lit("</a>"))
    return F.when(match.startswith("`"), code).when(match.startswith("!"), image).otherwise(link)


def _prose(text: Column) -> Column:
    """Headings, lists and paragraphs.  HTML in the text is kept, as Markdown allows it."""
    for level in range(1, 7):
        text = F.regexp_replace(text, rf"(?md)^#{{{level}}} ([^\n]*)$", f"\n\n<h{level}>$1</h{level}>\n\n")
    text = F.regexp_replace(text, r"(?md)^[ \t]*- ([^\n]*)$", "<li>$1</li>")
    text = F.regexp_replace(text, r"(?<!</li>\n)<li>", "\n\n<ul>\n<li>")
    text = F.regexp_replace(text, r"</li>(?!\n<li>)", "</li>\n</ul>\n\n")
    blocks = F.filter(F.transform(F.split(text, _BLANK_LINES), trim_ws), lambda block: block != "")
    is_block = r"\A<(?:h[1-6]|ul|ol|table|div|p|blockquote)\b"
    html = F.transform(
        blocks, lambda block: F.when(block.rlike(is_block), block).otherwise(F.concat(F.lit("<p>"), block, F.lit("</p>")))
    )
    return _between(F.array_join(html, "\n"), f"{_CODE}|{_LINK}", _code_or_link, _emphasis)


def markdown_html(body: Column) -> Column:
    """HTML of a Markdown text.  Code, link addresses and their underscores stay as written."""
    return trim_ws(_between(crlf_to_lf(body), FENCED_BLOCK, _code_block, _prose))
