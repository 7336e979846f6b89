"""Text expressions: whitespace, words, Markdown links, tag folding.

Everything here is a composition of built-in functions, so it runs inside
whole-stage code generation on the executors and never round-trips rows
through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# A word: a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# A Markdown link or image link; group 1 is the target, read up to ')' or white space.
LINK_PATTERN = r"\[[^\]]*\]\(([^)\s]*)"

# Leading or trailing white space (Unicode aware, like str.strip()).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: str | Column) -> Column:
    """Drop one leading byte-order mark."""
    c = col(c)
    return F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def trim_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (not only ' ')."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or only white space."""
    return col(c).rlike(r"(?U)\A\s*\z")


def collapse_ws(c: str | Column) -> Column:
    """Trim and turn inner white space runs into one space."""
    return F.regexp_replace(trim_ws(c), r"(?U)\s+", " ")


def fold_tag(c: str | Column) -> Column:
    """Folded form of a tag or category: trimmed, single-spaced, lower case."""
    return F.lower(collapse_ws(c))


def fold_term(c: str | Column) -> Column:
    """A tag or category as listings compare it: trimmed and lower case, inner spaces kept."""
    return F.lower(trim_ws(c))


def words(c: str | Column) -> Column:
    """Array of the lower-cased words of a text, in order."""
    return F.transform(F.regexp_extract_all(col(c), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def word_count(c: str | Column) -> Column:
    return F.regexp_count(col(c), F.lit(WORD_PATTERN)).cast("bigint")


def link_targets(c: str | Column) -> Column:
    """Array of the Markdown link and image-link targets in a text, in order."""
    return F.regexp_extract_all(col(c), F.lit(LINK_PATTERN), 1)


def is_internal_target(t: Column) -> Column:
    """Site-internal link: starts with one '/' (not '//')."""
    return t.startswith("/") & ~t.startswith("//")


def drop_query_fragment(t: Column) -> Column:
    """Cut a link target at its first '?' or '#'."""
    return F.regexp_replace(t, r"[?#].*$", "")


def internal_folder(t: Column) -> Column:
    """Normalise an internal target to a folder name: no query or fragment,
    one leading and one trailing '/' removed."""
    return F.regexp_replace(F.regexp_replace(drop_query_fragment(t), r"^/", ""), r"/$", "")


def utf8_length(c: str | Column) -> Column:
    """Length in bytes of the UTF-8 encoding."""
    return F.octet_length(col(c)).cast("bigint")


def crlf_to_lf(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "\r\n", "\n")
