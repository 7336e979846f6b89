"""Path expressions for files of the source tree."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressroom.functions.text import col


def folder_of(path: str | Column) -> Column:
    """Path up to (not including) its last '/'; '' for a file at the root."""
    p = col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def top_folder(dir_: str | Column) -> Column:
    """First segment of a folder path: 'a/b/c' -> 'a'."""
    return F.split_part(col(dir_), F.lit("/"), F.lit(1))


def last_segment(path: str | Column) -> Column:
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def extension(path: str | Column) -> Column:
    """Text after the last '.' of the last path segment, as written; null when there is no '.'."""
    seg = last_segment(path)
    return F.when(seg.contains("."), F.regexp_extract(seg, r"\.([^.]*)$", 1))


def strip_extension(path: str | Column) -> Column:
    """Path without the extension of its last segment."""
    p = col(path)
    return F.regexp_replace(p, r"\.[^./]*$", "")
